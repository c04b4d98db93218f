"""Daily price reports: changes, OHLC candles, range-bound periods and history gaps.

Reports that accept `assets` read only the specified coins.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import settings
from pricewright.functions.prices import BUCKET_EDGES
from pricewright.operators import (
    candles,
    changes,
    market_trends,
    series,
    sideways,
    trading_days,
)
from pricewright.operators.quantiles import estimate_quantiles
from pricewright.operators.splits import adjust_for_splits
from pricewright.schemas import CRYPTO, CRYPTO_DAILY, STOCK, STOCK_DAILY
from pricewright.sources.inputs import read_assets, read_table
from pricewright.sources.tables import replace_table
from pricewright.workspace import cached, resolve_output_folder


def price_sheet_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2024, 11, 10),
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Return each coin's open prices since `start`, with dates formatted for a spreadsheet."""
    return series.format_sheet_rows(_read_coin_prices(spark, data_dir, assets), start)


def month_positions(
    spark: SparkSession, data_dir: str, *, assets: Sequence[str] | None = None
) -> DataFrame:
    """Rank each coin's daily rows within their month by ascending and descending date."""
    return series.rank_within_month(_read_coin_prices(spark, data_dir, assets))


def monthly_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = date(2013, 5, 1),
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate each coin's daily open prices into monthly OHLC candles and write the result."""
    prices = _read_coin_prices(spark, data_dir, assets).filter(
        F.col("price_date") >= start
    )
    result = candles.candles_from_opens(prices).drop("n_days")
    return replace_table(
        result, f"{resolve_output_folder(spark, output_dir)}/monthly_candles"
    )


def stock_monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's daily bars into monthly OHLCV candles."""
    return candles.candles_from_bars(read_table(spark, data_dir, STOCK_DAILY))


def daily_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: Sequence[int] = BUCKET_EDGES,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Compute and bucket the daily percentage change in each coin's open price."""
    return changes.compute_price_changes(
        _read_coin_prices(spark, data_dir, assets), edges
    )


def daily_change_stats(
    spark: SparkSession, data_dir: str, *, assets: Sequence[str] | None = None
) -> DataFrame:
    """Compute summary statistics for each coin's daily price changes."""
    return changes.compute_change_stats(daily_changes(spark, data_dir, assets=assets))


def daily_change_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: Sequence[int] = BUCKET_EDGES,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Count each coin's daily price changes per bucket, in descending bucket order."""
    histogram = changes.compute_change_histogram(
        daily_changes(spark, data_dir, edges=edges, assets=assets)
    )
    return histogram.orderBy("asset", F.desc_nulls_last("bucket"))


def daily_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and tail quantiles of daily price changes across all coins."""
    return estimate_quantiles(
        daily_changes(spark, data_dir),
        [F.trunc("price_date", "month").alias("month")],
        F.col("change_pct"),
        {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99},
    )


def large_move_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Write each coin's large moves, with the days since the previous one in the same direction."""
    output_folder = resolve_output_folder(spark, output_dir)
    with cached(
        changes.find_large_moves(daily_changes(spark, data_dir, assets=assets))
    ) as moves:
        up_moves, down_moves = (
            replace_table(
                moves.filter(F.col("direction") == direction),
                f"{output_folder}/large_moves_{direction}",
            )
            for direction in ("up", "down")
        )
    return up_moves.unionByName(down_moves)


def price_regimes(
    spark: SparkSession,
    data_dir: str,
    *,
    band_pct: float = sideways.BAND_PCT,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Segment each coin's price history into regimes at daily moves that exceed `band_pct`."""
    return sideways.detect_regimes(
        _read_coin_prices(spark, data_dir, assets), band_pct
    ).select("asset", "price_date", "breakout", "regime", "regime_size", "avg_volume")


def box_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    band_pct: float = sideways.BAND_PCT,
    min_days: int = sideways.MIN_BOX_DAYS,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Find range-bound periods where each open is within `band_pct` of the coin's previous open."""
    regimes = sideways.detect_regimes(
        _read_coin_prices(spark, data_dir, assets), band_pct
    )
    return sideways.find_boxes(regimes, min_days).orderBy("asset", "box_start")


def box_breakouts(
    spark: SparkSession,
    data_dir: str,
    *,
    band_pct: float = sideways.BAND_PCT,
    min_days: int = sideways.MIN_BOX_DAYS,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Find breakouts from range-bound periods, with direction, volume ratio and forward return."""
    regimes = sideways.detect_regimes(
        _read_coin_prices(spark, data_dir, assets), band_pct
    )
    return sideways.find_breakouts(regimes, min_days)


def anchored_box_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    band_pct: float = sideways.BAND_PCT,
    min_days: int = sideways.MIN_BOX_DAYS,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Find periods that stay within `band_pct` of their first open, which excludes steady trends."""
    return sideways.find_anchored_boxes(
        _read_coin_prices(spark, data_dir, assets), band_pct, min_days
    )


def price_history_gaps(
    spark: SparkSession, data_dir: str, *, benchmark: str = settings.BENCHMARK
) -> DataFrame:
    """Find gaps in stored price histories, which incremental loads never backfill."""
    stocks = read_table(spark, data_dir, STOCK_DAILY)
    coin_gaps = trading_days.find_calendar_day_gaps(
        read_table(spark, data_dir, CRYPTO_DAILY)
    )
    stock_gaps = trading_days.find_trading_day_gaps(
        stocks, trading_days.get_benchmark_rows(stocks, benchmark)
    )
    return coin_gaps.select(F.lit(CRYPTO.name).alias("market"), "*").unionByName(
        stock_gaps.withColumn("market", F.lit(STOCK.name))
    )


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drawdowns and recovery dates from coin open prices and stock close prices."""
    coin_drawdowns, stock_drawdowns = (
        market_trends.compute_drawdowns(
            read_table(spark, data_dir, market.table), price_col
        ).select(F.lit(market.name).alias("market"), "*")
        for market, price_col in ((CRYPTO, "open_price"), (STOCK, "close_price"))
    )
    return coin_drawdowns.union(stock_drawdowns)


def crypto_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily market-cap-weighted index of all coins, with the largest coin's share."""
    return market_trends.compute_cap_weighted_index(
        read_table(spark, data_dir, CRYPTO_DAILY)
    )


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, *, tolerance_pct: int = 3
) -> DataFrame:
    """Detect stock splits in the stored prices and return split-adjusted price histories."""
    return adjust_for_splits(read_table(spark, data_dir, STOCK_DAILY), tolerance_pct)


def _read_coin_prices(
    spark: SparkSession, data_dir: str, assets: Sequence[str] | None
) -> DataFrame:
    return read_assets(spark, data_dir, CRYPTO_DAILY, assets)
