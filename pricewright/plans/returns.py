"""Monthly and annual crypto and stock returns, both absolute and relative to the benchmark."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import settings
from pricewright.functions.columns import as_double
from pricewright.functions.dates import year_month
from pricewright.operators import returns
from pricewright.operators.increments import union_batches
from pricewright.operators.symbols import get_watched_symbols
from pricewright.operators.trading_days import (
    PERIOD_MONTHS,
    get_benchmark_rows,
    build_trading_calendar,
)
from pricewright.schemas import CRYPTO_DAILY, MARKETS, STOCK, STOCK_DAILY, WATCHLISTS
from pricewright.session import map_concurrently
from pricewright.sources.inputs import read_assets, read_table
from pricewright.sources.named_tables import NamedTables
from pricewright.sources.tables import replace_table
from pricewright.workspace import resolve_output_folder

# Default reporting periods.
_FIRST_YEAR, _LAST_YEAR = 2020, 2026
_MONTHS_FROM = date(2013, 5, 1)
_MONTHS_TO = date(2023, 11, 30)
_REPORT_MONTHS = ("2023-04", "2023-05", "2023-10", "2023-11")
_FIRST_INDEX_YEAR = 2014


def trading_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = settings.BENCHMARK,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Derive the first and last trading day of every month and year from the benchmark."""
    benchmark_prices = get_benchmark_rows(
        read_table(spark, data_dir, STOCK_DAILY), benchmark
    )
    return union_batches(
        *(
            build_trading_calendar(benchmark_prices, period, as_of).select(
                F.lit(period).alias("period"), "*"
            )
            for period in PERIOD_MONTHS
        )
    )


def crypto_annual_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Write each coin's annual return, measured from one 1 January open to the next."""
    result = _with_year_column(
        _compute_crypto_returns(spark, data_dir, "year", assets).drop("end_date")
    )
    return replace_table(
        result, f"{resolve_output_folder(spark, output_dir)}/crypto_annual_returns"
    )


def crypto_monthly_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Write each coin's monthly return, measured from one first-of-month open to the next."""
    result = _with_month_column(
        _compute_crypto_returns(spark, data_dir, "month", assets).drop("end_date")
    )
    return replace_table(
        result, f"{resolve_output_folder(spark, output_dir)}/crypto_monthly_returns"
    )


def top_monthly_movers(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each month's best and worst coins by return."""
    return returns.find_top_movers(
        _compute_crypto_returns(spark, data_dir, "month"), places
    )


def stock_annual_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = _FIRST_YEAR,
    last_year: int = _LAST_YEAR,
    assets: Sequence[str] | None = None,
    benchmark: str = settings.BENCHMARK,
    listing_days: Mapping[str, date] = settings.LISTING_DAYS,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Write annual returns for watchlist stocks, from each year's first open to its last close.

    All years are written; the returned report is filtered to the requested years and assets.
    """
    stock_prices = read_table(spark, data_dir, STOCK_DAILY)
    watchlist = _read_watched_stocks(spark, data_dir)
    result = _with_year_column(
        _compute_stock_returns(
            stock_prices, watchlist, "year", benchmark, listing_days, as_of
        )
    )
    saved_returns = replace_table(
        result, f"{resolve_output_folder(spark, output_dir)}/stock_annual_returns"
    )
    return returns.filter_report(
        saved_returns, assets, (first_year, last_year)
    ).orderBy("asset", "year")


def stock_monthly_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = _MONTHS_FROM,
    end: date = _MONTHS_TO,
    report_months: Sequence[str] = _REPORT_MONTHS,
    assets: Sequence[str] | None = None,
    benchmark: str = settings.BENCHMARK,
    listing_days: Mapping[str, date] = settings.LISTING_DAYS,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Write monthly returns for watchlist stocks between `start` and `end`.

    Periods follow the benchmark's trading calendar. `in_report` flags months in `report_months`.
    """
    stock_prices = read_table(spark, data_dir, STOCK_DAILY).filter(
        F.col("price_date").between(start, end)
    )
    watchlist = _read_watched_stocks(spark, data_dir)
    result = _with_month_column(
        _compute_stock_returns(
            stock_prices, watchlist, "month", benchmark, listing_days, as_of
        )
    )
    saved_returns = replace_table(
        result, f"{resolve_output_folder(spark, output_dir)}/stock_monthly_returns"
    )
    return _flag_report_months(
        returns.filter_report(saved_returns, assets), report_months
    ).orderBy("asset", "month")


def index_annual_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = _FIRST_INDEX_YEAR,
    benchmark: str = settings.BENCHMARK,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Write the benchmark index's annual open, close and return."""
    result = _compute_annual_index_returns(
        read_table(spark, data_dir, STOCK_DAILY), first_year, benchmark, as_of
    )
    return replace_table(
        result, f"{resolve_output_folder(spark, output_dir)}/index_annual_returns"
    )


def crypto_vs_index_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = _FIRST_INDEX_YEAR,
    benchmark: str = settings.BENCHMARK,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Compare each coin's annual return with the index's. Also writes the index returns table."""
    index_returns = index_annual_returns(
        spark,
        data_dir,
        output_dir,
        first_year=first_year,
        benchmark=benchmark,
        as_of=as_of,
    )
    crypto_assets = read_table(spark, data_dir, CRYPTO_DAILY).select("asset").distinct()
    crypto_returns = _with_year_column(_compute_crypto_returns(spark, data_dir, "year"))
    return returns.compute_relative_performance(
        crypto_assets, crypto_returns, index_returns
    )


def return_tables_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_before: datetime | None = None,
    first_year: int = _FIRST_YEAR,
    last_year: int = _LAST_YEAR,
    start: date = _MONTHS_FROM,
    end: date = _MONTHS_TO,
    report_months: Sequence[str] = _REPORT_MONTHS,
    benchmark: str = settings.BENCHMARK,
    listing_days: Mapping[str, date] = settings.LISTING_DAYS,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Publish the return reports as named SQL tables and diff them against the previous version.

    Table names and options match the crypto, stock and index jobs. If `loaded_before` is set, only
    prices loaded before that time are used. Each crypto and stock return is classified as added,
    removed, restated (one of its prices changed) or same.
    """
    crypto_prices, stock_prices = (
        read_table(spark, data_dir, market.table) for market in MARKETS
    )
    if loaded_before:
        crypto_prices, stock_prices = (
            df.filter(df.modified_at < loaded_before)
            for df in (crypto_prices, stock_prices)
        )

    def compute_watchlist_returns(prices: DataFrame, period: str) -> DataFrame:
        watchlist = _read_watched_stocks(spark, data_dir)
        return _compute_stock_returns(
            prices, watchlist, period, benchmark, listing_days, as_of
        )

    monthly_returns = compute_watchlist_returns(
        stock_prices.filter(F.col("price_date").between(start, end)), "month"
    )
    reports = {
        "crypto_annual_returns": _with_year_column(
            returns.compute_open_to_open_returns(crypto_prices, "year")
        ),
        "crypto_monthly_returns": _with_month_column(
            returns.compute_open_to_open_returns(crypto_prices, "month")
        ),
        "stock_annual_returns": _with_year_column(
            compute_watchlist_returns(stock_prices, "year")
        ),
        "stock_monthly_returns": _flag_report_months(
            _with_month_column(monthly_returns), report_months
        ),
        "index_annual_returns": _compute_annual_index_returns(
            stock_prices, _FIRST_INDEX_YEAR, benchmark, as_of
        ),
    }
    tables = NamedTables(spark, resolve_output_folder(spark, output_dir))

    def refresh_table(name: str) -> DataFrame:
        previous_df = tables.attach(name)
        current_df = tables.publish(name, reports[name].drop("end_date"))
        changes = returns.diff_return_reports(
            current_df.limit(0) if previous_df is None else previous_df, current_df
        )
        if name == "stock_annual_returns":
            changes = changes.filter(
                F.year("period_start").between(first_year, last_year)
            )
        return changes.select(F.lit(name).alias("report"), "*")

    *changes, _index_changes = map_concurrently(spark, refresh_table, list(reports))
    return union_batches(*changes)


def index_sensitivity(
    spark: SparkSession, data_dir: str, *, benchmark: str = settings.BENCHMARK
) -> DataFrame:
    """Compute the annual sensitivity of each coin and stock to the benchmark index."""
    prices = union_batches(
        *(
            read_table(spark, data_dir, market.table).select(
                F.lit(market.name).alias("market"),
                "asset",
                "price_date",
                as_double("open_price"),
            )
            for market in MARKETS
        )
    )
    benchmark_prices = get_benchmark_rows(
        read_table(spark, data_dir, STOCK_DAILY), benchmark
    )
    return returns.compute_benchmark_sensitivity(prices, benchmark_prices)


def _compute_crypto_returns(
    spark: SparkSession, data_dir: str, period: str, assets: Sequence[str] | None = None
) -> DataFrame:
    return returns.compute_open_to_open_returns(
        read_assets(spark, data_dir, CRYPTO_DAILY, assets), period
    )


def _compute_stock_returns(
    stocks: DataFrame,
    watchlist: DataFrame,
    period: str,
    benchmark: str,
    listing_days: Mapping[str, date],
    as_of: datetime,
) -> DataFrame:
    periods = build_trading_calendar(
        get_benchmark_rows(stocks, benchmark), period, as_of
    )
    boundary_prices = returns.get_boundary_prices(
        stocks, watchlist, periods, period, listing_days
    )
    return returns.compute_open_to_close_returns(boundary_prices)


def _compute_annual_index_returns(
    stocks: DataFrame, first_year: int, benchmark: str, as_of: datetime
) -> DataFrame:
    benchmark_prices = get_benchmark_rows(stocks, benchmark).filter(
        F.col("price_date") >= date(first_year, 1, 1)
    )
    benchmark_asset = benchmark_prices.select("asset").distinct()
    return _with_year_column(
        _compute_stock_returns(
            benchmark_prices, benchmark_asset, "year", benchmark, {}, as_of
        )
    )


def _flag_report_months(months: DataFrame, report_months: Sequence[str]) -> DataFrame:
    return months.withColumn("in_report", year_month("month").isin(list(report_months)))


def _read_watched_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_watched_symbols(read_table(spark, data_dir, WATCHLISTS), STOCK)


def _with_year_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("period_start", "year").withColumn(
        "year", F.year("year")
    )


def _with_month_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("period_start", "month")
