"""Long-term trends in daily prices: drawdowns and a market-cap-weighted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import as_double
from pricewright.operators.series import date_window, cumulative_window


def compute_drawdowns(prices: DataFrame, price_column: str) -> DataFrame:
    """Return one row per period below an asset's running peak, using only positive prices."""
    price = F.col("price")
    price_point = F.struct("price", "price_date")
    # Tied peaks resolve to the latest date, which is the row just before the drawdown starts.
    daily_prices = (
        prices.select("asset", "price_date", F.col(price_column).alias("price"))
        .filter(price > 0)
        .withColumn("peak", F.max(price_point).over(cumulative_window()))
        .withColumn("next_date", F.lead("price_date").over(date_window()))
    )
    drawdowns = (
        daily_prices.filter(price < F.col("peak.price"))
        .groupBy("asset", "peak")
        .agg(
            F.min(price_point).alias("trough"),
            F.max(F.struct("price_date", "next_date")).alias("last"),
        )
    )
    peak, trough = (
        F.col(f"{name}.price").cast("double") for name in ("peak", "trough")
    )
    end_date = F.coalesce("last.next_date", "last.price_date")
    return drawdowns.select(
        "asset",
        F.col("peak.price_date").alias("peak_date"),
        peak.alias("peak_price"),
        F.col("trough.price_date").alias("trough_date"),
        trough.alias("trough_price"),
        ((trough / peak - 1) * 100).alias("depth_pct"),
        F.col("last.next_date").alias("recovery_date"),
        F.date_diff(end_date, "peak.price_date").alias("n_days"),
    )


def compute_cap_weighted_index(
    prices: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a chain-linked index of daily price ratios, weighted by previous-day market cap.

    Only coins priced on both days contribute, so coins entering or leaving do not move the index
    level. The final unpartitioned window processes only one row per date.
    """
    valid_prices = prices.filter("open_price > 0 AND market_cap > 0")
    quote = F.struct("price_date", as_double("open_price"), as_double("market_cap"))
    is_consecutive_day = F.date_diff("price_date", "before.price_date") == 1
    weight = F.when(is_consecutive_day, F.col("before.market_cap"))
    price_ratio = F.col("open_price") / F.col("before.open_price")
    market_cap = F.col("market_cap").cast("double")
    # Negating a 38-digit decimal would round it, so use the nines' complement to sort descending.
    cap_digits = F.to_char("market_cap", F.lit(f"{'0' * 20}.{'0' * 18}"))
    descending_cap_key = F.translate(cap_digits, "0123456789", "9876543210")
    daily_stats = (
        valid_prices.withColumn("before", F.lag(quote).over(date_window()))
        .groupBy("price_date")
        .agg(
            F.count("*").alias("n_coins"),
            F.sum(market_cap).alias("total_cap"),
            F.min(F.struct(descending_cap_key, "asset"))["asset"].alias("top_asset"),
            (F.max(market_cap) / F.sum(market_cap) * 100).alias("top_share_pct"),
            F.count(weight).alias("n_members"),
            (F.sum(price_ratio * weight) / F.sum(weight)).alias("growth"),
        )
    )
    cumulative_growth = F.product(F.coalesce("growth", F.lit(1.0))).over(
        Window.orderBy("price_date")
    )
    return daily_stats.withColumn("index_level", base_level * cumulative_growth)
