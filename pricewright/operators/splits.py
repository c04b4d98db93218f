"""Stock split adjustment, inferred from overnight jumps by an integer factor in unadjusted bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def adjust_for_splits(
    bars: DataFrame, tolerance_pct: int = 3, min_price: int = 1
) -> DataFrame:
    """Back-adjust each stock's daily bars to the share basis of its latest bar.

    A split is detected when a bar's open and the previous close differ by an integer factor of two
    or more, within `tolerance_pct`, and the higher price is at least `min_price`; below that, one
    tick can double a price. Indexes never split. `split_ratio` is new shares per old share, and
    `factor` is the product of all later ratios. Prices are compared as stored, without rounding.
    """
    newest_first = Window.partitionBy("asset").orderBy(F.desc("price_date"))
    later_bars = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    high = F.greatest("open_price", "last_close")
    low = F.least("open_price", "last_close")
    remainder = F.try_mod(high, low)
    nearest_multiple = high - remainder + F.when(2 * remainder >= low, low).otherwise(0)
    is_split = (
        ~F.col("asset").startswith("^")
        & (low > 0)
        & (high >= min_price)
        & (nearest_multiple >= 2 * low)
        & (100 * F.abs(high - nearest_multiple) <= tolerance_pct * nearest_multiple)
    )
    multiplier = F.rint(nearest_multiple.cast("double") / low.cast("double"))
    ratio = F.when(
        is_split,
        F.when(F.col("open_price") == low, multiplier).otherwise(1 / multiplier),
    )
    return (
        bars.withColumn("last_close", F.lead("close_price").over(newest_first))
        .withColumn("split_ratio", ratio.otherwise(1.0))
        .withColumn(
            "factor", F.coalesce(F.product("split_ratio").over(later_bars), F.lit(1.0))
        )
        .select(
            *("asset", "price_date", "split_ratio", "factor"),
            *(F.try_divide(name, "factor").alias(name) for name in BAR_PRICE_COLUMNS),
            (F.col("volume") * F.col("factor")).alias("volume"),
        )
    )
