"""Day-to-day price changes and their distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import as_double
from pricewright.functions.prices import (
    BUCKET_EDGES,
    LARGE_MOVE_PCT,
    change_bucket,
    percent_change,
)
from pricewright.operators.series import date_window


def compute_price_changes(
    prices: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Compute the percent change in open price from each asset's previous row, ignoring date gaps."""
    return (
        prices.select("asset", "price_date", as_double("open_price"))
        .withColumn("prev_price", F.lag("open_price").over(date_window()))
        .withColumn("change_pct", percent_change("prev_price", "open_price"))
        .withColumn("bucket", change_bucket("change_pct", edges))
    )


def compute_change_stats(changes: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of signed and absolute changes per asset."""
    measures = {"change": F.col("change_pct"), "abs_change": F.abs("change_pct")}
    agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max}
    return changes.groupBy("asset").agg(
        F.count("change_pct").alias("n_changes"),
        *(
            agg_func(value).alias(f"{prefix}_{name}")
            for name, value in measures.items()
            for prefix, agg_func in agg_funcs.items()
        ),
    )


def compute_change_histogram(changes: DataFrame) -> DataFrame:
    """Compute row counts and percentages per asset and bucket. Totals include the null bucket."""
    counts = changes.groupBy("asset", "bucket").agg(F.count("*").alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("asset"))
    return counts.withColumn("pct", F.col("cnt") / total * 100)


def find_large_moves(
    changes: DataFrame, threshold_pct: int = LARGE_MOVE_PCT
) -> DataFrame:
    """Return moves in buckets beyond the threshold, each with the prior one in the same direction."""
    bucket = F.col("bucket")
    direction = F.when(bucket > threshold_pct, "up").when(
        bucket <= -threshold_pct, "down"
    )
    moves = changes.select(
        "asset",
        "price_date",
        direction.alias("direction"),
        "open_price",
        "change_pct",
        "bucket",
    ).filter(F.isnotnull("direction"))
    direction_window = date_window("direction")
    return moves.select(
        "*",
        F.lag("price_date").over(direction_window).alias("prev_date"),
        F.lag("bucket").over(direction_window).alias("prev_bucket"),
    ).withColumn("n_days", F.datediff("price_date", "prev_date"))
