"""Audits of overlapping and conflicting data in provider responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import drop_last
from pricewright.functions.dates import utc_date
from pricewright.operators.responses import deduplicate_payloads
from pricewright.schemas import ARRIVAL_COLUMNS, STOCK

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def find_restated_bars(bars: DataFrame) -> DataFrame:
    """Find (asset, date) keys whose complete bars differ between payloads."""
    observation = F.struct(*ARRIVAL_COLUMNS, "close_price", "volume")
    versions = (
        bars.dropna(subset=["price_date", *STOCK.measures])
        .groupBy("asset", "price_date", *STOCK.measures)
        .agg(
            F.count("*").alias("n_payloads"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
        )
    )
    earliest, latest = F.min("first"), F.max("last")
    daily_stats = versions.groupBy("asset", "price_date").agg(
        F.sum("n_payloads").alias("n_payloads"),
        F.count("*").alias("n_versions"),
        earliest["close_price"].alias("first_close"),
        latest["close_price"].alias("last_close"),
        earliest["volume"].alias("first_volume"),
        latest["volume"].alias("last_volume"),
    )
    return daily_stats.filter(F.col("n_versions") > 1)


def estimate_feed_overlap(charts: DataFrame, bars: DataFrame) -> DataFrame:
    """Count received rows and estimate distinct (asset, date) keys per source and fetch date.

    A null `fetch_date` marks the source's total, merged from the daily sketches without a rescan.
    """
    metadata_cols = [
        "payload_id",
        "source",
        "asset_id",
        utc_date("fetched_at").alias("fetch_date"),
    ]
    responses = charts.select(
        *metadata_cols, drop_last("points.price_date").alias("days")
    ).union(bars.select(*metadata_cols, F.array_compact("bars.price_date")))
    daily_sketches = (
        deduplicate_payloads(responses)
        .withColumn("day", F.explode("days"))
        .groupBy("source", "fetch_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("asset_id", "day"), _SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    return daily_sketches.groupingSets(
        [["source", "fetch_date"], ["source"]], "source", "fetch_date"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"),
    )
