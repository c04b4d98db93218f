"""Forecast vintages: all the rows that were published for one asset at one time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.prices import BAND_PRICE_COLUMNS, percent_change
from pricewright.operators.increments import union_batches
from pricewright.operators.ordered import with_previous


def union_horizons(daily: DataFrame, bands: DataFrame) -> DataFrame:
    """Union daily forecasts (horizon 'day') and bands, with the central estimate as `price`."""
    key_cols = ["asset", "horizon", "target_date", "issued_at"]
    return union_batches(
        daily.withColumn("horizon", F.lit("day")).selectExpr(
            *key_cols, "close_price AS price"
        ),
        bands.filter(F.col("horizon").isin("month", "year")).selectExpr(
            *key_cols, "avg_price AS price", "min_price", "max_price"
        ),
    )


def get_latest_vintage(forecasts: DataFrame) -> DataFrame:
    """Return the rows of the latest vintage for each asset and horizon."""
    latest = forecasts.groupBy("asset", "horizon").agg(
        F.max("issued_at").alias("issued_at")
    )
    return forecasts.join(latest, latest.columns, "left_semi").select(
        *forecasts.columns
    )


def find_changed_vintages(bands: DataFrame) -> DataFrame:
    """Return the vintages that differ from the asset's previous one. Expects a single horizon."""
    sorted_bands = F.sort_array(
        F.collect_list(F.struct("target_date", *BAND_PRICE_COLUMNS))
    )
    vintages = bands.groupBy("asset", "issued_at").agg(sorted_bands.alias("bands"))
    return (
        with_previous(vintages, ["asset"], ["issued_at"], ["bands"])
        .filter(~F.col("bands").eqNullSafe(F.col("previous.bands")))
        .select("asset", "issued_at", F.inline("bands"))
    )


def drop_unchanged_yearly_vintages(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop incoming yearly vintages identical to the previous one, whether stored or incoming."""
    is_yearly = F.col("horizon") == "year"
    history = union_batches(stored, incoming).filter(is_yearly)
    deduped = history.select(
        "asset", "issued_at", "target_date", *BAND_PRICE_COLUMNS
    ).distinct()
    changed_keys = find_changed_vintages(deduped).select("asset", "issued_at")
    changed_yearly = incoming.filter(is_yearly).join(
        changed_keys, changed_keys.columns, "left_semi"
    )
    return incoming.filter(~is_yearly).unionByName(changed_yearly)


def find_revisions(daily: DataFrame) -> DataFrame:
    """Compare each daily forecast with the previous forecast for the same asset and target date."""
    forecasts = daily.select("asset", "target_date", "issued_at", "close_price")
    return (
        with_previous(
            forecasts, ["asset", "target_date"], ["issued_at"], ["close_price"]
        )
        .filter(F.isnotnull("previous"))
        .select(
            *forecasts.columns,
            F.col("previous.issued_at").alias("prev_issued_at"),
            F.col("previous.close_price").alias("prev_price"),
            percent_change("previous.close_price", "close_price").alias("revision_pct"),
        )
    )


def find_partial_publications(snapshots: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return row counts for publications missing their snapshot or any of the three horizons."""
    count_cols = {
        "snapshot_rows": "snapshot",
        "daily_rows": "day",
        "monthly_rows": "month",
        "yearly_rows": "year",
    }
    combined = forecasts.select("asset", "issued_at", "horizon").union(
        snapshots.select("asset", "issued_at", F.lit("snapshot"))
    )
    counts = combined.groupBy("asset", "issued_at").agg(
        *(
            F.count_if(F.col("horizon") == horizon).alias(name)
            for name, horizon in count_cols.items()
        )
    )
    return counts.filter(F.least(*count_cols) == 0)
