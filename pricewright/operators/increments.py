"""Incremental load helpers that identify new rows and prepare them for appending."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.skew import join_lookup


def union_batches(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    for batch in others:
        df = df.unionByName(batch, allowMissingColumns=True)
    return df


def marks(stored: DataFrame, col_name: str, alias: str = "mark") -> DataFrame:
    """Return each asset's high-water mark: the maximum stored value of `col_name`."""
    return stored.groupBy("asset").agg(F.max(col_name).alias(alias))


def with_incremental_start(
    payloads: DataFrame, high_water_marks: DataFrame, history_start: date | None = None
) -> DataFrame:
    """Add `first_wanted`, the day after the asset's high-water mark, to each payload.

    Assets with no stored rows default to `history_start`; null means no lower bound. Gaps before
    the high-water mark are not backfilled.
    """
    joined_df = join_lookup(
        payloads, high_water_marks.select("asset", "mark"), ["asset"], ["payload_id"]
    )
    start_date = F.coalesce(F.date_add("mark", 1), F.lit(history_start))
    return joined_df.withColumn("first_wanted", start_date).drop("mark")


def flag_new_publications(pages: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add `is_new`, which flags pages issued after their asset's high-water mark."""
    joined_df = join_lookup(
        pages, high_water_marks.select("asset", "mark"), ["asset"], ["payload_id"]
    )
    is_new = F.coalesce(F.col("issued_at") > F.col("mark"), F.isnotnull("issued_at"))
    return joined_df.select(*pages.columns, is_new.alias("is_new"))


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not already stored, including late-arriving rows."""
    return incoming.join(stored.select(*key_cols), list(key_cols), "left_anti").select(
        *incoming.columns
    )


def with_audit_columns(
    df: DataFrame, stored: DataFrame, load_time: datetime | None
) -> DataFrame:
    """Add the load time (default: now) and IDs above the stored maximum, increasing in sort order.

    Each partition assigns IDs from its own range, so they are not consecutive but require no
    shuffle and cannot collide when a task is retried.
    """
    max_id = stored.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return df.withColumns(
        {
            "id": max_id + 1 + F.monotonically_increasing_id(),
            "modified_at": F.lit(load_time or datetime.now(timezone.utc)),
        }
    )
