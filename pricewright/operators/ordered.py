"""Skew-resistant running aggregates over ordered groups.

A plain window sends a whole group to one task. Here rows are first partitioned into contiguous
ranges of similar size, so a hot key spans many ranges. The window runs within each range, and the
carry from a group's earlier ranges comes from a table with at most two rows per range. The input
rows are shuffled once. Keys must not be null; results then match those of a plain window.

Rows already partitioned by `with_ranges` on the same key and order keep their ranges, so chained
running aggregates share one shuffle and one sort.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import any_of, evaluate_once
from pricewright.session import get_shuffle_partitions
from pricewright.workspace import collect_to_local_df

# Session config key: the minimum number of rows for a range to justify its own task.
MIN_RANGE_ROWS = "spark.pricewright.minRangeRows"

_DEFAULT_MIN_RANGE_ROWS = 5_000
_RANGES_PER_PARTITION = 8


def with_running_sums(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each value within its group, including the current row."""
    return _with_running_aggregate(
        df, key, order_by, values, F.sum, _add_carry, Window.currentRow
    )


def with_running_max(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running maximum of each value within its group, including the current row."""
    return _with_running_aggregate(
        df, key, order_by, values, F.max, F.greatest, Window.currentRow
    )


def with_preceding_max(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the maximum of each value over the group's preceding rows; null for the first row."""
    return _with_running_aggregate(df, key, order_by, values, F.max, F.greatest, -1)


def with_previous(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `order_by` and `columns` from the group's preceding row."""
    return with_preceding_max(
        df, key, order_by, {"previous": F.struct(*order_by, *columns)}
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    *,
    event_time: str,
    event_id: str,
    state_time: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time; null if none exists.

    States and events are unioned into one timeline to avoid pairing events with superseded states.
    """
    state_columns = [name for name in states.columns if name not in (*key, state_time)]
    timeline = events.withColumn("at", F.col(event_time)).unionByName(
        states.select(
            *key,
            F.col(state_time).alias("at"),
            F.struct(state_time, *state_columns).alias("state"),
        ),
        allowMissingColumns=True,
    )
    # States have a null event ID, so they sort before events with the same timestamp.
    matched = with_running_max(
        timeline, key, ["at", event_id], {"latest": F.col("state")}
    )
    return matched.filter(F.isnull("state")).select(*events.columns, "latest.*")


def with_ranges(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Add `range_no`, which is non-decreasing in (key, order_by), and `is_split`.

    `is_split` flags groups that touch a range boundary; all others lie within one range. Boundaries
    are sampled at random, a few per shuffle partition. They only affect where a row is processed,
    and are collected once so that they stay the same across passes and task retries.
    Pass `n_rows`, an upper bound on the row count, to skip counting the rows.
    """
    spark = df.sparkSession
    total_rows = df.count() if n_rows is None else n_rows
    min_rows = int(spark.conf.get(MIN_RANGE_ROWS, str(_DEFAULT_MIN_RANGE_ROWS)))
    target_ranges = min(
        total_rows // min_rows, _RANGES_PER_PARTITION * get_shuffle_partitions(spark)
    )

    positioned_df = df.withColumns(
        {"position": F.struct(*key, *order_by), "range_no": F.lit(0)}
    )
    sample_df = collect_to_local_df(
        positioned_df.select("position").sample(
            target_ranges / max(total_rows, 1), seed=0
        )
    )
    boundaries = (
        sample_df.coalesce(1).agg(F.sort_array(F.collect_set("position"))).scalar()
    )

    # Binary search for the number of boundaries before the row.
    range_no = F.col("range_no")
    for power in reversed(range((2 * target_ranges).bit_length())):
        is_after_boundary = F.get(boundaries, range_no + (2**power - 1)) < F.col(
            "position"
        )
        positioned_df = positioned_df.withColumn(
            "range_no", range_no + F.when(is_after_boundary, 2**power).otherwise(0)
        )

    def has_same_key(boundary: Column) -> Column:
        return F.struct(*(boundary[name].alias(name) for name in key)) == F.struct(*key)

    is_split = has_same_key(F.get(boundaries, range_no - 1)) | has_same_key(
        F.get(boundaries, range_no)
    )
    ranged_df = positioned_df.select(
        *df.columns, evaluate_once(range_no).alias("range_no")
    )
    return ranged_df.withColumn("is_split", is_split)


def _with_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    range_key = [*key, "range_no"]
    if {"range_no", "is_split"} <= set(df.columns):
        # With `is_split` in the window key, later totals in the chain shuffle only split groups.
        ranged_df = df
        window_key = [*range_key, "is_split"]
    else:
        ranged_df = with_ranges(df, key, order_by)
        window_key = range_key
    frame_start = Window.unboundedPreceding
    range_window = (
        Window.partitionBy(*window_key)
        .orderBy(*order_by)
        .rowsBetween(frame_start, frame_end)
    )
    carry_window = (
        Window.partitionBy(*key).orderBy("range_no").rowsBetween(frame_start, -1)
    )

    range_totals = (
        ranged_df.filter("is_split")
        .groupBy(*range_key)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
    )
    preceding_totals = F.struct(
        *(aggregate(name).over(carry_window).alias(name) for name in values)
    )
    # Only a range's first group can span earlier ranges, so `range_no` suffices as the join key.
    is_continued = F.count("*").over(carry_window) > 0
    carry_df = (
        range_totals.withColumns(
            {"carried": preceding_totals, "is_continued": is_continued}
        )
        .filter("is_continued")
        .select("range_no", F.struct(*key).alias("carried_by"), "carried")
    )
    is_other_group = any_of(F.col(name) != F.col("carried_by")[name] for name in key)
    carried = F.when(~is_other_group, F.col("carried"))
    return (
        ranged_df.withColumns(
            {name: aggregate(v).over(range_window) for name, v in values.items()}
        )
        .join(F.broadcast(carry_df), "range_no", "left")
        .withColumns({name: combine(F.col(name), carried[name]) for name in values})
        .select(*df.columns, *values)
    )


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))
