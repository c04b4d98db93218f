"""Streams that emit only the events that advance an asset's high-water mark.

The marks are stored in a table rather than in keyed streaming state, which would send all of a
batch's rows for a hot key to a single task, in no particular order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.dedupe import keep_first, keep_last
from pricewright.operators.increments import union_batches
from pricewright.operators.ordered import with_preceding_max
from pricewright.schemas import ARRIVAL_COLUMNS, TableSpec
from pricewright.streaming.flow import StreamingFlow
from pricewright.streaming.sinks import AppendSink, UpsertSink
from pricewright.workspace import cached

Transformation = Callable[[DataFrame], DataFrame]


def build_high_water_mark_flow(
    events_df: DataFrame,
    initial_marks_df: DataFrame,
    transform: Transformation,
    sink: AppendSink,
    folder: str,
) -> StreamingFlow:
    """Apply `transform` to events that advance their asset's high-water mark and append to `sink`.

    Events have `asset`, the arrival columns and `level`. Marks have `asset`, `level` and any other
    event columns to retain, and are initialized from `initial_marks_df`. `transform` receives each
    event's previous mark in the `passed` struct.
    """
    mark_columns = dict(initial_marks_df.dtypes)
    spec = TableSpec(f"{sink.spec.name}_marks", mark_columns, key=("asset",))
    marks_sink = UpsertSink(initial_marks_df.sparkSession, folder, spec)
    marks_sink.create(initial_marks_df)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if marks_sink.holds(label):
            return
        with cached(
            keep_first(batch_df, ["asset", "level"], ARRIVAL_COLUMNS)
        ) as deduped_df:
            with cached(
                _filter_advancing_events(deduped_df, marks_sink.read())
            ) as advancing_df:
                # Commit the marks last so that a retry of an incomplete batch still sees the old ones.
                sink.write(transform(advancing_df), label)
                marks_sink.write(
                    keep_last(advancing_df.select(*mark_columns), spec.key, ["level"]),
                    label,
                )

    return StreamingFlow(events_df, process_batch)


def _filter_advancing_events(events_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Return the events whose level exceeds every earlier level for their asset.

    Stored marks have null arrival columns, so they sort before all events.
    """
    mark = F.struct(
        "level", *(name for name in marks_df.columns if name not in ("asset", "level"))
    )
    # Break ties on level in favor of the stored mark, since it arrived before the event.
    rank_key = F.struct(
        "level", F.isnull("payload_id").alias("is_mark"), mark.alias("mark")
    )
    timeline_df = with_preceding_max(
        union_batches(events_df, marks_df),
        ["asset"],
        ARRIVAL_COLUMNS,
        {"best": rank_key},
    )
    exceeds_mark = F.isnull("best") | (F.col("level") > F.col("best.level"))
    return timeline_df.filter(F.isnotnull("payload_id") & exceeds_mark).select(
        *events_df.columns, F.col("best.mark").alias("passed")
    )
