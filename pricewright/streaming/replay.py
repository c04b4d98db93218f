"""Replays stored tables as streams to backfill a streaming job's tables."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.operators.increments import filter_new_rows
from pricewright.sources import files
from pricewright.sources.commits import CommitLog
from pricewright.streaming.flow import StreamingFlow

DEFAULT_NUM_DELIVERIES = 3


def replay(
    df: DataFrame,
    id_column: str,
    arrival_order: Column,
    build_flow: Callable[[DataFrame], StreamingFlow],
    folder: str,
    num_deliveries: int,
) -> None:
    """Replay a table through a streaming job in deliveries, by ascending numeric `arrival_order`.

    A delivery may contain many files. They are moved into the source folder at the end of a batch,
    while the stream is not listing files, so it never sees a row before an earlier one. Calling this
    again with the same `folder` resumes an interrupted replay and then delivers rows with new ids.
    """
    spark = df.sparkSession
    inbox_dir = f"{folder}/inbox"
    staging_log = CommitLog(spark, f"{folder}/staging")
    files.make_folder(spark, inbox_dir)
    _stage_deliveries(
        _filter_unseen_rows(df, id_column, staging_log, inbox_dir),
        arrival_order,
        staging_log,
        num_deliveries,
    )
    pending_dirs = iter(staging_log.locations())

    def deliver_next() -> None:
        # Use a unique target each time so that the rest of an interrupted move can be retried.
        if delivery_dir := next(pending_dirs, None):
            files.move(spark, delivery_dir, f"{inbox_dir}/{uuid.uuid4().hex}")

    def write_and_deliver(batch_df: DataFrame, label: str) -> None:
        flow.write_batch(batch_df, label)
        deliver_next()

    flow = build_flow(
        spark.readStream.schema(df.schema).parquet(inbox_dir, recursiveFileLookup=True)
    )
    deliver_next()
    query = (
        StreamingFlow(flow.rows, write_and_deliver)
        .writer(f"{folder}/checkpoint")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _filter_unseen_rows(
    df: DataFrame, id_column: str, staging_log: CommitLog, inbox_dir: str
) -> DataFrame:
    if not staging_log.recover():
        return df
    reader = df.sparkSession.read.schema(df.schema)
    seen_df = reader.parquet(
        inbox_dir, *staging_log.locations(), recursiveFileLookup=True
    )
    return filter_new_rows(df, seen_df, [id_column])


def _stage_deliveries(
    df: DataFrame, arrival_order: Column, staging_log: CommitLog, num_deliveries: int
) -> None:
    """Write one partition per delivery, named to sort after any pending deliveries."""
    commit = staging_log.begin(since=0)
    quantiles = [(i + 1) / num_deliveries for i in range(num_deliveries)]
    upper_bounds = df.agg(F.percentile_approx(arrival_order, quantiles)).scalar()
    above_bound_flags = (
        (arrival_order > upper_bounds[i]).cast("int") for i in range(num_deliveries - 1)
    )
    delivery_name = F.concat(
        F.lit(f"{commit.number:010d}-"),
        F.lpad(sum(above_bound_flags, F.lit(0)), 6, "0"),
    )
    with staging_log.committing(commit) as folder:
        df.withColumn("delivery", delivery_name).write.partitionBy("delivery").parquet(
            folder
        )
