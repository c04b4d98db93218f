"""The common abstraction for streaming jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class StreamingFlow(NamedTuple):
    """A streaming DataFrame and the idempotent function that writes each micro-batch.

    The function also receives a unique batch label, which repeats only when Spark retries that batch.
    """

    rows: DataFrame
    write_batch: Callable[[DataFrame, str], None]

    def writer(self, checkpoint_dir: str) -> DataStreamWriter:
        """Return a writer that resumes from `checkpoint_dir`. The caller sets a trigger and starts it."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(
            self._write_labelled
        )
        return writer.option("checkpointLocation", checkpoint_dir)

    def _write_labelled(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch with the query id in its label, as batch ids reset with each new checkpoint."""
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.write_batch(batch_df, f"{query_id}.{batch_id}")
