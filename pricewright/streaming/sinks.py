"""Idempotent table sinks that give micro-batches exactly-once writes.

On restart, Spark replays the batch that was in progress when the stream stopped. Each commit is
tagged with its batch label, so a sink can detect batches it has already committed. Small commits
are compacted as they accumulate, which keeps the per-batch cost constant over the stream's life.
"""

from pyspark.sql import Column, DataFrame

from pricewright.operators.dedupe import keep_last
from pricewright.sources.tables import IdempotentTable


class AppendSink(IdempotentTable):
    """A sink that appends each batch to the table in `<folder>/<table name>`."""


class UpsertSink(AppendSink):
    """A sink that upserts each batch by key.

    Uses merge-on-read: a batch writes only changed rows, and readers take the latest row per key.
    """

    def write(self, df: DataFrame, label: str) -> None:
        if self.holds(label):
            # An upstream stateful query only commits its state if its output is consumed.
            df.write.format("noop").mode("append").save()
        super().write(df, label)

    def read_where(self, condition: Column) -> DataFrame:
        """Return the latest matching version per key, pushing the filter down to the scan."""
        return self._content(self._versions().filter(condition))

    def _content(self, versions: DataFrame) -> DataFrame:
        return keep_last(versions, self.spec.key, ["commit"]).drop("commit")
