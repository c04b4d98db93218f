"""Stores rejected records with their rejection reasons so that a bad record never fails a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.increments import filter_new_rows, union_batches
from pricewright.schemas import TableSpec
from pricewright.sources.tables import StoredTable
from pricewright.workspace import cached

_COLUMNS = {"source_id": "bigint", "record": "string", "reasons": "array<string>"}


class Quarantine:
    """One kind of input's rejects, in `<folder>/quarantine/<name>`, each as a JSON record.

    `source_id` repeats the record's `id_column`: the payload, file or row that it came from.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, id_column: str = "payload_id"
    ):
        spec = TableSpec(name, _COLUMNS, key=("source_id", "record"))
        self.table = StoredTable(spark, f"{folder}/quarantine", spec)
        self.id_column = id_column

    def add(
        self, *rejected_dfs: DataFrame, id_range: tuple[int, int] | None = None
    ) -> None:
        """Quarantine rows of any schema with their `reasons`, skipping duplicates.

        Existing records are scanned only within the id range of the new rows. Pass an `id_range`
        that covers all new rows to avoid the extra pass that computes it.
        """
        self.table.fold()
        records_df = union_batches(*map(self._as_records, rejected_dfs)).distinct()
        if not self.table.exists():
            self.table.append(records_df)
        elif id_range:
            self._add_missing(records_df, *id_range)
        else:
            with cached(records_df):
                min_id, max_id = records_df.agg(
                    F.min("source_id"), F.max("source_id")
                ).first()
                self._add_missing(records_df, min_id, max_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _add_missing(
        self, records_df: DataFrame, min_id: int | None, max_id: int | None
    ) -> None:
        if min_id is not None:
            existing_df = self.read().filter(F.col("source_id").between(min_id, max_id))
            self.table.append(
                filter_new_rows(records_df, existing_df, self.table.spec.key)
            )

    def _as_records(self, rejected_df: DataFrame) -> DataFrame:
        record_struct = F.struct(
            *(name for name in rejected_df.columns if name != "reasons")
        )
        record_json = F.to_json(record_struct, {"timeZone": "UTC"})
        source_id = F.col(self.id_column).cast("bigint")
        return rejected_df.select(source_id, record_json, "reasons").toDF(*_COLUMNS)
