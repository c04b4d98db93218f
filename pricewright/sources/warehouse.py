"""Manages the stored tables and quarantines used by the loads in one run."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.increments import filter_new_rows, with_audit_columns
from pricewright.schemas import TableSpec
from pricewright.sources.inputs import read_table_or_empty
from pricewright.sources.quarantine import Quarantine
from pricewright.sources.tables import StoredTable
from pricewright.workspace import resolve_output_folder


class Warehouse:
    """Context manager for the tables in `output_dir`. Each table supports one load at a time.

    A missing table is seeded from `data_dir`, or created empty. Seeding runs in a background thread
    while the load reads its input.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        load_time: datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = resolve_output_folder(spark, output_dir)
        self.load_time = load_time or datetime.now(timezone.utc)
        self._threads = ThreadPoolExecutor()
        self._given: dict[str, DataFrame] = {}
        self._openings: dict[str, Future] = {}
        self._copies: dict[str, Observation] = {}
        self._marks: dict[str, DataFrame] = {}
        # The (min, max) id range of the inputs being loaded, if known.
        self._input_ids: tuple[int, int] | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._threads.shutdown()
        for marks_df in self._marks.values():
            marks_df.unpersist()
        for future in () if exc_type else self._openings.values():
            future.result()

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a snapshot of the table. Later loads are not visible in it."""
        table = StoredTable(self.spark, self.folder, spec)
        if table.exists():
            return self.table(spec).read()
        self._open(table)
        return self._given[spec.name]

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table, blocking until seeding and compaction have finished."""
        table = StoredTable(self.spark, self.folder, spec)
        self._open(table).result()
        return table

    def marks(self, spec: TableSpec, column: str) -> DataFrame:
        """Return each asset's high-water `mark` for `column`, row count (`held`) and maximum `id`.

        The result is cached so that the next load can assign ids without rescanning the table.
        """
        aggregations = (
            F.max(column).alias("mark"),
            F.count("*").alias("held"),
            F.max("id").alias("id"),
        )
        self._marks[spec.name] = (
            self.read(spec).groupBy("asset").agg(*aggregations).persist()
        )
        return self._marks[spec.name]

    def stamped(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Add audit columns: ids above the table's maximum, and the load time."""
        ids_df = (
            self._marks[spec.name] if spec.name in self._marks else self._last_ids(spec)
        )
        return with_audit_columns(df, ids_df, self.load_time)

    def append(self, spec: TableSpec, df: DataFrame, source: str) -> DataFrame:
        """Append rows that already have audit columns and return them as written.

        `source` names the column that holds each row's input id.
        """
        appended_df = self.table(spec).append(df)
        if spec.name in self._marks:
            self._marks.pop(spec.name).unpersist()
        return appended_df

    def load(
        self, spec: TableSpec, df: DataFrame, source: str = "payload_id"
    ) -> DataFrame:
        return self.append(spec, self.stamped(spec, df), source)

    def load_missing(
        self, spec: TableSpec, df: DataFrame, source: str = "payload_id"
    ) -> DataFrame:
        """Load only the rows whose key is not already in the table."""
        return self.load(spec, filter_new_rows(df, self.read(spec), spec.key), source)

    def reject(
        self,
        name: str,
        *invalid_dfs: DataFrame,
        inputs: DataFrame | None = None,
        source: str = "payload_id",
    ) -> None:
        """Quarantine invalid rows and `inputs` that produced no rows. Both need a `reasons` column."""
        rejected_dfs = invalid_dfs if inputs is None else (inputs, *invalid_dfs)
        Quarantine(self.spark, self.folder, name, source).add(
            *rejected_dfs, id_range=self._input_ids
        )

    def _last_ids(self, spec: TableSpec) -> DataFrame:
        """Return a subset of the table's ids that includes the maximum.

        Every load assigns ids above all existing ones, so the maximum is in the last commit. If
        that commit is this run's seed copy, use the maximum observed while writing it.
        """
        table = self.table(spec)
        if spec.name in self._copies and table.log.current()[-1].full:
            max_id = F.lit(self._copies[spec.name].get["id"]).cast("bigint")
            return self.spark.range(1, numPartitions=1).select(max_id.alias("id"))
        return table.read_last_commit()

    def _open(self, table: StoredTable) -> Future:
        def seed_and_compact() -> None:
            if not table.exists():
                observation = self._copies[name] = Observation()
                table.create(
                    self._given[name].observe(observation, F.max("id").alias("id"))
                )
            table.fold()

        name = table.spec.name
        if name not in self._openings:
            self._given[name] = read_table_or_empty(
                self.spark, self.data_dir, table.spec
            )
            thread_target = inheritable_thread_target(self.spark)(seed_and_compact)
            self._openings[name] = self._threads.submit(thread_target)
        return self._openings[name]
