"""Parquet table storage: append-only tables for loads and full overwrites for reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.increments import filter_new_rows, with_audit_columns
from pricewright.schemas import TableSpec
from pricewright.sources.commits import Commit, CommitLog, select_commits_to_compact
from pricewright.sources.inputs import create_empty_df, read_table_or_empty


class StoredTable:
    """An append-only table in `<folder>/<table name>`. Every append is atomic."""

    fan_in = 16

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.log = CommitLog(spark, f"{folder}/{spec.name}")

    def exists(self) -> bool:
        return bool(self.log.current())

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self._commit(df, self.log.begin(full=True))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in it."""
        return self._content(self._versions())

    def read_last_commit(self) -> DataFrame:
        """Return the rows of the latest commit, including any earlier commits compacted into it."""
        return self._content(self._versions(self.log.current()[-1:]))

    def append(self, df: DataFrame) -> DataFrame:
        """Append the rows and return them as written. Empty input creates no file or commit."""
        commit = self.log.begin()
        tagged_df = df.select(*self.spec.columns, F.lit(commit.name).alias("commit"))
        with self.log.committing(commit) as folder:
            tagged_df.write.partitionBy("commit").parquet(folder)
        return self._versions([commit]).drop("commit")

    def load(self, df: DataFrame, load_time: datetime | None = None) -> DataFrame:
        """Append the rows with audit columns: ids above the table's maximum, and the load time."""
        return self.append(with_audit_columns(df, self.read(), load_time))

    def load_missing(
        self, df: DataFrame, load_time: datetime | None = None
    ) -> DataFrame:
        """Load only the rows whose key is not already in the table."""
        return self.load(filter_new_rows(df, self.read(), self.spec.key), load_time)

    def fold(self) -> None:
        """Compact consecutive small commits. This may delete files that earlier reads reference."""
        while commits := select_commits_to_compact(self.log.recover(), self.fan_in):
            compacted_commit = self.log.begin(
                since=commits[0].since, label=commits[-1].label
            )
            self._commit(self._content(self._versions(commits)), compacted_commit)

    def _commit(self, df: DataFrame, commit: Commit) -> None:
        with self.log.committing(commit) as folder:
            df.select(*self.spec.columns).write.parquet(f"{folder}/{commit.entry}")

    def _versions(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits (default: all) with a `commit` column that sorts chronologically."""

        def scan(base_path: str, paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(f"{self.spec.ddl}, commit string")
            return reader.option("basePath", base_path).parquet(*paths)

        df = self.log.read(scan, commits and [commit.entry for commit in commits])
        if df is None:
            return create_empty_df(
                self.spark, {**self.spec.columns, "commit": "string"}
            )
        return df

    def _content(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.drop("commit")


class IdempotentTable(StoredTable):
    """A table that uses commit labels as idempotency keys, so retrying the last write is a no-op."""

    def last_label(self) -> str:
        return "".join(commit.label for commit in self.log.recover()[-1:])

    def holds(self, label: str) -> bool:
        return any(commit.label == label for commit in self.log.recover())

    def write(self, df: DataFrame, label: str) -> None:
        if not self.holds(label):
            self._commit(df, self.log.begin(label=label))
        self.fold()


def get_or_create_table(
    spark: SparkSession, data_dir: str, folder: str, spec: TableSpec
) -> StoredTable:
    """Return the table in the output folder, creating it from the input (or empty) if missing."""
    table = StoredTable(spark, folder, spec)
    table.create(read_table_or_empty(spark, data_dir, spec))
    table.fold()
    return table


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with `df` and return the rows as written.

    The old data is kept until the new data is written. See `sources.commits` for what readers see
    during the swap.
    """
    log = CommitLog(df.sparkSession, path)
    with log.committing(log.begin(full=True)) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(*log.locations())


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a table written by a load or a report."""
    locations = CommitLog(spark, path).locations()
    if not locations:
        raise FileNotFoundError(f"No table has been written to {path}")
    return spark.read.parquet(*locations)
