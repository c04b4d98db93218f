"""A landing folder of plain files, and the manifest that accounts for every one of them.

    <landing_dir>/chart/<coin id>/…      bars/<symbol>/…      JSON responses
    <landing_dir>/blog/<asset>/…         rating/<asset>/…     forecast pages
    <landing_dir>/csv/<asset>/…                               forecast vintages as CSV
    <landing_dir>/sheets/<asset>/…                            a whole trade worksheet as CSV
    <landing_dir>/watchlists/stock/…                          JSON if so named, else with commas

An asset's folder name may be percent-encoded, and below it files may have any name and subfolder.
A file is known by its path, size and modification time, so one that is saved again arrives again.

It arrives at its modification time, unless a table of receipts says otherwise. That has the `path`
inside the landing folder and any of `arrived_at`, `source_id` (the sender's number, which orders
equal times) and `asset` (for a name that a folder cannot bear).
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.dedupe import keep_last
from pricewright.operators.increments import (
    filter_new_rows,
    with_audit_columns,
    union_batches,
)
from pricewright.schemas import TableSpec, to_ddl
from pricewright.sources import files
from pricewright.sources.inputs import create_empty_df
from pricewright.sources.tables import IdempotentTable, StoredTable
from pricewright.sources.task_files import list_files
from pricewright.workspace import Scratch

# Maps each top-level folder to its file kind.
FILE_KINDS = {
    "chart": "chart",
    "bars": "bars",
    "blog": "blog",
    "rating": "rating",
    "csv": "forecast",
    "sheets": "sheet",
    "watchlists": "watchlist",
}

RECEIPT_COLUMNS = {
    "path": "string",
    "arrived_at": "timestamp",
    "source_id": "bigint",
    "asset": "string",
}

_FILE_COLUMNS = {"path": "string", "size_bytes": "bigint", "written_at": "timestamp"}
_CLAIM_COLUMNS = {
    "id": "bigint",
    "run_no": "int",
    "kind": "string",
    **_FILE_COLUMNS,
    **RECEIPT_COLUMNS,
}
_CLAIMS_SPEC = TableSpec(
    "claims", {**_CLAIM_COLUMNS, "modified_at": "timestamp"}, key=tuple(_FILE_COLUMNS)
)
_ROWS_ADDED_COLUMNS = {"id": "bigint", "run_no": "int", "rows_added": "bigint"}
MANIFEST = TableSpec(
    "landing_manifest",
    {
        **_CLAIMS_SPEC.columns,
        "status": "string",
        "reason": "string",
        "rows_added": "bigint",
    },
    key=("id",),
)


class Run(NamedTuple):
    """The files claimed by one run, with ids assigned in arrival order."""

    number: int
    files: DataFrame


class Admission(NamedTuple):
    """Controls which files a run claims. By default, only files that no earlier run has claimed.

    A file modified after the load time minus `quiet_seconds` may still be incomplete and is
    deferred to a later run. A file whose latest manifest entry has a reason in `retry` is claimed
    again and gets an additional entry.
    """

    quiet_seconds: float | None = None
    retry: Sequence[str] = ()


class Manifest:
    """The table `<folder>/landing_manifest`, with one row per settled file.

    A run first claims its files, notes what they bring to a table before it appends that, and
    settles them last. Each step is recorded once, in `<folder>/landing_runs`. A run that was
    stopped is therefore repeated with the very same files and ends with the very same entries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._journal = f"{folder}/landing_runs"
        self._claims = IdempotentTable(spark, self._journal, _CLAIMS_SPEC)
        self._settled = IdempotentTable(spark, folder, MANIFEST)

    def read(self) -> DataFrame:
        return self._settled.read()

    def unsettled_run(self) -> Run | None:
        run_number = _get_last_run_number(self._claims)
        if run_number == _get_last_run_number(self._settled):
            return None
        return Run(
            run_number, self._claims.read().filter(F.col("run_no") == run_number)
        )

    def claim(
        self,
        landing_dir: str,
        receipts_path: str | None,
        load_time: datetime,
        policy: Admission = Admission(),
    ) -> Run | None:
        """Start a run with the files the policy admits. Only the first run may be empty.

        The folder is listed on the executors, without opening any files.
        """
        if not files.exists(self.spark, landing_dir):
            raise FileNotFoundError(f"There is no landing folder {landing_dir}")
        run_number = _get_last_run_number(self._claims) + 1
        with Scratch(self.spark) as scratch:
            # Split by kind, asset and subfolder so that an asset with many files is listed in parallel.
            files_df = list_files(self.spark, landing_dir, levels=3)
            if policy.quiet_seconds is not None:
                cutoff_time = load_time - timedelta(seconds=policy.quiet_seconds)
                files_df = files_df.filter(F.col("written_at") <= cutoff_time)
            new_files_df = scratch.store(
                filter_new_rows(files_df, self._closed(policy.retry), _CLAIMS_SPEC.key)
            )
            if run_number > 1 and new_files_df.isEmpty():
                return None
            # Sort by length before path so that numbered files order naturally: 9.csv before 10.csv.
            sorted_df = _add_file_metadata(
                new_files_df, self._receipts(receipts_path)
            ).orderBy("arrived_at", "source_id", F.length("path"), "path")
            claims_df = with_audit_columns(sorted_df, self._claims.read(), load_time)
            self._claims.write(
                claims_df.withColumn("run_no", F.lit(run_number)), str(run_number)
            )
        return self.unsettled_run()

    def note_gains(self, run: Run, table_name: str, file_ids_df: DataFrame) -> None:
        """Record per-file row counts for a pending append, given each row's source file `id`."""
        counts_table = self._gains(table_name)
        counts_table.fold()
        counts_df = (
            file_ids_df.groupBy("id", F.lit(run.number).alias("run_no"))
            .count()
            .toDF(*_ROWS_ADDED_COLUMNS)
        )
        counts_table.append(
            filter_new_rows(
                counts_df,
                counts_table.read().filter(F.col("run_no") == run.number),
                ["id"],
            )
        )

    def settle(self, run: Run, not_loaded_df: DataFrame) -> None:
        """Write the run's manifest entries: 'loaded', or the `status` and `reason` given per `id`."""
        table_names = files.list_children(self.spark, f"{self._journal}/gains")
        counts_df = union_batches(
            create_empty_df(self.spark, _ROWS_ADDED_COLUMNS),
            *(self._gains(t).read() for t in table_names),
        )
        totals_df = (
            counts_df.filter(F.col("run_no") == run.number)
            .groupBy("id")
            .sum("rows_added")
        )
        entries_df = (
            run.files.join(not_loaded_df, "id", "left")
            .join(totals_df.toDF("id", "rows_added"), "id", "left")
            .fillna({"status": "loaded", "rows_added": 0})
        )
        self._settled.write(entries_df, str(run.number))

    def _closed(self, retry_reasons: Sequence[str]) -> DataFrame:
        """Return the claimed files that are not eligible for a retry."""
        if not retry_reasons:
            return self._claims.read()
        latest_df = keep_last(self.read(), _CLAIMS_SPEC.key, ["id"])
        return filter_new_rows(
            self._claims.read(),
            latest_df.filter(latest_df.reason.isin(*retry_reasons)),
            _CLAIMS_SPEC.key,
        )

    def _gains(self, table_name: str) -> StoredTable:
        spec = TableSpec(table_name, _ROWS_ADDED_COLUMNS, key=("id",))
        return StoredTable(self.spark, f"{self._journal}/gains", spec)

    def _receipts(self, path: str | None) -> DataFrame:
        if path is None:
            return create_empty_df(self.spark, RECEIPT_COLUMNS)
        receipts_df = self.spark.read.schema(to_ddl(RECEIPT_COLUMNS)).parquet(path)
        return keep_last(receipts_df, ["path"], ["arrived_at", "source_id", "asset"])


def _get_last_run_number(table: IdempotentTable) -> int:
    return int(table.last_label() or 0)


def _add_file_metadata(files_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Add each file's receipt columns, `asset` and `kind`, or null where they cannot be derived."""
    kind_dir, asset_dir = (
        F.regexp_extract("path", "^([^/]*)/([^/]*)/", group) for group in (1, 2)
    )
    decoded_asset = F.try_url_decode(F.replace(asset_dir, F.lit("+"), F.lit("%2B")))
    kind = F.map_from_arrays(F.lit(list(FILE_KINDS)), F.lit(list(FILE_KINDS.values())))[
        kind_dir
    ]
    return files_df.join(receipts_df, "path", "left").withColumns(
        {
            "kind": F.when((kind != "watchlist") | (asset_dir == "stock"), kind),
            "asset": F.coalesce(
                "asset", F.nullif(F.coalesce(decoded_asset, asset_dir), F.lit(""))
            ),
            "arrived_at": F.coalesce("arrived_at", "written_at"),
        }
    )
