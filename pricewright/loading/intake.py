"""Loading the files that have newly arrived in a landing folder; see `sources.landing`."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricewright.loading import loaders
from pricewright.operators import ledger_files
from pricewright.operators.increments import union_batches
from pricewright.schemas import (
    FORECAST_PAYLOADS,
    LEDGER_FILES,
    PRICE_PAYLOADS,
    WATCHLISTS,
    TableSpec,
)
from pricewright.session import map_concurrently
from pricewright.sources.file_text import TextDecoder
from pricewright.sources.landing import Admission, Manifest, Run
from pricewright.sources.task_files import with_content
from pricewright.sources.warehouse import Warehouse
from pricewright.workspace import Scratch, cached

# Each file is read into a single value, and Spark limits values to 2 GB.
MAX_FILE_BYTES = 1 << 30

_PAYLOAD_EXPRS = (
    "id",
    "substring_index(path, '/', 1)",
    "asset",
    "arrived_at",
    "200",
    "body",
)
_FILE_FORMAT_EXPR = "IF(path ILIKE '%.json', 'json', 'text')"
# Maps each file kind to its input table and the expressions that build a row of that table.
_ROW_MAPPINGS = {
    **dict.fromkeys(("chart", "bars"), (PRICE_PAYLOADS, _PAYLOAD_EXPRS)),
    **dict.fromkeys(
        ("blog", "rating", "forecast"), (FORECAST_PAYLOADS, _PAYLOAD_EXPRS)
    ),
    "sheet": (LEDGER_FILES, ("id", "asset", "arrived_at", "body")),
    "watchlist": (
        WATCHLISTS,
        ("id", "'stock'", _FILE_FORMAT_EXPR, r"btrim(body, '\r\n')"),
    ),
}
# Groups load concurrently. Blog and forecast files run sequentially, as both write daily forecasts.
_SOURCE_GROUPS = (
    ["chart"],
    ["bars"],
    ["blog", "forecast"],
    ["rating"],
    ["sheet"],
    ["watchlist"],
)


class Intake(Warehouse):
    """A warehouse that ingests files and records each file's outcome in its `manifest`.

    `appended` tracks the rows appended to each table. `encoding` is the fallback encoding for
    non-Unicode files; if it is not set, those files are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        load_time: datetime | None = None,
        *,
        export_csv: bool = False,
        encoding: str | None = None,
    ):
        self._decoder = TextDecoder(MAX_FILE_BYTES, encoding)
        super().__init__(spark, data_dir, output_dir, load_time)
        self.manifest = Manifest(spark, self.folder)
        self.appended: dict[str, list[DataFrame]] = defaultdict(list)
        self._loaders: dict[str, Callable[[Warehouse, DataFrame], object]] = {
            "chart": loaders.load_charts,
            "bars": partial(loaders.load_bars, export_csv=export_csv),
            "blog": loaders.load_blog_pages,
            "rating": loaders.load_rating_pages,
            "forecast": loaders.load_forecast_files,
            "sheet": Intake._load_newest_sheets,
            "watchlist": loaders.load_watchlists,
        }
        self._run: Run | None = None
        self._scratch = Scratch(spark)
        self._unloaded: list[DataFrame] = []

    def take_in(
        self,
        landing_dir: str,
        receipts: str | None = None,
        policy: Admission = Admission(),
    ) -> None:
        """Resume any interrupted run, then ingest the new files allowed by `policy`."""
        if run := self.manifest.unsettled_run():
            self._settle(run, landing_dir)
        if run := self.manifest.claim(landing_dir, receipts, self.load_time, policy):
            self._settle(run, landing_dir)

    def append(self, spec: TableSpec, df: DataFrame, source: str) -> DataFrame:
        with cached(df):
            self.manifest.note_gains(
                self._run, spec.name, df.select(F.col(source).alias("id"))
            )
            self.appended[spec.name].append(super().append(spec, df, source))
        return self.appended[spec.name][-1]

    def reject(
        self,
        name: str,
        *dfs: DataFrame,
        inputs: DataFrame | None = None,
        source: str = "payload_id",
    ) -> None:
        if inputs is not None:
            inputs = self._scratch.store(inputs)
            self._pass_over(inputs, source, F.lit("unreadable"), F.col("reasons")[0])
        super().reject(name, *dfs, inputs=inputs, source=source)

    def _settle(self, run: Run, landing_dir: str) -> None:
        self._run, self._unloaded = run, []
        with self._scratch:
            files, summary = self._open_files(run.files, landing_dir)
            self._input_ids = summary["first_id"], summary["last_id"]
            self._reject_files(files.filter(F.isnotnull("fault")).drop("body"))
            readable_files = files.filter(F.isnull("fault"))

            def load_group(source_group: Sequence[str]) -> None:
                for kind in filter(summary["kinds"].__contains__, source_group):
                    spec, exprs = _ROW_MAPPINGS[kind]
                    input_df = readable_files.filter(F.col("kind") == kind).selectExpr(
                        *exprs
                    )
                    self._loaders[kind](self, input_df.toDF(*spec.columns))

            map_concurrently(self.spark, load_group, _SOURCE_GROUPS)
            self.manifest.settle(run, union_batches(*self._unloaded))

    def _open_files(
        self, claimed_files: DataFrame, landing_dir: str
    ) -> tuple[DataFrame, dict]:
        """Read each file once into `body`, setting `fault` for unreadable or skipped files.

        The same pass collects a summary: the `kinds` of readable files, `first_id` and `last_id`.
        """
        size = F.col("size_bytes")
        skip_reason = (
            F.when(size == 0, "empty")
            .when(F.isnull("kind"), "misplaced")
            .when(size > MAX_FILE_BYTES, "too_large")
        )
        metadata = claimed_files.select(
            "id", "path", "size_bytes", "kind", "asset", "arrived_at"
        )
        body = F.col("content").cast("string").alias("body")
        contents = with_content(
            metadata.filter(F.isnull(skip_reason)), landing_dir, self._decoder
        )
        skipped = metadata.withColumn("fault", skip_reason).filter(F.isnotnull("fault"))
        summary = Observation()
        files = union_batches(
            contents.select(*metadata.columns, body, "fault"), skipped
        ).observe(
            summary,
            F.collect_set(F.when(F.isnull("fault"), F.col("kind"))).alias("kinds"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        return self._scratch.store(files), summary.get

    def _reject_files(self, failed_files: DataFrame) -> None:
        reason = F.col("fault")
        status = F.when(reason.isin("empty", "misplaced"), reason).otherwise(
            "unreadable"
        )
        self._pass_over(failed_files, "id", status, reason)
        rejected = failed_files.withColumn("reasons", F.array(reason)).drop("fault")
        self.reject("landing_files", rejected, source="id")

    def _load_newest_sheets(self, sheet_files: DataFrame) -> None:
        """Load only the latest readable worksheet per asset, since each holds the full history."""
        validated = self._scratch.store(ledger_files.validate_files(sheet_files))
        latest_ids = self._scratch.store(
            ledger_files.get_latest_valid_files(validated).select("newest.file_id")
        )
        skipped = validated.join(latest_ids, "file_id", "left_anti")
        status = F.when(F.isnull("error"), "superseded").otherwise("unreadable")
        self._pass_over(skipped, "file_id", status, F.col("error"))
        self.reject(
            "ledger_files", ledger_files.get_failed_files(validated), source="file_id"
        )
        loaders.load_sheets(
            self,
            ledger_files.parse_sheet_rows(sheet_files, latest_ids),
            source="file_id",
        )

    def _pass_over(
        self, files: DataFrame, source: str, status: Column, reason: Column
    ) -> None:
        self._unloaded.append(
            files.select(source, status, reason).toDF("id", "status", "reason")
        )
