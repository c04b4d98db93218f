"""Incremental loads from raw responses, pages and sheets into the stored tables.

Each load writes to the tables in `output_dir`, which are copied from `data_dir` on the first run.
Loads quarantine invalid input instead of failing and return the appended rows. They are
idempotent: rerunning after an interrupted or successful run adds no duplicates.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import settings
from pricewright.functions.dates import utc_date
from pricewright.loading import loaders
from pricewright.loading.intake import Intake
from pricewright.operators import ledger_files, pages, vintages
from pricewright.operators.increments import union_batches
from pricewright.schemas import (
    CRYPTO_DAILY,
    FORECAST_DAILY,
    FORECAST_HOURLY,
    FORECAST_PAYLOADS,
    LEDGER_FILES,
    LEDGER_SHEETS,
    PRICE_PAYLOADS,
    STOCK_DAILY,
)
from pricewright.session import map_concurrently, run_concurrently
from pricewright.sources.inputs import read_table, read_table_or_empty
from pricewright.sources.quarantine import Quarantine
from pricewright.sources.tables import StoredTable, replace_table
from pricewright.sources.warehouse import Warehouse
from pricewright.workspace import Scratch, resolve_output_folder


def daily_load_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
    export_csv: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Run the stock, crypto and forecast page loads, and report each table's state per asset.

    With `files_dir`, ingest new files from that landing folder instead of the payload tables.
    """
    specs = (STOCK_DAILY, CRYPTO_DAILY, *loaders.BLOG_TABLES)
    warehouse_factory = (
        partial(Intake, export_csv=export_csv) if files_dir else Warehouse
    )
    with warehouse_factory(spark, data_dir, output_dir, load_time) as warehouse:
        tables = map_concurrently(spark, warehouse.table, specs)
        initial_tables = [read_table_or_empty(spark, data_dir, spec) for spec in specs]
        if files_dir:
            warehouse.take_in(files_dir)
        else:
            prices = read_table(spark, data_dir, PRICE_PAYLOADS)
            forecasts = read_table(spark, data_dir, FORECAST_PAYLOADS)
            run_concurrently(
                spark,
                partial(loaders.load_bars, warehouse, prices, export_csv=export_csv),
                partial(loaders.load_charts, warehouse, prices),
                partial(loaders.load_blog_pages, warehouse, forecasts),
            )
    return union_batches(*map(_summarize_table_state, tables, initial_tables))


def crypto_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append daily open prices newer than each coin's latest stored date."""
    with Warehouse(spark, data_dir, output_dir, load_time) as warehouse:
        appended = loaders.load_charts(
            warehouse, read_table(spark, data_dir, PRICE_PAYLOADS)
        )
    return appended.select(*CRYPTO_DAILY.business_columns, "id")


def stock_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
    history_start: date = settings.STOCK_HISTORY_START,
    export_csv: bool = False,
) -> DataFrame:
    """Append daily bars newer than each stock's latest stored date.

    With `export_csv`, rewrite the CSV file of every stock with new rows.
    """
    payloads = read_table(spark, data_dir, PRICE_PAYLOADS)
    with Warehouse(spark, data_dir, output_dir, load_time) as warehouse:
        appended = loaders.load_bars(warehouse, payloads, history_start, export_csv)
    return appended.select(*STOCK_DAILY.business_columns, "id")


def forecast_page_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
    skip_unchanged_years: bool = False,
) -> DataFrame:
    """Load the snapshot and the daily, monthly and yearly forecasts of newly published blog pages.

    With `skip_unchanged_years`, skip yearly forecasts identical to the previous vintage.
    """
    payloads = read_table(spark, data_dir, FORECAST_PAYLOADS)
    with Warehouse(spark, data_dir, output_dir, load_time) as warehouse:
        daily, bands, snapshots = loaders.load_blog_pages(
            warehouse, payloads, skip_unchanged_years
        )
    snapshot_forecasts = snapshots.withColumns(
        {"horizon": F.lit("snapshot"), "target_date": utc_date("issued_at")}
    )
    return union_batches(
        vintages.union_horizons(daily, bands), snapshot_forecasts
    ).selectExpr(
        "horizon AS target",
        *pages.PUBLICATION_KEY,
        "target_date",
        "price",
        "min_price",
        "max_price",
    )


def rating_page_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the market metrics and the 24-hour forecast from the rating site's pages.

    A page with a missing or unparseable chart is quarantined, but its metrics are still loaded.
    """
    payloads = read_table(spark, data_dir, FORECAST_PAYLOADS)
    with Warehouse(spark, data_dir, output_dir, load_time) as warehouse:
        appended = loaders.load_rating_pages(warehouse, payloads)
    return appended.select(*FORECAST_HOURLY.business_columns)


def forecast_csv_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Backfill historical 30-day forecast vintages from CSV files."""
    payloads = read_table(spark, data_dir, FORECAST_PAYLOADS)
    with Warehouse(spark, data_dir, output_dir, load_time) as warehouse:
        appended = loaders.load_forecast_files(warehouse, payloads)
    return appended.select(*FORECAST_DAILY.business_columns)


def ledger_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `ledger_sheets` table with each asset's latest valid worksheet version.

    Unreadable files are quarantined unless superseded by a later valid version.
    """
    folder = resolve_output_folder(spark, output_dir)
    file_versions = read_table(spark, data_dir, LEDGER_FILES)
    with Scratch(spark) as scratch:
        validation_results = scratch.store(ledger_files.validate_files(file_versions))
        quarantine = Quarantine(spark, folder, "ledger_files", "file_id")
        quarantine.add(ledger_files.get_unsuperseded_failures(validation_results))
        sheet_rows = ledger_files.parse_sheet_rows(
            file_versions,
            ledger_files.get_latest_valid_files(validation_results).select("newest.*"),
        )
        return replace_table(sheet_rows, f"{folder}/{LEDGER_SHEETS.name}")


def ledger_sheet_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append new trades from the end of each asset's worksheet to the ledger."""
    with Warehouse(spark, data_dir, output_dir, load_time) as warehouse:
        appended = loaders.load_sheets(
            warehouse, read_table(spark, data_dir, LEDGER_SHEETS)
        )
    return appended.select(
        "asset", "pos", "ts", "txn_type", "amount", "price", "fee", "id"
    )


def _summarize_table_state(table: StoredTable, before: DataFrame) -> DataFrame:
    record_date = (
        F.col("price_date")
        if "price_date" in table.spec.columns
        else utc_date("issued_at")
    )
    return (
        union_batches(
            table.read().select("asset", record_date.alias("day")),
            before.select("asset"),
        )
        .groupBy(F.lit(table.spec.name).alias("table_name"), "asset")
        .agg(
            F.count_if(F.isnull("day")).alias("rows_before"),
            F.count("day").alias("rows_after"),
            F.max("day").alias("latest_date"),
        )
    )
