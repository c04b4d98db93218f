"""Entry points that run several jobs together."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.loading.intake import Intake
from pricewright.operators import symbols
from pricewright.operators.increments import union_batches
from pricewright.plans import modelling, prices, returns
from pricewright.schemas import (
    COIN_SYMBOLS,
    CRYPTO_DAILY,
    FORECAST_DAILY,
    LEDGER_TRADES,
    WATCHLISTS,
)
from pricewright.session import map_concurrently
from pricewright.sources.inputs import create_empty_df, read_assets, read_table
from pricewright.sources.landing import Admission
from pricewright.sources.tables import replace_table
from pricewright.workspace import Scratch, resolve_output_folder

_ADDED_ROW_SCHEMA = {
    "target": "string",
    "asset": "string",
    "time": "timestamp",
    "price": "double",
}
_ADDED_ROW_EXPRS = {
    FORECAST_DAILY.name: ("issued_at AS time", "double(close_price) AS price"),
    LEDGER_TRADES.name: ("ts AS time", "price"),
}


def coin_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh nine stored reports for the chosen coins, by default the watched ones.

    Returns each coin's number of rows in each report, with the range of the report's main column.
    """
    folder = resolve_output_folder(spark, output_dir)
    chosen = _select_coins(spark, data_dir, assets)
    with Scratch(spark) as scratch:
        tables = scratch.new_path()
        history = symbols.filter_by_watchlist(
            read_assets(spark, data_dir, CRYPTO_DAILY, assets), chosen
        )
        history.write.parquet(f"{tables}/{CRYPTO_DAILY.name}.parquet")
        # Each report, its main column, and where a job that stores a table itself should do so.
        reports = (
            (returns.crypto_annual_returns, "return_pct", [folder]),
            (returns.crypto_monthly_returns, "return_pct", [folder]),
            (prices.monthly_candles, "close_price", [folder]),
            (prices.daily_change_stats, "avg_abs_change", []),
            (prices.daily_change_histogram, "pct", []),
            (prices.large_move_gaps, "n_days", [tables]),
            (prices.box_periods, "n_days", []),
            (prices.price_sheet_extract, "open_price", []),
            (modelling.fractal_price_forecast, "actual", []),
        )

        def refresh(report: tuple) -> DataFrame:
            job, headline, output = report
            rows = job(spark, tables, *output)
            if output != [folder]:
                rows = replace_table(rows, f"{folder}/{job.__name__}")
            value = F.col(headline).cast("double").alias("value")
            return rows.select(
                "asset", F.lit(job.__name__).alias("report"), value, F.lit(1).alias("n")
            )

        written = map_concurrently(spark, refresh, reports)
    names = F.explode(F.lit([job.__name__ for job, _, _ in reports]))
    return (
        union_batches(*written, chosen.withColumn("report", names))
        .groupBy("asset", "report")
        .agg(
            F.count("n").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def landing_folder_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    receipts: str | None = None,
    load_time: datetime | None = None,
    quiet_seconds: float | None = None,
    retry: Sequence[str] = (),
    encoding: str | None = None,
) -> DataFrame:
    """Load the files that are new in a landing folder, and return the manifest of all its files.

    The folder is `files_dir`, by default `<data_dir>/files`; `sources.landing` describes its layout
    and the Parquet table at `receipts`. A file that an earlier run has settled is not opened again.

    Each file has its `run_no`, its `rows_added` and the first `status` that applies: empty,
    misplaced, unreadable (with a `reason`), superseded (a worksheet that was saved again before
    that run) or loaded. Files of the first three are quarantined too.

    Files written within `quiet_seconds` of the load time wait for a later run. Those that were
    quarantined for a reason in `retry` are tried again. Files may be compressed with gzip or
    Zstandard; those that are neither UTF-8 nor UTF-16 are read in `encoding`, if one is given.
    """
    with Intake(spark, data_dir, output_dir, load_time, encoding=encoding) as intake:
        intake.take_in(
            files_dir or f"{data_dir}/files", receipts, Admission(quiet_seconds, retry)
        )
    return intake.manifest.read()


def saved_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    receipts: str | None = None,
    load_time: datetime | None = None,
    quiet_seconds: float | None = None,
    retry: Sequence[str] = (),
    encoding: str | None = None,
) -> DataFrame:
    """Load a folder of forecast CSVs, trade worksheets and watchlists into the stored tables.

    This is `landing_folder_intake`, but returns what each table gained per asset in this run.
    """
    with Intake(spark, data_dir, output_dir, load_time, encoding=encoding) as intake:
        intake.take_in(
            files_dir or f"{data_dir}/files", receipts, Admission(quiet_seconds, retry)
        )
    gains = (
        rows.selectExpr(
            f"'{table}' AS target", "asset", *_ADDED_ROW_EXPRS.get(table, ())
        )
        for table, appends in intake.appended.items()
        for rows in appends
    )
    return (
        union_batches(create_empty_df(spark, _ADDED_ROW_SCHEMA), *gains)
        .groupBy("target", "asset")
        .agg(
            F.count("*").alias("rows_added"),
            F.max("time").alias("latest_time"),
            F.sum("price").alias("price_sum"),
        )
    )


def _select_coins(
    spark: SparkSession, data_dir: str, assets: Sequence[str] | None
) -> DataFrame:
    if assets is not None:
        return symbols.create_watchlist(spark, assets)
    watchlists = read_table(spark, data_dir, WATCHLISTS)
    watched = symbols.get_watched_coins(
        watchlists, read_table(spark, data_dir, COIN_SYMBOLS)
    )
    return watched.select("asset").distinct()
