"""Price lake maintenance jobs: merging responses, reads, validation and compaction.

The input is the lake in `data_dir`, falling back to the `lake_rows` table, which lists a lake's
rows by file. Jobs that modify the lake first build a working copy in `output_dir`.
Where accepted, `columns` maps an external loader's column names to the lake schema.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import as_double
from pricewright.operators import lake_rows, responses
from pricewright.operators.constraints import (
    validate_rows,
    reasons,
    build_storage_casts,
)
from pricewright.operators.dedupe import keep_last
from pricewright.operators.increments import union_batches
from pricewright.schemas import (
    ARRIVAL_COLUMNS,
    COIN_SYMBOLS,
    CRYPTO,
    LAKE_MEASURES,
    MARKETS,
    PRICE_PAYLOADS,
    STOCK,
    Market,
)
from pricewright.session import map_concurrently, run_concurrently
from pricewright.sources import files
from pricewright.sources.commits import CommitLog
from pricewright.sources.inputs import read_table, read_table_or_empty
from pricewright.sources.lake import MAX_BAD_SHARE, OWN_NAMES, Lake, read_inventory
from pricewright.sources.lake_files import LakeFiles, read_lake_files
from pricewright.sources.quarantine import Quarantine
from pricewright.sources.tables import replace_table, get_or_create_table
from pricewright.workspace import cached, resolve_output_folder, stored


def crypto_lake_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing dates from chart responses into the crypto lake and return all its rows."""
    return _merge_into_lake(
        spark, data_dir, resolve_output_folder(spark, output_dir), CRYPTO
    )


def stock_lake_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing dates from stock responses into the stock lake and return all its rows.

    Rate-limit responses are quarantined with their message and reason 'throttled' or 'daily_limit'.
    """
    return _merge_into_lake(
        spark, data_dir, resolve_output_folder(spark, output_dir), STOCK
    )


def foreign_lake_takeover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lake_dir: str | None = None,
    columns: Mapping[str, str] = OWN_NAMES,
    max_bad_share: float = MAX_BAD_SHARE,
) -> DataFrame:
    """Import an external lake with different column names and report each row's outcome.

    The source has `crypto` and `stock` folders in `lake_dir`, by default `<data_dir>/lake`. The
    target, which later merges use, is written to `output_dir` and may replace the source in place.
    Neither is modified unless `columns` matches every file. Returns each source row with its
    `outcome`, read back from the target or the quarantine. Reruns only return that result again.
    """
    folder, lake_dir = (
        resolve_output_folder(spark, output_dir),
        lake_dir or f"{data_dir}/lake",
    )
    if not files.exists(spark, lake_dir):
        raise FileNotFoundError(f"There is no lake in {lake_dir}")

    def read_pending_files(market: Market) -> LakeFiles | None:
        lake = Lake(spark, folder, market)
        source = CommitLog(spark, f"{lake_dir}/{market.name}")
        lake.recover()
        in_place = files.address(spark, source.path) == files.address(
            spark, lake.log.path
        )
        if lake.is_clean() if in_place else lake.is_taken_over():
            return None
        if lake.exists() and not in_place:
            raise FileExistsError(f"{lake.log.path} already holds another lake")
        has_files = files.list_children(spark, source.path)
        return read_lake_files(source, market, columns) if has_files else None

    pending_files = dict(
        zip(
            (m.name for m in MARKETS),
            map_concurrently(spark, read_pending_files, MARKETS),
        )
    )

    def import_market(market: Market) -> DataFrame:
        lake = Lake(spark, folder, market)
        if pending_files[market.name]:
            lake.rewrite(pending_files[market.name], max_bad_share)
        lineage_columns = {
            name: F.col(f"source_{name}") for name in lake_rows.WRITE_ORDER
        }
        retained = lake.inventory().withColumns(
            {**lineage_columns, "outcome": F.lit("kept")}
        )
        return union_batches(
            retained.filter(F.isnotnull("file_id")), lake.dropped.read()
        )

    return _run_per_market(spark, import_market).select(
        *(*lake_rows.WRITE_ORDER, "market", "outcome", *lake_rows.KEY),
        *(F.nanvl(name, F.lit(None)).alias(name) for name in LAKE_MEASURES),
    )


def lake_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per year how many rows the merges would add, without writing anything."""
    payloads = read_table(spark, data_dir, PRICE_PAYLOADS)
    coin_symbols = read_table(spark, data_dir, COIN_SYMBOLS)

    def preview_merge(market: Market) -> DataFrame:
        parsed = responses.parse_market_responses(payloads, market)
        incoming = responses.extract_market_prices(parsed, market, coin_symbols)
        return lake_rows.merge_preview(
            incoming, read_inventory(spark, data_dir, market), market
        )

    return _run_per_market(spark, preview_merge)


def lake_year_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = (2024, 2025, 2026),
    columns: Mapping[str, str] = OWN_NAMES,
) -> DataFrame:
    """Read the given year partitions of a lake with mixed file schemas into one clean table.

    If only the `lake_rows` table exists, it is first materialized in `<output_dir>/as_listed`.
    """
    folder = resolve_output_folder(spark, output_dir)
    prices = _run_per_market(
        spark,
        lambda market: _materialize_lake(spark, data_dir, folder, market, columns).read(
            years
        ),
    )
    return prices.select("market", *lake_rows.KEY, *LAKE_MEASURES)


def lake_table_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
    columns: Mapping[str, str] = OWN_NAMES,
) -> DataFrame:
    """Backfill missing dates in the stored price tables from the lake, regardless of age.

    The lake is not modified. `fills_gap` flags dates within the asset's range in the input table.
    """
    folder = resolve_output_folder(spark, output_dir)

    def backfill(market: Market) -> DataFrame:
        table = get_or_create_table(spark, data_dir, folder, market.table)
        inventory = _materialize_lake(
            spark, data_dir, folder, market, columns
        ).inventory()
        candidates = inventory.select(
            *lake_rows.WRITE_ORDER, *market.table.business_columns
        )
        valid, rejected = validate_rows(candidates, market.table)
        Quarantine(spark, folder, f"{market.name}_backfill", "file_id").add(rejected)
        appended = table.load_missing(
            keep_last(valid, lake_rows.KEY, lake_rows.WRITE_ORDER), load_time
        )

        input_by_asset = read_table_or_empty(spark, data_dir, market.table).groupBy(
            "asset"
        )
        date_ranges = input_by_asset.agg(
            F.min("price_date").alias("first"), F.max("price_date").alias("last")
        )
        in_range = (
            F.col("price_date").between(F.col("first"), F.col("last")).eqNullSafe(True)
        )
        return appended.join(date_ranges, "asset", "left").select(
            *lake_rows.KEY,
            *map(as_double, market.measures),
            in_range.alias("fills_gap"),
        )

    return _run_per_market(spark, backfill).select(
        "market", *lake_rows.KEY, *LAKE_MEASURES, "fills_gap"
    )


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Mapping[str, str] = OWN_NAMES,
) -> DataFrame:
    """Compact overlapping lake files into deduplicated year partitions and report on each."""
    folder = resolve_output_folder(spark, output_dir)

    def compact(market: Market) -> DataFrame:
        lake = Lake(spark, folder, market, columns)
        lake.recover()
        existing_files = lake.files() if lake.exists() else None
        inventory = (
            existing_files.rows
            if existing_files
            else read_inventory(spark, data_dir, market, columns)
        )
        report = stored(lake_rows.compaction_report(inventory, market))
        if existing_files:
            lake.rewrite(existing_files)
        else:
            lake.rebuild(inventory)
        return report

    return _run_per_market(spark, compact)


def lake_row_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate lake rows against the price table constraints, then store or quarantine each."""
    folder = resolve_output_folder(spark, output_dir)
    flag_columns = [*lake_rows.FAULTS, "valid"]

    def validate(market: Market) -> DataFrame:
        flagged = lake_rows.with_faults(read_inventory(spark, data_dir, market), market)
        checked = replace_table(flagged, f"{folder}/{market.name}_lake_checked")
        valid = checked.filter("valid").select(
            *build_storage_casts(market.table).values()
        )
        replace_table(valid, f"{folder}/{market.name}_lake_valid")
        violations = reasons({name: F.col(name) for name in lake_rows.FAULTS})
        rejected = (
            checked.filter("NOT valid")
            .withColumn("reasons", violations)
            .drop(*flag_columns)
        )
        Quarantine(spark, folder, f"{market.name}_lake_rows", "file_id").add(rejected)
        return checked

    return _run_per_market(spark, validate).select(
        *lake_rows.WRITE_ORDER, *flag_columns
    )


def lake_table_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1e-9
) -> DataFrame:
    """Reconcile the crypto lake with the independently loaded crypto price table."""
    table = read_table(spark, data_dir, CRYPTO.table)
    return lake_rows.reconcile(
        read_inventory(spark, data_dir, CRYPTO), table, CRYPTO, tolerance
    )


def _materialize_lake(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    market: Market,
    columns: Mapping[str, str],
) -> Lake:
    lake = Lake(spark, data_dir, market, columns)
    if not lake.exists():
        lake = Lake(spark, f"{folder}/as_listed", market)
        lake.restore(read_inventory(spark, data_dir, market))
    return lake


def _run_per_market(
    spark: SparkSession, job: Callable[[Market], DataFrame]
) -> DataFrame:
    def run_with_market_column(market: Market) -> DataFrame:
        return job(market).select(F.lit(market.name).alias("market"), "*")

    return union_batches(*map_concurrently(spark, run_with_market_column, MARKETS))


def _merge_into_lake(
    spark: SparkSession, data_dir: str, folder: str, market: Market
) -> DataFrame:
    """Merge the latest record per key, write a per-year report and flag the inserted rows."""
    lake = Lake(spark, folder, market)
    merge_id = uuid.uuid4().hex
    quarantine = Quarantine(spark, folder, f"{market.name}_responses")

    def initialize_lake() -> None:
        if not lake.exists():
            lake.rebuild(read_inventory(spark, data_dir, market))

    payloads = read_table(spark, data_dir, PRICE_PAYLOADS)
    with cached(responses.parse_market_responses(payloads, market)) as parsed:
        run_concurrently(
            spark,
            initialize_lake,
            lambda: quarantine.add(responses.get_failed_responses(parsed)),
        )
        prices = responses.extract_market_prices(
            parsed, market, read_table(spark, data_dir, COIN_SYMBOLS)
        )
        complete = lake_rows.complete_rows(prices, market)
        latest = keep_last(complete, lake_rows.KEY, [*ARRIVAL_COLUMNS, "pos"])
        years = lake.merge(latest.withColumn("merge_id", F.lit(merge_id)))

    year = F.col("folder_year").alias("year")
    is_added = F.col("merge_id").eqNullSafe(merge_id)
    row_counts = (
        F.count_if(is_added).alias("rows_added"),
        F.count("*").alias("rows_total"),
    )
    report = lake.inventory(years).groupBy(year).agg(*row_counts)
    replace_table(report, f"{folder}/{market.name}_merge_report")
    return lake.inventory().select(
        *lake_rows.KEY, year, *market.measures, is_added.alias("added")
    )
