"""Tests for file storage (lakes, exports and result tables) and the database sink."""

import json
import math
import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright import workspace
from pricewright.plans import lake, lake_sql, loads, prices
from pricewright.schemas import MARKET_SNAPSHOT, MARKETS, STOCK_DAILY, TableSpec
from pricewright.session import SHUFFLE_CLEANUP_KEY
from pricewright.sources import files
from pricewright.sources.commits import Commit, CommitLog, select_commits_to_compact
from pricewright.sources.inputs import read_table
from pricewright.sources.quarantine import Quarantine
from pricewright.sources.tables import StoredTable, read_stored_table
from tests.support.brute_pages import to_stored_row, parse_timestamp
from tests.support.compare import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.documents import chart_body, payload
from tests.support.stops import run_with_injected_failures
from tests.support.tables import day, read_rows, series, write_tables

CRYPTO_ROW = {"asset": "A", "open_price": 1.0, "volume": 1.0, "market_cap": 1.0}
STOCK_PRICES = replace(STOCK_DAILY, columns=STOCK_DAILY.business_columns)


def write_file(path, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([{**CRYPTO_ROW, **row} for row in rows]), path)


@pytest.mark.parametrize(
    "job",
    [
        prices.monthly_candles,
    ],
)
def test_rerun_overwrites_previous_output(spark, tmp_path, job):
    def run_job(name, rows):
        watchlists = [{"market": "stock", "layout": "text", "content": "OLD,NEW"}]
        tables = {"crypto_daily": rows, "stock_daily": rows, "watchlists": watchlists}
        result_df = job(
            spark, write_tables(tmp_path / name, **tables), f"{tmp_path}/out"
        )
        (table_dir,) = (tmp_path / "out").iterdir()
        if rows:
            file_format = "csv" if "csv" in table_dir.name else "parquet"
            raw_df = spark.read.load(str(table_dir), file_format, header=True)
            assert set(raw_df.columns) == set(result_df.columns) and raw_df.count() == 1
        return [row[0] for row in collect_sorted_tuples(result_df)]

    assert run_job("first", series("OLD", [1], first_day=-500)) == ["OLD"]
    assert run_job("second", series("NEW", [1])) == ["NEW"]
    assert run_job("third", []) == []


@pytest.mark.parametrize("moves_before_stop", range(6))
def test_overwrite_interrupted_at_any_move_is_atomic_and_recoverable(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    def publish(*years):
        with log.committing(log.begin(full=True)) as staging_dir:
            for year in years:
                write_file(Path(staging_dir, f"year={year}/{years[0]}.parquet"), {})

    def move_or_fail(*args):
        if next(move_counter) == moves_before_stop:
            raise InterruptedError
        original_move(*args)

    def move_sequentially(session, folder, names, target):
        for name in names:
            files.make_folder(session, target)
            move_or_fail(session, f"{folder}/{name}", f"{target}/{name}")

    log = CommitLog(spark, str(tmp_path))
    original_move = files.move
    move_counter = iter(range(99))
    (tmp_path / "notes.txt").write_text("the caller's own")
    publish(2020, 2021)
    monkeypatch.setattr(files, "move", move_or_fail)
    monkeypatch.setattr(files, "move_into", move_sequentially)
    with pytest.raises(InterruptedError):
        publish(2021, 2022)
    committed_files = [
        path.name for location in log.locations() for path in Path(location).iterdir()
    ]
    assert committed_files == ["2021.parquet"] * 2
    log.recover()
    visible_files = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("[!_]*/*")
    }
    assert visible_files == {"year=2021/2021.parquet", "year=2022/2021.parquet"}
    assert (tmp_path / "notes.txt").exists()


def test_compaction_interrupted_after_commit_marker_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(
        spark, str(tmp_path), TableSpec("numbers", {"id": "bigint"}, key=("id",))
    )
    for row_id in range(2):
        table.append(spark.range(row_id, row_id + 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "fan_in", 2)
        patch.setattr(CommitLog, "recover", CommitLog.current)
        patch.setattr(CommitLog, "_publish", Mock(side_effect=InterruptedError))
        table.fold()
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 3))
    assert collect_sorted_tuples(spark.read.parquet(table.log.path), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_compaction_limits_active_commit_count():
    active_commits, max_active = [], 0
    for _ in range(5_000):
        commit_number = active_commits[-1].number + 1 if active_commits else 0
        active_commits.append(Commit(commit_number, commit_number, False, ""))
        while to_compact := select_commits_to_compact(active_commits, 16):
            active_commits[-16:] = [
                Commit(to_compact[-1].number + 1, to_compact[0].since, False, "")
            ]
        max_active = max(max_active, len(active_commits))
    assert max_active < 50


@pytest.fixture
def merge_input(tmp_path):
    """Write lake rows including 31 December, and responses with it and duplicates for 1 January."""
    lake_rows = [
        {**CRYPTO_ROW, "market": "crypto", "folder_year": 2024, "date_text": date_text}
        for date_text in ("2023-12-31", "2020-05-05")
    ]
    payloads = [
        payload(1, "chart", "a", chart_body((0, 11), (1, 20), (1.5, 99))),
        payload(2, "chart", "a", chart_body((1, 21), (1.6, 99))),
    ]
    return write_tables(tmp_path / "in", lake_rows=lake_rows, price_payloads=payloads)


def test_merge_inserts_only_missing_dates_and_reports_them(
    spark, merge_input, tmp_path
):
    output_dir = tmp_path / "out"
    columns = ("year", "open_price", "added")
    merged_df = lake.crypto_lake_merge(spark, merge_input, str(output_dir))
    assert collect_sorted_tuples(merged_df, *columns) == [
        (2020, 1, False),
        (2023, 1, False),
        (2024, 21, True),
    ]
    report_df = read_stored_table(spark, f"{output_dir}/crypto_merge_report")
    assert collect_sorted_tuples(report_df) == [(2023, 0, 1), (2024, 1, 1)]

    def get_lake_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (output_dir / "lake").rglob("*")
        }

    mtimes_before = get_lake_mtimes()
    rerun_df = lake.crypto_lake_merge(spark, merge_input, str(output_dir))
    assert collect_sorted_tuples(rerun_df, *columns) == [
        (2020, 1, False),
        (2023, 1, False),
        (2024, 21, False),
    ]
    assert get_lake_mtimes() == mtimes_before


@pytest.fixture
def foreign_lake(tmp_path):
    """Simulate an externally written lake with both string and typed dates.

    One row is in the wrong partition, one is a duplicate and one has an invalid date.
    """
    root = tmp_path / "out/lake/crypto"
    rows = [
        ("2023-12-31", 1.0),
        ("2024-01-05", 2.0),
        ("2024-01-05", 3.005),
        ("NaT", 4.0),
    ]
    write_file(
        root / "year=2024/text.parquet",
        *({"price_date": d, "open_price": p} for d, p in rows),
    )
    write_file(root / "year=2024/typed.parquet", {"price_date": day(9)})
    return root


def test_merge_normalizes_externally_written_lake_first(
    spark, merge_input, foreign_lake, tmp_path
):
    merged_df = lake.crypto_lake_merge(spark, merge_input, f"{tmp_path}/out")
    expected = [
        (day(0), 2023, 1),
        (day(1), 2024, 21),
        (day(5), 2024, 3.005),
        (day(9), 2024, 1),
    ]
    for df in (merged_df, spark.read.parquet(str(foreign_lake))):
        assert collect_sorted_tuples(df, "price_date", "year", "open_price") == expected
    paths_before = set(foreign_lake.rglob("*"))
    assert (
        lake.crypto_lake_merge(spark, merge_input, f"{tmp_path}/out")
        .filter("added")
        .isEmpty()
    )
    assert set(foreign_lake.rglob("*")) == paths_before


def test_backfill_inserts_missing_dates_without_modifying_lake(
    spark, foreign_lake, tmp_path
):
    data_dir = write_tables(
        tmp_path / "out", crypto_daily=series("A", [7]) + series("A", [8], 9)
    )
    paths_before = set(foreign_lake.rglob("*"))
    output_dir = f"{tmp_path}/tables"
    inserted_rows = collect_sorted_tuples(
        lake.lake_table_backfill(spark, data_dir, output_dir),
        "price_date",
        "open_price",
        "fills_gap",
    )
    assert inserted_rows == [(day(0), 1, False), (day(5), 3.005, True)]
    quarantined_df = Quarantine(spark, output_dir, "crypto_backfill").read()
    assert collect_sorted_tuples(quarantined_df, "reasons") == [(["missing_value"],)]
    assert lake.lake_table_backfill(spark, data_dir, output_dir).isEmpty()
    assert set(foreign_lake.rglob("*")) == paths_before


@pytest.mark.parametrize("market", MARKETS, ids=lambda market: market.name)
def test_backfill_matches_reference_implementation(spark, sample_dir, market):
    candidates = {}
    rows = read_rows(sample_dir, "lake_rows")
    for row in sorted(rows, key=lambda row: (row["file_id"], row["row_no"])):
        date_text = row["date_text"]
        is_iso = re.fullmatch(r"\d{4}-\d\d-\d\d", date_text or "")
        ts = (
            row["legacy_ts"]
            if date_text is None
            else is_iso and parse_timestamp(date_text)
        )
        all_finite = all(
            row[name] is not None and math.isfinite(row[name])
            for name in market.measures
        )
        if row["market"] == market.name and ts and all_finite:
            if stored_row := to_stored_row(
                {**row, "price_date": ts.date()}, market.table
            ):
                candidates[row["asset"], ts.date()] = stored_row
    existing_keys = {
        (row["asset"], row["price_date"])
        for row in read_rows(sample_dir, market.table.name)
    }
    expected = [
        (
            *key,
            *(float(row[name]) for name in market.measures),
            len(is_earlier_flags) == 2,
        )
        for key, row in sorted(candidates.items())
        if key not in existing_keys
        for is_earlier_flags in [
            {other < key for other in existing_keys if other[0] == key[0]}
        ]
    ]
    inserted_df = lake.lake_table_backfill(spark, sample_dir).filter(
        f"market = '{market.name}'"
    )
    assert (
        collect_sorted_tuples(
            inserted_df, "asset", "price_date", *market.measures, "fills_gap"
        )
        == expected
    )


def test_merge_ignores_temporary_files_from_aborted_write(spark, merge_input, tmp_path):
    root = tmp_path / "out/lake/crypto"
    write_file(root / "year=2023/stored.parquet", {"price_date": day(0)})
    orphan_file = root / "_temporary/0/task_20240101_0001_m_000000/year=2024/x.parquet"
    write_file(orphan_file, {"price_date": day(1)})
    merged_df = lake.crypto_lake_merge(spark, merge_input, f"{tmp_path}/out")
    assert collect_sorted_tuples(merged_df, "price_date", "open_price") == [
        (day(0), 1),
        (day(1), 21),
    ]


def test_interrupted_merge_recovers_and_classifies_rate_limit_errors(
    spark, awkward_dir, tmp_path
):
    merged_df, _ = run_with_injected_failures(
        lambda: lake.stock_lake_merge(spark, awkward_dir, str(tmp_path))
    )
    expected = run_sql(
        awkward_dir, f"SELECT * EXCLUDE (added) FROM ({lake_sql.STOCK_LAKE_MERGE})"
    )
    assert_same_rows(merged_df.drop("added"), expected)

    quarantined_rows = records(
        Quarantine(spark, str(tmp_path), "stock_responses").read()
    )
    messages = {
        row["reasons"][0]: json.loads(row["record"]).get("message")
        for row in quarantined_rows
    }
    assert "per day" in messages["daily_limit"].lower()
    assert messages["throttled"] == "Slow down."


def test_validation_stores_or_quarantines_every_row(spark, sample_dir, tmp_path):
    flags = records(lake.lake_row_validation(spark, sample_dir, str(tmp_path)))
    outcomes = []
    for market in MARKETS:
        valid_df = read_stored_table(spark, f"{tmp_path}/{market.name}_lake_valid")
        assert dict(valid_df.dtypes) == market.table.business_columns
        quarantined_df = Quarantine(
            spark, str(tmp_path), f"{market.name}_lake_rows"
        ).read()
        outcomes += [["valid"]] * valid_df.count() + [
            row["reasons"] for row in records(quarantined_df)
        ]
    expected = ([name for name, flag in row.items() if flag is True] for row in flags)
    assert sorted(outcomes) == sorted(expected)


def test_external_session_config_is_restored_after_last_overlapping_write(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    first_ctx, second_ctx = (
        workspace._shuffle_cleanup_enabled(session) for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_load_cleans_up_intermediate_tables(spark, tiny_dir, tmp_path):
    shared_dir = Path(workspace.get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    loads.rating_page_load(spark, tiny_dir, str(tmp_path))
    assert set(shared_dir.iterdir()) == paths_before


def test_output_defaults_to_shared_checkpoint_dir(spark, tiny_dir):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    output_files = prices.monthly_candles(spark, tiny_dir).inputFiles()
    assert output_files and all(path.startswith(shared_uri) for path in output_files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
