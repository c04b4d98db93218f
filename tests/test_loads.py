"""Tests for load jobs: stored rows, quarantined records, failure recovery and idempotency."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from pricewright.plans import lake, loads, loads_sql, prices
from pricewright.sources.quarantine import Quarantine
from pricewright.sources.tables import read_stored_table
from tests.support import brute_pages
from tests.support.compare import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.documents import bars_body, blog_page, chart_body, payload
from tests.support.stops import run_with_injected_failures
from tests.support.tables import day, utc_datetime, read_rows, series, write_tables

LOAD_TIME = utc_datetime("2025-02-03 04:05")


def read_stored_content(spark, folder):
    """Return every table's rows, excluding ids, which depend on how the run was split up."""
    table_paths = (log.parent for log in Path(folder).rglob("_commits"))
    return {
        p.relative_to(folder): collect_sorted_tuples(
            read_stored_table(spark, str(p)).drop("id")
        )
        for p in table_paths
    }


def read_quarantined_records(spark, folder, name, field):
    rows = records(Quarantine(spark, str(folder), name).read())
    return sorted((json.loads(row["record"])[field], *row["reasons"]) for row in rows)


@pytest.mark.parametrize(
    "load",
    [
        loads.crypto_daily_load,
        loads.stock_daily_load,
        loads.forecast_page_load,
        loads.rating_page_load,
        loads.forecast_csv_backfill,
        loads.ledger_sheet_load,
    ],
)
def test_load_is_idempotent_across_failures_and_reruns(
    spark, awkward_dir, tmp_path, load
):
    baseline_dir = str(tmp_path / "straight")
    interrupted_dir = str(tmp_path / "stopped")
    load(spark, awkward_dir, baseline_dir, load_time=LOAD_TIME)
    _, n_failures = run_with_injected_failures(
        lambda: load(spark, awkward_dir, interrupted_dir, load_time=LOAD_TIME)
    )
    assert n_failures >= 3
    assert read_stored_content(spark, interrupted_dir) == read_stored_content(
        spark, baseline_dir
    )

    paths_before = set(Path(interrupted_dir).rglob("*"))
    assert load(spark, awkward_dir, interrupted_dir).isEmpty()
    assert set(Path(interrupted_dir).rglob("*")) == paths_before


def expected_table_states(data_dir):
    page_rows = brute_pages.expected_loaded_rows(data_dir)
    new_rows_by_table = {
        "stock_daily": run_sql(data_dir, loads_sql.NEW_STOCK_PRICES),
        "crypto_daily": run_sql(data_dir, loads_sql.NEW_CRYPTO_PRICES),
        "market_snapshot": page_rows["snapshot"],
        "forecast_daily": page_rows["day"],
        "forecast_bands": page_rows["month"] + page_rows["year"],
    }
    for table, new_rows in new_rows_by_table.items():
        old_rows = read_rows(data_dir, table)
        before, after = (
            Counter(row["asset"] for row in rows)
            for rows in (old_rows, old_rows + new_rows)
        )
        dates = (
            (r["asset"], r.get("price_date") or r["issued_at"].date())
            for r in old_rows + new_rows
        )
        for asset, latest_date in dict(sorted(dates)).items():
            counts = {"rows_before": before[asset], "rows_after": after[asset]}
            yield {
                "table_name": table,
                "asset": asset,
                **counts,
                "latest_date": latest_date,
            }


def test_daily_run(spark, sample_dir):
    assert_same_rows(
        loads.daily_load_run(spark, sample_dir), list(expected_table_states(sample_dir))
    )


def test_daily_run_resumes_after_any_failure(spark, awkward_dir, tmp_path):
    report, _ = run_with_injected_failures(
        lambda: loads.daily_load_run(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(report, list(expected_table_states(awkward_dir)))


def test_daily_run_creates_missing_tables(spark, tmp_path):
    page = blog_page("2024-01-05", days=[("2024-01-06", "$2", "1%")])
    full_dir = write_tables(
        tmp_path / "full",
        price_payloads=[payload(1, "chart", "a", chart_body((1, 5), (2, 6)))],
        forecast_payloads=[payload(1, "blog", "A", page)],
    )
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name in ("price_payloads", "forecast_payloads", "coin_symbols"):
        (raw_dir / f"{name}.parquet").write_bytes(
            Path(full_dir, f"{name}.parquet").read_bytes()
        )

    assert collect_sorted_tuples(
        loads.daily_load_run(spark, str(raw_dir), f"{tmp_path}/out")
    ) == [
        ("crypto_daily", "A", 0, 1, day(1)),
        ("forecast_daily", "A", 0, 1, day(5)),
        ("market_snapshot", "A", 0, 1, day(5)),
    ]
    assert ("volume", "decimal(30,2)") in read_stored_table(
        spark, f"{tmp_path}/out/stock_daily"
    ).dtypes


def test_crypto_load_preserves_decimal_precision_and_quarantines_invalid_records(
    spark, tmp_path
):
    body = chart_body(
        (1, 1), (3, "digits"), (4, None), (5, 1e10), (6, "speck"), (6.5, 9)
    )
    body = body.replace('"digits"', "1.0000000000000000015e00000")
    body = body.replace('"speck"', "1e-999999999")
    payloads = [
        payload(1, "chart", "a", body),
        payload(2, "chart", "a", body[:-5]),
        *[payload(3, "chart", "a", body, status=503)] * 2,
        payload(4, "chart", "a" * 51, chart_body((1, 1), (2, 1))),
    ]
    data_dir = write_tables(
        tmp_path, price_payloads=payloads, crypto_daily=series("A", [None, 7])
    )
    loads.crypto_daily_load(spark, data_dir, f"{tmp_path}/out", load_time=LOAD_TIME)

    stored_df = read_stored_table(spark, f"{tmp_path}/out/crypto_daily")
    assert collect_sorted_tuples(
        stored_df, "price_date", "open_price", "modified_at"
    ) == [
        (day(2), 7, utc_datetime("2024-01-01")),
        (day(3), Decimal("1.000000000000000002"), LOAD_TIME),
        (day(6), 0, LOAD_TIME),
    ]
    assert read_quarantined_records(
        spark, tmp_path / "out", "crypto_responses", "payload_id"
    ) == [
        (1, "missing_value"),
        (1, "overflow"),
        (2, "unreadable"),
        (3, "http_error"),
        (4, "long_text"),
    ]


def test_csv_line_with_too_many_fields_is_quarantined_without_failing_load(
    spark, tmp_path
):
    # Deliberately corrupted for the test.
    body = "\n".join(["header", "," * 30_000, '1/1/2024,"1/2/2024",5'])
    data_dir = write_tables(tmp_path, forecast_payloads=[payload(1, "csv", "A", body)])
    appended_df = loads.forecast_csv_backfill(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_tuples(appended_df, "target_date", "close_price") == [
        (day(2), 5)
    ]
    assert read_quarantined_records(
        spark, tmp_path / "out", "forecast_files", "line_no"
    ) == [(1, "missing_value")]


def test_ledger_ids_increase_with_sheet_position(spark, data_dir):
    rows = collect_sorted_tuples(
        loads.ledger_sheet_load(spark, data_dir), "asset", "pos", "id"
    )
    assert all(a[2] < b[2] for a, b in zip(rows, rows[1:]) if a[0] == b[0])


def test_unchanged_yearly_forecasts_can_be_skipped(spark, tmp_path):
    def make_page_payload(day_no, price):
        bands = {
            "years": [("2024", "$1", price, "$1")],
            "months": [("May 2024", "$1", "$1", "$1")],
        }
        return payload(day_no, "blog", "A", blog_page(str(day(day_no)), **bands))

    stored_bands = [
        {"asset": "A", "issued_at": utc_datetime("2024-01-01"), "horizon": "year"}
    ]
    payloads = [
        make_page_payload(2, "$1"),
        make_page_payload(3, "$2"),
        make_page_payload(4, "$2.001"),
        make_page_payload(5, "$1"),
    ]
    data_dir = write_tables(
        tmp_path, forecast_payloads=payloads, forecast_bands=stored_bands
    )
    inserted_df = loads.forecast_page_load(spark, data_dir, skip_unchanged_years=True)
    forecasts = collect_sorted_tuples(inserted_df, "target", "issued_at")
    assert [issued_at.day for target, issued_at in forecasts if target == "year"] == [
        3,
        5,
    ]
    assert [issued_at.day for target, issued_at in forecasts if target == "month"] == [
        2,
        3,
        4,
        5,
    ]


def test_reports_include_rows_loaded_into_their_input_directory(spark, tmp_path):
    payloads = [payload(1, "chart", "a", chart_body((2, 8), (3, 6), (3.5, 99)))]
    warehouse = write_tables(
        tmp_path, price_payloads=payloads, crypto_daily=series("A", [5])
    )
    report = loads.daily_load_run(spark, warehouse, warehouse)
    lake.crypto_lake_merge(spark, warehouse, warehouse)

    assert collect_sorted_tuples(report) == [("crypto_daily", "A", 1, 3, day(3))]
    assert collect_sorted_tuples(prices.monthly_candles(spark, warehouse)) == [
        ("A", day(1), 5, 8, 5, 6)
    ]
    assert collect_sorted_tuples(lake.lake_table_reconciliation(spark, warehouse)) == [
        ("A", 2024, 0, 1, 0, 2)
    ]
    assert collect_sorted_tuples(
        lake.lake_year_read(spark, warehouse), "open_price"
    ) == [(6,), (8,)]
