"""Tests for ingesting raw files from a landing directory."""

import os
import re
import time

from pricewright.operators import ledger
from pricewright.plans import loads, runs
from pricewright.sources.tables import read_stored_table
from tests.support.compare import collect_sorted_tuples
from tests.support.documents import bars_body, chart_body
from tests.support.tables import day, utc_datetime, write_tables

FORECAST_CSV_TEMPLATE = (
    "\ufeffDate_Pred,Date,Close_Price_USD\r\n1/1/2024,1/2/2024,{}\r\n"
)
SHEET_HEADER = "Date,type,amount,price,fee\n"


def save(folder, texts):
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
        os.utime(folder / name, ns=(0, time.time_ns()))


def test_files_load_in_arrival_order_across_runs(spark, tmp_path):
    def load():
        return collect_sorted_tuples(
            runs.saved_files_load(
                spark, warehouse_dir, warehouse_dir, files_dir=str(landing_dir)
            )
        )

    landing_dir = tmp_path / "in box"
    warehouse_dir = f"{tmp_path}/ware house"
    first_batch = {
        "csv/COIN/2.csv": FORECAST_CSV_TEMPLATE.format(1.005),
        "csv/COIN/4.csv": FORECAST_CSV_TEMPLATE.format(9),
        "sheets/A%2FB/3.csv": SHEET_HEADER + "2024-01-05,buy,1,7,0",
        "watchlists/stock/5.json": '{"stocks": ["X"], "folder": "csv"}\n',
    }
    save(landing_dir, first_batch)
    assert load() == [
        ("forecast_daily", "COIN", 1, utc_datetime("2024-01-01"), 1.01),
        ("ledger_trades", "A/B", 1, utc_datetime("2024-01-05"), 7),
        ("watchlist", "X", 1, None, None),
    ]

    second_batch = {
        "sheets/A%2FB/1.csv": SHEET_HEADER
        + "2024-01-05,buy,1,7,0\n2024-01-06,sell,1,8,0",
        "watchlists/stock/6.txt": "X, Y\n",
    }
    save(landing_dir, second_batch)
    assert load() == [
        ("ledger_trades", "A/B", 1, utc_datetime("2024-01-06"), 8),
        ("watchlist", "Y", 1, None, None),
    ]
    manifest_rows = collect_sorted_tuples(
        read_stored_table(spark, f"{warehouse_dir}/landing_manifest"), "id", "path"
    )
    assert [path.rsplit("/")[-1][0] for _, path in manifest_rows] == list("243516")


def test_sheets_are_selected_and_parsed_once_despite_malformed_and_duplicate_files(
    spark, tmp_path, monkeypatch, written_plans
):
    def check_quarantine_and_delegate(*tables):
        assert get_reject_reasons("ledger_sheets") == ["missing_value"]
        return original_unrecorded_trades(*tables)

    def get_reject_reasons(name):
        quarantined_df = read_stored_table(spark, f"{output_dir}/quarantine/{name}")
        return sorted(
            reason for row in quarantined_df.collect() for reason in row.reasons
        )

    output_dir = f"{tmp_path}/out"
    original_unrecorded_trades = ledger.unrecorded_trades
    monkeypatch.setattr(ledger, "unrecorded_trades", check_quarantine_and_delegate)
    trades_csv = SHEET_HEADER + "2024-01-05,buy,1,7,0\n" * 2 + ",,,,\n"
    # The malformed sheets are synthetic test data.
    sheet_contents = [trades_csv, trades_csv, 'a "quote', "", "Date\n"]
    save(
        tmp_path / "files",
        {f"sheets/A/{n}.csv": text for n, text in enumerate(sheet_contents)},
    )
    save(tmp_path / "files", {"csv/A/empty.csv": "", "stray": "x"})

    load_summary = collect_sorted_tuples(
        runs.saved_files_load(spark, str(tmp_path), output_dir)
    )
    assert load_summary == [("ledger_trades", "A", 2, utc_datetime("2024-01-05"), 14)]
    assert get_reject_reasons("ledger_files") == ["missing_column", "not_csv"]
    assert get_reject_reasons("landing_files") == ["empty", "empty", "misplaced"]
    assert not os.path.exists(f"{output_dir}/forecast_daily")
    assert (
        sum(bool(re.search(r"max\(struct\(fetched_at", plan)) for plan in written_plans)
        == 1
    )


def test_daily_load_ingests_saved_responses(spark, tmp_path):
    bodies = {
        "bars/^A+ É/1.json": bars_body((1, "5")),
        "chart/coin/1.json": chart_body((2, 1), (3, 1)),
    }
    save(tmp_path / "files", bodies)
    data_dir = write_tables(
        tmp_path, coin_symbols=[{"coin_id": "coin", "ticker": "CN"}]
    )
    assert collect_sorted_tuples(
        loads.daily_load_run(spark, data_dir, files_dir=f"{tmp_path}/files")
    ) == [
        ("crypto_daily", "CN", 0, 1, day(2)),
        ("stock_daily", "^A+ É", 0, 1, day(1)),
    ]
