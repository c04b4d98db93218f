"""Tests for ledger worksheet files against Python's CSV reader and hand-computed results."""

import csv
import io
import json
import math
import re
from collections import Counter

from pricewright.plans import ledger, loads
from pricewright.sources.quarantine import Quarantine
from tests.support.brute_pages import parse_timestamp
from tests.support.compare import assert_same_rows, records, collect_sorted_tuples
from tests.support.tables import utc_datetime, read_rows, write_tables

HEADER = "Date,type,amount,price,fee"


def make_ledger_file(file_id, asset, *lines):
    return {"file_id": file_id, "asset": asset, "body": "\n".join(lines)}


def parse_csv_records(body):
    """Return a worksheet's CSV records, or None if it is malformed or lacks required columns."""
    text = (body or "").removeprefix("\ufeff")
    unquoted_text = re.sub(r'(?:^|(?<=[,\n]))(?:"[^"]*")+(?=,|\r?\n|\Z)', "", text)
    if '"' in unquoted_text or "\r" in unquoted_text.replace("\r\n", ""):
        return None
    csv_records = list(csv.reader(io.StringIO(text, newline="")))
    return (
        csv_records
        if csv_records and set(HEADER.split(",")) <= set(csv_records[0])
        else None
    )


def number(text):
    match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    )
    return float(text) if match and math.isfinite(float(text)) else None


def read_valid_files(data_dir):
    """Yield (file_id, asset, rows) for each valid file, deduplicated and in arrival order."""
    files = {
        (f["fetched_at"], f["file_id"]): f for f in read_rows(data_dir, "ledger_files")
    }
    for (_, file_id), file in sorted(files.items()):
        if csv_records := parse_csv_records(file["body"]):
            rows = [
                parse_sheet_row(csv_records[0], *entry)
                for entry in enumerate(csv_records[1:], 2)
            ]
            yield file_id, file["asset"], rows


def parse_sheet_row(header, row_no, record):
    def get_cell(name):
        index = header.index(name) if name in header else len(record)
        return "".join(record[index : index + 1]) or None

    text_fields = {
        "date_text": get_cell("Date"),
        "txn_type": get_cell("type"),
        "note": get_cell("note"),
    }
    numeric_fields = {
        name: number(get_cell(name)) for name in ("amount", "price", "fee")
    }
    return {"row_no": row_no} | text_fields | numeric_fields


def parse_trades(rows):
    for row in rows:
        values = (row[name] for name in ("txn_type", "amount", "price", "fee"))
        trade = (parse_timestamp(row["date_text"] or ""), *values)
        if None not in trade and len(row["txn_type"]) <= 50:
            yield trade


def test_import_matches_python_csv_reader(spark, sample_dir):
    latest_by_asset = {
        asset: [{"asset": asset, "file_id": file_id} | row for row in rows]
        for file_id, asset, rows in read_valid_files(sample_dir)
    }
    expected = [row for rows in latest_by_asset.values() for row in rows]
    assert_same_rows(
        loads.ledger_file_import(spark, sample_dir), expected, rel=0, absolute=0
    )


def test_changes_match_python_list_diff(spark, sample_dir):
    latest_by_asset, expected = {}, []
    for file_id, asset, rows in read_valid_files(sample_dir):
        trades = list(parse_trades(rows if len(asset) <= 50 else []))
        if asset in latest_by_asset:
            prev_file_id, prev_trades = latest_by_asset[asset]
            changed_positions = (
                pos
                for pos, trade in enumerate(prev_trades)
                if trades[pos : pos + 1] != [trade]
            )
            expected.append(
                {
                    "file_id": file_id,
                    "asset": asset,
                    "prev_file_id": prev_file_id,
                    "n_trades": len(trades),
                    "n_added": (Counter(trades) - Counter(prev_trades)).total(),
                    "n_removed": (Counter(prev_trades) - Counter(trades)).total(),
                    "first_changed_pos": next(changed_positions, None),
                }
            )
        latest_by_asset[asset] = file_id, trades
    assert_same_rows(ledger.ledger_file_changes(spark, sample_dir), expected)


def test_latest_valid_file_is_loaded_into_ledger(spark, tmp_path):
    header = '\ufefffee,"Date",type,amount,price,note,fee\r'
    lines = [header, "", ' 1e-1 ,1/2/2024,buy,2,3,"a,""b""\n"']
    # Files 1, 3 and 4 are deliberately corrupted for the test.
    files = [
        make_ledger_file(1, "A", HEADER, 'a"b'),
        make_ledger_file(2, "A", *lines, '1e999,"",x'),
        make_ledger_file(3, "A", HEADER, '"'),
    ]
    files += [files[1], make_ledger_file(4, "B", "Date,type")]
    data_dir = write_tables(tmp_path, ledger_files=files)
    assert collect_sorted_tuples(
        loads.ledger_file_import(spark, data_dir, data_dir)
    ) == [
        ("A", 2, None, None, None, None, None, None, 2),
        ("A", 3, "1/2/2024", "buy", 2, 3, 0.1, 'a,"b"\n', 2),
        ("A", 4, None, "x", None, None, None, None, 2),
    ]
    rejects = records(Quarantine(spark, data_dir, "ledger_files").read())
    reasons = {json.loads(row["record"])["file_id"]: row["reasons"] for row in rejects}
    assert reasons == {3: ["not_csv"], 4: ["missing_column"]}
    appended_df = loads.ledger_sheet_load(spark, data_dir, data_dir)
    assert collect_sorted_tuples(appended_df, "ts", "amount") == [
        (utc_datetime("2024-01-02"), 2)
    ]

    write_tables(tmp_path, ledger_files=[*files, make_ledger_file(5, "A", HEADER)])
    assert loads.ledger_file_import(spark, data_dir, data_dir).isEmpty()


def test_changes_between_file_versions(run):
    trade1, trade2, trade3 = (f"2024-01-0{n},buy,{n},5,0" for n in (1, 2, 3))
    files = [
        make_ledger_file(1, "A", HEADER, trade1, trade2),
        make_ledger_file(
            2, "A", HEADER, '"Jan 1, 2024",buy,1.0,5E0,-0', "total,,3", trade2, trade2
        ),
        make_ledger_file(3, "A", "unreadable"),
        make_ledger_file(4, "A", HEADER, trade1, trade3, trade2),
        make_ledger_file(5, "A", HEADER, trade1, trade2, trade3),
        make_ledger_file(6, "A", HEADER),
        make_ledger_file(7, "A", HEADER),
        make_ledger_file(8, "B", HEADER, trade1),
    ]
    assert run(ledger.ledger_file_changes, ledger_files=[*files, files[1]]) == [
        (2, "A", 1, 3, 1, 0, None),
        (4, "A", 2, 3, 1, 1, 1),
        (5, "A", 4, 3, 0, 0, 1),
        (6, "A", 5, 0, 0, 3, 0),
        (7, "A", 6, 0, 0, 0, None),
    ]
