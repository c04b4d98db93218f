"""Every file of a landing folder is accounted for and read once. Their content is made up."""

import gzip
import json
import os
import re
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright.loading import intake
from pricewright.plans import runs
from pricewright.sources import task_files
from pricewright.sources.file_text import TextDecoder
from pricewright.sources.landing import Manifest
from pricewright.sources.quarantine import Quarantine
from pricewright.sources.tables import read_stored_table
from tests.support import documents
from tests.support.compare import collect_sorted_tuples
from tests.support.stops import run_with_injected_failures
from tests.support.tables import utc_datetime

FORECAST_CSV = (
    "Date_Pred,Date,Close_Price_USD\n1/1/2024,1/2/2024,5\n1/1/2024,1/3/2024,6\n"
)


def sheet(n_trades):
    trades = (f"2024-01-{day:02d},buy,1,{day},0\n" for day in range(1, n_trades + 1))
    return "Date,type,amount,price,fee\n" + "".join(trades)


class Landing:
    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.inbox = tmp_path / "in %20 box"
        self.output = f"{tmp_path}/out"
        self.inbox.mkdir()

    def save(self, texts, second=0):
        for name, text in texts.items():
            path = self.inbox / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text if isinstance(text, bytes) else text.encode())
            os.utime(path, (second, second))

    def take_in(self, *columns, **options):
        manifest = runs.landing_folder_intake(
            self.spark, self.output, self.output, files_dir=str(self.inbox), **options
        )
        return collect_sorted_tuples(
            manifest, *columns or ("path", "status", "rows_added")
        )

    def stored(self, table, *columns):
        return collect_sorted_tuples(
            read_stored_table(self.spark, f"{self.output}/{table}"), *columns
        )


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, tmp_path)


def test_every_file_is_loaded_or_quarantined_regardless_of_path_or_size(spark, landing):
    page = documents.blog_page("2024-01-05", days=[("2024-01-06", "$2", "1%")])
    expected = {
        "sheets/CCC/_trades.csv": (sheet(2) + "Total,,3,,\n", "loaded", None, 2),
        "sheets/_DDD/2024/march/.a: b.gz": (sheet(3), "loaded", None, 3),
        "sheets/EEE/empty.csv": ("", "empty", "empty", 0),
        "sheets/EEE/notes.txt": ('a "quote', "unreadable", "not_csv", 0),
        "sheet/AAA/1.csv": (sheet(1), "misplaced", "misplaced", 0),
        "sheets/1.csv": (sheet(1), "misplaced", "misplaced", 0),
        "_SUCCESS": ("", "empty", "empty", 0),
        "csv/AAA/[1]*.csv": (FORECAST_CSV + "bad,line\n", "loaded", None, 2),
        "csv/AAA/[1]* again.csv": (FORECAST_CSV, "loaded", None, 0),
        "chart/coin/1.json": (
            documents.chart_body((1, 5), (2, 6), (3, 7)),
            "loaded",
            None,
            2,
        ),
        "chart/coin/2.json": ("<html>", "unreadable", "unreadable", 0),
        "bars/X/1.json": (documents.bars_body((1, "5")), "loaded", None, 1),
        "blog/AAA/1.html": (page, "loaded", None, 2),
        "blog/AAA/2.html": ("<p>Moved</p>", "unreadable", "no_date", 0),
        "rating/AAA/1.html": (documents.rating_page("2024-01-01"), "loaded", None, 3),
        "watchlists/stock/a.JSON": ('{"stocks": ["X", "Y"]}', "loaded", None, 2),
        "watchlists/stock/b.json": (
            '{"stocks": ["Z"',
            "unreadable",
            "no_stock_list",
            0,
        ),
        "watchlists/bonds/c.txt": ("Z", "misplaced", "misplaced", 0),
    }
    landing.save({path: text for path, (text, *_) in expected.items()})
    manifest = landing.take_in("path", "status", "reason", "rows_added", "id")
    assert [row[:-1] for row in manifest] == sorted(
        (p, *e[1:]) for p, e in expected.items()
    )
    assert landing.stored("ledger_trades", "asset") == [("CCC",)] * 2 + [("_DDD",)] * 3

    quarantined = {
        (source_id, *reasons)
        for name in os.listdir(f"{landing.output}/quarantine")
        for source_id, _, reasons in collect_sorted_tuples(
            Quarantine(spark, landing.output, name).read()
        )
    }
    ids = {path: file_id for path, *_, file_id in manifest}
    bad_rows = {
        (ids[p], "missing_value")
        for p in ("sheets/CCC/_trades.csv", "csv/AAA/[1]*.csv")
    }
    assert quarantined == bad_rows | {
        (ids[p], e[2]) for p, e in expected.items() if e[2]
    }


def test_latest_sheet_version_is_loaded_regardless_of_file_name(landing, tmp_path):
    landing.save({"sheets/A/9.csv": sheet(1), "sheets/B/z.csv": sheet(1)})
    landing.save({"sheets/A/10.csv": sheet(2), "sheets/C/told.csv": sheet(4)})
    landing.save(
        {"sheets/B/a.csv": sheet(3), "sheets/C/untold.csv": sheet(1)}, second=60
    )
    receipt = {
        "path": "sheets/C/told.csv",
        "arrived_at": utc_datetime("2024-01-01"),
        "source_id": 7,
    }
    pq.write_table(pa.Table.from_pylist([receipt] * 2), tmp_path / "receipts")
    columns = ("id", "path", "source_id", "status", "rows_added")
    assert [
        row[1:] for row in landing.take_in(*columns, receipts=f"{tmp_path}/receipts")
    ] == [
        ("sheets/A/9.csv", None, "superseded", 0),
        ("sheets/B/z.csv", None, "superseded", 0),
        ("sheets/A/10.csv", None, "loaded", 2),
        ("sheets/B/a.csv", None, "loaded", 3),
        ("sheets/C/untold.csv", None, "superseded", 0),
        ("sheets/C/told.csv", 7, "loaded", 4),
    ]


def test_incremental_run_reads_only_new_or_modified_files(
    landing, monkeypatch, tmp_path
):
    def spy_with_content(files_df, folder, decode):
        opened_paths.append(
            [path for (path,) in collect_sorted_tuples(files_df, "path")]
        )
        return task_files.with_content(files_df, folder, decode)

    opened_paths = []
    monkeypatch.setattr(intake, "with_content", spy_with_content)
    landing.save({"csv/A/1.csv": FORECAST_CSV, "sheets/A/trades.csv": sheet(1)})
    landing.take_in()
    landing.save({"sheets/A/trades.csv": sheet(3)}, second=60)
    manifest = landing.take_in("run_no", "path", "rows_added")
    assert manifest == [
        (1, "csv/A/1.csv", 2),
        (1, "sheets/A/trades.csv", 1),
        (2, "sheets/A/trades.csv", 2),
    ]
    paths_before = set(tmp_path.rglob("*"))
    assert landing.take_in("run_no", "path", "rows_added") == manifest
    assert set(tmp_path.rglob("*")) == paths_before
    assert opened_paths == [
        ["csv/A/1.csv", "sheets/A/trades.csv"],
        ["sheets/A/trades.csv"],
    ]


def test_incremental_quarantine_is_single_pass_and_idempotent_after_failure(
    landing, monkeypatch, written_plans
):
    landing.save({"csv/A/1.csv": FORECAST_CSV + "bad,line\n"})
    landing.take_in()
    landing.save(
        {f"csv/A/{name}.csv": FORECAST_CSV + "bad,line\n" * 2 for name in (2, 3)}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Manifest, "settle", Mock(side_effect=InterruptedError))
        landing.take_in()
    first_id, *later_ids = landing.take_in("id")
    assert landing.stored("quarantine/forecast_files", "source_id") == sorted(
        [first_id, *later_ids * 2]
    )
    assert not re.search(
        r"InMemoryTableScan\nOutput.* reasons#", "".join(written_plans)
    )


def test_failure_before_each_commit_causes_no_lost_files_or_duplicate_rows(landing):
    landing.save(
        {"csv/A/1.csv": FORECAST_CSV, "sheets/A/1.csv": sheet(3), "stray": "x"}
    )
    manifest, n_failures = run_with_injected_failures(
        lambda: landing.take_in("run_no", "status", "rows_added")
    )
    assert n_failures >= 8
    assert manifest == [(1, "loaded", 2), (1, "loaded", 3), (1, "misplaced", 0)]
    assert landing.stored("ledger_trades", "price") == [(1,), (2,), (3,)]
    assert landing.stored("forecast_daily", "close_price") == [(5,), (6,)]


def test_manifest_tracks_files_changed_after_interrupted_run(
    spark, landing, monkeypatch
):
    landing.save(
        {"csv/A/gone.csv": FORECAST_CSV, "csv/B/growing.csv": FORECAST_CSV[:40]}
    )
    landing.save({"csv/C/large.csv": "x" * 99})
    Manifest(spark, landing.output).claim(
        str(landing.inbox), None, utc_datetime("2024-01-01")
    )
    (landing.inbox / "csv/A/gone.csv").unlink()
    landing.save({"csv/B/growing.csv": FORECAST_CSV})
    monkeypatch.setattr(intake, "MAX_FILE_BYTES", 98)
    assert landing.take_in("run_no", "asset", "reason", "rows_added") == [
        (1, "A", "changed_or_gone", 0),
        (1, "B", "changed_or_gone", 0),
        (1, "C", "too_large", 0),
        (2, "B", None, 2),
    ]
    rejects = landing.stored("quarantine/landing_files", "record")
    assert sorted(json.loads(record)["asset"] for (record,) in rejects) == [
        "A",
        "B",
        "C",
    ]


def test_compressed_and_legacy_encoded_files_preserve_accents_or_are_rejected(landing):
    accented_csv = sheet(1).replace("buy", "dépôt")
    file_contents = {
        "sheets/A/packed": gzip.compress(accented_csv.encode("utf-16")),
        "sheets/B/legacy.csv": accented_csv.encode("cp1252"),
        # Deliberately truncated for the test.
        "sheets/C/cut.csv.gz": gzip.compress(sheet(9).encode())[:-9],
    }
    landing.save(file_contents)
    columns = ("run_no", "asset", "reason", "rows_added")
    first_manifest = [
        (1, "A", None, 1),
        (1, "B", "bad_encoding", 0),
        (1, "C", "bad_compression", 0),
    ]
    assert landing.take_in(*columns) == first_manifest
    retry_manifest = landing.take_in(
        *columns, retry=["bad_encoding"], encoding="cp1252"
    )
    assert retry_manifest == [*first_manifest, (2, "B", None, 1)]
    assert landing.stored("ledger_trades", "asset", "txn_type") == [
        ("A", "dépôt"),
        ("B", "dépôt"),
    ]


@pytest.mark.parametrize(
    ("content", "text", "fault"),
    [
        ("\ufeffé".encode(), "\ufeffé", None),
        ("\ufeffé".encode("utf-16-be"), "é", None),
        (gzip.compress(b"one ") + gzip.compress(b"two"), "one two", None),
        (pa.compress(b"x" * 99, "zstd", asbytes=True), "x" * 99, None),
        (gzip.compress("€".encode() * 2_000_000), None, "too_large"),
        ("é".encode("cp1252") * 50, None, "too_large"),
        (gzip.compress(b""), None, "empty"),
        # Deliberately corrupted for the test.
        (gzip.compress(b"text")[:-8] + bytes(8), None, "bad_compression"),
        (
            pa.compress(bytes(range(99)), "zstd", asbytes=True)[:-9],
            None,
            "bad_compression",
        ),
        ("é".encode("utf-16")[:-1], None, "bad_encoding"),
        (b"\x81", None, "bad_encoding"),
    ],
    ids=range(11),
)
def test_decoder_returns_full_text_or_error_reason(content, text, fault):
    assert TextDecoder(99, "cp1252")(content) == (text and text.encode(), fault)


def test_unknown_encoding_raises_before_files_are_claimed(landing):
    with pytest.raises(LookupError, match="unknown encoding"):
        landing.take_in(encoding="cp0")
    assert not os.path.exists(landing.output)


def test_non_utf8_file_name_is_listed(spark, landing):
    landing.save({os.fsdecode(b"csv/A/caf\xe9.csv"): FORECAST_CSV})
    files_df = task_files.list_files(spark, str(landing.inbox))
    assert collect_sorted_tuples(files_df, "path") == [("csv/A/caf\\xe9.csv",)]


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="landing folder"):
        runs.landing_folder_intake(spark, str(tmp_path))


def test_file_modified_within_quiet_period_is_deferred(landing):
    def ingest_at(time):
        return landing.take_in(
            load_time=utc_datetime(f"1970-01-01 {time}"), quiet_seconds=60
        )

    landing.save({"csv/AAA/whole.csv": FORECAST_CSV}, second=60)
    landing.save({"csv/BBB/growing.csv": FORECAST_CSV[:-12]}, second=61)
    assert ingest_at("00:02") == [("csv/AAA/whole.csv", "loaded", 2)]
    landing.save({"csv/BBB/growing.csv": FORECAST_CSV}, second=125)
    assert ingest_at("00:04")[1:] == [("csv/BBB/growing.csv", "loaded", 2)]


def test_unreadable_file_is_retried_on_request(spark, landing):
    columns = ("run_no", "status", "reason", "rows_added")
    landing.save({"csv/AAA/1.csv": FORECAST_CSV})
    Manifest(spark, landing.output).claim(
        str(landing.inbox), None, utc_datetime("2024-01-01")
    )
    landing.save({"csv/AAA/1.csv": "being copied back"})
    intake_options = {"load_time": utc_datetime("1970-01-01"), "quiet_seconds": 60}
    failed_entries = landing.take_in(*columns, **intake_options)
    assert failed_entries == [(1, "unreadable", "changed_or_gone", 0)]

    landing.save({"csv/AAA/1.csv": FORECAST_CSV})
    assert landing.take_in(*columns, retry=["too_large"]) == failed_entries
    for _ in range(2):
        entries = landing.take_in(*columns, retry=["changed_or_gone"])
        assert entries == [*failed_entries, (2, "loaded", None, 2)]


def test_permission_error_is_reported_but_storage_error_fails_task():
    def make_failing_filesystem(error):
        return Mock(open_input_file=Mock(side_effect=error))

    assert task_files._content(
        make_failing_filesystem(PermissionError), "a.csv", 1
    ) == (None, "no_permission")
    with pytest.raises(ConnectionError):
        task_files._content(make_failing_filesystem(ConnectionError), "a.csv", 1)
