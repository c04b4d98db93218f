"""Tests for publishing reports as named tables and publishing files in bulk from executors."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import AnalysisException, PySparkException

from pricewright import cli
from pricewright.plans import returns
from pricewright.sources import files, task_files
from pricewright.sources.named_tables import NamedTables
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import day, utc_datetime, series, write_tables


def test_publish_creates_keeps_or_replaces_table_and_schema(spark, tmp_path):
    tables = NamedTables(spark, f"{tmp_path}/my `reports` 100%")
    first_version_df = tables.publish("numbers", spark.range(2), replace=False)
    tables.publish("numbers", spark.range(5), replace=False)
    assert collect_sorted_tuples(spark.sql("SELECT * FROM numbers")) == [(0,), (1,)]
    tables.publish("numbers", spark.sql("SELECT 'x' AS word, 7 AS id"))
    assert collect_sorted_tuples(spark.sql("SELECT * FROM numbers")) == [("x", 7)]
    assert collect_sorted_tuples(first_version_df) == [(0,), (1,)]

    tables.publish("numbers", spark.range(0))
    spark.sql("DROP VIEW numbers")
    assert tables.attach_all() == ["numbers"]
    assert spark.table("numbers").columns == ["id"] and spark.table("numbers").isEmpty()
    with pytest.raises(ValueError):
        tables.publish("../numbers", spark.range(1))


def test_publish_is_atomic_when_any_step_fails(spark, tmp_path, monkeypatch):
    tables = NamedTables(spark, str(tmp_path))
    failing_step = Mock(side_effect=InterruptedError)
    tables.publish("whole", spark.range(3))
    with pytest.raises(PySparkException):
        tables.publish("whole", spark.range(50).selectExpr("1 DIV (49 - id) AS id"))
    steps = [(files, "create_marker", 3), (NamedTables, "attach", 50)]
    for target, step, count_after_attach in steps:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, step, failing_step)
            tables.publish("whole", spark.range(50))
        assert spark.table("whole").count() == 3
        assert tables.attach("whole").count() == count_after_attach


def test_earlier_version_can_be_read_and_restored(spark, tmp_path):
    tables = NamedTables(spark, str(tmp_path))
    tables.publish("undone", spark.range(2))
    tables.publish("undone", spark.sql("SELECT 'bad' AS word"))
    assert collect_sorted_tuples(tables.read("undone", 1)) == [(0,), (1,)]
    with pytest.raises(LookupError):
        tables.restore("undone", 3)
    assert collect_sorted_tuples(spark.table("undone")) == [("bad",)]

    tables.restore("undone", 1)
    assert (
        collect_sorted_tuples(spark.table("undone"))
        == collect_sorted_tuples(tables.attach("undone"))
        == [(0,), (1,)]
    )
    assert collect_sorted_tuples(tables.read("undone", 2)) == [("bad",)]


def test_publish_does_not_replace_unrelated_catalog_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("theirs")
    with pytest.raises(AnalysisException):
        NamedTables(spark, str(tmp_path)).publish("theirs", spark.range(9))
    assert spark.table("theirs").count() == 2


def test_refresh_reports_added_removed_and_restated_returns(spark, tmp_path):
    def mark_late_arriving(rows):
        return [{**row, "modified_at": utc_datetime("2024-12-01")} for row in rows]

    def refresh(**options):
        return collect_sorted_tuples(
            returns.return_tables_refresh(spark, data_dir, data_dir, **options)
        )

    index_rows = mark_late_arriving(series("^BRDX", [4])) + series("^BRDX", [None, 1])
    data_dir = write_tables(
        tmp_path,
        crypto_daily=series("C", [100])
        + mark_late_arriving(series("C", [150], first_day=32)),
        stock_daily=index_rows + series("S", [None, 2]),
        watchlists=[{"market": "stock", "layout": "text", "content": "S"}],
    )
    assert {row[3] for row in refresh(loaded_before=utc_datetime("2024-12-01"))} == {
        "added"
    }
    assert refresh() == [
        ("crypto_annual_returns", "C", day(1), "same", None, None),
        ("crypto_monthly_returns", "C", day(1), "restated", None, 50),
        ("crypto_monthly_returns", "C", date(2024, 2, 1), "added", None, None),
        ("stock_annual_returns", "S", day(1), "removed", -50, None),
    ]
    assert {row[3] for row in refresh()} == {"same"}
    assert collect_sorted_tuples(spark.sql("SELECT * FROM index_annual_returns")) == [
        ("^BRDX", 2024, 4, 1, -75)
    ]


def test_cli_publishes_job_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_tables(tmp_path, crypto_daily=series("COIN", [100, 104]))
    cli.main(["daily_changes", data_dir, "--publish-in", data_dir])
    assert collect_sorted_tuples(
        spark.sql("SELECT count(change_pct) FROM daily_changes")
    ) == [(1,)]


def bars(spark, symbols, price):
    columns = ("open_price", "close_price", "adj_close_price", "volume")
    return spark.range(symbols.start, symbols.stop).selectExpr(
        "'é/' || id AS asset",
        "DATE '2024-01-01' price_date",
        *(f"{price} {c}" for c in columns),
    )


def read_csv_prices(csv_files):
    rows = collect_sorted_tuples(csv_files.read(), "file_key", "open_price_usd")
    return sorted((int(key.removeprefix("é/")), price) for key, price in rows)


def test_object_store_prefix_is_moved_file_by_file(tmp_path):
    def move_file(source, target):
        assert Path(source).is_file()
        Path(target).parent.mkdir(parents=True, exist_ok=True)
        Path(source).replace(target)

    for name in ("old/key/a", "old/key/b", "new/key/c"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    object_store = Mock(
        type_name="s3", get_file_info=LocalFileSystem().get_file_info, move=move_file
    )
    task_files._move(object_store, f"{tmp_path}/old/key", f"{tmp_path}/new/key")
    assert sorted(path.name for path in tmp_path.glob("new/key/*")) == ["a", "b", "c"]
