"""Tests that new rows get ids above the stored maximum without a full table scan."""

import re

import pytest

from pricewright.schemas import FORECAST_DAILY
from pricewright.sources.inputs import read_table
from pricewright.sources.tables import StoredTable
from pricewright.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import write_tables


@pytest.fixture
def forecast(spark, tmp_path):
    return read_table(
        spark, write_tables(tmp_path / "new", forecast_daily=[{}]), FORECAST_DAILY
    )


def test_id_assignment_skips_scan_after_copy_then_scans_only_last_commit(
    spark, tmp_path, forecast, written_plans
):
    def load_and_get_id_scans():
        with Warehouse(spark, data_dir, f"{tmp_path}/out") as warehouse:
            warehouse.load(FORECAST_DAILY, forecast)
        return re.findall(
            r"Location: (.*)\nReadSchema: struct<id:bigint>", written_plans[-1]
        )

    data_dir = write_tables(tmp_path / "given", forecast_daily=[{}, {}])
    assert load_and_get_id_scans() == []
    (scan_location,) = load_and_get_id_scans()
    assert re.fullmatch(r"[^,]*/commit=0*1-[^,]*", scan_location)


@pytest.mark.parametrize(
    ("given", "first_id"),
    [
        ([], 1),
        ([{"id": None}], 1),
        ([{"id": 7}, {"id": 2**40, "asset": None}, {"id": 7}, {"id": None}], 2**40 + 1),
    ],
)
def test_ids_continue_after_invalid_rows_and_across_loads_runs_and_compactions(
    spark, tmp_path, monkeypatch, forecast, given, first_id
):
    monkeypatch.setattr(StoredTable, "fan_in", 2)
    data_dir = write_tables(tmp_path / "given", forecast_daily=given)
    ids = []
    for batches in ([forecast, forecast], [forecast.limit(0), forecast]):
        with Warehouse(spark, data_dir, f"{tmp_path}/out") as warehouse:
            for batch in batches:
                ids += collect_sorted_tuples(
                    warehouse.load(FORECAST_DAILY, batch), "id"
                )
    assert ids == [(first_id,), (first_id + 1,), (first_id + 2,)]
