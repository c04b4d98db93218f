"""Test importing a lake written by another loader and compacting lake files."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright.plans import lake as jobs
from pricewright.sources import files
from tests.support.compare import collect_sorted_tuples
from tests.support.documents import chart_body, payload
from tests.support.stops import run_with_injected_failures
from tests.support.tables import day, utc_datetime, write_tables

COLUMN_MAPPING = {
    "Coin": "asset",
    "Open": "open_price",
    "Traded": "volume",
    "Cap": "market_cap",
}
CANONICAL_COLUMN_DATA = {
    "asset": ["A"],
    "open_price": [1.0],
    "volume": [1.0],
    "market_cap": [1.0],
}


def write_file(path, columns, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, **options)


def theirs(n_rows=1, **columns):
    defaults = {"Coin": ["A"], "Open": [1.0], "Traded": [1.0], "Cap": [1.0]}
    return {name: values * n_rows for name, values in defaults.items()} | columns


def snapshot(folder):
    return {path: path.is_file() and path.read_bytes() for path in folder.rglob("*")}


@pytest.fixture
def old_lake(tmp_path):
    """Create a legacy lake covering every row outcome, with string and timestamp date columns."""
    root = tmp_path / "lake/crypto"
    string_date_data = theirs(
        5,
        Coin=["A", "A", None, "A", "A"],
        price_date=["2023-12-31", "2024-01-05", "NaT", "2024-02-30", "2024-01-05"],
        Open=[1.0, 2.0, 3.0, 4.0, math.nan],
        file_id=[2] * 5,
    )
    write_file(root / "year=2024/new.parquet", string_date_data, row_group_size=2)
    timestamp_data = theirs(
        Date=[utc_datetime("2023-12-31 23:59")], Open=[6.0], file_id=[1]
    )
    write_file(root / "year=2023/old.parquet", timestamp_data)
    return root


EXPECTED_OUTCOMES = [
    (1, 0, "superseded", day(0), 6),
    (2, 0, "kept", day(0), 1),
    (2, 1, "kept", day(5), 2),
    (2, 2, "no_asset", None, 3),
    (2, 3, "bad_date", None, 4),
    (2, 4, "missing_measure", day(5), None),
]


def run_lake_import(spark, folder, output_dir=None, **options):
    outcomes_df = jobs.foreign_lake_takeover(
        spark, str(folder), str(output_dir or folder), **options
    )
    return collect_sorted_tuples(
        outcomes_df, "file_id", "row_no", "outcome", "price_date", "open_price"
    )


def test_interrupted_import_keeps_or_quarantines_each_row_exactly_once(
    spark, old_lake, tmp_path
):
    outcomes, n_failures = run_with_injected_failures(
        lambda: run_lake_import(spark, tmp_path, columns=COLUMN_MAPPING)
    )
    assert (outcomes, n_failures) == (EXPECTED_OUTCOMES, 2)
    before = snapshot(tmp_path)
    assert (
        run_lake_import(spark, tmp_path, columns=COLUMN_MAPPING) == EXPECTED_OUTCOMES
        and snapshot(tmp_path) == before
    )

    chart_payloads = [payload(1, "chart", "a", chart_body((5, 9), (6, 7), (7, 0)))]
    data_dir = write_tables(tmp_path / "in", price_payloads=chart_payloads)
    jobs.crypto_lake_merge(spark, data_dir, str(tmp_path))
    parquet_rows = collect_sorted_tuples(
        spark.read.parquet(str(old_lake)), "price_date", "year", "month", "open_price"
    )
    assert parquet_rows == [
        (day(0), 2023, "12", 1),
        (day(5), 2024, "01", 2),
        (day(6), 2024, "01", 7),
    ]


def test_missing_asset_and_date_columns_are_read_from_partition_paths(spark, tmp_path):
    partition_dir = tmp_path / "lake/crypto/year=2024"
    prices = theirs(3, Coin=["^A/B+ 5%", "007", None], Date=[day(1), day(2), day(3)])
    pq.write_to_dataset(
        pa.table(prices), partition_dir, partition_cols=["Coin", "Date"]
    )
    write_file(
        partition_dir / "asset=B/price_date=2024-01-01/own.parquet",
        theirs(Date=[day(4)]),
    )
    outcomes_df = jobs.foreign_lake_takeover(
        spark, str(tmp_path), str(tmp_path), columns=COLUMN_MAPPING
    )
    assert collect_sorted_tuples(outcomes_df, "price_date", "asset", "outcome") == [
        (day(1), "^A/B+ 5%", "kept"),
        (day(2), "007", "kept"),
        (day(3), None, "no_asset"),
        (day(4), "A", "kept"),
    ]


def add_batch(tmp_path, batch_number):
    path = tmp_path / f"lake/crypto/year=2024/part-{batch_number}.parquet"
    write_file(
        path,
        CANONICAL_COLUMN_DATA
        | {"price_date": [day(batch_number)], "payload_id": [batch_number]},
    )
    return path.parent
