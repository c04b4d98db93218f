"""Helpers for reading and writing input tables without Spark."""

import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright import schemas

INPUT_SPECS = {
    spec.name: spec
    for spec in (
        schemas.CRYPTO_DAILY,
        schemas.STOCK_DAILY,
        schemas.LEDGER_TRADES,
        schemas.MARKET_SNAPSHOT,
        schemas.FORECAST_DAILY,
        schemas.FORECAST_BANDS,
        schemas.PRICE_PAYLOADS,
        schemas.FORECAST_PAYLOADS,
        schemas.LEDGER_SHEETS,
        schemas.LEDGER_FILES,
        schemas.LAKE_ROWS,
        schemas.WATCHLISTS,
        schemas.COIN_SYMBOLS,
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_datetime(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(day_number):
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def series(asset, prices, first_day=1):
    """Build price rows for consecutive days, skipping days whose price is None."""
    return [
        {"asset": asset, "price_date": day(day_number), "open_price": price}
        for day_number, price in enumerate(prices, first_day)
        if price is not None
    ]


def write_tables(folder, **tables):
    """Write every input table, empty unless rows are given. Omitted required columns get defaults."""
    folder.mkdir(exist_ok=True)
    for name, spec in INPUT_SPECS.items():
        rows = tables.get(name, [])
        columns = {
            column: pa.array(
                [
                    _resolve_column_value(row, row_number, column, spec)
                    for row_number, row in enumerate(rows, 1)
                ],
                _to_arrow_type(dtype),
            )
            for column, dtype in spec.columns.items()
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _to_arrow_type(dtype):
    return _ARROW_TYPES.get(dtype) or pa.decimal128(
        *map(int, re.findall(r"\d+", dtype))
    )


def _resolve_column_value(row, row_number, column, spec):
    dtype = spec.columns[column]
    defaults = {
        "bigint": row_number,
        "string": "x",
        "date": day(1),
        "timestamp": utc_datetime("2024-01-01"),
    }
    value = row.get(column, None if column in spec.optional else defaults.get(dtype, 1))
    return (
        Decimal(str(value))
        if dtype.startswith("decimal") and value is not None
        else value
    )
