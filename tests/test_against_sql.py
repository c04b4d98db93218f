"""Test that every job with a SQL equivalent returns the same rows as DuckDB."""

import importlib
import pkgutil
import re

import pytest

from pricewright import plans
from pricewright.catalog import discover_jobs
from pricewright.plans import loads, loads_sql
from tests.support.compare import assert_same_rows, records, run_sql
from tests.support.tables import read_rows

ORDERED_REPORTS = {
    "box_periods",
    "daily_change_histogram",
    "ledger_monthly_summary",
    "stock_annual_returns",
    "stock_monthly_returns",
}

# Large terms cancel in running totals, so floating-point error scales with them, not the result.
ABSOLUTE_TOLERANCES = {"ledger_running_position": 1e-6, "ledger_daily_valuation": 1e-6}


def get_job_sql_statements():
    """Return the SQL constants named after jobs, keyed by job name."""
    names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = (importlib.import_module(name) for name in names if name.endswith("_sql"))
    constants = {
        name: value for module in modules for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in discover_jobs()
        if name.upper() in constants
    }


@pytest.mark.parametrize("name", get_job_sql_statements())
def test_job_matches_sql_without_cross_joins_or_python_udfs(
    spark, data_dir, written_plans, name
):
    expected = run_sql(data_dir, get_job_sql_statements()[name])
    assert expected
    assert_same_rows(
        discover_jobs()[name](spark, data_dir),
        expected,
        absolute=ABSOLUTE_TOLERANCES.get(name, 1e-12),
        ordered=name in ORDERED_REPORTS,
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(written_plans)
    )


@pytest.mark.parametrize(
    ("load", "table", "sql"),
    [
        (loads.crypto_daily_load, "crypto_daily", loads_sql.NEW_CRYPTO_PRICES),
        (loads.stock_daily_load, "stock_daily", loads_sql.NEW_STOCK_PRICES),
        (loads.ledger_sheet_load, "ledger_trades", loads_sql.NEW_LEDGER_TRADES),
    ],
    ids=["crypto", "stock", "ledger"],
)
def test_load_matches_sql_and_assigns_new_ids(spark, data_dir, load, table, sql):
    appended_df = load(spark, data_dir)
    assert_same_rows(appended_df.drop("id"), run_sql(data_dir, sql))

    ids = [row["id"] for row in records(appended_df)]
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(row["id"] for row in read_rows(data_dir, table))
