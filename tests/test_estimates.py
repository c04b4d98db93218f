"""Test that approximate aggregations stay within their stated error bounds."""

import math

import pytest

from pricewright.plans import feeds, feeds_sql, ledger, prices, prices_sql
from tests.support.compare import records, run_sql

CHANGES_BY_MONTH = f"""
SELECT date_trunc('month', price_date)::DATE AS month, list_sort(list(change_pct)) AS sorted
FROM ({prices_sql.DAILY_CHANGES}) WHERE change_pct IS NOT NULL GROUP BY 1
"""

VALUES_BY_TYPE = """
SELECT asset, lower(trim(txn_type, ' ')) AS txn_type, list_sort(list(abs(price * amount))) AS sorted
FROM ledger_trades GROUP BY 1, 2
"""


@pytest.mark.parametrize(
    ("job", "sql", "key"),
    [
        (prices.daily_change_quantiles, CHANGES_BY_MONTH, ("month",)),
        (ledger.ledger_trade_size_quantiles, VALUES_BY_TYPE, ("asset", "txn_type")),
    ],
    ids=["changes", "trade_sizes"],
)
def test_quantiles_are_within_rank_error_bound(spark, data_dir, job, sql, key):
    groups = {tuple(map(row.get, key)): row["sorted"] for row in run_sql(data_dir, sql)}
    for row in records(job(spark, data_dir)):
        values = groups.pop(tuple(map(row.pop, key)))
        n = row.pop("n")
        assert n == len(values)
        assert list(row.values()) == sorted(row.values())
        for name, estimate in row.items():
            quantile = int(name[1:]) / 100
            lower_bound = values[max(math.floor((quantile - 0.001) * n), 1) - 1]
            upper_bound = values[min(math.ceil((quantile + 0.001) * n + 1), n) - 1]
            assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12
    assert not groups


def test_feed_overlap_is_within_five_percent(spark, data_dir):
    rows = run_sql(data_dir, feeds_sql.EXACT_FEED_OVERLAP)
    exact_counts = {(row["source"], row["fetch_date"]): row for row in rows}
    for row in records(feeds.feed_overlap_estimate(spark, data_dir)):
        expected = exact_counts.pop((row["source"], row["fetch_date"]))
        assert row["n_rows"] == expected["n_rows"]
        assert row["approx_keys"] == pytest.approx(expected["n_keys"], rel=0.05, abs=2)
    assert not exact_counts
