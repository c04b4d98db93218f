"""Test stock splits and money-weighted returns against hand-computed and pure-Python results."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from pricewright.plans import ledger, prices
from tests.support.compare import records
from tests.support.tables import day, utc_datetime, read_rows, series


def make_bar_rows(asset, *bars):
    return [
        {
            "asset": asset,
            "price_date": day(3 * i),
            "open_price": open_price,
            "close_price": close_price,
        }
        for i, (open_price, close_price) in enumerate(bars)
    ]


def test_adjusts_price_history_to_latest_share_basis(run):
    stocks = make_bar_rows("S", (90, 100), (25.5, 30), (60, 64), (65, 66))
    rows = run(prices.split_adjusted_prices, stock_daily=stocks)
    actual = [
        (ratio, factor, open_price, volume)
        for _, _, ratio, factor, open_price, *_, volume in rows
    ]
    assert actual == [(1, 2, 45, 2), (4, 0.5, 51, 0.5), (0.5, 1, 60, 1), (1, 1, 65, 1)]


def test_detects_splits_only_for_near_integer_price_ratios(run):
    cases = {
        "at the upper edge": (2.06, 1, 2),
        "beyond it": (2.07, 1, 1),
        "at the lower edge": (1.94, 1, 2),
        "below it": (1.93, 1, 1),
        "half rounds up": (20.5, 1, 21),
        "a dollar": (1, 0.5, 2),
        "pennies": (0.98, 0.49, 1),
        "zero": (10, 0, 1),
        "negative": (10, -5, 1),
        "huge": ("9" * 18 + ".99", 0.01, 1e20),
        "^index": (200, 100, 1),
    }
    stocks = [
        row
        for name, (prev_close, next_open, _) in cases.items()
        for row in make_bar_rows(name, (1, prev_close), (next_open, 1))
    ]
    rows = run(prices.split_adjusted_prices, stock_daily=stocks)
    ratios = {
        asset: ratio for asset, price_date, ratio, *_ in rows if price_date == day(3)
    }
    assert ratios == {name: ratio for name, (*_, ratio) in cases.items()}


def test_money_weighted_return_for_simple_holdings(run):
    def trade(asset, days_before, txn_type, amount, price, fee=0):
        ts = utc_datetime("2024-01-01 23:59") - timedelta(days_before)
        return dict(
            asset=asset, ts=ts, txn_type=txn_type, amount=amount, price=price, fee=fee
        )

    trades = [
        trade("held", 730, " Buy", 1, 99, fee=1),
        trade("held", 0, "buy", 5, 1),
        trade("held", 9, "gift", 5, 1),
        trade("sold", 730, "buy", 2, 100),
        trade("sold", 365, "sell", 2, 50),
        trade("free", 365, "buy", 1, 0),
        trade("ancient", 365 * 1000, "buy", 1, 121 / 1.01**1000),
        trade("unpriced", 365, "buy", 1, 1),
    ]
    crypto_prices = [
        row
        for name in ("held", "sold", "free", "ancient")
        for row in series(name, [121, 0])
    ]
    rows = run(
        ledger.ledger_money_weighted_return,
        ledger_trades=trades,
        crypto_daily=crypto_prices,
    )
    assert rows[2][:5] == ("held", date(2024, 1, 1), 1, 100, 121)
    expected_rates = {"ancient": 0.01, "free": None, "held": 0.1, "sold": -0.5}
    assert {row[0]: row[-1] for row in rows} == pytest.approx(expected_rates, abs=1e-7)


def test_annual_rate_compounds_cash_flows_to_market_value(spark, data_dir):
    latest_quotes = {}
    cash_flows = defaultdict(list)
    units = defaultdict(float)
    for row in sorted(
        read_rows(data_dir, "crypto_daily"), key=lambda row: row["price_date"]
    ):
        if row["open_price"] > 0:
            latest_quotes[row["asset"]] = row["price_date"], float(row["open_price"])
    for row in read_rows(data_dir, "ledger_trades"):
        sign = {"buy": 1, "sell": -1}.get(row["txn_type"].strip(" ").lower())
        age_days = (
            latest_quotes.get(row["asset"], [date.min])[0] - row["ts"].date()
        ).days
        if sign and age_days > 0:
            cash_flows[row["asset"]].append(
                (sign * row["amount"] * row["price"] + row["fee"], age_days)
            )
            units[row["asset"]] += sign * row["amount"]

    def residual(asset, rate):
        future_value = math.fsum(
            amount * (1 + rate) ** (age_days / 365)
            for amount, age_days in cash_flows[asset]
        )
        return future_value - units[asset] * latest_quotes[asset][1]

    rows = records(ledger.ledger_money_weighted_return(spark, data_dir))
    assert {row["asset"]: row["n_trades"] for row in rows} == {
        asset: len(flows) for asset, flows in cash_flows.items()
    }
    assert any(row["annual_rate"] for row in rows)
    for row in rows:
        asset, rate = row["asset"], row["annual_rate"]
        assert row["net_paid"] - row["market_value"] == pytest.approx(
            residual(asset, 0), abs=1e-6
        )
        assert (rate is not None) == (residual(asset, -0.99) * residual(asset, 100) < 0)
        assert (
            rate is None
            or residual(asset, rate - 2e-7) * residual(asset, rate + 2e-7) <= 0
        )
