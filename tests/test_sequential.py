"""Tests for order-dependent jobs, compared with row-by-row reference implementations."""

import time
from collections import deque
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pricewright.operators.sideways import find_anchored_boxes
from pricewright.plans import ledger, prices, publications
from tests.support.brute_series import read_rows_by_asset
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import day, utc_datetime, read_rows, series, write_tables


def test_anchored_boxes(spark, data_dir):
    boxes = []
    for asset, rows in read_rows_by_asset(
        data_dir, "crypto_daily", "price_date"
    ).items():
        low = high = None
        for row in rows:
            price = row["open_price"]
            if low is None or not low <= price <= high:
                low = price * Decimal("0.97")
                high = price * Decimal("1.03")
                start_fields = {"box_start": row["price_date"], "anchor_price": price}
                boxes.append({"asset": asset, "n_days": 0, **start_fields})
            boxes[-1].update(box_end=row["price_date"], n_days=boxes[-1]["n_days"] + 1)
    expected = [box for box in boxes if box["n_days"] >= 5]
    assert_same_rows(prices.anchored_box_periods(spark, data_dir), expected)


def test_steady_uptrend_forms_box_only_when_unanchored(spark, tmp_path):
    uptrend = series("A", [100, 102, 104, 106, 108, 110])
    data_dir = write_tables(tmp_path, crypto_daily=uptrend)
    assert collect_sorted_tuples(prices.box_periods(spark, data_dir)) == [
        ("A", day(1), day(6), 6)
    ]
    assert collect_sorted_tuples(prices.anchored_box_periods(spark, data_dir)) == []


def test_anchor_band_uses_full_decimal_precision(spark, tmp_path):
    anchor = "1000000000.000000000000000100"
    upper_bound = "1030000000.000000000000000103"
    opens = series("IN", [anchor] * 4 + [upper_bound]) + series(
        "OUT", [anchor] * 4 + [upper_bound[:-1] + "4"]
    )
    boxes_df = prices.anchored_box_periods(
        spark, write_tables(tmp_path, crypto_daily=opens)
    )
    assert collect_sorted_tuples(boxes_df) == [
        ("IN", day(1), day(5), 5, Decimal(anchor))
    ]


def test_anchored_boxes_on_long_series_finish_within_time_limit(spark):
    prices_df = spark.range(150_000).selectExpr(
        "'A' AS asset",
        "date_from_unix_date(int(id)) AS price_date",
        "decimal(1 + id div 6 % 2) AS open_price",
    )
    start_time = time.monotonic()
    assert collect_sorted_tuples(
        find_anchored_boxes(prices_df).groupBy("n_days").count()
    ) == [(6, 25_000)]
    assert time.monotonic() - start_time < 60


def expected_rsi(rows):
    deltas = [
        float(curr["open_price"] - prev["open_price"])
        for prev, curr in zip(rows, rows[1:])
    ]
    rsi_values = [None] * min(len(rows), 14)
    gain, loss = (
        sum(max(sign * delta, 0) for delta in deltas[:14]) / 14 for sign in (1, -1)
    )
    for i in range(14, len(rows)):
        if i > 14:
            delta = deltas[i - 1]
            gain = (13 * gain + max(delta, 0)) / 14
            loss = (13 * loss + max(-delta, 0)) / 14
        rsi_values.append(100 * gain / (gain + loss) if gain + loss else None)
    return [(row["price_date"], rsi) for row, rsi in zip(rows, rsi_values)]


def test_relative_strength(spark, data_dir):
    rows_by_asset = read_rows_by_asset(data_dir, "crypto_daily", "price_date")
    rsi_by_asset = {asset: expected_rsi(rows) for asset, rows in rows_by_asset.items()}
    expected = []
    for row in read_rows(data_dir, "market_snapshot"):
        issue_date = row["issued_at"].date()
        rsi_history = (
            pair for pair in rsi_by_asset.get(row["asset"], []) if pair[0] <= issue_date
        )
        latest_rsi = dict(
            zip(("price_date", "computed_rsi"), max(rsi_history, default=(None, None)))
        )
        snapshot = {
            "asset": row["asset"],
            "issued_at": row["issued_at"],
            "scraped_rsi": row["rsi_14d"],
        }
        expected.append({**snapshot, **latest_rsi})
    assert_same_rows(publications.snapshot_rsi_audit(spark, data_dir), expected)


def expected_average_costs(data_dir):
    monthly_summaries = {}
    for asset, trades in read_rows_by_asset(
        data_dir, "ledger_trades", "ts", "id"
    ).items():
        units = cost = 0.0
        for trade in trades:
            side = trade["txn_type"].strip(" ").lower()
            amount = trade["amount"]
            gain = 0.0
            if side not in ("buy", "sell") or amount <= 0:
                continue
            if side == "buy":
                units = units + amount
                cost = cost + amount * trade["price"] + trade["fee"]
            else:
                sold_units = min(amount, units)
                sold_cost = cost * sold_units / units if units else 0
                gain = sold_units * trade["price"] - sold_cost - trade["fee"]
                units, cost = units - sold_units, cost - sold_cost
            key = {"asset": asset, "month": f"{trade['ts']:%Y-%m}"}
            summary = monthly_summaries.setdefault(
                tuple(key.values()), {**key, "realized_gain": 0.0}
            )
            summary.update(
                units=units,
                cost_basis=cost,
                realized_gain=summary["realized_gain"] + gain,
            )
    return list(monthly_summaries.values())


def test_average_cost(spark, data_dir):
    assert_same_rows(
        ledger.ledger_average_cost(spark, data_dir), expected_average_costs(data_dir)
    )


def test_oversized_sell_does_not_cause_precision_loss_in_later_trades(spark, tmp_path):
    trade_specs = [
        ("buy", 0.5),
        ("sell", 1e15),
        ("buy", 0.003),
        ("buy", 0.004),
        ("sell", 0.001),
    ]
    trades = [
        {
            "ts": utc_datetime(f"2024-0{month}-05"),
            "txn_type": side,
            "amount": amount,
            "price": 9e4,
        }
        for month in (1, 2)
        for side, amount in trade_specs
    ]
    data_dir = write_tables(tmp_path, ledger_trades=trades)
    assert_same_rows(
        ledger.ledger_average_cost(spark, data_dir), expected_average_costs(data_dir)
    )


def expected_sale_lots(asset, trades):
    open_lots = deque()
    for trade in trades:
        side = trade["txn_type"].strip(" ").lower()
        remaining = Decimal(repr(min(trade["amount"], 1e18))).quantize(
            Decimal("1e-12"), ROUND_HALF_UP
        )
        if side not in ("buy", "sell") or not 0 < remaining < 10**18:
            continue
        unit_fee = trade["fee"] / float(remaining)
        if side == "buy":
            open_lots.append(
                {**trade, "left": remaining, "unit_cost": trade["price"] + unit_fee}
            )
        while side == "sell" and remaining:
            units = remaining
            buy_fields = dict.fromkeys(["buy_id", "cost", "held_days"])
            if open_lots:
                units = min(remaining, open_lots[0]["left"])
                held_days = (trade["ts"].date() - open_lots[0]["ts"].date()).days
                buy_fields = dict(
                    zip(
                        buy_fields,
                        (
                            open_lots[0]["id"],
                            float(units) * open_lots[0]["unit_cost"],
                            held_days,
                        ),
                    )
                )
                open_lots[0]["left"] -= units
                if not open_lots[0]["left"]:
                    open_lots.popleft()
            remaining -= units
            proceeds = float(units) * (trade["price"] - unit_fee)
            sell_fields = {
                "sell_id": trade["id"],
                "asset": asset,
                "units": units,
                "proceeds": proceeds,
            }
            yield sell_fields | buy_fields


def test_sale_lots(spark, data_dir):
    trades_by_asset = read_rows_by_asset(data_dir, "ledger_trades", "ts", "id")
    with localcontext(prec=60):
        expected = [
            lot
            for asset, trades in trades_by_asset.items()
            for lot in expected_sale_lots(asset, trades)
        ]
    assert_same_rows(ledger.ledger_sale_lots(spark, data_dir), expected)
