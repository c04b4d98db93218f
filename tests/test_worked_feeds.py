"""Test feed, publication and ledger transformations against hand-computed expected results."""

import json

from pytest import approx

from pricewright.plans import feeds, lake, ledger, publications
from tests.support.documents import bars_body, chart_body, payload
from tests.support.tables import day, utc_datetime, series


def at(day_number, time="00:00"):
    return utc_datetime(f"{day(day_number)} {time}")


def make_trade(day_number, side, amount, price=1, fee=0, asset="A"):
    numeric_fields = {"amount": amount, "price": price, "fee": fee}
    return {"asset": asset, "ts": at(day_number), "txn_type": side, **numeric_fields}


def forecast(issue_day, target_day, price):
    return {
        "asset": "A",
        "issued_at": at(issue_day),
        "target_date": day(target_day),
        "close_price": price,
    }


def make_forecast_band(issue_day, horizon, target_day, price):
    return {
        **forecast(issue_day, target_day, None),
        "horizon": horizon,
        "avg_price": price,
    }


def test_classifies_chart_payload_statuses(run):
    valid_body = chart_body((1, 5), (2, None))
    misaligned_body = json.dumps(
        {**json.loads(valid_body), "market_caps": [[0, 1], [1, 1]]}
    )
    bodies = [
        valid_body,
        valid_body + ',"x":1',
        valid_body + ',"closed":true}',
        misaligned_body,
        chart_body(),
    ]
    payloads = [payload(n, "chart", "a", body) for n, body in enumerate(bodies)]
    payloads += [payloads[0], payload(5, "chart", "a", valid_body, status=None)]
    assert [
        row[2:] for row in run(feeds.chart_payload_checks, price_payloads=payloads)
    ] == [
        ("ok", 2),
        ("unreadable", None),
        ("unreadable", None),
        ("misaligned", None),
        ("empty", 0),
        ("http_error", None),
    ]


def test_chart_points_exclude_live_quote(run):
    payloads = [
        payload(1, "chart", "coin", chart_body((1, 5), (1.75, None), (2, 9)))
    ] * 2
    tickers = [{"coin_id": "coin", "ticker": "CN"}]
    assert run(feeds.chart_points, price_payloads=payloads, coin_symbols=tickers) == [
        (1, 0, "CN", day(1), "2024-01-01 00:00:00+00:00", 5, 10, 20),
        (1, 1, "CN", day(1), "2024-01-01 18:00:00+00:00", None, 10, 20),
    ]


def test_classifies_stock_response_statuses(run):
    rate_limit_message = "Our STANDARD API rate limit is 25 requests per day."
    error_bodies = [
        json.dumps({"Information": rate_limit_message}),
        '{"Information": "", "Note": "Wait"}',
    ]
    bodies = [
        bars_body((1, "x")),
        *error_bodies,
        bars_body(),
        bars_body((1, "1")) + ',"x":1',
        None,
    ]
    payloads = [payload(n, "bars", "A", body) for n, body in enumerate(bodies)]
    assert [
        row[2:] for row in run(feeds.bar_response_triage, price_payloads=payloads)
    ] == [
        ("ok", None),
        ("daily_limit", rate_limit_message),
        ("throttled", "Wait"),
        *[("missing", None)] * 3,
    ]


def test_skips_json_watchlist_with_trailing_text(run):
    contents = ['{"stocks": ["A"]}', '{"stocks": ["B"]},"x":1']
    watchlists = [
        {"market": "stock", "layout": "json", "content": content}
        for content in contents
    ]
    assert run(feeds.watchlist_symbols, watchlists=watchlists) == [("stock", "A", 1)]


def test_restatements_compare_values_numerically(run):
    closes = [("5", "7"), ("5.0", "8"), ("5.00", "7.0")]
    payloads = [
        payload(n, "bars", "A", bars_body((1, a), (2, b)))
        for n, (a, b) in enumerate(closes)
    ]
    restatements = run(feeds.provider_restatements, price_payloads=payloads)
    assert restatements == [("A", day(2), 3, 2, 7, 7, 1500, 1500)]


def test_high_water_mark_and_max_id_can_come_from_different_rows(run):
    high_water_marks = run(
        feeds.high_water_marks,
        crypto_daily=series("A", [1], 9) + series("A", [1], 2),
        ledger_trades=[{"asset": "B", "ts": at(3, "15:30")}],
    )
    assert high_water_marks == [
        ("crypto_daily", "A", at(9), 2, 2),
        ("ledger_trades", "B", at(3, "15:30"), 1, 1),
    ]


def test_load_report_counts_keys_by_date_year_not_partition_year(run):
    measures = {"open_price": 1, "volume": 1, "market_cap": 1}
    existing_rows = [
        {
            "market": "crypto",
            "folder_year": 2024,
            "asset": "A",
            "date_text": date_text,
            **measures,
        }
        for date_text in ("2023-12-31", "2023-12-31", "2024-03-01")
    ]
    payloads = [payload(1, "chart", "a", chart_body((0, 1), (1, 1), (2, None), (3, 1)))]
    report = run(
        lake.lake_load_report, lake_rows=existing_rows, price_payloads=payloads
    )
    assert report == [("crypto", 2023, 1, 0, 1), ("crypto", 2024, 1, 1, 2)]


def test_selects_latest_vintage_per_horizon_without_filling_from_older_vintages(run):
    latest = run(
        publications.latest_forecast_vintage,
        forecast_daily=[forecast(1, 5, 10), forecast(1, 6, 11), forecast(2, 5, 12)],
        forecast_bands=[make_forecast_band(1, "year", 1, 7)],
    )
    assert latest == [
        ("A", "day", day(5), at(2), 12, None, None),
        ("A", "year", day(1), at(1), 7, 1, 1),
    ]


def test_yearly_forecast_changes_include_new_prices_new_years_and_reversions(run):
    bands = [
        make_forecast_band(issue_day, "year", 1, price)
        for issue_day, price in enumerate([5, 5, 6, 5, 5], 1)
    ]
    bands += [
        make_forecast_band(5, "year", 367, 9),
        make_forecast_band(2, "month", 1, 99),
    ]
    changed = run(publications.changed_yearly_forecasts, forecast_bands=bands)
    assert [(row[1].day, row[4]) for row in changed] == [
        (1, 5),
        (3, 6),
        (4, 5),
        (5, 5),
        (5, 9),
    ]


def test_revision_compares_to_previous_vintage_with_same_target_date(run):
    rows = [
        forecast(1, 9, 0),
        forecast(2, 9, 40),
        forecast(3, 8, 1),
        forecast(4, 9, 50),
    ]
    assert run(publications.forecast_revisions, forecast_daily=rows) == [
        ("A", day(9), at(2), 40, at(1), 0, None),
        ("A", day(9), at(4), 50, at(2), 40, 25),
    ]


def test_publication_is_incomplete_when_any_component_is_missing(run):
    incomplete = run(
        publications.incomplete_publications,
        market_snapshot=[{"asset": "A", "issued_at": at(1)}],
        forecast_daily=[forecast(1, 5, 1), forecast(2, 5, 1), forecast(2, 6, 1)],
        forecast_bands=[
            make_forecast_band(1, "month", 1, 1),
            make_forecast_band(1, "year", 1, 1),
            make_forecast_band(2, "year", 1, 1),
        ],
    )
    assert incomplete == [("A", at(2), 0, 2, 0, 1)]


def test_forecast_is_scored_against_next_day_open(run):
    forecasts = [
        forecast(1, 2, 110),
        forecast(2, 3, 140),
        forecast(3, 4, 5),
        forecast(1, 9, 5),
    ]
    opens = series("A", [1, 1, 100, 200, 0])
    scores = run(
        publications.daily_forecast_accuracy,
        forecast_daily=forecasts,
        crypto_daily=opens,
    )
    assert scores == [("A", 1, 2, approx(-10), approx(20))]


def test_sentiment_forward_return_uses_open_seven_days_later(run):
    predictions = [(1, " Bullish", 12), (2, "BULLISH ", 12), (3, "bullish", 12)]
    snapshots = [
        {
            "asset": "A",
            "issued_at": at(issue_day, "23:00"),
            "sentiment": sentiment,
            "price": 10,
            "price_pred_7d": predicted_price,
        }
        for issue_day, sentiment, predicted_price in predictions
    ]
    opens = series("A", [100, 100, 100]) + series("A", [150, 90], 8)
    forward_returns = run(
        publications.sentiment_forward_returns,
        market_snapshot=snapshots,
        crypto_daily=opens,
    )
    assert forward_returns == [("A", "bullish", 2, approx(20), 1)]


def test_moving_average_window_spans_calendar_days_through_issue_date(run):
    snapshots = [{"asset": "A", "issued_at": at(51), "sma_50d": 33, "sma_200d": 20}]
    opens = series("A", [60, 20]) + series("A", [40, 999], 51)
    audit = run(
        publications.snapshot_average_audit,
        market_snapshot=snapshots,
        crypto_daily=opens,
    )
    assert audit == [("A", at(51), 2, 30, approx(10), 3, 40, -50)]


def test_running_position_orders_by_timestamp_then_id_and_allows_shorts(run):
    trades = [
        make_trade(2, "SELL ", 5, 3, 1),
        make_trade(1, "buy", 2, 10, 1),
        make_trade(1, "gift", 9),
        make_trade(2, "buy", 1, 4),
    ]
    positions = run(ledger.ledger_running_position, ledger_trades=trades)
    assert positions == [(1, "A", 2, -3, 7), (2, "A", 1, 2, 21), (4, "A", 3, -2, 11)]


def test_trade_to_market_asof_join_has_unbounded_lookback(run):
    trades = [
        make_trade(1, "buy", 1, 5),
        make_trade(3, "buy", 1, 110),
        make_trade(90, "buy", 1, 5),
    ]
    opens = series("A", [100, None, 0], 2)
    assert run(
        ledger.ledger_trade_vs_market, ledger_trades=trades, crypto_daily=opens
    ) == [
        (1, "A", None, None, None),
        (2, "A", day(2), 100, approx(10)),
        (3, "A", day(4), 0, None),
    ]


def test_trade_joins_sentiment_issued_at_or_before_trade_time(run):
    trades = [
        make_trade(1, "buy", 1, 7),
        make_trade(2, "Buy", 1, 10),
        make_trade(3, "buy", 3, 20),
    ]
    snapshots = [{"asset": "A", "issued_at": at(2), "sentiment": " Bearish"}]
    totals = run(
        ledger.ledger_by_sentiment, ledger_trades=trades, market_snapshot=snapshots
    )
    assert totals == [("A", None, "buy", 1, 1, 7), ("A", "bearish", "buy", 2, 4, 17.5)]


def test_average_price_is_null_only_when_amounts_sum_to_zero(run):
    amounts_by_side = {
        "a": [1e15, -1e15, 1],
        "b": [0.1, 0.2, -0.3],
        "c": [1e-30],
        "d": [1e30, 9e19, 9e19],
    }
    trades = [
        make_trade(1, side, amount, 2)
        for side, amounts in amounts_by_side.items()
        for amount in amounts
    ]
    assert [
        row[1:] for row in run(ledger.ledger_monthly_summary, ledger_trades=trades)
    ] == [
        ("a", 3, 1, 2),
        ("b", 3, 0, None),
        ("c", 1, 1e-30, 2),
        ("d", 3, approx(1e30 + 1.8e20, rel=1e-14), approx(2)),
    ]


def test_running_units_reset_when_position_closes(run):
    trade_args = [
        (1, "buy", 1e15),
        (1, "sell", 1e15),
        (1, "sell", 1e15),
        (1, "buy", 0.003),
        (1, "sell", 0.001),
    ]
    trades = [make_trade(*args, price=2) for args in trade_args]
    trade_args = [
        (1, "buy", 1e15),
        (32, "sell", 1e15),
        (32, "buy", 0.1),
        (61, "buy", 0.2),
    ]
    trades += [make_trade(*args, price=2, asset="B") for args in trade_args]
    assert [
        row[:4] for row in run(ledger.ledger_average_cost, ledger_trades=trades)
    ] == [
        ("A", "2024-01", approx(0.002), approx(0.004)),
        ("B", "2024-01", 1e15, 2e15),
        ("B", "2024-02", approx(0.1), approx(0.2)),
        ("B", "2024-03", approx(0.3), approx(0.6)),
    ]


def test_sale_lots_match_fifo_and_exclude_later_buys(run):
    trades = [
        make_trade(1, "buy", 2, 10, 2),
        make_trade(2, "buy", 3, 20),
        make_trade(5, "sell", 4, 30, 4),
    ]
    trades += [
        make_trade(6, "sell", 3, 40),
        make_trade(7, "buy", 5, 50),
        make_trade(9, "sell", 1, 60),
    ]
    assert run(ledger.ledger_sale_lots, ledger_trades=trades) == [
        (3, 1, "A", 2, 58, 22, 4),
        (3, 2, "A", 2, 58, 40, 3),
        (4, None, "A", 2, 80, None, None),
        (4, 2, "A", 1, 40, 20, 4),
        (6, 5, "A", 1, 60, 50, 2),
    ]


def test_sale_lots_handle_duplicate_trades_and_null_values(run):
    buy = make_trade(2, "buy", 2, 10) | {"id": 1}
    sell = make_trade(5, "sell", 3, 30) | {"id": 2}
    trades = [buy, buy, sell, sell, buy | {"amount": None}, sell | {"txn_type": None}]
    trades += [buy | {"id": 3, "asset": None, "ts": None}]
    trades += [sell | {"id": 4, "asset": None, "price": None}]
    assert run(ledger.ledger_sale_lots, ledger_trades=trades) == [
        (2, None, "A", 2, 60, None, None),
        (2, 1, "A", 1, 30, 10, 3),
        (2, 1, "A", 1, 30, 10, 3),
        (2, 1, "A", 2, 60, 20, 3),
        (4, None, None, 1, None, None, None),
        (4, 3, None, 2, None, 20, None),
    ]
