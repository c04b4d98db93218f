"""Tests for report business rules, using small inputs with hand-computed results."""

from datetime import date

import pytest
from pytest import approx

from pricewright.operators.responses import parse_chart_responses, extract_daily_points
from pricewright.plans import feeds, ledger, prices, publications, returns, runs
from pricewright.schemas import COIN_SYMBOLS, PRICE_PAYLOADS
from pricewright.sources.inputs import read_table
from pricewright.sources.tables import read_stored_table
from tests.support.compare import collect_sorted_tuples
from tests.support.documents import chart_body, payload
from tests.support.tables import day, utc_datetime, series


def make_watchlist(market, entries):
    return [{"market": market, "layout": "text", "content": entries}]


def bar(asset, price_date, open_price, close_price):
    price_fields = {"open_price": open_price, "close_price": close_price}
    return {
        "asset": asset,
        "price_date": date.fromisoformat(price_date),
        **price_fields,
    }


def test_histogram_counts_first_row_in_null_bucket(run):
    histogram = run(
        prices.daily_change_histogram, crypto_daily=series("A", [100, 110, 99, 99])
    )
    assert histogram == [("A", bucket, 1, 25) for bucket in (None, -10, 1, 10)]


def test_large_moves_exclude_gains_of_exactly_4_or_above_40_percent(run):
    moves = run(
        prices.large_move_gaps,
        crypto_daily=series("A", [100, 105, 109.2, 163.8, 175.266]),
    )
    assert [(row[1], *row[-4:]) for row in moves] == [
        (day(2), 6, None, None, None),
        (day(5), 8, day(2), 6, 3),
    ]


def test_breakout_day_is_excluded_from_next_box(run):
    opens = series("A", [100, 103, 102, 101, 100, 120, 121, 122, 121, 120])
    assert run(prices.box_periods, crypto_daily=opens) == [("A", day(1), day(5), 5)]
    assert run(prices.box_breakouts, crypto_daily=opens) == [
        ("A", day(6), 5, "up", 1, None)
    ]


def test_missing_month_start_extends_previous_return_period(run):
    opens = (
        series("A", [100])
        + series("A", [150], first_day=33)
        + series("A", [120], first_day=61)
    )
    assert run(returns.crypto_monthly_returns, crypto_daily=opens) == [
        ("A", date(2024, 1, 1), 100, 120, 20),
        ("A", date(2024, 3, 1), 120, None, None),
    ]
    assert run(returns.top_monthly_movers, crypto_daily=opens) == []


def test_stock_annual_returns_use_benchmark_dates_with_listing_date_fallback(run):
    bars = [
        *(bar(asset, "2023-01-03", 10, 1) for asset in ("INDEX", "WHOLE", "GONE")),
        *(
            bar(asset, "2023-01-04", 20, 1)
            for asset in ("WHOLE", "LATE", "LISTED", "UNWATCHED")
        ),
        *(
            bar(a, "2023-12-29", 1, 30)
            for a in ("INDEX", "WHOLE", "LATE", "LISTED", "UNWATCHED")
        ),
        bar("GONE", "2023-12-28", 1, 30),
    ]
    listing_dates = dict.fromkeys(["WHOLE", "LISTED", "UNWATCHED"], date(2023, 1, 4))
    assert run(
        returns.stock_annual_returns,
        {"benchmark": "INDEX", "listing_days": listing_dates},
        stock_daily=bars,
        watchlists=make_watchlist("stock", "WHOLE,GONE,LATE,LISTED"),
    ) == [
        ("GONE", 2023, 10, None, None),
        ("LISTED", 2023, 20, 30, 50),
        ("UNWATCHED", 2023, 20, None, None),
        ("WHOLE", 2023, 10, 30, 200),
    ]


def test_period_is_incomplete_on_its_last_day(run):
    def get_last_trading_days(as_of):
        options = {"as_of": utc_datetime(as_of)}
        bars = series("^BRDX", [1, 1])
        return [
            row[3] for row in run(returns.trading_calendar, options, stock_daily=bars)
        ]

    assert get_last_trading_days("2024-01-31 23:59") == [None, None]
    assert get_last_trading_days("2024-02-01") == [day(2), None]


def test_constant_returns_have_null_correlation_despite_floating_point_noise(run):
    tables = {
        "crypto_daily": series("A", [1, 1.1, 1.21, 1.331, 1.4641]),
        "stock_daily": series("^BRDX", [10, 12, 9, 11, 20]),
    }
    assert run(returns.index_sensitivity, **tables) == [
        ("crypto", "A", 2024, 4, None, approx(0)),
        ("stock", "^BRDX", 2024, 4, approx(1), approx(1)),
    ]


def test_stock_fetch_plan_lags_crypto_by_one_day_at_2am_utc(run):
    options = {"as_of": utc_datetime("2024-01-10 02:00")}
    existing_rows = series("A", [1], first_day=8)
    measures = {"open_price": 1, "volume": 1, "market_cap": 1}
    tables = {
        "watchlists": make_watchlist("crypto", "a,new") + make_watchlist("stock", "A"),
        "crypto_daily": existing_rows,
        "stock_daily": existing_rows,
        "lake_rows": [
            {"market": "crypto", "asset": "A", "date_text": "2024-01-08", **measures}
        ],
    }
    assert run(feeds.crypto_fetch_plan, options, **tables) == [
        ("a", "A", 2, 3),
        ("new", "NEW", 365, 5),
    ]
    assert run(feeds.stock_fetch_plan, options, **tables) == [("A", day(9), day(10), 1)]


def test_average_trade_price_is_amount_weighted_and_null_for_zero_total(run):
    trade_specs = [
        ("buy", 1, 100),
        (" BUY", 3, 200),
        *(("fix", a, 5) for a in (0.1, 0.2, -0.3)),
    ]
    trades = [dict(zip(("txn_type", "amount", "price"), spec)) for spec in trade_specs]
    assert run(ledger.ledger_monthly_summary, ledger_trades=trades) == [
        ("2024-01", "buy", 2, 4, 175),
        ("2024-01", "fix", 3, approx(0), None),
    ]


def test_midnight_trade_is_valued_from_next_day(run):
    trade = {"asset": "A", "txn_type": "buy", "amount": 2, "price": 10, "fee": 1}
    tables = {"ledger_trades": [trade], "crypto_daily": series("A", [10, None, 15])}
    assert run(ledger.ledger_daily_valuation, **tables) == [("A", day(3), 2, 21, 30, 9)]


def test_forecast_band_is_scored_on_days_after_issue_date(run):
    band = {
        "asset": "A",
        "horizon": "month",
        "min_price": 30,
        "avg_price": 10,
        "max_price": 20,
    }
    opens = series("A", [99, 9.99, 10, 30, 30.01]) + series("A", [99], first_day=32)
    (coverage,) = run(
        publications.forecast_band_coverage, forecast_bands=[band], crypto_daily=opens
    )
    assert coverage[-4:] == (1, 2, 1, approx(20))


@pytest.mark.parametrize(
    ("keep_live", "opens"), [(False, [100, 104]), (True, [100, 104, 105.5])]
)
def test_last_chart_point_is_treated_as_live_quote(run, keep_live, opens):
    def extract_points(spark, data_dir):
        charts_df = parse_chart_responses(read_table(spark, data_dir, PRICE_PAYLOADS))
        symbols_df = read_table(spark, data_dir, COIN_SYMBOLS)
        return extract_daily_points(charts_df, symbols_df, keep_live=keep_live).select(
            "pos", "open_price"
        )

    response = payload(1, "chart", "a", chart_body((1, 100), (2, 104), (2.4, 105.5)))
    assert run(extract_points, price_payloads=[response]) == list(enumerate(opens))


def test_price_sheet_filters_by_start_date_and_assets(run):
    opens = series("A", [7, 0, None, 9], 314) + series("B", [1], 315)
    extract = run(prices.price_sheet_extract, {"assets": ["A"]}, crypto_daily=opens)
    assert extract == [("A", "11/10/2024", 0), ("A", "11/12/2024", 9)]


def test_month_positions_skip_missing_days(run):
    assert run(
        prices.month_positions, crypto_daily=series("A", [1, None, 1, 1], 29)
    ) == [
        ("A", day(29), day(1), "2024-01", 1, 2),
        ("A", day(31), day(1), "2024-01", 2, 1),
        ("A", day(32), day(32), "2024-02", 1, 1),
    ]


def test_stock_candle_uses_stored_high_and_low(run):
    bars = [
        {
            **bar("A", "2024-01-09", 12, 13),
            "high_price": 2,
            "low_price": 8,
            "volume": 5,
        },
        {
            **bar("A", "2024-01-03", 10, 11),
            "high_price": 3,
            "low_price": 9,
            "volume": 7,
        },
    ]
    assert run(prices.stock_monthly_candles, stock_daily=bars) == [
        ("A", day(1), 10, 3, 8, 13, 12, 2)
    ]


def test_daily_changes_span_gaps_and_are_null_after_zero_price(run):
    opens = series("A", [1, None, 1.04, 0, 5]) + series("B", [3])
    assert [row[3:] for row in run(prices.daily_changes, crypto_daily=opens)] == [
        (None, None, None),
        (1, approx(4), 4),
        (1.04, -100, None),
        (0, None, None),
        (None, None, None),
    ]
    assert run(prices.daily_change_stats, crypto_daily=opens) == [
        ("A", 2, approx(-48), -100, approx(4), approx(52), approx(4), 100),
        ("B", 0, *[None] * 6),
    ]


def test_each_breakout_starts_new_regime(run):
    rows = zip(series("A", [100, 103, 110, 120, 119]), [2, 4, 6, 8, 10])
    regimes = run(
        prices.price_regimes, crypto_daily=[{**row, "volume": v} for row, v in rows]
    )
    expected = [(0, 0, 2, 2), (0, 0, 2, 3), (1, 1, 0, 4), (1, 2, 1, 5), (0, 2, 1, 6)]
    assert [row[2:] for row in regimes] == expected


def test_stock_gaps_count_only_benchmark_trading_days(run):
    gaps = run(
        prices.price_history_gaps,
        crypto_daily=series("C", [1, None, None, 1, 1]),
        stock_daily=series("^BRDX", [1, None, 1, 1, None, 1, 1])
        + series("S", [1, None, 1, None, None, 1]),
    )
    assert gaps == [
        ("crypto", "C", day(2), day(3), 2),
        ("stock", "S", day(4), day(4), 1),
    ]


ANNUAL_COIN_BARS = [
    bar("C", "2021-01-01", 10, 0),
    bar("C", "2022-01-02", 99, 0),
    bar("C", "2023-01-01", 25, 0),
]
ANNUAL_INDEX_BARS = [
    bar("^BRDX", "2013-06-03", 1, 1),
    bar("^BRDX", "2021-01-04", 200, 1),
    bar("^BRDX", "2021-12-30", 1, 300),
    bar("^BRDX", "2025-01-02", 400, 500),
]


def test_crypto_annual_return_ends_at_next_available_january_first(run):
    annual_returns = run(returns.crypto_annual_returns, crypto_daily=ANNUAL_COIN_BARS)
    assert annual_returns == [("C", 2021, 10, 25, 150), ("C", 2023, 25, None, None)]


def test_index_return_is_null_for_incomplete_year(run):
    annual_returns = run(returns.index_annual_returns, stock_daily=ANNUAL_INDEX_BARS)
    assert annual_returns == [
        ("^BRDX", 2021, 200, 300, 50),
        ("^BRDX", 2025, 400, None, None),
    ]


def test_every_coin_is_compared_in_every_index_year(run):
    comparison = run(
        returns.crypto_vs_index_returns,
        crypto_daily=ANNUAL_COIN_BARS,
        stock_daily=ANNUAL_INDEX_BARS,
    )
    assert comparison == [("C", 2021, 50, 150, 3), ("C", 2025, None, None, None)]


def test_stock_monthly_returns_use_benchmark_first_and_last_trading_days(run):
    boundaries = ["2023-01-03", "2023-01-31", "2023-04-03", "2023-04-28", "2023-12-01"]
    bars = [bar("^BRDX", date_text, 1, 1) for date_text in boundaries]
    bars += [
        bar("A", "2023-01-04", 5, 5),
        bar("A", boundaries[2], 40, 1),
        bar("A", boundaries[3], 1, 50),
    ]
    bars += [
        bar("A", boundaries[4], 1, 1),
        bar("NVQZ", "2023-01-04", 8, 1),
        bar("NVQZ", boundaries[1], 1, 9),
    ]
    watchlists = make_watchlist("stock", "A")
    assert run(
        returns.stock_monthly_returns, stock_daily=bars, watchlists=watchlists
    ) == [
        ("A", date(2023, 4, 1), 40, 50, 25, True),
        ("NVQZ", date(2023, 1, 1), 8, None, None, False),
    ]


def test_drawdown_spans_latest_peak_to_first_recovery(run):
    opens = series("A", [10, 10, 5, 0, 5, 10, 20, 15, None, 18])
    assert run(prices.price_drawdowns, crypto_daily=opens) == [
        ("crypto", "A", day(2), 10, day(3), 5, -50, day(6), 4),
        ("crypto", "A", day(7), 20, day(8), 15, -25, None, 3),
    ]


def test_market_index_is_weighted_by_previous_day_market_cap(run):
    coins = [("A", [10, 20, 20], 1), ("B", [10, 10, None, 99], 3), ("C", [None, 7], 3)]
    rows = [
        {**row, "market_cap": cap}
        for asset, opens, cap in coins
        for row in series(asset, opens)
    ]
    assert run(prices.crypto_market_index, crypto_daily=rows) == [
        (day(1), 2, 4, "B", 75, 0, None, 100),
        (day(2), 3, 7, "B", approx(300 / 7), 2, 1.25, 125),
        (day(3), 1, 1, "A", 100, 1, 1, 125),
        (day(4), 1, 3, "B", 100, 0, None, 125),
    ]


def test_report_run_writes_nine_reports_for_watchlist_coins(spark, run, tmp_path):
    summary = run(
        runs.coin_report_run,
        {"output_dir": f"{tmp_path}/out"},
        crypto_daily=series("A", [100, 110, 121, 121]) + series("OTHER", [1, 2]),
        watchlists=make_watchlist("crypto", "a,a-coin,new"),
        coin_symbols=[{"coin_id": "a-coin", "ticker": "A"}],
    )
    assert [row[1:] for row in summary if row[0] == "A"] == [
        ("box_periods", 0, None, None),
        ("crypto_annual_returns", 1, None, None),
        ("crypto_monthly_returns", 1, None, None),
        ("daily_change_histogram", 3, 25, 50),
        ("daily_change_stats", 1, approx(20 / 3), approx(20 / 3)),
        ("fractal_price_forecast", 0, None, None),
        ("large_move_gaps", 2, 1, 1),
        ("monthly_candles", 1, 121, 121),
        ("price_sheet_extract", 0, None, None),
    ]
    assert [row[::2] for row in summary if row[0] != "A"] == [("NEW", 0, None)] * 9
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        row[1] for row in summary
    }
    assert collect_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/out/daily_change_stats"), "asset"
    ) == [("A",)]


def test_largest_coin_is_selected_using_full_market_cap_precision(run):
    caps = {
        "A": "9" * 20 + "." + "9" * 17 + "8",
        "B": "9" * 20 + "." + "9" * 18,
        "D": "0.5",
    }
    caps["C"] = caps["B"]
    coins = [{"asset": asset, "market_cap": cap} for asset, cap in caps.items()]
    assert "B" in run(prices.crypto_market_index, crypto_daily=coins)[0]
