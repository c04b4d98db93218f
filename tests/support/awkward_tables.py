"""Generate small synthetic versions of all input tables, with ties, gaps and malformed text."""

import json
import math
import random
from datetime import date, timedelta
from decimal import Decimal

from pricewright.schemas import LAKE_MEASURES
from tests.support import documents
from tests.support.tables import day, utc_datetime, write_tables

LONG_NAME = "L" * 51
COINS = ("HOT", "TINY", "FLAT", "ONE", "ZERO", "ÉCU", "EDGE")
COIN_IDS = ("hot-coin", "hot-classic", "tiny", "tiny", "new", "écu", "one", LONG_NAME)
STOCKS = ("^BRDX", "NVQZ", "AB", "^AB", "A/B=1 %", "007", "^", "HOT", "lower")
LABELS = ("buy", "buy", "sell", " Sell", "BUY ", "Dépôt", "DÉPÔT", "\tbuy", "")
NUMBERS = ("1.005", "2.675", "-3", "+.5", "7.", "0", "12.3449999999999999999", "9" * 19)
BAD_NUMBERS = ("", "N/A", "1e3", " 1", "1.2.3", "NaN", "Infinity", "٣", "1d", "-", ".")
DATE_TEXTS = (
    "March 5, 2024",
    "Mar 5, 2024",
    "May 17, 2024",
    "2024-03-07",
    "3/8/2024",
    "12/25/2024",
    "2024-03-09 23:30:00",
    "2024-03-10T01:30:00+03:00",
    "2024-12-31T23:30:00-05:00",
)
BAD_DATE_TEXTS = (
    "soon",
    "",
    "2/30/2024",
    "February 30, 2024",
    "2024-13-01",
    "5 March 2024",
)


def write(folder, seed):
    dice = random.Random(seed)
    tables = {
        "crypto_daily": _generate_crypto_daily(dice),
        "stock_daily": _generate_stock_daily(dice),
        "ledger_trades": [_generate_trade(dice) for _ in range(400)],
        **_generate_publications(dice),
        "price_payloads": _with_duplicates(
            dice, [_generate_price_payload(dice, n) for n in range(1, 161)]
        ),
        "forecast_payloads": _with_duplicates(
            dice, [_generate_forecast_payload(dice, n) for n in range(1, 91)]
        ),
        "ledger_sheets": [
            _generate_sheet_row(dice, row_no)
            for row_no in dice.sample(range(-9, 9999), 600)
        ],
        "lake_rows": [_generate_lake_row(dice, row_no) for row_no in range(500)],
        "watchlists": _generate_watchlists(dice),
        "coin_symbols": [
            {"coin_id": c, "ticker": "HOT"} for c in ("hot-coin", "hot-classic")
        ],
    }
    for rows in tables.values():
        dice.shuffle(rows)
    return write_tables(folder, **tables)


def _sample_with_outliers(dice, default, outliers, outlier_rate=0.1):
    return dice.choice(outliers) if dice.random() < outlier_rate else default


def _with_duplicates(dice, rows):
    return rows + dice.choices(rows, k=15) + [dice.choice(rows)] * 30


def _generate_crypto_daily(dice):
    day_ranges = {"HOT": (-740, 380), "ONE": (1, 2), "FLAT": (250, 380)}
    rows = []
    for asset in COINS:
        price = Decimal("0.0000012" if asset == "TINY" else 100)
        for day_offset in range(*day_ranges.get(asset, (-5, 380))):
            if asset == "EDGE":
                price = _sample_with_outliers(
                    dice, 100, (103, 97, 104, 96, 140, 60, 101, 99, 141, -100), 0.25
                )
            elif asset != "FLAT":
                factor = math.exp(dice.gauss(0, dice.choice((0.005, 0.01, 0.06))))
                price = Decimal(f"{float(price) * factor:.6g}")
            is_zero = asset == "ZERO" and (
                100 < day_offset < 120 or dice.random() < 0.02
            )
            if asset == "ONE" or dice.random() < 0.93:
                rows.append(
                    {
                        "asset": asset,
                        "price_date": day(day_offset),
                        "open_price": 0 if is_zero else price,
                        "volume": 0 if asset == "EDGE" else dice.randrange(1000),
                    }
                )
    return [
        row for row in rows if row["asset"] != "TINY" or row["price_date"] < day(365)
    ]


def _generate_stock_daily(dice):
    weekdays = [day(n) for n in range(-400, 378) if day(n).weekday() < 5]
    rows = []
    for asset in STOCKS:
        start_date = {"NVQZ": date(2023, 1, 4), "^BRDX": day(-390)}.get(
            asset, weekdays[0]
        )
        end_date = day(374) if asset in ("^BRDX", "AB") else dice.choice(weekdays[-12:])
        for trading_day in (d for d in weekdays if start_date <= d <= end_date):
            if trading_day == start_date or dice.random() < 0.85:
                price_cols = (
                    "open_price",
                    "high_price",
                    "low_price",
                    "close_price",
                    "adj_close_price",
                )
                row = {
                    name: _sample_with_outliers(
                        dice, dice.randrange(9999) / 100, (0, -1)
                    )
                    for name in price_cols
                }
                if asset == "007":
                    row.update(open_price=5, volume="9" * 25 + ".99")
                rows.append({"asset": asset, "price_date": trading_day, **row})
    return rows


def _random_timestamp(dice):
    start = utc_datetime("2023-11-28") + timedelta(
        days=dice.randrange(0, 160, dice.choice((1, 7)))
    )
    ties = [utc_datetime(text) for text in ("2023-12-01", "2024-04-30", "2024-03-05")]
    return _sample_with_outliers(
        dice, start + timedelta(minutes=dice.choice((0, 1, 1439))), ties, 0.3
    )


def _generate_trade(dice):
    return {
        "asset": _sample_with_outliers(dice, "HOT", (*COINS, "UNPRICED"), 0.5),
        "ts": _random_timestamp(dice),
        "txn_type": dice.choice(LABELS),
        "amount": dice.randrange(-2, 12) / 4,
        "price": float(dice.randrange(200)),
        "fee": dice.randrange(4) / 2,
    }


def _generate_publications(dice):
    snapshots, daily, bands = [], [], []
    publications = {
        (dice.choice((*COINS, "NEW")), _random_timestamp(dice)) for _ in range(70)
    }
    for asset, issued_at in sorted(publications):
        key = {"asset": asset, "issued_at": issued_at}
        if dice.random() < 0.8:
            sentiment = dice.choice(("Bullish", " BULLISH ", "bearish", ""))
            metrics = {
                n: dice.randrange(3) * 50 for n in ("price", "price_pred_7d", "sma_50d")
            }
            snapshots.append({**key, **metrics, "sentiment": sentiment})
        for days_ahead in range(-2, dice.choice((-2, 12))):
            target = issued_at.date() + timedelta(days=days_ahead)
            daily.append(
                {**key, "target_date": target, "close_price": dice.randrange(3) * 50}
            )
        targets = [("month", date(2024, month, 1)) for month in (1, 3, 4)]
        targets += [("year", date(year, 1, 1)) for year in (2024, 2030)]
        for horizon, target in targets[
            dice.choice((0, 0, 3)) : dice.choice((3, 4, 5, 5, 5))
        ]:
            prices = {
                "min_price": 103,
                "avg_price": _sample_with_outliers(dice, 97, (100,)),
                "max_price": 100,
            }
            bands.append({**key, **prices, "horizon": horizon, "target_date": target})
    return {
        "market_snapshot": snapshots,
        "forecast_daily": daily,
        "forecast_bands": bands,
    }


def _generate_price_payload(dice, payload_id):
    if payload_id % 3:
        source, body = "chart", _generate_chart_body(dice)
        asset = dice.choice(COIN_IDS)
    else:
        source, body = "bars", _generate_bars_body(dice)
        asset = dice.choice(("AB", "AB", "^AB", "NEW", "NEW", LONG_NAME))
    malformed = (
        None,
        "",
        "null",
        "[]",
        "<html>",
        body[:-1],
        body[:-9],
        f"{body} x",
        f"[{body}]",
    )
    body = _sample_with_outliers(
        dice, body, (*malformed, body.replace('"', "'"), f" {body}\n"), 0.15
    )
    status = _sample_with_outliers(dice, 200, (None, 404, 503))
    source = _sample_with_outliers(dice, source, ("other",), 0.03)
    hour = dice.randrange(90) / 2
    return documents.payload(payload_id, source, asset, body, status=status, hour=hour)


def _generate_chart_body(dice):
    start = dice.randrange(358, 385)
    day_offsets = [
        start + dice.randrange(8) + _sample_with_outliers(dice, 0, (0.5, 0.99999), 0.3)
        for _ in range(6)
    ]
    timestamps = [
        documents.epoch_ms(n)
        for n in sorted(day_offsets)[: dice.choice((0, 1, 3, 6, 6, 6))]
    ]
    outliers = (None, None, 0, -1, 1e-7, 5e-19, 1e10, 1e20, 104, 96)
    chart = {
        name: [
            [ts, _sample_with_outliers(dice, dice.randrange(950, 1050) / 10, outliers)]
            for ts in timestamps
        ]
        for name in ("prices", "market_caps", "total_volumes")
    }
    if dice.random() < 0.2:
        name = dice.choice(list(chart))
        pairs = chart[name]
        last_pairs = (
            [1, 1],
            [None, 1],
            [1],
            [1, 2, 3],
            [1, "2"],
            [1, True],
            None,
            5,
            {"a": 1},
        )
        corrupted_series = (pairs[:-1] + [pair] for pair in last_pairs)
        chart[name] = dice.choice((None, {}, "", pairs[1:], *corrupted_series))
    return json.dumps({"note": "[1, 2]", **chart, "extra": {"prices": [[1, 2]]}})


def _generate_bars_body(dice):
    rate_limit_msg = "The Standard API rate limit is 25 requests per day."
    if dice.random() < 0.3:
        messages = ("", "Slow down.", rate_limit_msg, rate_limit_msg.upper(), None, 5)
        fields = {"Information": dice.choice(messages), "Note": dice.choice(messages)}
        invalid_series = dice.choice(({}, [], [{"a": 1}], "x"))
        return json.dumps({"Time Series (Daily)": invalid_series, **fields})
    edge_case_dates = (
        "latest",
        "2024-02-30",
        "2024-1-5",
        "2013-04-26",
        "2013-04-27",
        "2025-01-05 00:00",
    )
    series = {}
    for day_offset in dice.sample(range(362, 382), 8):
        close = _sample_with_outliers(
            dice, dice.choice(NUMBERS), (*BAD_NUMBERS, None), 0.15
        )
        entry = documents.bar(close, dice.choice(("1500", "1500.0")))
        series[_sample_with_outliers(dice, str(day(day_offset)), edge_case_dates)] = (
            _sample_with_outliers(dice, entry, ({}, None, 5, [1]))
        )
    return json.dumps(
        {
            "Time Series (Daily)": series,
            "Information": _sample_with_outliers(dice, None, (rate_limit_msg,)),
        }
    )


def _generate_forecast_payload(dice, payload_id):
    source = ("blog", "blog", "rating", "csv")[payload_id % 4]
    body = {
        "blog": _generate_blog_page,
        "rating": _generate_rating_page,
        "csv": _generate_forecast_file,
    }[source](dice)
    fragments = (None, "", documents.post_date("2024-03-07"), documents.table(("a",)))
    body = _sample_with_outliers(dice, body, fragments)
    asset = dice.choice(("HOT", "FRESH", "FRESH", "OTHER", LONG_NAME))
    status = _sample_with_outliers(dice, 200, (None, 500))
    hour = dice.randrange(30)
    return documents.payload(payload_id, source, asset, body, status=status, hour=hour)


def _apply_random_markup(dice, text):
    """Return the text unchanged or with randomly chosen HTML entities or tags."""
    styles = (
        text.replace("$", "&#36;"),
        text.replace("$", "&#x24;").replace("%", "&percnt;").replace(",", "&comma;"),
        f'\n <b title="a > b">{text}</b>&nbsp;',
        f" <span><span>{text[:2]}</span>{text[2:]}</span><br/>",
        f"<div>{text}</div><!-- <td>9</td> -->",
    )
    return _sample_with_outliers(dice, text, styles, 0.3)


def _price(dice):
    return _apply_random_markup(
        dice,
        "$"
        + _sample_with_outliers(dice, dice.choice((*NUMBERS, "1,234.5")), BAD_NUMBERS),
    )


def _generate_html_table(dice, header, rows):
    """Build an HTML table, randomly reordering or renaming columns and dropping or adding cells."""
    column_order = _sample_with_outliers(
        dice, range(len(header)), (dice.sample(range(len(header)), len(header)),), 0.3
    )
    header = [_sample_with_outliers(dice, name, ("Other",), 0.03) for name in header]
    grid = [[row[index] for index in column_order] for row in (header, *rows)]
    html = documents.table(
        grid[0],
        *(_sample_with_outliers(dice, r, (r[:-1], [*r, "x"], [])) for r in grid[1:]),
    )
    uppercase_html = html.replace("<table>", "<TABLE id=t>").replace(
        "<td>", "<TD class='n'>"
    )
    return _sample_with_outliers(
        dice, html, (uppercase_html, html.replace("td>", "th>")), 0.3
    )


def _generate_metrics(dice):
    escaped = "A &amp;amp; B &lt;i&gt; &c &#128640;"
    outliers = ("N/A", "", "$1,000.00", "9" * 20, "(7.5%)", "1.2.3", escaped)
    pairs = [
        (
            name,
            _apply_random_markup(
                dice, _sample_with_outliers(dice, text, outliers, 0.02)
            ),
        )
        for name, text in documents.metric_pairs()
    ]
    extra = [("Price", "$1"), ("Coin price", "$2"), ("Dice &amp; Co Price", "$3")]
    return _sample_with_outliers(
        dice, pairs, (pairs[1:], extra + pairs, pairs + extra, []), 0.3
    )


def _generate_heading(dice):
    post_date = _apply_random_markup(
        dice, _sample_with_outliers(dice, dice.choice(DATE_TEXTS), BAD_DATE_TEXTS)
    )
    hidden = documents.post_date("2001-01-01") + documents.table(("hidden",))
    return (
        f'<!-- {hidden} --><script>let a = `{hidden}`;</script><span class="post-dated">no</span>'
        f"<SPAN id='d' class='wide post-date'>{post_date}</SPAN>{documents.post_date('2002-02-02')}"
    )


def _bands(dice, labels):
    count = dice.randrange(4)
    return [
        (dice.choice(labels), *(_price(dice) for _ in range(3))) for _ in range(count)
    ]


def _generate_band_table(dice, header):
    months = (
        "March 2025",
        "Mar 2025",
        "May 2026",
        "December 2025",
        "Smarch 2025",
        "2025",
    )
    labels = months if header == "Month" else ("2025", "2025", "2040", "25", "2025a")
    return _generate_html_table(
        dice, (header, *documents.BAND_HEADERS), _bands(dice, labels)
    )


def _generate_blog_page(dice):
    daily_rows = [
        (
            _sample_with_outliers(dice, dice.choice(DATE_TEXTS), BAD_DATE_TEXTS),
            _price(dice),
            change,
        )
        for change in dice.choices(
            ("1.005%", "-2%", "+3.5%", "—", "1000%"), k=dice.randrange(6)
        )
    ]
    widget = documents.widget(
        _sample_with_outliers(dice, 2025, ("", "next")),
        _bands(dice, ("March", "Apr", "")),
    )
    tables = [
        _generate_html_table(dice, ("Date", "Price", "Change"), daily_rows),
        _sample_with_outliers(
            dice, widget, (documents.table(), widget.replace(" active", ""))
        ),
        *[documents.widget(2099, [("May", "$1", "$2", "$3")]).replace(" active", "")]
        * 11,
        *(_generate_band_table(dice, "Month") for _ in range(11)),
        *(_generate_band_table(dice, "Year") for _ in range(2)),
    ]
    blocks = (
        documents.overview_html(_generate_metrics(dice))
        + '<div class="overview-table__item"></div>'
    )
    return (
        _generate_heading(dice)
        + blocks
        + "".join(tables[: _sample_with_outliers(dice, 26, (1, 15, 24), 0.2)])
    )


def _generate_rating_page(dice):
    tables = [
        _generate_band_table(dice, dice.choice(("Month", "Year")))
        for _ in range(dice.randrange(5))
    ]
    charts = (
        "[]",
        "[[1, 'x']]",
        "[[1, 2, 3]]",
        "loadData()",
        "[[1, 2]",
        "[ [1000, 2e-3, ] ,\n]",
    )
    chart = _sample_with_outliers(
        dice, "[[1700000000000, 1.5], [1700003600000, null],]", charts, 0.3
    )
    scripts = [("price7", "[[7, 7]]"), ("price24", chart), ("price24", "[[9, 9]]")]
    return (
        _generate_heading(dice)
        + documents.table(*_generate_metrics(dice), ("Alone",))
        + "".join(tables)
        + "".join(
            documents.chart_script(*s) for s in scripts[: dice.choice((1, 2, 3, 3))]
        )
    )


def _generate_forecast_file(dice):
    lines = ["Date_Pred,Date,Close_Price_USD"]
    for _ in range(25):
        price = _sample_with_outliers(
            dice, dice.choice(NUMBERS), (*BAD_NUMBERS, '"1,000.5"')
        )
        issue_date = _sample_with_outliers(
            dice, dice.choice(("3/5/2024", "03/06/2024")), ("2/30/2024", "2024-03-05")
        )
        fields = [issue_date, f"3/{dice.randrange(4, 20)}/2024", price]
        line = ",".join(
            _sample_with_outliers(dice, f, (f if '"' in f else f'"{f}"',))
            for f in fields
        )
        bad_lines = ("", " ", f"{line},", f"{line},1", "#", ",".join(fields[:2]))
        lines.append(_sample_with_outliers(dice, line, bad_lines))
    return dice.choice(("", "\ufeff")) + dice.choice(("\n", "\r\n")).join(lines)


def _generate_sheet_row(dice, row_no):
    trade = _generate_trade(dice)
    numeric_fields = {
        name: _sample_with_outliers(dice, trade[name], (None, math.nan, math.inf), 0.03)
        for name in ("amount", "price", "fee")
    }
    return {
        "asset": _sample_with_outliers(dice, "HOT", ("TINY", "FRESH", LONG_NAME), 0.3),
        "row_no": row_no,
        "date_text": _sample_with_outliers(
            dice, dice.choice(DATE_TEXTS), (None, *BAD_DATE_TEXTS)
        ),
        "txn_type": _sample_with_outliers(
            dice, trade["txn_type"], (None, "é" * 50, LONG_NAME)
        ),
        **numeric_fields,
    }


def _generate_lake_row(dice, row_no):
    row_date = day(dice.randrange(360, 374))
    edge_case_measures = (None, math.nan, math.inf, -1e10, 1e19, 1e30)
    edge_case_dates = (None, None, None, "", "2024-02-30", "2021-06-01")
    legacy_ts = utc_datetime(f"{row_date} 23:30")
    return {
        "file_id": dice.randrange(9),
        "row_no": row_no,
        "market": _sample_with_outliers(
            dice, dice.choice(("crypto", "stock")), ("bonds",), 0.03
        ),
        "folder_year": _sample_with_outliers(dice, row_date.year, (2019, 2023, 2025)),
        "asset": dice.choice(("HOT", "FLAT", "TINY", "AB", "NEW", "", None, LONG_NAME)),
        "date_text": _sample_with_outliers(dice, str(row_date), edge_case_dates, 0.4),
        "legacy_ts": _sample_with_outliers(dice, legacy_ts, (None,)),
        **{
            m: _sample_with_outliers(
                dice, dice.choice((100.0, 1.0)), edge_case_measures, 0.04
            )
            for m in LAKE_MEASURES
        },
    }


def _generate_watchlists(dice):
    stocks = [
        " AB ",
        "AB",
        "^AB",
        "",
        None,
        7,
        ["HOT"],
        "^BRDX",
        "A/B=1 %",
        "LOWER",
        "\tHOT",
    ]
    contents = (
        ("stock", "json", json.dumps({"stocks": stocks})),
        ("stock", "json", '{"stocks": ["HOT", "lower"'),
        ("stock", "json", '{"stocks": "HOT"}'),
        ("stock", "json", None),
        ("stock", "text", f"007, ^,,AB, UNKNOWN {dice.choice(('', ',NVQZ'))}"),
        ("stock", "yaml", "HOT"),
        ("crypto", "text", "hot-coin, hot-classic,tiny,TINY,one,new,flat,écu,"),
        ("crypto", "json", '{"stocks": ["unseen", "tiny"]}'),
    )
    return [dict(zip(("market", "layout", "content"), row)) for row in contents]
