"""Builders for provider responses and pages. All content is synthetic test data."""

import json

from tests.support.tables import day, utc_datetime

BAND_HEADERS = ("Minimum Price", "Average Price", "Maximum Price")

METRIC_TEXTS = {
    "Price": "$1,234.505",
    "Price Change 24h": "-2.5%",
    "Price Change 7d": "+3%",
    "Market cap": "$9,000,000",
    "Circulating Supply": "21,000,000 COIN",
    "Trading Volume": "$70,000.10",
    "All time high": "$2,000",
    "All time low": "$0.05",
    "Price Prediction 7d": "$1,300.25 (5.3%)",
    "Fear-Greed Index": "72 (Greed)",
    "Sentiment": "Bullish",
    "Volatility": "4.70%",
    "Green Days": "17/30 (57%)",
    "50-Day SMA": "$1,100",
    "200-Day SMA": "$900",
    "14-Day RSI": "61.5",
}


def epoch_ms(day_number):
    """Convert a day number to epoch milliseconds; the fractional part sets the time of day."""
    return int(
        utc_datetime("2024-01-01").timestamp() * 1000 + (day_number - 1) * 86_400_000
    )


def chart_body(*points):
    """Build a chart response from (day number, price) points, with volume 10 and market cap 20."""
    return json.dumps(
        {
            "prices": [[epoch_ms(day_number), price] for day_number, price in points],
            "market_caps": [[epoch_ms(day_number), 20] for day_number, _ in points],
            "total_volumes": [[epoch_ms(day_number), 10] for day_number, _ in points],
        }
    )


def bar(close="11.00", volume="1500"):
    return {
        "1. open": "10",
        "2. high": "12",
        "3. low": "9",
        "4. close": close,
        "5. volume": volume,
    }


def bars_body(*closes):
    """Build a daily stock bars response from (day number, close price string) pairs."""
    return json.dumps(
        {"Time Series (Daily)": {str(day(n)): bar(close) for n, close in closes}}
    )


def payload(payload_id, source, asset, body, *, status=200, hour=None):
    """Build a row for either payload table. Fetch times follow ID order unless `hour` is set."""
    seconds = utc_datetime("2024-06-01").timestamp() + 3600 * (
        payload_id if hour is None else hour
    )
    return {
        "payload_id": payload_id,
        "source": source,
        "asset": asset,
        "asset_id": asset,
        "fetched_at": int(seconds * 1_000_000),
        "http_status": status,
        "body": body,
    }


def table(*rows):
    cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<table>{''.join(f'<tr>{row}</tr>' for row in cells)}</table>"


def post_date(text):
    return f'<span class="post-date">{text}</span>'


def overview_html(pairs):
    return "".join(
        f'<div class="overview-table__item"><div class="overview-table__item-name">{name}</div>'
        f'<div class="overview-table__item-value">{value}</div></div>'
        for name, value in pairs
    )


def metric_pairs(**overrides):
    return [
        (f"Coin {label}", overrides.get(label, text))
        for label, text in METRIC_TEXTS.items()
    ]


def widget(year, rows):
    classes = ("month-item", "min-item", "average-item", "max-item")
    body = "".join(
        '<tr class="prediction-table__body-row">'
        + "".join(
            f'<td class="value {name}">{text}</td>' for name, text in zip(classes, row)
        )
        + "</tr>"
        for row in [*rows, ("All Time", "$1", "$2", "$3")]
    )
    return (
        '<figure class="prediction-table__prediction-tab-item" data-prediction-tab="1999"></figure>'
        f'<figure data-prediction-tab="{year}" '
        'class="prediction-table__prediction-tab-item active">'
        f'</figure><table><tbody class="prediction-table__table-body">{body}</tbody></table>'
    )


def blog_page(
    date_text, *, metrics=None, days=(), widget_months=(), months=(), years=()
):
    """Build a blog page with all 25 tables in their expected positions."""
    month_header = ("Month", *BAND_HEADERS)
    return "".join(
        [
            post_date(date_text),
            overview_html(metric_pairs() if metrics is None else metrics),
            table(("Date", "Price", "Change"), *days),
            widget(2024, widget_months),
            table() * 11,
            table(month_header, *months),
            table(month_header) * 10,
            table(("Year", *BAND_HEADERS), *years),
        ]
    )


def chart_script(chart_id, data):
    series = f"[{{name: 'Expected', data: {data}}}, {{name: 'Floor', data: [[0, 0]]}}]"
    options = f"{{title: {{text: 'x'}}, series: {series}}}"
    return f"<script>Charts.chart('{chart_id}', {options});</script>"


def rating_page(date_text, *tables, metrics=None, chart="[[1000, 1.5], [2000, null],]"):
    metrics_table = table(*(metric_pairs() if metrics is None else metrics))
    scripts = chart_script("price7", "[[7, 7]]") + chart_script("price24", chart)
    return (
        post_date(date_text) + metrics_table + "".join(tables) + metrics_table + scripts
    )
