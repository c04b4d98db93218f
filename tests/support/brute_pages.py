"""Plain-Python reference implementations of the page jobs, using one element tree per page."""

import ast
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import TreeBuilder

from pricewright.schemas import FORECAST_BANDS, FORECAST_DAILY, MARKET_SNAPSHOT
from tests.support.documents import BAND_HEADERS, METRIC_TEXTS
from tests.support.tables import read_rows

PRICE_COLUMNS = ("min_price", "avg_price", "max_price")
_DATE_FORMATS = (
    "%B %d, %Y",
    "%b %d, %Y",
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%Y-%m-%d %X",
    "%Y-%m-%dT%X%z",
)
_PERIOD_FORMATS = {"Month": ("%B %Y", "%b %Y"), "Year": ("%Y",)}


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.builder = TreeBuilder()
        self.root = self.builder.start("root", {})

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))
        if tag == "meta":
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def _find_all(parent, tag, *classes):
    elements = [] if parent is None else parent.iter(tag)
    return [
        element
        for element in elements
        if set(classes) <= set(element.get("class", "").split())
    ]


def _find(parent, tag, *classes):
    return _get_or_none(_find_all(parent, tag, *classes), 0)


def _get_text(element):
    return None if element is None else "".join(element.itertext()).strip()


def _get_or_none(items, index):
    return items[index] if index < len(items) else None


def parse_timestamp(text, formats=_DATE_FORMATS):
    for fmt in formats:
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return None


def _parse_date(text, formats=_DATE_FORMATS):
    parsed = parse_timestamp(text, formats)
    return parsed and parsed.date()


def _parse_number(text, ignored_chars=""):
    cleaned = "".join(
        character for character in text or "" if character not in ignored_chars
    )
    return (
        float(cleaned)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cleaned, re.ASCII)
        else None
    )


def _parse_metric(column, text):
    if column == "sentiment" or text is None:
        return text
    if column in ("circulating_supply", "fear_greed"):
        digits = re.sub("[^0-9]", "", text)
        return int(digits) if digits and int(digits) < 2**63 else None
    if column == "green_days_pct":
        return _parse_number(_get_or_none(re.findall(r"\(([0-9]+)%\)", text), 0))
    if column == "price_pred_7d":
        return _parse_number(
            _get_or_none(re.findall("[0-9.]+", re.sub("[$,]", "", text)), 0)
        )
    return _parse_number(
        text, "" if column == "rsi_14d" else "%" if column.endswith("_pct") else "$,"
    )


def _sort_prices(prices):
    return [None] * 3 if None in prices else sorted(prices)


class Page:
    def __init__(self, payload):
        self.payload = payload
        parser = _Parser()
        parser.feed(payload["body"] or "" if payload["http_status"] == 200 else "")
        self.root = parser.root
        self.tables = [
            [
                [_get_text(cell) for cell in row if cell.tag in ("td", "th")]
                for row in table.iter("tr")
            ]
            for table in self.root.iter("table")
        ]
        date_text = _get_text(_find(self.root, "span", "post-date"))
        error_conditions = {
            "http_error": payload["http_status"] != 200,
            "no_date": date_text is None,
            "bad_date": parse_timestamp(date_text) is None,
            "no_tables": not self.tables,
        }
        self.error = _get_or_none(
            [name for name, failed in error_conditions.items() if failed], 0
        )
        self.issued_at = None if self.error else parse_timestamp(date_text)
        self.asset = payload["asset"]
        self.source = payload["source"]
        self.id = {"payload_id": payload["payload_id"]}
        self.publication = {"asset": self.asset, "issued_at": self.issued_at}

    def cells(self):
        is_rating = self.source == "rating"
        for table_idx, table in enumerate(
            self.tables[:-1] if is_rating else self.tables
        ):
            header, *rows = (
                [[], *table] if is_rating and table_idx == 0 else table or [[]]
            )
            for row_idx, row in enumerate(rows):
                for col_idx, text in enumerate(row):
                    position = {
                        "table_idx": table_idx,
                        "row_idx": row_idx,
                        "col_idx": col_idx,
                    }
                    yield {
                        **self.id,
                        **position,
                        "name": _get_or_none(header, col_idx),
                        "text": text,
                    }

    def pairs(self):
        rows = _get_or_none(self.tables, 0) or []
        if self.source == "blog":
            rows = [
                [
                    _get_text(_find(block, "div", f"overview-table__item-{p}"))
                    for p in ("name", "value")
                ]
                for block in _find_all(self.root, "div", "overview-table__item")
            ]
        for pos, row in enumerate(rows):
            yield {
                **self.id,
                "pos": pos,
                "name": _get_or_none(row, 0),
                "value": _get_or_none(row, 1),
            }

    def snapshot(self):
        row = {**self.id, **self.publication}
        pairs = list(self.pairs())
        for column, label in zip(
            list(MARKET_SNAPSHOT.business_columns)[2:], METRIC_TEXTS
        ):
            texts = [
                pair["value"]
                for pair in pairs
                if (pair["name"] or "").endswith(f" {label}")
            ]
            row[column] = _parse_metric(column, _get_or_none(texts, 0))
        return [row]

    def hours(self):
        chart_match = re.search(
            r"\.chart\(\s*'price24'.*?data: (.*?)}", self.payload["body"], re.DOTALL
        )
        try:
            pairs = ast.literal_eval(chart_match[1].replace("null", "None"))
            points = [
                (epoch_ms, None if price is None else float(price))
                for epoch_ms, price in pairs
            ]
        except (SyntaxError, TypeError, ValueError):
            points = []
        return self._numbered(
            {
                "target_time": datetime.fromtimestamp(epoch_ms / 1000, timezone.utc),
                "price": price,
            }
            for epoch_ms, price in points
        )

    def days(self):
        rows = self._columns(self.tables[:1], "Date", "Price", "Change")
        start = rows and _parse_date(rows[0][0])
        return self._numbered(
            {
                "target_date": start and start + timedelta(days=pos),
                "close_price": _parse_number(price, "$,"),
                "change_pct": _parse_number(change, "%"),
            }
            for pos, (_, price, change) in enumerate(rows)
        )

    def widget_months(self):
        return self._bands(self._widget_rows(), "Month", list)

    def months(self):
        rows = self._widget_rows() + self._columns(
            self.tables[13:24], "Month", *BAND_HEADERS
        )
        return self._bands(rows, "Month", _sort_prices)

    def years(self):
        return self._bands(
            self._columns(self.tables[24:25], "Year", *BAND_HEADERS), "Year", list
        )

    def rating_bands(self):
        for header, step_months, order_prices in (
            ("Month", 1, _sort_prices),
            ("Year", 12, list),
        ):
            tables = [
                table for table in self.tables[1:-1] if table and header in table[0]
            ]
            bands = self._bands(
                self._columns(tables, header, *BAND_HEADERS), header, order_prices
            )
            for pos, band in enumerate(bands):
                target_date = start = bands[0]["target_date"]
                if start:
                    years, month = divmod(start.month - 1 + pos * step_months, 12)
                    target_date = start.replace(
                        year=start.year + years, month=month + 1
                    )
                yield {**band, "horizon": header.lower(), "target_date": target_date}

    def _widget_rows(self):
        tab = _find(
            self.root, "figure", "prediction-table__prediction-tab-item", "active"
        )
        year = None if tab is None else tab.get("data-prediction-tab")
        body = _find(self.root, "tbody", "prediction-table__table-body")
        rows = [
            [
                _get_text(_find(row, "td", f"{name}-item"))
                for name in ("month", "min", "average", "max")
            ]
            for row in _find_all(body, "tr", "prediction-table__body-row")[:-1]
        ]
        return [[f"{month} {year}", *prices] for month, *prices in rows]

    def _bands(self, rows, header, order_prices):
        return self._numbered(
            {
                "target_date": _parse_date(label, _PERIOD_FORMATS[header]),
                **dict(
                    zip(
                        PRICE_COLUMNS,
                        order_prices([_parse_number(price, "$,") for price in prices]),
                    )
                ),
            }
            for label, *prices in rows
        )

    def _numbered(self, rows):
        return [
            {**self.id, "pos": pos, **self.publication, **row}
            for pos, row in enumerate(rows)
        ]

    @staticmethod
    def _columns(tables, *headers):
        return [
            [
                _get_or_none(row, table[0].index(name)) if name in table[0] else None
                for name in headers
            ]
            for table in tables
            for row in table[1:]
        ]


def pages(data_dir):
    """Return the deduplicated pages in fetch order."""
    payloads = read_rows(data_dir, "forecast_payloads")
    deduplicated = {(row["fetched_at"], row["payload_id"]): row for row in payloads}
    return [
        Page(row) for _, row in sorted(deduplicated.items()) if row["source"] != "csv"
    ]


def read_valid_pages(data_dir, *sources):
    return [
        page for page in pages(data_dir) if page.source in sources and not page.error
    ]


def read_first_fetches(data_dir, source):
    latest_first = reversed(read_valid_pages(data_dir, source))
    return list({(page.asset, page.issued_at): page for page in latest_first}.values())


def read_snapshot_high_water_marks(data_dir):
    rows = read_rows(data_dir, "market_snapshot")
    return dict(sorted((row["asset"], row["issued_at"]) for row in rows))


def is_after_high_water_mark(page, high_water_marks):
    return not page.error and (
        page.asset not in high_water_marks
        or page.issued_at > high_water_marks[page.asset]
    )


def expected_loaded_rows(data_dir):
    """Return the rows the blog page load should insert, keyed by target."""
    high_water_marks = read_snapshot_high_water_marks(data_dir)
    new_pages = [
        page
        for page in read_first_fetches(data_dir, "blog")
        if is_after_high_water_mark(page, high_water_marks)
    ]
    targets = {
        "snapshot": (Page.snapshot, MARKET_SNAPSHOT),
        "day": (Page.days, FORECAST_DAILY),
        "month": (Page.months, FORECAST_BANDS),
        "year": (Page.years, FORECAST_BANDS),
    }
    inserted = {target: [] for target in targets}
    for target, (extract, spec) in targets.items():
        existing_keys = {
            tuple(map(row.get, spec.key)) for row in read_rows(data_dir, spec.name)
        }
        for extracted in (
            extracted for page in new_pages for extracted in extract(page)
        ):
            row = to_stored_row({**extracted, "horizon": target}, spec)
            if row and tuple(map(row.get, spec.key)) not in existing_keys:
                existing_keys.add(tuple(map(row.get, spec.key)))
                inserted[target].append(row)
    return inserted


def to_stored_row(row, spec):
    stored = {}
    for name, dtype in spec.business_columns.items():
        value = row[name]
        if (
            value is None
            and name not in spec.optional
            or dtype == "string"
            and len(value) > 50
        ):
            return None
        if value is not None and dtype.startswith("decimal"):
            precision, scale = map(int, re.findall(r"\d+", dtype))
            quantum = Decimal(1).scaleb(-scale)
            value = Decimal(repr(value)).quantize(
                quantum, ROUND_HALF_UP, Context(prec=400)
            )
            if abs(value) >= 10 ** (precision - scale):
                return None
        stored[name] = value
    return stored
