"""Parse raw price responses into rows: crypto charts and daily stock bars.

`parse_chart_responses` and `parse_bar_responses` parse each body once, in the task that reads it,
into a status and an array of typed entries. Only these compact rows are shuffled.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import (
    drop_last,
    bind_once,
    is_http_failure,
    evaluate_once,
)
from pricewright.functions.dates import epoch_to_utc, parse_iso_date, utc_date
from pricewright.functions.json_text import (
    TIME_SERIES_SCHEMA,
    is_time_series,
    parse_strict_json,
    string_value,
)
from pricewright.functions.numbers import number_text, parse_number
from pricewright.operators.symbols import with_ticker
from pricewright.schemas import ARRIVAL_COLUMNS, CRYPTO, Market

# Output column name -> JSON field in the provider's response.
_CHART_FIELDS = {
    "open_price": "prices",
    "volume": "total_volumes",
    "market_cap": "market_caps",
}
_BAR_SERIES_KEY = "Time Series (Daily)"
_BAR_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}

# Distinguishes an exhausted daily quota from transient throttling, which can be retried.
DAILY_LIMIT_PHRASE = "standard api rate limit is 25 requests per day"

_PAYLOAD_ID_COLUMNS = ("payload_id", "source", "asset_id", "fetched_at")
# Exponents of 10,000 or more are not matched: such numbers underflow to zero or overflow, so
# parsing them as doubles loses nothing.
_LAST_LIST_NUMBER_PATTERN = r",\s*+(-?\d[\d.]*+(?:[eE][+-]?0*+\d{0,4})?)\s*+\]"


def parse_market_responses(payloads: DataFrame, market: Market) -> DataFrame:
    """Parse the responses from the given market's provider."""
    return (
        parse_chart_responses(payloads)
        if market == CRYPTO
        else parse_bar_responses(payloads)
    )


def extract_market_prices(
    responses: DataFrame, market: Market, coin_symbols: DataFrame
) -> DataFrame:
    """Extract daily prices from a market's parsed responses, with arrival columns and `pos`."""
    return (
        extract_daily_points(responses, coin_symbols)
        if market == CRYPTO
        else extract_daily_bars(responses)
    )


def parse_chart_responses(payloads: DataFrame) -> DataFrame:
    """Return one row per delivered chart payload, with its `status` and, if valid, its `points`.

    The status is 'http_error', 'unreadable', 'misaligned' (the three series differ in length or
    timestamps), 'empty' or 'ok'.
    """
    points = F.when(F.col("status").isin("ok", "empty"), _build_points(F.col("chart")))
    return _with_chart_status(payloads).select(
        *_PAYLOAD_ID_COLUMNS, "status", points.alias("points")
    )


def parse_incremental_charts(payloads: DataFrame) -> DataFrame:
    """Like `parse_chart_responses`, but keep only daily points on or after `first_wanted`.

    Values stay as strings to preserve precision. This requires a second pass over the body, which
    is skipped for payloads with no new points.
    """
    daily_pairs = drop_last("chart.prices")
    has_new_points = F.exists(
        daily_pairs, lambda pair: _is_in_load_range(utc_date(epoch_to_utc(pair[0])))
    )
    text_values = F.when(
        F.col("status") == "ok", F.when(has_new_points, _values_as_text())
    )
    daily_points = F.when(
        F.isnotnull("values"), drop_last(_build_points(F.col("values")))
    )
    points = F.filter(
        daily_points, lambda point: _is_in_load_range(point["price_date"])
    ).alias("points")
    parsed = _with_chart_status(payloads).withColumn(
        "values", evaluate_once(text_values)
    )
    return parsed.select(*_PAYLOAD_ID_COLUMNS, "status", "asset", points)


def extract_daily_points(
    responses: DataFrame, coin_symbols: DataFrame, *, keep_live: bool = False
) -> DataFrame:
    """Return one row per daily open. The last point is a live quote and is excluded by default."""
    points = F.col("points") if keep_live else drop_last("points")
    return with_ticker(responses, coin_symbols).select(
        *ARRIVAL_COLUMNS, "asset", F.inline(points)
    )


def extract_live_quotes(responses: DataFrame, coin_symbols: DataFrame) -> DataFrame:
    """Return the last point of each valid response as `quote_time` and `price`."""
    last_point = F.inline(F.slice("points", -1, 1))
    quotes = with_ticker(responses, coin_symbols).select(
        *ARRIVAL_COLUMNS, "asset", last_point
    )
    return quotes.selectExpr(
        *ARRIVAL_COLUMNS, "asset", "point_time AS quote_time", "open_price AS price"
    )


def with_bar_status(payloads: DataFrame) -> DataFrame:
    """Add a stock payload's `status`, its raw `series` and any rate limit `message`.

    The status is 'http_error', 'ok', 'daily_limit', 'throttled' or 'missing'.
    """
    schema = f"struct<`{_BAR_SERIES_KEY}`: map<string, variant>, Information: variant, Note: variant>"
    response = parse_strict_json(
        F.when(F.col("source") == "bars", F.col("body")), schema
    )
    information, note = (
        string_value(F.col("response")[name]) for name in ("Information", "Note")
    )
    message = F.when(information != "", information).when(note != "", note)
    status = (
        F.when(is_http_failure(), "http_error")
        .when(F.size("series") > 0, "ok")
        .when(F.lower("message").contains(DAILY_LIMIT_PHRASE), "daily_limit")
        .when(F.isnotnull("message"), "throttled")
        .otherwise("missing")
    )
    return (
        payloads.withColumn("response", evaluate_once(response))
        .withColumns({"series": F.col("response")[_BAR_SERIES_KEY], "message": message})
        .withColumn("status", status)
        .withColumn("message", F.when(is_rate_limited(), F.col("message")))
        .drop("response")
    )


def parse_bar_responses(payloads: DataFrame) -> DataFrame:
    """Parse each delivered stock payload into its `status` and `bars` or rate limit `message`."""
    return _with_bars(payloads, _parse_bars(F.col("series"), parse_number))


def parse_incremental_bars(payloads: DataFrame) -> DataFrame:
    """Like `parse_bar_responses`, but keep only bars on or after `first_wanted`.

    Values stay as strings to preserve precision.
    """
    series_to_load = F.map_filter(
        "series", lambda day, _: _is_in_load_range(parse_iso_date(day))
    )
    return _with_bars(
        payloads,
        bind_once(series_to_load, lambda series: _parse_bars(series, number_text)),
    )


def extract_daily_bars(responses: DataFrame) -> DataFrame:
    """Return one row per bar; unparseable fields are null. The provider does not adjust closes."""
    return responses.select("*", F.posexplode("bars").alias("pos", "bar")).selectExpr(
        *ARRIVAL_COLUMNS,
        "asset_id AS asset",
        "pos",
        "bar.*",
        "bar.close_price AS adj_close_price",
    )


def is_rate_limited() -> Column:
    return F.col("status").isin("throttled", "daily_limit")


def deduplicate_payloads(parsed: DataFrame) -> DataFrame:
    """Deduplicate by `payload_id`. Redelivered payloads are identical, so any copy can be kept."""
    return parsed.dropDuplicates(["payload_id"])


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that yield no prices, with their status in `reasons`."""
    failed = responses.filter(F.col("status") != "ok")
    return failed.withColumn("reasons", F.array("status")).drop(
        "status", "points", "bars"
    )


def _with_chart_status(payloads: DataFrame) -> DataFrame:
    fields_ddl = ", ".join(
        f"{field}: {TIME_SERIES_SCHEMA}" for field in _CHART_FIELDS.values()
    )
    series_columns = [F.col("chart")[field] for field in _CHART_FIELDS.values()]
    timestamps = F.transform(
        F.array(*series_columns),
        lambda pairs: F.transform(pairs, lambda p: F.get(p, 0)),
    )
    status = (
        F.when(is_http_failure(), "http_error")
        .when(~reduce(and_, map(is_time_series, series_columns)), "unreadable")
        .when(F.array_size(F.array_distinct(timestamps)) > 1, "misaligned")
        .when(F.array_size(series_columns[0]) == 0, "empty")
        .otherwise("ok")
    )
    return (
        payloads.filter(F.col("source") == "chart")
        .withColumn(
            "chart", evaluate_once(parse_strict_json("body", f"struct<{fields_ddl}>"))
        )
        .withColumn("status", evaluate_once(status))
    )


def _with_bars(payloads: DataFrame, bars: Column) -> DataFrame:
    payloads_with_status = with_bar_status(payloads.filter(F.col("source") == "bars"))
    valid_bars = F.when(F.col("status") == "ok", bars).alias("bars")
    return payloads_with_status.select(
        *_PAYLOAD_ID_COLUMNS, "status", "message", valid_bars
    )


def _is_in_load_range(day: Column) -> Column:
    """Check `day >= first_wanted`. Unparseable dates pass so they are rejected, not skipped."""
    return F.coalesce(day >= F.col("first_wanted"), F.lit(True))


def _build_points(value_series: Column) -> Column:
    """Build point structs with timestamps from `chart` and values from `value_series`."""

    def build_point(pair: Column, pos: Column) -> Column:
        timestamp = epoch_to_utc(pair[0])
        return F.struct(
            pos.alias("pos"),
            timestamp.alias("point_time"),
            utc_date(timestamp).alias("price_date"),
            *(
                value_series[field][pos][1].alias(name)
                for name, field in _CHART_FIELDS.items()
            ),
        )

    return F.transform("chart.prices", build_point)


def _values_as_text() -> Column:
    """Parse the chart's series, keeping each value as its original text.

    The JSON reader converts numbers to doubles, so they are quoted first. Single quotes avoid
    breaking any JSON string that happens to contain the same pattern.
    """
    quoted_body = F.regexp_replace("body", _LAST_LIST_NUMBER_PATTERN, ",'$1']")
    schema = ", ".join(
        f"{field} array<array<string>>" for field in _CHART_FIELDS.values()
    )
    return F.from_json(quoted_body, schema, {"allowSingleQuotes": "true"})


def _parse_bars(series: Column, parse_value: Callable[[Column], Column]) -> Column:
    fields_ddl = ", ".join(f"`{field}`: string" for field in _BAR_FIELDS.values())
    raw_bars = F.transform(
        F.map_values(series), lambda bar: bar.try_cast(f"struct<{fields_ddl}>")
    )
    return F.zip_with(
        F.map_keys(series),
        raw_bars,
        lambda day, bar: F.struct(
            parse_iso_date(day).alias("price_date"),
            *(
                parse_value(bar[field]).alias(name)
                for name, field in _BAR_FIELDS.items()
            ),
        ),
    )
