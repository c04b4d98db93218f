"""Streaming jobs that process fetched responses and pages from any source of payload rows.

Their output is unaffected by batch boundaries, restarts and duplicate payloads.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import (
    drop_last,
    any_of,
    is_http_failure,
    evaluate_once,
)
from pricewright.functions.dates import utc_hour
from pricewright.functions.prices import is_large_move, percent_change
from pricewright.operators import lake_rows, pages, responses
from pricewright.operators.dedupe import keep_first
from pricewright.operators.increments import marks, union_batches
from pricewright.operators.symbols import with_ticker
from pricewright.schemas import ARRIVAL_COLUMNS, CRYPTO, MARKETS, Market, TableSpec
from pricewright.session import map_concurrently
from pricewright.sources.inputs import create_empty_df
from pricewright.sources.lake import Lake
from pricewright.sources.quarantine import Quarantine
from pricewright.streaming.flow import StreamingFlow
from pricewright.streaming.marks import build_high_water_mark_flow
from pricewright.streaming.sinks import AppendSink, UpsertSink
from pricewright.workspace import cached

NEW_PRICES = TableSpec(
    "new_prices",
    {
        "asset": "string",
        "price_date": "date",
        **dict.fromkeys(CRYPTO.measures, "double"),
        "payload_id": "bigint",
    },
    key=("asset", "price_date"),
)

NEW_PUBLICATIONS = TableSpec(
    "new_publications",
    {
        "asset": "string",
        "issued_at": "timestamp",
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        "price": "double",
    },
    key=("asset", "issued_at"),
)

MOVE_ALERTS = TableSpec(
    "move_alerts",
    {
        "asset": "string",
        "quote_time": "timestamp",
        "price": "double",
        "prev_price": "double",
        "change_pct": "double",
    },
    key=("asset", "quote_time"),
)

_HEALTH_COUNTS = ("n_payloads", "n_http_errors", "n_refused", "n_daily_limit")
PROVIDER_HEALTH = TableSpec(
    "provider_health",
    {
        "source": "string",
        "hour_start": "timestamp",
        **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
        "last_payload_id": "bigint",
    },
    key=("source", "hour_start"),
)


def ingest_into_lake(
    payloads: DataFrame, folder: str, coin_symbols: DataFrame
) -> StreamingFlow:
    """Merge crypto and stock responses into the lake, keeping the first arrival per asset and date.

    There is no watermark, since a late response may fill a gap of any age. Merges and quarantine
    writes only insert missing rows, so reprocessing a batch is idempotent.
    """

    def merge_market(batch_df: DataFrame, market: Market) -> None:
        spark = batch_df.sparkSession
        with cached(responses.parse_market_responses(batch_df, market)) as parsed_df:
            Quarantine(spark, folder, f"{market.name}_responses").add(
                responses.get_failed_responses(parsed_df)
            )
            prices_df = responses.extract_market_prices(parsed_df, market, coin_symbols)
            complete_df = lake_rows.complete_rows(prices_df, market).withColumn(
                "last_first", -F.col("pos")
            )
            deduped_df = keep_first(
                complete_df, lake_rows.KEY, [*ARRIVAL_COLUMNS, "last_first"]
            )
            Lake(spark, folder, market).merge(deduped_df)

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        map_concurrently(
            batch_df.sparkSession, partial(merge_market, batch_df), MARKETS
        )

    return StreamingFlow(payloads, process_batch)


def pass_new_prices(
    payloads: DataFrame, folder: str, coin_symbols: DataFrame, stored: DataFrame
) -> StreamingFlow:
    """Emit the daily opening prices dated after their coin's high-water mark."""

    def is_complete(point: Column) -> Column:
        return ~any_of(F.isnull(point[name]) for name in CRYPTO.measures)

    def extract_new_points(advancing_df: DataFrame) -> DataFrame:
        points_df = advancing_df.select(
            "asset", "payload_id", "passed", F.inline("points")
        )
        new_points_df = points_df.filter(
            F.isnull("passed") | (F.col("price_date") > F.col("passed.level"))
        )
        return keep_first(new_points_df, NEW_PRICES.key, ["pos"])

    events_df = (
        with_ticker(responses.parse_chart_responses(payloads), coin_symbols)
        .withColumn("points", evaluate_once(F.filter(drop_last("points"), is_complete)))
        .select(
            "asset",
            *ARRIVAL_COLUMNS,
            "points",
            F.array_max("points.price_date").alias("level"),
        )
        .filter(F.isnotnull("level"))
    )
    sink = AppendSink(payloads.sparkSession, folder, NEW_PRICES)
    initial_marks_df = marks(stored, "price_date", "level")
    return build_high_water_mark_flow(
        events_df, initial_marks_df, extract_new_points, sink, folder
    )


def pass_new_publications(
    payloads: DataFrame, folder: str, stored: DataFrame
) -> StreamingFlow:
    """Emit the blog pages issued after their coin's high-water mark."""
    pages_df = pages.with_metrics(
        pages.filter_valid_pages(pages.get_dated_pages(payloads, "blog")), ["price"]
    )
    events_df = pages_df.select(
        *NEW_PUBLICATIONS.columns, F.col("issued_at").alias("level")
    )
    sink = AppendSink(payloads.sparkSession, folder, NEW_PUBLICATIONS)
    initial_marks_df = marks(stored, "issued_at", "level")
    return build_high_water_mark_flow(
        events_df, initial_marks_df, lambda df: df, sink, folder
    )


def alert_on_moves(
    payloads: DataFrame, folder: str, coin_symbols: DataFrame
) -> StreamingFlow:
    """Emit an alert for each live quote with a large price move from the coin's previous quote."""

    def filter_large_moves(advancing_df: DataFrame) -> DataFrame:
        return (
            advancing_df.selectExpr(
                "*", "level AS quote_time", "passed.price AS prev_price"
            )
            .withColumn("change_pct", percent_change("prev_price", "price"))
            .filter(is_large_move("change_pct"))
        )

    spark = payloads.sparkSession
    quotes_df = responses.extract_live_quotes(
        responses.parse_chart_responses(payloads), coin_symbols
    )
    events_df = quotes_df.filter("price > 0").withColumnRenamed("quote_time", "level")
    initial_marks_df = create_empty_df(
        spark, {"asset": "string", "level": "timestamp", "price": "double"}
    )
    sink = AppendSink(spark, folder, MOVE_ALERTS)
    return build_high_water_mark_flow(
        events_df, initial_marks_df, filter_large_moves, sink, folder
    )


def count_provider_faults(payloads: DataFrame, folder: str) -> StreamingFlow:
    """Upsert hourly response, failure and rate-limit counts per provider, including all late data.

    Payloads must arrive in id order, so the highest id counted is enough to detect duplicates.
    Tracking every id would require unbounded state. Each batch reads only the hours it spans.
    """
    sink = UpsertSink(payloads.sparkSession, folder, PROVIDER_HEALTH)
    key_columns = list(PROVIDER_HEALTH.key)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df.distinct()) as counts_df:
            min_id, *epoch_bounds = counts_df.agg(
                F.min("last_payload_id"),
                F.min("hour_start").cast("long"),
                F.max("hour_start").cast("long"),
            ).first()
            recent_df = sink.read_where(F.col("last_payload_id") >= min_id)
            max_counted_id = recent_df.agg(F.max("last_payload_id")).scalar()
            new_df = counts_df.filter(
                F.isnull(max_counted_id) | (F.col("last_payload_id") > max_counted_id)
            )
            hour_bounds = (
                F.timestamp_seconds(F.lit(seconds)) for seconds in epoch_bounds
            )
            existing_df = sink.read_where(F.col("hour_start").between(*hour_bounds))
            totals_df = (
                union_batches(new_df.withColumn("is_changed", F.lit(True)), existing_df)
                .groupBy(*key_columns)
                .agg(
                    *(F.sum(name).alias(name) for name in _HEALTH_COUNTS),
                    *(
                        F.max(name).alias(name)
                        for name in ("last_payload_id", "is_changed")
                    ),
                )
            )
            sink.write(totals_df.filter("is_changed"), label)

    return StreamingFlow(_to_health_counts(payloads), process_batch)


def _to_health_counts(payloads: DataFrame) -> DataFrame:
    """Map each payload to a provider health row with the counts for that payload alone."""
    status_df = responses.with_bar_status(payloads)
    is_bars = F.col("source") == "bars"
    count_flags = (
        F.lit(True),
        is_http_failure(),
        is_bars & responses.is_rate_limited(),
        is_bars & (F.col("status") == "daily_limit"),
    )
    return status_df.select(
        "source",
        utc_hour("fetched_at").alias("hour_start"),
        *(
            flag.cast("bigint").alias(name)
            for name, flag in zip(_HEALTH_COUNTS, count_flags)
        ),
        F.col("payload_id").alias("last_payload_id"),
    )
