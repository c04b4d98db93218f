"""Jobs that parse and audit price provider responses and plan the next requests."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import settings
from pricewright.functions.dates import format_utc, utc_midnight
from pricewright.operators import (
    feed_audits,
    fetch_plans,
    lake_rows,
    responses,
    symbols,
)
from pricewright.operators.increments import union_batches
from pricewright.schemas import (
    COIN_SYMBOLS,
    CRYPTO,
    CRYPTO_DAILY,
    LEDGER_TRADES,
    MARKET_SNAPSHOT,
    PRICE_PAYLOADS,
    STOCK,
    STOCK_DAILY,
    WATCHLISTS,
)
from pricewright.sources.inputs import read_table
from pricewright.sources.lake import read_inventory


def chart_payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every crypto chart response for errors and misaligned arrays."""
    checks = _read_chart_responses(spark, data_dir).select(
        "payload_id", "asset_id", "status", F.array_size("points").alias("n_points")
    )
    return checks.distinct()


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid crypto chart responses into one typed row per daily point."""
    charts = responses.deduplicate_payloads(_read_chart_responses(spark, data_dir))
    points = responses.extract_daily_points(
        charts, read_table(spark, data_dir, COIN_SYMBOLS)
    )
    time_text = format_utc("point_time").alias("time_text")
    return points.select(
        "payload_id", "pos", "asset", "price_date", time_text, *CRYPTO.measures
    )


def bar_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every stock response as valid, failed, throttled, over quota or without bars."""
    return (
        _read_bar_responses(spark, data_dir)
        .select("payload_id", "asset_id", "status", "message")
        .distinct()
    )


def stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid stock responses into one typed row per bar, dropping bars without a date."""
    bars = responses.extract_daily_bars(
        responses.deduplicate_payloads(_read_bar_responses(spark, data_dir))
    )
    return bars.filter(F.isnotnull("price_date")).select(
        "payload_id", "price_date", "asset", *STOCK.measures
    )


def provider_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stock bars that changed between responses, which insert-only loads never correct."""
    bars = responses.extract_daily_bars(
        responses.deduplicate_payloads(_read_bar_responses(spark, data_dir))
    )
    return feed_audits.find_restated_bars(bars)


def feed_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct (asset, date) count across overlapping responses, to size requests."""
    return feed_audits.estimate_feed_overlap(
        _read_chart_responses(spark, data_dir), _read_bar_responses(spark, data_dir)
    )


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON and comma-separated watchlists into one row per market and symbol."""
    entries = symbols.parse_watchlist_entries(read_table(spark, data_dir, WATCHLISTS))
    return entries.groupBy("market", "symbol").agg(F.count("*").alias("n_lists"))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the high-water mark of each stored table per asset."""
    table_marks = (
        (CRYPTO_DAILY, utc_midnight(F.max("price_date"))),
        (STOCK_DAILY, utc_midnight(F.max("price_date"))),
        (MARKET_SNAPSHOT, F.max("issued_at")),
        (LEDGER_TRADES, F.max("ts")),
    )
    return union_batches(
        *(
            read_table(spark, data_dir, spec)
            .groupBy(F.lit(spec.name).alias("table_name"), "asset")
            .agg(
                mark.alias("mark"),
                F.max("id").alias("max_id"),
                F.count("*").alias("n_rows"),
            )
            for spec, mark in table_marks
        )
    )


def crypto_fetch_plan(
    spark: SparkSession, data_dir: str, *, as_of: datetime = settings.AS_OF
) -> DataFrame:
    """Compute how many days to request per watched coin, for the table and for the lake."""
    watchlists = read_table(spark, data_dir, WATCHLISTS)
    coins = symbols.get_watched_coins(
        watchlists, read_table(spark, data_dir, COIN_SYMBOLS)
    )
    lake = lake_rows.complete_rows(read_inventory(spark, data_dir, CRYPTO), CRYPTO)
    return fetch_plans.plan_coin_requests(
        coins, read_table(spark, data_dir, CRYPTO_DAILY), lake, as_of
    )


def stock_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = settings.AS_OF,
    zone: str = settings.EXCHANGE_ZONE,
    history_start: date = settings.STOCK_HISTORY_START,
) -> DataFrame:
    """Compute the date range to request per watched stock, in the exchange's time zone."""
    watchlist = symbols.get_watched_symbols(
        read_table(spark, data_dir, WATCHLISTS), STOCK
    )
    stored_prices = read_table(spark, data_dir, STOCK_DAILY)
    return fetch_plans.plan_stock_requests(
        watchlist, stored_prices, as_of, zone, history_start
    )


def _read_chart_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_chart_responses(read_table(spark, data_dir, PRICE_PAYLOADS))


def _read_bar_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_bar_responses(read_table(spark, data_dir, PRICE_PAYLOADS))
