"""Streaming jobs that replay a stored table in arrival order.

This backfills a stream's output tables from historical data. Each job returns its final table and
checkpoints to `<output_dir>/streams`, so a later run processes only the rows added since.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.increments import union_batches
from pricewright.schemas import (
    COIN_SYMBOLS,
    CRYPTO_DAILY,
    FORECAST_PAYLOADS,
    LAKE_MEASURES,
    LEDGER_TRADES,
    MARKET_SNAPSHOT,
    MARKETS,
    PRICE_PAYLOADS,
)
from pricewright.sources.inputs import read_table
from pricewright.sources.lake import Lake
from pricewright.streaming import feeds, summaries
from pricewright.streaming.flow import StreamingFlow
from pricewright.streaming.replay import DEFAULT_NUM_DELIVERIES, replay
from pricewright.streaming.sinks import AppendSink, UpsertSink
from pricewright.workspace import resolve_output_folder


def stream_lake_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Merge streamed crypto and stock responses into the lake, including late-arriving dates."""
    folder = resolve_output_folder(spark, output_dir)
    coin_symbols = read_table(spark, data_dir, COIN_SYMBOLS)
    job = partial(feeds.ingest_into_lake, folder=folder, coin_symbols=coin_symbols)
    payloads = read_table(spark, data_dir, PRICE_PAYLOADS)
    _replay_fetches(payloads, job, f"{folder}/streams/lake", batches)
    market_dfs = (
        Lake(spark, folder, market).inventory().withColumn("market", F.lit(market.name))
        for market in MARKETS
    )
    columns = ("market", "asset", "price_date", *LAKE_MEASURES, "payload_id")
    return union_batches(*market_dfs).select(*columns)


def stream_after_mark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Stream chart responses and emit open prices dated after each coin's high-water mark."""
    folder = resolve_output_folder(spark, output_dir)
    coin_symbols = read_table(spark, data_dir, COIN_SYMBOLS)
    stored = read_table(spark, data_dir, CRYPTO_DAILY)
    job = partial(
        feeds.pass_new_prices, folder=folder, coin_symbols=coin_symbols, stored=stored
    )
    payloads = read_table(spark, data_dir, PRICE_PAYLOADS).filter(
        F.col("source") == "chart"
    )
    _replay_fetches(payloads, job, f"{folder}/streams/prices", batches)
    return AppendSink(spark, folder, feeds.NEW_PRICES).read()


def stream_fresh_publications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Stream fetched blog pages and emit the new publications for each coin."""
    folder = resolve_output_folder(spark, output_dir)
    stored = read_table(spark, data_dir, MARKET_SNAPSHOT)
    job = partial(feeds.pass_new_publications, folder=folder, stored=stored)
    payloads = read_table(spark, data_dir, FORECAST_PAYLOADS).filter(
        F.col("source") == "blog"
    )
    _replay_fetches(payloads, job, f"{folder}/streams/publications", batches)
    return AppendSink(spark, folder, feeds.NEW_PUBLICATIONS).read()


def stream_large_move_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Emit an alert for each large price move between a coin's consecutive live quotes."""
    folder = resolve_output_folder(spark, output_dir)
    coin_symbols = read_table(spark, data_dir, COIN_SYMBOLS)
    job = partial(feeds.alert_on_moves, folder=folder, coin_symbols=coin_symbols)
    payloads = read_table(spark, data_dir, PRICE_PAYLOADS).filter(
        F.col("source") == "chart"
    )
    _replay_fetches(payloads, job, f"{folder}/streams/alerts", batches)
    return AppendSink(spark, folder, feeds.MOVE_ALERTS).read()


def stream_provider_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Count failed, throttled and over-quota responses per provider and hour as they arrive."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(feeds.count_provider_faults, folder=folder)
    payloads = read_table(spark, data_dir, PRICE_PAYLOADS)
    replay(
        payloads,
        "payload_id",
        F.col("payload_id"),
        job,
        f"{folder}/streams/health",
        batches,
    )
    return (
        UpsertSink(spark, folder, feeds.PROVIDER_HEALTH).read().drop("last_payload_id")
    )


def stream_monthly_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Update monthly candles from streamed daily crypto prices, including late-arriving ones."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(summaries.keep_candles, folder=folder)
    prices = read_table(spark, data_dir, CRYPTO_DAILY).drop(
        "volume", "market_cap", "modified_at"
    )
    replay(prices, "id", F.col("id"), job, f"{folder}/streams/candles", batches)
    return UpsertSink(spark, folder, summaries.LIVE_CANDLES).read()


def stream_ledger_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Update monthly totals per asset from streamed trades, including backdated ones."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(summaries.keep_trade_totals, folder=folder)
    trades = read_table(spark, data_dir, LEDGER_TRADES).drop("fee", "modified_at")
    replay(trades, "id", F.col("id"), job, f"{folder}/streams/trade_totals", batches)
    return UpsertSink(spark, folder, summaries.LIVE_TRADE_TOTALS).read()


def _replay_fetches(
    payloads: DataFrame,
    job: Callable[[DataFrame], StreamingFlow],
    folder: str,
    batches: int,
) -> None:
    replay(payloads, "payload_id", F.unix_micros("fetched_at"), job, folder, batches)
