"""Monthly summaries maintained incrementally by streaming aggregation.

Rows can arrive months late and must not be dropped, so there is no watermark. The state holds one
row per summary row, and each batch upserts only the rows that changed.
"""

from pyspark.sql import DataFrame

from pricewright.operators.candles import candles_from_opens
from pricewright.operators.ledger import compute_monthly_totals
from pricewright.schemas import CRYPTO_DAILY, TableSpec
from pricewright.streaming.flow import StreamingFlow
from pricewright.streaming.sinks import UpsertSink

_CANDLE_PRICES = ("open_price", "high_price", "low_price", "close_price")

LIVE_CANDLES = TableSpec(
    "live_candles",
    {
        "asset": "string",
        "month": "date",
        **dict.fromkeys(_CANDLE_PRICES, CRYPTO_DAILY.columns["open_price"]),
        "n_days": "bigint",
    },
    key=("asset", "month"),
)

LIVE_TRADE_TOTALS = TableSpec(
    "live_trade_totals",
    {
        "asset": "string",
        "month": "string",
        "txn_type": "string",
        "cnt": "bigint",
        "sum_amount": "double",
        "avg_price": "double",
    },
    key=("asset", "month", "txn_type"),
)


def keep_candles(prices: DataFrame, folder: str) -> StreamingFlow:
    return _build_upsert_flow(candles_from_opens(prices), folder, LIVE_CANDLES)


def keep_trade_totals(trades: DataFrame, folder: str) -> StreamingFlow:
    return _build_upsert_flow(
        compute_monthly_totals(trades, by_asset=True), folder, LIVE_TRADE_TOTALS
    )


def _build_upsert_flow(
    summary_df: DataFrame, folder: str, spec: TableSpec
) -> StreamingFlow:
    sink = UpsertSink(summary_df.sparkSession, folder, spec)
    return StreamingFlow(summary_df, sink.write)
