"""Monthly OHLC candles. Each is a single aggregation, so it supports batch and streaming input."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def candles_from_opens(prices: DataFrame) -> DataFrame:
    """Build monthly OHLC candles for series that only have daily open prices."""
    return _group_by_month(prices).agg(
        F.min_by("open_price", "price_date").alias("open_price"),
        F.max("open_price").alias("high_price"),
        F.min("open_price").alias("low_price"),
        F.max_by("open_price", "price_date").alias("close_price"),
        F.count("*").alias("n_days"),
    )


def candles_from_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into monthly OHLCV candles."""
    return _group_by_month(bars).agg(
        F.min_by("open_price", "price_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "price_date").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_days"),
    )


def _group_by_month(prices: DataFrame) -> GroupedData:
    return prices.groupBy("asset", F.trunc("price_date", "month").alias("month"))
