"""Reports on stored publications: forecast revisions and accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import forecast_scores, indicators, vintages
from pricewright.schemas import (
    CRYPTO_DAILY,
    FORECAST_BANDS,
    FORECAST_DAILY,
    MARKET_SNAPSHOT,
)
from pricewright.sources.inputs import read_table


def latest_forecast_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest daily, monthly and yearly forecast."""
    return vintages.get_latest_vintage(_read_forecasts(spark, data_dir))


def changed_yearly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly forecast vintages that differ from the previous vintage."""
    bands = read_table(spark, data_dir, FORECAST_BANDS)
    return vintages.find_changed_vintages(bands.filter(F.col("horizon") == "year"))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revisions to each target date's daily forecast between consecutive vintages."""
    return vintages.find_revisions(read_table(spark, data_dir, FORECAST_DAILY))


def incomplete_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publications missing a snapshot or a daily, monthly or yearly forecast."""
    snapshots = read_table(spark, data_dir, MARKET_SNAPSHOT)
    return vintages.find_partial_publications(
        snapshots, _read_forecasts(spark, data_dir)
    )


def daily_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 30-day forecasts against actual prices, by coin and days ahead."""
    forecasts = read_table(spark, data_dir, FORECAST_DAILY)
    return forecast_scores.compute_daily_accuracy(
        forecasts, _read_crypto_prices(spark, data_dir)
    )


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which actual prices were within each monthly or yearly forecast band."""
    bands = read_table(spark, data_dir, FORECAST_BANDS)
    return forecast_scores.compute_band_coverage(
        bands, _read_crypto_prices(spark, data_dir)
    )


def sentiment_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate sentiment and seven-day predictions against seven-day forward returns."""
    snapshots = read_table(spark, data_dir, MARKET_SNAPSHOT)
    return forecast_scores.compute_sentiment_outcomes(
        snapshots, _read_crypto_prices(spark, data_dir)
    )


def snapshot_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published 50-day and 200-day SMAs with those computed from stored prices."""
    snapshots = read_table(spark, data_dir, MARKET_SNAPSHOT)
    return indicators.audit_moving_averages(
        snapshots, _read_crypto_prices(spark, data_dir)
    )


def snapshot_rsi_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published 14-day RSI with the value computed from stored prices."""
    snapshots = read_table(spark, data_dir, MARKET_SNAPSHOT)
    return indicators.audit_relative_strength(
        snapshots, _read_crypto_prices(spark, data_dir)
    )


def _read_crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRYPTO_DAILY)


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_forecasts = read_table(spark, data_dir, FORECAST_DAILY)
    return vintages.union_horizons(
        daily_forecasts, read_table(spark, data_dir, FORECAST_BANDS)
    )
