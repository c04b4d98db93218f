"""Evaluation of published forecasts and sentiment against subsequent actual prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import as_double, normalize_label
from pricewright.functions.dates import utc_date
from pricewright.functions.prices import BAND_PRICE_COLUMNS, percent_change
from pricewright.operators.skew import skew_join


def compute_daily_accuracy(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute mean errors per asset and lead time, using the next day's open as a proxy for close."""
    actuals = prices.filter("open_price > 0").select(
        "asset",
        F.date_sub("price_date", 1).alias("target_date"),
        as_double("open_price"),
    )
    error_pct = percent_change("open_price", "close_price")
    return (
        forecasts.join(actuals, ["asset", "target_date"])
        .groupBy(
            "asset",
            F.datediff("target_date", utc_date("issued_at")).alias("days_ahead"),
        )
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(error_pct).alias("mean_error_pct"),
            F.avg(F.abs(error_pct)).alias("mean_abs_error_pct"),
        )
    )


def compute_band_coverage(bands: DataFrame, prices: DataFrame) -> DataFrame:
    """Count open prices below, inside and above each band, in its period and after its issue date.

    The join key includes the period, so a band matches at most 366 prices, aggregated immediately.
    """

    def truncate_to_period(date_col: str) -> Column:
        return F.when(
            F.col("horizon") == "month", F.trunc(date_col, "month")
        ).otherwise(F.trunc(date_col, "year"))

    period_prices = (
        prices.select(
            "asset", "price_date", "open_price", as_double("open_price").alias("open")
        )
        .withColumn("horizon", F.explode(F.lit(["month", "year"])))
        .withColumn("period", truncate_to_period("price_date"))
    )
    bounds = bands.withColumns(
        {
            "period": truncate_to_period("target_date"),
            "issue_date": utc_date("issued_at"),
            "low": F.least(*BAND_PRICE_COLUMNS),
            "high": F.greatest(*BAND_PRICE_COLUMNS),
        }
    )
    price = F.col("open_price")
    low = F.col("low")
    high = F.col("high")
    return (
        skew_join(
            bounds,
            period_prices,
            ["asset", "horizon", "period"],
            spread_by=["issued_at"],
        )
        .filter(F.col("price_date") > F.col("issue_date"))
        .groupBy("asset", "issued_at", "horizon", "target_date")
        .agg(
            F.count_if(price < low).alias("days_below"),
            F.count_if(price.between(low, high)).alias("days_inside"),
            F.count_if(price > high).alias("days_above"),
            F.avg("open").alias("mean_open"),
        )
    )


def compute_sentiment_outcomes(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean 7-day forward return and directional hit count per asset and sentiment.

    Snapshots are pre-aggregated by day before the price join to avoid skew from high-volume days.
    """
    daily_predictions = snapshots.groupBy(
        "asset",
        utc_date("issued_at").alias("day"),
        normalize_label("sentiment").alias("sentiment"),
        F.signum(F.col("price_pred_7d") - F.col("price")).alias("predicted"),
    ).count()
    positive_prices = prices.filter("open_price > 0")
    start_prices = positive_prices.selectExpr(
        "asset", "price_date AS day", "open_price AS start"
    )
    end_prices = positive_prices.selectExpr(
        "asset", "date_sub(price_date, 7) AS day", "open_price AS end"
    )
    count = F.col("count")
    is_hit = F.col("predicted") == F.signum(F.col("end") - F.col("start"))
    return (
        daily_predictions.join(start_prices, ["asset", "day"])
        .join(end_prices, ["asset", "day"])
        .groupBy("asset", "sentiment")
        .agg(
            F.sum(count).alias("n_snapshots"),
            (F.sum(count * percent_change("start", "end")) / F.sum(count)).alias(
                "mean_return_pct"
            ),
            F.sum(count * is_hit.cast("int")).alias("n_hits"),
        )
    )
