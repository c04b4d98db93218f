"""Trading calendars derived from benchmark prices, and gap detection in price histories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.dates import utc_date
from pricewright.operators.series import date_window

PERIOD_MONTHS = {"month": 1, "year": 12}


def get_benchmark_rows(stocks: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark series, which has at most one row per day and is safe to broadcast."""
    return stocks.filter(F.col("asset") == benchmark)


def build_trading_calendar(
    trading_days: DataFrame, period: str, as_of: datetime
) -> DataFrame:
    """Return the first and last trading day of each 'month' or 'year'.

    `last_day` is null for periods that have not ended by `as_of`.
    """
    has_ended = F.add_months("period_start", PERIOD_MONTHS[period]) <= utc_date(
        F.lit(as_of)
    )
    return (
        trading_days.withColumn("period_start", F.trunc("price_date", period))
        .groupBy("period_start")
        .agg(
            F.min("price_date").alias("first_day"),
            F.when(has_ended, F.max("price_date")).alias("last_day"),
            F.count("*").alias("n_days"),
        )
    )


def find_calendar_day_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of missing calendar days between each asset's consecutive rows."""
    return (
        prices.withColumn("prev_date", F.lag("price_date").over(date_window()))
        .select(
            "asset",
            F.date_add("prev_date", 1).alias("gap_start"),
            F.date_sub("price_date", 1).alias("gap_end"),
            (F.datediff("price_date", "prev_date") - 1)
            .cast("bigint")
            .alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def find_trading_day_gaps(prices: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find ranges of missing benchmark trading days between each asset's consecutive rows.

    A lookup table maps each calendar day to its nearest trading days and their ranks, so a gap
    of any length needs two equi-joins instead of a range join.
    """
    day_lookup = F.broadcast(_nearest_trading_days(benchmark))
    date_bounds = benchmark.agg(
        F.array(F.min("price_date"), F.max("price_date"))
    ).scalar()
    gaps = find_calendar_day_gaps(prices).select(
        "asset",
        F.greatest("gap_start", date_bounds[0]).alias("from_day"),
        F.least("gap_end", date_bounds[1]).alias("to_day"),
    )
    return (
        gaps.join(
            day_lookup.selectExpr("day AS from_day", "on_or_after AS first"), "from_day"
        )
        .join(day_lookup.selectExpr("day AS to_day", "on_or_before AS last"), "to_day")
        .select(
            "asset",
            F.col("first.price_date").alias("gap_start"),
            F.col("last.price_date").alias("gap_end"),
            (F.col("last.rank") - F.col("first.rank") + 1)
            .cast("bigint")
            .alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def _nearest_trading_days(benchmark: DataFrame) -> DataFrame:
    ranked_day = F.struct(
        "price_date", F.row_number().over(date_window()).alias("rank")
    )
    day_before_next = F.coalesce(F.date_sub("next.price_date", 1), "price_date")
    on_or_after = F.when(F.col("day") == F.col("price_date"), F.col("on_or_before"))
    return (
        benchmark.withColumn("on_or_before", ranked_day)
        .withColumn("next", F.lead("on_or_before").over(date_window()))
        .withColumn("day", F.explode(F.sequence("price_date", day_before_next)))
        .select(
            "day", "on_or_before", F.coalesce(on_or_after, "next").alias("on_or_after")
        )
    )
