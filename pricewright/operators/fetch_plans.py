"""Incremental provider request plans based on each watchlist asset's high-water mark."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.dates import next_local_date, utc_date
from pricewright.operators.increments import marks

# Days of history to backfill for a coin that has no prices yet.
INITIAL_TABLE_DAYS = 365
INITIAL_LAKE_DAYS = 5


def plan_coin_requests(
    coins: DataFrame, table_prices: DataFrame, lake_prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute how many days to request per coin for the table (null if up to date) and the lake."""
    as_of_date = utc_date(F.lit(as_of))
    table_lag = F.datediff(as_of_date, "table_mark")
    lake_lag = F.datediff(as_of_date, "lake_mark")
    table_days = F.when(F.isnull("table_mark"), INITIAL_TABLE_DAYS).when(
        table_lag > 0, table_lag
    )
    lake_days = F.when(F.isnull("lake_mark"), INITIAL_LAKE_DAYS).otherwise(
        F.greatest(lake_lag + 1, F.lit(1))
    )
    return (
        coins.join(marks(table_prices, "price_date", "table_mark"), "asset", "left")
        .join(marks(lake_prices, "price_date", "lake_mark"), "asset", "left")
        .select(
            "coin_id",
            "asset",
            table_days.alias("table_days"),
            lake_days.alias("lake_days"),
        )
    )


def plan_stock_requests(
    watchlist: DataFrame,
    table_prices: DataFrame,
    as_of: datetime,
    time_zone: str,
    history_start: date,
) -> DataFrame:
    """Compute the date range to request for each stale stock; `end_date` is exclusive."""
    date_ranges = watchlist.join(
        marks(table_prices, "price_date"), "asset", "left"
    ).select(
        "asset",
        F.coalesce(F.date_add("mark", 1), F.lit(history_start)).alias("start_date"),
        next_local_date(F.lit(as_of), time_zone).alias("end_date"),
    )
    return date_ranges.withColumn(
        "n_days", F.datediff("end_date", "start_date")
    ).filter("n_days > 0")
