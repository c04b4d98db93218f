"""Helpers for daily time series: tables with one row per `asset` and `price_date`."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricewright.functions.dates import year_month


def date_window(*partition_cols: str) -> WindowSpec:
    """Return a date-ordered window partitioned by asset and any additional columns."""
    return Window.partitionBy("asset", *partition_cols).orderBy("price_date")


def cumulative_window() -> WindowSpec:
    """Return a window from each asset's first row through the current row."""
    return date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def filter_period_starts(prices: DataFrame, period: str) -> DataFrame:
    """Keep the rows dated exactly on the first day of a 'month' or 'year'."""
    return prices.filter(F.col("price_date") == F.trunc("price_date", period))


def format_sheet_rows(prices: DataFrame, start_date: date) -> DataFrame:
    """Return open prices from `start_date` onward, with dates formatted for a spreadsheet."""
    date_text = F.date_format("price_date", "MM/dd/yyyy").alias("date_text")
    return prices.filter(F.col("price_date") >= start_date).select(
        "asset", date_text, "open_price"
    )


def rank_within_month(prices: DataFrame) -> DataFrame:
    """Rank each row from both the start and the end of its month, using a single sort."""
    month_window = date_window("month")
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = F.row_number().over(month_window)
    dates = prices.select(
        "asset", "price_date", F.trunc("price_date", "month").alias("month")
    )
    return dates.select(
        "*",
        year_month("month").alias("year_month"),
        row_num.alias("row_num"),
        (F.count("*").over(full_month_window) + 1 - row_num)
        .cast("int")
        .alias("rev_row_num"),
    )
