"""Monthly and yearly returns, and their comparison against a benchmark."""

import sys
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import any_of, as_double
from pricewright.functions.prices import round_change_pct, percent_change
from pricewright.operators.series import date_window, filter_period_starts


def compute_open_to_open_returns(prices: DataFrame, period: str) -> DataFrame:
    """Compute each asset's returns between consecutive period-start open prices.

    Intended for markets that trade continuously. If a period's first day is missing, that period
    has no row and the previous return extends to the next available period start, `end_date`.
    """
    opens = filter_period_starts(prices, period).select(
        "asset", "price_date", as_double("open_price")
    )
    return opens.select(
        "asset",
        F.col("price_date").alias("period_start"),
        F.lead("price_date").over(date_window()).alias("end_date"),
        "open_price",
        F.lead("open_price").over(date_window()).alias("end_price"),
    ).withColumn("return_pct", percent_change("open_price", "end_price"))


def get_boundary_prices(
    bars: DataFrame,
    watchlist: DataFrame,
    calendar: DataFrame,
    period: str,
    listing_dates: Mapping[str, date],
) -> DataFrame:
    """Return the bars that open or close a period, flagged with `opens` and `closes`.

    For watchlist assets, these are the bars dated exactly on the period's first and last trading
    day. A bar on an asset's listing date also opens its period, even if the asset is not watched.
    """
    price_date = F.col("price_date")
    is_first = price_date.eqNullSafe(F.col("first_day"))
    is_last = price_date.eqNullSafe(F.col("last_day"))
    is_listing = any_of(
        (F.col("asset") == a) & (price_date == d) for a, d in listing_dates.items()
    )
    is_watched = F.isnotnull("watched")
    return (
        bars.withColumn("period_start", F.trunc(price_date, period))
        .join(F.broadcast(calendar), "period_start", "left")
        .filter(is_first | is_last | is_listing)
        .join(watchlist.withColumn("watched", F.lit(True)), "asset", "left")
        .select(
            "asset",
            "period_start",
            "price_date",
            as_double("open_price"),
            as_double("close_price"),
            ((is_first & is_watched) | is_listing).alias("opens"),
            (is_last & is_watched).alias("closes"),
        )
        .filter("opens OR closes")
    )


def compute_open_to_close_returns(boundary_prices: DataFrame) -> DataFrame:
    """Compute one return per asset and period with an open price; null if the close is missing."""
    open_date = F.when(F.col("opens"), F.col("price_date"))
    return (
        boundary_prices.groupBy("asset", "period_start")
        .agg(
            F.min_by("open_price", open_date).alias("open_price"),
            F.max(F.when(F.col("closes"), F.col("close_price"))).alias("close_price"),
        )
        .filter(F.isnotnull("open_price"))
        .withColumn("return_pct", percent_change("open_price", "close_price"))
    )


def filter_report(
    returns: DataFrame,
    assets: Collection[str] | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter a report by asset, by an inclusive range of its `year` column, or both."""
    if assets is not None:
        returns = returns.filter(F.col("asset").isin(list(assets)))
    if years is not None:
        returns = returns.filter(F.col("year").between(*years))
    return returns


def diff_return_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Compare two versions of a report by `year` or `month`, assigning each return a `status`."""

    def normalize_report(report: DataFrame, name: str) -> DataFrame:
        start_expr = "month" if "month" in report.columns else "make_date(year, 1, 1)"
        prices = F.struct(
            *(column for column in report.columns if column.endswith("_price"))
        )
        metrics = F.struct(prices.alias("prices"), "return_pct")
        return report.select(
            "asset", F.expr(start_expr).alias("period_start"), metrics.alias(name)
        )

    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old.prices") != F.col("new.prices"), "restated")
        .otherwise("same")
    )
    join_keys = ["asset", "period_start"]
    joined = normalize_report(old_report, "old").join(
        normalize_report(new_report, "new"), join_keys, "full"
    )
    return_cols = (
        F.col(f"{name}.return_pct").alias(f"{name}_pct") for name in ("old", "new")
    )
    return joined.select(*join_keys, status.alias("status"), *return_cols)


def compute_relative_performance(
    assets: DataFrame, asset_returns: DataFrame, index_returns: DataFrame
) -> DataFrame:
    """Compare each asset's return with the index return for every year the index covers."""
    index_year = F.struct("year", F.col("return_pct").alias("index_pct"))
    index_years = index_returns.agg(F.collect_list(index_year)).scalar()
    yearly_returns = asset_returns.select(
        "asset", "year", F.col("return_pct").alias("asset_pct")
    )
    return (
        assets.withColumn("years", index_years)
        .select("asset", F.inline("years"))
        .join(yearly_returns, ["asset", "year"], "left")
        .withColumn("ratio", F.try_divide("asset_pct", "index_pct"))
    )


def find_top_movers(monthly_returns: DataFrame, top_n: int) -> DataFrame:
    """Find each month's best and worst returns, among those that span exactly that month.

    Spark keeps only `top_n` rows per month and side in each task before the shuffle.
    """
    full_months = monthly_returns.filter(
        (F.col("end_date") == F.add_months("period_start", 1))
        & (F.least("open_price", "end_price") > 0)
    )
    sort_key = round_change_pct("return_pct") * F.when(
        F.col("side") == "best", -1
    ).otherwise(1)
    rank_window = Window.partitionBy("month", "side").orderBy(sort_key, "asset")
    return (
        full_months.withColumnRenamed("period_start", "month")
        .withColumn("side", F.explode(F.lit(["best", "worst"])))
        .select(
            "month",
            "side",
            F.row_number().over(rank_window).alias("place"),
            "asset",
            "return_pct",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_benchmark_sensitivity(prices: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compute the yearly correlation and beta of each (market, asset) against one benchmark.

    Returns are measured between the dates on which both series have a positive open price.
    """
    index_prices = benchmark.select(
        "price_date", as_double("open_price").alias("index_price")
    )
    aligned_prices = (
        prices.select("market", "asset", "price_date", as_double("open_price"))
        .filter("open_price > 0")
        .join(F.broadcast(index_prices.filter("index_price > 0")), "price_date")
    )
    window = date_window("market")
    paired_returns = aligned_prices.select(
        "market",
        "asset",
        F.year("price_date").alias("year"),
        percent_change(F.lag("open_price").over(window), "open_price").alias("own"),
        percent_change(F.lag("index_price").over(window), "index_price").alias("index"),
    ).filter(F.isnotnull("own"))
    covariance = F.covar_pop("own", "index")
    return (
        paired_returns.groupBy("market", "asset", "year")
        .agg(
            F.count("*").alias("n_pairs"),
            (covariance / F.sqrt(_variance("own") * _variance("index"))).alias(
                "correlation"
            ),
            (covariance / _variance("index")).alias("beta"),
        )
        .filter(F.col("n_pairs") >= 2)
    )


def _variance(change_col: str) -> Column:
    """Return the population variance, or null if the values differ only by floating-point error."""
    tolerance = 8 * sys.float_info.epsilon * (100 + F.max(F.abs(change_col)))
    return F.when(
        F.max(change_col) - F.min(change_col) > tolerance, F.var_pop(change_col)
    )
