"""Technical indicators published by forecast sites, recomputed from stored prices."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.dates import utc_date
from pricewright.functions.prices import percent_change
from pricewright.operators.increments import union_batches
from pricewright.operators.series import date_window

AVERAGE_DAYS = (50, 200)
RSI_PERIOD = 14


def audit_moving_averages(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each snapshot's scraped SMAs with the mean open over the same number of calendar days.

    Each mean is derived from the difference of two cumulative sums, kept exact by using decimals,
    so its cost is independent of the window length.
    """
    window = Window.partitionBy("asset").orderBy(F.unix_date("price_date"))

    def get_running_totals(days_ago: int) -> tuple[Column, Column]:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_ago)
        total = F.sum("open_price").over(frame).cast("decimal(37,18)")
        return F.count("open_price").over(frame), F.zeroifnull(total)

    sma_exprs, output_cols = {}, []
    current_count, current_sum = get_running_totals(0)
    for period in AVERAGE_DAYS:
        lagged_count, lagged_sum = get_running_totals(period)
        count = sma_exprs[f"days_{period}"] = current_count - lagged_count
        sma_exprs[f"mean_{period}"] = F.try_divide(
            (current_sum - lagged_sum).cast("double"), count
        )
        gap_pct = percent_change(f"mean_{period}", f"sma_{period}d").alias(
            f"gap_{period}_pct"
        )
        output_cols += [f"days_{period}", f"mean_{period}", gap_pct]

    series = prices.select("asset", "price_date", "open_price")
    return _join_on_issue_date(snapshots, series, sma_exprs).select(
        "asset", "issued_at", *output_cols
    )


def audit_relative_strength(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each snapshot's scraped RSI with the latest computed RSI as of its issue date."""
    matched_prices = prices.join(
        snapshots.select("asset").distinct(), "asset", "left_semi"
    )
    series = compute_rsi(matched_prices).withColumn(
        "day", F.struct("price_date", "rsi")
    )
    running_window = date_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _join_on_issue_date(
        snapshots, series, {"latest": F.max("day").over(running_window)}
    ).select(
        "asset",
        "issued_at",
        F.col("rsi_14d").alias("scraped_rsi"),
        "latest.price_date",
        F.col("latest.rsi").alias("computed_rsi"),
    )


def compute_rsi(prices: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute Wilder's RSI per row, seeded with simple averages of the first `period` changes."""

    def compute_asset_rsi(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        gain_loss = pd.DataFrame({"gain": pdf["move"], "loss": -pdf["move"]}).clip(
            lower=0
        )
        gain_loss.iloc[period : period + 1] = (
            gain_loss.iloc[1 : period + 1].mean().to_numpy()
        )
        means = gain_loss.iloc[period:].ewm(alpha=1 / period, adjust=False).mean()
        return pdf[["asset", "day"]].assign(rsi=100 * means["gain"] / means.sum(axis=1))

    change = (F.col("open_price") - F.lag("open_price").over(date_window())).cast(
        "double"
    )
    changes = prices.select(
        "asset", F.unix_date("price_date").alias("day"), change.alias("move")
    )
    rsi_df = changes.groupBy("asset").applyInPandas(
        compute_asset_rsi, "asset string, day int, rsi double"
    )
    return rsi_df.select(
        "asset", F.date_from_unix_date("day").alias("price_date"), "rsi"
    )


def _join_on_issue_date(
    snapshots: DataFrame, series: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Add `window_exprs` to each snapshot, evaluated over a daily series as of its UTC issue date.

    Issue dates are deduplicated first, so an asset with many snapshots does not skew the window.
    """
    dated_df = snapshots.withColumn("price_date", utc_date("issued_at"))
    issue_dates = dated_df.select(
        "asset", "price_date", F.lit(True).alias("is_issue")
    ).distinct()
    windowed_df = (
        union_batches(series, issue_dates).withColumns(window_exprs).where("is_issue")
    )
    return dated_df.join(
        windowed_df.select("asset", "price_date", *window_exprs),
        ["asset", "price_date"],
    )
