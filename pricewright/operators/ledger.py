"""Totals, positions and valuations for a trade ledger that may be heavily skewed by asset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import as_double, normalize_label
from pricewright.functions.dates import parse_date_text, utc_date, utc_month, year_month
from pricewright.functions.prices import percent_change
from pricewright.operators.increments import union_batches
from pricewright.operators.ordered import as_of_join, with_running_sums
from pricewright.operators.series import date_window
from pricewright.operators.skew import join_lookup

TRADE_ORDER = ("ts", "id")


def trade_totals(trades: DataFrame, key: Sequence[str | Column]) -> DataFrame:
    """Aggregate count, amount and amount-weighted price by key and trade type. Supports streaming."""
    total_amount = _exact_sum("amount")
    return trades.groupBy(*key, normalize_label("txn_type").alias("txn_type")).agg(
        F.count("*").alias("cnt"),
        total_amount.alias("sum_amount"),
        F.try_divide(F.sum(F.col("price") * F.col("amount")), total_amount).alias(
            "avg_price"
        ),
    )


def compute_monthly_totals(trades: DataFrame, *, by_asset: bool) -> DataFrame:
    """Compute trade totals per UTC month, either by asset or across all assets."""
    asset_cols = ["asset"] if by_asset else []
    totals = trade_totals(trades, [*asset_cols, utc_month("ts").alias("month")])
    return totals.withColumn("month", year_month("month"))


def filter_buys_and_sells(trades: DataFrame) -> DataFrame:
    """Filter to buys and sells, adding `signed_amount` and `paid` (cash outflow including fees)."""
    side = normalize_label("txn_type")
    signed_amount = F.when(side == "buy", F.col("amount")).otherwise(-F.col("amount"))
    return (
        trades.filter(side.isin("buy", "sell"))
        .withColumn("signed_amount", signed_amount)
        .withColumn("paid", F.col("signed_amount") * F.col("price") + F.col("fee"))
    )


def compute_running_positions(trades: DataFrame) -> DataFrame:
    """Compute the per-asset sequence number, running units and net cash paid for each buy or sell."""
    signed_trades = filter_buys_and_sells(trades).select(
        "id", "asset", "ts", "signed_amount", "paid"
    )
    sum_exprs = {
        "seq": F.lit(1),
        "units": F.col("signed_amount"),
        "net_paid": F.col("paid"),
    }
    return with_running_sums(signed_trades, ["asset"], TRADE_ORDER, sum_exprs).select(
        "id", "asset", *sum_exprs
    )


def compute_daily_valuations(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Mark positions to market at each day's open, using trades from all earlier days.

    Trades are pre-aggregated by day, so the window has at most two rows per asset and day.
    """
    daily_flows = (
        filter_buys_and_sells(trades)
        .groupBy("asset", F.date_add(utc_date("ts"), 1).alias("price_date"))
        .agg(F.sum("signed_amount").alias("signed_amount"), F.sum("paid").alias("paid"))
    )
    running_window = date_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        union_batches(
            daily_flows, prices.select("asset", "price_date", as_double("open_price"))
        )
        .select(
            "asset",
            "price_date",
            "open_price",
            F.sum("signed_amount").over(running_window).alias("units"),
            F.sum("paid").over(running_window).alias("net_paid"),
        )
        .filter(F.isnotnull("open_price") & F.isnotnull("units"))
        .withColumn("market_value", F.col("units") * F.col("open_price"))
        .withColumn("profit", F.col("market_value") - F.col("net_paid"))
        .drop("open_price")
    )


def compute_market_premiums(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each trade's premium over its asset's latest open on or before the UTC trade date."""
    joined_df = as_of_join(
        trades.select("id", "asset", "price", utc_date("ts").alias("trade_date")),
        prices.select("asset", "price_date", as_double("open_price")),
        ["asset"],
        event_time="trade_date",
        event_id="id",
        state_time="price_date",
    )
    premium = percent_change("open_price", "price").alias("premium_pct")
    return joined_df.select("id", "asset", "price_date", "open_price", premium)


def compute_totals_by_sentiment(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate trades by asset and sentiment as of trade time (null before the first snapshot)."""
    joined_df = as_of_join(
        trades.select("id", "asset", "ts", "txn_type", "amount", "price"),
        snapshots.select(
            "asset", "issued_at", normalize_label("sentiment").alias("sentiment")
        ),
        ["asset"],
        event_time="ts",
        event_id="id",
        state_time="issued_at",
    )
    return trade_totals(joined_df, ["asset", "sentiment"])


def parse_sheet_entries(sheets: DataFrame) -> DataFrame:
    """Parse worksheet dates into `ts`, which is null for blanks, subtotals and invalid dates."""
    return sheets.drop("note").withColumn("ts", parse_date_text("date_text"))


def unrecorded_trades(sheet_trades: DataFrame, counts: DataFrame) -> DataFrame:
    """Return new worksheet trades, skipping the first `held` already stored for each asset.

    Trades have no natural key, so they are identified only by their position `pos` in the sheet.
    """
    numbered_trades = with_running_sums(
        sheet_trades, ["asset"], ["row_no"], {"number": F.lit(1)}
    )
    return (
        join_lookup(
            numbered_trades, counts.select("asset", "held"), ["asset"], ["row_no"]
        )
        .filter(F.col("number") > F.coalesce("held", F.lit(0)))
        .select(*sheet_trades.columns, (F.col("number") - 1).alias("pos"))
    )


def _exact_sum(name: str) -> Column:
    """Sum a double column so that offsetting amounts, such as 0.1 + 0.2 - 0.3, give exactly zero.

    Values are summed as decimals. Floating point is used only for what a decimal cannot represent.
    """
    decimal_value = F.col(name).try_cast("decimal(38,18)")
    residual = F.col(name) - F.coalesce(decimal_value.cast("double"), F.lit(0.0))
    return F.coalesce(
        F.try_sum(decimal_value).cast("double") + F.sum(residual), F.sum(name)
    )
