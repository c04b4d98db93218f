"""Annualized money-weighted return (IRR) of a holding, based on its dated cash flows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import bind_once, evaluate_once
from pricewright.functions.dates import utc_date
from pricewright.operators.ledger import filter_buys_and_sells

# Search bounds for the annual rate: from a 99% loss to a hundredfold gain.
LOWEST_RATE, HIGHEST_RATE = -0.99, 100.0

_DAYS_PER_YEAR = 365


def compute_money_weighted_returns(
    trades: DataFrame, prices: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the `annual_rate` at which each asset's cash flows compound to its market value.

    The holding is valued at the asset's latest positive open price, using buys and sells before
    that date. The rate is null unless the search bounds bracket a root: the compounded cash flows
    must be below the market value at one bound and above it at the other. Trades are aggregated by
    day before the shuffle, so the solver sees one cash flow per day regardless of trade count.
    """
    latest_quote = F.max(F.struct("price_date", "open_price"))
    latest_prices = (
        prices.filter("open_price > 0")
        .groupBy("asset")
        .agg(
            latest_quote["price_date"].alias("value_date"),
            latest_quote["open_price"].alias("price"),
        )
    )
    daily_totals = (
        filter_buys_and_sells(trades)
        .groupBy("asset", utc_date("ts").alias("day"))
        .agg(
            F.count("*").alias("n"),
            *(F.sum(c).alias(c) for c in ("signed_amount", "paid")),
        )
    )
    age_years = F.date_diff("value_date", "day") / _DAYS_PER_YEAR
    holdings = (
        daily_totals.join(latest_prices, "asset")
        .filter("day < value_date")
        .groupBy(*latest_prices.columns)
        .agg(
            F.sum("n").alias("n_trades"),
            F.sum("paid").alias("net_paid"),
            (F.sum("signed_amount") * F.col("price").cast("double")).alias(
                "market_value"
            ),
            F.collect_list(_cash_flow(age_years, F.col("paid"))).alias("flows"),
        )
    )
    all_flows = F.array_append("flows", _cash_flow(F.lit(0.0), -F.col("market_value")))
    sorted_flows = F.sort_array(F.filter(all_flows, lambda flow: flow["paid"] != 0))
    return holdings.withColumn("flows", evaluate_once(sorted_flows)).select(
        *("asset", "value_date", "n_trades", "net_paid", "market_value"),
        _solve_irr(F.col("flows"), tolerance).alias("annual_rate"),
    )


def _cash_flow(age_years: Column, paid: Column) -> Column:
    return F.struct(age_years.alias("years"), paid.alias("paid"))


def _solve_irr(flows: Column, tolerance: float) -> Column:
    """Solve for the IRR by bisection. `flows` must be sorted by their age in `years`."""

    def net_value_sign(rate: Column) -> Column:
        # Scale by the largest growth factor so that no term overflows and not all terms underflow.
        reference_years = F.try_element_at(flows, F.when(rate > 0, -1).otherwise(1))[
            "years"
        ]
        return F.aggregate(
            flows,
            F.lit(0.0),
            lambda total, flow: total
            + flow["paid"] * F.pow(1 + rate, flow["years"] - reference_years),
            F.signum,
        )

    def bisect(low_sign: Column) -> Column:
        def update_lower_bound(rate: Column, step_size: Column) -> Column:
            return F.when(
                net_value_sign(rate + step_size) == low_sign, rate + step_size
            ).otherwise(rate)

        rate = (
            F.aggregate(F.lit(step_sizes), F.lit(LOWEST_RATE), update_lower_bound)
            + step_sizes[-1] / 2
        )
        return F.when(low_sign * net_value_sign(F.lit(HIGHEST_RATE)) == -1, rate)

    interval_width = HIGHEST_RATE - LOWEST_RATE
    step_sizes = [
        interval_width / 2**n
        for n in range(1, math.ceil(math.log2(interval_width / tolerance)))
    ]
    return bind_once(net_value_sign(F.lit(LOWEST_RATE)), bisect)
