"""Average-cost accounting that avoids processing an asset's trades sequentially in a single task.

A buy increases the units held and their cost basis. A sell removes units, capped at the current
position, and a proportional share of the cost. Any segment of consecutive trades thus reduces to:

    units -> max(units - shortfall starting from zero units, 0) + closing units starting from zero
    cost  -> cost * fraction remaining after its sells + remaining cost of its own buys

Segments are bounded in size and folded in parallel; only their summaries are combined in order.
The running unit balance resets whenever the position closes, so an erroneously large amount does
not cause precision loss in later small amounts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.dates import utc_month, year_month
from pricewright.operators.ledger import TRADE_ORDER, filter_buys_and_sells
from pricewright.operators.ordered import with_ranges
from pricewright.operators.recurrence import RecurrenceStep, apply_recurrence
from pricewright.operators.skew import repartition_by_key

_SEGMENT_ORDER = ["month", "range_no"]
_SEGMENT_KEY = ["asset", *_SEGMENT_ORDER]


def compute_monthly_average_cost(trades: DataFrame) -> DataFrame:
    """Compute closing units, cost basis and realized gain for each asset and month with trades."""
    trade_cols = (*TRADE_ORDER, "signed_amount", "price", "fee")
    signed_trades = filter_buys_and_sells(trades.filter("amount > 0")).select(
        "asset", utc_month("ts").alias("month"), *trade_cols
    )
    partitioned_df = repartition_by_key(
        with_ranges(signed_trades, ["asset"], TRADE_ORDER), *_SEGMENT_KEY
    )
    segments = partitioned_df.groupBy(*_SEGMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*trade_cols))).alias("trades")
    )
    cost_effects = _compute_cost_effects(
        segments.join(_compute_opening_units(segments), _SEGMENT_KEY)
    )
    cost_step = RecurrenceStep(
        scale=F.col("surviving_share"), shift=F.col("surviving_cost")
    )
    gain = F.col("own_gain") - _lag_segment("cost") * (1 - F.col("surviving_share"))
    return (
        apply_recurrence(cost_effects, ["asset"], _SEGMENT_ORDER, {"cost": cost_step})
        .withColumn("gain", gain)
        .groupBy("asset", year_month("month").alias("month"))
        .agg(
            F.max_by("units", "range_no").alias("units"),
            F.max_by("cost", "range_no").alias("cost_basis"),
            F.sum("gain").alias("realized_gain"),
        )
    )


def _compute_opening_units(segments: DataFrame) -> DataFrame:
    def accumulate_units(acc: Column, trade: Column) -> dict[str, Column]:
        balance = acc["leaves"] + trade["signed_amount"]
        shortfall = acc["lacks"] - F.least(balance, F.lit(0.0))
        return {"leaves": F.greatest(balance, F.lit(0.0)), "lacks": shortfall}

    summaries = _fold_segments(segments, accumulate_units, leaves=0.0, lacks=0.0)
    summaries = summaries.withColumn("change", _lag_segment("leaves") - F.col("lacks"))
    recurrence = {"carried": RecurrenceStep(shift=F.col("change"), floor=0.0)}
    balances = apply_recurrence(summaries, ["asset"], _SEGMENT_ORDER, recurrence)
    return balances.select(
        *_SEGMENT_KEY,
        (_lag_segment("carried") + _lag_segment("leaves")).alias("opening"),
    )


def _compute_cost_effects(segments: DataFrame) -> DataFrame:
    """Summarize each segment in one row. `own_gain` assumes the opening units have zero cost basis."""

    def apply_trade(acc: Column, trade: Column) -> dict[str, Column]:
        units_delta = F.greatest(trade["signed_amount"], -acc["units"])
        net_paid = units_delta * trade["price"] + trade["fee"]
        sold_fraction = F.when(units_delta < 0, -units_delta / acc["units"]).otherwise(
            0.0
        )
        cost_delta = F.when(units_delta > 0, net_paid).otherwise(
            -acc["surviving_cost"] * sold_fraction
        )
        return {
            "units": acc["units"] + units_delta,
            "surviving_share": acc["surviving_share"] * (1 - sold_fraction),
            "surviving_cost": acc["surviving_cost"] + cost_delta,
            "own_gain": acc["own_gain"] + (cost_delta - net_paid),
        }

    initial_state = {"surviving_share": 1.0, "surviving_cost": 0.0, "own_gain": 0.0}
    return _fold_segments(
        segments, apply_trade, units=F.col("opening"), **initial_state
    )


def _fold_segments(
    segments: DataFrame,
    update_state: Callable[[Column, Column], dict[str, Column]],
    **start: Column | float,
) -> DataFrame:
    """Fold `update_state` over each segment's trades from `start` and return the final state."""

    def to_struct(values: dict) -> Column:
        return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))

    final_state = F.aggregate(
        "trades",
        to_struct(start),
        lambda acc, trade: to_struct(update_state(acc, trade)),
    )
    return segments.select(*_SEGMENT_KEY, F.inline(F.array(final_state)))


def _lag_segment(col_name: str) -> Column:
    return F.lag(col_name, default=0.0).over(
        Window.partitionBy("asset").orderBy(*_SEGMENT_ORDER)
    )
