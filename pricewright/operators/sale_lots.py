"""FIFO matching of sales to purchases, without processing trades sequentially.

Each trade maps to an interval of the asset's cumulative purchased units: a buy covers the units it
adds, and a sell the units it consumes. A lot is the overlap of a buy and a sell interval. Each step
is a running sum or maximum from `ordered`, so a skewed asset is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import normalize_label
from pricewright.functions.dates import utc_date
from pricewright.operators.increments import union_batches
from pricewright.operators.ledger import TRADE_ORDER
from pricewright.operators.ordered import (
    with_preceding_max,
    with_running_max,
    with_running_sums,
    with_ranges,
)
from pricewright.workspace import stored

# Represent units as scaled integers because Spark rounds sums of high-precision decimals.
_UNITS_SCALE = 12
_UNITS_TYPE = f"decimal(30,{_UNITS_SCALE})"
_INTEGER_TYPE = "decimal(38,0)"

# When a buy and a sell share a start offset, the buy sorts first and produces no overlap yet.
_INTERVAL_ORDER = ("start", "is_sell")


def match_sale_lots(trades: DataFrame) -> DataFrame:
    """Return one row per matched (sell, buy) pair, plus one per unmatched sell remainder."""
    movements = _get_unit_movements(trades)
    n_movements = movements.count()
    intervals = stored(
        _with_unit_intervals(
            with_ranges(movements, ["asset"], TRADE_ORDER, n_movements)
        )
    )
    interval = F.struct("end", "id", "day", "unit_value")
    interval_by_side = {
        "buy": F.when(~F.col("is_sell"), interval),
        "sell": F.when(F.col("is_sell"), interval),
    }
    ranged_intervals = with_ranges(
        intervals.filter("end > start"), ["asset"], _INTERVAL_ORDER, n_movements
    )
    paired = with_running_max(
        ranged_intervals, ["asset"], _INTERVAL_ORDER, interval_by_side
    )
    overlap = F.least("buy.end", "sell.end") - F.col("start")
    lots = paired.filter(F.isnotnull("sell")).select(
        "asset", "buy", "sell", overlap.alias("size")
    )
    unmatched = intervals.select(
        "asset", interval.alias("sell"), F.col("unmatched").alias("size")
    )

    units = F.concat(F.col("size").cast("string"), F.lit(f"E-{_UNITS_SCALE}")).cast(
        _UNITS_TYPE
    )
    all_lots = (
        union_batches(lots, unmatched).filter("size > 0").withColumn("units", units)
    )
    return all_lots.select(
        F.col("sell.id").alias("sell_id"),
        F.col("buy.id").alias("buy_id"),
        "asset",
        "units",
        (F.col("units") * F.col("sell.unit_value")).alias("proceeds"),
        (F.col("units") * F.col("buy.unit_value")).alias("cost"),
        F.date_diff("sell.day", "buy.day").alias("held_days"),
    )


def _get_unit_movements(trades: DataFrame) -> DataFrame:
    """Return buys and sells that have a positive amount, with their unit inflow and outflow."""
    side = normalize_label("txn_type")
    amount = F.col("amount")
    is_sell = F.col("is_sell")
    signed_fee = F.when(side == "sell", -F.col("fee")).otherwise(F.col("fee"))
    return (
        trades.withColumn("amount", amount.try_cast(_UNITS_TYPE))
        .filter(side.isin("buy", "sell") & (amount > 0))
        .select(
            "asset",
            *TRADE_ORDER,
            (side == "sell").alias("is_sell"),
            (amount * 10**_UNITS_SCALE).cast(_INTEGER_TYPE).alias("size"),
            (F.col("price") + signed_fee / amount).alias("unit_value"),
        )
        .withColumns({"size_in": _size_if(~is_sell), "size_out": _size_if(is_sell)})
        .drop("is_sell", "size")
    )


def _with_unit_intervals(movements: DataFrame) -> DataFrame:
    """Compute each trade's `start` and `end` unit offsets and each sell's `unmatched` remainder.

    The cumulative unmatched quantity is the running maximum of sold minus bought, floored at zero.
    """
    size_in = F.col("size_in")
    size_out = F.col("size_out")
    is_sell = size_out > 0
    totals = with_running_sums(
        movements, ["asset"], TRADE_ORDER, {"bought": size_in, "sold": size_out}
    )
    excess = F.col("sold") - F.col("bought")
    # Wrap in a struct so Spark aggregates the sorted rows directly, without building a hash table.
    peak = {"peak": F.struct(excess.alias("excess"))}
    unmatched_before = F.greatest("peak.excess", F.lit(0))
    unmatched_after = F.greatest(unmatched_before, excess)
    start = F.when(is_sell, F.col("sold") - unmatched_before - size_out).otherwise(
        F.col("bought") - size_in
    )
    return with_preceding_max(totals, ["asset"], TRADE_ORDER, peak).select(
        *("asset", "id", "unit_value"),
        is_sell.alias("is_sell"),
        utc_date("ts").alias("day"),
        start.alias("start"),
        F.when(is_sell, F.col("sold") - unmatched_after)
        .otherwise(F.col("bought"))
        .alias("end"),
        (unmatched_after - unmatched_before).alias("unmatched"),
    )


def _size_if(condition: Column) -> Column:
    return F.when(condition, F.col("size")).otherwise(0)
