"""Price calculations: returns, change buckets, tolerance bands and forecast bands."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column

# Edges of the daily change buckets, in percent.
BUCKET_EDGES = (-40, -30, -20, -10, -8, -6, -4, -2, -1, 1, 2, 4, 6, 8, 10, 20, 30, 40)
LARGE_MOVE_PCT = 4
BAND_PRICE_COLUMNS = ("min_price", "avg_price", "max_price")


def percent_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the simple return from `start` to `end` in percent, or null if `start` is zero."""
    start = as_column(start).cast("double")
    end = as_column(end).cast("double")
    return F.try_divide(end - start, start) * 100


def round_change_pct(change_pct: ColumnOrName) -> Column:
    """Round off floating-point error, so that a change from 1.00 to 1.04 is exactly 4."""
    return F.round(change_pct, 6)


def change_bucket(
    change_pct: ColumnOrName, edges: Sequence[int] = BUCKET_EDGES
) -> Column:
    """Return the upper edge of the (low, high] bucket for a change, or null if out of range.

    Edges are integer percentages, so the change's ceiling finds the bucket in one array lookup.
    """
    ceilings = range(min(edges) + 1, max(edges) + 1)
    buckets = ", ".join(
        str(min(edge for edge in edges if edge >= ceiling)) for ceiling in ceilings
    )
    index = F.ceil(round_change_pct(change_pct) - ceilings.start).try_cast("int")
    return F.get(F.expr(f"array({buckets})"), index)


def is_large_move(
    change_pct: ColumnOrName, threshold_pct: float = LARGE_MOVE_PCT
) -> Column:
    """Check whether the change is outside (-threshold, threshold], right-closed like a bucket."""
    change = round_change_pct(change_pct)
    return (change > threshold_pct) | (change <= -threshold_pct)


def is_within_band(price: Column, base: Column, band_pct: float) -> Column:
    """Check whether `price` is within `band_pct` of `base`, inclusive. Exact for decimal prices."""
    tolerance = Decimal(str(band_pct)) / 100
    return price.between(base * F.lit(1 - tolerance), base * F.lit(1 + tolerance))


def repair_price_band() -> dict[str, Column]:
    """Reorder a mislabelled band's prices as min, median and max; all are null if any is null."""
    sorted_prices = F.sort_array(F.array(*BAND_PRICE_COLUMNS))
    complete_prices = F.when(F.isnotnull(F.get(sorted_prices, 0)), sorted_prices)
    return {
        name: F.get(complete_prices, index)
        for index, name in enumerate(BAND_PRICE_COLUMNS)
    }


def symbol_file_key(symbol: ColumnOrName) -> Column:
    """Convert a symbol to a file name by removing the caret that marks an index."""
    return F.translate(symbol, "^", "")
