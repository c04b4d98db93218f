"""Detection of sideways price ranges ("boxes") and the breakouts between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import as_double
from pricewright.functions.prices import percent_change, is_within_band
from pricewright.operators.series import date_window, cumulative_window
from pricewright.operators.skew import repartition_by_key

BAND_PCT = 3
MIN_BOX_DAYS = 5

_FOLD_ROWS = 128


def detect_regimes(prices: DataFrame, band_pct: float = BAND_PCT) -> DataFrame:
    """Flag rows outside the band around the previous price as breakouts; each starts a new regime.

    `regime_size` counts the regime's non-breakout rows. `avg_volume` is the cumulative mean volume.
    """
    prev_price = F.coalesce(F.lag("open_price").over(date_window()), "open_price")
    is_in_band = is_within_band(F.col("open_price"), F.col("prev_price"), band_pct)
    regime_size = F.count_if(F.col("breakout") == 0).over(
        Window.partitionBy("asset", "regime")
    )
    return (
        prices.select("asset", "price_date", "open_price", as_double("volume"))
        .withColumn("prev_price", prev_price)
        .withColumn("breakout", (~is_in_band).cast("int"))
        .select(
            "*",
            F.sum("breakout").over(cumulative_window()).alias("regime"),
            F.avg("volume").over(cumulative_window()).alias("avg_volume"),
        )
        .withColumn("regime_size", regime_size)
    )


def find_boxes(regime_rows: DataFrame, min_days: int = MIN_BOX_DAYS) -> DataFrame:
    """Return one box per regime that has at least `min_days` non-breakout rows."""
    return (
        regime_rows.filter(F.col("breakout") == 0)
        .groupBy("asset", "regime")
        .agg(
            F.min("price_date").alias("box_start"),
            F.max("price_date").alias("box_end"),
            F.count("*").alias("n_days"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("regime")
    )


def find_breakouts(regime_rows: DataFrame, min_days: int = MIN_BOX_DAYS) -> DataFrame:
    """Return the breakouts that end a box, with their volume ratio and five-row forward return."""
    rows_since_breakout = (
        F.col("row_no") - F.lag("row_no", default=0).over(date_window()) - 1
    )
    direction = F.when(F.col("open_price") > F.col("prev_price"), "up").otherwise(
        "down"
    )
    return (
        regime_rows.select(
            "*",
            F.row_number().over(date_window()).alias("row_no"),
            F.lead("open_price", 5).over(date_window()).alias("later_price"),
        )
        .filter(F.col("breakout") == 1)
        .select(
            "asset",
            "price_date",
            rows_since_breakout.cast("bigint").alias("box_days"),
            direction.alias("direction"),
            F.try_divide("volume", "avg_volume").alias("volume_ratio"),
            percent_change("open_price", "later_price").alias("return_5_pct"),
        )
        .filter(F.col("box_days") >= min_days)
    )


def find_anchored_boxes(
    prices: DataFrame, band_pct: float = BAND_PCT, min_days: int = MIN_BOX_DAYS
) -> DataFrame:
    """Find boxes whose prices all stay within the band around the box's first price.

    Each box's start depends on the previous box's end, which a window function cannot express.
    Instead, each asset's daily series is folded once, using exact decimal arithmetic. Spark copies
    the accumulator at every step, so rows are folded in chunks and completed boxes are moved to an
    outer accumulator after each chunk.
    """
    n_rows = F.size("days")

    def price_at(index: Column) -> Column:
        return F.get("days", index)["open_price"]

    def make_state(anchor: Column, starts: Column, sizes: Column) -> Column:
        return F.struct(
            anchor.alias("first"), starts.alias("starts"), sizes.alias("sizes")
        )

    def append_boxes(
        acc: Column, anchor: Column, starts: Column, sizes: Column
    ) -> Column:
        return make_state(
            anchor, F.concat(acc["starts"], starts), F.concat(acc["sizes"], sizes)
        )

    def fold_row(acc: Column, index: Column) -> Column:
        anchor, size = acc["first"], index - acc["first"]
        return (
            F.when(
                (size == 0)
                | is_within_band(price_at(index), price_at(anchor), band_pct),
                acc,
            )
            .when(size < min_days, make_state(index, acc["starts"], acc["sizes"]))
            .otherwise(append_boxes(acc, index, F.array(anchor), F.array(size)))
        )

    def fold_chunk(acc: Column, start: Column) -> Column:
        # The index past the last row has a null price, which closes the final box.
        indices = F.sequence(start, F.least(start + _FOLD_ROWS - 1, n_rows))
        return F.aggregate(
            indices,
            make_state(acc["first"], empty_array, empty_array),
            fold_row,
            lambda state: append_boxes(
                acc, state["first"], state["starts"], state["sizes"]
            ),
        )

    empty_array = F.array().cast("array<int>")
    chunk_starts = F.sequence(F.lit(0), n_rows, F.lit(_FOLD_ROWS))

    def make_box(start: Column, size: Column) -> Column:
        return F.struct(
            F.get("days", start)["price_date"].alias("box_start"),
            F.get("days", start + size - 1)["price_date"].alias("box_end"),
            size.cast("bigint").alias("n_days"),
            price_at(start).alias("anchor_price"),
        )

    boxes = F.aggregate(
        chunk_starts,
        make_state(F.lit(0), empty_array, empty_array),
        fold_chunk,
        lambda state: F.zip_with(state["starts"], state["sizes"], make_box),
    )
    days = F.sort_array(F.collect_list(F.struct("price_date", "open_price"))).alias(
        "days"
    )
    return (
        repartition_by_key(prices, "asset")
        .groupBy("asset")
        .agg(days)
        .select("asset", F.inline(boxes))
    )
