"""Deduplication by key, using an explicit ordering to select the row to keep.

Both functions are aggregations, so duplicates are reduced map-side before the shuffle and hot
keys do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    return _deduplicate(df, key_cols, order_cols, F.min_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    return _deduplicate(df, key_cols, order_cols, F.max_by)


def _deduplicate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("kept")
    )
    return deduped_df.select(
        *(name if name in key_cols else f"kept.{name}" for name in df.columns)
    )
