"""Approximate quantiles for groups of any size, using mergeable sketches instead of sorting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of an estimate is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def estimate_quantiles(
    df: DataFrame,
    key: Sequence[str | Column],
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact non-null count `n` and an estimate of each named quantile, per key."""
    estimates = F.percentile_approx(value, list(quantiles.values()), _ACCURACY)
    return (
        df.filter(F.isnotnull(value))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
