"""Evaluate first-order recurrences, which window functions cannot express."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RecurrenceStep(NamedTuple):
    """Coefficients of the per-row update x = max(scale * x + shift, floor)."""

    scale: Column | float = 1.0
    shift: Column | float = 0.0
    floor: Column | float = -math.inf


def apply_recurrence(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, RecurrenceStep],
) -> DataFrame:
    """Add a column per named step with its value after each row, starting from 0 in every group.

    Each group is processed sequentially in one task, so use this on range summaries, not raw rows.
    """

    def evaluate_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in order_by])
        for name in step_names:
            value, values = 0.0, []
            coefficients = (
                coefficient.to_numpy().tolist() for coefficient in group[name].flatten()
            )
            for scale, shift, floor in zip(*coefficients):
                value = max(scale * value + shift, floor)
                values.append(value)
            group = group.set_column(
                group.column_names.index(name), name, pa.array(values)
            )
        return group

    step_names = list(steps)
    step_structs = {
        name: F.struct(*(F.lit(coefficient).cast("double") for coefficient in step))
        for name, step in steps.items()
    }
    output_schema = df.withColumns(
        dict.fromkeys(step_names, F.lit(None).cast("double"))
    ).schema
    return (
        df.withColumns(step_structs)
        .groupBy(*key)
        .applyInArrow(evaluate_group, output_schema)
    )
