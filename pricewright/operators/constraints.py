"""Validation of incoming rows against a table's nullability, precision and length constraints."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import any_of
from pricewright.functions.numbers import is_finite
from pricewright.schemas import MAX_TEXT_LENGTH, TableSpec


class ValidationResult(NamedTuple):
    """Valid rows cast to the table's types, and unmodified rejected rows with a `reasons` column."""

    valid: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Split rows into valid and rejected according to the table's constraints.

    Numeric input may be doubles or strings; both are rounded half-up to the target scale.
    Columns outside the table schema pass through.
    """
    checks = build_violation_checks(df, spec)
    is_invalid = any_of(checks.values())
    return ValidationResult(
        valid=df.filter(~is_invalid).withColumns(build_storage_casts(spec)),
        rejected=df.filter(is_invalid).withColumn("reasons", reasons(checks)),
    )


def build_violation_checks(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a non-null boolean expression per constraint that is true for rows violating it."""
    input_types = dict(df.dtypes)
    null_checks = []
    overflow_checks = []
    length_checks = []
    for name, dtype in spec.business_columns.items():
        is_missing = F.isnull(name)
        if input_types[name] == "double":
            is_missing |= F.isnan(name)
        if name not in spec.optional:
            null_checks.append(is_missing)
        if dtype.startswith("decimal"):
            overflow_checks.append(~is_missing & F.isnull(F.col(name).try_cast(dtype)))
        elif dtype == "double":
            overflow_checks.append(~is_missing & ~is_finite(name))
        elif dtype == "string":
            length_checks.append(~is_missing & (F.length(name) > MAX_TEXT_LENGTH))
    return {
        "missing_value": any_of(null_checks),
        "overflow": any_of(overflow_checks),
        "long_text": any_of(length_checks),
    }


def build_storage_casts(spec: TableSpec) -> dict[str, Column]:
    return {
        name: F.col(name).try_cast(dtype)
        for name, dtype in spec.business_columns.items()
    }


def reasons(flags: Mapping[str, Column]) -> Column:
    """Return an array of the names of all flags that are true."""
    return F.array_compact(
        F.array(*(F.when(flag, name) for name, flag in flags.items()))
    )
