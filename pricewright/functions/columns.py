"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_double(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that a select evaluates it exactly once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, which
    would parse a document several times. A generator acts as a barrier to that optimization.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once where it cannot be projected as a column."""
    return F.get(F.transform(F.array(value), func), 0)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def drop_first(items: ColumnOrName) -> Column:
    return F.slice(items, 2, F.array_size(items))


def drop_last(items: ColumnOrName) -> Column:
    return F.slice(items, 1, F.greatest(F.array_size(items) - 1, F.lit(0)))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a manually entered label."""
    return F.lower(F.trim(text))


def is_http_failure(status: ColumnOrName = "http_status") -> Column:
    return ~as_column(status).eqNullSafe(200)
