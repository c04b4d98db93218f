"""Shared DataFrame helpers for the text operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(doc_id(), F.coalesce("text", F.lit("")).alias("text"))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")


def alias_input_columns(docs: DataFrame) -> list[Column]:
    """Alias input columns by position to avoid name collisions with an operator's own columns."""
    quoted_names = (f"`{name.replace('`', '``')}`" for name in docs.columns)
    return [
        F.col(name).alias(f"aside_{index}") for index, name in enumerate(quoted_names)
    ]


def restore_input_columns(
    df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the aliased columns of `docs`, replacing or appending those given in `overrides`."""
    restored_cols = [
        overrides.pop(name.lower(), F.col(f"aside_{index}")).alias(name)
        for index, name in enumerate(docs.columns)
    ]
    return df.select(
        *restored_cols, *(value.alias(name) for name, value in overrides.items())
    )


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on `join_keys`, treating nulls as equal.

    A null-safe condition also forces a separate shuffle for an aggregated side, which adaptive
    query execution needs in order to split a skewed partition across tasks.
    """
    key_aliases = {name: f"other_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids, non-0/1 labels and conflicting labels."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    means_df = valid_df.groupBy(doc_id()).agg(F.avg("label").alias("label"))
    return means_df.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )
