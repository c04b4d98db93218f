"""Partitioning and join helpers that preserve parallelism, including under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.session import get_shuffle_partitions
from pricewright.workspace import collect_to_local_df

# Session config key: the maximum measured size, in bytes, of a table to broadcast.
BROADCAST_BYTES = "spark.pricewright.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 16 << 20


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by a non-skewed key ahead of work that is expensive relative to its input size.

    Without an explicit partition count, adaptive execution would coalesce the small partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key_cols)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure the DataFrame and add a broadcast hint if it is within the session's threshold."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a lookup table with one row per key: broadcast if small, salted otherwise."""
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return skew_join(df, lookup_df, join_keys, spread_by, "left")


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join that splits the hot keys of `left_df` across several tasks.

    A key is hot if it has more rows than the average partition, so there are fewer hot keys than
    partitions. Each gets one salt per partition's worth of rows, and only hot keys are replicated
    in `right_df`. Salts are hashed from `spread_by`, not random, so task retries are deterministic.
    """
    rows_per_partition = left_df.agg(F.count("*")).scalar() / get_shuffle_partitions(
        left_df.sparkSession
    )
    salt_counts = (
        left_df.groupBy(*join_keys)
        .count()
        .select(*join_keys, F.ceil(F.col("count") / rows_per_partition).alias("salts"))
    )
    hot_keys = collect_to_local_df(salt_counts.filter("salts > 1"))
    n_salts = F.coalesce("salts", F.lit(1)).cast("int")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), list(join_keys), "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_right = with_salt(right_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    salted_left = with_salt(
        left_df, F.pmod(F.xxhash64(*spread_by), n_salts).cast("int")
    )
    return salted_left.join(salted_right, [*join_keys, "salt"], how).drop("salt")


def with_key_count(
    df: DataFrame, key_cols: Sequence[str], spread_by: Sequence[str], count_col: str
) -> DataFrame:
    """Add the number of rows that share each row's key, or 1 if any key column is null."""
    duplicate_counts = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    joined = join_lookup(df, duplicate_counts, key_cols, spread_by)
    return joined.select(*df.columns, F.coalesce(count_col, F.lit(1)).alias(count_col))


def _is_broadcastable(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    n_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (n_bytes or 0) <= max_bytes
