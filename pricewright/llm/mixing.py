"""Mix sources to target weights by upsampling and downsampling their documents in Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.frames import (
    restore_input_columns,
    alias_input_columns,
    word_count,
)
from pricewright.operators.skew import join_lookup
from pricewright.workspace import stored


def compute_source_sizes(
    docs: DataFrame, token_count: Column | None = None
) -> DataFrame:
    """Sum `token_count` (default: word count) per `source` as `source_size`. Null is its own source."""
    size = F.coalesce(
        F.sum(word_count() if token_count is None else token_count), F.lit(0)
    )
    return stored(docs.groupBy("source").agg(size.alias("source_size")))


def with_round_robin_weights(
    source_sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign a `weight` to each source round-robin, in code point order with nulls last.

    Sources are numbered locally within each sorted partition. Only the per-partition offsets that
    make those numbers globally consecutive pass through a single task and are broadcast.
    """
    position_columns = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    numbered = stored(
        source_sizes.orderBy(F.col("source").asc_nulls_last()).withColumns(
            position_columns
        )
    )
    partition_stats = numbered.groupBy("part").agg(
        F.count("*").alias("n"), F.max("place").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("part")) - 1 - F.col("last")
    ranked = numbered.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    weight_index = (F.col("place") + F.col("shift")) % len(weights)
    weight = F.lit(list(map(float, weights)))[weight_index.cast("int")]
    return ranked.select(*source_sizes.columns, weight.alias("weight"))


def compute_source_rates(
    source_sizes: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Add `weight`, `target` size and sampling `rate` to the output of `compute_source_sizes`.

    Allocates `budget` times the total size across sources by weight. Each target is capped at
    `max_repeats` times its source size; the excess is redistributed by weight, or left unallocated
    if all sources are capped. A source with no tokens, or a null or non-positive weight, gets a
    target and rate of 0. Sources are only aggregated, never collected, so this scales to high
    cardinalities such as one source per web host.
    """
    weighted = source_sizes.withColumn(
        "weight", F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(0.0))
    )
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_repeats)
    ).otherwise(0.0)
    sources = stored(weighted.withColumn("cap", cap))
    target = F.least("cap", F.col("weight") * _solve_tokens_per_weight(sources, budget))
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)), F.lit(max_repeats)
    )
    return sources.withColumns({"target": target, "rate": rate}).drop("cap")


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the `source_size` and `target` of each row's source, and the row's number of `copies`.

    `copies` is the integer part of the rate, plus one with probability equal to the fractional part.
    Sampling uses a hash of `seed` and the nullable `doc_id` and `text`, so it is deterministic across
    reruns, task retries and duplicate rows. A source without a rate gets no copies. Existing columns
    with these three names are overwritten, and empty input gives an empty result.
    """
    new_columns = {name: F.col(name) for name in ("source_size", "target", "copies")}
    return restore_input_columns(
        _join_source_rates(docs, rates, seed), docs, **new_columns
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate rows according to `with_copy_counts`, adding or overwriting a zero-based `copy` index."""
    sampled = _join_source_rates(docs, rates, seed).filter("copies > 0")
    return restore_input_columns(
        sampled, docs, copy=F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the tokens per unit of weight by water-filling.

    The budget left by capped sources is redistributed until no more sources reach their cap. Each
    iteration at least halves either the excess or the uncapped weight, so it converges quickly.
    """
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * tokens_per_weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        if next_estimate is None or next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate


def _join_source_rates(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    # Wrap the source in an array to make the join key null-safe.
    join_key = F.array("source").alias("key")
    keyed_docs = docs.select(
        join_key, uniform_draw.alias("draw"), *alias_input_columns(docs)
    )
    joined = join_lookup(
        keyed_docs,
        rates.select(join_key, "source_size", "target", "rate"),
        ["key"],
        ["draw"],
    )
    copies = F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("long")
    return joined.withColumn("copies", F.coalesce(copies, F.lit(0)))
