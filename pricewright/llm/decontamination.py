"""Detect benchmark passages in training documents with a positional index, using Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.frames import (
    DOCUMENT_KEY,
    doc_id,
    null_safe_join,
    restore_input_columns,
    alias_input_columns,
    text_hash,
)
from pricewright.llm.positional_index import PositionalIndex, term_count, terms
from pricewright.workspace import Scratch, stored


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Find every occurrence in `docs` of a window from a benchmark item (`item_id`, `text`).

    A window is an n-gram of `window` consecutive words. A shorter item forms a single window, and
    an item without words has none. Returns `doc_id`, `text_hash`, `item_id`, `start`, `length` and
    `shift`; see `PositionalIndex.search` for `slop`. Only the benchmark's terms are indexed.
    """
    matches_df = _find_window_occurrences(docs, benchmark, window, slop)
    return null_safe_join(
        matches_df, _build_benchmark_windows(benchmark, window).distinct(), ["phrase"]
    ).select(
        *DOCUMENT_KEY, "item_id", "start", F.size("phrase").alias("length"), "shift"
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each input row.

    `n_hit` counts the words covered by a match from `find_benchmark_matches`. A document is
    contaminated if at least one word and at least `min_percent` of its words are covered.
    `item_ids` lists the distinct matching items in sorted order; an item with a null id counts
    towards `n_hit` but is not listed.

    A null text has no words. Each row is evaluated on its own text, even if its id is null or
    duplicated. Other columns are ignored. Empty `docs` gives an empty result; with an empty
    benchmark, no document is contaminated.
    """
    matches_df = _find_window_occurrences(docs, benchmark, window, slop)
    hits_df = null_safe_join(
        _count_matched_words(matches_df),
        _collect_matched_item_ids(
            matches_df, _build_benchmark_windows(benchmark, window)
        ),
        DOCUMENT_KEY,
    )
    word_counts_df = docs.select(doc_id(), text_hash(), term_count().alias("n_words"))
    return null_safe_join(word_counts_df, hits_df, DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        F.least(F.coalesce("n_hit", F.lit(0)), "n_words").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        _is_contaminated(min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags, preserving all input columns."""
    keyed_df = docs.select(
        doc_id(), text_hash(), term_count().alias("n_words"), *alias_input_columns(docs)
    )
    # Materialize the hits so Spark knows their size. If they are small enough to broadcast, the
    # document text is not shuffled.
    hits_df = stored(
        _count_matched_words(_find_window_occurrences(docs, benchmark, window, slop))
    )
    joined_df = null_safe_join(keyed_df, hits_df, DOCUMENT_KEY, "left")
    return restore_input_columns(joined_df.filter(~_is_contaminated(min_percent)), docs)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items_df = benchmark.select("item_id", terms().alias("words")).filter(
        F.size("words") > 0
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))
    )
    return items_df.withColumn("first", F.explode(start_positions)).select(
        "item_id", F.slice("words", F.col("first"), window).alias("phrase")
    )


def _find_window_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    """Return one row per window occurrence, regardless of how many items share the window."""
    vocabulary_df = benchmark.select(F.explode(terms()).alias("term"))
    with Scratch(docs.sparkSession) as scratch:
        index = PositionalIndex.build(docs, scratch.new_path(), vocabulary_df)
        return index.search(_build_benchmark_windows(benchmark, window), slop)


def _count_matched_words(matches_df: DataFrame) -> DataFrame:
    """Compute `n_hit` per document, merging overlapping matches with 64-position bitmasks."""
    spans_df = matches_df.selectExpr(
        *DOCUMENT_KEY, "greatest(start, 0) AS first", "start + size(phrase) - 1 AS last"
    )
    blocks_df = spans_df.withColumn(
        "block", F.expr("explode(sequence(first >> 6, last >> 6))")
    )
    start_mask = "shiftleft(-1L, greatest(first - 64 * block, 0))"
    end_mask = "shiftrightunsigned(-1L, greatest(64 * block + 63 - last, 0))"
    masks_df = blocks_df.groupBy(*DOCUMENT_KEY, "block").agg(
        F.expr(f"bit_or({start_mask} & {end_mask})").alias("mask")
    )
    return masks_df.groupBy(*DOCUMENT_KEY).agg(
        F.sum(F.bit_count("mask")).alias("n_hit")
    )


def _collect_matched_item_ids(
    matches_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    phrases_df = matches_df.select(*DOCUMENT_KEY, "phrase").distinct()
    items_by_doc = null_safe_join(
        phrases_df, windows_df.distinct(), ["phrase"]
    ).groupBy(*DOCUMENT_KEY)
    return items_by_doc.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _is_contaminated(min_percent: float) -> Column:
    return F.col("n_hit").isNotNull() & (
        F.col("n_hit") * 100 >= F.col("n_words") * min_percent
    )
