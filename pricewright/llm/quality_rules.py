"""Document quality filtering on text statistics: two heuristic rules, then an isolation forest."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import hash_ngrams, merge_spans, mixed, factorize_rows
from pricewright.llm.frames import clean_labels, select_id_and_text, null_safe_join
from pricewright.llm.isolation_forest import IsolationForest
from pricewright.llm.words import TokenizedTexts, map_chunks
from pricewright.workspace import Scratch, stored

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letterless_words",
    "n_capital_words",
    "n_noisy_words",
    "n_echo_words",
)

_PER_WORD_RATE_COLUMNS = (
    "word_chars",
    "n_symbols",
    "n_letterless_words",
    "n_capital_words",
    "n_noisy_words",
    "n_echo_words",
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
DEFAULT_THRESHOLD = 0.6

_REPEAT_WINDOW = 8
_SCORE_BINS = 1000


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and full-text statistics for each input row. Null text gives all zeros.

    - `n_words`, `word_chars`: words split on ASCII whitespace, and their total code points
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once
    - `n_letterless_words`, `n_capital_words`, `n_noisy_words`, `n_echo_words`: words that have no
      letters, are all caps, contain consecutive punctuation, or repeat the previous word
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTIC_COLUMNS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(_count, texts)

    return (
        select_id_and_text(docs)
        .select("doc_id", statistics_udf("text").alias("n"))
        .select("doc_id", "n.*")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 400,
    tree_rows: int = 32,
    max_train_rows: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return `compute_rule_statistics` plus `base_failed`, `anomaly`, `threshold` and `kept`.

    A document fails the base rules with under 20 words or over 30% repeated words. The others are
    kept if their anomaly score is below the threshold. The forest is fitted on at most
    `max_train_rows` of them, labelled ones first. Each tree uses a small subsample, because
    low-quality documents form clusters and would mask each other. The threshold minimises errors on
    all `labels` (`doc_id`, and `label`: 1 for good, 0 for bad), or is 0.6 if a class is missing.

    Null and conflicting labels are ignored. Every row is scored on its own text, even if its id is
    null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    too_repetitive = (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    stats_df = stored(compute_rule_statistics(docs))
    stats_df = stats_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    with Scratch(docs.sparkSession) as scratch:
        passing_df = stats_df.filter("NOT base_failed").select(
            "doc_id", _feature_vector().alias("point")
        )
        passing_df = scratch.store(
            null_safe_join(passing_df, clean_labels(labels), ["doc_id"], "left")
        )
        ordered_df = passing_df.orderBy(
            F.isnull("label"), F.xxhash64("doc_id", "point")
        )
        train_vectors = (
            ordered_df.limit(max_train_rows).toArrow()["point"].combine_chunks()
        )
        forest = IsolationForest.fit(
            _to_feature_matrix(train_vectors), n_trees, tree_rows, seed
        )

        @F.arrow_udf("double")
        def anomaly_score_udf(batch: pa.Array) -> pa.Array:
            return pa.array(forest.scores(_to_feature_matrix(batch)))

        labelled_df = passing_df.dropna(subset="label").select(
            "label", anomaly_score_udf("point").alias("score")
        )
        threshold = _calibrate_threshold(labelled_df)
    scored_df = stats_df.withColumns(
        {"anomaly": anomaly_score_udf(_feature_vector()), "threshold": F.lit(threshold)}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)
    )


def _count(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    vocabulary = words.vocabulary

    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(vocabulary, pattern))

    bigram_text_ids, bigram_starts = words.windows(2)
    repeat_text_ids = bigram_text_ids[
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    ]
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _find_repeated_words(words),
        "n_lines": n_lines,
        "n_letterless_words": words.counts - count_matching_words(r"\pL"),
        "n_capital_words": count_matching_words(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
        "n_noisy_words": count_matching_words(r"[[:punct:]]{2}"),
        "n_echo_words": np.bincount(repeat_text_ids, minlength=len(texts)),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTIC_COLUMNS], STATISTIC_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    split = pc.split_pattern(texts, "\n")
    lines = pa.table({"text": pc.list_parent_indices(split), "line": split.flatten()})
    lines = lines.filter(pc.match_substring_regex(lines["line"], r"[^ \t-\r]"))
    distinct_lines = lines.group_by(["text", "line"], use_threads=False).aggregate([])
    n_lines, n_distinct = (
        np.bincount(table["text"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return n_lines, n_distinct


def _find_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in repeated n-grams per text. Prefilter by hash, then compare exactly."""
    text_ids, starts = words.windows(_REPEAT_WINDOW)
    hashes = mixed(
        hash_ngrams(words.ids, _REPEAT_WINDOW)[starts] + text_ids.astype(np.uint64)
    )
    buckets = (hashes % (4 * len(starts) + 1)).astype(np.int64)
    is_candidate = np.bincount(buckets)[buckets] > 1
    text_ids = text_ids[is_candidate]
    starts = starts[is_candidate]
    ngrams = words.window_ids(starts, _REPEAT_WINDOW)
    group_ids = factorize_rows(np.column_stack([text_ids.astype(ngrams.dtype), ngrams]))
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    text_ids, starts, ends = merge_spans(
        text_ids[is_repeated], starts[is_repeated], starts[is_repeated] + _REPEAT_WINDOW
    )
    return np.bincount(text_ids, ends - starts, len(words.counts)).astype(np.int64)


def _feature_vector() -> Column:
    """Normalise the statistics to rates, so length alone does not make a document an outlier."""
    rates = [F.try_divide(name, "n_words") for name in _PER_WORD_RATE_COLUMNS]
    rates.append(F.try_divide("n_dup_lines", "n_lines"))
    return F.array(*(F.coalesce(rate, F.lit(0.0)) for rate in rates))


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(
        len(vectors), len(values) // len(vectors) if len(vectors) else 1
    )


def _calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the median of the minimum-error thresholds, from a histogram of all labelled scores."""
    histogram_df = labelled_df.groupBy(
        "label", F.floor(F.col("score") * _SCORE_BINS).alias("bin")
    ).count()
    counts = np.zeros((2, _SCORE_BINS + 2), np.int64)
    for label, bin_index, count in histogram_df.collect():
        counts[label, bin_index + 1] = count
    bad_kept, good_kept = counts.cumsum(axis=1)
    if not bad_kept[-1] or not good_kept[-1]:
        return DEFAULT_THRESHOLD
    errors = bad_kept + good_kept[-1] - good_kept
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)
