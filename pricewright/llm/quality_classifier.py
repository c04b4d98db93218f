"""Text quality scoring with a naive Bayes support vector machine (NBSVM) over n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm import nbsvm
from pricewright.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_group_ids,
    find_runs,
)
from pricewright.llm.frames import (
    DOCUMENT_KEY,
    clean_labels,
    select_id_and_text,
    null_safe_join,
    text_hash,
)
from pricewright.llm.words import TokenizedTexts, map_chunks

DEFAULT_THRESHOLD = 0.7

_WORD_GRAMS = (1, 2)
_WORD_FEATURES = 1 << nbsvm.FAMILY_BITS
_SHAPE_GRAMS, _SHAPE_FEATURES = (1, 2, 3), 1 << 18
# A word shape is a bitmask: one bit per pattern, plus one for repeating the previous word.
_WORD_SHAPE_PATTERNS = (
    r"\p{Ll}|\p{Lo}",
    r"\p{Lu}{2}",
    r"\pN",
    r"[.,;:?]$",
    r"[!#$%&*<>^|~]",
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_train_rows: int = 10_000,
    max_train_bytes: int = 48 << 20,
) -> nbsvm.Nbsvm:
    """Train a text-only classifier from `labels` (`doc_id` and `label`: 1 for good, 0 for bad).

    Whole labelled documents are sampled in hash order until `max_train_rows` or `max_train_bytes`
    of text is reached. Feature indices, not texts, are collected to the driver. Null ids and null
    or conflicting labels are ignored, and duplicate rows count once. With fewer than two classes,
    the model scores every text with the smoothed positive rate, or 0.5 if there are no labels.
    """
    keyed_docs = select_id_and_text(docs).select("*", text_hash())
    keys = keyed_docs.select(
        *DOCUMENT_KEY, F.octet_length("text").alias("n_bytes")
    ).distinct()
    ranked = keys.join(clean_labels(labels), "doc_id").withColumn(
        "rank", F.xxhash64(*DOCUMENT_KEY)
    )
    bytes_before = F.sum("n_bytes").over(Window.orderBy("rank")) - F.col("n_bytes")
    top_ranked = (
        ranked.orderBy("rank")
        .limit(max_train_rows)
        .withColumn("bytes_before", bytes_before)
    )
    sampled_keys = F.broadcast(
        top_ranked.filter(F.col("bytes_before") < max_train_bytes)
    )

    def build_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, features = _extract_features(texts)
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), features.astype(np.int32)
        )

    @F.arrow_udf("array<int>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(build_feature_lists, texts)

    texts = (
        null_safe_join(keyed_docs, sampled_keys, DOCUMENT_KEY)
        .select("rank", "label", "text")
        .distinct()
    )
    sample = texts.select(
        "rank", "label", features_udf("text").alias("features")
    ).toArrow()
    examples = [features.values.to_numpy() for features in sample["features"]]
    order = np.argsort(sample["rank"].to_numpy())
    targets = sample["label"].to_numpy()[order]
    return nbsvm.fit(
        [examples[i] for i in order], targets, _WORD_FEATURES + _SHAPE_FEATURES, cost
    )


def with_quality_score(docs: DataFrame, model: nbsvm.Nbsvm) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is of good quality.

    Null text is scored as an empty string. Rows are scored independently without a shuffle, so
    other columns and duplicate rows are preserved, and empty input returns an empty result.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: nbsvm.Nbsvm, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold` (see `with_quality_score`), preserving all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: nbsvm.Nbsvm) -> Column:
    # The broadcast size is fixed at two floats per hashed feature, regardless of training set size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        local_model = nbsvm.Nbsvm(**broadcast_model.value)
        return map_chunks(
            lambda chunk: pa.array(
                local_model.probabilities(*_extract_features(chunk), len(chunk))
            ),
            texts,
        )

    return score_udf(F.coalesce("text", F.lit("")))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs for hashed word and word-shape n-grams."""
    words = TokenizedTexts(texts)

    def encode_ngrams(
        tokens: np.ndarray, size: int, feature_offset: int, n_features: int
    ) -> np.ndarray:
        text_indices, starts = words.windows(size)
        features = hash_ngrams(tokens, size)[starts].view(np.int64) & (n_features - 1)
        keys = (text_indices << 32) + features + feature_offset
        return keys[find_runs(keys)[0]]

    hashes = words.hashes()
    shapes = _encode_word_shapes(words)
    key_arrays = [
        encode_ngrams(hashes, size, 0, _WORD_FEATURES) for size in _WORD_GRAMS
    ]
    key_arrays += [
        encode_ngrams(shapes, size, _WORD_FEATURES, _SHAPE_FEATURES)
        for size in _SHAPE_GRAMS
    ]
    feature_keys = np.sort(np.concatenate(key_arrays))
    feature_keys = feature_keys[find_runs(feature_keys)[0]]
    return feature_keys >> 32, feature_keys & 0xFFFFFFFF


def _encode_word_shapes(words: TokenizedTexts) -> np.ndarray:
    shape_bits = np.zeros(len(words.vocabulary), np.uint64)
    for pattern in _WORD_SHAPE_PATTERNS:
        is_match = pc.match_substring_regex(words.vocabulary, pattern)
        shape_bits = (shape_bits << 1) | is_match.to_numpy(zero_copy_only=False)
    repeats_previous = np.ones(len(words.ids), bool)
    repeats_previous[find_runs(lengths_to_group_ids(words.counts), words.ids)[0]] = (
        False
    )
    return (shape_bits[words.ids] << 1) | repeats_previous
