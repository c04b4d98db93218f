"""Test relative Lempel-Ziv deduplication against a brute-force index of all n-grams."""

import hashlib
import math
import random
from collections import Counter

import pytest

from pricewright.llm import jobs
from pricewright.llm.pieces import balanced_shard_bytes
from pricewright.llm.substring_dedup import remove_copied_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_overlapping_docs,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows, size):
    def get_ngrams(words):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    ranked = [(math.inf if i is None else i, i, split_words(text)) for i, text in rows]
    min_rank = {}
    for rank, _, words in ranked:
        for ngram in get_ngrams(words):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for rank, doc_id, words in ranked:
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if min_rank[ngram] < rank
        ]
        removed_positions = {i + k for i in starts for k in range(size)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, size, **options):
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "copies", "to", "n_words"
    )
    actual = remove_copied_passages(docs, size, **options).collect()
    assert Counter(tuple(row)[:4] for row in actual) == Counter(
        brute_force_substring_dedup(rows, size)
    )
    return actual


@pytest.mark.parametrize(("size", "vocabulary"), [(13, 5000), (6, 3), (1, 5000)])
def test_matches_brute_force_with_edge_cases(spark, size, vocabulary):
    assert_matches_brute_force(
        spark,
        generate_overlapping_docs(size, vocabulary=vocabulary) + EDGE_CASE_ROWS,
        size,
        shard_bytes=2000,
    )


def test_factors_reference_matching_spans_in_earlier_documents(spark):
    rows = generate_overlapping_docs(4)
    words = {doc_id: split_words(text) for doc_id, text in rows}
    actual = assert_matches_brute_force(spark, rows, 13, shard_bytes=3000)
    factors = [(row.doc_id, *factor) for row in actual for factor in row.factors]
    assert max(length for _, _, length, _, _ in factors) > 40
    for doc_id, start, length, source_id, source_start in factors:
        assert source_id < doc_id and length >= 13
        assert (
            words[doc_id][start:][:length] == words[source_id][source_start:][:length]
        )


def test_factors_are_independent_of_shard_count(spark):
    rows = generate_overlapping_docs(8, n_docs=150)
    single_shard, multi_shard = (
        sorted(assert_matches_brute_force(spark, rows, 13, shard_bytes=size))
        for size in (10**9, 1000)
    )
    assert single_shard == multi_shard


def test_finds_match_overlapping_previous_factor(spark):
    words = [f"w{i}" for i in range(16)]
    rows = [
        (1, " ".join(words[:14])),
        (2, " ".join(words[3:])),
        (3, " ".join(words + ["own"])),
    ]
    assert {
        row.doc_id: row.text for row in assert_matches_brute_force(spark, rows, 13)
    }[3] == "own"


def test_matches_brute_force_with_skewed_anchors(spark):
    rng = random.Random(1)
    line = generate_text(rng, 11)
    rows = [
        (i, f"{generate_text(rng, 9, 4)} {line} {generate_text(rng, 9, 4)}")
        for i in range(300)
    ]
    assert_matches_brute_force(spark, rows, 13, shard_bytes=10_000, crowd=0)


def test_very_long_texts(spark):
    text = generate_text(random.Random(2), 120_000)
    assert_matches_brute_force(
        spark,
        [
            (1, text),
            (2, f"new {text[1000:]} end"),
            (3, "ha " * 80_000),
            (4, "ha " * 13),
        ],
        13,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_tables_without_ngrams(spark, rows):
    assert_matches_brute_force(spark, rows, 13)


def test_job_hashes_deduplicated_text(spark, tiny_dir):
    expected = brute_force_substring_dedup(
        read_table_rows(tiny_dir, "documents", "doc_id", "text"), 13
    )
    actual = bag(
        jobs.substring_dedup(spark, tiny_dir),
        "doc_id",
        "kept_sha256",
        "n_words",
        "n_removed",
    )
    assert actual == Counter(
        (i, hashlib.sha256(text.encode()).hexdigest(), *counts)
        for i, text, *counts in expected
    )


def test_shard_size_scales_with_square_root_of_large_corpus_size():
    assert balanced_shard_bytes(1) == balanced_shard_bytes(30 * 10**9) == 4 << 20
    assert [balanced_shard_bytes(10**n) for n in (12, 14)] == [20 * 10**6, 200 * 10**6]
