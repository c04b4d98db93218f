"""Tests for line deduplication and its perfect hash against Python and SQL references."""

import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import jobs, jobs_sql, line_dedup
from pricewright.llm.line_dedup import (
    LineIndex,
    drop_indexed_lines,
    drop_repeated_lines,
    index_lines,
)
from pricewright.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    query_duckdb_rows,
    with_conflicting_columns,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows, min_documents=2, corpus=None):
    def split_keyed_lines(text):
        return [
            (line.strip(string.whitespace).translate(LOWER), line)
            for line in text.split("\n")
        ]

    def nulls_last_key(doc_id):
        return doc_id is None, doc_id

    docs_by_line = defaultdict(set)
    for doc_id, text in corpus or rows:
        for key, _ in split_keyed_lines(text or ""):
            docs_by_line[key].add(nulls_last_key(doc_id))
    results = Counter()
    for doc_id, text in rows:
        lines = split_keyed_lines(text or "")
        duplicate_keys = {
            key
            for key, _ in lines
            if len(key) >= 10 and len(docs_by_line[key]) >= min_documents
        }
        dropped_keys = {
            key
            for key in duplicate_keys
            if min(docs_by_line[key]) < nulls_last_key(doc_id)
        }
        retained_lines = [line for key, line in lines if key not in dropped_keys]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def generate_docs_with_shared_lines(seed, n_docs=300):
    rng = random.Random(seed)
    shared_lines = [generate_text(random.Random(i), 1 + i % 4) for i in range(200)]

    def generate_line():
        text = rng.choice(
            [rng.choice(shared_lines), "All rights reserved", generate_text(rng, 4), ""]
        )
        return rng.choice([text, text.upper(), f" \t{text}\r", f"{text} "])

    texts = (
        "\n".join(generate_line() for _ in range(rng.randrange(12)))
        for _ in range(n_docs)
    )
    return list(zip(rng.sample(range(-n_docs, n_docs), n_docs), texts))


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 64, 65, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(n_keys):
    high = np.random.default_rng(0).integers(3, size=n_keys, dtype=np.uint64)
    low = np.arange(n_keys, dtype=np.uint64)
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) <= 3.5 * n_keys + 256


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (2, "Terms of use\nninechars\n  TERMS OF USE\t\nÉtat des lieux\n"),
        (1, "terms of use\nninechars\nterms of use\nétat des lieux"),
        (3, "Terms of use"),
    ]
    assert sorted(bag(drop_repeated_lines(documents(spark, rows)))) == [
        (1, rows[1][1], 4, 0),
        (2, "ninechars\nÉtat des lieux\n", 5, 2),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize(("min_documents", "shard_keys"), [(2, 1 << 19), (4, 7)])
def test_matches_brute_force_on_edge_cases(spark, min_documents, shard_keys):
    long_text = "\n".join(f"line number {i % 30_000}" for i in range(60_000))
    rows = (
        generate_docs_with_shared_lines(1)
        + EDGE_CASE_ROWS
        + [(None, "All rights reserved"), (900, long_text)]
    )
    rows += [(901, long_text), (901, long_text), (902, "x" * 1_000_000)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "dropped", "lines", "shard", "n_lines", "text_hash"
    )
    result_df = drop_repeated_lines(
        docs_df, min_documents=min_documents, shard_keys=shard_keys
    )
    assert bag(result_df, *COLUMNS) == brute_force_line_dedup(rows, min_documents)
    assert set(bag(result_df, "dropped", "lines", "text_hash")) == {("mine",) * 3}


def test_deduplicates_new_documents_against_existing_index(spark, no_broadcasts):
    corpus = generate_docs_with_shared_lines(2)
    new_rows = generate_docs_with_shared_lines(3)
    index = index_lines(documents(spark, corpus))
    result_df = drop_indexed_lines(documents(spark, new_rows), index)
    assert bag(result_df, *COLUMNS) == brute_force_line_dedup(new_rows, corpus=corpus)
    empty_index = index_lines(documents(spark, []))
    assert set(
        bag(drop_indexed_lines(documents(spark, new_rows), empty_index), "n_dropped")
    ) == {(0,)}


def test_hot_key_lookups_are_split_into_bounded_groups(spark, monkeypatch):
    def probe_with_size_check(
        shard, probes, min_documents, original_probe=line_dedup._are_dropped
    ):
        assert len(probes) < 2_000
        return original_probe(shard, probes, min_documents)

    monkeypatch.setattr(line_dedup, "_are_dropped", probe_with_size_check)
    text = F.concat(
        F.lit("All rights reserved\nwritten for "), F.col("id").cast("string")
    )
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert bag(drop_repeated_lines(docs_df), "n_dropped") == {(0,): 1, (1,): 19_999}


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb_rows(sample_dir, "documents", jobs_sql.LINE_DEDUP)
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert bag(jobs.line_dedup(spark, sample_dir)) == expected


def test_saved_index_deduplicates_new_documents(spark, tmp_path):
    corpus = documents(spark, [(1, "Menu\nfirst story"), (2, "menu\nsecond story")])
    index_lines(corpus, min_chars=4).save(f"{tmp_path}/index")
    new_docs_df = documents(spark, [(1, "Menu"), (3, " MENU \nthird story")])
    deduped_df = drop_indexed_lines(
        new_docs_df, LineIndex.open(spark, f"{tmp_path}/index")
    )
    assert bag(deduped_df, "doc_id", "text") == {(1, "Menu"): 1, (3, "third story"): 1}
