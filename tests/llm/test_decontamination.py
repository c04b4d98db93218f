"""Tests for benchmark decontamination against a brute-force n-gram scan of every document."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from pricewright.llm import jobs, positional_index
from pricewright.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from pricewright.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    create_df,
    generate_overlapping_docs,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_ids)
        ), is_contaminated


def benchmark(spark, items):
    return create_df(spark, items, item_id="int64", text="string")


def run_decontamination(docs_df, items_df):
    results = measure_contamination(docs_df, items_df).collect()
    return Counter((*row[:3], tuple(row.item_ids), row.contaminated) for row in results)


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    rows = generate_overlapping_docs(1, vocabulary=40) + EDGE_CASE_ROWS
    items = [(i, " ".join(text.split()[2:30])) for i, (_, text) in enumerate(rows[:12])]
    items += [
        (20, "Naïve, 日本語!"),
        (21, "É"),
        (22, None),
        (23, "?!"),
        (None, "the same row"),
    ]
    items += [items[0], (24, items[1][1])]
    rows += [
        (5000, f"{generate_text(rng, 50_000)} {items[3][1].upper()}"),
        (5001, "é_É"),
        (5002, "é"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "term", "position", "text_hash", "n_hit"
    )
    assert run_decontamination(docs_df, benchmark(spark, items)) == Counter(
        brute_force_contamination(rows, items)
    )


def test_drops_only_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(1)
    item = generate_text(rng, 13)
    rows = [
        (1, f"{item} {generate_text(rng, 247)}"),
        (1, f"{item} {generate_text(rng, 248)}"),
        (None, item),
    ]
    rows += [(2, item.rsplit(" ", 1)[0]), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_hit", "text_hash")
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df, "doc_id", "text") == Counter([rows[1], *rows[3:]])


def test_counts_hits_at_every_offset_and_for_windows_wider_than_bitmask(spark):
    item = " ".join(f"w{n}" for n in range(150))
    docs_df = documents(
        spark, [(n, f"{'pad ' * n}{item} end {item}") for n in range(130)]
    )
    for window_size in (1, 13, 64, 150):
        result_df = measure_contamination(
            docs_df, benchmark(spark, [(1, item)]), window_size
        )
        assert bag(result_df, "n_hit") == {(300,): 130}


def test_shared_ngram_matches_once_per_item(spark):
    docs_df = documents(spark, [(1, "a b c x a b c")])
    items_df = benchmark(spark, [(7, "a b c"), (8, "A, B, C"), (8, "a b c")])
    matches = bag(
        find_benchmark_matches(docs_df, items_df), "item_id", "start", "length"
    )
    assert matches == Counter(
        (item_id, start, 3) for item_id in (7, 8) for start in (0, 4)
    )
    assert run_decontamination(docs_df, items_df) == {(1, 7, 6, (7, 8), True): 1}


def test_empty_tables(spark):
    assert not run_decontamination(
        documents(spark, []), benchmark(spark, [(1, "a question")])
    )
    assert run_decontamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ) == {(1, 2, 0, (), False): 1}


def test_saved_index_supports_phrase_and_proximity_search(
    spark, tmp_path, no_broadcasts
):
    rows = [
        (1, "so the rare fox ran"),
        (2, "so the rare red fox ran"),
        (3, "the rare and very red fox ran"),
        (4, "the fox ran and the fox ran"),
    ]
    PositionalIndex.build(documents(spark, rows), f"{tmp_path}/index")
    index = PositionalIndex.open(spark, f"{tmp_path}/index")
    phrase_rows = [("the rare fox ran".split(),), (["absent", "fox"],)]
    phrases_df = create_df(spark, phrase_rows, phrase=pa.list_(pa.string()))
    assert bag(index.search(phrases_df), "doc_id", "start", "shift") == {(1, 1, 0): 1}
    proximity_matches = bag(
        index.search(phrases_df, slop=1), "doc_id", "start", "shift"
    )
    assert proximity_matches == {(1, 1, 0): 1, (2, 1, 1): 1}


def test_undersized_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(positional_index, "_FILTER_WORDS", 100)
    postings_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) doc_id", "xxhash64(id) text_hash"
    )
    predicate = "doc_id IS NULL OR doc_id < 1000"
    filtered_df = positional_index._prefilter_postings(
        postings_df, postings_df.filter(predicate)
    )
    counts = bag(filtered_df.selectExpr(predicate))
    assert counts[(True,)] == 1000 and counts[(False,)] < 0.07 * 19_000


def test_job_hashes_matched_item_ids(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        brute_force_contamination(
            rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected)

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    assert bag(jobs.benchmark_decontamination(spark, sample_dir)) == Counter(
        (*counts, len(ids), hash_ids(ids), is_contaminated)
        for *counts, ids, is_contaminated in expected
    )
