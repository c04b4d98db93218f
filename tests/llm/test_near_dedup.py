"""Test BagMinHash deduplication against brute-force pairwise weighted Jaccard similarity."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import jobs, tiles
from pricewright.llm.bag_minhash import ShingleBags, compute_signatures
from pricewright.llm.components import find_component_roots
from pricewright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicates,
)
from pricewright.workspace import Scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def shingles(text, size=5):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def jaccard(first, second):
    intersection = sum(
        min(first[key], second[key]) for key in first.keys() & second.keys()
    )
    return intersection / (first.total() + second.total() - intersection)


def brute_force_near_dedup(rows):
    bags, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and jaccard(bags[a], bags[b]) >= 0.8:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), label in zip(rows, labels):
        ids = [row[0] for row, other in zip(rows, labels) if other == label]
        yield doc_id, min((i for i in ids if i is not None), default=None), len(ids)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate texts on both sides of the threshold, a chain of edits, and shared boilerplate."""
    rng = random.Random(seed)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(60)] + chain
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(3, 40))}" for _ in range(60)
    ]
    texts += [generate_text(rng, 50) for _ in range(10)] + [
        "la " * n for n in (20, 23, 40, 400, 450)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def generate_templated_docs(seed, n_texts, n_fillers):
    """Generate texts from an 8-slot template. Fillers repeat, so few texts have unique shingles."""
    rng = random.Random(seed)
    parts = [generate_text(rng, 22) for _ in range(9)]

    def fill_template():
        fillers = [f"filler{rng.randrange(n_fillers)}" for _ in parts[1:]]
        return " ".join([parts[0], *itertools.chain(*zip(fillers, parts[1:]))])

    return [fill_template() for _ in range(n_texts)]


@pytest.fixture
def tile_copies(monkeypatch):
    """Record the number of text copies assigned to tiles by each `Tiler.tiles` call."""
    counts, original_tiles = [], tiles.Tiler.tiles

    def record_tile_count(tiler, members):
        tiled_df = original_tiles(tiler, members)
        counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(tiles.Tiler, "tiles", record_tile_count)
    return counts


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({"a": 1, "b": 1, "c": 1}, {"a": 1, "d": 1}),
        ({"a": 3, "b": 1}, {"a": 2, "b": 5}),
        ({"a": 1000, "b": 37}, {"a": 700, "b": 300, "c": 11}),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    first, second = Counter(first), Counter(second)
    texts = pa.array([" ".join(counts.elements()) for counts in (first, second)])
    first_sig, second_sig = compute_signatures(ShingleBags(texts, 1), 20_000)
    assert np.mean(first_sig == second_sig) == pytest.approx(
        jaccard(first, second), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = [text for _, text in generate_near_duplicates(0) + EDGE_CASE_ROWS]
    batched = compute_signatures(ShingleBags(pa.array(texts), 5), 64)
    unbatched = [
        compute_signatures(ShingleBags(pa.array([text], pa.string()), 5), 64)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched) and np.isfinite(batched).all()


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    with Scratch(spark) as scratch:
        roots = dict(
            find_component_roots(
                create_df(spark, edges, node="int64", other="int64"), scratch
            ).collect()
        )
    assert roots == {n: 0 for n in range(1, 30)} | {
        n: 100 for n in [*range(101, 150), 200]
    }


def test_matches_brute_force_with_small_tiles_and_edge_cases(spark):
    long_text = generate_text(random.Random(3), 60_000)
    rows = (
        generate_near_duplicates(1)
        + EDGE_CASE_ROWS
        + [(7001, long_text), (7002, f"{long_text} and more")]
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "digest", "label", "class_id"
    )
    clusters_df = cluster_near_duplicates(docs, SimilarityConfig(tile_texts=12))
    assert bag(clusters_df) == Counter(brute_force_near_dedup(rows))


@pytest.mark.parametrize("grouping", tiles.GROUPINGS)
def test_grouping_skewed_buckets_preserves_clusters(spark, monkeypatch, grouping):
    monkeypatch.setattr(tiles, "GROUPINGS", (grouping,))
    templated_texts = generate_templated_docs(
        5, 120, n_fillers=10
    ) + generate_templated_docs(6, 60, n_fillers=8)
    rows = [*enumerate(templated_texts, 1000), *generate_near_duplicates(7)]
    expected = Counter(brute_force_near_dedup(rows))
    assert (
        20 < len({class_id for doc_id, class_id, _ in expected if doc_id >= 1000}) < 160
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_texts=20)
    )
    assert bag(clusters_df) == expected


def test_tile_replication_is_bounded_by_template_slot_count(spark, tile_copies):
    rows = list(enumerate(generate_templated_docs(8, 2000, n_fillers=50)))
    cluster_near_duplicates(documents(spark, rows), SimilarityConfig(tile_texts=100))
    assert 0 < tile_copies[0] <= 8 * len(rows)


def test_links_meet_threshold_and_connect_each_cluster(spark):
    rows = generate_near_duplicates(4)
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    result = find_near_duplicates(documents(spark, rows))
    labels = {
        i: min(other for other, other_text in rows if other_text == text)
        for i, text in rows
    }
    for doc_id, other_id, similarity in result.links.collect():
        assert 0.8 <= similarity == jaccard(bags[doc_id], bags[other_id])
        low, high = sorted((labels[doc_id], labels[other_id]))
        labels = {i: low if label == high else label for i, label in labels.items()}
    assert labels == {
        doc_id: class_id for doc_id, class_id, _ in brute_force_near_dedup(rows)
    }
    for (
        doc_id,
        class_id,
        class_size,
        copies,
        linked_to,
        similarity,
    ) in result.members.collect():
        assert class_id == labels[doc_id] and (linked_to is None) == (
            copies == class_size
        )
        assert linked_to is None or similarity == jaccard(bags[doc_id], bags[linked_to])


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = generate_near_duplicates(2) + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows), "digest", "repeats")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    sizes = Counter(
        (class_id, size) for _, class_id, size in brute_force_near_dedup(rows)
    )
    expected_ids = [
        class_id for (class_id, size), n in sizes.items() for _ in range(n // size)
    ]
    assert bag(deduped_df, "doc_id", "digest") == Counter(
        (doc_id, "mine") for doc_id in expected_ids
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, tiny_dir):
    expected = Counter(
        brute_force_near_dedup(read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    )
    assert (
        bag(jobs.near_dedup(spark, tiny_dir), "doc_id", "class_id", "class_size")
        == expected
    )
