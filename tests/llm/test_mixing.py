"""Tests for source mixing: targets against iterative redistribution, and sampling statistics."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricewright.llm import jobs
from pricewright.llm.mixing import (
    mix,
    compute_source_rates,
    compute_source_sizes,
    with_copy_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    create_df,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def create_docs_with_source(spark, rows):
    return create_df(spark, rows, doc_id="int64", text="string", source="string")


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_targets_are_capped_and_redistributed_on_edge_cases(spark, no_broadcasts):
    rng = random.Random(0)
    sizes = {"B": 2, "a": 900, "b": 30, "é": 100, "～": 3000, "😀": 60, "": 0}
    rows = [(rng.randrange(99), "word " * n, source) for source, n in sizes.items()]
    rows += [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        create_docs_with_source(spark, rows), "rate", "draw", "target", "copies"
    )
    results = with_copy_counts(docs_df, jobs.compute_mixing_rates(docs_df)).collect()
    assert Counter(row[:3] for row in results) == Counter(rows)
    assert {row.source: row.target for row in results} == pytest.approx(
        brute_force_targets(rows)
    )
    assert all(0 <= row.copies <= 3 and row.rate == "mine" for row in results)
    assert [row.copies for row in results if row.source == "B"] == [3]


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_and_allocates_many_sources_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [(i, "word " * int(rng.paretovariate(1)), f"host{i}") for i in range(3000)]
    rows.append((3000, "two words", None))
    rates = jobs.compute_mixing_rates(create_docs_with_source(spark, rows)).collect()
    assert {row.source: row.target for row in rates} == pytest.approx(
        brute_force_targets(rows)
    )


def test_copy_counts_use_unbiased_reproducible_stochastic_rounding(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id doc_id", "'two words' text", "IF(id < 6000, 'a', 'b') source"
    )
    rates_df = compute_source_rates(compute_source_sizes(docs_df), F.lit(1))
    assert bag(rates_df, "source", "rate") == {("a", 2.5): 1, ("b", 0.625): 1}
    counts = bag(with_copy_counts(docs_df, rates_df), "source", "copies")
    expected = {("a", 2): 3000, ("a", 3): 3000, ("b", 0): 9000, ("b", 1): 15_000}
    assert dict(counts) == pytest.approx(expected, rel=0.05)
    mixed = bag(mix(docs_df, rates_df), "doc_id", "copy")
    assert len(mixed) == sum(copies * n for (_, copies), n in counts.items())
    assert bag(mix(docs_df.repartition(5), rates_df), "doc_id", "copy") == mixed
    assert bag(mix(docs_df, rates_df, seed=1), "doc_id", "copy") != mixed


def test_handles_budget_exceeding_all_caps_and_null_weight(spark):
    sizes_df = create_df(
        spark, [("a", 10), ("b", 20)], source="string", source_size="int64"
    )
    rates_df = compute_source_rates(
        sizes_df, F.when(F.col("source") == "a", 1.0), budget=9
    )
    assert bag(rates_df, "source", "target", "rate") == {
        ("a", 30.0, 3.0): 1,
        ("b", 0.0, 0.0): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    docs_df = create_docs_with_source(spark, rows)
    assert mix(docs_df, jobs.compute_mixing_rates(docs_df)).isEmpty()


def test_job_samples_close_to_each_source_target(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    results = jobs.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in results} == {
        i: len(split_words(t)) for i, t, _ in rows
    }
    for source, target in brute_force_targets(rows).items():
        source_rows = [row for row in results if row.source == source]
        max_stddev = sum(row.size**2 / 4 for row in source_rows) ** 0.5
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=3 * max_stddev
        )
