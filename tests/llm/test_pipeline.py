"""End-to-end tests of the corpus pipeline on documents with injected defects."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    create_df,
    generate_text,
    with_conflicting_columns,
)

# Fake credential, used only for testing.
TOKEN = "5f2c9e71b04ad8836c1e97f0a2b45d6c8e31f7a9"
NULL_ID_TEXT = generate_text(random.Random(1), 100, 900)


def write_tables(spark, folder, rows, labels, benchmark_text):
    doc_rows = [
        (i, text, None, "abc"[i % 3] if i else None, len(text or ""))
        for i, text in rows
    ]
    schema = dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    )
    docs = with_conflicting_columns(
        create_df(spark, doc_rows, **schema),
        "score",
        "digest",
        "n_hit",
        "n_secrets",
        "rate",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, doc_id="int64", quality="int32").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = create_df(
        spark, [(1, benchmark_text)], item_id="int64", text="string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return docs.columns


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input columns and stage outputs of a run resumed after its last stage failed."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 30, 900)
    rows = [(i, generate_text(rng, 100, 900)) for i in range(1, 91)]
    rows += [
        (i, generate_text(rng, 100, 900).replace(" ", "### ")) for i in range(100, 120)
    ]
    rows += [
        (200, rows[0][1]),
        (201, rows[1][1] + " more"),
        (300, f"{generate_text(rng, 80, 900)} {benchmark_text}"),
    ]
    rows += [
        (400, f'{generate_text(rng, 100, 900)} token = "{TOKEN}"'),
        *EDGE_CASE_ROWS,
    ]
    rows += [(None, NULL_ID_TEXT), (None, rows[4][1]), rows[5]]
    labels = [(i, 1) for i in range(1, 60)] + [(i, 0) for i in range(100, 115)]
    columns = write_tables(spark, folder, rows, labels, benchmark_text)
    original_stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, Mock(side_effect=InterruptedError)) for name, _ in original_stages
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", original_stages[:-1] + failing_stages[-1:]
        )
        with pytest.raises(InterruptedError):
            corpus_pipeline.run(spark, str(folder), output_dir=f"{folder}/out")
        patch.setattr(
            corpus_pipeline, "STAGES", failing_stages[:-1] + original_stages[-1:]
        )
        corpus_pipeline.run(spark, str(folder), output_dir=f"{folder}/out")
    return columns, [
        spark.read.parquet(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_filter_removes_only_targeted_documents(stages):
    ids = [
        set(bag(docs.filter("doc_id BETWEEN 1 AND 999"), "doc_id"))
        for docs in stages[1]
    ]
    clean = {(i,) for i in [*range(1, 91), 400]}
    assert ids[:4] == [clean | {(200,), (201,), (300,)}, clean | {(300,)}, clean, clean]


def test_keeps_unique_text_with_null_id_and_removes_duplicates(stages):
    stage_counts = [bag(docs, "doc_id", "text") for docs in stages[1][:4]]
    texts = dict(iter(stage_counts[0]))
    assert [counts[None, NULL_ID_TEXT] for counts in stage_counts] == [1, 1, 1, 1]
    assert [counts[None, texts[5]] for counts in stage_counts] == [1, 0, 0, 0]
    assert [counts[6, texts[6]] for counts in stage_counts] == [2, 1, 1, 1]


def test_masks_secrets_and_updates_char_count(stages):
    (row,) = stages[1][3].filter("doc_id = 400").collect()
    assert row.text.endswith('token = "[SECRET]"') and row.n_chars == len(row.text)


def test_source_mixing_samples_first_source_most(stages):
    counts = Counter(row.source for row in stages[1][4].collect())
    assert counts["a"] > counts["b"] > counts["c"] > 0


def test_preserves_input_columns(stages):
    columns, results = stages
    assert [docs.columns for docs in results] == [columns] * 4 + [[*columns, "copy"]]
    assert {row[5:-1] for row in results[-1].collect()} == {("mine",) * 7}


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], "a question")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
