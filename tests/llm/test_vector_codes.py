"""Test product quantization of vectors against brute-force Python and SQL references."""

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewright.llm import jobs, jobs_sql
from pricewright.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    decompress_vector,
    train_codebooks,
)
from tests.llm.corpora import (
    bag,
    create_df,
    query_duckdb_rows,
    with_conflicting_columns,
)


def create_vectors_df(spark, rows):
    return create_df(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))


def collect_codes(vectors, codebooks):
    rows = (
        compress_vectors(vectors, codebooks).select("vec_id", "code", "error").collect()
    )
    return Counter((vec_id, tuple(code), error) for vec_id, code, error in rows)


def brute_force_quantize(rows, n_parts, width, n_entries):
    def to_subvectors(vector):
        integers = [math.floor(256 * x) for x in vector] + [0] * (
            n_parts * width - len(vector)
        )
        return [integers[part * width :][:width] for part in range(n_parts)]

    def find_nearest_entry(subvector, codebook):
        distances = [
            sum((a - b) ** 2 for a, b in zip(subvector, entry)) for entry in codebook
        ]
        return distances.index(min(distances)), min(distances)

    valid_rows = [
        (vec_id is None, vec_id, vector)
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    split_rows = [
        (vec_id, to_subvectors(vector)) for _, vec_id, vector in sorted(valid_rows)
    ]
    codebooks = [
        [subvectors[part] for _, subvectors in split_rows[:n_entries]]
        for part in range(n_parts)
    ]
    for part, codebook in 2 * list(enumerate(codebooks)):
        assignments = [
            (find_nearest_entry(subvectors[part], codebook)[0], subvectors[part])
            for _, subvectors in split_rows
        ]
        for entry in range(len(codebook)):
            if members := [values for index, values in assignments if index == entry]:
                codebook[entry] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    codes = Counter()
    for vec_id, subvectors in split_rows:
        code, errors = zip(*map(find_nearest_entry, subvectors, codebooks))
        codes[vec_id, code, sum(errors)] += 1
    return codebooks, codes


def test_training_floors_means_breaks_ties_by_index_and_keeps_unused_entries(spark):
    rows = [(1, [0.0, 0.5]), (2, [-4.0, 0.9]), (3, [-2.0, 0.0]), (4, [-4.5, 0.0])]
    vectors = create_vectors_df(spark, rows)
    codebooks = train_codebooks(vectors, n_parts=2, n_entries=2, rounds=1, scale=1)
    assert codebooks.entries.tolist() == [[[-1], [-5]], [[0], [0]]]
    expected = [(1, (0, 0), 1), (2, (1, 0), 1), (3, (0, 0), 1), (4, (1, 0), 0)]
    assert sorted(collect_codes(vectors, codebooks)) == expected


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_matches_brute_force_with_edge_cases(spark, n_partitions):
    rng = random.Random(5)
    rows = [
        (rng.randrange(400), [rng.gauss(0, 0.02) for _ in range(11)])
        for _ in range(300)
    ]
    rows += [
        (-9, None),
        (-8, [None] * 11),
        (-7, [math.nan] * 11),
        (-6, [0.0, -math.inf]),
    ]
    rows += [(-5, []), (-4, [0.3]), (None, [5000.0] * 11), (None, [0.1] * 11)] + rows[
        :1
    ] * 50
    expected_entries, expected_codes = brute_force_quantize(
        rows, n_parts=4, width=3, n_entries=9
    )
    vectors = with_conflicting_columns(
        create_vectors_df(spark, rows), "code", "error", "as"
    ).repartition(n_partitions)
    codebooks = train_codebooks(vectors, n_parts=4, n_entries=9)
    assert codebooks.entries.tolist() == expected_entries
    assert collect_codes(vectors, codebooks) == expected_codes


def test_few_long_vectors_round_trip_within_half_quantization_step(spark):
    rng = random.Random(6)
    vectors = create_vectors_df(
        spark, [(n, [rng.gauss(0, 1) for _ in range(4096)]) for n in range(5)]
    )
    codebooks = train_codebooks(vectors)
    decompressed_df = compress_vectors(vectors, codebooks).select(
        "embedding", "error", decompress_vector(F.col("code"), codebooks)
    )
    for original, error, vector in decompressed_df.collect():
        assert error == 0 and vector == pytest.approx(original, abs=0.5 / 256)


def test_huge_components_do_not_overflow(spark):
    vectors = create_vectors_df(spark, [(1, [1.7e308] * 64), (2, [-1.7e308] * 64)])
    codebooks = train_codebooks(vectors, n_entries=1, rounds=0)
    (_, _, near_error), (_, _, far_error) = sorted(collect_codes(vectors, codebooks))
    assert near_error == 0 and 0.999 * 2**63 < far_error < 2**63


def test_rejects_vector_exceeding_codebook_dimensions(spark):
    codebooks = train_codebooks(create_vectors_df(spark, [(1, [0.0] * 16)]))
    with pytest.raises(Exception, match="cover 16 components"):
        collect_codes(create_vectors_df(spark, [(1, [0.0] * 17)]), codebooks)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], []), ([(1, [])], [(1, (0,) * 16, 0)])],
)
def test_empty_table_and_null_or_empty_vectors(spark, rows, expected):
    vectors = create_vectors_df(spark, rows)
    assert list(collect_codes(vectors, train_codebooks(vectors))) == expected


@pytest.mark.parametrize("broadcasts", [True, False])
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    vectors = jobs.read(spark, sample_dir, "embeddings")
    partly_labelled_df = vectors.withColumn(
        "label", F.when(F.col("label") > 3, F.col("label"))
    )
    pq.write_table(partly_labelled_df.toArrow(), tmp_path / "embeddings.parquet")
    expected = query_duckdb_rows(tmp_path, "embeddings", jobs_sql.VECTOR_COMPRESSION)
    assert expected and bag(jobs.vector_compression(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("n_rows", [0, 9])
def test_reloaded_codebooks_produce_same_codes(spark, tmp_path, n_rows):
    vectors = create_vectors_df(
        spark, [(n, [n / 7, -n / 3, 1.0, n % 2]) for n in range(n_rows)]
    )
    trained = train_codebooks(vectors, n_parts=2, n_entries=3, scale=100)
    trained.save(spark, f"{tmp_path}/codebooks")
    loaded = Codebooks.open(spark, f"{tmp_path}/codebooks")
    assert (loaded.entries.shape, loaded.sha256()) == (
        trained.entries.shape,
        trained.sha256(),
    )
    assert collect_codes(vectors, loaded) == collect_codes(vectors, trained)
