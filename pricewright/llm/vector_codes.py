"""Compress embeddings to one byte per subvector using integer product quantisation.

After scaling to integers, each dimension has low cardinality. Each batch is dictionary-encoded per
dimension, and squared differences to all centroids are precomputed in a lookup table. Subvector
distances are then sums of table rows, indexed by dictionary code. Integer arithmetic makes the
result independent of partitioning.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.arrays import lengths_to_group_ids, concat_ranges
from pricewright.llm.frames import restore_input_columns, alias_input_columns

# Number of values a task processes at once, regardless of Spark's Arrow batch size.
_VALUES_PER_CHUNK = 1 << 18
_ENCODED_TYPE = pa.struct([("code", pa.binary()), ("error", pa.int64())])
_CODEBOOK_SCHEMA = "shape array<int>, entries array<long>, scale long"


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks for vectors multiplied by `scale`.

    `entries` holds the integer centroids, indexed by subspace, centroid and dimension.
    """

    entries: np.ndarray
    scale: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet directory. They are required for decompression."""
        row = (list(self.entries.shape), self.entries.ravel().tolist(), self.scale)
        spark.createDataFrame([row], _CODEBOOK_SCHEMA).write.parquet(path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Codebooks":
        shape, entries, scale = (
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).first()
        )
        return cls(np.array(entries, np.int64).reshape(shape), scale)

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, in order, as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def parts_of(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield chunks of integer subvectors, indexed by row, subspace and dimension."""
        n_parts, n_entries, subvector_dim = self.entries.shape
        n_rows = max(_VALUES_PER_CHUNK // max(n_parts * subvector_dim, n_entries, 1), 1)
        for start in range(0, len(vectors), n_rows):
            yield _to_subvectors(
                vectors[start : start + n_rows], n_parts, subvector_dim, self.scale
            )

    def nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index and squared distance for each subvector.

        Ties resolve to the lowest index.
        """
        n_parts, n_entries, subvector_dim = self.entries.shape
        centroid_ids, errors = np.empty((2, len(subvectors), n_parts), np.int64)
        for subspace in range(n_parts):
            distances = np.zeros((len(subvectors), n_entries), np.int64)
            for dim in range(subvector_dim):
                dictionary, codes = np.unique(
                    subvectors[:, subspace, dim], return_inverse=True
                )
                lookup_table = np.square(
                    dictionary[:, None] - self.entries[subspace, :, dim]
                )
                distances += lookup_table[codes]
            centroid_ids[:, subspace], errors[:, subspace] = distances.argmin(
                1
            ), distances.min(1)
        return centroid_ids, errors


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train a codebook for each of `n_parts` equal subspaces of `embedding`, using all valid rows.

    Components are quantised as `floor(scale * x)`. Centroids are initialised from the vectors with
    the lowest `vec_id`. Each round updates a centroid to the floored mean of its assigned
    subvectors, if any.

    Null vectors and vectors with a null or non-finite component are skipped. Vectors are
    zero-padded to the longest length, rounded up to a multiple of `n_parts`. Components are clipped
    so that a vector's error cannot overflow 64 bits: the limit is about 740,000 at 64 dimensions.
    Null ids sort last, ties are broken by vector, and rows are not deduplicated. With fewer than
    `n_entries` rows there is one centroid per row, and none for empty input. Other columns are
    ignored.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("An entry's number must fit into a byte")
    valid = vectors.filter(_is_valid_embedding()).select("vec_id", "embedding")
    subvector_dim = math.ceil(
        (valid.agg(F.max(F.size("embedding"))).first()[0] or 0) / n_parts
    )
    seeds = valid.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(
        n_entries
    )
    centroids = _to_subvectors(
        seeds.toArrow()["embedding"].combine_chunks(), n_parts, subvector_dim, scale
    )
    codebooks = Codebooks(centroids.transpose(1, 0, 2), scale)
    for _ in range(rounds if centroids.size else 0):
        codebooks = _refine_codebooks(valid.select("embedding"), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return valid rows with `code` (a byte per subvector) and the squared quantisation `error`.

    Existing columns with those names are replaced, and others pass through. Rows are encoded
    independently without a shuffle, so ids and duplicates have no effect, and empty input gives an
    empty result. A vector longer than the codebooks were trained for raises an error.
    """

    def encode_chunk(subvectors: np.ndarray) -> pa.Array:
        centroid_ids, errors = codebooks.nearest(subvectors)
        codes = pa.array(
            [row.tobytes() for row in centroid_ids.astype(np.uint8)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [codes, errors.sum(1)], fields=list(_ENCODED_TYPE)
        )

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], _ENCODED_TYPE), *map(encode_chunk, codebooks.parts_of(batch))]
        )

    encoded = vectors.filter(_is_valid_embedding()).select(
        *alias_input_columns(vectors), encode_batch("embedding").alias("as")
    )
    return restore_input_columns(
        encoded, vectors, code=F.col("as.code"), error=F.col("as.error")
    )


def decompress_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each quantisation interval."""

    @F.arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        def decode_vector(code: bytes) -> np.ndarray:
            centroids = codebooks.entries[np.arange(len(code)), list(code)]
            return (centroids.ravel() + 0.5) / codebooks.scale

        vectors = [code and decode_vector(code) for code in codes.to_pylist()]
        return pa.array(vectors, pa.list_(pa.float64()))

    return decode_batch(code)


def _is_valid_embedding() -> Column:
    # Spark treats NaN as greater than any number, so this check also rejects NaN.
    return F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )


def _to_subvectors(
    vectors: pa.Array, n_parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    n_dims = n_parts * subvector_dim
    if lengths.max(initial=0) > n_dims:
        raise ValueError(
            f"The codebooks cover {n_dims} components, not {lengths.max()}"
        )
    limit = math.isqrt((2**63 - 1) // max(n_dims, 1)) // 2
    values = np.clip(vectors.flatten().to_numpy().astype(np.float64), -limit, limit)
    quantised = np.zeros((len(vectors), n_dims), np.int64)
    quantised[lengths_to_group_ids(lengths), concat_ranges(0, lengths)] = np.floor(
        values * scale
    ).clip(-limit, limit)
    return quantised.reshape(len(vectors), n_parts, subvector_dim)


def _refine_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration.

    Each task emits, and the driver collects, at most one row per codebook component.
    """
    shape = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, codebooks.entries.size), np.int64)
        component_ids = np.arange(codebooks.entries.size).reshape(shape)
        for batch in batches:
            for subvectors in codebooks.parts_of(batch["embedding"]):
                assigned_ids = component_ids[
                    np.arange(shape[0]), codebooks.nearest(subvectors)[0]
                ].ravel()
                np.add.at(sums, assigned_ids, subvectors.ravel())
                counts += np.bincount(assigned_ids, minlength=len(counts))
        used_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": used_ids, "total": sums[used_ids], "n": counts[used_ids]}
        )

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "cell long, total long, n long"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total"), F.sum("n")).toArrow()
    component_ids, sums, counts = (column.to_numpy() for column in totals.columns)
    centroids = codebooks.entries.flatten()
    centroids[component_ids] = sums // counts
    return Codebooks(centroids.reshape(shape), codebooks.scale)
