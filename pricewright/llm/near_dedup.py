"""Near-duplicate document clustering using BagMinHash LSH and exact weighted Jaccard similarity.

Two texts are connected by an edge if they share an LSH band and their weighted Jaccard similarity
meets the threshold. Clusters are the connected components of this graph, computed without
enumerating all pairs in any bucket:

1. Deduplicate identical texts into a single node.
2. Verify each node against the leader (most central node) of each of its buckets. This resolves
   every bucket whose nodes end up in one cluster.
3. In the unresolved buckets, prune nodes that have too many unique shingles to meet the threshold.
4. Compare the remaining nodes across clusters in bounded-size tiles, emitting only enough edges to
   connect them. Large groups of texts from one template are regrouped first; see `tiles`.

Verified edges are retained with their similarity scores to explain each cluster.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import evaluate_once
from pricewright.llm.arrays import lengths_to_offsets, lengths_to_group_ids, find_runs
from pricewright.llm.bag_minhash import ShingleBags, hash_bands, compute_signatures
from pricewright.llm.components import find_component_roots, replace_with_roots
from pricewright.llm.frames import doc_id, select_id_and_text, null_safe_join
from pricewright.llm.tiles import (
    Tiler,
    filter_mixed_buckets,
    filter_by_similarity_bound,
)
from pricewright.llm.words import map_chunks
from pricewright.workspace import Scratch, stored

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and tiling settings for near-duplicate detection.

    A pair with similarity `s` shares no band with probability `(1 - s ** band_size) ** n_bands`: by
    default 5e-5 at the threshold and 2e-10 at 0.9. A tile holds about `tile_texts` texts, fewer if
    they are long.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    tile_texts: int = 500


class NearDuplicates(NamedTuple):
    """Cluster `members` (see `cluster_near_duplicates`) and the `links` that connect each cluster.

    Each link is an edge between two distinct texts: `doc_id` and `other_id` are the minimum id of
    each text, and `similarity` is their score.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> NearDuplicates:
    """Return cluster members and verified edges. See `cluster_near_duplicates` for special cases.

    Each member also has `copies`, the number of rows with its text. If the cluster contains other
    texts, `linked_to` and `similarity` give the neighbor id and score of its strongest edge.
    """
    texts, edges = _build_clusters(docs, similarity)
    ids = texts.select("node", F.col("first_id").alias("doc_id"))
    doc_edges = null_safe_join(
        null_safe_join(edges, ids, ["node"]), ids.toDF("other", "other_id"), ["other"]
    )
    symmetric_edges = doc_edges.selectExpr(
        "similarity", "stack(2, node, other_id, other, doc_id) AS (node, linked_to)"
    )
    best_edge = F.max(F.struct("similarity", "linked_to")).alias("best")
    strongest_edges = symmetric_edges.groupBy("node").agg(best_edge)
    doc_digests = select_id_and_text(docs).select("doc_id", _text_digest())
    members = null_safe_join(
        doc_digests, texts.join(strongest_edges, "node", "left"), ["digest"]
    ).select(
        "doc_id",
        "class_id",
        "class_size",
        "copies",
        "best.linked_to",
        "best.similarity",
    )
    return NearDuplicates(members, doc_edges.select("doc_id", "other_id", "similarity"))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a near-duplicate cluster.

    Returns `doc_id`, `class_id` (the cluster's minimum id) and `class_size` (its row count).

    Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle only
    matches texts with the same words; null, empty and blank texts form one cluster. Duplicate rows
    are all counted. Ids do not affect clustering, so clusters that share a duplicate id may have
    the same `class_id`, which is null if all ids in the cluster are null. Other columns are
    ignored, and empty input returns an empty result.
    """
    return find_near_duplicates(docs, similarity).members.select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster (see `cluster_near_duplicates`), preserving all columns.

    The row with the minimum id is kept, nulls last. Ties are broken by a hash of the text, then by
    a hash of the whole row.
    """
    representatives = _build_clusters(docs, similarity)[0].filter("represents")
    retained_keys = representatives.select(F.col("class_id").alias("doc_id"), "digest")
    rows = docs.select(doc_id(), _text_digest(), F.struct("*").alias("row"))
    duplicate_flags = rows.groupBy("doc_id", "digest").agg(
        (F.count("*") > 1).alias("repeats")
    )
    retained_keys = stored(
        null_safe_join(
            duplicate_flags, retained_keys, ["doc_id", "digest"], "left_semi"
        )
    )

    def get_retained(has_duplicates: bool) -> DataFrame:
        keys = retained_keys.filter(F.col("repeats") == has_duplicates)
        return null_safe_join(rows, keys, ["doc_id", "digest"], "left_semi")

    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return (
        get_retained(False)
        .select("row.*")
        .union(get_retained(True).groupBy("digest").agg(min_hash_row).select("row.*"))
    )


def _text_digest() -> Column:
    return F.substring(
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16
    ).alias("digest")


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text with its cluster and representative flag, plus verified edges."""
    hashed_docs = select_id_and_text(docs).select("*", _text_digest())
    with Scratch(docs.sparkSession) as scratch:
        nodes = scratch.store(_build_nodes(hashed_docs, similarity))
        members = scratch.store(_find_bucket_members(nodes))
        texts = scratch.store(_lookup_node_texts(members, nodes, hashed_docs))
        leader_edges = stored(_link_to_leaders(members, texts, similarity))
        leader_roots = find_component_roots(leader_edges, scratch)
        labelled = replace_with_roots(
            members.withColumn("label", F.col("node")), leader_roots, "label"
        )
        unresolved = scratch.store(filter_mixed_buckets(labelled, least_nodes=3))
        explode_units = partial(_explode_units, texts=texts, similarity=similarity)
        with_unique_counts = _with_unique_unit_counts(
            unresolved, explode_units(unresolved.select("node").distinct())
        )
        candidates = scratch.store(
            filter_by_similarity_bound(with_unique_counts, similarity.threshold)
        )
        tiler = Tiler(
            similarity.threshold, similarity.tile_texts, explode_units, scratch
        )
        tile_edges = stored(
            _link_within_tiles(
                scratch.store(tiler.tiles(candidates)), texts, similarity
            )
        )
        cluster_edges = tile_edges.selectExpr("label AS node", "other_label AS other")
        tile_roots = find_component_roots(cluster_edges.distinct(), scratch)

        labels = nodes.select(
            "node", "digest", "doc_id", "n_rows", F.col("node").alias("label")
        )
        labels = scratch.store(
            replace_with_roots(
                replace_with_roots(labels, leader_roots, "label"), tile_roots, "label"
            )
        )
        clusters = labels.groupBy("label").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first"),
            F.sum("n_rows").alias("class_size"),
        )
        clustered_nodes = null_safe_join(labels, clusters, ["label"]).selectExpr(
            *("node", "digest", "doc_id AS first_id", "n_rows AS copies"),
            *(
                "first.doc_id AS class_id",
                "class_size",
                "first.digest = digest AS represents",
            ),
        )
        return stored(clustered_nodes), leader_edges.union(
            tile_edges.select(leader_edges.columns)
        )


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text. `node` ids are stable only once the result is written."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = ShingleBags(texts, similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.n_bands * similarity.band_size)
        band_hashes = hash_bands(signatures, similarity.n_bands)
        offsets = np.arange(len(band_hashes) + 1, dtype=np.int32) * similarity.n_bands
        buckets = pa.ListArray.from_arrays(offsets, band_hashes.ravel())
        return pa.StructArray.from_arrays([bags.sizes, buckets], ["size", "buckets"])

    @F.arrow_udf("size long, buckets array<long>")
    def buckets_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(compute_buckets, texts)

    bags = docs.select("doc_id", "digest", buckets_udf("text").alias("bag"))
    nodes = bags.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_rows"),
        F.first("bag").alias("bag"),
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return nodes.select(node_id, "digest", "doc_id", "n_rows", "bag.*")


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets. A node's centrality is the sum of their sizes."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return null_safe_join(members, shared_buckets, ["bucket"]).select(
        "bucket", "node", "size", centrality
    )


def _lookup_node_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    member_nodes = nodes.select("doc_id", "digest", "node").join(
        members, "node", "left_semi"
    )
    return (
        null_safe_join(docs, member_nodes, ["doc_id", "digest"])
        .select("node", "text")
        .distinct()
    )


def _link_to_leaders(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        left_bags = ShingleBags(left, similarity.shingle_words)
        right_bags = ShingleBags(right, similarity.shingle_words)
        pairs = zip(left_bags.unit_sets(), right_bags.unit_sets())
        overlaps = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        return pa.array(overlaps / (left_bags.sizes + right_bags.sizes - overlaps))

    @F.arrow_udf("double")
    def jaccard_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return map_chunks(compute_jaccard, left, right)

    most_central = F.max(F.struct("centrality", "node"))["node"]
    leaders = members.groupBy("bucket").agg(most_central.alias("other"))
    pairs = (
        null_safe_join(members, leaders, ["bucket"])
        .filter("node != other")
        .select("node", "other")
    )
    with_leader = null_safe_join(
        pairs.distinct(), texts.toDF("other", "leader_text"), ["other"]
    )
    text_pairs = null_safe_join(with_leader, texts, ["node"])
    score = evaluate_once(jaccard_udf("text", "leader_text")).alias("similarity")
    return text_pairs.select("node", "other", score).filter(
        F.col("similarity") >= similarity.threshold
    )


def _explode_units(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Explode each row of `nodes` into one row per `unit` (shingle occurrence) in its text."""

    def extract_units(chunk: pa.Array) -> pa.Array:
        bags = ShingleBags(chunk, similarity.shingle_words)
        offsets = lengths_to_offsets(bags.sizes).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, bags.units().view(np.int64))

    @F.arrow_udf("array<long>")
    def units_udf(chunk: pa.Array) -> pa.Array:
        return map_chunks(extract_units, chunk)

    unit = F.explode_outer(units_udf("text")).alias("unit")
    return texts.join(nodes, "node").select(*nodes.columns, unit)


def _with_unique_unit_counts(members: DataFrame, units: DataFrame) -> DataFrame:
    """Add `own`, the number of units that are unique to each node.

    Unique units count toward the union but never the intersection, which bounds the similarity.
    This allows large buckets of texts that only share boilerplate to be pruned in linear time.
    """
    unit_counts = units.groupBy("unit").agg(
        F.min("node").alias("node"), F.count("*").alias("nodes")
    )
    unique_counts = (
        unit_counts.filter("nodes = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    return members.join(unique_counts, "node", "left").fillna(0, ["own"])


def _link_within_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        labels = tile["label"].to_numpy()
        bags = ShingleBags(tile["text"].combine_chunks(), similarity.shingle_words)
        overlaps = _cross_cluster_overlaps(bags, labels)
        scores = overlaps / (bags.sizes[:, None] + bags.sizes - overlaps)
        src, dst = _select_spanning_pairs(
            np.where(scores >= similarity.threshold, scores, 0), labels
        )
        edges = {
            "node": nodes[src],
            "other": nodes[dst],
            "similarity": scores[src, dst],
        }
        return pa.table({**edges, "label": labels[src], "other_label": labels[dst]})

    groups = null_safe_join(tiles, texts, ["node"]).groupBy("bucket", "low", "high")
    edge_schema = (
        "node long, other long, similarity double, label long, other_label long"
    )
    return groups.applyInArrow(find_tile_edges, edge_schema).distinct()


def _select_spanning_pairs(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Select positive-score pairs that form a spanning forest over the cluster labels."""
    clusters, pairs = labels.copy(), []
    for src in np.flatnonzero(scores.any(axis=1)):
        while (cross_cluster_scores := scores[src] * (clusters != clusters[src])).any():
            dst = cross_cluster_scores.argmax()
            clusters[clusters == clusters[dst]] = clusters[src]
            pairs.append(sorted((src, dst), key=labels.__getitem__))
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _cross_cluster_overlaps(bags: ShingleBags, labels: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes, guaranteed exact only for bags with different labels."""
    units = bags.units()
    order = np.argsort(units)
    bag_ids = lengths_to_group_ids(bags.sizes)[order]
    run_starts, counts = find_runs(units[order])
    clusters = labels[bag_ids]
    is_cross_cluster = np.minimum.reduceat(clusters, run_starts) != np.maximum.reduceat(
        clusters, run_starts
    )
    bag_ids = bag_ids[np.repeat(is_cross_cluster, counts)]
    columns = lengths_to_group_ids(counts[is_cross_cluster])
    overlaps = np.zeros((len(labels), len(labels)))
    batch_width = max(_MAX_MATRIX_CELLS // len(labels), 1)
    for start, length in zip(*find_runs(columns // batch_width)):
        batch_columns = columns[start : start + length] % batch_width
        incidence = np.zeros((len(labels), batch_columns[-1] + 1), np.float32)
        incidence[bag_ids[start : start + length], batch_columns] = 1
        overlaps += incidence @ incidence.T
    return overlaps
