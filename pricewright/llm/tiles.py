"""Partition candidate matching texts into tiles of bounded size, with little replication.

A member is a `node` in a `bucket`, with its `size` in units, its `centrality` and its current
cluster `label`. Any two members of a bucket that could merge their clusters share a tile pair.

Texts from the same template create a hot bucket in every band without matching each other, and
tiling those buckets would repeat the all-pairs comparison for each band. Hot buckets that share
texts are therefore combined into a connected component (`family`), which is tiled using the
cheapest of three grouping strategies: by band, as a whole, or by each text's rarest units (the
prefix filter of Xiao et al., WWW 2008). No strategy misses a match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.components import find_component_roots, replace_with_roots
from pricewright.llm.frames import null_safe_join
from pricewright.workspace import Scratch

GROUPINGS = ("bands", "whole", "prefixes")

_NODE_COLUMNS = ("node", "size", "centrality", "label")


def filter_mixed_buckets(members: DataFrame, least_nodes: int = 2) -> DataFrame:
    """Keep members of multi-cluster buckets, adding the most central member's label as `main`."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("n_nodes"),
        (F.min("label") != F.max("label")).alias("mixed"),
        F.max(F.struct("centrality", "label"))["label"].alias("main"),
    )
    mixed_buckets = bucket_stats.filter(
        F.col("mixed") & (F.col("n_nodes") >= least_nodes)
    ).drop("mixed")
    return null_safe_join(members.drop("main", "n_nodes"), mixed_buckets, ["bucket"])


def filter_by_similarity_bound(members: DataFrame, threshold: float) -> DataFrame:
    """Keep members whose similarity upper bound meets `threshold`, treating `own` units as unshared."""
    bucket_minimums = members.groupBy("bucket").agg(
        F.min("size").alias("least_size"), F.min("own").alias("least_own")
    )
    upper_bound = F.expr("(size - own) / greatest(own + least_size, size + least_own)")
    candidates = null_safe_join(members, bucket_minimums, ["bucket"]).filter(
        upper_bound >= threshold
    )
    return candidates.drop("own", "least_size", "least_own")


@dataclass(frozen=True)
class Tiler:
    """Builds tiles of about `tile_texts` texts. `units_of` expands nodes to one row per `unit`."""

    threshold: float
    tile_texts: int
    units_of: Callable[[DataFrame], DataFrame]
    scratch: Scratch

    def tiles(self, members: DataFrame) -> DataFrame:
        """Assign each `node` and its `label` to tile pairs, keyed by (`bucket`, `low`, `high`).

        Tiles of a bucket's main cluster have negative ids and are never paired with each other, so
        a large cluster of near-duplicates is only compared with the few other texts in its bucket.
        """
        bucketed = self.scratch.store(
            self._with_tile_counts(self._merged(filter_mixed_buckets(members)))
        )
        hot_members = bucketed.filter("n_rest > 1")
        if not hot_members.isEmpty():
            bucketed = self._regrouped(bucketed, self._families(bucketed, hot_members))
        node_hash = F.xxhash64("node")
        tile = F.when(_is_in_main_class(), -1 - F.pmod(node_hash, "n_main")).otherwise(
            F.pmod(node_hash, "n_rest")
        )
        low = F.least(tile, "partner").alias("low")
        high = F.greatest(tile, "partner").alias("high")
        paired = bucketed.withColumn("partner", F.explode(_partner_tiles()))
        return paired.select("bucket", low, high, "node", "label")

    def _merged(self, members: DataFrame) -> DataFrame:
        """Merge oversized buckets by main cluster, so a large cluster is read once, not per band."""
        merged_bucket = F.when(F.col("n_nodes") > self.tile_texts, F.col("main"))
        bucket = F.coalesce(merged_bucket, "bucket").alias("bucket")
        return members.select(bucket, *_NODE_COLUMNS, "main").distinct()

    def _with_tile_counts(self, members: DataFrame) -> DataFrame:
        """Add each bucket's tile counts: `n_main` for its main cluster and `n_rest` for the rest.

        A main cluster that fits in the other tiles' spare capacity gets no dedicated tiles.
        """
        load = F.ceil(F.col("size") / 1000)
        is_main = F.col("label") == F.col("main")
        main_load, rest_load = (
            F.sum(F.when(condition, load)) for condition in (is_main, ~is_main)
        )
        n_rest = F.ceil(rest_load / self.tile_texts)
        main_fits = main_load + rest_load <= n_rest * self.tile_texts
        # When there are few other texts, replicating them is cheap, so main tiles can be small.
        main_tile_size = F.greatest(rest_load / n_rest, F.lit(self.tile_texts / 10))
        n_main = F.when(main_fits, 0).otherwise(F.ceil(main_load / main_tile_size))
        tile_counts = members.groupBy("bucket").agg(
            n_main.alias("n_main"), n_rest.alias("n_rest")
        )
        return null_safe_join(members, tile_counts, ["bucket"])

    def _families(self, members: DataFrame, hot_members: DataFrame) -> DataFrame:
        """Assign a `family` to each node in a hot bucket or in a bucket that overlaps one.

        The `family` is the smallest bucket id in the node's connected component.
        """
        affected_buckets = (
            members.join(hot_members, "node", "left_semi").select("bucket").distinct()
        )
        affected_members = null_safe_join(
            members, affected_buckets, ["bucket"], "left_semi"
        )
        min_buckets = self.scratch.store(
            affected_members.groupBy(*_NODE_COLUMNS).agg(
                F.min("bucket").alias("family")
            )
        )
        overlaps = affected_members.join(min_buckets.select("node", "family"), "node")
        edges = overlaps.selectExpr("bucket AS node", "family AS other").distinct()
        return self.scratch.store(
            replace_with_roots(
                min_buckets, find_component_roots(edges, self.scratch), "family"
            )
        )

    def _regrouped(self, members: DataFrame, families: DataFrame) -> DataFrame:
        """Replace the buckets fully contained in a family with that family's cheapest grouping."""
        with_family = members.join(families.select("node", "family"), "node", "left")
        single_family_expr = "IF(count(family) = count(*) AND min(family) = max(family), min(family), NULL)"
        bucket_families = with_family.groupBy("bucket").agg(
            F.expr(single_family_expr).alias("family")
        )
        band_members = self.scratch.store(
            null_safe_join(members, bucket_families, ["bucket"])
        )

        by_family = families.withColumns(
            {"bucket": F.xxhash64("family"), "way": F.lit("whole")}
        )
        by_prefix = self._by_prefixes(families).withColumn("way", F.lit("prefixes"))
        alternatives = filter_mixed_buckets(
            self.scratch.store(by_family.unionByName(by_prefix))
        ).drop("n_nodes")
        by_band = band_members.filter(F.isnotnull("family")).withColumn(
            "way", F.lit("bands")
        )
        candidates = self.scratch.store(
            by_band.unionByName(self._with_tile_counts(alternatives))
        )

        def estimate_cost(strategy: str) -> Column:
            replicated_units = F.when(
                F.col("way") == strategy, F.col("size") * F.size(_partner_tiles())
            ).otherwise(0)
            return F.struct(
                F.sum(replicated_units).alias("units"), F.lit(strategy).alias("way")
            )

        best_strategy = F.array_min(F.array(*map(estimate_cost, GROUPINGS)))[
            "way"
        ].alias("way")
        family_strategies = candidates.groupBy("family").agg(best_strategy)
        regrouped = null_safe_join(
            candidates, family_strategies, ["family", "way"], "left_semi"
        ).drop("way")
        return band_members.filter(F.isnull("family")).unionByName(regrouped)

    def _by_prefixes(self, families: DataFrame) -> DataFrame:
        """Bucket each node by every unit that could be the rarest one it shares with a match.

        Any rarer units are then unshared and counted in `own`. Units that occur in the same set of
        nodes, such as the shingles around a filled-in template word, share a bucket keyed by a hash
        of that set.
        """
        units = self.units_of(families.select("node", "family"))
        unit_stats = units.groupBy("family", "unit").agg(
            F.count("*").alias("n_holders"),
            F.bit_xor(F.xxhash64("node")).alias("bucket"),
        )
        shared_units = null_safe_join(
            units, unit_stats.filter("n_holders > 1"), ["family", "unit"]
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("n_holders"), "bucket"
        )
        unit_counts = shared_units.groupBy("node", "n_holders", "bucket").count()
        cumulative_counts = unit_counts.select(
            "node", "bucket", F.sum("count").over(frequency_window).alias("rest")
        )
        members = families.join(cumulative_counts, "node").filter(
            F.expr("rest / size") >= self.threshold
        )
        with_unshared_counts = members.withColumn("own", F.expr("size - rest")).drop(
            "rest"
        )
        return filter_by_similarity_bound(
            self.scratch.store(with_unshared_counts), self.threshold
        )


def _is_in_main_class() -> Column:
    return F.expr("label = main AND n_main > 0")


def _partner_tiles() -> Column:
    """Return the ids of the tiles that a member's tile is paired with."""
    return F.sequence(
        F.when(_is_in_main_class(), 0).otherwise(-F.col("n_main")), F.col("n_rest") - 1
    )
