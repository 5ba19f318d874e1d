"""Near-duplicate document detection using a Chosen Path set-similarity join.

Implements CPSJoin (Christiani, Pagh and Sivertsen, ICDE 2018). Each tree starts with all documents
in its root. Each node samples one or two MinHash functions and assigns documents to child nodes by
MinHash value. Small nodes are compared exhaustively, large nodes are split recursively, and
independent trees are added until the target recall is reached.

Only ids and 128-bit sketches are shuffled through the trees. Text is fetched only for documents
with a candidate match, and each task emits one edge per document rather than all pairs.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillroll.cluster.scratch import Stage, stage
from tillroll.functions.nulls import all_not_null
from tillroll.llm import shingles
from tillroll.llm.chosen_paths import N_MINHASHES, ChosenPaths
from tillroll.llm.runtime import map_slices, workspace
from tillroll.operators.combine import union_by_name
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import HotKeys, lookup, repartition_for_fanout
from tillroll.operators.ranking import top_k_per_group

_MEMBER_COLUMNS = ("doc_id", "n_shingles", "low_bits", "high_bits")
# Depth assumed for the initial tree count. More trees are added if any tree exceeds it.
_TYPICAL_DEPTH = 4


def find_near_duplicates(
    docs: DataFrame, config: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents match if the Jaccard similarity of their word shingles meets the threshold, as verified
    on the full sets. Each connected component of matches is identified by its smallest id, and that
    document is marked ``kept``. Null and blank texts never match. Rows with a null id are dropped.
    Rows with the same id are all returned, and a match on any of their texts applies to that id.
    """
    texts = docs.filter(all_not_null("doc_id")).select(
        col("doc_id").cast("bigint"), "text"
    )
    with workspace(docs.sparkSession) as materialize:
        compute_sketches = functools.partial(shingles.sketch, config)
        sketches = materialize(
            map_slices(texts, compute_sketches, shingles.SKETCH_SCHEMA)
        )
        # Identical sets would share every node, so deduplicate them before building the trees.
        non_empty = sketches.filter(col("n_shingles") > 0)
        distinct_sets = materialize(
            top_k_per_group(non_empty, ["fingerprint"], 1, ["doc_id"])
        )
        clustered = distinct_sets.join(
            _find_components(
                _ChosenPathForest(texts, distinct_sets, config, materialize).links()
            ),
            "doc_id",
            "left",
        )
        component = coalesce("component", "doc_id")
        components = clustered.select("fingerprint", component.alias("component"))
        return stage(
            lookup(sketches, components, "fingerprint", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", col("doc_id") == col("component_id"))
        )


@dataclass(frozen=True)
class _ChosenPathForest:
    texts: DataFrame
    sets: DataFrame
    paths: ChosenPaths
    hold: Stage

    def links(self) -> DataFrame:
        """Return enough (``doc_id``, ``reached``) edges to connect all matching pairs."""
        leaves, dense = [], []
        n_trees = 0
        depth = min(_TYPICAL_DEPTH, self.paths.max_depth)
        while n_trees < (n_required := self.paths.trees_needed(depth)):
            leaves_by_level, new_dense = self._grow(n_trees, n_required)
            leaves = leaves + leaves_by_level
            dense = dense + new_dense
            n_trees = n_required
            depth = max(depth, len(leaves_by_level))
        edges = self._compare(union_by_name(leaves))
        return (
            union_by_name([edges, self._compare_dense(union_by_name(dense))])
            if dense
            else edges
        )

    def _grow(
        self, first_tree: int, end_tree: int
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Build trees and return the members of each level's leaves and of unsplittable nodes."""
        roots = explode(sequence(lit(first_tree), lit(end_tree - 1)))
        members = self._branch(self.sets.withColumn("node", roots))
        leaves, dense = [], []
        while True:
            sizes = members.groupBy("node").count()
            large_nodes = self.hold(
                sizes.filter(col("count") > self.paths.leaf_size).select("node")
            )
            if large_nodes.isEmpty():
                return [*leaves, members], dense
            filter_members = functools.partial(
                lookup, members, key="node", hot=HotKeys(members, "node")
            )
            leaves.append(filter_members(large_nodes, how="left_anti"))
            large_node_members = filter_members(large_nodes, how="left_semi")
            if len(leaves) == self.paths.max_depth:
                return leaves, [*dense, large_node_members]

            is_dense = (_mean_similarity() >= self.paths.dense_above).alias("is_dense")
            large_nodes = self.hold(large_node_members.groupBy("node").agg(is_dense))
            if not large_nodes.filter("is_dense").isEmpty():
                dense.append(
                    filter_members(large_nodes.filter("is_dense"), how="left_semi")
                )
            parents = filter_members(
                large_nodes.filter("NOT is_dense"), how="left_semi"
            ).select("doc_id", "node")
            members = self.hold(self._branch(parents.join(self.sets, "doc_id")))

    def _branch(self, parents: DataFrame) -> DataFrame:
        """Assign each document to child nodes using the MinHash functions sampled by its node."""

        def random_int(salt: str, upper_bound: int) -> Column:
            return pmod(
                xxhash64("node", lit(f"{salt} {self.paths.seed}")), lit(upper_bound)
            )

        has_second_branch = (
            random_int("branches", 2**30) < self.paths.second_branch * 2**30
        )
        first = random_int("first", N_MINHASHES)
        second = random_int("second", N_MINHASHES)
        hash_indices = when(has_second_branch, array(first, second)).otherwise(
            array(first)
        )
        width = shingles.MINHASH_BYTES
        minhash = substring("minhashes", col("pick").cast("int") * width + 1, width)
        branches = parents.select("*", posexplode(hash_indices).alias("branch", "pick"))
        return branches.select(
            *_MEMBER_COLUMNS, xxhash64("node", "branch", minhash).alias("node")
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        """Compare all pairs in each leaf: prefilter by sketch, then verify on the full sets."""
        leaves = members.groupBy("node").agg(
            collect_list(struct(*_MEMBER_COLUMNS)).alias("members")
        )
        leaves = leaves.filter(size("members") > 1).select("members")
        prefilter = functools.partial(shingles.screen, self.paths.sketch_distance)
        candidates = (
            map_slices(leaves, prefilter, "doc_ids array<bigint>")
            # Deduplicate candidate groups, since most appear in several trees.
            .distinct()
            .withColumn("group", unhex(md5(col("doc_ids").cast("string"))))
            .select("group", explode("doc_ids").alias("doc_id"))
        )
        candidate_texts = (
            repartition_for_fanout(self.texts.join(candidates, "doc_id"), "group")
            .groupBy("group")
            .agg(collect_list(struct("doc_id", "text")).alias("members"))
        )
        verify = functools.partial(shingles.confirm, self.paths)
        edges = map_slices(
            candidate_texts.select("members"), verify, "doc_id bigint, reached bigint"
        )
        return self.hold(edges.distinct())

    def _compare_dense(self, members: DataFrame) -> DataFrame:
        """Compare documents within large, dense nodes, one pair of blocks per task.

        Nodes that share documents are merged into one ``family``. Every member is first compared
        with a few anchor documents, which connects a near-duplicate cluster in linear time. Only
        documents outside the largest component are then compared with the entire family.
        """
        first_nodes = members.groupBy("doc_id").agg(F.min("node").alias("first_node"))
        node_edges = (
            members.join(first_nodes, "doc_id").select("node", "first_node").distinct()
        )
        node_components = connected_components(
            self.hold(node_edges), "node", "first_node"
        )
        families = self.hold(
            lookup(members, node_components, "node", "left")
            .select(*_MEMBER_COLUMNS, coalesce("component", "node").alias("family"))
            .distinct()
        )
        n_anchors = max(1, self.paths.leaf_size // 8)
        anchors = top_k_per_group(families, ["family"], n_anchors, [xxhash64("doc_id")])
        anchor_edges = self._compare(self._tiles(self.hold(anchors), families))

        clustered = self.hold(
            families.join(_find_components(anchor_edges), "doc_id", "left")
        )
        sizes = (
            clustered.filter(all_not_null("component"))
            .groupBy("family", "component")
            .count()
        )
        largest_components = self.hold(
            top_k_per_group(sizes, ["family"], 1, [desc("count"), "component"])
        )
        remaining = self.hold(
            lookup(clustered, largest_components, ["family", "component"], "left_anti")
        )
        return union_by_name(
            [anchor_edges, self._compare(self._tiles(remaining, families))]
        )

    def _tiles(self, subset: DataFrame, all_members: DataFrame) -> DataFrame:
        """Build leaf-sized nodes pairing each block of ``subset`` with each block of its family."""
        n_blocks = ceil(count("*") / (self.paths.leaf_size // 2))
        block_counts = self.hold(
            subset.groupBy("family")
            .agg(n_blocks.alias("row"))
            .join(all_members.groupBy("family").agg(n_blocks.alias("column")), "family")
        )
        return union_by_name(
            lookup(side.select(*_MEMBER_COLUMNS, "family"), block_counts, "family")
            .withColumn(hash_axis, pmod(F.hash("doc_id"), hash_axis))
            .withColumn(fanout_axis, explode(sequence(lit(0), col(fanout_axis) - 1)))
            .select(*_MEMBER_COLUMNS, xxhash64("family", "row", "column").alias("node"))
            for side, hash_axis, fanout_axis in [
                (subset, "row", "column"),
                (all_members, "column", "row"),
            ]
        )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, "doc_id", "reached").withColumnRenamed(
        "node", "doc_id"
    )


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity using only aggregates.

    With sketch bits encoded as 1 and -1, the expected product of two documents' bits equals their
    similarity. The square of a bit's group mean therefore estimates the mean over all pairs.
    """
    squares = (f"pow(2 * avg(getbit(low_bits, {bit})) - 1, 2)" for bit in range(64))
    return expr(f"({' + '.join(squares)}) / 64")
