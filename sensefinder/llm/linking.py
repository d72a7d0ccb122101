"""Near-duplicate clustering for any content type, from hash buckets to verified links and clusters.

Candidate pairs are never materialized as rows, because one near-duplicate group may hold much of the data:

1. Exact duplicates collapse into one *node* with a copy count. The nodes' buckets are refined to likely near
   duplicates (:mod:`sensefinder.llm.bucket_refinement`).
2. Each node that shares a bucket is assigned to the largest such bucket, its *home bucket*. The home buckets
   of a large near-duplicate group are merged, and home buckets are split into *blocks* of bounded size.
3. In a home bucket with several blocks, every node is compared with one centre. Nodes so close to it that any
   two must be linked form a *clique*, which gets its own blocks. Its links are counted without comparisons.
4. Two blocks with nodes in a common bucket form a *tile*, as does a block with itself, unless both belong to
   the same clique. A pair of nodes appears in at most one tile, however many buckets it shares.
5. A task verifies a tile with one matrix product. It emits one row per linked node, with the node's link
   count and the root of its connected component within the tile.
6. The connected components of those rows and of the cliques are the final clusters.

The cost of a clique is linear in its size. Each group member outside the clique is still compared with all
the others, in equally sized tiles, so memory per task does not grow with the group.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.bucket_refinement import SignatureSpec, refine_buckets
from sensefinder.llm.frames import phases
from sensefinder.operators.distribution import broadcast_if_small, lookup_join
from sensefinder.operators.graphs import connected_components
from sensefinder.sources.workspace import materialize_as_table

SKETCH_SCHEMA = "id bigint, digest binary, load double, buckets array<bigint>, probes array<bigint>, signature array<bigint>"

# A node is keyed by the smallest id among its copies and their digest, so the smallest node represents its cluster.
_NODE_TYPE = "struct<id: bigint, digest: binary>"

_COLLECT_MEMBERS_SQL = (
    "collect_list(struct(struct(id, digest) AS node, copies, content)) AS members"
)

# A bucket is merged into a large home bucket if at least this fraction of its nodes are assigned there.
_HOME_MERGE_SHARE = 0.25

# A node must clear the clique threshold by this margin, so that rounding errors cannot create a false link.
CLIQUE_MARGIN = 1e-9


class Similarity(Protocol):
    """Similarity test that decides whether the contents of two nodes are linked."""

    def linked(self, contents: pa.Array, left: slice, right: slice) -> np.ndarray:
        """Return a boolean matrix of the linked pairs between the ``left`` and ``right`` blocks."""

    def centre(self, contents: pa.Array) -> Any:
        """Return the centre of a block. A poor choice affects performance but never loses a link."""

    def in_clique(self, contents: pa.Array, centre: Any) -> np.ndarray:
        """Return a mask of the contents so close to the centre that any two of them are linked."""


def cluster_similar_items(
    items: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    signature: SignatureSpec,
) -> DataFrame:
    """Cluster near duplicates and return ``id, digest, class_id, n_links, kept`` for each distinct item.

    ``items`` has ``id, digest, content`` rows, where equal digests imply equal content. ``sketches`` has one
    ``SKETCH_SCHEMA`` row per item: the fraction of a block that it fills, the buckets that it belongs to, extra
    buckets that it only probes, and its ``signature``. An item without buckets is never linked, even to its exact
    duplicates. Nor is an item with a null id, whose ``class_id`` is null. A cluster's ``class_id`` is its smallest
    id, and the item with that id is kept, with ties broken by the smallest digest.
    """
    with phases(items.sparkSession) as materialize_result:
        sketches, is_linkable = materialize_as_table(sketches), F.expr(
            "id IS NOT NULL AND size(buckets) > 0"
        )
        sketch_aggs = [
            F.first(name).alias(name)
            for name in ("load", "buckets", "probes", "signature")
        ]
        nodes = materialize_as_table(
            sketches.filter(is_linkable)
            .dropDuplicates(["id", "digest"])
            .groupBy("digest")
            .agg(F.expr("min(id) AS id"), F.expr("count(*) AS copies"), *sketch_aggs)
        )
        bucketed_nodes = _merge_home_buckets(_assign_home_buckets(nodes, signature))
        cliques = _assign_cliques(items, bucketed_nodes, similarity)
        nodes_with_cliques = bucketed_nodes.join(
            broadcast_if_small(cliques.select("node.digest", "clique")),
            "digest",
            "left",
        )
        block_assignments = _assign_blocks(
            nodes_with_cliques.withColumn("home", F.xxhash64("home", "clique"))
        )
        tile_links = _verify_tiles(
            items, block_assignments, _build_tiles(block_assignments), similarity
        )
        duplicate_links = nodes.selectExpr(
            "struct(id, digest) AS node", "node AS root", "copies - 1 AS links"
        )
        all_links = tile_links.unionByName(_clique_links(cliques)).unionByName(
            duplicate_links.filter("links > 0")
        )
        clusters = _resolve_components(all_links).selectExpr(
            "node.digest AS linkable", "leader", "n_links"
        )

        distinct_items = sketches.select(
            "id", "digest", F.when(is_linkable, F.col("digest")).alias("linkable")
        ).distinct()
        return materialize_result(
            lookup_join(distinct_items, clusters, ["linkable"], "left").selectExpr(
                "id",
                "digest",
                "coalesce(leader.id, id) AS class_id",
                "coalesce(n_links, 0) AS n_links",
                "leader IS NULL OR (leader.id = id AND leader.digest = digest) AS kept",
            )
        )


def _assign_home_buckets(nodes: DataFrame, signature: SignatureSpec) -> DataFrame:
    """Assign each node that shares a bucket to the largest such bucket.

    Returns ``id, digest, copies, load, home, home_size, shared``, where ``shared`` lists the shared buckets.
    """
    node_cols = ["id", "digest", "copies", "load"]
    postings = nodes.selectExpr(
        "digest", "buckets", "posexplode(concat(buckets, probes)) AS (place, bucket)"
    )
    postings = postings.selectExpr(
        "digest", "bucket", "place < size(buckets) AS resident"
    )
    return materialize_as_table(
        refine_buckets(postings, nodes.select(*node_cols, "signature"), signature)
        .groupBy(*node_cols)
        .agg(
            F.expr("max(struct(size, bucket)).bucket AS home"),
            F.expr("max(size) AS home_size"),
            F.expr("collect_set(struct(bucket, size, resident)) AS shared"),
        )
    )


def _merge_home_buckets(nodes: DataFrame) -> DataFrame:
    """Reassign members of a large group that missed its largest bucket to the group's home bucket."""
    postings = nodes.filter("home_size * load > 1").selectExpr(
        "home", "home_size", "inline(shared)"
    )
    merge_targets = (
        postings.groupBy("bucket", "size", "home", "home_size")
        .count()
        .filter(f"bucket <> home AND count >= {_HOME_MERGE_SHARE} * size")
        .groupBy("bucket")
        .agg(F.expr("max(struct(home_size, home)).home"))
    )
    nodes_with_targets = lookup_join(
        nodes,
        materialize_as_table(merge_targets.toDF("home", "larger")),
        ["home"],
        "left",
    )
    return nodes_with_targets.withColumn("home", F.coalesce("larger", "home")).drop(
        "larger", "home_size"
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Hash-partition each home bucket, adding the partition index ``part`` and its ``block`` id.

    The partition count ``parts`` is null for a home bucket that fits in one block.
    """
    part_counts = materialize_as_table(
        nodes.groupBy("home")
        .agg(F.expr("ceil(sum(load)) AS parts"))
        .filter("parts > 1")
    )
    part = F.expr("pmod(xxhash64(digest), coalesce(parts, 1))")
    return lookup_join(nodes, part_counts, ["home"], "left").withColumns(
        {"part": part, "block": F.xxhash64("home", part)}
    )


def _join_contents(nodes: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Join nodes to their content, returning ``id, digest, copies, content`` and the given ``columns``.

    A small set of nodes is broadcast, so the content of other items is not shuffled.
    """
    node_lookup = broadcast_if_small(nodes.select("id", "digest", "copies", *columns))
    return items.join(node_lookup, ["id", "digest"]).dropDuplicates(["digest"])


def _assign_cliques(
    items: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, copies, clique`` for nodes near their home bucket's centre, computed from its first block."""
    multi_block_nodes = _assign_blocks(nodes).filter("parts > 1")
    contents = materialize_as_table(
        _join_contents(multi_block_nodes, items, "home", "parts", "part")
    )
    blocks = contents.groupBy("home", "part").agg(
        F.expr("max(parts) AS parts"), F.expr(_COLLECT_MEMBERS_SQL)
    )
    centres = (
        blocks.filter("part = 0")
        .mapInArrow(
            partial(_find_centres, similarity),
            "home bigint, parts bigint, centre binary",
        )
        .selectExpr("home", "explode(sequence(0, parts - 1)) AS part", "centre")
    )
    blocks_with_centres = blocks.join(centres.hint("merge"), ["home", "part"])
    schema = f"node {_NODE_TYPE}, copies bigint, clique bigint"
    return materialize_as_table(
        blocks_with_centres.mapInArrow(partial(_find_cliques, similarity), schema)
    )


def _find_centres(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centres = [
            pickle.dumps(similarity.centre(block.values.field("content")))
            for block in batch["members"]
        ]
        yield batch.select(["home", "parts"]).append_column(
            "centre", pa.array(centres, pa.binary())
        )


def _find_cliques(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for home, block, centre in zip(
            batch["home"], batch["members"], batch["centre"]
        ):
            nodes, copies, contents = block.values.flatten()
            clique_mask = similarity.in_clique(contents, pickle.loads(centre.as_py()))
            columns = {
                "node": nodes,
                "copies": copies,
                "clique": pa.repeat(home, len(nodes)),
            }
            yield pa.record_batch(columns).filter(clique_mask)


def _clique_links(cliques: DataFrame) -> DataFrame:
    """Return ``node, root, links`` for clique members, each linked to every copy of every other member."""
    totals = cliques.groupBy("clique").agg(
        F.expr("min(node) AS root"), F.expr("sum(copies) AS total")
    )
    members_with_totals = lookup_join(cliques, materialize_as_table(totals), ["clique"])
    return members_with_totals.selectExpr("node", "root", "total - copies AS links")


def _build_tiles(placed: DataFrame) -> DataFrame:
    """Return ``tile, block`` rows listing the one or two blocks of each tile.

    Each bucket's largest clique is excluded from one side of the self-join, so its block pairs are never generated.
    """
    postings = placed.selectExpr("block", "clique", "inline(shared)")
    largest_cliques = (
        postings.filter("clique IS NOT NULL")
        .groupBy("bucket")
        .agg(F.mode("clique").alias("clique"))
    )
    bucket_blocks = postings.groupBy("bucket", "block", "clique").agg(
        F.expr("max(resident) AS resident")
    )
    remaining_blocks = bucket_blocks.join(
        broadcast_if_small(materialize_as_table(largest_cliques)),
        ["bucket", "clique"],
        "left_anti",
    )
    other_blocks = remaining_blocks.selectExpr(
        "bucket",
        "block AS other",
        "clique AS other_clique",
        "resident AS other_resident",
    )
    needs_verification = (
        "(resident OR other_resident) AND (clique = other_clique) IS NOT TRUE"
    )
    block_pairs = bucket_blocks.join(other_blocks, "bucket").filter(needs_verification)
    tiles = block_pairs.selectExpr(
        "least(block, other) AS low", "greatest(block, other) AS high"
    ).distinct()
    return tiles.selectExpr(
        "struct(low, high) AS tile",
        "explode(array_distinct(array(low, high))) AS block",
    )


def _verify_tiles(
    items: DataFrame, placed: DataFrame, tiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify candidate pairs and return one ``node, root, links`` row per linked node per tile."""
    blocks = (
        _join_contents(placed, items, "block")
        .groupBy("block")
        .agg(F.expr(_COLLECT_MEMBERS_SQL))
    )
    tile_members = (
        blocks.join(tiles, "block").groupBy("tile").agg(F.collect_list("members"))
    )
    schema = f"node {_NODE_TYPE}, root {_NODE_TYPE}, links bigint"
    return tile_members.drop("tile").mapInArrow(
        partial(_verify_batches, similarity), schema
    )


def _verify_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.concat_batches(
            [_verify_tile(similarity, blocks.values) for blocks in batch[0]]
        )


def _verify_tile(similarity: Similarity, blocks: pa.ListArray) -> pa.RecordBatch:
    tile = blocks.flatten()
    left = slice(0, len(blocks[0]))
    right = slice(-len(blocks[-1]), None)
    nodes = tile.field("node")
    copies = tile.field("copies").to_numpy()
    adjacency = (
        similarity.linked(tile.field("content"), left, right)
        if len(tile) > 1
        else np.zeros((1, 1), bool)
    )
    if len(blocks) == 1:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency

    # Find connected components by min-label propagation with pointer jumping, until the roots converge.
    sort_order = pc.sort_indices(
        nodes, [("id", "ascending"), ("digest", "ascending")]
    ).to_numpy()
    roots = np.argsort(sort_order).astype(np.int32)
    prev_roots = None
    while link_counts.any() and not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        roots[left] = np.minimum(
            roots[left], np.where(adjacency, roots[right], len(tile)).min(axis=1)
        )
        roots[right] = np.minimum(
            roots[right], np.where(adjacency, roots[left, None], len(tile)).min(axis=0)
        )
        roots = roots[sort_order[roots]]
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(sort_order[roots]), "links": link_counts}
    ).filter(link_counts > 0)


def _resolve_components(found: DataFrame) -> DataFrame:
    """Merge local components into clusters and return ``node, n_links, leader``.

    Most clusters fit in one tile, so only the roots of the remaining ones need connecting.
    """
    agg_exprs = [
        "sum(links) AS n_links",
        "min(root) AS root",
        "array_distinct(collect_list(root)) AS roots",
    ]
    nodes = materialize_as_table(found.groupBy("node").agg(*map(F.expr, agg_exprs)))
    components = connected_components(
        nodes.selectExpr("root AS source", "explode(roots) AS target")
    )
    root_components = materialize_as_table(
        components.selectExpr("node AS root", "component")
    )
    return lookup_join(nodes, root_components, ["root"], "left").selectExpr(
        "node", "n_links", "coalesce(component, root) AS leader"
    )
