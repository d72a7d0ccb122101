"""Iterative graph algorithms. Each iteration is a few joins and aggregations; checkpoints truncate the lineage.

Edges are ``source, target`` rows. A node's edges are only aggregated, never collected into an
adjacency list, so there is no limit on node degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.operators.distribution import broadcast_if_few_rows, lookup_join
from sensefinder.sources.workspace import materialize, materialize_as_table

EDGES_PER_SALT = 200_000
_EDGES_PER_TASK = 2_000_000
_MAX_PATH_LENGTH = 2**31 - 1
_POOL_NODE_ID = -1
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for every node with an edge. The component ID is its lowest node ID.

    Each iteration draws a new random node order and contracts every node into the minimum of its two-hop
    neighborhood (Łącki, Mirrokni and Włodarczyk, 2018). The number of iterations is logarithmic.
    """
    edges = materialize(_to_undirected(edges))
    max_nodes = max_remaining = 2 * edges.count()
    contractions = []
    while max_remaining or not contractions:
        contraction = _label_by_two_hop_minimum(
            edges, max_remaining, seed=len(contractions)
        )
        contractions.append(contraction)
        for endpoint in ("source", "target"):
            relabeled = lookup_join(
                edges,
                contraction.toDF(endpoint, "label"),
                [endpoint],
                table_rows=max_remaining,
            )
            edges = relabeled.drop(endpoint).withColumnRenamed("label", endpoint)
        edges = materialize(_to_undirected(edges))
        max_remaining = 2 * edges.count()

    # A later iteration can reuse a label, so components are also keyed by the iteration that completed them.
    members = contractions[-1].withColumn("level", F.lit(len(contractions) - 1))
    for level, contraction in reversed(list(enumerate(contractions[:-1]))):
        merged = lookup_join(
            contraction,
            members.toDF("label", "root", "level"),
            ["label"],
            "left",
            max_nodes,
        )
        members = materialize(
            merged.selectExpr(
                "node",
                "coalesce(root, label) AS label",
                f"coalesce(level, {level}) AS level",
            )
        )
    components = members.groupBy("level", "label").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return lookup_join(
        members, components, ["level", "label"], table_rows=max_nodes
    ).select("node", "component", "size")


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("source <> target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _label_by_two_hop_minimum(edges: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    """Return ``node, label``, where the label is the node within two hops that has the lowest hash for ``seed``."""
    neighbors = edges.selectExpr(
        "stack(4, source, target, target, source, source, source, target, target) AS (node, label)"
    )
    min_label = F.expr(f"min_by(label, xxhash64(label, {seed})) AS label")
    one_hop = neighbors.groupBy("node").agg(min_label).toDF("via", "label")
    return materialize(
        lookup_join(
            neighbors.toDF("node", "via"), one_hop, ["via"], table_rows=max_nodes
        )
        .groupBy("node")
        .agg(min_label)
    )


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each chain to its final target and return ``source, target, hops``.

    Expects at most one pointer per source. A source whose chain leads into a cycle gets a null target.
    Uses pointer jumping, so each iteration doubles the path length covered.
    """
    flagged = lookup_join(
        pointers,
        pointers.selectExpr("source AS target", "true AS open"),
        ["target"],
        "left",
    )
    paths = materialize(flagged.selectExpr("source", "target", "1L AS hops", "open"))
    num_paths, num_unresolved = paths.selectExpr("count(*)", "count(open)").first()
    while num_unresolved:
        successors = paths.selectExpr(
            "source AS target", "target AS beyond", "hops AS further", "open"
        )
        paths = materialize(
            lookup_join(
                paths.drop("open"), successors, ["target"], "left", num_paths
            ).selectExpr(
                "source",
                "coalesce(beyond, target) AS target",
                "hops + coalesce(further, 0) AS hops",
                "open",
            )
        )
        prev_unresolved = num_unresolved
        num_unresolved = paths.filter("open").count()
        if num_unresolved == prev_unresolved:
            # Only chains that lead into cycles remain: any other would have resolved at least one more source.
            break
    return paths.selectExpr(
        "source", "IF(open, NULL, target) AS target", "IF(open, NULL, hops) AS hops"
    )


def with_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``out_degree`` and ``in_degree`` to a DataFrame with a ``node`` column."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(leaves) AS out_degree"),
        F.expr("count_if(NOT leaves) AS in_degree"),
    )
    return nodes.join(degrees, "node", "left").fillna(0, ["out_degree", "in_degree"])


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the nodes with their degrees and PageRank ``score``. Node IDs must be non-negative.

    A dangling node (no outgoing edges) distributes its score evenly across all nodes. The share that
    every node receives is modeled as the score of a virtual pool node, so each iteration is a single
    join and sum with no global aggregate to wait for.
    """
    nodes = materialize(with_degrees(nodes, edges))
    num_nodes = max(nodes.count(), 1)

    def add_pool_flows(flows: DataFrame) -> DataFrame:
        """Also route each flow into a dangling node to the pool, for distribution in the next iteration."""
        pool_cols = {
            "target": F.lit(_POOL_NODE_ID),
            "out_degree": F.lit(num_nodes),
            "amount": F.col("amount") * damping / num_nodes,
        }
        return flows.unionByName(flows.filter("out_degree = 0").withColumns(pool_cols))

    def aggregate_scores(flows: DataFrame) -> DataFrame:
        score = F.expr(
            f"sum(amount) + IF(target = {_POOL_NODE_ID}, {(1 - damping) / num_nodes}D, 0D) AS score"
        )
        return flows.groupBy("target", "out_degree").agg(score)

    # Partition the links once, salting those of high-degree nodes. The zero-weight self-loop
    # keeps the pool node present when there are no dangling nodes.
    pool = nodes.sparkSession.range(1).selectExpr(
        f"{_POOL_NODE_ID}L AS target", f"{num_nodes}L AS out_degree", "0D AS amount"
    )
    all_targets = nodes.selectExpr(
        "node AS target", "out_degree", "1D AS amount"
    ).union(pool)
    enriched_edges = edges
    for endpoint, degree_col in [("source", "width"), ("target", "out_degree")]:
        enriched_edges = lookup_join(
            enriched_edges,
            nodes.select("node", "out_degree").toDF(endpoint, degree_col),
            [endpoint],
            table_rows=num_nodes,
        )
    links = add_pool_flows(
        enriched_edges.withColumn("amount", damping / F.col("width")).unionByName(
            all_targets.withColumns(
                {"source": F.lit(_POOL_NODE_ID), "width": F.lit(num_nodes)}
            )
        )
    )
    salt = F.expr(f"pmod(hash(target), width DIV {EDGES_PER_SALT} + 1) AS salt")
    links = links.groupBy("source", salt, "target", "out_degree").agg(
        F.expr("sum(amount) AS share")
    )
    num_tasks = max(
        (edges.count() + num_nodes) // _EDGES_PER_TASK,
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    links = links.repartition(num_tasks, "source", "salt").persist()
    try:
        scores = aggregate_scores(
            add_pool_flows(
                all_targets.withColumn("amount", F.col("amount") / num_nodes)
            )
        )
        for iteration in range(1, iterations + 1):
            all_salts = f"explode(sequence(0, out_degree DIV {EDGES_PER_SALT})) AS salt"
            salted_scores = broadcast_if_few_rows(
                scores.selectExpr("target AS source", all_salts, "score"), num_nodes
            )
            scores = aggregate_scores(
                links.join(salted_scores, ["source", "salt"]).withColumn(
                    "amount", F.expr("score * share")
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        links.unpersist()
    return nodes.join(scores.selectExpr("target AS node", "score"), "node")


def with_topological_layers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``layer``: the round in which a node is removed when repeatedly removing all nodes with in-degree zero.

    The layer is null for nodes in or downstream of a cycle. A node is removed one round after its last
    predecessor, so each row ``source, target, delay, earliest`` encodes the constraint ``layer(target) >=
    max(earliest, layer(source) + delay)``. A node with at most one remaining predecessor is substituted into
    the constraints that depend on it, so each iteration halves a chain instead of shortening it by one edge.
    """
    constraints = edges.selectExpr("source", "target", "1L AS delay", "1L AS earliest")
    constraints = constraints.union(nodes.selectExpr("NULL", "node", "NULL", "1L"))
    prev_resolved = None
    while True:
        reducible = materialize(
            constraints.groupBy(F.expr("target AS node"))
            .agg(
                F.expr("min(source) AS last_source"),
                F.expr("min(source) <=> max(source) AS simple"),
                F.expr("max(delay) AS wait"),
                F.expr("max(earliest) AS layer"),
            )
            .filter("simple")
        )
        num_reducible, num_resolved = reducible.selectExpr(
            "count(*)", "count_if(last_source IS NULL)"
        ).first()
        if num_resolved == prev_resolved:
            return nodes.join(
                reducible.filter("last_source IS NULL").select("node", "layer"),
                "node",
                "left",
            )
        prev_resolved = num_resolved
        substituted = lookup_join(
            constraints,
            reducible.withColumnRenamed("node", "source"),
            ["source"],
            "left",
            num_reducible,
        ).selectExpr(
            "IF(simple, last_source, source) AS source",
            "target",
            f"IF(simple, IF(last_source IS NULL, NULL, least(wait + delay, {_MAX_PATH_LENGTH})), delay) AS delay",
            "greatest(earliest, layer + delay) AS earliest",
        )
        tightest_bounds = [
            F.expr("max(delay) AS delay"),
            F.expr("max(earliest) AS earliest"),
        ]
        constraints = materialize_as_table(
            substituted.groupBy("source", "target").agg(*tightest_bounds)
        )
