"""Test graph algorithms against reference implementations on graphs with long chains, cycles and hubs."""

import random
from itertools import count, pairwise

import pytest

from sensefinder.operators import graphs
from sensefinder.operators.distribution import BROADCAST_LIMIT_SETTING

NUM_NODES = 600


def random_edges(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    nodes = rng.sample(range(NUM_NODES), NUM_NODES)
    chain = nodes[:150]
    cycle = nodes[150:170]
    spokes = nodes[170:300]
    rest = nodes[300:]
    edges = {
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
        (chain[-1], cycle[0]),
        (chain[3], chain[90]),
        (cycle[5], rest[0]),
    }
    edges |= {(spokes[0], spoke) for spoke in spokes[1:]} | {
        tuple(rng.sample(rest, 2)) for _ in range(250)
    }
    return sorted(edges)


def make_graph(spark, edges):
    return spark.range(NUM_NODES).toDF("node"), spark.createDataFrame(
        edges, "source bigint, target bigint"
    )


def test_connected_components(spark):
    edges, components = random_edges(1), {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    result_df = graphs.connected_components(make_graph(spark, edges)[1])
    assert sorted(result_df.collect()) == sorted(
        (node, min(nodes), len(nodes)) for node, nodes in components.items()
    )


def test_follow_pointers(spark):
    pointers = {target: source for source, target in random_edges(2)} | {
        0: 0,
        1: 2,
        2: 1,
    }

    def find_root(node):
        for hops in range(NUM_NODES + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    df = graphs.follow_pointers(make_graph(spark, pointers.items())[1])
    assert {row.source: (row.target, row.hops) for row in df.collect()} == {
        node: find_root(node) for node in pointers
    }


def test_page_rank_with_salted_hub(spark, configure, monkeypatch):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 10)
    edges = random_edges(3)
    scores = [1 / NUM_NODES] * NUM_NODES
    adjacency = [
        [dst for src, dst in edges if src == node] or range(NUM_NODES)
        for node in range(NUM_NODES)
    ]
    for _ in range(4):
        prev_scores = scores
        scores = [0.15 / NUM_NODES] * NUM_NODES
        for node, neighbors in enumerate(adjacency):
            for dst in neighbors:
                scores[dst] += 0.85 * prev_scores[node] / len(neighbors)
    result_df = graphs.page_rank(*make_graph(spark, edges), iterations=4, damping=0.85)
    assert [row.score for row in result_df.orderBy("node").collect()] == pytest.approx(
        scores, rel=1e-9
    )


def test_topological_layers(spark):
    edges, remaining, layers = (
        random_edges(4),
        set(range(NUM_NODES)),
        dict.fromkeys(range(NUM_NODES)),
    )
    for layer in count(1):
        zero_in_degree = remaining - {
            target for source, target in edges if source in remaining
        }
        if not zero_in_degree:
            break
        layers.update(dict.fromkeys(zero_in_degree, layer))
        remaining -= zero_in_degree
    assert (
        dict(graphs.with_topological_layers(*make_graph(spark, edges)).collect())
        == layers
    )
