"""Test that a dictionary self-join shuffles few bytes and compares few pairs without losing results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sensefinder import make_profile
from sensefinder.operators import list_scan

PROFILE = make_profile("vocab", [])


def make_skewed_cell(size: int) -> tuple[pa.Table, np.ndarray]:
    """Return vectors that all share their first feature but rarely another, and their pairwise similarity matrix."""
    rng = random.Random(1)
    rows = []
    dense = np.zeros((size, 400))
    for entry_id in range(size):
        features = [0, *sorted(rng.sample(range(1, 400), 4 if entry_id % 100 else 0))]
        weights = [rng.uniform(1, 2) for _ in features]
        norm = np.linalg.norm(weights)
        dense[entry_id, features] = np.array(weights) / norm
        vector = {"features": features, "weights": weights, "norm": norm, "places": [0]}
        rows.append(
            {
                "query_id": entry_id,
                "entry_id": entry_id,
                "top_n": 5,
                "floor": 0.5,
                **vector,
            }
        )
    return pa.Table.from_pylist(rows), dense @ dense.T


def test_skewed_posting_list_yields_top_pairs_with_few_comparisons(monkeypatch):
    vectors, scores = make_skewed_cell(2000)
    original_meet = list_scan._Cell.meet
    pair_counts = []

    def meet_spy(cell, probes, scanned, width):
        pair_counts.append(len(probes) * width)
        return original_meet(cell, probes, scanned, width)

    monkeypatch.setattr(list_scan._Cell, "meet", meet_spy)
    actual = sorted(
        zip(*list_scan.scan_top_pairs(vectors, 16, 1.0).to_pydict().values())
    )
    top_ids = np.argsort(-scores.round(9), kind="stable")[:, :5]
    expected = sorted(
        (i, j)
        for i, neighbors in enumerate(top_ids)
        for j in neighbors
        if scores[i, j] >= 0.5
    )
    assert [pair[:2] for pair in actual] == expected
    assert [pair[2] for pair in actual] == pytest.approx(
        [scores[pair] for pair in expected]
    )
    assert sum(pair_counts) < scores.size / 10


@pytest.mark.parametrize("tail_share", [0.1, 0.75])
def test_splitting_posting_list_preserves_approximate_results(monkeypatch, tail_share):
    vectors, _ = make_skewed_cell(1000)
    split_result = list_scan.scan_top_pairs(vectors, 16, tail_share)
    monkeypatch.setattr(list_scan, "PAIRS_PER_SPLIT_POSTING", 10**9)
    assert len(split_result) and split_result == list_scan.scan_top_pairs(
        vectors, 16, tail_share
    )
