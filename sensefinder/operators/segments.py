"""NumPy routines that run on executors over a subset of an index's vectors.

A vector is an ``entry_id`` with its ``features`` and their ``counts``. Everything else can be derived from these
and the model's feature table, so it is computed here instead of being stored or shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_TABLE = 2**18


class FeatureLookup(NamedTuple):
    """Arrays indexed by feature id: ``idf``, bitmask ``bits``, and ``turn``, the rank by descending ``df``."""

    idf: np.ndarray
    bits: np.ndarray
    turn: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, tie_order: str) -> FeatureLookup:
        """Build from ``feature, df, idf, bits`` rows. Ties on ``df`` are sorted by feature id in ``tie_order``."""
        table = table.sort_by([("df", "descending"), ("feature", tie_order)])
        feature_ids = table["feature"].to_numpy()
        ranks = np.zeros(feature_ids.max(initial=-1) + 1, np.int64)
        ranks[feature_ids] = np.arange(len(feature_ids))
        return cls(
            table["idf"].to_numpy()[ranks], table["bits"].to_numpy()[ranks], ranks
        )


class _FlatVectors:
    """Flattened vectors, each sorted from most to least frequent feature. ``owner`` is each element's row index."""

    def __init__(self, rows: pa.Table, known: FeatureLookup) -> None:
        features, counts = (
            rows[name].combine_chunks() for name in ("features", "counts")
        )
        self.sizes = features.value_lengths().to_numpy()
        self.owner = np.repeat(np.arange(len(rows)), self.sizes)
        features = features.flatten().to_numpy()
        counts = counts.flatten().to_numpy()
        self.norms = np.sqrt(
            np.bincount(self.owner, (known.idf[features] * counts) ** 2, len(rows))
        )
        order = np.argsort(self.owner << 32 | known.turn[features], kind="stable")
        self.features = features[order]
        self.counts = counts[order]


def invert(rows: pa.Table, known: FeatureLookup) -> Iterator[pa.Table]:
    """Yield the postings of one ``segment``, sorted by feature and then by descending scale (``top_tf / norm``).

    Each posting has its entry's ``norm`` and ``top_tf``, the bitmask (``mask``) and L2 norm (``tail``) of the entry's
    more frequent features, its position in the posting list (``place``) and its number among duplicate vectors
    (``copy``).
    """
    rows = rows.filter(pc.greater(pc.list_value_length(rows["features"]), 0)).sort_by(
        "entry_id"
    )
    if not len(rows):
        return
    vectors = _FlatVectors(rows, known)
    row_indices = vectors.owner
    features = vectors.features
    counts = vectors.counts
    offsets = np.cumsum(vectors.sizes) - vectors.sizes
    norms = np.where(vectors.norms > 0, vectors.norms, 1.0)
    weights = known.idf[features] * counts / norms[row_indices]
    vector_positions = _positions_within_group([row_indices])
    tail_norms = np.sqrt(_segmented_scan(np.add, weights**2, vector_positions))
    masks = _segmented_scan(np.bitwise_or, known.bits[features], vector_positions)
    max_counts = np.maximum.reduceat(counts * (weights > 0), offsets)

    hashes = np.add.reduceat(
        _mix_hash(features.astype(np.int64) << 32 | counts), offsets
    )
    scale_order = np.lexsort((hashes, norms, -max_counts / norms))
    scale_ranks = np.argsort(scale_order)
    duplicate_numbers = (
        _positions_within_group([norms[scale_order], hashes[scale_order]])[scale_ranks]
        + 1
    )
    entry_columns = {"norm": norms, "top_tf": max_counts, "copy": duplicate_numbers}
    entries = pa.table(
        {"segment": rows["segment"], "entry_id": rows["entry_id"], **entry_columns}
    )

    posting_order = np.argsort(
        features.astype(np.int64) << 32 | scale_ranks[row_indices]
    )
    list_positions = _positions_within_group([features[posting_order]]) + 1
    for start in range(0, len(posting_order), _ROWS_PER_TABLE):
        batch_indices = posting_order[start : start + _ROWS_PER_TABLE]
        postings = entries.take(row_indices[batch_indices]).append_column(
            "place", [list_positions[start : start + len(batch_indices)]]
        )
        for name, values in {
            "feature": features,
            "tf": counts,
            "mask": masks,
            "tail": tail_norms,
        }.items():
            postings = postings.append_column(name, [values[batch_indices]])
        yield postings


def rebuild_vectors(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Rebuild vectors from ``entry_id, feature, tf`` rows, which must include all postings of each entry."""
    if batches := list(tables):
        by_entry = (
            pa.concat_tables(batches)
            .sort_by("feature")
            .group_by("entry_id", use_threads=False)
        )
        vectors = by_entry.aggregate([("feature", "list"), ("tf", "list")])
        yield vectors.select(["entry_id", "feature_list", "tf_list"]).rename_columns(
            ["entry_id", "features", "counts"]
        )


def pack_rarest_first(
    rows: pa.Table, known: FeatureLookup, query_features: np.ndarray
) -> pa.Table:
    """Return ``entry_id, features, weights, norm`` restricted to ``query_features``, with raw counts as weights.

    The norm is 0 if no weighted feature was dropped, since :func:`restore_weights` can then recompute it.
    """
    vectors = _FlatVectors(rows, known)
    has_weight = known.idf[vectors.features] > 0
    is_queried = np.isin(vectors.features, query_features)
    selected_indices = np.flatnonzero(has_weight & is_queried)[::-1]
    sizes, dropped_counts = (
        np.bincount(vectors.owner[selector], minlength=len(rows))
        for selector in (selected_indices, has_weight & ~is_queried)
    )
    non_empty_rows = np.flatnonzero(sizes)[::-1].copy()
    offsets = np.append(0, np.cumsum(sizes[non_empty_rows]))
    return pa.table(
        {
            "entry_id": rows["entry_id"].take(non_empty_rows),
            "features": pa.ListArray.from_arrays(
                offsets, vectors.features[selected_indices].astype(np.int64)
            ),
            "weights": pa.ListArray.from_arrays(
                offsets, vectors.counts[selected_indices].astype(np.float64)
            ),
            "norm": (vectors.norms * (dropped_counts > 0))[non_empty_rows],
        }
    )


def restore_weights(rows: pa.Table, known: FeatureLookup) -> pa.Table:
    """Restore the weights and norms of :func:`pack_rarest_first` rows. Rows with a ``query_id`` already have them."""
    features = rows["features"].combine_chunks()
    norms = rows["norm"].to_numpy()
    sizes = features.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(rows)), sizes)
    weights = rows["weights"].combine_chunks().flatten().to_numpy().copy()
    is_raw_count = rows["query_id"].is_null().to_numpy()[row_indices]
    weights[is_raw_count] *= known.idf[features.flatten().to_numpy()[is_raw_count]]
    norms = np.where(
        norms > 0, norms, np.sqrt(np.bincount(row_indices, weights**2, len(rows)))
    )
    weight_lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), weights)
    return (
        rows.drop_columns(["weights", "norm"])
        .append_column("weights", weight_lists)
        .append_column("norm", [norms])
    )


def _positions_within_group(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's zero-based position among the rows with the same keys. The input must be sorted."""
    indices = np.arange(len(keys[0]), dtype=np.int32)
    is_group_start = np.append(
        True, np.any([key[1:] != key[:-1] for key in keys], axis=0)
    )
    return indices - np.maximum.accumulate(indices * is_group_start)


def _segmented_scan(
    combine: np.ufunc, values: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute an exclusive prefix scan per group by recursive doubling, given each value's position in its group."""
    totals = np.roll(values, 1) * (positions > 0)
    step = 1
    pending = np.arange(len(values))
    while len(pending := pending[positions[pending] > step]):
        totals[pending] = combine(totals[pending], totals[pending - step])
        step *= 2
    return totals


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)
