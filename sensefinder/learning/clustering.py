"""Spherical k-means clustering of dictionary entries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from sensefinder.learning.kernels import SparseBatch, unit_rows
from sensefinder.learning.matrix import NotConverged, SparseRows
from sensefinder.learning.terms import leading_terms, term_coordinates
from sensefinder.operators.index import Index
from sensefinder.operators.model import Model
from sensefinder.sources.store import VersionedFolder

# An entry is misassigned if another centroid's cosine similarity exceeds its own centroid's by more than this.
MARGIN = 0.001


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments (``members``: ``entry_id, cluster, similarity``) and mean vectors (``centres``)."""

    model: Model
    members: DataFrame
    centres: np.ndarray

    def save(self, location: str) -> None:
        """Write each term's weight in every centroid, and each centroid's top terms."""
        with VersionedFolder(self.members.sparkSession, location).publish() as path:
            term_coordinates(self.model, self.centres).write.parquet(f"{path}/centres")
            leading_terms(self.model, self.centres, "cluster").write.parquet(
                f"{path}/leading_terms"
            )


def cluster_entries(
    index: Index,
    num_clusters: int,
    tolerance: float = 0.03,
    max_iterations: int = 100,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster a vocabulary index's non-zero vectors until the misassigned fraction is at most ``tolerance``.

    Raises :class:`NotConverged` if this takes more than ``max_iterations``.
    """
    matrix = SparseRows.pack(
        index.postings, "entry_id", index.model.profile.max_features
    )
    num_features = matrix.width
    rng = np.random.default_rng(seed)

    # Each iteration takes two sets of unit centroids: those that produced the assignments, and the resulting means.
    def compute_cluster_stats(
        batch: SparseBatch, centroid_sets: np.ndarray
    ) -> np.ndarray:
        assigned = batch.project(centroid_sets[0]).argmax(axis=0)
        similarities = batch.project(centroid_sets[1])
        nearest = similarities.argmax(axis=0)
        is_misassigned = (
            similarities.max(axis=0) - similarities[assigned, np.arange(batch.size)]
            > MARGIN
        )
        sums = np.bincount(
            nearest[batch.owners] * num_features + batch.features,
            batch.weights,
            num_clusters * num_features,
        )
        counts = [
            np.bincount(nearest, minlength=num_clusters),
            np.bincount(assigned, is_misassigned, num_clusters),
        ]
        return np.column_stack([sums.reshape(num_clusters, num_features), *counts])

    def assign_clusters(
        batch: SparseBatch, centroid_sets: np.ndarray
    ) -> list[np.ndarray]:
        assigned = batch.project(centroid_sets[0]).argmax(axis=0)
        return [
            assigned.astype(np.int32),
            batch.project(centroid_sets[1])[assigned, np.arange(batch.size)],
        ]

    prev_unit_centroids = unit_centroids = unit_rows(
        rng.standard_normal((num_clusters, num_features))
    )
    centroids = np.zeros_like(unit_centroids)
    can_check_convergence = False
    for _ in range(max_iterations):
        stats = matrix.total(
            np.stack([prev_unit_centroids, unit_centroids]),
            compute_cluster_stats,
            (num_clusters, num_features + 2),
        )
        sums, sizes, misassigned_counts = (
            stats[:, :num_features],
            stats[:, num_features],
            stats[:, num_features + 1],
        )
        if (
            can_check_convergence
            and misassigned_counts.sum() <= tolerance * sizes.sum()
        ):
            break
        prev_unit_centroids = unit_centroids
        centroids = sums / np.maximum(sizes, 1)[:, None]
        unit_centroids, can_check_convergence = _fill_empty_clusters(
            centroids, sizes, rng
        )
    else:
        raise NotConverged(
            f"the clusters were still moving after {max_iterations} passes"
        )
    assignments_df = matrix.map(
        np.stack([prev_unit_centroids, unit_rows(centroids)]),
        assign_clusters,
        "cluster int, similarity double",
    )
    return ClusteringResult(index.model, assignments_df, centroids)


def _fill_empty_clusters(
    centroids: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, bool]:
    """Reseed empty clusters by splitting the most dispersed. Return unit centroids and True if none were split."""
    unit_centroids = unit_rows(centroids)
    dispersion = 1 - np.linalg.norm(centroids, axis=1)
    split_candidates = [
        c for c in np.argsort(-sizes * dispersion) if sizes[c] and dispersion[c] > 1e-9
    ]
    splits = list(zip(np.flatnonzero(sizes == 0), split_candidates))
    for empty, source in splits:
        jitter = rng.standard_normal(centroids.shape[1]) * 1e-6
        jitter -= unit_centroids[source] * (jitter @ unit_centroids[source])
        unit_centroids[empty], unit_centroids[source] = (
            unit_centroids[source] + jitter,
            unit_centroids[source] - jitter,
        )
    return unit_centroids, not splits
