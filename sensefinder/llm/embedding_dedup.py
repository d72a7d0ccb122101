"""Near-duplicate detection for embeddings using E8 lattice hashing (Jégou, Amsaleg, Schmid and Gros, 2008).

Each hash table randomly projects the unit vectors onto a few groups of eight coordinates and quantizes each group
to the nearest point of the E8 lattice, the best known quantizer in eight dimensions. A vector is indexed in its own
cell and also probes the neighboring cells with the closest boundaries (multi-probe LSH). Candidate pairs are
verified by cosine similarity in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.arrays import MAX_SLICE_ROWS, lists, mix64
from sensefinder.llm.bucket_refinement import SignatureSpec
from sensefinder.llm.linking import CLIQUE_MARGIN, SKETCH_SCHEMA, cluster_similar_items
from sensefinder.operators.distribution import repartition_if_few_files

# The 240 shortest vectors of E8: the offsets from a lattice point to the Voronoi cells that share a facet with its own.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# A block is limited by both its total number of components and its number of vectors.
_BLOCK_COMPONENTS = 2**18
_BLOCK_VECTORS = 2**10

_NUM_HYPERPLANES = 768


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row, following Conway and Sloane (1982)."""
    integer = _nearest_even_sum_points(points)
    half_integer = _nearest_even_sum_points(points - 0.5) + 0.5
    is_integer_closer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer, half_integer)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points with an even coordinate sum.

    If rounding gives an odd sum, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHashing:
    """Multi-probe LSH with ``tables`` hash tables of ``lattices`` E8 lattices each.

    Each vector probes ``probes`` neighboring cells per table. ``cell_width`` is a multiple of the distance between
    two unit vectors at the threshold. The defaults give over 99.5% recall at the threshold, and more for closer pairs.
    """

    tables: int = 24
    lattices: int = 3
    probes: int = 3
    cell_width: float = 6.5
    seed: int = 0

    def keys(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return, for each unit vector and table, the hash of its cell followed by the hashes of its probed cells."""
        num_vectors, num_dims = unit_vectors.shape
        projected_dims = 8 * self.lattices
        rng = np.random.default_rng([self.seed, num_dims])
        radius = np.sqrt(max(2 - 2 * threshold, 1e-6))
        keys = np.empty((num_vectors, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            basis = np.linalg.qr(
                rng.normal(size=(max(num_dims, projected_dims), projected_dims))
            )[0]
            projection = (
                basis[:num_dims] * np.sqrt(len(basis)) / (self.cell_width * radius)
            )
            points = (
                unit_vectors @ projection + rng.uniform(0, 2, projected_dims)
            ).reshape(-1, 8)
            cells = nearest_e8_points(points)
            probe_scores = ((points - cells) @ E8_ROOTS.T).reshape(num_vectors, -1)

            # The hash is linear in the doubled coordinates, so each neighbor's hash differs by a constant offset.
            coefficients = rng.integers(-(2**63), 2**63, projected_dims + 1)
            hash_offsets = (
                coefficients[1:].reshape(-1, 8) @ (2 * E8_ROOTS.T).astype(np.int64)
            ).ravel()
            keys[:, table, 0] = cell_hashes = (2 * cells).astype(np.int64).reshape(
                num_vectors, -1
            ) @ coefficients[1:] + coefficients[0]
            for probe in range(1, 1 + self.probes):
                neighbor_idx = probe_scores.argmax(axis=1)
                keys[:, table, probe] = cell_hashes + hash_offsets[neighbor_idx]
                probe_scores[np.arange(num_vectors), neighbor_idx] = -np.inf
        return keys


def hyperplane_signature(threshold: float) -> SignatureSpec:
    """Return the random hyperplane (SimHash) signature spec for a cosine similarity threshold.

    A random hyperplane separates two vectors with probability proportional to their angle (Charikar, 2002).
    """
    return SignatureSpec(_NUM_HYPERPLANES, 1, math.acos(threshold) / math.pi)


def hyperplane_bits(rows: np.ndarray) -> np.ndarray:
    """Compute the :func:`hyperplane_signature` bits for vectors of the same dimension."""
    return (
        rows
        @ np.random.default_rng(rows.shape[1]).normal(
            size=(rows.shape[1], _NUM_HYPERPLANES)
        )
        > 0
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    hashing: LatticeHashing = LatticeHashing(),
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows and return ``vec_id, n_links, component_id, kept`` for each vector.

    Two vectors are linked if they have the same dimension, the same non-null label and a cosine similarity of at
    least ``threshold``. ``n_links`` counts directly linked vectors, including exact duplicates. ``component_id`` is
    the smallest id in the connected component, and the vector with that id is marked ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked. Neither is a row
    with a null id, which gets a null ``component_id``. Duplicate rows count as one vector, while different vectors
    with the same id each get a row. Extra columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], not {threshold}")
    content = F.expr(
        "struct(string(label) AS label, cast(embedding AS array<double>) AS vector) AS content"
    )
    digest = F.expr("unhex(sha2(to_json(struct(label, embedding)), 256)) AS digest")
    items = embeddings.select(F.col("vec_id").cast("long").alias("id"), digest, content)
    scoped = repartition_if_few_files(items, "id").selectExpr(
        "id",
        "digest",
        "xxhash64(content.label) AS scope",
        "IF(content.label IS NULL, NULL, content.vector) AS vector",
    )
    sketches = scoped.mapInArrow(
        partial(_sketch_batches, threshold, hashing), SKETCH_SCHEMA
    )
    clusters = cluster_similar_items(
        items, sketches, LabelledCosine(threshold), hyperplane_signature(threshold)
    )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "kept"
    )


def _matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a zero-padded matrix, along with their lengths. Rows with non-finite values are zeroed.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    rows = np.zeros((len(vectors), max(lengths.max(), 1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    rows[~np.isfinite(rows).all(axis=1)] = 0
    return (
        np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]),
        lengths,
    )


def _sketch_batches(
    threshold: float, hashing: LatticeHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    signature = hyperplane_signature(threshold)
    for batch in (
        full_batch.slice(start, MAX_SLICE_ROWS)
        for full_batch in batches
        for start in range(0, len(full_batch), MAX_SLICE_ROWS)
    ):
        rows, lengths = _matrix(batch["vector"])
        norms = np.linalg.norm(rows, axis=1)
        is_valid = norms > 0
        keys = np.zeros((len(batch), hashing.tables, 1 + hashing.probes), np.int64)
        sign_bits = np.zeros((len(batch), signature.hashes), bool)
        for length in np.unique(lengths[is_valid]).tolist():
            has_length = is_valid & (lengths == length)
            keys[has_length] = hashing.keys(
                rows[has_length, :length] / norms[has_length, None], threshold
            )
            sign_bits[has_length] = hyperplane_bits(rows[has_length, :length])
        keys = (
            mix64(keys.view(np.uint64)).view(np.int64)
            ^ batch["scope"].to_numpy()[:, None, None]
        )[is_valid]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "load": np.maximum(lengths / _BLOCK_COMPONENTS, 1 / _BLOCK_VECTORS),
                "buckets": lists(keys[:, :, 0].ravel(), is_valid * hashing.tables),
                "probes": lists(
                    keys[:, :, 1:].ravel(), is_valid * hashing.tables * hashing.probes
                ),
                "signature": lists(
                    signature.pack(sign_bits[is_valid]).ravel(),
                    is_valid * signature.words,
                ),
            }
        )


@dataclass(frozen=True)
class LabelledCosine:
    """Links ``label, vector`` structs with equal label and dimension and a cosine of at least ``threshold``."""

    threshold: float

    def linked(self, contents: pa.StructArray, left: slice, right: slice) -> np.ndarray:
        """Return the boolean adjacency matrix between the ``left`` and ``right`` blocks."""
        rows, lengths = _matrix(contents.field("vector"))
        labels = contents.field("label").dictionary_encode().indices.to_numpy()
        norms = np.linalg.norm(rows, axis=1)
        comparable = (labels[left, None] == labels[right]) & (
            lengths[left, None] == lengths[right]
        )
        return comparable & (
            rows[left] @ rows[right].T / np.outer(norms[left], norms[right])
            >= self.threshold
        )

    def centre(self, contents: pa.StructArray) -> tuple[str, np.ndarray]:
        """Return the first vector's label and the centroid of the unit vectors, truncated to that vector's length."""
        rows, lengths = _matrix(contents.field("vector"))
        centroid = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).mean(axis=0)
        return contents.field("label")[0].as_py(), centroid[: lengths[0]]

    def in_clique(
        self, contents: pa.StructArray, centre: tuple[str, np.ndarray]
    ) -> np.ndarray:
        """Flag the vectors that share the centroid's label and dimension and are within half the threshold angle."""
        (label, centroid), (rows, lengths) = centre, _matrix(contents.field("vector"))
        comparable = (
            contents.field("label").to_numpy(zero_copy_only=False) == label
        ) & (lengths == len(centroid))
        min_dot = (np.sqrt((1 + self.threshold) / 2) + CLIQUE_MARGIN) * np.linalg.norm(
            centroid
        )
        return comparable & (
            rows[:, : len(centroid)] @ centroid[: rows.shape[1]]
            > min_dot * np.linalg.norm(rows, axis=1)
        )
