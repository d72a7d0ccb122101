"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Documents that match on all rows of a band become candidate pairs, which are verified on their full n-gram sets.
No linked pair is therefore below the threshold, and a pair at the threshold is found with probability ``recall``.
Recall is slightly lower for pairs that collide only in oversized buckets, because those are split first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sensefinder.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    lists,
    concat_ranges,
    find_equal_runs,
    mix64,
    slice_batches,
)
from sensefinder.llm.bucket_refinement import SignatureSpec
from sensefinder.llm.frames import sanitize_text
from sensefinder.llm.linking import CLIQUE_MARGIN, SKETCH_SCHEMA, cluster_similar_items
from sensefinder.operators.distribution import repartition_if_few_files

# Capacity of a block of documents, in n-grams and in documents. A block is full when it reaches either limit.
_BLOCK_NGRAMS = 2**17
_BLOCK_DOCUMENTS = 2**9

# Maximum number of shared n-gram columns per matrix multiplication when comparing two blocks.
_COLUMNS_PER_PRODUCT = 2**12

_BITS_PER_HASH = 4


@dataclass(frozen=True)
class MinHashBanding:
    """LSH banding scheme for a signature of ``bands`` times ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int
    ) -> MinHashBanding:
        """Return the banding with the most rows per band that reaches ``recall`` within ``max_hashes``.

        Longer bands produce fewer false-positive candidates.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def signature(self, threshold: float) -> SignatureSpec:
        """Return the b-bit MinHash signature spec (Li and König, 2010), allowing for chance collisions."""
        return SignatureSpec(
            self.bands * self.rows,
            _BITS_PER_HASH,
            (1 - threshold) * (1 - 0.5**_BITS_PER_HASH),
        )

    def minima(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute MinHash values by document, band and row from concatenated n-grams. All ``counts`` must be positive."""
        salts = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        starts = lengths_to_offsets(counts)[:-1]
        minima = np.empty((len(counts), self.bands, self.rows), np.uint64)
        for band, multipliers in enumerate((salts | np.uint64(1)).astype(np.uint32)):
            band_hashes = (
                ((ngrams ^ salts[band, 0]) * HASH_MULTIPLIER) >> np.uint64(32)
            ).astype(np.uint32)
            for row, multiplier in enumerate(multipliers):
                minima[:, band, row] = np.minimum.reduceat(
                    band_hashes * multiplier, starts
                )
        return mix64(minima + salts)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """Hash each band of :meth:`MinHashBanding.minima` to an LSH bucket key."""
    return minima.sum(axis=2).view(np.int64)


def jaccard_join(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 300,
) -> DataFrame:
    """Cluster near-duplicate ``doc_id, text`` rows, returning ``doc_id, class_id, n_links, kept`` for each document.

    Two documents are linked if the Jaccard similarity of their word ``n``-gram sets is at least ``threshold``.
    Text is lowercased and split on whitespace, and a text with fewer than ``n`` words is a single n-gram.
    ``n_links`` counts the other directly linked documents, including exact duplicates. ``class_id`` is the
    smallest id in the connected component, and that document is marked ``kept``.

    Null or blank texts are never linked. Neither are rows with a null id, whose ``class_id`` is null.
    Duplicate rows count as one document; different texts with the same id are separate documents. Texts are compared
    whole, so any two must fit in a task's memory. Extra columns are ignored, and an empty input returns no rows.
    """
    return (
        _find_duplicate_clusters(documents, n, threshold, recall, max_hashes)
        .drop("digest")
        .withColumnRenamed("id", "doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 300,
) -> DataFrame:
    """Return one full row for each document that :func:`jaccard_join` keeps, plus all rows with a null id."""
    kept_keys = (
        _find_duplicate_clusters(documents, n, threshold, recall, max_hashes)
        .filter("kept")
        .select("id", "digest")
    )
    keyed_rows = documents.select(
        F.col("doc_id").alias("id"), _text_digest(), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    deduplicated = (
        keyed_rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(kept_keys.hint("shuffle_hash"), ["id", "digest"])
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _find_duplicate_clusters(
    documents: DataFrame, n: int, threshold: float, recall: float, max_hashes: int
) -> DataFrame:
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    banding = MinHashBanding.for_recall(threshold, recall, max_hashes)
    signature = banding.signature(threshold)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        _text_digest(),
        sanitize_text().alias("text"),
    )
    sketches = repartition_if_few_files(texts, "id").mapInArrow(
        partial(_sketch_batches, n, banding, signature), SKETCH_SCHEMA
    )
    return cluster_similar_items(
        texts.withColumnRenamed("text", "content"),
        sketches,
        NgramJaccard(n, threshold),
        signature,
    )


def hash_word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit n-gram hashes of all texts, and the n-gram count of each text."""
    padding = [0] * (n - 1)
    word_hashes = []
    lengths = []
    for text in texts.to_pylist():
        words = text.lower().split()
        word_hashes += map(xxh3_64_intdigest, map(str.encode, words))
        word_hashes += padding
        lengths.append(len(words))
    lengths = np.array(lengths)
    word_hashes = np.array(word_hashes + padding, np.uint64)
    ngram_hashes = np.zeros(len(word_hashes) - n + 1, np.uint64)
    for offset in range(n):
        ngram_hashes = (
            ngram_hashes * HASH_MULTIPLIER
            + word_hashes[offset : offset + len(ngram_hashes)]
        )
    counts = np.maximum(lengths - n + 1, lengths > 0)
    return (
        mix64(
            ngram_hashes[
                concat_ranges(lengths_to_offsets(lengths + n - 1)[:-1], counts)
            ]
        ),
        counts,
    )


def _sketch_batches(
    n: int,
    banding: MinHashBanding,
    signature: SignatureSpec,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=2**19):
        ngrams, counts = hash_word_ngrams(batch["text"], n)
        minima = banding.minima(ngrams, counts[counts > 0])
        packed_signatures = signature.pack(
            minima.reshape(len(minima), signature.hashes)
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "load": np.maximum(counts / _BLOCK_NGRAMS, 1 / _BLOCK_DOCUMENTS),
                "buckets": lists(
                    band_keys(minima).ravel(), (counts > 0) * banding.bands
                ),
                "probes": lists(np.empty(0, np.int64), np.zeros_like(counts)),
                "signature": lists(
                    packed_signatures.ravel(), (counts > 0) * signature.words
                ),
            }
        )


@dataclass(frozen=True)
class NgramJaccard:
    """Links texts whose full word ``n``-gram sets have a Jaccard similarity of at least ``threshold``."""

    n: int
    threshold: float

    def linked(self, texts: pa.Array, left: slice, right: slice) -> np.ndarray:
        """Return a boolean matrix of the pairs from two blocks that reach the threshold.

        Intersection sizes are computed by multiplying the blocks' incidence matrices of shared n-grams.
        """
        _, ngram_indices, text_indices = self._sets(texts)
        set_sizes = np.bincount(text_indices, minlength=len(texts))

        # An n-gram that occurs in only one text counts toward its set size but not toward any intersection.
        run_starts, doc_frequencies = find_equal_runs(ngram_indices)
        run_starts = run_starts[doc_frequencies > 1]
        doc_frequencies = doc_frequencies[doc_frequencies > 1]
        intersections = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
        for columns in np.array_split(
            np.arange(len(run_starts)),
            max(math.ceil(len(run_starts) / _COLUMNS_PER_PRODUCT), 1),
        ):
            incidence = np.zeros((len(texts), len(columns)), np.float32)
            run_lengths = doc_frequencies[columns]
            incidence[
                text_indices[concat_ranges(run_starts[columns], run_lengths)],
                np.repeat(np.arange(len(columns)), run_lengths),
            ] = 1
            intersections += incidence[left] @ incidence[right].T
        return (
            intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
            >= self.threshold
        )

    def centre(self, texts: pa.Array) -> np.ndarray:
        """Return the n-grams that occur in more than half of the texts."""
        ngrams, ngram_indices, _ = self._sets(texts)
        return ngrams[2 * np.bincount(ngram_indices) > len(texts)]

    def in_clique(self, texts: pa.Array, centre: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that differ from ``centre`` by at most half of what the threshold allows.

        Any two such texts are linked: their intersection is at least the centre minus the n-grams each is missing,
        and their union is at most the centre plus the extra n-grams of each.
        """
        ngrams, ngram_indices, text_indices = self._sets(texts)
        in_centre = np.isin(ngrams, centre, assume_unique=True)[ngram_indices]
        missing_counts = len(centre) - np.bincount(
            text_indices[in_centre], minlength=len(texts)
        )
        extra_counts = np.bincount(text_indices[~in_centre], minlength=len(texts))
        return missing_counts + self.threshold * extra_counts <= (
            (1 - self.threshold) / 2 - CLIQUE_MARGIN
        ) * len(centre)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, and the sorted distinct (n-gram index, text index) pairs as two arrays."""
        ngram_hashes, counts = hash_word_ngrams(texts, self.n)
        ngrams, ngram_indices = np.unique(ngram_hashes, return_inverse=True)
        pair_keys = np.sort(
            ngram_indices * len(texts) + np.repeat(np.arange(len(texts)), counts)
        )
        return ngrams, *np.divmod(pair_keys[find_equal_runs(pair_keys)[0]], len(texts))
