"""Feature hashing for character n-grams, with sparse per-text counts and per-label totals."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.arrays import MAX_SLICE_ROWS, find_equal_runs, slice_batches

# The row index within a slice and the feature index are packed into one 32-bit sort key.
MAX_BITS = 32 - (MAX_SLICE_ROWS - 1).bit_length()

# Longer input is hashed in chunks of this many characters.
_STEP = 2**19

# The prime nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseCounts(NamedTuple):
    """A sparse text-by-feature count matrix in coordinate (COO) format, sorted by row and feature."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CharNgrams:
    """Hashes the character n-grams of lowercased words, for the given ``orders``, into ``2 ** bits`` features.

    A word is a run of Unicode letters and marks. It is padded with a space on each side so that prefixes and
    suffixes get distinct n-grams.
    """

    orders: tuple[int, ...]
    bits: int

    def __post_init__(self) -> None:
        if not self.orders or min(self.orders) < 1 or not 1 <= self.bits <= MAX_BITS:
            raise ValueError(
                f"orders must be positive and bits between 1 and {MAX_BITS}"
            )

    @property
    def size(self) -> int:
        """Number of features."""
        return 2**self.bits

    def count(self, texts: pa.Array) -> SparseCounts:
        """Count the occurrences of each feature in each text of a batch slice."""
        joined, offsets = _concat_texts(texts)
        keys, counts = self._count_step(joined, offsets, 0)
        for start in range(_STEP, len(joined), _STEP):
            chunk_keys, chunk_counts = self._count_step(joined, offsets, start)
            keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(
                np.int64
            )
        keys = keys.astype(np.int64)
        return SparseCounts(keys >> self.bits, keys & (self.size - 1), counts)

    def find(
        self, texts: pa.Array, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, position within the text and feature of each occurrence of ``features`` in a batch slice."""
        joined, offsets = _concat_texts(texts)
        is_requested = np.zeros(self.size, bool)
        matches = []
        is_requested[features] = True
        for start in range(0, len(joined), _STEP):
            for feature_ids, in_word in self._hash_step(joined, start):
                hits = np.flatnonzero(
                    is_requested.take(feature_ids * in_word) & in_word
                )
                matches.append([start + hits, feature_ids[hits]])
        positions, matched_features = np.concatenate(matches, axis=1)
        rows = np.searchsorted(offsets, positions, "right") - 1
        return rows, positions - offsets[rows], matched_features

    def _count_step(
        self, joined: str, offsets: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        row_keys = np.arange(len(offsets) - 1, dtype=np.uint32) << self.bits
        rows = np.repeat(row_keys, np.diff(offsets.clip(start, start + _STEP)))
        keys_by_order = [
            (rows | feature_ids).compress(in_word)
            for feature_ids, in_word in self._hash_step(joined, start)
        ]
        keys = np.sort(np.concatenate(keys_by_order))
        run_starts, counts = find_equal_runs(keys)
        return keys[run_starts], counts

    def _hash_step(
        self, joined: str, start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per order, the feature starting at each position of a chunk and a mask of the n-grams within words."""
        size = min(_STEP, len(joined) - start)
        max_order = max(self.orders)
        letters = _letter_code_points(
            joined[start : start + size + max_order].ljust(size + max_order)
        )
        is_letter = letters != 0
        hashes = np.ones(size, np.uint32)
        in_word = is_letter[:size]
        for order in range(1, max_order + 1):
            hashes = (hashes + letters[order - 1 :][:size]) * _HASH_MULTIPLIER
            if order == 2:
                in_word = in_word | is_letter[1:][:size]
            elif order > 2:
                in_word = in_word & is_letter[order - 2 :][:size]
            if order in self.orders:
                yield hashes >> (32 - self.bits), in_word


def _concat_texts(texts: pa.Array) -> tuple[str, np.ndarray]:
    """Concatenate the lowercased texts, each prefixed with a space, and return the string and the text offsets."""
    padded = [" " + text.lower() for text in texts.to_pylist()]
    return "".join(padded), np.cumsum([0, *map(len, padded)])


def _letter_code_points(text: str) -> np.ndarray:
    """Return the code points of a text, replacing everything except letters and marks with 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        point
        for point in distinct_points.tolist()
        if unicodedata.category(chr(point))[0] in "LM"
    ]
    lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    lookup[letters] = letters
    return lookup.take(code_points)


def count_features_by_label(
    examples: DataFrame, ngrams: CharNgrams, once_per_text: bool = False
) -> DataFrame:
    """Aggregate rows of ``text`` and an integer ``label`` into ``label, feature, total``.

    Counts are pre-aggregated within each partition before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(ngrams.size, np.int64))
        for batch in slice_batches(batches):
            entries = ngrams.count(batch["text"])
            labels = batch["label"].to_numpy()
            entry_labels = labels[entries.rows]
            for label in np.unique(labels).tolist():
                has_label = entry_labels == label
                np.add.at(
                    totals[label],
                    entries.features[has_label],
                    1 if once_per_text else entries.counts[has_label],
                )
        for label, sums in totals.items():
            features = np.flatnonzero(sums)
            columns = {
                "label": np.full_like(features, label),
                "feature": features,
                "total": sums[features],
            }
            yield pa.record_batch(columns)

    partial_totals = examples.mapInArrow(
        count_partition, "label bigint, feature bigint, total bigint"
    )
    return partial_totals.groupBy("label", "feature").agg(F.sum("total").alias("total"))
