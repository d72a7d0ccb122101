"""Per-task suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sensefinder.llm.arrays import flatten_bytes, find_equal_runs

WORD_BYTES = 8

# Buckets are refined in batches of about this many suffixes.
_SUFFIXES_PER_STEP = 2**14


def sliding_uint64_words(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return every 8-byte sliding window of ``data`` as an unsigned 64-bit integer."""
    return np.ndarray(
        len(data) - WORD_BYTES + 1, f"{byte_order}u8", data, strides=(1,)
    ).astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by at least their first ``depth`` bytes.

    Suffixes are initially bucketed by their first 8 bytes, and a suffix's *pointer* is the start index of its
    bucket. A bucket whose suffixes share a prefix up to some offset is refined by sorting on the pointers of
    the suffixes at that offset. Pointers are updated in place, so each refinement benefits from all earlier
    ones, and singleton buckets are skipped.
    """
    size = len(data)
    order = np.arange(size)
    pointers = np.full(size + depth, -1)

    def refine_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Split the buckets occupying ``slots`` by key and return the slots still in non-singleton buckets."""
        key_order = np.argsort(keys)
        order[slots] = suffixes = order[slots[key_order]]
        run_starts, run_lengths = find_equal_runs(keys[key_order])
        pointers[suffixes] = np.repeat(slots[run_starts], run_lengths)
        return slots[np.repeat(run_lengths > 1, run_lengths)]

    tied_slots = refine_buckets(
        np.arange(size),
        sliding_uint64_words(np.append(data, np.zeros(WORD_BYTES - 1, np.uint8)), ">"),
    )
    offset = WORD_BYTES
    while offset < depth and len(tied_slots):
        bucket_starts = np.unique(
            np.searchsorted(
                tied_slots, pointers[order[tied_slots[::_SUFFIXES_PER_STEP]]]
            )
        )
        tied_slots = np.concatenate(
            [
                refine_buckets(
                    slots,
                    pointers[order[slots]] * (size + 1)
                    + pointers[order[slots] + offset],
                )
                for slots in np.split(tied_slots, bucket_starts[1:])
            ]
        )
        offset *= 2
    return order


def find_min_owners(
    texts: pa.Array, owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ``length``-byte substring, return its text index, its offset, and the minimum owner of any occurrence."""
    data, text_offsets = flatten_bytes(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    starts = sort_suffixes(data, length)
    starts = starts[starts + length <= text_offsets[text_indices[starts] + 1]]
    substrings = sliding_window_view(data, length)[starts]
    text_indices = text_indices[starts]
    run_starts, run_lengths = find_equal_runs(substrings.view(f"V{length}").ravel())
    return (
        text_indices,
        starts - text_offsets[text_indices],
        np.repeat(np.minimum.reduceat(owners[text_indices], run_starts), run_lengths),
    )
