"""Sliding word windows with a stride of one word, grouped into segments by minimizer.

The *anchor* (minimizer) of a window is its half-length word n-gram with the smallest hash, with ties going to the
leftmost. It depends only on the window's words, so equal windows have equal anchors. Adjacent windows usually share
an anchor position, and those that do form a *segment*. Every window belongs to exactly one segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from sensefinder.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_equal_runs,
    mix64,
)

_POSITION_MASK = np.uint64(2**32 - 1)


class WordWindows:
    """Sliding windows of ``size`` words over a batch of texts, tokenised on ASCII whitespace.

    Words are indexed across the whole batch, and a window is identified by the index of its first word.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        data, bounds = flatten_bytes(texts)
        data = np.insert(data, bounds[1:], ord(" "))
        is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
        word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
        self.size = size
        self.bounds = bounds + np.arange(len(bounds))
        self.starts = word_bounds[::2].copy()
        self.words_before = np.searchsorted(self.starts, self.bounds)

        # Normalise to one space after each word, and pad so that an 8-byte read at the last word stays in bounds.
        ends = word_bounds[1::2]
        data[ends], is_space[ends] = ord(" "), False
        self.plain, self.offsets = data[~is_space].tobytes() + bytes(
            8
        ), lengths_to_offsets(ends - self.starts + 1)

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word range ``[start, stop)`` and the anchor hash of each segment."""
        windows = concat_ranges(
            self.words_before[:-1],
            np.maximum(np.diff(self.words_before) - self.size + 1, 0),
        )
        if not len(windows):
            return windows, windows, windows
        anchor_length = (self.size + 1) // 2
        hashes = self._run_hashes(anchor_length)
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        num_candidates = self.size - anchor_length + 1
        while step := min(span, num_candidates - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        anchors = (rolling_min[windows] & _POSITION_MASK).astype(np.int64)
        run_starts, counts = find_equal_runs(anchors)
        return (
            windows[run_starts],
            windows[run_starts] + counts + self.size - 1,
            hashes[anchors[run_starts]].view(np.int64),
        )

    def within(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range ``[start, stop)`` of every window in the given byte ranges of the texts ``text_ids``."""
        word_starts, word_stops = (
            np.searchsorted(self.starts, self.bounds[text_ids] + offset)
            for offset in (starts, ends)
        )
        windows = concat_ranges(
            word_starts, np.maximum(word_stops - word_starts - self.size + 1, 0)
        )
        return windows, windows + self.size

    def describe(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
        """Return the text index, byte range (including trailing whitespace) and hash of each word range."""
        text_ids = np.searchsorted(self.words_before, word_starts, "right") - 1
        ends = np.minimum(
            np.append(self.starts, self.bounds[-1])[word_stops],
            self.bounds[text_ids + 1] - 1,
        )
        byte_ranges = zip(
            self.offsets[word_starts].tolist(), self.offsets[word_stops].tolist()
        )
        digests = b"".join(
            [xxh3_128_digest(self.plain[start:end]) for start, end in byte_ranges]
        )
        return (
            text_ids,
            self.starts[word_starts] - self.bounds[text_ids],
            ends - self.bounds[text_ids],
            digests,
        )

    def _run_hashes(self, length: int) -> np.ndarray:
        """Cheaply hash every run of ``length`` words. Only used to find candidates, so collisions don't affect results."""
        prefixes = np.ndarray(len(self.plain) - 7, "<u8", self.plain, strides=(1,))[
            self.offsets[:-1]
        ]
        sizes = np.diff(self.offsets).astype(np.uint64)
        cumulative = np.append(
            np.uint64(0),
            np.cumsum(mix64((prefixes << 64 - 8 * np.minimum(sizes, 8)) + sizes)),
        )
        return mix64(cumulative[length:] - cumulative[:-length])
