"""Vectorised word tokenisation over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensefinder.llm.arrays import unflatten_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def build_byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class WordOccurrences:
    """Dictionary-encoded words: the ``vocabulary`` index and start offset of each occurrence."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray
    ) -> WordOccurrences:
        """Split ``data`` into words: maximal runs of bytes that contain no ``separators`` and cross no text ``bounds``."""
        in_word = ~separators[data]
        can_start = np.append(True, ~in_word)
        can_start[bounds] = True
        is_start = in_word & can_start[:-1]
        word_bytes = data[in_word]
        encoded = unflatten_bytes(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        ).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), np.flatnonzero(is_start)
        )

    def per_text(self, bounds: np.ndarray) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(np.searchsorted(self.starts, bounds))


def encode_row_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode non-negative columns as one integer key per row, preserving row equality and sort order."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > np.iinfo(np.int64).max:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys
