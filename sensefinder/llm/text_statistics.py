"""Per-document word, character, line and repetition counts used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensefinder.llm.arrays import bounded_slices, flatten_bytes, find_equal_runs
from sensefinder.llm.frames import sanitize_text
from sensefinder.llm.words import (
    WHITE_SPACE,
    WordOccurrences,
    build_byte_lookup_table,
    encode_row_keys,
)

STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_REPEAT_WINDOW_WORDS = 3
_SPACES = build_byte_lookup_table(WHITE_SPACE)
_LINE_ENDS = build_byte_lookup_table(b"\n")

# Lookup tables for the byte-class statistics. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "word_chars": ~build_byte_lookup_table(WHITE_SPACE + bytes(range(0x80, 0xC0))),
    "n_symbols": build_byte_lookup_table(b"#*$%&|<>"),
    "n_capitals": build_byte_lookup_table(string.ascii_uppercase.encode()),
    "n_marks": build_byte_lookup_table(string.punctuation.encode()),
}


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of counts over the full text, all 0 for null text. Words are split on ASCII whitespace.

    ``n_words``         words
    ``word_chars``      code points in words
    ``n_symbols``       characters among ``# * $ % & | < >``
    ``n_dup_lines``     non-blank lines, split at line feeds, that duplicate an earlier line
    ``n_repeat_words``  words covered by a trigram that occurs at least twice, including its first occurrence
    ``n_lines``         non-blank lines
    ``n_capitals``      letters A-Z
    ``n_marks``         ASCII punctuation marks and symbols
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTIC_NAMES))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_slice_statistics(texts[rows]) for rows in bounded_slices(texts)]
        )

    return compute_statistics(sanitize_text(text))


def compute_slice_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the :func:`text_statistics` counts for an array of non-null texts."""
    data, bounds = flatten_bytes(texts)
    words = WordOccurrences.find(data, bounds, _SPACES)
    counts = {
        name: _count_between(lookup_table[data], bounds)
        for name, lookup_table in _BYTE_CLASSES.items()
    }
    counts["n_words"] = words.per_text(bounds)
    counts["n_repeat_words"] = _count_repeated_words(words.codes, counts["n_words"])
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(data, bounds, words.starts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
    )


def _count_between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _count_repeated_words(codes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    ngram_starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_WINDOW_WORDS]
        == text_indices[_REPEAT_WINDOW_WORDS - 1 :]
    )
    keys = encode_row_keys(
        text_indices[ngram_starts],
        *(codes[ngram_starts + offset] for offset in range(_REPEAT_WINDOW_WORDS)),
    )
    order = np.argsort(keys)
    _, ngram_counts = find_equal_runs(keys[order])
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        ngram_starts[order[np.repeat(ngram_counts > 1, ngram_counts)], None]
        + np.arange(_REPEAT_WINDOW_WORDS)
    ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(word_counts))


def _count_lines(
    data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = WordOccurrences.find(data, bounds, _LINE_ENDS)
    num_texts = len(bounds) - 1
    has_words = (
        np.diff(np.searchsorted(word_starts, lines.starts), append=len(word_starts)) > 0
    )
    text_indices = np.repeat(np.arange(num_texts), lines.per_text(bounds))[has_words]
    _, first_occurrences = np.unique(
        encode_row_keys(text_indices, lines.codes[has_words]), return_index=True
    )
    line_counts = np.bincount(text_indices, minlength=num_texts)
    return line_counts, line_counts - np.bincount(
        text_indices[first_occurrences], minlength=num_texts
    )
