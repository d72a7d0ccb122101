"""Corpus-wide deduplication of sentence spans, keeping the first occurrence.

A *span* is a run of consecutive sentences, and one starts at every sentence. Spans are matched by 128-bit hash.
Each input slice resolves its own duplicates first and shuffles only one occurrence per span under that hash, so a
passage shared by most documents does not cause partition skew.

A passage that starts and ends mid-sentence may contain no complete span, so sliding word windows are checked too.
Windows are matched as whole segments (:mod:`sensefinder.llm.word_windows`), and individually only where distinct
segments share an anchor. This finds every duplicate window without shuffling one hash per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sensefinder.llm.arrays import lengths_to_offsets, find_equal_runs, slice_batches
from sensefinder.llm.frames import phases
from sensefinder.llm.spans import (
    RANGE_SCHEMA,
    remove_spans_with_stats,
    select_document_bytes,
    merge_ranges,
)
from sensefinder.llm.word_windows import WordWindows
from sensefinder.operators.distribution import broadcast_if_few_rows, broadcast_if_small
from sensefinder.sources.workspace import materialize_as_table

# A sentence ends at a newline, a full-width terminator, or .!? (plus any closing quotes or brackets) before whitespace.
_SENTENCE_END_PATTERN = re.compile(r"""(?:[.!?]["')\]]*\s|\n|。|！|？)\s*""".encode())

_SLICE_BYTES = 2**23
_SLICE_ROWS = 2**14

# Approximate ratio of the memory needed to hash every window to that needed to hash segments.
_WINDOWS_PER_SEGMENT = 8

_HASHED_SCHEMA = (
    f"{RANGE_SCHEMA}, high bigint, low bigint, settled boolean, anchor bigint"
)


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as ``sentences`` consecutive sentences, adjusted by size in bytes.

    A span is extended to at least ``least_bytes``, because a few very short sentences can repeat by chance. It may
    end early once it reaches ``enough_bytes``, so that passages of one or two long sentences are also detected.
    Unless ``words`` is None, any window of that many words is also a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    least_bytes: int = 50
    enough_bytes: int = 160
    words: int | None = 50

    def __post_init__(self) -> None:
        if (
            min(
                self.sentences,
                self.least_bytes,
                self.enough_bytes,
                1 if self.words is None else self.words,
            )
            < 1
        ):
            raise ValueError(
                "a span needs at least one sentence, one word and one byte"
            )

    def spans(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given sentence sizes, return the shortest spans starting and ending at each sentence, as ``[first, stop)``."""
        offsets = lengths_to_offsets(sizes)
        indices = np.arange(len(offsets))
        min_stops, early_stops = (
            np.searchsorted(offsets, offsets + size)
            for size in (self.least_bytes, self.enough_bytes)
        )
        stops = np.maximum(min_stops, np.minimum(indices + self.sentences, early_stops))
        firsts = np.searchsorted(stops, indices, "right") - 1
        start_mask = stops < len(offsets)
        end_mask = (firsts >= 0) & (stops[firsts] != indices)
        return np.append(indices[start_mask], firsts[end_mask]), np.append(
            stops[start_mask], indices[end_mask]
        )


def remove_repeated_sentences(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every span that already occurs under a smaller ``doc_id`` or earlier in the same text.

    Spans are detected on the original input and compared exactly after normalizing ASCII whitespace. Trailing
    whitespace is removed with the span. All rows are returned, with the columns described in
    :func:`~sensefinder.llm.spans.remove_spans_with_stats`, which overwrite existing columns of the same name.
    Null text is treated as empty. Duplicate rows count as one document and get the same result, distinct texts
    sharing an id are ordered by hash, and rows with a null id are excluded from matching. Long texts are never
    truncated, and empty input produces empty output.
    """
    texts = select_document_bytes(documents)
    with phases(documents.sparkSession) as keep_result:
        spans = materialize_as_table(
            _mark_repeated_ranges(
                texts.mapInArrow(partial(_hash_spans, rule), _HASHED_SCHEMA)
            )
        )
        if rule.words is not None:
            candidate_ranges = materialize_as_table(
                merge_ranges(_filter_shared_anchors(spans.filter("NOT repeated")))
            )
            candidate_texts = texts.join(
                broadcast_if_small(candidate_ranges), ["doc_id", "variant"]
            )
            spans = spans.union(
                _mark_repeated_ranges(
                    candidate_texts.mapInArrow(
                        partial(_hash_windows, rule), _HASHED_SCHEMA
                    )
                )
            )
        return remove_spans_with_stats(
            documents, keep_result(merge_ranges(spans.filter("repeated")))
        )


def find_sentence_boundaries(text: bytes) -> list[int]:
    """Return each sentence's start offset, then the last sentence's end offset. Leading whitespace is skipped."""
    start = len(text) - len(text.lstrip())
    boundaries = [
        start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def _mark_repeated_ranges(hashed: DataFrame) -> DataFrame:
    """Return duplicate ranges flagged as ``repeated``, plus the first occurrence of each segment with its ``anchor``."""
    hash_window = Window.partitionBy("high", "low", "settled").orderBy(
        "doc_id", "variant", "start"
    )
    flagged = hashed.withColumn(
        "repeated", F.col("settled") | (F.rank().over(hash_window) > 1)
    )
    return flagged.filter("repeated OR anchor IS NOT NULL").drop(
        "high", "low", "settled"
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Filter distinct segments to those that share an anchor and so may have a window in common."""
    shared_anchors = materialize_as_table(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return segments.join(
        broadcast_if_few_rows(shared_anchors, shared_anchors.count()), "anchor"
    )


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash every sentence span and word segment."""
    for batch in slice_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
        sentences, starts, ends, sentence_counts = [], [], [], []
        for text in batch["text"].to_pylist():
            boundaries = find_sentence_boundaries(text)
            sentences += [
                b" ".join(text[start:end].split())
                for start, end in zip(boundaries, boundaries[1:])
            ]
            starts += boundaries[:-1]
            ends += boundaries[1:]
            sentence_counts.append(len(boundaries) - 1)
        row_indices = np.repeat(np.arange(len(batch)), sentence_counts)
        firsts, stops = rule.spans(np.fromiter(map(len, sentences), np.int64))
        same_document = row_indices[firsts] == row_indices[stops - 1]
        firsts, stops = firsts[same_document], stops[same_document]
        spans = (
            b"\n".join(sentences[first:stop])
            for first, stop in zip(firsts.tolist(), stops.tolist())
        )
        start, end = (
            np.array(starts, np.int32)[firsts],
            np.array(ends, np.int32)[stops - 1],
        )
        yield _build_hashed_batch(
            batch,
            row_indices[firsts],
            start,
            end,
            b"".join(map(xxh3_128_digest, spans)),
        )

        if rule.words is not None:
            windows = WordWindows(batch["text"], rule.words)
            firsts, stops, anchors = windows.segments()
            yield _build_hashed_batch(batch, *windows.describe(firsts, stops), anchors)


def _hash_windows(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash every word window within each text's ``spans``."""
    for batch in slice_batches(
        batches, _SLICE_BYTES // _WINDOWS_PER_SEGMENT, _SLICE_ROWS
    ):
        windows, spans = WordWindows(batch["text"], rule.words), batch["spans"]
        row_indices = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
        starts, ends = (offsets.to_numpy() for offsets in spans.flatten().flatten())
        yield _build_hashed_batch(
            batch, *windows.describe(*windows.within(row_indices, starts, ends))
        )


def _build_hashed_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    digests: bytes,
    anchors: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build one row per hashed range. Duplicates within the slice are marked ``settled`` and keyed by position."""
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    doc_ids, variants = (
        batch[name].to_numpy()[row_indices] for name in ("doc_id", "variant")
    )
    _, hash_ids, hash_counts = np.unique(high, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(hash_counts[hash_ids] > 1)
    order = candidates[
        np.lexsort(
            [column[candidates] for column in (start, variants, doc_ids, low, high)]
        )
    ]
    hash_run_starts, _ = find_equal_runs(high[order], low[order])
    position_run_starts, run_lengths = find_equal_runs(
        high[order], low[order], doc_ids[order], variants[order], start[order]
    )
    is_duplicate = np.zeros(len(high), bool)
    is_duplicate[order] = np.repeat(
        ~np.isin(position_run_starts, hash_run_starts), run_lengths
    )
    position = {
        "doc_id": doc_ids,
        "variant": variants,
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
    }
    keys = {
        "high": np.where(is_duplicate, doc_ids, high),
        "low": np.where(is_duplicate, start, low),
        "settled": is_duplicate,
    }
    return pa.record_batch(
        {
            **position,
            **keys,
            "anchor": (
                pa.nulls(len(doc_ids), pa.int64()) if anchors is None else anchors
            ),
        }
    )
