"""Exact substring deduplication across documents, based on suffix sorting.

Suffixes with a common prefix are adjacent in a suffix array. The array is built by bucket-pointer refinement
(Schürmann and Stoye, 2007), and only as far as is needed to detect duplicates:

1. Each suffix is bucketed by its minimizer, the q-gram with the lowest hash in its first ``length``
   bytes. Suffixes that agree in those bytes share a bucket, and so does a *run* of about a dozen
   consecutive suffixes, which is shuffled as one record. The minimizer's position is the run's *anchor*.
2. A bucket with a single run is resolved. Finding these buckets shuffles only hashes, not text.
3. The unresolved runs are shuffled with their bytes to their bucket's shard, where :func:`sort_suffixes`
   refines them, and adjacent suffixes are compared byte by byte.

Skew is reduced before each shuffle: exact duplicates of a whole text are sorted once, and each task
pre-aggregates its runs in a bucket into one representative. A bucket that is still hot ("crowded") is split
by all ``length`` bytes of its suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sensefinder.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    lists,
    concat_ranges,
    find_equal_runs,
    mix64,
    slice_batches,
)
from sensefinder.llm.frames import phases
from sensefinder.llm.spans import (
    RANGE_SCHEMA,
    remove_spans_with_stats,
    select_document_bytes,
    merge_ranges,
)
from sensefinder.llm.suffix_array import (
    WORD_BYTES,
    find_min_owners,
    sliding_uint64_words,
)
from sensefinder.operators.distribution import broadcast_if_small, lookup_join
from sensefinder.sources.workspace import materialize_as_table

DEFAULT_MATCH_LENGTH = 50
HOT_BUCKET_THRESHOLD = 2**15

_SLICE_BYTES = 2**21
_SLICE_ROWS = 2**13
_TEXT_BYTES_PER_SHARD = 2**23
_RUNS_PER_SHARD = 2**18
_RUNS_PER_STEP = 2**17
_BYTES_PER_SORT = 2**18

# Maximum number of most frequent buckets or segments that a task carries over between slices.
_MAX_CARRIED_RUNS = 2**14

# A q-gram's rank packs the top bits of its hash into the high half and its position in the chunk into the low half.
_POSITION_BITS = 16
_MAX_MATCH_LENGTH = 2**10
_NO_ANCHOR = 2**_POSITION_BITS - 1

_BLOCK_SCHEMA = "shard bigint, bucket array<bigint>, doc_id array<bigint>, anchor array<int>, weight array<int>"
_UNRESOLVED_RUN_SCHEMA = "doc_id bigint, anchor int, bucket bigint, crowded boolean"
_SEGMENT_SCHEMA = "bucket bigint, doc_id bigint, variant int, starts array<int>, size int, bytes binary"


def remove_repeated_strings(
    documents: DataFrame, length: int = DEFAULT_MATCH_LENGTH
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Matches are computed on the original input and never span documents. All rows are returned, with the columns
    described in :func:`~sensefinder.llm.spans.remove_spans_with_stats`, which overwrite columns of the same name.
    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Texts are never truncated, and an empty input returns no rows.
    """
    return remove_spans_with_stats(documents, find_repeated_spans(documents, length))


def find_repeated_spans(
    documents: DataFrame,
    length: int = DEFAULT_MATCH_LENGTH,
    crowded_above: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, variant, spans`` with the spans :func:`remove_repeated_strings` removes per affected document.

    Buckets with more than ``crowded_above`` runs are split. This bounds task memory and does not affect the result.
    """
    if not WORD_BYTES <= length <= _MAX_MATCH_LENGTH:
        raise ValueError(
            f"length must be between {WORD_BYTES} and {_MAX_MATCH_LENGTH}, not {length}"
        )
    spark = documents.sparkSession
    texts = select_document_bytes(documents)
    parallelism = spark.sparkContext.defaultParallelism
    with phases(spark) as persist_result:
        exact_duplicates, total_bytes = _find_exact_duplicates(texts, length)
        deduplicated = texts.join(
            broadcast_if_small(exact_duplicates), ["doc_id", "variant"], "left_anti"
        )
        anchors = _find_unresolved_anchors(
            deduplicated,
            length,
            parallelism + total_bytes // _TEXT_BYTES_PER_SHARD,
            crowded_above,
        )
        shards = (
            parallelism
            + anchors.selectExpr(
                f"coalesce(sum(size(anchors)), 0) DIV {_RUNS_PER_SHARD}"
            ).first()[0]
        )

        candidates = texts.join(anchors.hint("shuffle_hash"), "doc_id")
        segments = candidates.mapInArrow(
            partial(_extract_segments, length), _SEGMENT_SCHEMA
        )
        shard_key = "xxhash64(bucket, IF(bucket IS NULL, bytes, NULL), IF(bytes IS NULL, doc_id, NULL))"
        by_shard = _group_by_shard(
            segments.withColumn("shard", F.expr(f"pmod({shard_key}, {shards})")), shards
        )
        repeated_ranges = by_shard.applyInArrow(
            lambda shard: _find_repeats(length, shard), RANGE_SCHEMA
        )
        return persist_result(
            merge_ranges(repeated_ranges.unionByName(exact_duplicates))
        )


def _group_by_shard(rows: DataFrame, shards: int) -> GroupedData:
    return (
        rows.withColumn("shard", F.col("shard").cast("int"))
        .repartitionById(shards, "shard")
        .groupBy("shard")
    )


def _find_exact_duplicates(texts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return the full range of each text that also occurs under a smaller id, and the total size of all texts.

    Texts shorter than ``length`` bytes are excluded from both.
    """
    digest_expr = "unhex(sha2(text, 256)) AS digest"
    full_ranges = texts.selectExpr(
        "doc_id", "variant", "0 AS start", "length(text) AS end", digest_expr
    )
    digests = materialize_as_table(full_ranges.filter(f"end >= {length}"))
    id_bounds = digests.groupBy("digest").agg(
        F.expr("min(doc_id) AS first"), F.expr("max(doc_id) AS last")
    )
    duplicates = lookup_join(
        digests, id_bounds.filter("first < last"), ["digest"]
    ).filter("doc_id > first")
    total_bytes = digests.selectExpr("coalesce(sum(end), 0)").first()[0]
    return materialize_as_table(duplicates.drop("digest", "first", "last")), total_bytes


def _find_unresolved_anchors(
    texts: DataFrame, length: int, shards: int, crowded_above: int
) -> DataFrame:
    """Return ``doc_id, anchors, crowded``: the anchors of each document's unresolved runs, and its hot buckets."""
    with phases(texts.sparkSession) as persist_result:
        blocks = texts.drop("variant").mapInArrow(
            partial(_shard_runs, length, shards), _BLOCK_SCHEMA
        )
        unresolved_runs = materialize_as_table(
            _group_by_shard(blocks, shards).applyInArrow(
                lambda shard: _find_unresolved_runs(crowded_above, shard),
                _UNRESOLVED_RUN_SCHEMA,
            )
        )
        hot_buckets = materialize_as_table(
            unresolved_runs.filter("crowded").select("bucket", "crowded").distinct()
        )
        flagged_runs = lookup_join(
            unresolved_runs.drop("crowded"), hot_buckets, ["bucket"], "left"
        )
        return persist_result(
            flagged_runs.groupBy("doc_id").agg(
                F.expr("collect_set(anchor) AS anchors"),
                F.expr("collect_set(IF(crowded, bucket, NULL)) AS crowded"),
            )
        )


class _SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes that share the minimizer at ``anchors``. Positions are relative to the slice."""

    rows: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> _SuffixRuns:
        return _SuffixRuns(*(column[chosen] for column in self))


def _iter_slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Yield each slice with its bytes, its runs, and each text's start offset, which may lie outside those bytes.

    Very long texts are split into overlapping chunks so that task memory does not depend on text length.
    """
    for batch in slice_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
        data, bounds = flatten_bytes(batch["text"])
        for start in range(0, len(data), _SLICE_BYTES):
            chunk = data[start : start + _SLICE_BYTES + length - 1]
            yield batch, chunk, _find_runs(
                chunk, bounds.clip(max=len(chunk)), length
            ), bounds[:-1] - start


def _find_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> _SuffixRuns:
    """Group all suffixes with at least ``length`` bytes left in their document into runs."""
    q = max(WORD_BYTES, length // 2 - 1)
    positions = np.arange(_NO_ANCHOR, dtype=np.uint32)
    chunk_runs = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(data) - length + 1, _NO_ANCHOR - length + 1):
        chunk = data[offset : offset + _NO_ANCHOR]
        words = sliding_uint64_words(chunk, "<")
        num_qgrams = len(chunk) - q + 1
        hashes = np.zeros(num_qgrams, np.uint64)
        for word_offset in sorted(
            {*range(0, q - WORD_BYTES, WORD_BYTES), q - WORD_BYTES}
        ):
            hashes ^= words[word_offset : word_offset + num_qgrams]
            hashes *= HASH_MULTIPLIER
        min_ranks = (hashes >> np.uint64(32 + _POSITION_BITS)).astype(
            np.uint32
        ) << _POSITION_BITS | positions[:num_qgrams]
        window_size = 1
        while step := min(window_size, length - q + 1 - window_size):
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            window_size = window_size + step
        anchors = min_ranks.astype(np.uint16)

        doc_ends = bounds[
            np.searchsorted(bounds, offset, "right") : np.searchsorted(
                bounds, offset + len(chunk)
            )
        ]
        cross_doc_starts = (doc_ends[:, None] - offset - np.arange(1, length)).ravel()
        anchors[
            cross_doc_starts[
                (cross_doc_starts >= 0) & (cross_doc_starts < len(anchors))
            ]
        ] = _NO_ANCHOR
        starts, suffix_counts = find_equal_runs(anchors)
        is_valid = anchors[starts] != _NO_ANCHOR
        run_anchors = anchors[starts[is_valid]].astype(np.int64)
        buckets = mix64(hashes[run_anchors]).view(np.int64)
        chunk_runs.append(
            np.stack(
                [
                    starts[is_valid] + offset,
                    suffix_counts[is_valid],
                    run_anchors + offset,
                    buckets,
                ]
            )
        )
    starts, *other_columns = np.concatenate(chunk_runs, axis=1)
    return _SuffixRuns(
        np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))),
        starts,
        *other_columns,
    )


def _top_weight_indices(weights: np.ndarray) -> np.ndarray:
    """Return the indices of the largest weights above 1, up to ``_MAX_CARRIED_RUNS`` of them."""
    repeated_indices = np.flatnonzero(weights > 1)
    return repeated_indices[np.argsort(-weights[repeated_indices])[:_MAX_CARRIED_RUNS]]


def _shard_runs(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one block of runs per slice and shard.

    One representative run per bucket holds the bucket's total weight. The highest-weight representatives are
    carried over to the next slice, so a hot bucket receives only one from each task.
    """
    carried_runs = np.empty((4, 0), np.int64)
    for batch, _, runs, text_offsets in _iter_slices(batches, length):
        ids = batch["doc_id"].to_numpy()[runs.rows]
        anchors = runs.anchors - text_offsets[runs.rows]
        columns = np.concatenate(
            [carried_runs, [runs.buckets, ids, anchors, np.ones_like(ids)]], axis=1
        )
        bucket_order = np.argsort(columns[0])
        weights = columns[3]
        bucket_starts, _ = find_equal_runs(columns[0, bucket_order])
        bucket_weights = np.add.reduceat(weights[bucket_order], bucket_starts)
        weights[:] = 0
        weights[bucket_order[bucket_starts]] = bucket_weights
        top_indices = _top_weight_indices(weights)
        carried_runs = columns[:, top_indices]
        yield _build_shard_blocks(shards, *np.delete(columns, top_indices, axis=1))
    yield _build_shard_blocks(shards, *carried_runs)


def _build_shard_blocks(
    shards: int,
    buckets: np.ndarray,
    ids: np.ndarray,
    anchors: np.ndarray,
    weights: np.ndarray,
):
    """Group runs by shard. Zero-weight runs are known to be unresolved and are partitioned by document id instead."""
    shard_ids = (
        np.where(weights > 0, buckets, mix64(ids.view(np.uint64)).view(np.int64))
        % shards
    )
    order = np.sort(shard_ids << 32 | np.arange(len(ids))) & (2**32 - 1)
    shard_starts, shard_sizes = find_equal_runs(shard_ids[order])
    columns = {
        "bucket": buckets,
        "doc_id": ids,
        "anchor": anchors.astype(np.int32),
        "weight": weights.astype(np.int32),
    }
    blocks = {
        name: lists(values[order], shard_sizes) for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[order[shard_starts]], **blocks})


def _find_unresolved_runs(crowded_above: int, shard: pa.Table) -> pa.Table:
    """Return the runs in a shard that share their bucket with another run."""
    buckets, ids, anchors, weights = (
        pc.list_flatten(shard[name]).to_numpy()
        for name in ("bucket", "doc_id", "anchor", "weight")
    )
    order = np.argsort(buckets)
    bucket_starts, bucket_sizes = find_equal_runs(buckets[order])
    bucket_weights = np.empty(len(order), np.int64)
    bucket_weights[order] = np.repeat(
        np.add.reduceat(weights[order], bucket_starts, dtype=np.int64), bucket_sizes
    )
    columns = {
        "doc_id": ids,
        "anchor": anchors,
        "bucket": buckets,
        "crowded": bucket_weights > crowded_above,
    }
    return pa.table(columns).filter((bucket_weights > 1) | (weights == 0))


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield unresolved runs as segments, which cover the first ``length`` bytes of each suffix in the run.

    Each suffix in a hot bucket becomes its own segment with a null bucket. The most frequent segments are
    carried over between steps with their minimum id, so that a task emits a hot segment only a few times.
    """
    carried_segments = pa.array([], pa.binary())
    carried_ids = np.empty(0, np.int64)
    for batch, data, runs, text_offsets in _iter_slices(batches, length):
        anchors = (
            np.repeat(text_offsets, batch["anchors"].value_lengths())
            + batch["anchors"].flatten().to_numpy()
        )
        is_unresolved = np.zeros(len(data), bool)
        is_unresolved[anchors[(anchors >= 0) & (anchors < len(data))]] = True
        runs = runs.take(is_unresolved[runs.anchors])

        is_hot = np.isin(runs.buckets, batch["crowded"].flatten().unique().to_numpy())
        segment_counts = np.where(is_hot, runs.suffixes, 1)
        windows = sliding_window_view(
            np.append(data, np.zeros(2 * length, np.uint8)), 2 * length
        )
        for start, count in zip(
            *find_equal_runs(np.cumsum(segment_counts) // _RUNS_PER_STEP)
        ):
            step = slice(start, start + count)
            run_indices = np.repeat(
                np.arange(start, start + count), segment_counts[step]
            )
            split_runs = runs.take(run_indices)._replace(
                starts=concat_ranges(runs.starts[step], segment_counts[step])
            )
            sizes = np.where(is_hot[run_indices], 1, split_runs.suffixes) + length - 1
            segments = unflatten_bytes(
                windows[split_runs.starts][np.arange(2 * length) < sizes[:, None]],
                lengths_to_offsets(sizes),
            )
            ids = np.append(batch["doc_id"].to_numpy()[split_runs.rows], carried_ids)
            distinct, codes, min_ids = _distinct_segments(
                pa.concat_arrays([segments, carried_segments]), ids
            )
            top_indices = _top_weight_indices(np.bincount(codes))
            carried_segments = distinct.take(top_indices)
            carried_ids = min_ids[top_indices]
            codes = np.where(ids > min_ids[codes], -1, codes)[: len(segments)]
            yield from _deduplicate_segments(
                batch, text_offsets, split_runs, is_hot[run_indices], segments, codes
            )


def _deduplicate_segments(
    batch: pa.RecordBatch,
    text_offsets: np.ndarray,
    found: _SuffixRuns,
    crowded: np.ndarray,
    segments: pa.Array,
    codes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct segment with its positions in its earliest document, then other occurrences without bytes.

    Equal segments have equal ``codes``. A code of -1 marks a segment known to occur in an earlier document.
    """
    sizes = pc.binary_length(segments).to_numpy()
    positions = (found.starts - text_offsets[found.rows]).astype(np.int32)

    def build_batch(
        chosen: np.ndarray,
        bucket: pa.Array,
        starts: pa.Array,
        size: np.ndarray,
        data: pa.Array,
    ):
        doc_keys = {
            name: batch[name].take(found.rows[chosen]) for name in ("doc_id", "variant")
        }
        return pa.record_batch(
            {
                "bucket": bucket,
                **doc_keys,
                "starts": starts,
                "size": size,
                "bytes": data,
            }
        )

    candidates = np.flatnonzero(codes >= 0)
    candidates = candidates[np.argsort(codes[candidates], kind="stable")]
    group_starts, counts = find_equal_runs(codes[candidates], found.rows[candidates])
    representatives = candidates[group_starts]
    buckets = pa.array(found.buckets[representatives], mask=crowded[representatives])
    yield build_batch(
        representatives,
        buckets,
        lists(positions[candidates], counts),
        sizes[representatives],
        segments.take(representatives),
    )

    duplicates = np.flatnonzero(codes < 0)
    starts = positions[duplicates]
    ends = positions[duplicates] + sizes[duplicates]
    group_starts, counts = find_equal_runs(
        found.rows[duplicates], np.cumsum(starts > np.roll(ends, 1))
    )
    null_buckets, null_bytes = (
        pa.nulls(len(group_starts), dtype) for dtype in (pa.int64(), pa.binary())
    )
    merged_sizes = ends[group_starts + counts - 1] - starts[group_starts]
    yield build_batch(
        duplicates[group_starts],
        null_buckets,
        lists(starts[group_starts], np.ones_like(group_starts)),
        merged_sizes,
        null_bytes,
    )


def _distinct_segments(
    segments: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode segments. Return the distinct values, the codes, and the minimum id per distinct value."""
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, codes, min_ids


def _find_repeats(length: int, shard: pa.Table) -> pa.Table:
    """Return the document byte ranges to remove for the segments in a shard."""
    known_duplicates = shard.filter(shard["bytes"].is_null())
    shard = shard.filter(shard["bytes"].is_valid())
    ids = shard["doc_id"].to_numpy()
    segments, codes, min_ids = _distinct_segments(shard["bytes"].combine_chunks(), ids)
    buckets = np.empty(len(segments), np.int64)
    buckets[codes] = pc.coalesce(
        shard["bucket"], pa.array(codes, pa.int64())
    ).to_numpy()

    # Duplicate segments are sorted once, and a bucket with a single distinct segment needs no sorting. The
    # substrings of a segment all overlap, so those that occur in an earlier document form a single range.
    bucket_order = np.argsort(buckets)
    bucket_starts, counts = find_equal_runs(buckets[bucket_order])
    indices_to_sort = bucket_order[
        concat_ranges(bucket_starts[counts > 1], counts[counts > 1])
    ]
    sort_batch_ids = np.repeat(
        np.cumsum(counts[counts > 1]) * length // _BYTES_PER_SORT, counts[counts > 1]
    )
    range_starts = np.full(len(segments), 2 * length)
    range_ends = np.zeros(len(segments), np.int64)
    for start, count in zip(*find_equal_runs(sort_batch_ids)):
        batch_indices = indices_to_sort[start : start + count]
        segment_indices, offsets, owner_ids = find_min_owners(
            segments.take(batch_indices), min_ids[batch_indices], length
        )
        is_repeated = owner_ids < min_ids[batch_indices][segment_indices]
        np.minimum.at(
            range_starts,
            batch_indices[segment_indices[is_repeated]],
            offsets[is_repeated],
        )
        np.maximum.at(
            range_ends,
            batch_indices[segment_indices[is_repeated]],
            offsets[is_repeated] + length,
        )

    is_duplicate = ids > min_ids[codes]
    ranges = _to_document_ranges(
        shard,
        np.where(is_duplicate, 0, range_starts[codes]),
        np.where(is_duplicate, shard["size"], range_ends[codes]),
    )
    return pa.concat_tables(
        [
            ranges,
            _to_document_ranges(
                known_duplicates,
                np.zeros(len(known_duplicates), np.int64),
                known_duplicates["size"].to_numpy(),
            ),
        ]
    )


def _to_document_ranges(
    segments: pa.Table, range_starts: np.ndarray, range_ends: np.ndarray
) -> pa.Table:
    """Convert each non-empty segment-relative range to document offsets, once per occurrence of the segment."""
    rows = np.repeat(
        np.arange(len(segments)), pc.list_value_length(segments["starts"]).to_numpy()
    )
    positions = pc.list_flatten(segments["starts"]).to_numpy()
    doc_keys = {name: segments[name].to_numpy()[rows] for name in ("doc_id", "variant")}
    bounds = {
        "start": (positions + range_starts[rows]).astype(np.int32),
        "end": (positions + range_ends[rows]).astype(np.int32),
    }
    return pa.table(doc_keys | bounds).filter(range_starts[rows] < range_ends[rows])
