"""Pack documents into training sequences in Hilbert curve order, so that adjacent documents are similar.

Each document's hashed token counts are projected to a few dimensions, and that point's Hilbert index is
its sort key. The keys are range-sorted, and a prefix sum gives each document its offset in a global token
stream, which is split at every multiple of the sequence length. Only the last sequence can be short, and the
result is independent of input partitioning. Texts are tokenised once, and the sort shuffles no token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    lists,
    concat_ranges,
    slice_batches,
)
from sensefinder.llm.frames import broadcast_model, sanitize_text
from sensefinder.llm.tokenization import BatchTokenizer
from sensefinder.operators.distribution import repartition_if_few_files
from sensefinder.operators.ranking import with_prefix_sum
from sensefinder.sources.workspace import materialize_as_table

SEQUENCE_LENGTH = 2048

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2**22
_SLICE_ROWS = 2**14
_ROWS_PER_PROJECTION = 2**7

# Multiplicative hashing constant: the prime nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


@dataclass(frozen=True)
class HilbertProjection:
    """Random projection of token counts in ``2 ** hash_bits`` buckets to ``dimensions`` coordinates of ``bits`` each."""

    dimensions: int = 6
    bits: int = 10
    hash_bits: int = 11
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions * self.bits > 63:
            raise ValueError("a key holds at most 63 bits")

    def keys(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's Hilbert key, given the concatenated token ids and positive document lengths."""
        num_buckets = 2**self.hash_bits
        offsets = lengths_to_offsets(lengths)
        projection = np.random.default_rng(self.seed).normal(
            size=(num_buckets, self.dimensions)
        )
        bucket_ids = (token_ids * _HASH_MULTIPLIER) >> (32 - self.hash_bits)
        points = []
        for start in range(0, len(lengths), _ROWS_PER_PROJECTION):
            chunk_lengths = lengths[start : start + _ROWS_PER_PROJECTION]
            flat_indices = (
                np.repeat(np.arange(len(chunk_lengths)) * num_buckets, chunk_lengths)
                + bucket_ids[offsets[start] : offsets[start + len(chunk_lengths)]]
            )
            counts = np.bincount(
                flat_indices, minlength=len(chunk_lengths) * num_buckets
            ).reshape(len(chunk_lengths), num_buckets)
            points.append(np.sqrt(counts / chunk_lengths[:, None]) @ projection)

        # A projected unit vector is standard normal, so this approximation of the normal CDF fills the grid uniformly.
        cdf_values = (1 + np.tanh(0.85 * np.concatenate(points))) / 2
        return hilbert_keys(
            np.minimum(cdf_values * 2**self.bits, 2**self.bits - 1), self.bits
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: BatchTokenizer,
    separator_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    projection: HilbertProjection = HilbertProjection(),
) -> DataFrame:
    """Tokenise ``doc_id, text`` rows, append the separator, and split them into segments at sequence boundaries.

    Each segment has ``doc_id``; ``start``, its token offset within the document; ``length``; ``ids``, as bytes of
    ``TOKEN_ID_DTYPE``; ``doc_tokens``; ``sequence_id``; its ``offset`` within the sequence; and ``curve_key``.

    A null text is treated as empty and yields only the separator. Every row is packed, including duplicates and
    rows with a null id. Documents with equal keys are ordered by id, and a long one spans as many sequences as
    needed. Extra columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, not {sequence_length}")
    tokenizer_broadcast = broadcast_model(
        documents.sparkSession, BatchTokenizer(tokenizer.definition)
    )

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
            token_ids, lengths = tokenizer_broadcast.value.encode(batch["text"])
            token_ids = np.insert(
                token_ids.astype(TOKEN_ID_DTYPE, copy=False),
                np.cumsum(lengths),
                separator_id,
            )
            lengths = lengths + 1
            token_bytes = unflatten_bytes(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "curve_key": projection.keys(token_ids, lengths),
                "doc_tokens": lengths,
            }
            yield pa.record_batch(columns | {"ids": token_bytes})

    texts = repartition_if_few_files(
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        "doc_id",
    )
    tokenised = texts.mapInArrow(
        tokenise, "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    )
    tokens = materialize_as_table(
        tokenised.withColumns(
            {"variant": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        )
    )
    doc_offsets = with_prefix_sum(
        tokens.drop("ids"),
        ["curve_key", "doc_id", "variant", "row"],
        "doc_tokens",
        "first",
    )
    tokens_with_offsets = tokens.join(
        doc_offsets.select("row", "first").hint("shuffle_hash"), "row"
    )

    sequence_ids_sql = f"sequence(first DIV {sequence_length}, (first + doc_tokens - 1) DIV {sequence_length})"
    return (
        tokens_with_offsets.selectExpr(
            "*", f"explode({sequence_ids_sql}) AS sequence_id"
        )
        .withColumn(
            "start", F.expr(f"greatest(sequence_id * {sequence_length} - first, 0)")
        )
        .withColumn(
            "length",
            F.expr(
                f"least((sequence_id + 1) * {sequence_length} - first, doc_tokens) - start"
            ),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, int(start * {TOKEN_ID_DTYPE.itemsize} + 1), int(length * {TOKEN_ID_DTYPE.itemsize})) AS ids",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {sequence_length} AS offset",
            "curve_key",
        )
    )


def build_training_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate document segments into one ``sequence_id, input_ids, doc_ids, lengths`` row per sequence.

    A short sequence is padded to ``sequence_length``, unless its length is already a power of two.
    """

    @F.arrow_udf("array<int>")
    def pad_sequences(token_bytes: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(token_bytes)
        lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        padded_lengths = np.where(lengths & (lengths - 1), sequence_length, lengths)
        token_ids = np.full(padded_lengths.sum(), pad_id, np.int32)
        token_ids[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], lengths)] = (
            data.view(TOKEN_ID_DTYPE)
        )
        return lists(token_ids, padded_lengths)

    sorted_segments = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    concatenated_ids = F.expr(
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments)
        .select(
            "sequence_id",
            pad_sequences(concatenated_ids).alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
