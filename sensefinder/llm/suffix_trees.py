"""Exact phrase counts from a word-level suffix tree built in independent partitions.

The tree is partitioned vertically, as in ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011):

1. A scan counts the suffixes under each first word. A prefix that exceeds the memory budget is extended
   by one word and counted again, until every prefix fits.
2. The prefixes are bin-packed into *groups* that fill the budget.
3. Tasks truncate their suffixes to the requested depth, pre-aggregate duplicates, and shuffle them by group.
4. Each group builds its subtrees independently. A phrase's count is the sum of the leaf counts below its node.

Only the nodes above an extended prefix span multiple groups, and their partial counts are summed afterwards. Prefixes
are partitioned by hash but counted by their words, so a hash collision can only make a group larger.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sensefinder.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    unflatten_bytes,
    bounded_slices,
    flatten_bytes,
    lists,
    find_equal_runs,
    mix64,
)
from sensefinder.llm.frames import broadcast_model, phases, sanitize_text
from sensefinder.llm.words import (
    WordOccurrences,
    build_byte_lookup_table,
    encode_row_keys,
)
from sensefinder.sources.workspace import materialize_as_table

DEFAULT_MEMORY_BUDGET = 128 * 2**20

# Estimated memory per suffix word when building a subtree, assuming typical word lengths.
_BYTES_PER_WORD = 40

# Maximum number of prefixes of each length to bin-pack individually. Less frequent ones are hash-partitioned.
MAX_PACKED_PREFIXES = 2**21
_LIGHT_PREFIX_FRACTION = 1 / 16

_SLICE_BYTES = 2**22

_PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BREAKS = build_byte_lookup_table(_PIECE_DELIMITERS)
_SEPARATORS = build_byte_lookup_table(_PIECE_DELIMITERS + b" \t")
_LOWERCASE_TABLE = np.frombuffer(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()),
    np.uint8,
)

_EXTENDED = -1
_SUFFIX_BLOCK_SCHEMA = (
    "group int, prefix_words int, scope string, paths binary, totals binary"
)
_NODE_SCHEMA = "scope string, words int, phrase string, frequency bigint"


@dataclass(frozen=True)
class SuffixCounts:
    """Suffixes truncated to a fixed depth, with their occurrence counts.

    Each row of ``paths`` holds indices into ``vocabulary``. Shorter suffixes are padded with the empty word.
    """

    vocabulary: pa.Array
    paths: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, depth: int) -> SuffixCounts:
        """Build one suffix per word. A suffix stops at the next piece delimiter or the end of its text."""
        data, bounds = flatten_bytes(texts)
        words = WordOccurrences.find(_LOWERCASE_TABLE[data], bounds, _SEPARATORS)
        num_words = len(words.codes)
        padding_code = len(words.vocabulary)
        is_continuation = np.ones(num_words + depth, bool)
        is_continuation[
            np.searchsorted(
                words.starts, np.append(np.flatnonzero(_BREAKS[data]), bounds)
            )
        ] = False
        codes = np.pad(words.codes, (0, depth))
        in_same_piece = np.ones(num_words, bool)
        columns = [words.codes]
        for offset in range(1, depth):
            in_same_piece &= is_continuation[offset : offset + num_words]
            columns.append(
                np.where(
                    in_same_piece, codes[offset : offset + num_words], padding_code
                )
            )
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([b""])])
        return cls(vocabulary, np.column_stack(columns), np.ones(num_words, np.int64))

    @classmethod
    def unpack(cls, paths: pa.Array, totals: pa.Array, depth: int) -> SuffixCounts:
        """Deserialize suffixes from any number of rows produced by :meth:`pack`."""
        words = pc.split_pattern(paths, " ").flatten().dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy().reshape(-1, depth),
            flatten_bytes(totals)[0].view(np.int64),
        )

    def pack(self, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Serialize each consecutive run of suffixes as two byte strings, one for words and one for counts."""
        totals = unflatten_bytes(
            self.totals.view(np.uint8),
            lengths_to_offsets(lengths) * self.totals.itemsize,
        )
        return self.spell(lengths), totals

    def spell(self, lengths: np.ndarray) -> pa.Array:
        """Decode each consecutive run of suffixes into a string of space-separated words."""
        return pc.binary_join(
            lists(
                self.vocabulary.take(self.paths.ravel()), lengths * self.paths.shape[1]
            ),
            b" ",
        )

    def __len__(self) -> int:
        return len(self.totals)

    def __getitem__(self, rows: np.ndarray) -> SuffixCounts:
        return SuffixCounts(self.vocabulary, self.paths[rows], self.totals[rows])

    def leaves(self) -> SuffixCounts:
        """Sort and aggregate the suffixes into tree leaves. The leaves below any node are contiguous."""
        return self[np.argsort(encode_row_keys(*self.paths.T))].nodes(
            self.paths.shape[1]
        )

    def nodes(self, depth: int) -> SuffixCounts:
        """Aggregate sorted leaves into the nodes at ``depth``, summing the leaf counts below each node."""
        node_starts, _ = find_equal_runs(*self.paths.T[:depth])
        return SuffixCounts(
            self.vocabulary,
            self.paths[node_starts, :depth],
            np.add.reduceat(self.totals, node_starts),
        )

    def whole(self) -> np.ndarray:
        """Return a mask of the suffixes that reach the full depth without padding."""
        return pc.binary_length(self.vocabulary).to_numpy()[self.paths[:, -1]] > 0

    def prefix_hashes(self, scope: str) -> Iterator[np.ndarray]:
        """Yield a hash of the scope and each suffix's prefix, for every prefix length starting at 1."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        hashes = np.full(len(self), xxh3_64_intdigest(scope.encode()), np.uint64)
        for column in self.paths.T:
            hashes = mix64(hashes * HASH_MULTIPLIER + word_hashes[column])
            yield hashes.view(np.int64)


@dataclass(frozen=True)
class PrefixLevel:
    """Group assignments for the prefixes of one length.

    The sorted ``prefixes`` map to ``groups``. All other prefixes are hash-partitioned across the ``dealt`` groups.
    """

    prefixes: np.ndarray
    groups: np.ndarray
    dealt: range

    @classmethod
    def pack(
        cls,
        prefixes: np.ndarray,
        sizes: np.ndarray,
        rest: int,
        capacity: int,
        first: int,
        is_last_level: bool,
    ) -> PrefixLevel:
        """Bin-pack prefixes into groups numbered from ``first``, and allocate groups for the ``rest`` of the suffixes.

        A prefix that exceeds ``capacity`` is extended, except at the last level, where it is a single leaf.
        """
        groups = np.full(len(prefixes), _EXTENDED, np.int32)
        group = first - 1
        remaining_capacity = 0
        for index in np.lexsort((prefixes, -sizes)):
            if is_last_level or sizes[index] <= capacity:
                if sizes[index] > remaining_capacity:
                    group, remaining_capacity = group + 1, capacity
                groups[index], remaining_capacity = (
                    group,
                    remaining_capacity - sizes[index],
                )
        order = np.argsort(prefixes)
        num_hash_groups = max(
            math.ceil(rest / (capacity * (1 - 4 * _LIGHT_PREFIX_FRACTION))), 1
        )
        return cls(
            prefixes[order],
            groups[order],
            range(group + 1, group + 1 + num_hash_groups),
        )

    def route(self, prefixes: np.ndarray) -> np.ndarray:
        """Return the group of each prefix, or a negative number if it was extended."""
        groups = (self.dealt.start + prefixes % len(self.dealt)).astype(np.int32)
        if len(self.prefixes):
            indices = np.searchsorted(self.prefixes, prefixes).clip(
                max=len(self.prefixes) - 1
            )
            np.copyto(
                groups, self.groups[indices], where=self.prefixes[indices] == prefixes
            )
        return groups


@dataclass(frozen=True)
class PartitionPlan:
    """Prefix-to-group assignments for each tree level. A group holds at most about ``capacity`` suffixes."""

    capacity: int
    levels: tuple[PrefixLevel, ...] = ()

    @property
    def groups(self) -> int:
        """The number of groups."""
        return self.levels[-1].dealt.stop if self.levels else 0

    def route(self, size: int, prefix_hashes: Iterator[np.ndarray]) -> np.ndarray:
        """Return the group of each suffix, or a negative number if unassigned. Consumes one hash array per level."""
        groups = np.full(size, _EXTENDED, np.int32)
        for level, prefixes in zip(self.levels, prefix_hashes):
            is_unassigned = groups == _EXTENDED
            groups[is_unassigned] = level.route(prefixes[is_unassigned])
        return groups

    def prefix_words(self, groups: np.ndarray) -> np.ndarray:
        """Return the prefix length of each group, in words."""
        return (
            np.searchsorted(
                [level.dealt.stop for level in self.levels], groups, "right"
            ).astype(np.int32)
            + 1
        )


def plan_partitions(texts: DataFrame, depth: int, capacity: int) -> PartitionPlan:
    """Assign the prefixes of the ``scope, text`` rows to groups, using one scan per required prefix length."""
    plan = PartitionPlan(capacity)
    while not plan.levels or _EXTENDED in plan.levels[-1].groups:
        count_prefixes = partial(
            _count_unassigned_prefixes, broadcast_model(texts.sparkSession, plan)
        )
        by_prefix = texts.mapInArrow(
            count_prefixes, "prefix bigint, size bigint"
        ).groupBy("prefix")
        prefix_sizes = materialize_as_table(by_prefix.agg(F.expr("sum(size) AS size")))
        total = prefix_sizes.selectExpr("coalesce(sum(size), 0)").first()[0]
        heavy_hitters = prefix_sizes.filter(
            F.col("size")
            > max(capacity * _LIGHT_PREFIX_FRACTION, total / MAX_PACKED_PREFIXES)
        ).toArrow()
        prefixes = heavy_hitters["prefix"].to_numpy()
        sizes = heavy_hitters["size"].to_numpy()
        is_last_level = len(plan.levels) + 1 == depth
        level = PrefixLevel.pack(
            prefixes,
            sizes,
            total - int(sizes.sum()),
            capacity,
            plan.groups,
            is_last_level,
        )
        plan = PartitionPlan(capacity, (*plan.levels, level))
    return plan


def count_phrases(
    texts: DataFrame,
    max_words: int,
    least_count: int,
    memory_budget: int = DEFAULT_MEMORY_BUDGET,
) -> DataFrame:
    """Return ``scope, words, phrase, frequency`` for phrases that occur at least ``least_count`` times in a scope.

    Each ``text`` is ASCII-lowercased, split into pieces at ``. , ; : ! ?`` and line breaks, then split into words
    at spaces and tabs. A phrase is 1 to ``max_words`` consecutive words in a piece, and overlapping occurrences count.
    The empty phrase holds the scope's total word count. ``scope`` must not be null; null text is treated as empty.

    ``memory_budget`` is the number of bytes available for one group's subtrees. It does not affect the counts.
    """
    if max_words < 1 or least_count < 1:
        raise ValueError("max_words and least_count must be at least 1")
    texts = texts.select("scope", sanitize_text().alias("text"))
    capacity = max(memory_budget // (_BYTES_PER_WORD * max_words), 1)

    def build_subtrees(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, prefix_words, scope = key
        leaves = _merge_suffix_blocks(blocks, max_words, capacity)
        yield _build_node_batch(
            scope, 0, pa.array([""]), leaves.totals.sum(keepdims=True)
        )
        for num_words in range(1, max_words + 1):
            nodes = leaves.nodes(num_words)
            nodes = nodes[
                nodes.whole()
                & ((nodes.totals >= least_count) | (num_words < prefix_words.as_py()))
            ]
            yield _build_node_batch(
                scope,
                num_words,
                nodes.spell(np.ones(len(nodes), int)).cast(pa.string()),
                nodes.totals,
            )

    with phases(texts.sparkSession) as persist_result:
        plan = plan_partitions(texts, max_words, capacity)
        partition_suffixes = partial(
            _partition_suffixes, broadcast_model(texts.sparkSession, plan), max_words
        )
        grouped = texts.mapInArrow(partition_suffixes, _SUFFIX_BLOCK_SCHEMA).groupBy(
            "group", "prefix_words", "scope"
        )
        nodes = grouped.applyInArrow(build_subtrees, _NODE_SCHEMA).groupBy(
            "scope", "words", "phrase"
        )
        return persist_result(
            nodes.agg(F.expr("sum(frequency) AS frequency")).filter(
                f"frequency >= {least_count} OR words = 0"
            )
        )


def _iter_suffixes_by_scope(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[tuple[str, SuffixCounts]]:
    """Yield ``(scope, suffixes)`` for size-bounded slices that each contain a single scope."""
    for batch in batches:
        scope_codes = batch["scope"].dictionary_encode().indices.to_numpy()
        order = np.argsort(scope_codes, kind="stable")
        for rows in np.split(order, find_equal_runs(scope_codes[order])[0])[1:]:
            texts = batch["text"].take(rows)
            for text_slice in bounded_slices(texts, _SLICE_BYTES, len(texts)):
                yield batch["scope"][rows[0]].as_py(), SuffixCounts.of_texts(
                    texts[text_slice], depth
                )


def _count_unassigned_prefixes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the unassigned suffixes by their prefix at the next level of the broadcast plan."""
    plan = shared.value
    for scope, suffixes in _iter_suffixes_by_scope(batches, len(plan.levels) + 1):
        hashes = suffixes.prefix_hashes(scope)
        is_unassigned = plan.route(len(suffixes), hashes) == _EXTENDED
        yield pa.record_batch(
            pc.value_counts(next(hashes)[is_unassigned]).flatten(), ["prefix", "size"]
        )


def _partition_suffixes(
    shared: Broadcast, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each slice's suffixes by group, emitting one serialized row per non-empty group."""
    plan = shared.value
    for scope, suffixes in _iter_suffixes_by_scope(batches, depth):
        leaves = suffixes.leaves()
        groups = plan.route(len(leaves), leaves.prefix_hashes(scope))
        order = np.argsort(groups, kind="stable")
        group_starts, lengths = find_equal_runs(groups[order])
        group_ids = groups[order[group_starts]]
        columns = [
            group_ids,
            plan.prefix_words(group_ids),
            pa.repeat(scope, len(group_ids)),
            *leaves[order].pack(lengths),
        ]
        yield pa.record_batch(
            columns, ["group", "prefix_words", "scope", "paths", "totals"]
        )


def _merge_suffix_blocks(
    blocks: Iterator[pa.RecordBatch], depth: int, capacity: int
) -> SuffixCounts:
    """Merge a group's blocks into leaves, compacting the buffer after more than ``capacity`` new suffixes arrive."""

    def merge(parts: list[tuple[pa.Array, pa.Array]]) -> SuffixCounts:
        return SuffixCounts.unpack(*map(pa.concat_arrays, zip(*parts)), depth).leaves()

    buffer, num_unmerged = [], 0
    for batch in blocks:
        if num_unmerged > capacity:
            leaves = merge(buffer)
            buffer = [leaves.pack(np.array([len(leaves)]))]
            num_unmerged = 0
        buffer.append(
            (batch["paths"].cast(pa.binary()), batch["totals"].cast(pa.binary()))
        )
        num_unmerged += len(flatten_bytes(batch["totals"])[0].view(np.int64))
    return merge(buffer)


def _build_node_batch(
    scope: pa.Scalar, words: int, phrases: pa.Array, totals: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.repeat(scope, len(totals)),
        np.full(len(totals), words, np.int32),
        phrases,
        totals,
    ]
    return pa.record_batch(columns, ["scope", "words", "phrase", "frequency"])
