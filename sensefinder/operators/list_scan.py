"""NumPy posting list scans that :mod:`~sensefinder.operators.bounded_join` tasks run on the vectors of one cell."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

from sensefinder.functions.scores import SCORE_SCALE, TOLERANCE

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batch size: the number of pair bounds or weight products computed at a time.
_STEP = 2**17
_MAX_BAND_WIDTH = 2**11

# Long vectors match on many features, which yields duplicate pairs. Above this many weights per pair,
# deduplicating is cheaper than scoring the duplicates.
_PAIR_COST_THRESHOLD = 24

# Split a list if its candidate pairs per new posting exceed this ratio. New postings are capped per cell.
PAIRS_PER_SPLIT_POSTING = 8
_MAX_SPLIT_POSTINGS = 2_000_000

_EMPTY_HITS = np.empty(
    0, [("probe", "i8"), ("entry", "i8"), ("score", "f8"), ("rarest", "?")]
)


def _dictionary_encode(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = (values.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * SCORE_SCALE + 0.5).astype(np.int64)


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence. The keys must be sorted."""
    return np.searchsorted(keys, keys)


def _split_into_chunks(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]


class _Postings(NamedTuple):
    """Columnar postings: the row index (``owner``), offset into the weights (``at``) and posting list of each.

    Each mask is a single-word Bloom filter of the tail, so tails that share a feature overlap in both masks.
    ``previous`` is the feature preceding the posting's own. On a split list, ``passed`` is the last feature skipped
    between the list's first and second feature. Both use -1 for none.
    """

    owner: np.ndarray
    at: np.ndarray
    lists: np.ndarray
    shape: np.ndarray
    weight: np.ndarray
    tail: np.ndarray
    first_mask: np.ndarray
    second_mask: np.ndarray
    previous: np.ndarray
    passed: np.ndarray

    def take(self, chosen: np.ndarray) -> _Postings:
        return _Postings(*(values[chosen] for values in self))


class _Cell:
    """In-memory index of a cell: its flattened vectors and the postings of the features assigned to it.

    ``probes`` are the query postings. Each scans the entry postings (``listed``) of its list in descending order of
    ``reach``, the L2 norm of a posting's weight and tail. Rows are sorted by ``entry_id``, so row indices break ties.
    ``floor`` holds the score threshold of each row.
    """

    def __init__(self, rows: pa.Table, depth: int, tail_share: float = 1.0) -> None:
        self.rows = rows = rows.sort_by("entry_id")
        features = rows["features"].combine_chunks()
        self.sizes = features.value_lengths().to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        norms = np.repeat(rows["norm"].to_numpy(), self.sizes)
        self.weights = rows["weights"].combine_chunks().flatten().to_numpy() / norms
        self.features = _dictionary_encode(features.flatten())
        self.origins = (
            _dictionary_encode(rows["origin"])
            if "origin" in rows.column_names
            else None
        )
        weight_rows = np.repeat(np.arange(len(rows)), self.sizes)
        keys = weight_rows << 32 | self.features
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]

        position_lists = rows["places"].combine_chunks()
        posting_rows = np.repeat(
            np.arange(len(rows)), position_lists.value_lengths().to_numpy()
        )
        positions = position_lists.flatten().to_numpy()
        offsets = (self.ends - self.sizes)[posting_rows] + positions
        self.floor = rows["floor"].fill_null(0).to_numpy().copy()

        hashes = _mix_hash(self.features)
        bits = [
            np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
            for shift in (58, 52)
        ]
        self.bits = bits[0] | bits[1]
        self.masks = np.bitwise_or.reduceat(self.bits, self.ends - self.sizes)
        item_hashes = _mix_hash(hashes ^ self.weights.view(np.uint64))
        postings = self._postings(posting_rows, offsets, item_hashes, bits)
        if "scope" in rows.column_names:
            postings = postings._replace(
                lists=_dictionary_encode(
                    pa.array(
                        _dictionary_encode(rows["scope"])[posting_rows] << 32
                        | postings.lists
                    )
                )
            )
        is_query, is_entry = (
            rows[name].is_valid().to_numpy()[posting_rows]
            for name in ("query_id", "entry_id")
        )
        query_reach = (
            None
            if tail_share == 1
            else self._discounted(postings, weight_rows, tail_share)
        )
        self._lay_out(postings, is_query, is_entry, depth, query_reach)

        # Record the scan order, so that after a split a query matches only postings it would on the unsplit list.
        self.turn, self.last_turn = np.full(len(offsets), -1), self.stop - 1
        self.turn[self.listed] = np.arange(len(self.listed))
        is_query = self.stop > self.start
        is_entry = self.turn >= 0
        skewed = self._crowded(postings, is_query | is_entry)
        if len(skewed):
            postings, source = self._split(
                postings, np.flatnonzero(is_query | is_entry), skewed, item_hashes, bits
            )
            self.turn, self.last_turn = self.turn[source], self.last_turn[source]
            self._lay_out(postings, is_query[source], is_entry[source], depth)

    def _postings(
        self,
        row_idx: np.ndarray,
        at: np.ndarray,
        item_hashes: np.ndarray,
        bits: list[np.ndarray],
    ) -> _Postings:
        """Build the postings for the ascending offsets ``at``, assigning each to its feature's list."""
        signature = _mix_hash(item_hashes[at]) + self._over_tails(
            row_idx, at, np.add, item_hashes
        )
        tail_norm = np.sqrt(self._over_tails(row_idx, at, np.add, self.weights**2))
        masks = [
            self._over_tails(row_idx, at, np.bitwise_or, feature_bits)
            for feature_bits in bits
        ]
        previous = np.where(
            at > (self.ends - self.sizes)[row_idx], self.features[at - 1], -1
        ).astype(np.int32)
        skipped = np.full_like(previous, -1)
        return _Postings(
            row_idx,
            at,
            self.features[at],
            signature,
            self.weights[at],
            tail_norm,
            *masks,
            previous,
            skipped,
        )

    def _lay_out(
        self,
        postings: _Postings,
        is_query: np.ndarray,
        is_entry: np.ndarray,
        depth: int,
        query_reach: np.ndarray | None = None,
    ) -> None:
        """Sort the entry postings into lists and compute each query posting's scan range, ``start`` to ``stop``."""
        self.owner, self.at, lists, signatures, *self.traits = postings
        self.reach = np.sqrt(postings.weight**2 + postings.tail**2)
        query_idx = np.flatnonzero(is_query)
        is_probed = (
            np.bincount(lists[query_idx], minlength=lists.max(initial=0) + 1) > 0
        )
        entry_idx = self._first_copies(
            np.flatnonzero(is_entry & is_probed[lists]),
            signatures ^ _mix_hash(lists),
            depth,
        )
        self.listed = entry_idx[np.lexsort((-self.reach[entry_idx], lists[entry_idx]))]
        self.listed_traits = [
            np.pad(column[self.listed], (0, _MAX_BAND_WIDTH)) for column in self.traits
        ]

        sort_keys = lists[self.listed] - 1j * self.reach[self.listed]
        lengths = np.bincount(lists[self.listed], minlength=len(is_probed))
        self.start = (np.cumsum(lengths) - lengths)[lists]
        self.stop = self.start.copy()
        query_idx = query_idx[lengths[lists[query_idx]] > 0]
        min_reach = (
            self.floor[self.owner[query_idx]]
            / (self.reach if query_reach is None else query_reach)[query_idx]
        )
        self.stop[query_idx] = np.searchsorted(
            sort_keys, lists[query_idx] - 1j * min_reach, "right"
        )
        self.probes = self.unfinished(query_idx, 0)

    def _crowded(self, postings: _Postings, is_active: np.ndarray) -> np.ndarray:
        """Return the indices of the active postings on the skewed lists that benefit most from a split."""
        pair_counts = np.bincount(postings.lists, self.stop - self.start)
        split_costs = np.bincount(
            postings.lists, (self.ends[postings.owner] - postings.at) * is_active
        )
        candidates = np.flatnonzero(pair_counts > PAIRS_PER_SPLIT_POSTING * split_costs)
        candidates = candidates[
            np.argsort(split_costs[candidates] / pair_counts[candidates])
        ]
        selected = candidates[
            np.cumsum(split_costs[candidates])
            <= max(_MAX_SPLIT_POSTINGS, len(self.weights))
        ]
        return np.flatnonzero(is_active & np.isin(postings.lists, selected))

    def _split(
        self,
        postings: _Postings,
        active: np.ndarray,
        crowded: np.ndarray,
        item_hashes: np.ndarray,
        bits: list[np.ndarray],
    ) -> tuple[_Postings, np.ndarray]:
        """Return the ``active`` postings with those of skewed lists (``crowded``) split, and each one's source index.

        A split posting stays on its original list with an empty tail. It is also added to one feature-pair list per
        tail feature, with the combined weight of the two features and the tail of the second.
        """
        lengths = self.ends[postings.owner[crowded]] - postings.at[crowded] - 1
        source = np.repeat(crowded, lengths)
        offsets = np.arange(len(source)) + np.repeat(
            self.ends[postings.owner[crowded]] - np.cumsum(lengths), lengths
        )
        unique_offsets, first_idx, inverse = np.unique(
            offsets, return_index=True, return_inverse=True
        )
        tail_postings = self._postings(
            postings.owner[source[first_idx]], unique_offsets, item_hashes, bits
        )
        squared_weights = (
            postings.weight[source] ** 2 + tail_postings.weight[inverse] ** 2
        )
        min_threshold = self.floor[self.owner[self.probes]].min(initial=1.0)
        keep_idx = np.flatnonzero(
            np.sqrt(squared_weights + tail_postings.tail[inverse] ** 2) >= min_threshold
        )
        lists = _dictionary_encode(
            pa.array(
                postings.lists[source[keep_idx]] << 32
                | self.features[offsets[keep_idx]]
            )
        )
        not_singleton = np.bincount(lists)[lists] > 1
        keep_idx = keep_idx[not_singleton]
        lists = lists[not_singleton]
        source = source[keep_idx]
        tail_postings = tail_postings.take(inverse[keep_idx])
        pair_postings = tail_postings._replace(
            at=postings.at[source],
            lists=lists + postings.lists.max() + 1,
            shape=_mix_hash(tail_postings.shape) + item_hashes[postings.at[source]],
            weight=np.sqrt(squared_weights[keep_idx]),
            previous=postings.previous[source],
            passed=np.where(
                tail_postings.at > postings.at[source] + 1,
                tail_postings.previous,
                np.int32(-1),
            ),
        )
        postings.shape[crowded], postings.tail[crowded] = (
            item_hashes[postings.at[crowded]],
            0,
        )
        return _Postings(
            *map(np.concatenate, zip(postings.take(active), pair_postings))
        ), np.concatenate([active, source])

    def _over_tails(
        self, row_idx: np.ndarray, at: np.ndarray, ufunc: np.ufunc, values: np.ndarray
    ) -> np.ndarray:
        """Aggregate ``values`` over each tail: reduce up to the row's next posting, then merge by recursive doubling."""
        done = np.diff(row_idx, append=-1) != 0
        starts = at + 1
        ends = np.where(done, self.ends[row_idx], np.roll(at, -1) + 1)
        tails = ufunc.reduceat(
            np.pad(values, (0, 1)), np.column_stack([starts, ends]).ravel()
        )[::2] * (starts < ends)
        step = 1
        while len(pending := np.flatnonzero(~done)):
            tails[pending] = ufunc(tails[pending], tails[pending + step])
            done[pending] = done[pending + step]
            step *= 2
        return tails

    def _discounted(
        self, postings: _Postings, weight_rows: np.ndarray, tail_share: float
    ) -> np.ndarray:
        """Return each posting's query-side reach, with its tail discounted by ``tail_share``.

        It is non-increasing from rare to common features, so any pair that matches also matches on its rarest shared
        feature.
        """
        cum_squares = np.cumsum(self.weights**2)
        reach = np.sqrt(
            self.weights**2
            + tail_share**2 * (cum_squares[self.ends - 1][weight_rows] - cum_squares)
        )
        return np.maximum(
            reach[postings.at],
            self._over_tails(postings.owner, postings.at, np.maximum, reach),
        )

    def _first_copies(
        self, entry_idx: np.ndarray, signatures: np.ndarray, depth: int
    ) -> np.ndarray:
        """Keep the first ``depth`` postings per signature, plus the first whose origin differs from the first one's."""
        entry_idx = entry_idx[np.argsort(signatures[entry_idx], kind="stable")]
        run_starts = _find_run_starts(signatures[entry_idx])
        keep_mask = np.arange(len(entry_idx)) - run_starts < depth
        if self.origins is not None:
            origins = self.origins[self.owner[entry_idx]]
            other_origin = np.flatnonzero(origins != origins[run_starts])
            keep_mask[other_origin[_find_run_starts(run_starts[other_origin])]] = True
        return entry_idx[keep_mask]

    def unfinished(self, probes: np.ndarray, scanned: int) -> np.ndarray:
        """Return the probes that can still reach their threshold after the first ``scanned`` postings of their lists."""
        probes = probes[self.start[probes] + scanned < self.stop[probes]]
        bounds = (
            self.reach[probes] * self.reach[self.listed[self.start[probes] + scanned]]
        )
        return probes[bounds >= self.floor[self.owner[probes]]]

    def meet(
        self, probes: np.ndarray, scanned: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, entry) candidates in the next band of each list whose upper bound reaches the threshold."""
        starts = self.start[probes] + scanned
        weights, tails, first_masks, second_masks, *preceding_features = (
            (column[probes, None], sliding_window_view(listed_column, width)[starts])
            for column, listed_column in zip(self.traits, self.listed_traits)
        )
        overlap = (np.bitwise_and(*first_masks) != 0) & (
            np.bitwise_and(*second_masks) != 0
        )
        is_candidate = (
            np.multiply(*weights) + np.multiply(*tails) * overlap
            >= self.floor[self.owner[probes], None]
        )
        for features in preceding_features:
            is_candidate &= np.not_equal(*features) | (features[0] < 0)
        is_candidate &= np.arange(width) < (self.stop[probes] - starts)[:, None]
        probe_idx, band_offset = np.divmod(np.flatnonzero(is_candidate), width)
        probes, matched = (
            probes[probe_idx],
            self.listed[starts[probe_idx] + band_offset],
        )
        is_valid = self.turn[matched] <= self.last_turn[probes]
        entries = self.owner[matched]
        if self.origins is not None:
            is_valid &= self.origins[self.owner[probes]] != self.origins[entries]
        return probes[is_valid], entries[is_valid]

    def hits(self, probes: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return pairs whose exact score reaches the threshold. ``rarest`` flags a match on the rarest shared feature."""
        queries, entry_rows, inverse = self.owner[probes], entries, slice(None)
        if np.minimum(
            self.sizes[queries], self.sizes[entries]
        ).sum() > _PAIR_COST_THRESHOLD * len(entries):
            unique_pairs, inverse = np.unique(
                queries << 32 | entries, return_inverse=True
            )
            queries, entry_rows = np.divmod(unique_pairs, 2**32)
        shorter = np.where(
            self.sizes[queries] < self.sizes[entry_rows], queries, entry_rows
        )
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(self.sizes[shorter]) // _STEP)) + 1
        )
        batches = zip(
            *(
                np.split(rows, boundaries)
                for rows in (queries, shorter, queries + entry_rows - shorter)
            )
        )
        scores, rarest = (
            np.concatenate(parts)[inverse]
            for parts in zip(*(self._products(*batch) for batch in batches))
        )
        hits = np.empty(len(entries), _EMPTY_HITS.dtype)
        hits["probe"], hits["entry"], hits["score"], hits["rarest"] = (
            probes,
            entries,
            scores,
            rarest == self.at[probes],
        )
        return hits.compress(scores >= self.floor[self.owner[probes]])

    def _products(
        self, queries: np.ndarray, shorter: np.ndarray, longer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row pair's dot product and the query-side offset of its rarest shared feature."""
        sizes = self.sizes[shorter]
        pair_idx = np.repeat(np.arange(len(shorter)), sizes)
        offsets = (
            np.arange(len(pair_idx)) + (self.ends[shorter] - np.cumsum(sizes))[pair_idx]
        )
        bloom_matches = np.flatnonzero(
            self.bits[offsets] & (~self.masks[longer])[pair_idx] == 0
        )
        pair_idx = pair_idx[bloom_matches]
        offsets = offsets[bloom_matches]
        lookup_keys = longer[pair_idx] << 32 | self.features[offsets]
        key_idx = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        is_shared = self.keys[key_idx] == lookup_keys
        pair_idx = pair_idx[is_shared]
        offsets = offsets[is_shared]
        longer_offsets = self.by_key[key_idx[is_shared]]
        rarest = self.ends[queries]
        np.minimum.at(
            rarest,
            pair_idx,
            np.where((shorter == queries)[pair_idx], offsets, longer_offsets),
        )
        return (
            np.bincount(
                pair_idx,
                self.weights[offsets] * self.weights[longer_offsets],
                len(shorter),
            ),
            rarest,
        )

    def pairs(
        self, queries: np.ndarray, entries: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        """Build a ``query_id, entry_id, similarity`` table from row indices and scores."""
        ids = [self.rows["query_id"].take(queries), self.rows["entry_id"].take(entries)]
        return pa.table(
            [*ids, np.ascontiguousarray(scores)], ["query_id", "entry_id", "similarity"]
        )


def _rank_hits(hits: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort hits by result list (``lists``), descending score and entry, and return them with their rank per list."""
    order = np.lexsort((hits["entry"], (lists << 32) - _quantize_scores(hits["score"])))
    return hits.take(order), np.arange(len(hits)) - _find_run_starts(lists[order]) + 1


def _band_width(scanned: int, initial_width: int) -> int:
    return min(max(scanned, initial_width), _MAX_BAND_WIDTH)


def scan_top_pairs(rows: pa.Table, initial_width: int, tail_share: float) -> pa.Table:
    """Return up to ``top_n`` pairs per query, including its top matches whose rarest shared feature is in this cell."""
    cell = _Cell(rows, rows["top_n"].fill_null(1).to_numpy().max(), tail_share)
    top_n = cell.rows["top_n"].fill_null(1).to_numpy()[cell.owner]

    def make_batches(
        probes: np.ndarray, prior_hits: np.ndarray, scanned: int
    ) -> Iterator[tuple]:
        for batch in _split_into_chunks(
            probes, _STEP // _band_width(scanned, initial_width)
        ):
            yield batch, prior_hits[
                slice(*np.searchsorted(prior_hits["probe"], [batch[0], batch[-1] + 1]))
            ], scanned

    results = [_EMPTY_HITS]
    pending = list(make_batches(cell.probes, _EMPTY_HITS, 0))
    while pending:
        probes, prior_hits, scanned = pending.pop()
        width = _band_width(scanned, initial_width)
        hits = np.concatenate(
            [prior_hits, cell.hits(*cell.meet(probes, scanned, width))]
        )
        hits, ranks = _rank_hits(hits, hits["probe"])
        nth_hits = hits.compress(ranks == top_n[hits["probe"]])
        hits = hits.compress(ranks <= top_n[hits["probe"]])
        np.maximum.at(
            cell.floor, cell.owner[nth_hits["probe"]], nth_hits["score"] - TOLERANCE
        )
        probes = cell.unfinished(probes, scanned + width)
        is_active = np.isin(hits["probe"], probes)
        results.append(hits.compress(~is_active & hits["rarest"]))
        pending += make_batches(probes, hits.compress(is_active), scanned + width)
    hits = np.concatenate(
        [
            part.compress(part["score"] >= cell.floor[cell.owner[part["probe"]]])
            for part in results
        ]
    )
    hits = hits.take(
        np.unique(cell.owner[hits["probe"]] << 32 | hits["entry"], return_index=True)[1]
    )
    hits, ranks = _rank_hits(hits, cell.owner[hits["probe"]])
    hits = hits.compress(ranks <= top_n[hits["probe"]])
    return cell.pairs(cell.owner[hits["probe"]], hits["entry"], hits["score"])


def scan_spanning_edges(
    rows: pa.Table, initial_width: int, threshold: float
) -> pa.Table:
    """Return ``source, target`` edges, at most one per vector, that span this cell's connected components."""
    cell = _Cell(rows, 1)
    roots = np.arange(len(rows))
    probes = cell.probes
    scanned = 0
    while len(probes):
        width = _band_width(scanned, initial_width)
        for batch in _split_into_chunks(probes, _STEP // width):
            matched_probes, entries = cell.meet(batch, scanned, width)
            disconnected = roots[cell.owner[matched_probes]] != roots[entries]
            hits = cell.hits(matched_probes[disconnected], entries[disconnected])
            hits = hits.compress(
                _quantize_scores(hits["score"]) >= round(threshold * SCORE_SCALE)
            )
            roots = _union_components(roots, cell.owner[hits["probe"]], hits["entry"])
        scanned += width
        probes = cell.unfinished(probes, scanned)
    ids = cell.rows["entry_id"].fill_null(cell.rows["query_id"])
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.table(
        [ids.take(non_roots), ids.take(roots[non_roots])], ["source", "target"]
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of ``left`` and ``right`` pairwise, and return each row's root (lowest connected row)."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
