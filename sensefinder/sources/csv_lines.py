"""Assemble CSV lines into records on the executors, one Arrow batch at a time.

Rows arrive in file order with their ``split``, their ``line``, and two flags for whether the line ends inside a
quoted field: ``opens`` applies if the line starts outside quotes, and ``stays`` if it starts inside.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

# Serialize this module with the task closure so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_SUMMARY_SCHEMA = "split bigint, path string, start bigint, task bigint, opens boolean, stays boolean, written boolean"
RECORD_SCHEMA = "split bigint, record binary, finished boolean"


def summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per split with its overall quote state flags and whether any line is non-empty (``written``)."""
    for split, split_batches in _group_by_split(batches):
        opens, stays, has_content = False, True, False
        for batch in split_batches:
            opens = bool(_compute_quote_state(batch, opens)[-1])
            stays = bool(_compute_quote_state(batch, stays)[-1])
            has_content = has_content or pc.any(batch["written"]).as_py()
        location = {
            "split": split,
            "path": batch["path"][0].as_py(),
            "start": batch["start"][0].as_py(),
        }
        summary = {
            "task": TaskContext.get().partitionId(),
            "opens": opens,
            "stays": stays,
            "written": has_content,
        }
        yield pa.RecordBatch.from_pylist([location | summary])


def read_continuation_lines(
    continued: Collection[int],
    tasks: Collection[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the leading partial record of each ``continued`` split. Only partitions in ``tasks`` are read."""
    if TaskContext.get().partitionId() in tasks:
        for split, split_batches in _group_by_split(batches):
            if split in continued:
                yield next(_assemble_records(split, split_batches, inside=True))[:1]


def read_split_records(
    continued: Collection[int],
    headed: Collection[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start in each split, skipping empty lines and the header in ``headed`` splits."""
    for split, split_batches in _group_by_split(batches):
        continuations_to_skip = int(split in continued)
        headers_to_skip = int(split in headed)
        for records in _assemble_records(
            split, split_batches, inside=split in continued
        ):
            owned_records = records[continuations_to_skip:].filter(
                pc.binary_length(pc.field("record")) > 0
            )
            yield owned_records[headers_to_skip:]
            continuations_to_skip = 0
            headers_to_skip = headers_to_skip * (len(owned_records) == 0)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def slice_at_split_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return groupby(slice_at_split_boundaries(), lambda batch: batch["split"][0].as_py())


def _compute_quote_state(batch: pa.RecordBatch, inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, from the parity of toggles since the last line with a fixed end state."""
    opens, stays = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(1, len(opens) + 1), 0)
    )
    return np.append(inside, opens ^ toggle_parity)[last_reset_index] ^ toggle_parity


def _assemble_records(
    split: int, batches: Iterable[pa.RecordBatch], inside: bool
) -> Iterator[pa.RecordBatch]:
    """Join a split's lines into records across quoted line breaks. The last record may not be ``finished``."""

    def build_record_batch(
        line_arrays: list[pa.Array], end_offsets: np.ndarray, finished: bool
    ) -> pa.RecordBatch:
        lines_per_record = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), pa.concat_arrays(line_arrays)
        )
        columns = [
            np.full(len(end_offsets), split),
            pc.binary_join(lines_per_record, b"\n"),
            np.full(len(end_offsets), finished),
        ]
        return pa.record_batch(columns, ["split", "record", "finished"])

    buffer = []
    for batch in batches:
        ends_inside = _compute_quote_state(batch, inside)
        lines = batch["line"].cast(pa.binary())
        inside, end_offsets = ends_inside[-1], np.flatnonzero(~ends_inside) + 1
        if len(end_offsets):
            yield build_record_batch(
                [*buffer, lines], sum(map(len, buffer)) + end_offsets, True
            )
            buffer, lines = [], lines[end_offsets[-1] :]
        buffer.append(lines)
    if inside:
        yield build_record_batch(buffer, np.array([sum(map(len, buffer))]), False)
