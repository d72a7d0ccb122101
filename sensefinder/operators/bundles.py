"""Shuffles that transfer rows in compressed columnar *bundles*.

A regular shuffle stores every field of every row in its own 8-byte word. The same rows are far smaller as columns.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

# Pickle this module by value with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes a task buffers before splitting the rows into bundles, and maximum number of rows per output batch.
_MAX_BUFFER_BYTES = 48 * 2**20
_ROWS_PER_BATCH = 2**16


def shuffle_in_bundles(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    varied: Sequence[str] = (),
    sort_cols: Sequence[str] = (),
    work: Callable[[Iterator[pa.Table]], Iterator[pa.Table]] = iter,
    schema: StructType | None = None,
) -> DataFrame:
    """Like ``repartitionById(num_partitions, partition_col)``, optionally applying ``work`` to each partition.

    ``schema`` is the output schema of ``work``. Two hints improve compression: ``varied`` lists the high-cardinality
    columns, and ``sort_cols`` gives the row order in which the other columns repeat their values most.
    """
    byte_split_cols = _get_64bit_column_paths(df.select(*varied).schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in _buffer_batches(batches):
            groups = list(_split_into_groups(buffered, [partition_col], sort_cols))
            partition_ids = pa.array(
                [group[partition_col][0].as_py() for group in groups], pa.int32()
            )
            yield pa.record_batch(
                [
                    partition_ids,
                    pa.array(
                        [_serialize_bundle(group, byte_split_cols) for group in groups]
                    ),
                ],
                ["part", "bundle"],
            )

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = (
            pq.ParquetFile(bundle.as_buffer())
            for batch in batches
            for bundle in batch["bundle"]
        )
        for table in work(bundle.read(use_threads=False) for bundle in bundles):
            yield from table.to_batches(_ROWS_PER_BATCH)

    shuffled = df.mapInArrow(pack, "part int, bundle binary").repartitionById(
        num_partitions, "part"
    )
    return shuffled.mapInArrow(unpack, schema or df.schema)


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    num_tasks: int,
    work: Callable[[pa.Table], pa.Table],
    schema: StructType,
    varied: Sequence[str] = (),
) -> DataFrame:
    """Like ``groupBy(keys).applyInArrow(work, schema)`` for non-null integer keys. A task loads all its groups at once."""

    def process_groups(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for partition in _concat_tables(tables):
            yield from map(work, _split_into_groups(partition, keys))

    with_task_id = df.withColumn("_task", F.pmod(F.hash(*keys), F.lit(num_tasks)))
    return shuffle_in_bundles(
        with_task_id, "_task", num_tasks, varied, keys, process_groups, schema
    )


def rank_within_partitions(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    group_col: str,
    sort_cols: Sequence[str],
    derived_cols: Mapping[str, pc.Expression],
    varied: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``partition_col`` and add the row number (``place``) and ``rank`` within each ``group_col`` there.

    Rows are ordered by ``sort_cols``. The last sort column is a tie-breaker and only affects ``place``; the others
    must be numeric and non-null. ``derived_cols`` are computed after the shuffle and are not included in the output.
    """

    def add_ranks(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for partition in _concat_tables(tables):
            columns = {
                name: derived_cols.get(name, pc.field(name))
                for name in (group_col, *sort_cols)
            }
            keys = (
                ds.dataset(partition)
                .to_table(columns=columns, use_threads=False)
                .combine_chunks()
            )
            sort_indices = pc.sort_indices(
                keys, [(name, "ascending") for name in columns]
            )
            keys = keys.take(sort_indices)
            ordered = partition.take(sort_indices)
            row_index = np.arange(len(ordered), dtype=np.int32)
            group_start = np.maximum.accumulate(
                row_index * _is_group_start(keys, [group_col])
            )
            tie_start = np.maximum.accumulate(
                row_index * _is_group_start(keys, [group_col, *sort_cols[:-1]])
            )
            yield ordered.append_column(
                "place", [row_index - group_start + 1]
            ).append_column("rank", [tie_start - group_start + 1])

    schema = StructType(list(df.schema)).add("place", "integer").add("rank", "integer")
    return shuffle_in_bundles(
        df, partition_col, num_partitions, varied, [group_col], add_ranks, schema
    )


def _get_64bit_column_paths(columns: StructType) -> list[str]:
    """Return the Parquet paths of the columns that hold 64-bit numbers or arrays of them."""
    dtypes = {field.name: field.dataType for field in columns}
    dtypes |= {
        f"{name}.list.element": dtype.elementType
        for name, dtype in dtypes.items()
        if isinstance(dtype, ArrayType)
    }
    return [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, (LongType, DoubleType))
    ]


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_bytes += batch.nbytes
        if num_bytes >= _MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _concat_tables(tables: Iterator[pa.Table]) -> list[pa.Table]:
    """Return a list holding the concatenated table, or an empty list if there are no tables."""
    tables = list(tables)
    return [pa.concat_tables(tables).combine_chunks()] if tables else []


def _is_group_start(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows in a sorted table that start a run of equal keys."""
    return np.append(
        True, np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    )


def _split_into_groups(
    table: pa.Table, keys: Sequence[str], sort_cols: Sequence[str] = ()
) -> Iterator[pa.Table]:
    sort_indices = np.lexsort(
        [table[name].to_numpy() for name in reversed([*keys, *sort_cols])]
    )
    starts = np.flatnonzero(
        _is_group_start(table.select(list(keys)).take(sort_indices), keys)
    )
    return map(table.combine_chunks().take, np.split(sort_indices, starts[1:]))


def _serialize_bundle(table: pa.Table, byte_split_cols: Sequence[str]) -> bytes:
    """Serialize to Parquet, with byte stream split encoding for ``byte_split_cols`` and dictionary encoding otherwise."""
    paths = [
        path
        for column in table.column_names
        for path in (column, f"{column}.list.element")
    ]
    encodings = {
        "use_dictionary": [path for path in paths if path not in byte_split_cols],
        "use_byte_stream_split": list(byte_split_cols),
    }
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", write_statistics=False, **encodings)
    return sink.getvalue().to_pybytes()
