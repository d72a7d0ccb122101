"""Data distribution helpers: size-checked broadcasts, salted joins, repartitioning and concurrent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from sensefinder.sources import files
from sensefinder.sources.workspace import (
    materialize,
    materialize_as_table,
    get_checkpoint_dir,
)

BROADCAST_LIMIT_SETTING = "spark.sensefinder.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
_BYTES_PER_FIELD = 16
_BYTES_PER_SHORT_TEXT = 64

# Building a broadcast needs several times its size in memory, so the default limit is also capped at heap / divisor.
_HEAP_DIVISOR = 32

# Spark already splits a scan across all cores once there are this many bytes per core.
_SPLIT_BYTES = 128 * 2**20

# Maximum number of values to inline in a literal IN filter.
MAX_FILTER_VALUES = 200

# Bloom filter sizing: keys per 64-bit word and bits set per key. The false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4

ROWS_PER_SALT_SETTING = "spark.sensefinder.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 200_000

# Maximum number of rows that one task should aggregate or sort in memory.
ROWS_PER_TASK_SETTING = "spark.sensefinder.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


@cache
def _default_broadcast_limit(context: SparkContext) -> int:
    return min(
        DEFAULT_BROADCAST_LIMIT,
        context._jvm.Runtime.getRuntime().maxMemory() // _HEAP_DIVISOR,
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(
        spark.conf.get(
            BROADCAST_LIMIT_SETTING, str(_default_broadcast_limit(spark.sparkContext))
        )
    )


def fits_broadcast(df: DataFrame, num_rows: int) -> bool:
    """Return whether ``num_rows`` narrow rows with the schema of ``df`` fit within the broadcast limit."""
    row_bytes = sum(
        _BYTES_PER_SHORT_TEXT if dtype == "string" else _BYTES_PER_FIELD
        for _, dtype in df.dtypes
    )
    return num_rows * row_bytes <= _get_broadcast_limit(df)


def max_broadcast_rows(df: DataFrame, row_bytes: int) -> int:
    """Return how many rows of ``row_bytes`` bytes fit within the broadcast limit."""
    return max(_get_broadcast_limit(df) // row_bytes, 0)


def broadcast_if_few_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of at most ``max_rows`` narrow rows if it fits the limit.

    Above the limit the join shuffles, and adaptive query execution (AQE) splits its skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes_sql = " + ".join(_field_size_sql(field) for field in df.schema)
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[
        0
    ] <= _get_broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits the limit. It should be cheap to compute twice."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, (StringType, BinaryType)
    ):
        return f"{_BYTES_PER_FIELD}L"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"{_BYTES_PER_FIELD}L + 8L * coalesce(array_size(`{field.name}`), 0)"
    return f"{_BYTES_PER_FIELD}L + coalesce(octet_length(string(`{field.name}`)), 0)"


def filter_with_pushdown(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` value is in ``values_df``, which must have at most ``MAX_FILTER_VALUES`` rows.

    Unlike a join, the predicate is pushed down to the scan, so sorted Parquet files are read only where they match.
    """
    return df.filter(
        F.col(column).isin([row[0] for row in values_df.select(column).collect()])
    )


def apply_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame, max_keys: int
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The keys, at most ``max_keys`` of them, are broadcast as a blocked Bloom filter that stores all bits of a key in
    one word (Putze, Sanders and Singler, 2007). Its size is capped at the default broadcast limit; beyond that the
    false positive rate rises.
    """
    max_words = _default_broadcast_limit(df.sparkSession.sparkContext) // (
        2 * _BYTES_PER_FIELD
    )
    key_sql = f"CAST(`{key}` AS {df.schema[key].dataType.simpleString()})"
    word_sql = f"pmod(xxhash64({key_sql}, 'word'), {min(max_keys // _KEYS_PER_WORD + 1, max_words)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, hash({key_sql}, {seed}))" for seed in range(_BITS_PER_KEY)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_sql} AS _word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_sql} = _word AND (({mask_sql}) & ~_bits) = 0"),
        "left_semi",
    )


def join_large_table(
    df: DataFrame, max_rows: int, large_df: DataFrame, key: str
) -> DataFrame:
    """Join at most ``max_rows`` narrow rows to a much larger table, avoiding a shuffle of its unmatched rows."""
    if fits_broadcast(df, max_rows):
        return large_df.join(F.broadcast(df), key)
    df = materialize(df)
    return salted_join(df, apply_bloom_filter(large_df, key, df, max_rows), [key])


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``df``, whose keys may be arbitrarily skewed, to a materialized lookup table.

    A small lookup table is broadcast. For a narrow one, pass ``table_rows`` as an upper bound on its row count to
    skip measuring it.
    """
    can_broadcast = (
        _is_broadcastable(lookup_df)
        if table_rows is None
        else fits_broadcast(lookup_df, table_rows)
    )
    return (
        df.join(F.broadcast(lookup_df), keys, how)
        if can_broadcast
        else salted_join(df, lookup_df, keys, how)
    )


def selective_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run an inner :func:`lookup_join` in which few rows match.

    Avoids shuffling the unmatched rows of ``df``, however large the lookup table is.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key)
    return salted_join(
        apply_bloom_filter(df, key, lookup_df, lookup_df.count()), lookup_df, [key]
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that detects and salts the hot keys of ``df``, replicating their lookup rows per salt."""
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    df = materialize_as_table(df)
    max_salts_df = df.groupBy(*keys).agg(
        F.expr(f"count(*) DIV {rows_per_salt} AS _last_salt")
    )
    hot_keys_df = broadcast_if_small(materialize(max_salts_df.filter("_last_salt > 0")))

    # Salt by file name and row index, which distinguish duplicate rows and are deterministic across task retries.
    # Rows with a null key never match, so they can go to any partition.
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    salt = F.expr(
        f"IF({keys_not_null}, pmod(_salt, coalesce(_last_salt, 0) + 1), _salt)"
    )
    all_salts = F.expr("explode(sequence(0, coalesce(_last_salt, 0)))")
    hashed_df = df.withColumn(
        "_salt", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    salted_df = hashed_df.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", all_salts
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop(
        "_salt", "_last_salt"
    )


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores if it has fewer input files than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_idle_cores = (
        0 < files.count_input_files(df) < cores
        and files.estimate_size_bytes(df) < cores * _SPLIT_BYTES
    )
    return df.repartition(cores, key) if has_idle_cores else df


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive per-row work, so that even small inputs use every core."""
    repartitioned_df = repartition_if_few_files(df, key)
    return df.repartition(key) if repartitioned_df is df else repartitioned_df


def estimate_task_count(df: DataFrame, num_rows: int) -> int | None:
    """Return the task count that keeps ``num_rows`` within the per-task limit, or None if one per core is enough.

    AQE sizes tasks by input bytes, so it does not account for join fan-out.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        num_rows
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_for_output_rows(df: DataFrame, key: str, output_rows: int) -> DataFrame:
    """Repartition by ``key``, sized by :func:`estimate_task_count` for the ``output_rows`` produced downstream."""
    num_tasks = estimate_task_count(df, output_rows)
    return df.repartition(num_tasks, key) if num_tasks else df.repartition(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that each can use the cores that the others leave idle."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
