"""File utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return a non-empty file that Spark would read under ``path``, if any, without a full listing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        child_path = status.getPath().toString()
        if status.isDirectory():
            if data_file := find_data_file(spark, child_path):
                return data_file
        elif status.getLen() > 0:
            return child_path
    return None


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, it is based on the file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the total input file size of a DataFrame that reads a single source."""
    return int(
        scan_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes`` as a number."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's file splits and partitions so that they are identical on every read.

    Otherwise Spark recomputes them for each plan, based on the cluster's core count at that time.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path`` if it is on a mounted file system, or None if it is in a remote store."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in ``parent``, and delete only that folder when the block exits."""
    folder = make_temporary_folder(spark, parent)
    fs, hadoop_path = _resolve_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file. Fails without overwriting if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(value), "utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
