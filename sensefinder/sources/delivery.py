"""Unpack a table of raw files (``file_id``, ``content``) into individual files in a folder."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensefinder.operators.distribution import run_concurrently
from sensefinder.sources import files


def extract_file_id(path_column: str) -> Column:
    """Extract the ``file_id`` from a file path written by :func:`unpack`."""
    return (
        F.regexp_extract(path_column, r".*/file_id=(-?\d+)", 1)
        .cast("long")
        .alias("file_id")
    )


def unpack(raw_files_df: DataFrame, folder: str) -> None:
    """Write the files that are not yet in ``folder``. Each file is written atomically by an executor.

    Raises ``OSError`` if the folder is on executor-local disks instead of a shared mount.
    """
    spark, pending_df = raw_files_df.sparkSession, raw_files_df.select(
        "file_id", "content"
    )
    if files.find_data_file(spark, folder):
        existing_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        pending_df = pending_df.join(
            existing_df.select(extract_file_id("path")), "file_id", "left_anti"
        )
    files.make_folder(spark, folder)

    mount_path = files.mounted_path(spark, folder)
    if mount_path is None:
        pending_df.write.mode("append").partitionBy("file_id").text(folder)
        return

    # Write directly: Spark's writer needs a partition folder per file, which is slow to commit and to list.
    def write_file(row: Row) -> None:
        temp_path = Path(mount_path, f".{uuid.uuid4().hex}")
        temp_path.write_bytes(row.content.encode())
        temp_path.rename(temp_path.with_name(f"file_id={row.file_id}.csv"))

    _, expected_count = run_concurrently(
        spark,
        lambda: pending_df.foreach(write_file),
        raw_files_df.select("file_id").distinct().count,
    )
    visible_count = _count_unpacked(mount_path)
    if visible_count < expected_count:
        raise OSError(
            f"only {visible_count} of {expected_count} files are visible in {folder}; all executors must share it"
        )


def _count_unpacked(mount_path: str) -> int:
    return sum(1 for _ in Path(mount_path).glob("file_id=*"))
