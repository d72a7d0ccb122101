"""Versioned Parquet tables with atomic commits.

Each write goes to a new numbered subfolder, which becomes the current version once its commit marker
is written. Readers therefore see either the old version or the new one, never a mix, and a job can read
a table while replacing it. The owner of the location is responsible for expiring old versions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.sources import files

COMMIT_MARKER = "_PUBLISHED"
_MANIFEST_FILE = "contents.json"


def list_folder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numbers of the subfolders named ``<prefix>-<number>``, in ascending order."""
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name)
        for name in files.list_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


@dataclass(frozen=True)
class VersionedFolder:
    """A location whose contents are replaced atomically. Supports only one writer at a time."""

    spark: SparkSession
    location: str

    def _version(self, version: int) -> str:
        return f"{self.location}/version-{version:06d}"

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        paths_newest_first = map(
            self._version,
            reversed(list_folder_numbers(self.spark, self.location, "version")),
        )
        return next(
            (
                path
                for path in paths_newest_first
                if files.exists(self.spark, f"{path}/{COMMIT_MARKER}")
            ),
            None,
        )

    def require(self) -> str:
        """Return the path of the latest committed version, or raise ``FileNotFoundError``."""
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"nothing complete is stored at {self.location}")
        return path

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        path = self._version(
            max(list_folder_numbers(self.spark, self.location, "version"), default=0)
            + 1
        )
        yield path
        files.write_json(
            self.spark,
            f"{path}/{COMMIT_MARKER}",
            {"application": self.spark.sparkContext.applicationId},
        )


class StoredTable(VersionedFolder):
    """A table whose data and schema are overwritten together."""

    def create(self, schema: str) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if self.current() is None:
            self.replace(_create_empty_df(self.spark, schema))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        with self.publish() as path:
            rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.parquet(self.require())


@dataclass(frozen=True)
class BatchTable:
    """A table appended to in numbered batches. Rewriting a batch replaces the previous attempt.

    If ``schema`` is set, reading before the first batch returns an empty DataFrame.
    """

    spark: SparkSession
    location: str
    schema: str | None = None

    def _batch(self, batch_id: int) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/batch-{batch_id:09d}")

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` and return a DataFrame over the written files."""
        return (
            self._batch(batch_id)
            .replace(rows.selectExpr("*", f"{batch_id}L AS batch_id"))
            .drop("batch_id")
        )

    def read(self, first_batch: int = 0, stop_batch: float = math.inf) -> DataFrame:
        """Read the committed batches in ``[first_batch, stop_batch)``, including the ``batch_id`` column."""
        batch_ids = [
            n
            for n in list_folder_numbers(self.spark, self.location, "batch")
            if first_batch <= n < stop_batch
        ]
        paths = [
            path for batch_id in batch_ids if (path := self._batch(batch_id).current())
        ]
        if self.schema:
            schema = f"{self.schema}, batch_id bigint"
            return (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else _create_empty_df(self.spark, schema)
            )
        if not paths:
            raise FileNotFoundError(f"no complete batch is stored at {self.location}")
        return self.spark.read.parquet(*paths)


@dataclass(frozen=True)
class PartitionedTable:
    """A table appended to in numbered batches and partitioned by the integer column ``part``.

    Each version's manifest lists the folders of every partition. A partition that would exceed ``most_folders`` is
    compacted into one folder using ``condense``, so its read cost does not grow with the number of batches.
    An old version can only be expired once the current manifest references none of its folders.
    """

    spark: SparkSession
    location: str
    schema: str
    condense: Callable[[DataFrame], DataFrame]
    most_folders: int = 8

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows`` as batch ``batch_id``. Does nothing if this or a later batch is already committed."""
        manifest = self._contents()
        if manifest["last_batch"] is not None and batch_id <= manifest["last_batch"]:
            return
        partitions = manifest["parts"]
        partitions_to_compact = [
            partition
            for partition, folders in partitions.items()
            if len(folders) >= self.most_folders
        ]
        existing_df = self.read(partitions_to_compact)
        rows = existing_df.unionByName(
            rows.withColumn("batch_id", F.lit(batch_id)).select(*existing_df.columns)
        )
        with VersionedFolder(self.spark, self.location).publish() as folder:
            output_df = (
                self.condense(rows) if partitions_to_compact else rows
            ).withColumn("folder", F.col("part"))
            output_df.hint("rebalance", "folder").write.partitionBy("folder").parquet(
                f"{folder}/rows"
            )
            partitions = {
                partition: folders
                for partition, folders in partitions.items()
                if partition not in partitions_to_compact
            }
            for name in files.list_names(self.spark, f"{folder}/rows"):
                if name.startswith("folder="):
                    relative_path = f"{folder.removeprefix(self.location)}/rows/{name}"
                    partitions.setdefault(name.removeprefix("folder="), []).append(
                        relative_path
                    )
            files.write_json(
                self.spark,
                f"{folder}/{_MANIFEST_FILE}",
                {"last_batch": batch_id, "parts": partitions},
            )

    def read(self, partitions: Iterable[int | str] | None = None) -> DataFrame:
        """Read the given partitions (default: all), including ``part`` and ``batch_id``. Other partitions are pruned."""
        folders_by_partition = self._contents()["parts"]
        schema = f"{self.schema}, part bigint, batch_id bigint"
        selected_partitions = (
            folders_by_partition if partitions is None else map(str, partitions)
        )
        paths = [
            self.location + folder
            for partition in selected_partitions
            for folder in folders_by_partition.get(partition, ())
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else _create_empty_df(self.spark, schema)
        )

    def read_touched(self, rows: DataFrame) -> DataFrame:
        """Read the partitions whose ``part`` value appears in ``rows``."""
        return self.read(row.part for row in rows.select("part").distinct().collect())

    def _contents(self) -> dict:
        current_path = VersionedFolder(self.spark, self.location).current()
        return (
            files.read_json(self.spark, f"{current_path}/{_MANIFEST_FILE}")
            if current_path
            else {"last_batch": None, "parts": {}}
        )
