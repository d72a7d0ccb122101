"""Tables stored as numbered *shards* of one file each.

Readers list and open only the shards they need, so the cost of planning a lookup is independent of the shard count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from sensefinder.operators.bundles import shuffle_in_bundles
from sensefinder.operators.distribution import fits_broadcast
from sensefinder.sources import files

SHARD_COLUMN = "shelf_number"

ROWS_PER_SHARD_SETTING = "spark.sensefinder.rowsPerShelf"
DEFAULT_ROWS_PER_SHARD = 2_000_000

# Small tables get one shard per core, provided each shard has at least this many rows.
_MIN_ROWS_PER_SHARD = 100_000

_LAYOUT_FILE = "_layout.json"

# Shards are written once and read often, so a high compression level is worth the cost.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}


def compute_rows_per_shard(spark: SparkSession, row_count: int) -> int:
    """Return the target number of rows per shard for a table of ``row_count`` rows."""
    max_rows = _get_max_rows_per_shard(spark)
    return min(
        max_rows,
        max(
            math.ceil(row_count / spark.sparkContext.defaultParallelism),
            _MIN_ROWS_PER_SHARD,
        ),
    )


def worth_bundling(spark: SparkSession, row_count: int) -> bool:
    """Return whether compressing the rows for the shuffle is worthwhile, i.e. they exceed the maximum shard size."""
    return row_count > _get_max_rows_per_shard(spark)


def _get_max_rows_per_shard(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SHARD_SETTING, str(DEFAULT_ROWS_PER_SHARD)))


@dataclass(frozen=True)
class ShardedTable:
    """A Parquet table of ``count`` partitions, numbered from 0 in ``SHARD_COLUMN``. ``empty`` shards have no folder."""

    spark: SparkSession
    folder: str
    schema: StructType
    count: int
    empty: frozenset[int]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        num_shards: int | None,
        sort_columns: Sequence[Column | str],
        folder: str,
    ) -> ShardedTable:
        """Write a DataFrame that is already partitioned by shard, sorting each shard by ``sort_columns``.

        If ``num_shards`` is None, it is inferred from the highest non-empty shard.
        """
        spark = df.sparkSession
        df.sortWithinPartitions(SHARD_COLUMN, *sort_columns).write.options(
            **_COMPRESSION_OPTIONS
        ).partitionBy(SHARD_COLUMN).parquet(folder)
        if num_shards is None:
            partition_specs = (
                name.partition("=") for name in files.list_names(spark, folder)
            )
            num_shards = (
                max(
                    (
                        int(shard_id)
                        for column, _, shard_id in partition_specs
                        if column == SHARD_COLUMN
                    ),
                    default=0,
                )
                + 1
            )
        layout = {
            "count": num_shards,
            "schema": df.schema.jsonValue(),
            "empty": _find_empty_shards(spark, folder, num_shards),
        }
        files.write_json(spark, f"{folder}/{_LAYOUT_FILE}", layout)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedTable:
        """Open a table created by :meth:`write` without listing the files in its shards."""
        if not files.exists(spark, f"{folder}/{_LAYOUT_FILE}"):
            raise FileNotFoundError(
                f"{folder} is not laid out on shelves; an older index must be reinitialized"
            )
        layout = files.read_json(spark, f"{folder}/{_LAYOUT_FILE}")
        empty_shards = (
            layout["empty"]
            if "empty" in layout
            else _find_empty_shards(spark, folder, layout["count"])
        )
        return cls(
            spark,
            folder,
            StructType.fromJson(layout["schema"]),
            layout["count"],
            frozenset(empty_shards),
        )

    @cached_property
    def stored(self) -> DataFrame:
        """All rows, including the shard column. Triggers a file listing of the whole table."""
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def read(self, shard_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given shards, or all shards by default. Fails if a requested shard is missing."""
        if shard_ids is None:
            return self.stored.drop(SHARD_COLUMN)
        paths = [
            f"{self.folder}/{SHARD_COLUMN}={shard_id}"
            for shard_id in sorted(set(shard_ids) - self.empty)
        ]
        data_schema = StructType(
            [field for field in self.schema if field.name != SHARD_COLUMN]
        )
        return self.spark.read.schema(data_schema).parquet(*paths)


def _find_empty_shards(spark: SparkSession, folder: str, num_shards: int) -> list[int]:
    existing_names = set(files.list_names(spark, folder))
    return [
        shard_id
        for shard_id in range(num_shards)
        if f"{SHARD_COLUMN}={shard_id}" not in existing_names
    ]


class ShardedEntries(ShardedTable):
    """Entries sharded by id hash, or located through an id-to-shard *directory* table. Each shard is sorted by id."""

    @classmethod
    def store(
        cls, entries_df: DataFrame, row_count: int, folder: str
    ) -> ShardedEntries:
        """Write entries hash-partitioned by id. The approximate ``row_count`` determines the number of shards."""
        num_shards = max(
            math.ceil(
                row_count / compute_rows_per_shard(entries_df.sparkSession, row_count)
            ),
            1,
        )
        sharded_df = entries_df.withColumn(SHARD_COLUMN, _shard_by_entry_id(num_shards))
        has_simple_types = all(
            field.dataType == StringType() or isinstance(field.dataType, NumericType)
            for field in sharded_df.schema
        )
        if has_simple_types and worth_bundling(entries_df.sparkSession, row_count):
            return cls.write(
                shuffle_in_bundles(sharded_df, SHARD_COLUMN, num_shards, ["entry_id"]),
                num_shards,
                ["entry_id"],
                folder,
            )
        return cls.write(
            sharded_df.repartitionById(num_shards, SHARD_COLUMN),
            num_shards,
            ["entry_id"],
            folder,
        )

    @classmethod
    def store_in_place(
        cls, entries_df: DataFrame, row_count: int, folder: str
    ) -> ShardedEntries:
        """Write each existing partition as a shard, shuffling only the ids to build the directory table.

        Falls back to hash partitioning with :meth:`store` if any partition is too large.
        """
        sharded_df = entries_df.withColumn(SHARD_COLUMN, F.spark_partition_id())
        if (
            not sharded_df.groupBy(SHARD_COLUMN)
            .count()
            .filter(f"count > {2 * _get_max_rows_per_shard(entries_df.sparkSession)}")
            .isEmpty()
        ):
            return cls.store(entries_df, row_count, folder)
        table = cls.write(sharded_df, None, ["entry_id"], folder)
        cls.store(
            table.stored.selectExpr("entry_id", f"{SHARD_COLUMN} AS home"),
            row_count,
            table._directory,
        )
        return table

    def around(self, hits_df: DataFrame) -> DataFrame:
        """Read the shards that may contain any ``entry_id`` in ``hits_df``, which should already be materialized."""
        if self.count == 1:
            return self.read()
        if not files.exists(self.spark, self._directory):
            return self.read(
                row[0]
                for row in hits_df.select(_shard_by_entry_id(self.count))
                .distinct()
                .collect()
            )
        ids_df = hits_df.select("entry_id")
        if not fits_broadcast(ids_df, ids_df.count()):
            return self.read()
        directory_df = ShardedEntries.open(self.spark, self._directory).around(ids_df)
        shard_ids_df = directory_df.join(
            F.broadcast(ids_df), "entry_id", "left_semi"
        ).select("home")
        return self.read(row.home for row in shard_ids_df.distinct().collect())

    @property
    def _directory(self) -> str:
        return f"{self.folder}_directory"


def _shard_by_entry_id(num_shards: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(entry_id), {num_shards}))")
