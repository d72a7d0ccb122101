"""A persisted index for lookups by spelling, sharded so that a pattern reads only a few files.

Two tables are sorted and split into evenly sized shards: entries keyed by word, and distinct words keyed by each
of their trigrams. A word or trigram with more rows than fit in one shard is salted across several. A pattern lookup

1. uses the trigram counts table to find the shards of the pattern's rarest n-gram,
2. uses the matching words in those shards to find the shards of their entries.

Each word is stored once per character, which is suitable for headwords but not for full texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.operators.distribution import run_concurrently, lookup_join
from sensefinder.operators.ranking import with_prefix_sum
from sensefinder.operators.word_patterns import (
    TrigramSearch,
    WordIndex,
    join_matches_to_entries,
    with_boundary_markers,
)
from sensefinder.sources.shelves import (
    SHARD_COLUMN,
    ShardedTable,
    compute_rows_per_shard,
)
from sensefinder.sources.workspace import materialize

_COUNT_SCHEMA = "_gram string, _count bigint, _shelves struct<first: int, last: int>"


@dataclass(frozen=True)
class SavedWordIndex(TrigramSearch):
    """Sharded ``entries`` and ``trigrams`` tables, plus ``counts``, which maps each trigram to its shards."""

    entries: ShardedTable
    trigrams: ShardedTable
    counts: DataFrame

    word_columns = ("word", "_shelves")

    @classmethod
    def write(cls, entries: DataFrame, path: str) -> SavedWordIndex:
        """Write rows with a unique ``entry_id`` to a new directory. Null words can never match and are dropped."""
        valid_entries = entries.filter("word IS NOT NULL")
        words, write_entries = _lay_out(valid_entries, "word", ["entry_id"])
        trigrams = (
            WordIndex(with_boundary_markers(words.select(*cls.word_columns)))
            .trigrams()
            .drop("_marked")
        )
        counts, write_trigrams = _lay_out(trigrams, "_gram", ["word", "_place"])
        run_concurrently(
            entries.sparkSession,
            partial(write_entries, f"{path}/entries"),
            partial(write_trigrams, f"{path}/trigrams"),
            partial(counts.write.parquet, f"{path}/counts"),
        )
        return cls.open(entries.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SavedWordIndex:
        """Open an index saved by :meth:`write`."""
        counts = spark.read.schema(_COUNT_SCHEMA).parquet(f"{path}/counts")
        return cls(
            ShardedTable.open(spark, f"{path}/entries"),
            ShardedTable.open(spark, f"{path}/trigrams"),
            counts,
        )

    def gram_counts(self) -> DataFrame:
        return self.counts

    def meet(self, probes: DataFrame) -> DataFrame:
        return with_boundary_markers(
            lookup_join(
                _read_matching_shards(self.trigrams, probes),
                probes.drop("_shelves"),
                ["_gram"],
            )
        )

    def search(self, patterns: DataFrame) -> DataFrame:
        """Join each entry to every row of ``patterns`` whose ``pattern`` matches within its ``word``."""
        matches = self.matches(patterns)
        return join_matches_to_entries(
            _read_matching_shards(self.entries, matches), matches.drop("_shelves")
        )


def _lay_out(
    df: DataFrame, key_col: str, id_cols: list[str]
) -> tuple[DataFrame, Callable[[str], ShardedTable]]:
    """Return each key's ``_count`` and shard range (``_shelves``), and a function that writes the shards.

    ``id_cols`` must uniquely identify the rows within a key.
    """
    counts = materialize(df.groupBy(key_col).agg(F.expr("count(*) AS _count")))
    total_rows = counts.selectExpr("coalesce(sum(_count), 0)").first()[0]
    shard_size = compute_rows_per_shard(df.sparkSession, total_rows)
    num_shards = max(math.ceil(total_rows / shard_size), 1)
    offsets = with_prefix_sum(counts, [key_col], "_count", "_start")
    spans = materialize(
        offsets.withColumn("_width", F.expr(f"IF(_count > {shard_size}, _count, 1)"))
    )

    def write_shards(path: str) -> ShardedTable:
        shard_id = F.expr(
            f"int((_start + pmod(xxhash64({', '.join(id_cols)}), _width)) DIV {shard_size})"
        )
        sharded = lookup_join(df, spans.drop("_count"), [key_col]).select(
            *df.columns, shard_id.alias(SHARD_COLUMN)
        )
        return ShardedTable.write(
            sharded.repartitionById(num_shards, SHARD_COLUMN),
            num_shards,
            [key_col],
            path,
        )

    shard_range = f"struct(int(_start DIV {shard_size}) AS first, int((_start + _width - 1) DIV {shard_size}) AS last) AS _shelves"
    return spans.selectExpr(key_col, "_count", shard_range), write_shards


def _read_matching_shards(table: ShardedTable, lookups: DataFrame) -> DataFrame:
    """Read the shards in the ``_shelves`` ranges of the materialized ``lookups``. Collects one ID per shard."""
    shard_ids = lookups.selectExpr(
        "explode(sequence(_shelves.first, _shelves.last))"
    ).distinct()
    return table.read(row[0] for row in shard_ids.collect())
