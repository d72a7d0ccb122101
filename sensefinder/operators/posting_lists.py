"""An inverted index whose layout lets a search skip most postings.

* Features are range-partitioned into shards with roughly equal numbers of postings. A feature with more postings
  than a shard holds is spread over several, so frequent words do not skew file or task sizes.
* Within a shard, each posting list is sorted by descending *scale*. An entry's scale is its highest term count
  divided by its vector norm, so none of its weights exceeds the scale times the feature's IDF.
* Each list is split into *blocks* that grow geometrically. The ``blocks`` table stores each block's maximum weight
  and scale (Ding and Suel, 2011) and its shard range. It has at most 12 rows per feature.
* Features are ordered from rare to common, and a feature's *tail* is the suffix of the vector after it. Each posting
  stores the L2 norm of its tail and a single-word Bloom filter of the tail's features (``mask``).
* ``copy`` numbers the postings of entries with identical vectors within a shard.

A posting is ten times the size of the term count it represents, so saving a large index avoids shuffling postings.
Instead, vectors are hash-partitioned into *segments* of bounded size, and one task inverts each segment into its own
shards. Features are then split into only a few ranges, each with one shard per segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensefinder.operators.bundles import rank_within_partitions, shuffle_in_bundles
from sensefinder.operators.distribution import MAX_FILTER_VALUES, broadcast_if_few_rows
from sensefinder.operators.model import VECTOR_COLUMNS, Model
from sensefinder.operators.ranking import LONGEST_HEAD, with_prefix_sum
from sensefinder.operators.segments import FeatureLookup, invert, rebuild_vectors
from sensefinder.sources.shelves import (
    SHARD_COLUMN,
    ShardedTable,
    compute_rows_per_shard,
    worth_bundling,
)

# Postings per shard in a list's first block, and the factor by which each later block's end offset grows.
FIRST_BLOCK_SIZE = 32
BLOCK_GROWTH_FACTOR = 4
_MAX_BLOCKS = 12

SEGMENT_THRESHOLD_SETTING = "spark.sensefinder.segmentsAbovePostings"
DEFAULT_SEGMENT_THRESHOLD = 4_000_000
SHARDS_PER_SEGMENT = 8

# Tail norms and scales are used only as upper bounds, so they are rounded up to this many steps per unit.
_TAIL_QUANTIZATION_STEPS = 2**10
_SCALE_QUANTIZATION_STEPS = 2**14

# SQL for the three bits that a feature sets in a Bloom filter mask.
FEATURE_MASK_SQL = " | ".join(
    f"shiftleft(1L, hash(bigint(feature), {seed}))" for seed in range(3)
)

# Sort order within a posting list. Postings that differ only in the last column come from duplicate vectors.
_POSTING_SORT_COLUMNS = ("minus_scale", "norm", "shape", "mask", "entry_id")

_INVERTED_SCHEMA = "norm double, top_tf int, copy int, place int, feature int, tf int, mask bigint, tail double"

_BLOCK_SCHEMA = (
    "feature bigint, block int, size bigint, top_weight double, top_scale float, least_scale float,"
    " first_shelf int, last_shelf int"
)


def tail_aggregate_sql(aggregate: str, key: str, num_skipped: int = 0) -> str:
    """Return SQL that aggregates each feature's tail per ``key``, excluding its ``num_skipped`` rarest features."""
    frame = f"ORDER BY df DESC, feature DESC ROWS BETWEEN UNBOUNDED PRECEDING AND {num_skipped + 1} PRECEDING"
    return f"coalesce({aggregate} OVER (PARTITION BY {key} {frame}), 0)"


def collect_feature_lookup(
    model: Model, tie_order: str = "descending"
) -> FeatureLookup:
    """Collect a model's features into a lookup for tasks.

    When features are ordered from common to rare, ``tie_order`` is the sort direction of ids with equal ``df``.
    """
    features = model.idf_table().selectExpr(
        "feature", "df", "idf", f"{FEATURE_MASK_SQL} AS bits"
    )
    return FeatureLookup.of(features.toArrow(), tie_order)


def should_segment(model: Model) -> bool:
    """Return whether to save the index in segments: its features can be broadcast and its postings exceed the limit."""
    limit = int(
        model.features.sparkSession.conf.get(
            SEGMENT_THRESHOLD_SETTING, str(DEFAULT_SEGMENT_THRESHOLD)
        )
    )
    return model.fits_in_tasks() and model.postings > limit


@dataclass(frozen=True)
class PostingsSubset:
    """Stored ``postings`` that cover a set of requested blocks, whose minimum scale is ``least_scale``.

    ``size`` is the total size of each list's largest requested block, and ``requests`` is the number of request rows.
    """

    postings: DataFrame
    size: int
    least_scale: float
    requests: int


@dataclass(frozen=True)
class PostingLists:
    """A model's sharded postings (``shelves``) and their block statistics (``blocks``)."""

    model: Model
    shelves: ShardedTable
    blocks: DataFrame

    @classmethod
    def write(cls, postings: DataFrame, model: Model, folder: str) -> PostingLists:
        """Build the inverted index from the vectors of a model's entries and write it to ``folder``."""
        shard_size = compute_rows_per_shard(postings.sparkSession, model.postings)
        num_shards = max(math.ceil(model.postings / shard_size), 1)
        sharded = _with_shard(_with_entry_summary(postings), model, shard_size)
        ranked = _rank_postings(sharded, num_shards, model.postings).selectExpr(
            "*",
            f"shiftright(shape, 32) / {_TAIL_QUANTIZATION_STEPS} AS tail",
            "place - rank + 1 AS copy",
        )
        return cls._store(_assign_blocks(ranked), num_shards, model, folder)

    @classmethod
    def write_segments(
        cls, counts: DataFrame, model: Model, folder: str
    ) -> PostingLists:
        """Like :meth:`write`, but build the index per segment from ``entry_id, features, counts`` rows."""
        num_segments = _segment_count(model)
        first_shard_sql = f"int(start * {SHARDS_PER_SEGMENT} DIV {model.postings + 1}) * {num_segments} AS first_shelf"
        ranges = _compute_list_offsets(model).selectExpr(
            "feature", "df", first_shard_sql
        )
        lookup = F.broadcast(ranges.withColumn("idf", model.profile.idf(model.size)))
        columns = {
            SHARD_COLUMN: F.expr("first_shelf + segment"),
            "tf": F.expr("bigint(tf)"),
            "tfidf": F.expr("idf * tf"),
        }
        ranked = lookup.join(
            _build_segment_postings(counts, model, num_segments), "feature"
        ).withColumns(columns)
        return cls._store(
            _assign_blocks(ranked, num_segments),
            SHARDS_PER_SEGMENT * num_segments,
            model,
            folder,
        )

    @classmethod
    def _store(
        cls, postings: DataFrame, count: int, model: Model, folder: str
    ) -> PostingLists:
        shards = ShardedTable.write(postings, count, ["feature"], f"{folder}/postings")
        _compute_block_stats(shards.stored).write.parquet(f"{folder}/blocks")
        return cls.open(postings.sparkSession, model, folder)

    @classmethod
    def open(cls, spark: SparkSession, model: Model, folder: str) -> PostingLists:
        """Open the posting lists that :meth:`write` saved to ``folder``."""
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
        return cls(model, ShardedTable.open(spark, f"{folder}/postings"), blocks)

    def with_blocks(self, rows: DataFrame) -> DataFrame:
        """Join ``rows`` to the block statistics on ``feature``, repeating each row once per block."""
        return rows.join(
            broadcast_if_few_rows(
                self.blocks, self.model.profile.max_features * _MAX_BLOCKS
            ),
            "feature",
        )

    def extract(self, requested_blocks: DataFrame) -> PostingsSubset:
        """Read the postings requested by rows from :meth:`with_blocks`. Collects one row per feature to the driver.

        Only the required shards are opened. Filters on the minimum scale, and on the features if there are few, are
        pushed down to the scan so that it can skip pages.
        """
        aggregates = [
            F.min("first_shelf"),
            F.max("last_shelf"),
            F.min("least_scale"),
            F.max("size"),
            F.count("*"),
        ]
        per_feature = requested_blocks.groupBy("feature").agg(*aggregates).toArrow()
        features, first_shards, last_shards, scales, sizes, counts = (
            per_feature.to_pydict().values()
        )
        postings = self.shelves.read(
            shard
            for first, last in zip(first_shards, last_shards)
            for shard in range(first, last + 1)
        )
        if 0 < len(features) <= MAX_FILTER_VALUES:
            postings = postings.filter(f"feature IN ({', '.join(map(str, features))})")
        min_scale = min(scales, default=0.0)
        return PostingsSubset(
            down_to(postings, min_scale), sum(sizes), min_scale, sum(counts)
        )

    def postings(self, vectors: DataFrame | None = None) -> DataFrame:
        """Return postings without index metadata: all of them, or at least those of the features in ``vectors``."""
        stored = (
            self.shelves.read()
            if vectors is None
            else self.extract(self.with_blocks(vectors)).postings
        )
        return stored.select("entry_id", *VECTOR_COLUMNS)

    def counts(self) -> DataFrame:
        """Return one ``entry_id, features, counts`` row per vector, without reading or shuffling any weights."""
        stored = self.shelves.read()
        num_partitions = _segment_count(self.model)
        partition_sql = f"int(pmod(xxhash64(entry_id), {num_partitions})) AS part"
        keyed = stored.selectExpr(
            "entry_id", "int(feature) AS feature", "int(tf) AS tf", partition_sql
        )
        schema = keyed.selectExpr(
            "entry_id", "array(feature) AS features", "array(tf) AS counts"
        ).schema.toNullable()
        return shuffle_in_bundles(
            keyed,
            "part",
            num_partitions,
            ["entry_id"],
            ["feature"],
            rebuild_vectors,
            schema,
        )


def down_to(postings: DataFrame, min_scale: float) -> DataFrame:
    """Filter stored lists to the prefixes that hold every posting of entries with a scale of at least ``min_scale``."""
    return postings.filter(f"scale >= float({min_scale}D)")


def _with_entry_summary(postings: DataFrame) -> DataFrame:
    """Add a compact summary of its entry's vector to each posting.

    Weight and scale can be derived from ``norm`` and the highest term count, ``top_tf``. ``shape`` packs a vector hash
    into its low 32 bits and the tail norm into the high bits. Equal norms, masks and shapes imply equal vectors.
    """
    frame = "ORDER BY df DESC, feature DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    window = f"OVER (PARTITION BY entry_id {frame})"
    quantized_tail = f"ceil(sqrt({tail_aggregate_sql('sum(weight * weight)', 'entry_id')}) * {_TAIL_QUANTIZATION_STEPS})"
    return postings.selectExpr(
        *postings.drop("weight").columns,
        f"coalesce(max(try_divide(tfidf, weight)) {window}, 1D) AS norm",
        f"max(IF(weight > 0, tf, 0)) {window} AS top_tf",
        f"shiftleft({quantized_tail}, 32) | shiftrightunsigned(bit_xor(xxhash64(feature, tf)) {window}, 32) AS shape",
        f"{tail_aggregate_sql(f'bit_or({FEATURE_MASK_SQL})', 'entry_id')} AS mask",
    )


def _segment_count(model: Model) -> int:
    return max(
        math.ceil(
            model.postings
            / compute_rows_per_shard(model.features.sparkSession, model.postings)
        ),
        1,
    )


def _build_segment_postings(
    counts: DataFrame, model: Model, num_segments: int
) -> DataFrame:
    """Hash-partition vectors by entry id and invert them, returning one partition of postings per ``segment``."""
    feature_lookup = collect_feature_lookup(model)

    def invert_segment(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        if segment_tables := list(tables):
            yield from invert(pa.concat_tables(segment_tables), feature_lookup)

    segment_sql = f"int(pmod(xxhash64(entry_id), {num_segments})) AS segment"
    keyed = counts.selectExpr(segment_sql, "entry_id", "features", "counts")
    schema = StructType(
        [*keyed.schema[:2].toNullable(), *StructType.fromDDL(_INVERTED_SCHEMA)]
    )
    return shuffle_in_bundles(
        keyed, "segment", num_segments, ["entry_id"], work=invert_segment, schema=schema
    )


def _compute_list_offsets(model: Model) -> DataFrame:
    """Return ``feature, df, start``: each list's length, taken from the model, and the total length of earlier lists."""
    lengths = model.features.select("feature", "df")
    if model.profile.max_features <= LONGEST_HEAD:
        return lengths.coalesce(1).selectExpr(
            "*", "sum(df) OVER (ORDER BY feature) - df AS start"
        )
    return with_prefix_sum(lengths, ["feature"], "df", "start")


def _with_shard(postings: DataFrame, model: Model, size: int) -> DataFrame:
    """Add the shard column by splitting the concatenated posting lists into ranges of ``size`` postings."""
    offsets = broadcast_if_few_rows(
        _compute_list_offsets(model).select("feature", "start"),
        model.profile.max_features,
    )
    shard = F.expr(
        f"int((start + IF(df > {size}, pmod(xxhash64(entry_id), df), 0)) DIV {size})"
    )
    return (
        postings.join(offsets, "feature").withColumn(SHARD_COLUMN, shard).drop("start")
    )


def _rank_postings(
    postings: DataFrame, num_shards: int, num_postings: int
) -> DataFrame:
    """Repartition postings by shard, sort each list, and add each posting's row number (``place``) and ``rank``."""
    if worth_bundling(postings.sparkSession, num_postings):
        derived = {"minus_scale": pc.negate(pc.field("top_tf") / pc.field("norm"))}
        return rank_within_partitions(
            postings,
            SHARD_COLUMN,
            num_shards,
            "feature",
            _POSTING_SORT_COLUMNS,
            derived,
            varied=_POSTING_SORT_COLUMNS[1:],
        )
    window_spec = f"PARTITION BY {SHARD_COLUMN}, feature ORDER BY {', '.join(_POSTING_SORT_COLUMNS[:-1])}"
    partitioned = postings.repartitionById(num_shards, SHARD_COLUMN).selectExpr(
        "*", "-top_tf / norm AS minus_scale"
    )
    return partitioned.selectExpr(
        "*", f"row_number() OVER ({window_spec}, entry_id) AS place"
    ).selectExpr("*", f"rank() OVER ({window_spec}) AS rank")


def _assign_blocks(numbered: DataFrame, num_segments: int = 1) -> DataFrame:
    """Assign each posting a ``block`` and project to the storage schema. Blocks are divided evenly among segments."""
    ends = [
        math.ceil(FIRST_BLOCK_SIZE * BLOCK_GROWTH_FACTOR**block / num_segments)
        for block in range(_MAX_BLOCKS - 1)
    ]
    block_sql = " + ".join(f"int(place > {end})" for end in ends)
    return numbered.withColumn("weight", F.expr("tfidf / norm")).selectExpr(
        SHARD_COLUMN,
        "entry_id",
        *VECTOR_COLUMNS,
        f"float(ceil(top_tf / norm * 1.0000002D * {_SCALE_QUANTIZATION_STEPS}) / {_SCALE_QUANTIZATION_STEPS}) AS scale",
        "mask",
        f"float(ceil(tail * {_TAIL_QUANTIZATION_STEPS}) / {_TAIL_QUANTIZATION_STEPS}) AS tail_length",
        f"{block_sql} AS block",
        "copy",
    )


def _compute_block_stats(stored: DataFrame) -> DataFrame:
    return stored.groupBy(F.expr("bigint(feature) AS feature"), "block").agg(
        F.expr("count(*) AS size"),
        F.expr("max(weight) AS top_weight"),
        F.expr("max(scale) AS top_scale"),
        F.expr("min(scale) AS least_scale"),
        F.expr(f"min({SHARD_COLUMN}) AS first_shelf"),
        F.expr(f"max({SHARD_COLUMN}) AS last_shelf"),
    )
