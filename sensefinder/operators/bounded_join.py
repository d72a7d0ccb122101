"""A similarity join for very large query sets, partitioned by feature and pruned with score bounds.

The number of pairs that share a word is quadratic in the dictionary size, so pairs are never stored or shuffled
before scoring. The vectors are shuffled instead. Features are hashed into groups, a vector is replicated once to each
group that has one of its features, and an oversized group is split into *cells* of bounded size. A task scores the
pairs in its cell and emits at most ``top_n`` per query. A *wide* vector would be replicated to too many groups, so
these few are joined to all other vectors in two dedicated groups, once as queries and once as entries. A task prunes
the pairs that provably cannot be in the result:

* Every query has a score threshold (``floor``), a lower bound on its results that rises as hits are found.
* Features are ordered from rare to frequent. A pair is matched on its rarest shared feature, so only
  that feature and the more frequent ones (its *tail*) contribute to the score. Their L2 norm is the posting's
  *suffix norm*, and the score is at most the product of the two suffix norms.
* Postings are bucketed into bands by suffix norm, and a query scans only the bands that can reach its threshold.
  Frequent words come last and have small suffix norms, so few of their postings are ever scanned.
* Postings whose suffixes have identical features and weights share a *shape*. They score the same, so only the
  first few of each shape can be in any result. This handles any number of duplicates and boilerplate phrases.
* A long posting list is split by the next feature a pair shares, with an extra list for pairs that share none.
  Most of its pairs have nothing else in common, and are skipped unless that one feature reaches the threshold.

The join is exact by default. A ``tail_share`` below 1 makes it approximate, by the same rule at any data size: a
query's tail is assumed to add at most that fraction of its maximum contribution. Few pairs share their whole
tails, so this skips many postings while missing few hits. Returned pairs still have exact scores.

See Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007), and Anastasiu and
Karypis, "L2AP" (2014), for bounds of this kind, and Vernica, Carey and Li (2010) for the groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensefinder.functions.scores import TOLERANCE
from sensefinder.operators.bundles import apply_to_groups
from sensefinder.operators.distribution import broadcast_if_few_rows
from sensefinder.operators.list_scan import scan_top_pairs, scan_spanning_edges
from sensefinder.operators.model import Model
from sensefinder.operators.posting_lists import collect_feature_lookup
from sensefinder.operators.segments import pack_rarest_first, restore_weights
from sensefinder.sources.workspace import materialize, materialize_as_table

# Number of shapes in the first band of a list. Each later band is as large as all previous bands combined.
SHAPES_PER_BAND = 16

# Approximate maximum number of weights on each side of a cell, and number of query vectors per salt in a group.
WEIGHTS_PER_CELL = 1_500_000
COPIES_PER_SALT = 200_000

_CELLS_PER_TASK = 4

# A vector with at most this many prefix postings is never wide. Wide vectors use the two reserved group ids below.
NARROW_POSTINGS = 128
_WIDE_QUERIES, _WIDE_ENTRIES = -1, -2

# A small join gets one group per core, provided each group has at least this many weights.
_MIN_WEIGHTS_PER_CELL = 50_000

_PACKED_VECTOR_SCHEMA = "features array<bigint>, weights array<double>, norm double"


def find_threshold_candidates(
    postings: DataFrame, threshold: float, depth: int, tail_share: float = 1.0
) -> DataFrame:
    """Return ``query_id, entry_id, similarity`` rows that include each entry's top matches at or above ``threshold``.

    Covers each entry's top ``depth`` matches, except the entry itself. Scores are exact and pairs are unique.
    """
    vectors = _with_self_join_columns(
        _pack_vectors(postings, "entry_id"), threshold, depth
    )
    return _find_top_pairs(vectors, tail_share).filter("query_id <> entry_id")


def find_spanning_edges(postings: DataFrame, threshold: float) -> DataFrame:
    """Return sparse ``source, target`` edges with the same connected components as all pairs at or above ``threshold``."""
    vectors = _with_self_join_columns(_pack_vectors(postings, "entry_id"), threshold, 1)
    band_size = SHAPES_PER_BAND
    schema = vectors.selectExpr(
        "entry_id AS source", "entry_id AS target"
    ).schema.toNullable()
    return _apply_per_cell(
        vectors, lambda rows: scan_spanning_edges(rows, band_size, threshold), schema
    )


def find_cross_origin_candidates(
    postings: DataFrame, members: DataFrame, scope: str, origin: str
) -> DataFrame:
    """Return candidates that include each entry's best match with the same ``scope`` and a different ``origin``.

    The output schema is that of :func:`find_threshold_candidates`. ``members`` has ``entry_id`` and these two
    columns. An entry with a null in either has no match.
    """
    members = members.selectExpr(
        "entry_id", f"`{scope}` AS scope", f"`{origin}` AS origin"
    ).dropna()
    return _find_top_pairs(
        _with_self_join_columns(
            _pack_vectors(postings, "entry_id").join(members, "entry_id"), 0.0, 1
        )
    )


def find_query_candidates(
    postings: DataFrame, vectors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return ``query_id, entry_id, similarity`` candidates, with exact scores, that include each query's top entries.

    ``limits`` has each ``query_id`` to answer and its ``top_n``. The optional ``least`` and ``sought`` columns
    set a minimum score for the query's hits.
    """
    return _find_top_pairs(
        _union_with_queries(_pack_vectors(postings, "entry_id"), vectors, limits)
    )


def find_candidates_from_counts(
    counts: DataFrame, model: Model, vectors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Like :func:`find_query_candidates`, for rows with an ``entry_id``, its ``features`` and their ``counts``.

    An entry is replicated once per queried feature, so it is shuffled as raw counts, which are very compact.
    Each cell converts them to weights using the ``model``, which must fit in task memory.
    """
    feature_lookup = collect_feature_lookup(model, "ascending")
    query_features = vectors.select("feature").distinct().toArrow()[0].to_numpy()

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_rarest_first(
                pa.table(batch), feature_lookup, query_features
            ).to_batches()

    schema = (
        counts.schema[:1].toNullable().fields
        + StructType.fromDDL(_PACKED_VECTOR_SCHEMA).fields
    )
    entries = counts.mapInArrow(pack_entries, StructType(schema))
    return _find_top_pairs(
        _union_with_queries(entries, vectors, limits),
        prepare=lambda rows: restore_weights(rows, feature_lookup),
    )


def _union_with_queries(
    entries: DataFrame, vectors: DataFrame, limits: DataFrame
) -> DataFrame:
    thresholds = [
        F.coalesce(name, F.lit(0.0)) if name in limits.columns else F.lit(0.0)
        for name in ("least", "sought")
    ]
    limits = limits.select(
        "query_id", "top_n", (F.greatest(*thresholds) - TOLERANCE).alias("floor")
    )
    queries = _pack_vectors(vectors, "query_id").join(limits, "query_id")
    return queries.unionByName(entries, allowMissingColumns=True)


def _pack_vectors(postings: DataFrame, key: str) -> DataFrame:
    """Return one row per non-zero vector: its ``key``, its ``features`` from rare to frequent, and their ``weights``.

    The weights must still be divided by the row's ``norm``. If the postings have a ``norm`` column, the weights are
    shuffled unnormalised: the same few values then repeat across vectors and compress well.
    """
    weight, norm = (
        ("tfidf", "max(norm)") if "norm" in postings.columns else ("weight", "1D")
    )
    item = f"struct(-df, bigint(feature) AS feature, {weight} AS weight)"
    items = F.expr(f"sort_array(collect_list({item}), false) AS items")
    vectors = (
        postings.filter("weight > 0").groupBy(key).agg(items, F.expr(f"{norm} AS norm"))
    )
    return vectors.selectExpr(
        key, "items.feature AS features", "items.weight AS weights", "norm"
    )


def _with_self_join_columns(
    vectors: DataFrame, threshold: float, top_n: int
) -> DataFrame:
    return vectors.selectExpr(
        "*",
        "entry_id AS query_id",
        f"{top_n} AS top_n",
        f"{threshold - TOLERANCE}D AS floor",
    )


def _find_top_pairs(
    vectors: DataFrame,
    tail_share: float = 1.0,
    prepare: Callable[[pa.Table], pa.Table] = lambda rows: rows,
) -> DataFrame:
    schema = (
        vectors.select("query_id", "entry_id")
        .schema.toNullable()
        .add("similarity", "double")
    )
    band_size = SHAPES_PER_BAND
    return _apply_per_cell(
        vectors,
        lambda rows: scan_top_pairs(prepare(rows), band_size, tail_share),
        schema,
    )


def _apply_per_cell(
    vectors: DataFrame, work: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``work`` to cells that co-locate each query, once per group, with every entry whose prefix is in that group.

    A vector's prefix is its first ``in_reach`` postings, whose suffix norms reach its threshold. A vector is a query
    if it has a ``query_id`` and an entry if it has an ``entry_id``; it may be both. ``places`` holds the indices of
    its postings that belong to the cell. With a ``scope``, all of a vector's postings go to that scope's group.
    """
    prefix_length = """aggregate(reverse(weights), (0D AS squares, 0 AS count), (tail, weight) -> (
        tail.squares + weight * weight AS squares,
        tail.count + int(sqrt(tail.squares + weight * weight) >= coalesce(floor, 0D) * norm) AS count)).count"""
    vectors = materialize_as_table(
        vectors.withColumn("in_reach", F.expr(prefix_length))
    ).filter("in_reach > 0")
    has_scope = "scope" in vectors.columns
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    copies = F.expr("1 AS copies" if has_scope else "in_reach AS copies")
    loads = (
        vectors.select(copies, "features")
        .groupBy("copies")
        .agg(F.sum(F.size("features")))
        .collect()
    )

    # In each of their two groups, wide vectors are replicated to every cell of the other vectors, and vice versa.
    wide_threshold = max(
        NARROW_POSTINGS, 4 * sum(weights for _, weights in loads) // WEIGHTS_PER_CELL
    )
    num_groups = _choose_group_count(
        [load for load in loads if load.copies <= wide_threshold], num_cores
    )
    if has_scope:
        grouped = vectors.selectExpr(
            "*", f"int(pmod(xxhash64(scope), {num_groups})) AS home"
        )
    else:
        grouped = _replicate_by_feature_group(vectors, num_groups, wide_threshold)

    def cell_load_sql(side: str) -> str:
        return f"sum(IF({side}_id IS NULL, 0, size(features))) / {WEIGHTS_PER_CELL}"

    group_stats = grouped.groupBy("home").agg(
        F.expr(f"{cell_load_sql('entry')} AS offered"),
        F.expr(f"{cell_load_sql('query')} AS asked"),
        F.expr(f"int(ceil({cell_load_sql('entry')})) AS shards"),
        F.expr(
            f"int(ceil(greatest({cell_load_sql('query')}, count(query_id) / {COPIES_PER_SALT}))) AS salts"
        ),
    )
    layout = materialize(group_stats.filter("shards > 0 AND salts > 0"))
    total_load = layout.selectExpr(
        "coalesce(sum(offered * salts + asked * shards), 0)"
    ).first()[0]

    # Replicate each query to every shard of its salt, and each entry to every salt of its shard.
    replicated = grouped.join(
        broadcast_if_few_rows(layout, num_groups), "home"
    ).selectExpr(
        "*",
        "pmod(xxhash64(entry_id), shards) AS shard",
        "pmod(xxhash64(query_id), salts) AS salt",
        "explode(sequence(-salts, shards - 1)) AS visit",
    )
    is_query = "query_id IS NOT NULL AND visit >= 0"
    is_entry = "entry_id IS NOT NULL AND IF(visit < 0, visit <> ~salt, visit = shard)"
    in_group = "true" if has_scope else "home < 0 OR homes[place] = home"
    cell_rows = replicated.filter(f"({is_query}) OR ({is_entry})").selectExpr(
        "home",
        "IF(visit < 0, shard * salts + ~visit, bigint(visit) * salts + salt) AS cell",
        f"IF({is_query}, query_id, NULL) AS query_id",
        f"IF({is_entry}, entry_id, NULL) AS entry_id",
        f"filter(sequence(0, in_reach - 1), place -> {in_group}) AS places",
        *vectors.drop("query_id", "entry_id", "in_reach").columns,
    )
    num_tasks = max(num_cores, math.ceil(total_load / _CELLS_PER_TASK))
    return apply_to_groups(
        cell_rows,
        ["home", "cell"],
        num_tasks,
        work,
        schema,
        ["query_id", "entry_id", "features", "norm"],
    )


def _replicate_by_feature_group(
    vectors: DataFrame, num_groups: int, wide_threshold: int
) -> DataFrame:
    """Replicate each vector once per target group (``home``). ``homes`` holds the group of each prefix posting."""
    posting_groups = f"transform(slice(features, 1, in_reach), feature -> int(pmod(xxhash64(feature), {num_groups}))) AS homes"
    target_group = f"explode_outer(array_union(IF(wide, array(), homes), array({_WIDE_QUERIES}, {_WIDE_ENTRIES}))) AS home"
    id_cols = {
        "query_id": F.expr(
            f"IF(home = IF(wide, {_WIDE_ENTRIES}, {_WIDE_QUERIES}), NULL, query_id)"
        ),
        "entry_id": F.expr(f"IF(home = {_WIDE_ENTRIES} AND NOT wide, NULL, entry_id)"),
    }
    return (
        vectors.selectExpr("*", posting_groups, f"in_reach > {wide_threshold} AS wide")
        .selectExpr("*", target_group)
        .withColumns(id_cols)
    )


def _choose_group_count(loads: Sequence[tuple[int, int]], num_cores: int) -> int:
    """Return a group count at which the average group fills at most half a cell.

    ``loads`` pairs each maximum replication factor with the number of weights that have it.
    """
    num_groups = max(
        min(num_cores, sum(weights for _, weights in loads) // _MIN_WEIGHTS_PER_CELL), 1
    )
    while (
        2 * sum(min(copies, num_groups) * weights for copies, weights in loads)
        > num_groups * WEIGHTS_PER_CELL
    ):
        num_groups = math.ceil(num_groups * 1.1)
    return num_groups
