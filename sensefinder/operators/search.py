"""Top-k search of an index, for a single description or a table of queries.

A query table has a unique ``query_id``, a ``query`` and, optionally, a ``top_n``. Hits are ordered
by descending similarity at nine decimal places, then by ascending ``entry_id``.

A batch is scored with a plain join on postings or, if that join would be large, with one that prunes pairs that
cannot reach the top k. If even the remaining candidates are too many to materialize, the batch is scored in the
tasks where query and entry vectors are co-located. All strategies return the same hits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.scores import ranking_order
from sensefinder.functions.text import is_blank
from sensefinder.operators.block_join import find_top_candidates
from sensefinder.operators.bounded_join import (
    find_candidates_from_counts,
    find_query_candidates,
)
from sensefinder.operators.distribution import (
    MAX_FILTER_VALUES,
    broadcast_if_few_rows,
    broadcast_if_small,
    run_concurrently,
    join_large_table,
    filter_with_pushdown,
)
from sensefinder.operators.index import Index, require_columns
from sensefinder.operators.model import Model
from sensefinder.operators.ranking import MAP_SIDE_LIMIT, top_n_per_group
from sensefinder.operators.similarity import (
    QueryVectors,
    cosine_scores,
    compute_pair_similarity,
)
from sensefinder.sources.shelves import ShardedEntries
from sensefinder.sources.workspace import materialize

DEFAULT_TOP_N = 15
HIT_COLUMNS = ("query_id", "rank", "entry_id", "similarity")
RESULT_COLUMNS = ("rank", "word", "similarity", "definition")

# Pruning requires inverted lists. It pays off once the plain join would produce more than this many rows per posting
# still to be inverted. Its fixed overhead is modeled as _FIXED_COST_POSTINGS additional postings.
PRUNE_THRESHOLD_SETTING = "spark.sensefinder.pruneAboveMatchesPerPosting"
DEFAULT_PRUNE_THRESHOLD = 10
_FIXED_COST_POSTINGS = 500_000

# Above this many weights in a query batch, shuffling entry vectors is cheaper than shuffling candidate pairs.
# Each vector is shuffled once per feature, so this holds only while the mean number of features per vector is small.
LARGE_BATCH_SETTING = "spark.sensefinder.largeBatchWeights"
DEFAULT_LARGE_BATCH_WEIGHTS = 5_000
_SHORT_VECTOR_LENGTH = 64


def with_default_top_n(queries: DataFrame) -> DataFrame:
    """Fill in the default ``top_n`` where it is null or missing."""
    top_n_expr = "top_n" if "top_n" in queries.columns else "NULL"
    return queries.withColumn(
        "top_n", F.expr(f"int(coalesce({top_n_expr}, {DEFAULT_TOP_N}))")
    )


def filter_non_blank(queries: DataFrame) -> DataFrame:
    """Return the rows whose ``query`` contains non-whitespace characters."""
    return queries.filter(~is_blank("query"))


def filter_valid_queries(queries: DataFrame) -> DataFrame:
    """Return the non-blank queries that request at least one result."""
    require_columns(queries, "query_id", "query")
    return with_default_top_n(filter_non_blank(queries)).filter("top_n >= 1")


def query_vectors(model: Model, queries: DataFrame) -> QueryVectors:
    """Vectorize the non-blank queries."""
    return QueryVectors.measure(
        model.vectors(filter_non_blank(queries), "query_id", "query")
    )


@dataclass(frozen=True)
class HitLimits:
    """Per-query hit limits: ``limits`` has ``query_id, top_n``, and ``depth`` is the maximum ``top_n``.

    ``usual_depth`` is the maximum among the queries whose limit can be applied map-side, before the shuffle.
    """

    limits: DataFrame
    queries: int
    depth: int
    usual_depth: int
    total: int

    @classmethod
    def measure(cls, queries: DataFrame, num_entries: int) -> HitLimits:
        """Compute the hit limits of valid queries against an index with ``num_entries`` entries."""
        limits = queries.selectExpr(
            "query_id", f"int(least(top_n, {max(num_entries, 1)})) AS top_n"
        )
        usual_depth_expr = f"coalesce(max(top_n) FILTER (WHERE top_n <= {MAP_SIDE_LIMIT}), max(top_n), 1)"
        stats = limits.selectExpr(
            "count(*)",
            "coalesce(max(top_n), 1)",
            usual_depth_expr,
            "coalesce(sum(top_n), 0)",
        )
        return cls(limits, *stats.first())

    def deepened(self, extra_hits: int) -> HitLimits:
        """Return a copy with every query's limit increased by ``extra_hits``."""
        limits = self.limits.withColumn("top_n", F.col("top_n") + extra_hits)
        return HitLimits(
            limits,
            self.queries,
            self.depth + extra_hits,
            self.usual_depth + extra_hits,
            self.total + extra_hits * self.queries,
        )

    def tiers(self) -> list[HitLimits]:
        """Split the queries at ``usual_depth``, so that a very large ``top_n`` does not dictate the plan for all."""
        if self.depth == self.usual_depth:
            return [self]
        shallow, deep = (
            self.limits.filter(f"top_n {op} {self.usual_depth}") for op in ("<=", ">")
        )
        return [
            replace(self, limits=shallow, depth=self.usual_depth),
            replace(self, limits=deep, usual_depth=self.depth),
        ]

    def with_limits(self, df: DataFrame) -> DataFrame:
        """Add each row's ``top_n``, dropping rows whose query is not in ``limits``."""
        return df.join(broadcast_if_few_rows(self.limits, self.queries), "query_id")

    def rank(
        self, scored: DataFrame, order_cols: Sequence[Column] | None = None
    ) -> DataFrame:
        """Return each query's first ``top_n`` rows with their ``rank``, by default most similar first."""
        tiers = self.tiers()
        if len(tiers) > 1:
            return _union_all(
                [
                    tier.rank(tier.with_limits(scored).drop("top_n"), order_cols)
                    for tier in tiers
                ]
            )
        ranked = top_n_per_group(
            scored, ["query_id"], order_cols or ranking_order(), self.depth
        )
        return self.with_limits(ranked).filter("rank <= top_n").drop("top_n")

    def fill(self, hits: DataFrame, fillers: DataFrame) -> DataFrame:
        """Pad short result lists with zero-score rows from ``fillers``, each query's ``top_n`` lowest eligible IDs.

        For a query with m hits, the fillers contain at least ``top_n - m`` other entries, so the result is the
        same as if every entry had been scored.
        """
        zero_scores = fillers.selectExpr("query_id", "entry_id", "0D AS similarity")
        combined = (
            hits.select(*zero_scores.columns)
            .unionByName(zero_scores)
            .repartition("query_id")
        )
        deduplicated = combined.groupBy("query_id", "entry_id").agg(
            F.expr("max(similarity) AS similarity")
        )
        return replace(self, usual_depth=self.depth).rank(deduplicated)

    def fillers(self, lowest_ids: DataFrame) -> DataFrame:
        """Return, for each ``query_id``, the rows of ``lowest_ids`` whose ``slot`` is at most its ``top_n``."""
        slots = self.limits.selectExpr(
            "query_id", "explode(sequence(1, top_n)) AS slot"
        )
        return slots.join(broadcast_if_few_rows(lowest_ids, self.depth), "slot").drop(
            "slot"
        )

    def attach(
        self,
        hits: DataFrame,
        entries: DataFrame | ShardedEntries,
        columns: Sequence[str],
    ) -> DataFrame:
        """Join entry columns onto hits, without shuffling unmatched entries or reading shards that have no hits."""
        if not columns:
            return hits
        if isinstance(entries, ShardedEntries):
            hits = materialize(hits)
            entries = entries.around(hits)
            if self.total <= MAX_FILTER_VALUES:
                entries = filter_with_pushdown(entries, "entry_id", hits)
        return join_large_table(
            hits, self.total, entries.select("entry_id", *columns), "entry_id"
        ).select(*hits.columns, *columns)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepare_queries(index: Index, queries: DataFrame) -> tuple[QueryVectors, HitLimits]:
    """Compute the query vectors and hit limits. Every query must have a ``top_n`` of at least 1."""
    vectors, hit_limits = run_concurrently(
        queries.sparkSession,
        lambda: query_vectors(index.model, queries),
        lambda: HitLimits.measure(queries, index.model.size),
    )
    return vectors, hit_limits


def score_all_pairs(index: Index, queries: DataFrame) -> DataFrame:
    """Return ``query_id, entry_id, similarity`` for every pair of non-blank query and entry that scores above 0."""
    vectors = query_vectors(index.model, queries)
    return cosine_scores(vectors, index.postings_for(vectors.rows))


def score_pairs(index: Index, queries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``query_id, entry_id, similarity`` for each distinct pair, vectorizing only the referenced entries.

    A pair scores 0 if it shares no features, if its query is blank or unknown, or if its entry is not indexed.
    """
    pairs = materialize(pairs.select("query_id", "entry_id").distinct())
    referenced_entries = index.entries.join(
        broadcast_if_small(pairs.select("entry_id")), "entry_id", "left_semi"
    )
    postings = index.model.vectors(referenced_entries, "entry_id", "definition")
    scores = compute_pair_similarity(
        pairs,
        postings,
        "entry_id",
        query_vectors(index.model, queries).rows,
        "query_id",
    )
    return pairs.join(scores, pairs.columns, "left").fillna({"similarity": 0.0})


def is_large_batch(index: Index, vectors: QueryVectors) -> bool:
    """Return True if :func:`find_large_batch_candidates` suits these queries better than the inverted lists do."""
    threshold = int(
        vectors.rows.sparkSession.conf.get(
            LARGE_BATCH_SETTING, str(DEFAULT_LARGE_BATCH_WEIGHTS)
        )
    )
    return (
        vectors.count > threshold
        and index.model.postings <= _SHORT_VECTOR_LENGTH * index.model.size
    )


def find_large_batch_candidates(
    index: Index, vectors: QueryVectors, limits: DataFrame
) -> DataFrame:
    """Return scored pairs that include each query's top hits, using only the entry features present in some query."""
    if index.model.fits_in_tasks():
        return find_candidates_from_counts(
            index.counts(), index.model, vectors.rows, limits
        )
    query_features = broadcast_if_few_rows(
        vectors.rows.select("feature").distinct(), index.model.profile.max_features
    )
    return find_query_candidates(
        index.postings_for(vectors.rows).join(query_features, "feature", "left_semi"),
        vectors.rows,
        limits,
    )


def find_top_hits(
    index: Index, vectors: QueryVectors, hit_limits: HitLimits, tail_share: float = 1.0
) -> DataFrame:
    """Return the ranked hits that score above 0."""
    prune_threshold = float(
        vectors.rows.sparkSession.conf.get(
            PRUNE_THRESHOLD_SETTING, str(DEFAULT_PRUNE_THRESHOLD)
        )
    )
    use_large_batch = tail_share == 1 and is_large_batch(index, vectors)
    postings_to_invert = 0 if index.lists or use_large_batch else index.model.postings
    if tail_share == 1 and vectors.matches <= prune_threshold * (
        _FIXED_COST_POSTINGS + postings_to_invert
    ):
        return hit_limits.rank(cosine_scores(vectors, index.postings_for(vectors.rows)))
    if use_large_batch:
        return _union_all(
            [
                tier.rank(find_large_batch_candidates(index, vectors, tier.limits))
                for tier in hit_limits.tiers()
            ]
        )
    inverted_lists = index.inverted().lists

    def search_with_pruning(tier: HitLimits) -> DataFrame:
        return tier.rank(
            find_top_candidates(
                inverted_lists, vectors, tier.limits, tier.depth, tier.total, tail_share
            )
        )

    return _union_all([search_with_pruning(tier) for tier in hit_limits.tiers()])


def search(
    index: Index,
    queries: DataFrame,
    columns: Sequence[str] = (),
    fill: bool = True,
    tail_share: float = 1.0,
) -> DataFrame:
    """Return ``top_n`` rows per query, with ``query_id, rank, entry_id, similarity`` and the entry ``columns``.

    Blank queries and those with ``top_n`` below 1 return no rows. Short result lists are padded with
    zero-score entries unless ``fill`` is False. A ``tail_share`` below 1 trades some recall for speed, as
    described in :mod:`~sensefinder.operators.block_join`. Approximate results are never padded, since an entry
    that was not retrieved may still score above 0.
    """
    if not 0 <= tail_share <= 1:
        raise ValueError(f"tail_share must be between 0 and 1, not {tail_share}")
    return search_texts(index, filter_valid_queries(queries), columns, fill, tail_share)


def search_texts(
    index: Index,
    queries: DataFrame,
    columns: Sequence[str] = (),
    fill: bool = True,
    tail_share: float = 1.0,
) -> DataFrame:
    """Like :func:`search` without validation: every row needs a positive ``top_n``, and a blank text scores 0."""
    vectors, hit_limits = prepare_queries(index, queries)
    hits = find_top_hits(index, vectors, hit_limits, tail_share)
    if fill and tail_share == 1:
        hits = hit_limits.fill(
            hits, hit_limits.fillers(index.lowest_ids(hit_limits.depth))
        )
    return hit_limits.attach(
        hits.select(*HIT_COLUMNS), index.shelved or index.entries, columns
    )


def validate_request(description: str, top_n: int) -> None:
    """Raise ``ValueError`` if the description is blank or ``top_n`` is less than 1."""
    if not description or not description.strip():
        raise ValueError("the description is blank")
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, not {top_n}")


def find_similar(
    index: Index, description: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return ``rank, word, similarity, definition`` for the entries most similar to a description, sorted by rank."""
    validate_request(description, top_n)
    single_row = index.entries.sparkSession.range(1, numPartitions=1).toDF("query_id")
    query = single_row.withColumns({"query": F.lit(description), "top_n": F.lit(top_n)})
    results = search_texts(index, query, ["word", "definition"]).select(*RESULT_COLUMNS)
    return results.orderBy("rank").limit(min(top_n, index.model.size))
