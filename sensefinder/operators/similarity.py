"""Cosine similarity computed by joining unit vectors on their features and summing the weight products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.operators.distribution import (
    fits_broadcast,
    lookup_join,
    estimate_task_count,
)
from sensefinder.operators.model import VECTOR_COLUMNS
from sensefinder.sources.workspace import materialize

POSTINGS_PER_SALT = 50_000


@dataclass(frozen=True)
class QueryVectors:
    """Materialized query vectors with their row count and the number of postings they will match."""

    rows: DataFrame
    count: int
    matches: int

    @classmethod
    def measure(cls, vectors: DataFrame) -> QueryVectors:
        """Materialize the non-zero weights of ``vectors`` and count their rows and matching postings."""
        rows = materialize(vectors.filter("weight > 0"))
        return cls(rows, *rows.selectExpr("count(*)", "coalesce(sum(df), 0)").first())


def _get_key_columns(vectors: DataFrame) -> list[str]:
    return [name for name in vectors.columns if name not in VECTOR_COLUMNS]


def cosine_scores(
    queries: QueryVectors, postings: DataFrame, eligible: Column | None = None
) -> DataFrame:
    """Return the ``similarity`` of every pair that scores above 0, with the key columns of both sides.

    A small query side is broadcast to avoid shuffling the postings. Otherwise each feature's postings
    are salted in proportion to their count, so a common word does not skew the join.
    Pairs that fail ``eligible``, a condition on the key columns, are dropped before aggregation.
    Each task holds a running sum per pair, so large match sets are repartitioned by entry into enough tasks.
    """
    query_weights = queries.rows.select(
        *_get_key_columns(queries.rows),
        "feature",
        "df",
        F.expr("weight AS query_weight"),
    )
    num_tasks = estimate_task_count(postings, queries.matches)
    can_broadcast = fits_broadcast(query_weights, queries.count)
    if can_broadcast:
        if num_tasks:
            matched_postings = postings.join(
                F.broadcast(query_weights.select("feature")), "feature", "left_semi"
            )
            postings = matched_postings.repartition(
                num_tasks, *_get_key_columns(postings)
            )
        joined = postings.join(F.broadcast(query_weights.drop("df")), "feature")
    else:
        max_salt = F.expr(f"df DIV {POSTINGS_PER_SALT}")
        replicated_queries = query_weights.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), max_salt))
        ).drop("df")
        salted_postings = postings.withColumn(
            "_salt", F.pmod(F.xxhash64(*_get_key_columns(postings)), max_salt + 1)
        )
        joined = salted_postings.join(replicated_queries, ["feature", "_salt"])
    if eligible is not None:
        joined = joined.filter(eligible)
    if num_tasks and not can_broadcast:
        joined = joined.repartition(
            num_tasks, *_get_key_columns(queries.rows), *_get_key_columns(postings)
        )
    return joined.groupBy(
        *_get_key_columns(queries.rows), *_get_key_columns(postings)
    ).agg(F.expr("sum(weight * query_weight) AS similarity"))


def join_shared_features(
    pairs: DataFrame,
    vectors: DataFrame,
    key: str,
    other_vectors: DataFrame,
    other_key: str,
) -> DataFrame:
    """Return one row per materialized pair and shared feature: the pair's columns, ``weight`` and ``other_weight``.

    Each pair is expanded by its vector in ``vectors``, which should be the side with shorter vectors. If the
    pairs can be broadcast, only the vectors they reference are shuffled.
    """
    vectors = vectors.select(key, "feature", "weight")
    other_vectors = other_vectors.select(
        other_key, "feature", F.expr("weight AS other_weight")
    )
    if not fits_broadcast(pairs, pairs.count()):
        return lookup_join(
            lookup_join(pairs, vectors, [key]), other_vectors, [other_key, "feature"]
        )
    referenced_vectors = other_vectors.join(F.broadcast(pairs), other_key, "left_semi")
    return vectors.join(F.broadcast(pairs), key).join(
        referenced_vectors, [other_key, "feature"]
    )


def compute_pair_similarity(
    pairs: DataFrame,
    vectors: DataFrame,
    key: str,
    other_vectors: DataFrame,
    other_key: str,
) -> DataFrame:
    """Return the ``similarity`` of each materialized pair that shares at least one feature."""
    shared_features = join_shared_features(
        pairs, vectors, key, other_vectors, other_key
    )
    return shared_features.groupBy(*pairs.columns).agg(
        F.expr("sum(weight * other_weight) AS similarity")
    )
