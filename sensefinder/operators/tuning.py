"""Statistics for tuning an index's settings: bucket count, vocabulary size and stop list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.operators.distribution import (
    broadcast_if_few_rows,
    repartition_if_few_files,
)
from sensefinder.operators.model import Model
from sensefinder.operators.profiles import (
    HashedProfile,
    Profile,
    VocabProfile,
    explode_non_null,
)
from sensefinder.operators.search import filter_non_blank
from sensefinder.sources.workspace import materialize


def _filter_accepted_entries(entries: DataFrame, profile: Profile) -> DataFrame:
    return repartition_if_few_files(
        entries.filter(profile.accepts("definition")), "entry_id"
    )


def count_token_occurrences(entries: DataFrame, profile: Profile) -> DataFrame:
    """Return ``token, total_count`` over all accepted definitions."""
    tokens = explode_non_null(
        profile.tokenize(_filter_accepted_entries(entries, profile), "definition"),
        [],
        "tokens",
        "token",
    )
    return tokens.groupBy("token").agg(F.expr("count(*) AS total_count"))


def count_requests_per_token(requests: DataFrame, profile: Profile) -> DataFrame:
    """Return ``token, requests``: the number of distinct requests that contain each token."""
    return (
        profile.distinct_tokens(requests, "query")
        .groupBy("token")
        .agg(F.expr("count(*) AS requests"))
    )


def compute_bucket_load(entries: DataFrame, model: Model) -> DataFrame:
    """Return every bucket of a hashed model with its df, IDF, distinct token count and occurrence count."""
    bucket_load = (
        model.profile.token_buckets(count_token_occurrences(entries, model.profile))
        .groupBy("bucket")
        .agg(
            F.expr("count(*) AS distinct_tokens"),
            F.expr("sum(total_count) AS total_count"),
        )
    )
    return (
        model.idf_table()
        .withColumnRenamed("feature", "bucket")
        .join(bucket_load, "bucket", "left")
        .fillna(0)
    )


def count_collisions_by_size(
    entries: DataFrame, profile: HashedProfile, sizes: Sequence[int]
) -> DataFrame:
    """Count the tokens and occurrences affected by hash collisions for each bucket count in ``sizes``."""
    tokens = materialize(count_token_occurrences(entries, profile))

    def count_collisions(num_buckets: int) -> DataFrame:
        bucketed = replace(profile, max_features=num_buckets).token_buckets(tokens)
        bucket_load = bucketed.groupBy("bucket").agg(
            F.expr("count(*) AS tokens"), F.expr("sum(total_count) AS occurrences")
        )
        return bucket_load.selectExpr(
            f"{num_buckets} AS buckets",
            "coalesce(sum(tokens), 0) AS distinct_tokens",
            "count(*) AS used_buckets",
            "coalesce(sum(tokens) FILTER (WHERE tokens > 1), 0) AS colliding_tokens",
            "coalesce(sum(occurrences) FILTER (WHERE tokens > 1), 0) AS colliding_occurrences",
            "coalesce(max(tokens), 0) AS largest_bucket",
        )

    return reduce(DataFrame.unionByName, map(count_collisions, sizes))


def compute_coverage_by_size(
    entries: DataFrame, requests: DataFrame, profile: VocabProfile, sizes: Sequence[int]
) -> DataFrame:
    """For each vocabulary size, compute the fraction of occurrences covered and count the texts with no known term.

    Smaller vocabularies are prefixes of the largest, so only each text's minimum term rank is needed.
    """
    documents = _filter_accepted_entries(entries, profile)
    requests = materialize(filter_non_blank(requests))
    statistics = materialize(profile.term_statistics(documents, "definition"))
    vocabulary = materialize(
        replace(profile, max_features=max(sizes)).commonest(statistics)
    )
    ranks = broadcast_if_few_rows(vocabulary.select("term", "feature"), max(sizes))

    def compute_empty_count_deltas(
        texts: DataFrame, key: str, column: str, metric: str
    ) -> DataFrame:
        ranked_terms = profile.occurrences(texts, column, [key]).join(ranks, "term")
        decrements = (
            ranked_terms.groupBy(key)
            .agg(F.expr("min(feature) AS feature"))
            .selectExpr("feature", f"-1L AS {metric}")
        )
        return decrements.unionByName(
            texts.selectExpr("0 AS feature", f"count(*) AS {metric}")
        )

    # Each row is a delta that applies once the vocabulary reaches rank `feature`; rank 0 holds the initial values.
    deltas = [
        statistics.selectExpr("0 AS feature", "sum(total_count) AS occurrences"),
        vocabulary.selectExpr("feature", "term", "total_count"),
        compute_empty_count_deltas(
            documents, "entry_id", "definition", "empty_entries"
        ),
        compute_empty_count_deltas(requests, "request_id", "query", "empty_requests"),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            deltas,
        )
        .withColumn("max_terms", F.explode(F.lit(list(sizes))))
        .filter("feature <= max_terms")
        .groupBy("max_terms")
        .agg(
            F.expr("count(term) AS terms"),
            F.expr("count_if(contains(term, ' ')) AS pairs"),
            F.expr("sum(total_count) / sum(occurrences) AS coverage"),
            F.expr("sum(empty_entries) AS empty_entries"),
            F.expr("sum(empty_requests) AS empty_requests"),
        )
    )


def find_stop_word_candidates(
    entries: DataFrame, requests: DataFrame, profile: Profile, min_percent: int = 1
) -> DataFrame:
    """Return the tokens that appear in at least ``min_percent`` of the entries, with source and request counts."""
    tokens = profile.distinct_tokens(
        _filter_accepted_entries(entries, profile), "definition", ["source"]
    )
    token_stats = (
        tokens.groupBy("token", "source")
        .count()
        .groupBy("token")
        .agg(F.expr("sum(count) AS df"), F.expr("count(source) AS sources"))
    )
    entry_count = entries.filter(profile.accepts("definition")).count()
    return (
        token_stats.filter(f"100 * df >= {min_percent * entry_count}")
        .join(count_requests_per_token(requests, profile), "token", "left")
        .selectExpr(
            "token",
            "df",
            f"df / {entry_count} AS share",
            "sources",
            "coalesce(requests, 0) AS requests",
        )
    )
