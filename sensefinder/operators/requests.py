"""Validate and answer search requests, each with its own profile and result count."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.text import is_blank
from sensefinder.operators.distribution import run_concurrently, lookup_join
from sensefinder.operators.index import Index
from sensefinder.operators.profiles import DEFAULT_PROFILE, PROFILES
from sensefinder.operators.search import search, with_default_top_n
from sensefinder.sources.store import StoredTable
from sensefinder.sources.workspace import materialize

log = logging.getLogger(__name__)

IS_ACCEPTED = "status = 'ok'"
IS_REJECTED = "status <> 'ok'"


def deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``request_id`` with the given columns. Assumes redeliveries are exact duplicates."""
    return request_log.select("request_id", *columns).distinct()


def with_status(queries: DataFrame) -> DataFrame:
    """Fill in defaults and add ``status``: ``blank_query``, ``bad_top_n``, ``bad_profile`` or ``ok``."""
    queries = with_default_top_n(queries)
    status = F.when(is_blank("query"), "blank_query").when(
        F.expr("top_n < 1"), "bad_top_n"
    )
    if "profile" in queries.columns:
        queries = queries.fillna({"profile": DEFAULT_PROFILE})
        status = status.when(~F.col("profile").isin(*PROFILES), "bad_profile")
    return queries.withColumn("status", status.otherwise("ok"))


def report_rejected(queries: DataFrame, location: str) -> int:
    """Write invalid queries and their rejection reasons to ``location``, then log and return the count."""
    rejected_count = (
        StoredTable(queries.sparkSession, location)
        .replace(with_status(queries).filter(IS_REJECTED))
        .count()
    )
    log.info("rejected %d queries; they are listed at %s", rejected_count, location)
    return rejected_count


def search_requests(index: Index, requests: DataFrame, **options) -> DataFrame:
    """Like :func:`search` for ``request_id, query, top_n`` rows, scoring each distinct query only once.

    Each distinct query is searched with the largest ``top_n`` among its requests.
    """
    distinct_queries = materialize(
        requests.groupBy("query").agg(
            F.expr("min(request_id) AS query_id"), F.expr("max(top_n) AS top_n")
        )
    )
    hits = materialize(search(index, distinct_queries, **options))
    with_query_ids = lookup_join(
        requests.select("request_id", "query", "top_n"),
        distinct_queries.select("query", "query_id"),
        ["query"],
    )
    results = lookup_join(with_query_ids, hits, ["query_id"])
    return results.filter("rank <= top_n").drop("query_id", "query", "top_n")


def answer_requests(
    indexes: Mapping[str, Index], valid_requests: DataFrame
) -> DataFrame:
    """Return ``request_id, rank, profile, entry_id, word, similarity`` for validated, deduplicated requests."""

    def search_profile(profile: str) -> DataFrame:
        requests = valid_requests.filter(F.col("profile") == profile)
        return search_requests(indexes[profile], requests, columns=["word"]).withColumn(
            "profile", F.lit(profile)
        )

    results = run_concurrently(
        valid_requests.sparkSession,
        *(partial(search_profile, profile) for profile in indexes),
    )
    return reduce(DataFrame.unionByName, results).select(
        "request_id", "rank", "profile", "entry_id", "word", "similarity"
    )
