"""Spelling suggestions for query tokens that appear in no definition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.operators.distribution import (
    run_concurrently,
    lookup_join,
    repartition_if_few_files,
)
from sensefinder.operators.profiles import Profile
from sensefinder.operators.ranking import top_n_per_group
from sensefinder.operators.tuning import count_requests_per_token
from sensefinder.sources.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Words up to this length get order-sensitive keys; words that could match a longer word get order-insensitive keys.
_MAX_SPELLING_LENGTH = 16


def with_deletion_keys(words: DataFrame, column: str) -> DataFrame:
    """Return one row per word and ``key``, the hash of a variant with up to two letters deleted.

    Two words within two edits of each other share a key. For long words the hash is an order-insensitive
    sum over the letters, so a word of any length has a few hundred keys at most.
    """
    variant_expr = f"concat(left({column}, i - 1), substring({column}, i + 1, j - i - 1), substring({column}, j + 1))"
    short_word_keys = (
        words.filter(f"length({column}) <= {_MAX_SPELLING_LENGTH}")
        .selectExpr("*", f"explode(sequence(1, length({column}) + 1)) AS i")
        .selectExpr(
            "*",
            f"explode(sequence(least(i, length({column})) + 1, length({column}) + 1)) AS j",
        )
        .selectExpr(*words.columns, f"xxhash64({variant_expr}) AS key")
    )
    letter_hashes = (
        f"transform(split({column}, ''), letter -> shiftright(xxhash64(letter), 24))"
    )
    long_word_keys = (
        words.filter(f"length({column}) > {_MAX_SPELLING_LENGTH - MAX_EDIT_DISTANCE}")
        .withColumn(
            "total",
            F.expr(
                f"aggregate({letter_hashes}, 0L, (total, letter) -> total + letter)"
            ),
        )
        .withColumn(
            "deletable", F.expr(f"array_append(array_distinct({letter_hashes}), 0L)")
        )
        .selectExpr("*", "posexplode(deletable) AS (i, first)")
        .selectExpr("*", "explode(slice(deletable, i + 1, size(deletable))) AS second")
        .selectExpr(*words.columns, "total - first - second AS key")
    )
    return short_word_keys.unionByName(long_word_keys)


def find_closest_spellings(
    unknown_tokens: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return ``token, suggestion, distance`` for unknown tokens within two edits of a vocabulary token.

    ``vocabulary`` has ``token, df``. Candidates are ranked by smallest distance, then highest ``df``, then byte order.
    """
    unknown_keys = materialize(
        with_deletion_keys(unknown_tokens.select("token"), "token").distinct()
    )
    vocabulary_keys = with_deletion_keys(
        vocabulary.selectExpr("token AS suggestion", "df"), "suggestion"
    )
    candidates = (
        lookup_join(vocabulary_keys, unknown_keys, ["key"])
        .withColumn("distance", F.levenshtein("token", "suggestion", MAX_EDIT_DISTANCE))
        .filter("distance > 0")
    )
    best_matches = top_n_per_group(
        candidates, ["token"], ["distance", F.desc("df"), "suggestion"], 1
    )
    return best_matches.select("token", "suggestion", "distance")


def spelling_suggestions(
    entries: DataFrame, requests: DataFrame, profile: Profile
) -> DataFrame:
    """Return each query token that appears in no definition, with its request count and closest known spelling."""
    tokens = profile.distinct_tokens(
        repartition_if_few_files(entries, "entry_id"), "definition"
    )
    vocabulary, query_tokens = run_concurrently(
        entries.sparkSession,
        lambda: materialize(
            repartition_if_few_files(
                tokens.groupBy("token").agg(F.expr("count(*) AS df")), "token"
            )
        ),
        lambda: materialize(count_requests_per_token(requests, profile)),
    )
    unknown_tokens = materialize(query_tokens.join(vocabulary, "token", "left_anti"))
    return unknown_tokens.join(
        find_closest_spellings(unknown_tokens, vocabulary), "token", "left"
    )
