"""Phrase search: find the definitions that share the longest contiguous token sequence with a query.

Frequent bigrams would make a join of queries with entries nearly quadratic, so two cases are handled separately:

* Phrases of three or more tokens are found by joining on trigrams. Only the first and last trigram are kept, so a
  phrase of any length costs two rows. Entries with identical tokens are pruned to the lowest ids.
* Two-token phrases are ranked by entry id, so each bigram's entries are pruned to the lowest ids.

Both pruning steps run map-side, before any shuffle, and only on the bigrams and trigrams that occur in a query.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensefinder.operators.distribution import (
    broadcast_if_small,
    run_concurrently,
    lookup_join,
    repartition_if_few_files,
)
from sensefinder.operators.profiles import VocabProfile
from sensefinder.operators.ranking import MAP_SIDE_LIMIT
from sensefinder.operators.search import HitLimits, filter_valid_queries
from sensefinder.sources.workspace import materialize, materialize_as_table

_PAIR_KEYS = ["query_id", "entry_id"]


def search_phrases(
    entries: DataFrame, queries: DataFrame, profile: VocabProfile
) -> DataFrame:
    """Return each query's ``top_n`` phrase matches as ``query_id, rank, entry_id, word, length, phrase, position``.

    A phrase is two or more consecutive profile tokens, so stop words neither count toward it nor break it. Entries
    are ranked by the ``length`` of their longest shared phrase, then by id. ``position`` is the 1-based index of the
    phrase's first token in the definition's tokens; among equally long phrases the earliest is returned. Entries with
    no shared phrase are omitted.
    """
    queries = filter_valid_queries(queries)
    query_bigrams, limits = run_concurrently(
        queries.sparkSession,
        lambda: materialize(
            _extract_bigrams_with_context(queries, "query_id", "query", profile).drop(
                "wording"
            )
        ),
        lambda: HitLimits.measure(queries, entries.count()),
    )
    entry_bigrams = _extract_bigrams_with_context(
        repartition_if_few_files(entries, "entry_id"), "entry_id", "definition", profile
    )
    entry_bigrams = materialize_as_table(
        entry_bigrams.join(
            broadcast_if_small(query_bigrams.select("pair")), "pair", "left_semi"
        )
    )

    matcher_tiers = product(
        (_match_long_phrases, _match_bigram_phrases), limits.tiers()
    )
    matches = reduce(
        DataFrame.unionByName,
        (
            matcher(tier.with_limits(query_bigrams), entry_bigrams, tier.depth)
            for matcher, tier in matcher_tiers
        ),
    )
    longest = matches.groupBy(*_PAIR_KEYS).agg(
        F.expr("min_by(struct(length, position), struct(-length, position)) AS run")
    )
    hits = limits.rank(
        longest.select(*_PAIR_KEYS, "run.*"), [F.desc("length"), F.asc("entry_id")]
    )
    phrase_sql = "array_join(slice(tokens, position, length), ' ') AS phrase"
    tokenized_hits = profile.tokenize(
        limits.attach(hits, entries, ["word", "definition"]), "definition"
    )
    return tokenized_hits.selectExpr(
        "query_id", "rank", "entry_id", "word", "length", phrase_sql, "position"
    )


def _extract_bigrams_with_context(
    texts: DataFrame, key: str, column: str, profile: VocabProfile
) -> DataFrame:
    """Return each bigram (``pair``) with its ``position``, surrounding tokens and a hash of all the text's tokens."""
    tokenized = profile.tokenize(texts.select(key, column), column).withColumn(
        "wording", F.xxhash64("tokens")
    )
    return (
        tokenized.selectExpr("*", "posexplode_outer(tokens) AS (at, token)")
        .selectExpr(
            key,
            "wording",
            "at + 1 AS position",
            "get(tokens, at - 1) AS previous",
            "concat(token, ' ', get(tokens, at + 1)) AS pair",
            "get(tokens, at + 2) AS third",
            "get(tokens, at + 3) AS fourth",
        )
        .filter("pair IS NOT NULL")
    )


def _prune_to_lowest_ids(df: DataFrame, group_col: str, depth: int) -> DataFrame:
    """Keep the rows of the ``depth`` lowest entry ids per group, or all rows if ``depth`` exceeds the map-side limit."""
    if depth > MAP_SIDE_LIMIT:
        return df
    id_rank = F.dense_rank().over(Window.partitionBy(group_col).orderBy("entry_id"))
    return df.withColumn("place", id_rank).filter(f"place <= {depth}").drop("place")


def _match_bigram_phrases(
    asked: DataFrame, offered: DataFrame, depth: int
) -> DataFrame:
    pruned = materialize(
        _prune_to_lowest_ids(
            offered.select("pair", "entry_id", "position"), "pair", depth
        )
    )
    matches = lookup_join(asked.select("query_id", "pair").distinct(), pruned, ["pair"])
    return matches.selectExpr(*_PAIR_KEYS, "2 AS length", "position")


def _match_long_phrases(asked: DataFrame, offered: DataFrame, depth: int) -> DataFrame:
    """Find phrases of three or more tokens shared by the query (``asked``) and entry (``offered``) bigrams.

    On each ``diagonal`` (position offset) of a query-entry pair, opening and closing trigrams alternate.
    """
    trigram_keys = ["pair", "third"]
    query_trigrams = asked.selectExpr(
        "query_id", *trigram_keys, "struct(position, previous, fourth) AS own"
    )
    entry_trigrams = offered.join(
        broadcast_if_small(asked.select(*trigram_keys)), trigram_keys, "left_semi"
    )
    matches = lookup_join(
        _prune_to_lowest_ids(entry_trigrams, "wording", depth),
        query_trigrams,
        trigram_keys,
    ).selectExpr(
        *_PAIR_KEYS,
        "position",
        "position - own.position AS diagonal",
        "(previous = own.previous) IS NOT TRUE AS opens",
        "(fourth = own.fourth) IS NOT TRUE AS closes",
    )
    end_sql = "IF(closes, position, lead(position) OVER (PARTITION BY query_id, entry_id, diagonal ORDER BY position))"
    boundaries = matches.filter("opens OR closes").selectExpr(
        "*", f"{end_sql} - position + 3 AS length"
    )
    return boundaries.filter("opens").select(*_PAIR_KEYS, "length", "position")
