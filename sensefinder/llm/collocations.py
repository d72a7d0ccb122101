"""Collocation mining: find phrases with strongly associated words, such as names, terms and boilerplate.

A phrase's score is the minimum over all its two-way splits. For a phrase that occurs ``a`` times, a split into parts
that occur ``l`` and ``r`` times scores ``a / l * a / r``: the symmetric conditional probability of Silva and
Lopes (1999), in parts per million. The counts come from :mod:`sensefinder.llm.suffix_trees` and are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.frames import phases
from sensefinder.llm.suffix_trees import DEFAULT_MEMORY_BUDGET, count_phrases
from sensefinder.operators.distribution import lookup_join, repartition_if_few_files
from sensefinder.operators.ranking import top_n_per_group
from sensefinder.sources.workspace import materialize_as_table

UNKNOWN_LANGUAGE = "und"

# decimal(38) represents both products exactly for counts below 10^16.
_SCORE_SQL = "(1000000 * CAST(a AS decimal(38)) * a) DIV (CAST(l AS decimal(38)) * r)"


def mine_collocations(
    documents: DataFrame,
    top_n: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    memory_budget: int = DEFAULT_MEMORY_BUDGET,
) -> DataFrame:
    """Return the top collocations per language from ``lang, text`` rows, ranked by :func:`rank_collocations`.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times, as counted by
    :func:`~sensefinder.llm.suffix_trees.count_phrases`. A null language becomes ``und``, null text is treated as empty,
    and text is never truncated. Duplicate rows are all counted, and extra columns are ignored. A language without
    candidates produces no rows, and empty input gives an empty result.
    """
    scope = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "scope"
    )
    with phases(documents.sparkSession) as materialize:
        counts = count_phrases(
            repartition_if_few_files(documents.select(scope, "text"), "text"),
            max_words,
            min_count,
            memory_budget,
        )
        return materialize(
            rank_collocations(counts, top_n, subsumption_percent).withColumnRenamed(
                "scope", "lang"
            )
        )


def rank_collocations(
    counts: DataFrame, top_n: int, subsumption_percent: int
) -> DataFrame:
    """Return ``scope, rank, phrase, a, l, r, n, score`` for the ``top_n`` phrases per scope, from materialized counts.

    ``l`` and ``r`` come from the lowest-scoring split (the leftmost on ties), and ``n`` is the scope's total word
    count. A phrase is excluded if a longer phrase containing it accounts for at least ``subsumption_percent`` of its
    occurrences. Phrases are ranked by descending score, then descending ``a``, then byte order.
    """
    splits = materialize_as_table(_split_phrases(counts))

    # Checking heads and tails is enough: a subsuming phrase contains a one-word extension that is at least as frequent.
    parts_sql = "inline(array(struct(head AS part, l AS count), struct(tail AS part, r AS count)))"
    subsumed = splits.selectExpr("scope", "a", parts_sql).filter(
        f"100 * a >= {subsumption_percent} * count"
    )
    min_splits = top_n_per_group(
        splits.drop("head", "tail"), ["scope", "phrase"], ["score", "cut"], 1
    ).drop("rank")
    candidates = min_splits.join(
        subsumed.selectExpr("scope", "part AS phrase"), ["scope", "phrase"], "left_anti"
    )

    top_phrases = top_n_per_group(
        candidates, ["scope"], [F.desc("score"), F.desc("a"), "phrase"], top_n
    )
    with_totals = lookup_join(
        top_phrases,
        counts.filter("words = 0").selectExpr("scope", "frequency AS n"),
        ["scope"],
    )
    return with_totals.selectExpr(
        "scope", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Split each phrase into a ``head`` and a ``tail`` at every ``cut`` position, and score each split.

    Both parts are at least as frequent as the phrase, so they are always present in ``counts``.
    """
    splits = (
        counts.filter("words > 1")
        .selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
        .selectExpr(
            "scope",
            "phrase",
            "frequency AS a",
            "cut",
            "substring_index(phrase, ' ', cut) AS head",
            "substring_index(phrase, ' ', cut - words) AS tail",
        )
    )
    part_counts = counts.filter(
        F.col("words") < (counts.agg(F.max("words")).first()[0] or 0)
    )
    for part_col, count_col in [("head", "l"), ("tail", "r")]:
        splits = lookup_join(
            splits,
            part_counts.selectExpr(
                "scope", f"phrase AS {part_col}", f"frequency AS {count_col}"
            ),
            ["scope", part_col],
        )
    return splits.withColumn("score", F.expr(_SCORE_SQL))
