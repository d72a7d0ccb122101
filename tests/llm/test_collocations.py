"""Test phrase counts and collocations against brute-force Python and SQL reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensefinder.llm import queries, queries_sql, suffix_trees
from sensefinder.llm.collocations import mine_collocations, rank_collocations
from sensefinder.llm.suffix_trees import SuffixCounts, count_phrases, plan_partitions
from sensefinder.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import WORDS, with_conflicting_columns, write_edge_case_corpus


def make_skewed_texts(seed: int) -> list[tuple[str, str]]:
    """Generate ``(scope, text)`` rows heavily skewed towards one word and a phrase that repeats it."""
    rng = random.Random(seed)
    words = ["The", "é,", *WORDS]
    weights = [1 / rank for rank in range(1, len(WORDS) + 3)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 80))) for _ in range(300)
    ]
    return [(rng.choice("aab"), text) for text in [*texts, *["the " * 30] * 100]]


def phrase_counts(rows: list[tuple[str, str]], max_words: int) -> Counter:
    counts = Counter()
    for scope, text in rows:
        for words in map(str.split, re.split("[.,]", text.lower())):
            spans = (
                (start, size)
                for size in range(max_words + 1)
                for start in range(len(words) - max(size, 1) + 1)
            )
            counts.update(
                (scope, size, " ".join(words[start : start + size]))
                for start, size in spans
            )
    return counts


@pytest.mark.parametrize(
    ("max_words", "memory_budget"), [(3, 2**27), (3, 12_000), (5, 60_000), (1, 4000)]
)
def test_counts_are_independent_of_memory_budget(
    spark, configure, monkeypatch, max_words, memory_budget
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(suffix_trees, "MAX_PACKED_PREFIXES", 20)
    rows = make_skewed_texts(1)
    actual = count_phrases(
        spark.createDataFrame(rows, "scope string, text string"),
        max_words,
        3,
        memory_budget,
    )
    expected = [
        (*phrase, count)
        for phrase, count in phrase_counts(rows, max_words).items()
        if count >= 3
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_partitions_stay_within_budget_under_prefix_skew(spark):
    rows = [("a", text) for _, text in make_skewed_texts(2)]
    capacity = 500
    plan = plan_partitions(
        spark.createDataFrame(rows, "scope string, text string"), 3, capacity
    )
    leaves = SuffixCounts.of_texts(pa.array([text for _, text in rows]), 3).leaves()
    partition_ids = plan.route(len(leaves), leaves.prefix_hashes("a"))
    suffix_counts = np.bincount(partition_ids, leaves.totals)
    leaf_counts = np.bincount(partition_ids)
    # Only "the the the" and a segment-final "é" exceed the capacity, and each gets a single-leaf partition.
    assert len(plan.levels) == 3 and leaf_counts[suffix_counts > capacity].tolist() == [
        1,
        1,
    ]
    assert plan.groups < 2 * leaves.totals.sum() / capacity


@pytest.mark.parametrize("awkward", [False, True])
def test_collocations_match_reference_sql(
    spark, configure, medium_dir, tmp_path, awkward
):
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", ROWS_PER_SALT_SETTING: "5"} if awkward else {}
    )
    data_dir = write_edge_case_corpus(tmp_path) if awkward else medium_dir
    actual = queries.language_collocations(spark, data_dir).toArrow()
    assert len(actual) > 100
    assert_same_rows(actual, run_sql(data_dir, queries_sql.LANGUAGE_COLLOCATIONS))


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_freq = 10**15
    head_freq = 2 * 10**15
    tail_freq = 2 * 10**15 + 1
    rows = [
        (0, "", 10**16),
        (1, "x", head_freq),
        (1, "y", tail_freq),
        (2, "x y", phrase_freq),
        (2, "x x", phrase_freq),
    ]
    counts_df = spark.createDataFrame(
        rows, "words int, phrase string, frequency bigint"
    ).selectExpr("'s' AS scope", "*")
    assert sorted(rank_collocations(counts_df, 5, 50).collect()) == [
        ("s", 1, "x x", phrase_freq, head_freq, head_freq, 10**16, 250_000),
        ("s", 2, "x y", phrase_freq, head_freq, tail_freq, 10**16, 249_999),
    ]


def test_collocation_mining_handles_edge_cases(spark):
    rows = [(None, "Ice\tCREAM. Éclair bar")] * 5 + [
        ("und", "ice  cream\nÉclair bar!")
    ] * 5
    rows += [
        ("en", "new york city; " * 100_000 + "new york, " * 100_001),
        ("de", None),
        ("de", ""),
        ("fr", "une fois"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )
    assert sorted(mine_collocations(df).collect()) == [
        ("en", 1, "new york", 200_001, 200_001, 200_001, 500_002, 1_000_000),
        ("en", 2, "new york city", 100_000, 200_001, 100_000, 500_002, 499_997),
        ("und", 1, "ice cream", 10, 10, 10, 40, 1_000_000),
        ("und", 2, "Éclair bar", 10, 10, 10, 40, 1_000_000),
    ]
    assert mine_collocations(df.limit(0)).collect() == []
