"""Test scores and ranks against hand-computed values, MLlib and brute-force scoring."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer

from sensefinder import Index, as_entries, find_similar, make_profile, search
from sensefinder.functions.text import clean_light
from sensefinder.operators import similarity
from sensefinder.operators.distribution import BROADCAST_LIMIT_SETTING
from sensefinder.operators.ranking import (
    top_n_per_group,
    with_consecutive_ids,
    with_prefix_sum,
)
from sensefinder.operators.search import PRUNE_THRESHOLD_SETTING, score_pairs
from sensefinder.sources.tables import Tables
from tests.brute_force import Corpus, make_near_tie_texts, make_skewed_texts

PET_ENTRIES = [
    (1, "kitten", "A small cat."),
    (2, "puppy", "A small dog"),
    (3, "mastiff", "The large, large dog!"),
    (4, "pup", "A small dog"),
    (5, "filler", "of the"),
    (6, "digits", "123 !!!"),
    (7, "missing", None),
]

STRATEGIES = {
    "broadcast": {},
    "salted shuffle": {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "pruned": {PRUNE_THRESHOLD_SETTING: "0"},
}


@pytest.fixture
def pets(spark):
    return spark.createDataFrame(
        PET_ENTRIES, "entry_id bigint, word string, definition string"
    )


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (
            "vocab",
            {
                "puppy": 1,
                "pup": 1,
                "kitten": 0.230381,
                "mastiff": 0.141961,
                "filler": 0,
            },
        ),
        (
            "hashed",
            {
                "puppy": 1,
                "pup": 1,
                "kitten": 0.288402,
                "mastiff": 0.154136,
                "filler": 0,
                "digits": 0,
            },
        ),
    ],
)
def test_scores_match_hand_computed_values(pets, profile, expected):
    results = find_similar(
        Index.build(pets, make_profile(profile)), "small dog"
    ).collect()
    assert [(row.rank, row.word) for row in results] == list(enumerate(expected, 1))
    assert [row.similarity for row in results] == pytest.approx(
        list(expected.values()), abs=1e-6
    )


@pytest.mark.parametrize(
    ("profile", "kitten"), [("vocab", 0.230381), ("hashed", 0.288402)]
)
def test_score_pairs_returns_one_score_per_distinct_pair(spark, pets, profile, kitten):
    queries = spark.createDataFrame(
        [(1, "small dog"), (2, " ")], "query_id bigint, query string"
    )
    expected = {
        (1, 1): kitten,
        (1, 2): 1,
        (1, 5): 0,
        (1, 7): 0,
        (1, 99): 0,
        (2, 2): 0,
        (3, 2): 0,
    }
    pairs = spark.createDataFrame(
        [*expected, (1, 1)], "query_id bigint, entry_id bigint"
    )
    scores = score_pairs(
        Index.build(pets, make_profile(profile)), queries, pairs
    ).collect()
    assert len(scores) == len(expected)
    assert {row[:2]: row.similarity for row in scores} == pytest.approx(
        expected, abs=1e-6
    )


@pytest.fixture(scope="module")
def near_tie_index(spark):
    entries = spark.createDataFrame(
        make_near_tie_texts().items(), "entry_id bigint, definition string"
    )
    return Index.build(entries, make_profile("hashed")).materialized()


@pytest.mark.parametrize("strategy", [*STRATEGIES, "approximate"])
def test_ties_at_nine_decimals_are_broken_by_entry_id(
    spark, configure, near_tie_index, strategy
):
    configure(STRATEGIES.get(strategy, {}))
    queries = spark.range(1, 4).selectExpr(
        "id AS query_id", "'cat' AS query", "id AS top_n"
    )
    hits = search(
        near_tie_index, queries, tail_share=0.5 if strategy == "approximate" else 1
    )
    assert sorted(hit[:3] for hit in hits.collect()) == [
        (k, rank, rank) for k in (1, 2, 3) for rank in range(1, k + 1)
    ]


def test_invalid_arguments_raise_value_error(pets):
    index = Index.build(pets, make_profile())
    for description, top_n in [("", 5), (None, 5), (" \t ", 5), ("dog", 0)]:
        with pytest.raises(ValueError):
            find_similar(index, description, top_n)
    with pytest.raises(ValueError, match="unknown profile"):
        make_profile("Vocab")
    with pytest.raises(ValueError, match="body"):
        as_entries(pets, "entry_id", "body")


def test_hashed_weights_match_mllib(spark, small_dir):
    entries = Tables(spark, small_dir).entries
    cleaned_df = entries.filter("definition IS NOT NULL").withColumn(
        "clean", clean_light("definition")
    )
    stages = [
        Tokenizer(inputCol="clean", outputCol="split"),
        StopWordsRemover(inputCol="split", outputCol="kept"),
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=500),
        IDF(inputCol="counts", outputCol="vector"),
    ]
    expected = {
        (row.entry_id, int(bucket)): weight
        for row in Pipeline(stages=stages)
        .fit(cleaned_df)
        .transform(cleaned_df)
        .collect()
        for bucket, weight in zip(row.vector.indices, row.vector.values)
    }
    postings = Index.build(entries, make_profile("hashed", max_features=500)).postings
    assert {
        (row.entry_id, row.feature): row.tfidf for row in postings.collect()
    } == pytest.approx(expected)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_term_in_every_entry_has_zero_hashed_weight(spark, configure, strategy):
    configure(STRATEGIES[strategy])
    entries = spark.createDataFrame(
        [(1, "dog"), (2, "dog cat")], "entry_id bigint, definition string"
    )
    hits = search(
        Index.build(entries, make_profile()), entries.toDF("query_id", "query")
    )
    assert sorted(hits.collect()) == [
        (1, 1, 1, 0.0),
        (1, 2, 2, 0.0),
        (2, 1, 2, 1.0),
        (2, 2, 1, 0.0),
    ]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_every_strategy_matches_brute_force(spark, configure, monkeypatch, strategy):
    configure(STRATEGIES[strategy])
    monkeypatch.setattr(similarity, "POSTINGS_PER_SALT", 20)
    texts = make_skewed_texts(seed=1)
    query_texts = sorted(
        filter(
            None,
            {
                *list(texts.values())[::3],
                *list(make_skewed_texts(seed=2).values())[::5],
            },
        )
    )
    queries = [
        (query_id, query_text, 1 + query_id % 7)
        for query_id, query_text in enumerate(query_texts)
    ]
    index = Index.build(
        spark.createDataFrame(texts.items(), "entry_id bigint, definition string"),
        make_profile("vocab", []),
    )

    hits = sorted(
        search(
            index,
            spark.createDataFrame(queries, "query_id bigint, query string, top_n int"),
        ).collect()
    )

    corpus = Corpus(texts)
    expected = [
        (query_id, rank, *hit)
        for query_id, query_text, top_n in queries
        for rank, hit in enumerate(corpus.ranking(corpus.vector(query_text))[:top_n], 1)
    ]
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in hits] == pytest.approx([hit[3] for hit in expected])


def test_top_n_per_group_is_exact_for_large_groups(spark):
    df = spark.range(400_000).selectExpr("id", "id % 1000 = 0 AS rare")
    max_ids = (
        top_n_per_group(df, ["rare"], ["id"], 1200).groupBy("rare").agg({"id": "max"})
    )
    assert dict(max_ids.collect()) == {True: 399_000, False: 1201}


def test_ids_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("greatest(id * 7919 % 1000, 400) AS value")
    results = with_consecutive_ids(df, ["value"], "id").orderBy("id").collect()
    assert [(row.id, row.value) for row in results] == [
        (i + 1, max(i, 400)) for i in range(1000)
    ]


def test_prefix_sum_accumulates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = with_prefix_sum(
        spark.range(1000).selectExpr("id * 7919 % 1000 AS value"),
        ["value"],
        "value",
        "before",
    )
    assert sorted(result_df.collect()) == [
        (value, value * (value - 1) // 2) for value in range(1000)
    ]
