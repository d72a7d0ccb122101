"""Test that searching a saved index skips files, blocks and entries while still matching brute-force scoring."""

import random
import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from sensefinder import Index, Model, make_profile, search
from sensefinder.operators import block_join, search_modes
from sensefinder.operators.block_join import find_top_candidates
from sensefinder.operators.distribution import BROADCAST_LIMIT_SETTING
from sensefinder.operators.search import (
    PRUNE_THRESHOLD_SETTING,
    HitLimits,
    score_all_pairs,
    prepare_queries,
)
from sensefinder.plans import indexing
from sensefinder.plans.common import build_index, load_profile
from sensefinder.sources.shelves import (
    ROWS_PER_SHARD_SETTING,
    SHARD_COLUMN,
    ShardedTable,
)
from sensefinder.sources.tables import Tables
from tests.brute_force import Corpus, make_skewed_texts
from tests.metrics import files_listed, files_read, rows_shuffled

TEXTS = make_skewed_texts(seed=3, size=3000)
ROWS_PER_SHARD = 500

STRATEGIES = {
    "plain": {},
    "pruned": {PRUNE_THRESHOLD_SETTING: "0"},
    "pruned without broadcasts": {
        PRUNE_THRESHOLD_SETTING: "0",
        BROADCAST_LIMIT_SETTING: "-1",
    },
}


def make_queries_df(
    spark, query_texts: list[str], top_n=lambda query_id: 1 + query_id % 20
):
    rows = [
        (query_id, query_text, top_n(query_id))
        for query_id, query_text in enumerate(query_texts)
    ]
    return spark.createDataFrame(rows, "query_id bigint, query string, top_n int")


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("index")
    entries = spark.createDataFrame(TEXTS.items(), "entry_id bigint, definition string")
    spark.conf.set(ROWS_PER_SHARD_SETTING, ROWS_PER_SHARD)
    try:
        Index.build(entries, make_profile("vocab", [])).save(str(index_dir))
    finally:
        spark.conf.unset(ROWS_PER_SHARD_SETTING)
    return index_dir


def read_column_per_file(location: Path, table: str, column: str) -> dict[Path, list]:
    paths = location.glob(f"*/{table}/*/*.parquet")
    return {
        path: pq.ParquetFile(path).read([column])[column].to_pylist() for path in paths
    }


def test_shards_are_balanced_feature_ranges_despite_skew(location):
    shards = sorted(
        read_column_per_file(location, "postings", "feature").values(),
        key=lambda ids: (ids[0], ids[-1]),
    )
    all_features = [feature for features in shards for feature in features]
    assert (
        all_features == sorted(all_features)
        and max(Counter(all_features).values()) > 3 * ROWS_PER_SHARD
    )
    assert max(map(len, shards)) <= 2 * ROWS_PER_SHARD


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_search_reads_only_files_with_query_features_or_hits(
    spark, configure, location, tmp_path, strategy
):
    configure(STRATEGIES[strategy])
    index = Index.open(spark, str(location))
    queries = make_queries_df(spark, ["ban tux"], lambda query_id: 2)
    expected = sorted(search(index, queries, ["definition"]).collect())
    required_keys = {
        ("postings", "feature"): {
            row.feature
            for row in index.model.vectors(queries, "query_id", "query").collect()
        },
        ("entries", "entry_id"): {row.entry_id for row in expected},
    }

    # Copy the index and corrupt the files that should be skipped, so reading one fails the test.
    copy_dir = shutil.copytree(location, tmp_path / "copy")
    for (table, column), keys in required_keys.items():
        keys_by_file = read_column_per_file(copy_dir, table, column)
        skippable_files = [
            path
            for path, file_keys in keys_by_file.items()
            if keys.isdisjoint(file_keys)
        ]
        assert len(skippable_files) > len(keys_by_file) / 2
        for path in skippable_files:
            path.write_bytes(b"unreadable")
    assert (
        sorted(
            search(Index.open(spark, str(copy_dir)), queries, ["definition"]).collect()
        )
        == expected
    )


def test_open_and_search_list_few_shard_files(spark, location):
    listed_before = files_listed(spark)
    queries = make_queries_df(spark, ["tux"], lambda query_id: 2)
    assert (
        len(search(Index.open(spark, str(location)), queries, ["definition"]).collect())
        == 2
    )
    assert (
        0
        < files_listed(spark) - listed_before
        < len(list(location.glob("*/*/*/*.parquet"))) / 4
    )


def test_empty_shard_returns_no_rows_and_missing_shard_raises(spark, tmp_path):
    df = (
        spark.range(6)
        .selectExpr("id", f"int(id % 2 * 2) AS {SHARD_COLUMN}")
        .repartitionById(4, SHARD_COLUMN)
    )
    table = ShardedTable.write(df, 4, ["id"], f"{tmp_path}/whole")
    assert (
        table.empty == {1, 3}
        and table.read([1]).collect() == table.read([]).collect() == []
    )
    assert (
        table.read([1, 2, 2]).collect() == [(1,), (3,), (5,)]
        and table.read().count() == 6
    )

    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "part",
        ignore=shutil.ignore_patterns(f"{SHARD_COLUMN}=2"),
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ShardedTable.open(spark, f"{tmp_path}/part").read([0, 2])


def test_large_batch_of_rare_features_skips_common_feature_shards(spark, location):
    index = Index.open(spark, str(location))
    rare_features = index.model.features.filter("feature > 500").select("feature")
    postings = index.postings_for(rare_features)
    assert (
        rare_features.count() > 1000
        and files_read(postings, "postings")[0] < index.lists.shelves.count / 4
    )
    assert (
        postings.filter("feature > 500").count()
        == index.postings.filter("feature > 500").count()
    )


@pytest.mark.parametrize(
    ("strategy", "checked_tail", "quick_scan"),
    [("pruned", 12, 10**9), ("pruned", 1, 0), ("pruned without broadcasts", 3, 10**9)],
)
def test_block_skipping_matches_brute_force(
    spark, configure, monkeypatch, location, strategy, checked_tail, quick_scan
):
    configure(STRATEGIES[strategy])
    for name, value in {
        "CHECKED_TAIL": checked_tail,
        "QUICK_SCAN": quick_scan,
        "POSTINGS_PER_SALT": 50,
    }.items():
        monkeypatch.setattr(block_join, name, value)
    texts = sorted(
        filter(
            None,
            {
                *list(TEXTS.values())[:20],
                *list(make_skewed_texts(seed=4).values())[::3],
                "bal",
            },
        )
    )
    queries = make_queries_df(spark, texts)
    corpus = Corpus(TEXTS)
    hits = sorted(search(Index.open(spark, str(location)), queries).collect())
    expected = [
        (row.query_id, rank, *hit)
        for row in sorted(queries.collect())
        for rank, hit in enumerate(
            corpus.ranking(corpus.vector(row.query))[: row.top_n], 1
        )
    ]
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in hits] == pytest.approx([hit[3] for hit in expected])


def test_heavily_duplicated_text_yields_few_candidates(spark, location):
    index, (text, num_duplicates) = (
        Index.open(spark, str(location)),
        Counter(TEXTS.values()).most_common(1)[0],
    )
    vectors, hit_limits = prepare_queries(
        index, make_queries_df(spark, [text], lambda query_id: 3)
    )
    assert (
        num_duplicates >= 1000
        and find_top_candidates(index.lists, vectors, hit_limits.limits, 3, 3).count()
        < 50
    )


@pytest.mark.parametrize("profile", ["vocab", "hashed"])
def test_prunes_most_pairs_that_share_a_feature(spark, medium_dir, profile):
    tables = Tables(spark, medium_dir)
    index = build_index(tables, profile).inverted()
    queries = tables.queries.selectExpr("query_id", "query", "5 AS top_n")
    vectors, hit_limits = prepare_queries(index, queries)
    candidates = find_top_candidates(
        index.lists, vectors, hit_limits.limits, hit_limits.depth, hit_limits.total
    )
    assert candidates.count() < score_all_pairs(index, queries).count() / 10


def test_unmatched_entries_are_not_shuffled_when_broadcast_is_disabled(
    spark, configure
):
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    entries = spark.range(200_000).selectExpr(
        "id AS entry_id", "string(id) AS definition"
    )
    hits = spark.range(3000).selectExpr(
        "id AS query_id", "int(id % 1000 * 7) AS entry_id"
    )
    joined_df = HitLimits.measure(hits.selectExpr("query_id", "1 AS top_n"), 1).attach(
        hits, entries, ["definition"]
    )
    assert sorted(joined_df.collect()) == [
        (i, i % 1000 * 7, str(i % 1000 * 7)) for i in range(3000)
    ]
    assert 1000 <= sum(rows_shuffled(joined_df, "definition")) < 3000


@pytest.mark.parametrize("job", [indexing.term_weights, indexing.bucket_weights])
def test_vectorization_avoids_shuffles_and_python_udfs(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"\bExchange|EvalPython", plan)


@pytest.mark.parametrize("profile", ["vocab", "hashed"])
def test_vectorization_by_key_shuffles_counts_and_matches_join(
    spark, configure, profile
):
    entries = spark.createDataFrame(
        make_skewed_texts(seed=5).items(), "entry_id bigint, definition string"
    )
    model = Model.fit(entries, make_profile(profile, max_features=100))
    vectors = model.vectors(entries, "entry_id", "definition", by_key=True)
    assert rows_shuffled(vectors, "definition") == [] and rows_shuffled(
        vectors, "counts"
    )
    configure({BROADCAST_LIMIT_SETTING: "-1"})
    expected = sorted(model.vectors(entries, "entry_id", "definition").collect())
    assert sorted(vectors.collect()) == [pytest.approx(tuple(row)) for row in expected]


@pytest.mark.parametrize(
    ("size", "most_counted"), [(1, 1), (300, 0.02), (2000, 0.2), (1_000_000, 1)]
)
def test_two_pass_vocabulary_matches_single_pass_with_few_exact_counts(
    spark, medium_dir, size, most_counted
):
    tables = Tables(spark, medium_dir)
    profile = make_profile("vocab", load_profile(tables, "vocab").stop_words, size)
    candidate_stats = profile.leading_statistics(tables.entries, "definition")
    all_stats = profile.term_statistics(tables.entries, "definition")
    assert sorted(profile.commonest(candidate_stats).collect()) == sorted(
        profile.commonest(all_stats).collect()
    )
    assert candidate_stats.count() <= most_counted * all_stats.count()


@pytest.mark.parametrize("room", [1, 200])
def test_ties_are_broken_by_word_regardless_of_tie_count(spark, monkeypatch, room):
    monkeypatch.setattr(search_modes, "TIE_ROOM", room)
    rng = random.Random(6)
    texts = make_skewed_texts(seed=6)
    words = {entry_id: f"{rng.random():.9f}" for entry_id in texts}
    rows = [(entry_id, words[entry_id], text) for entry_id, text in texts.items()]
    entries = spark.createDataFrame(
        rows, "entry_id bigint, word string, definition string"
    )
    queries = make_queries_df(
        spark, [text for text in list(texts.values())[::25] if text]
    )
    corpus = Corpus(texts)
    hits = search_modes.search_in_dictionary_order(
        Index.build(entries, make_profile("vocab", [])), queries
    )

    def rank_words(query: str) -> list[str]:
        scores = corpus.ranking(corpus.vector(query))
        return [
            word
            for _, word in sorted(
                (-round(score, 9), words[entry_id]) for entry_id, score in scores
            )
        ]

    expected = [
        (row[0], *hit)
        for row in queries.collect()
        for hit in enumerate(rank_words(row.query)[: row.top_n], 1)
    ]
    assert sorted(hits.select("query_id", "rank", "word").collect()) == sorted(expected)
