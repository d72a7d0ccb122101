"""Test that a large, segmented index is saved without shuffling its postings or texts and returns the same hits."""

import pytest
from pyspark.sql import functions as F

from sensefinder import Index, Model, make_profile, search
from sensefinder.operators.profiles import TWO_PASS_THRESHOLD_SETTING, VocabProfile
from sensefinder.operators.search import PRUNE_THRESHOLD_SETTING
from sensefinder.sources import files, shelves
from sensefinder.sources.workspace import materialize
from tests.brute_force import Corpus, make_skewed_texts
from tests.metrics import bytes_shuffled, files_read

TEXTS = make_skewed_texts(seed=7, size=6000)
SINGLE_SHARD_CONF = {
    "spark.sensefinder.segmentsAbovePostings": "1000000",
    shelves.ROWS_PER_SHARD_SETTING: "1000000",
}
SINGLE_SEGMENT_CONF = {
    **SINGLE_SHARD_CONF,
    "spark.sensefinder.segmentsAbovePostings": "0",
}
MULTI_SEGMENT_CONF = {**SINGLE_SEGMENT_CONF, shelves.ROWS_PER_SHARD_SETTING: "10000"}


@pytest.fixture(scope="module")
def entries(spark):
    return materialize(
        spark.createDataFrame(
            TEXTS.items(), "entry_id bigint, definition string"
        ).repartition(6)
    )


def assert_top_hits(spark, index):
    query_texts = sorted(
        filter(
            None,
            {
                *list(TEXTS.values())[:20],
                *list(make_skewed_texts(seed=4).values())[::12],
            },
        )
    )
    query_rows = [
        (query_id, query_text, 1 + query_id % 20)
        for query_id, query_text in enumerate(query_texts)
    ]
    queries = spark.createDataFrame(
        query_rows, "query_id bigint, query string, top_n int"
    )
    corpus = Corpus(TEXTS)
    expected = [
        (query_id, rank, entry_id, pytest.approx(score), TEXTS[entry_id])
        for query_id, query_text, top_n in query_rows
        for rank, (entry_id, score) in enumerate(
            corpus.ranking(corpus.vector(query_text))[:top_n], 1
        )
    ]
    assert sorted(search(index, queries, ["definition"]).collect()) == expected


def test_save_shuffles_far_less_data_than_it_writes(
    entries, configure, monkeypatch, tmp_path
):
    configure(MULTI_SEGMENT_CONF)
    original_write = shelves.ShardedTable.write.__func__
    written_dfs = []
    write_spy = classmethod(
        lambda cls, df, *args: written_dfs.append(df) or original_write(cls, df, *args)
    )
    monkeypatch.setattr(shelves.ShardedTable, "write", write_spy)
    index = Index.build(entries, make_profile("vocab", [])).save(str(tmp_path))
    texts, postings = (
        next(df for df in written_dfs if column in df.columns)
        for column in ("definition", "mask")
    )
    assert (
        bytes_shuffled(postings) < 5 * index.model.postings
        and bytes_shuffled(texts) == 0
    )


@pytest.mark.parametrize("profile", ["vocab", "hashed"])
def test_segment_and_shard_store_same_postings_and_bounds(
    entries, configure, tmp_path, profile
):
    index = Index.build(entries, make_profile(profile, []))
    stored_dfs = []
    for conf in (SINGLE_SHARD_CONF, SINGLE_SEGMENT_CONF):
        configure(conf)
        stored_dfs.append(index.save(str(tmp_path)).lists.shelves.read())
    assert stored_dfs[0].schema == stored_dfs[1].schema
    unsegmented, segmented = (sorted(df.drop("block").collect()) for df in stored_dfs)
    assert segmented == [
        pytest.approx(tuple(row), rel=0, abs=1e-12) for row in unsegmented
    ]
    unsegmented, segmented = (
        sorted(df.select("feature", "block", "scale").collect()) for df in stored_dfs
    )
    assert segmented == unsegmented


@pytest.mark.parametrize(
    "strategy", [{}, {PRUNE_THRESHOLD_SETTING: "0"}], ids=["plain", "pruned"]
)
def test_segmented_search_matches_brute_force(
    spark, entries, configure, tmp_path, strategy
):
    configure(MULTI_SEGMENT_CONF | strategy)
    assert_top_hits(
        spark,
        Index.build(entries, make_profile("vocab", [], 100_000)).save(str(tmp_path)),
    )


def test_lookup_reads_few_shards_regardless_of_input_id_order(
    entries, configure, tmp_path
):
    configure(MULTI_SEGMENT_CONF)
    index = Index.build(entries, make_profile("vocab", [])).save(str(tmp_path))
    postings = index.postings_for(
        index.model.features.filter("feature = 600").select("feature")
    )
    assert files_read(postings, "postings")[0] < index.lists.shelves.count / 4
    hit = materialize(postings.select("entry_id").limit(1))
    candidate_entries = index.shelved.around(hit)
    assert index.shelved.count == 6 and files_read(candidate_entries, "entries") == [1]
    assert candidate_entries.join(hit, "entry_id").count() == 1


def test_oversized_partition_is_split_across_shards(entries, configure, tmp_path):
    configure({shelves.ROWS_PER_SHARD_SETTING: "1000"})
    df = shelves.ShardedEntries.store_in_place(
        entries.coalesce(1), len(TEXTS), f"{tmp_path}/entries"
    ).stored
    assert (
        df.count() == len(TEXTS)
        and df.groupBy(shelves.SHARD_COLUMN).count().agg(F.max("count")).first()[0]
        < 1200
    )


def test_highly_compressed_input_uses_two_pass_counting(
    spark, entries, configure, monkeypatch, tmp_path
):
    entries.withColumn(
        "definition", F.expr("repeat(definition || ' ', 3)")
    ).write.parquet(f"{tmp_path}/texts")
    texts = spark.read.parquet(f"{tmp_path}/texts")
    configure({TWO_PASS_THRESHOLD_SETTING: str(2 * files.estimate_size_bytes(texts))})
    monkeypatch.setattr(
        VocabProfile,
        "term_statistics",
        lambda *_: pytest.fail("all word pairs are shuffled"),
    )
    assert Model.fit(texts, make_profile("vocab", [], 50)).features.count() == 50
