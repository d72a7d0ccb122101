"""Test that large-batch search shuffles saved index entries as raw counts and matches the plain join's results."""

import pytest

from sensefinder import Index, make_profile, search
from sensefinder.operators import bounded_join
from sensefinder.operators.search import (
    LARGE_BATCH_SETTING,
    PRUNE_THRESHOLD_SETTING,
    find_large_batch_candidates,
    prepare_queries,
)
from tests.brute_force import make_skewed_texts
from tests.metrics import bytes_shuffled


def make_queries_df(spark, query_texts):
    rows = [
        (query_id, text, 1 + query_id % 20) for query_id, text in enumerate(query_texts)
    ]
    return spark.createDataFrame(rows, "query_id bigint, query string, top_n int")


def test_entries_are_shuffled_without_weights(spark, monkeypatch, tmp_path):
    entries_df = spark.createDataFrame(
        make_skewed_texts(seed=8, size=20_000).items(),
        "entry_id bigint, definition string",
    )
    index = Index.build(entries_df, make_profile("hashed", [])).save(str(tmp_path))
    vectors, quota = prepare_queries(
        index, make_queries_df(spark, make_skewed_texts(seed=9).values())
    )
    original_materialize = bounded_join.materialize_as_table
    captured_dfs = []
    monkeypatch.setattr(
        bounded_join,
        "materialize_as_table",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )

    def total_shuffle_bytes(candidates_df) -> int:
        return bytes_shuffled(candidates_df) + bytes_shuffled(captured_dfs.pop())

    bytes_with_weights = total_shuffle_bytes(
        bounded_join.find_query_candidates(index.postings, vectors.rows, quota.limits)
    )
    assert (
        total_shuffle_bytes(find_large_batch_candidates(index, vectors, quota.limits))
        < 0.5 * bytes_with_weights
    )


@pytest.mark.parametrize(
    ("profile", "id_type"), [("vocab", "bigint"), ("hashed", "string")]
)
def test_full_partial_and_zero_vector_scores_match_plain_join(
    spark, configure, tmp_path, profile, id_type
):
    configure(
        {
            "spark.sensefinder.segmentsAbovePostings": "0",
            "spark.sensefinder.rowsPerShelf": "1000",
        }
    )
    texts_df = spark.createDataFrame(
        make_skewed_texts(seed=8).items(), "entry_id bigint, definition string"
    )
    definition_expr = "concat_ws(' ', definition, 'everywhere') AS definition"
    entries_df = texts_df.selectExpr(
        f"CAST(entry_id AS {id_type}) AS entry_id", definition_expr
    )
    index = Index.build(entries_df, make_profile(profile, [])).save(str(tmp_path))
    queries_df = make_queries_df(
        spark,
        [*list(make_skewed_texts(seed=8).values())[:30], "everywhere", "unheard bal"],
    )
    expected = {hit[:3]: hit[3] for hit in search(index, queries_df).collect()}
    configure({LARGE_BATCH_SETTING: "0", PRUNE_THRESHOLD_SETTING: "0"})
    assert {
        hit[:3]: hit[3] for hit in search(index, queries_df).collect()
    } == pytest.approx(expected, rel=0, abs=1e-12)
