"""Test that similarity joins emit only a few rows per text even when nearly all pairs are similar."""

import random

import pytest

from sensefinder import Index, make_profile, search
from sensefinder.operators import bounded_join
from sensefinder.operators.search import LARGE_BATCH_SETTING, PRUNE_THRESHOLD_SETTING
from sensefinder.sources.workspace import materialize
from tests.brute_force import Corpus

# Sample short synthetic texts from a small vocabulary so they are similar without being duplicates.
WORDS = [f"{first}a{last}" for first in "bdgk" for last in "lnr"]
TEXTS = {
    entry_id: " ".join(random.Random(entry_id).sample(WORDS, 1 + entry_id % 9))
    for entry_id in range(200)
}
CORPUS = Corpus(TEXTS)
NEIGHBOURS = {entry_id: CORPUS.neighbours(entry_id) for entry_id in TEXTS}
PROFILE = make_profile("vocab", [])


@pytest.fixture(scope="module")
def entries(spark):
    return materialize(
        spark.createDataFrame(TEXTS.items(), "entry_id bigint, definition string")
    )


@pytest.fixture
def small_cells(monkeypatch):
    for name, value in {
        "WEIGHTS_PER_CELL": 600,
        "COPIES_PER_SALT": 60,
        "NARROW_POSTINGS": 14,
    }.items():
        monkeypatch.setattr(bounded_join, name, value)


def expected_top_neighbours(top_n, threshold):
    ranked = (
        (entry_id, rank, *hit)
        for entry_id, hits in NEIGHBOURS.items()
        for rank, hit in enumerate(hits[:top_n], 1)
    )
    return pytest.approx(
        {row[:3]: row[3] for row in ranked if round(row[3], 9) >= threshold}
    )


def collect_scores_by_rank(df):
    return {
        (row.entry_id, row.rank, row.neighbour_id): row.similarity
        for row in df.collect()
    }


def test_large_batch_search_does_not_use_inverted_lists(
    entries, small_cells, configure, monkeypatch
):
    configure({LARGE_BATCH_SETTING: "0", PRUNE_THRESHOLD_SETTING: "0"})
    monkeypatch.delattr(Index, "inverted")
    queries_df = entries.selectExpr(
        "string(entry_id) AS query_id",
        "definition AS query",
        "1 + entry_id % 40 AS top_n",
    )
    expected = {
        (str(query_id), rank, entry_id): score
        for query_id, vector in CORPUS.vectors.items()
        for rank, (entry_id, score) in enumerate(
            CORPUS.ranking(vector)[: 1 + query_id % 40], 1
        )
    }
    hits = search(Index.build(entries, PROFILE), queries_df).collect()
    assert {hit[:3]: hit[3] for hit in hits} == pytest.approx(expected)
