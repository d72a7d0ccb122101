"""Per-task memory, shuffle and result sizes stay bounded as the dictionary grows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensefinder import Index, make_profile
from sensefinder.operators import distribution, search_modes
from sensefinder.operators.search import score_all_pairs
from sensefinder.sources.workspace import materialize
from tests.brute_force import make_skewed_texts

TEXTS = make_skewed_texts(seed=8)
PROFILE = make_profile("vocab", [])
ROWS_PER_TASK = 400


@pytest.fixture(scope="module")
def entries(spark):
    rows = [
        (entry_id, text, f"source {entry_id % 2}") for entry_id, text in TEXTS.items()
    ]
    return materialize(
        spark.createDataFrame(rows, "entry_id bigint, definition string, source string")
    )


@pytest.fixture(scope="module")
def queries(spark):
    return spark.range(30).selectExpr("id AS query_id", "'bal' AS query")


def max_partition_rows(df) -> int:
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def collect_rounded(df) -> list:
    return sorted(df.withColumn("similarity", F.round("similarity", 9)).collect())


def test_search_each_source_aggregates_scores_in_bounded_partitions(
    entries, queries, configure, monkeypatch
):
    expected = collect_rounded(
        search_modes.search_each_source(entries, PROFILE, queries, 3)
    )
    configure({distribution.ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)})
    score_fn = search_modes.cosine_scores
    score_dfs = []
    monkeypatch.setattr(
        search_modes,
        "cosine_scores",
        lambda *args: score_dfs.append(score_fn(*args)) or score_dfs[-1],
    )
    assert (
        collect_rounded(search_modes.search_each_source(entries, PROFILE, queries, 3))
        == expected
    )
    assert max_partition_rows(score_dfs[0]) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("settings", [{}, {distribution.BROADCAST_LIMIT_SETTING: "-1"}])
def test_score_all_pairs_aggregates_scores_in_bounded_partitions(
    entries, queries, configure, settings
):
    index = Index.build(entries, make_profile("hashed", []))
    expected = collect_rounded(score_all_pairs(index, queries))
    configure({distribution.ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK), **settings})
    scores_df = score_all_pairs(index, queries)
    assert len(expected) > 10 * ROWS_PER_TASK and collect_rounded(scores_df) == expected
    assert max_partition_rows(scores_df) <= 2 * ROWS_PER_TASK
