"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from sensefinder import search
from sensefinder.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
)
from sensefinder.operators.search import score_all_pairs
from sensefinder.plans import end_to_end, loading, searching
from sensefinder.plans.common import build_index
from sensefinder.sources.tables import Tables

CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"
PYTHON_WORKER_PATTERN = "EvalPython|InArrow|InPandas"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during a test."""
    df_class, plans = type(spark.range(0)), []

    def make_spy(method):
        def record_and_call(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df)

        return record_and_call

    monkeypatch.setattr(df_class, "checkpoint", make_spy(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(make_spy(df_class.write.fget)))
    return plans


@pytest.mark.parametrize("profile", ["vocab", "hashed"])
def test_search_shuffles_dictionary_once_and_avoids_python_udfs(
    spark, small_dir, plan_of, profile
):
    tables = Tables(spark, small_dir)
    index = build_index(tables, profile)
    scoring_plan = plan_of(score_all_pairs(index, tables.queries))
    assert len(re.findall(r"^\(\d+\) Exchange", scoring_plan, re.MULTILINE)) == 1
    assert "ReadSchema: struct<entry_id:bigint,definition:string>" in scoring_plan
    assert "PushedFilters: [IsNotNull(definition)]" in scoring_plan
    search_plan = plan_of(search(index, tables.queries, ["word"]))
    assert re.search(r"row_number\(\), \d+, Partial", search_plan)
    assert not re.search(f"{CROSS_JOIN_PATTERN}|{PYTHON_WORKER_PATTERN}", search_plan)


def test_short_query_pushes_down_feature_and_entry_id_filters(
    spark, small_dir, tmp_path, plan_of
):
    index = build_index(Tables(spark, small_dir), "hashed").save(str(tmp_path))
    query = spark.sql("SELECT 1 AS query_id, 'small tool' AS query")
    assert re.search(
        r"PushedFilters: .*In\(feature", plan_of(score_all_pairs(index, query))
    )
    assert re.search(
        r"PushedFilters: .*In\(entry_id", plan_of(search(index, query, ["word"]))
    )


@pytest.mark.parametrize(
    "job",
    [loading.word_search, searching.search_with_filters, searching.suggest_spellings],
)
def test_pattern_and_spelling_searches_use_equi_joins(spark, small_dir, plan_of, job):
    assert not re.search(
        f"{CROSS_JOIN_PATTERN}|{PYTHON_WORKER_PATTERN}", plan_of(job(spark, small_dir))
    )


@pytest.mark.parametrize("job", [searching.search_approximate])
def test_pruned_search_avoids_cross_joins_and_python_udfs(
    spark, small_dir, stored_plans, job
):
    job(spark, small_dir)
    assert stored_plans and not re.search(
        f"{CROSS_JOIN_PATTERN}|{PYTHON_WORKER_PATTERN}", "".join(stored_plans)
    )


def test_large_top_n_preserves_partial_window_limit_for_other_queries(
    spark, medium_dir, plan_of
):
    queries = spark.sql(
        "SELECT * FROM VALUES (1, 'small tool', 7), (2, 'kind', 5000) AS (query_id, query, top_n)"
    )
    hits = search(build_index(Tables(spark, medium_dir), "vocab"), queries)
    assert "row_number(), 7, Partial" in plan_of(hits)
    assert dict(hits.groupBy("query_id").count().collect()) == {1: 7, 2: 5000}


def test_end_to_end_run_avoids_global_sort(spark, small_dir, stored_plans):
    end_to_end.csv_to_results_vocab(spark, small_dir)
    assert stored_plans and "rangepartitioning" not in "".join(stored_plans)


def test_broadcast_depends_on_measured_bytes(spark, configure, plan_of):
    configure(
        {BROADCAST_LIMIT_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for text_length, expected in [(10, True), (10_000, False)]:
        lookup_df = spark.range(10).selectExpr(
            "id", f"repeat('a', {text_length}) AS text"
        )
        assert (
            "BroadcastHashJoin"
            in plan_of(spark.range(100).join(broadcast_if_small(lookup_df), "id"))
        ) is expected
