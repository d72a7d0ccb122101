"""Test that approximate jobs stay within their documented error bounds relative to exact results."""

import math

from sensefinder.plans import (
    common_sql,
    searching,
    searching_sql,
)
from tests.comparison import fetch_sql_rows


def recall(
    data_dir, results, exact_scores_sql: str, query_col: str, match_col: str
) -> float:
    """Validate the scores in ``results`` and return recall@15 against the exact rankings."""
    ((num_hits, num_expected, num_score_mismatches, max_results_per_query),) = (
        fetch_sql_rows(
            data_dir,
            f"""WITH truth AS ({exact_scores_sql}),
            lists AS (SELECT * FROM truth
                      QUALIFY row_number() OVER (PARTITION BY {query_col} ORDER BY similarity DESC) <= 15),
            lowest AS (SELECT {query_col}, round(min(similarity), 9) AS lowest FROM lists GROUP BY ALL)
            SELECT count(*) FILTER (round(found.similarity, 9) >= lowest), (SELECT count(*) FROM lists),
                   count(*) FILTER ((abs(found.similarity - truth.similarity) < 1e-9) IS NOT TRUE),
                   (SELECT max(size) FROM (SELECT count(*) AS size FROM found GROUP BY {query_col}))
            FROM found LEFT JOIN truth USING ({query_col}, {match_col}) LEFT JOIN lowest USING ({query_col})""",
            found=results,
        )
    )
    assert (num_score_mismatches, max_results_per_query) == (0, 15)
    return num_hits / num_expected


def test_approximate_search_recall_is_at_least_90_percent(spark, medium_dir):
    queries_sql = f"SELECT request_id AS query_id, query, 15 AS top_n FROM ({searching_sql.NON_BLANK_REQUESTS})"
    exact_scores_sql = common_sql.build_statement(
        common_sql.search("vocab", "log", queries_sql),
        "SELECT query_id AS request_id, entry_id, similarity FROM log_scores",
    )
    assert (
        recall(
            medium_dir,
            searching.search_approximate(spark, medium_dir).toArrow(),
            exact_scores_sql,
            "request_id",
            "entry_id",
        )
        >= 0.9
    )
