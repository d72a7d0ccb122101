"""DuckDB SQL for the expected results of the reporting jobs."""

from sensefinder.plans.common_sql import (
    HASHED_SEARCH,
    VOCAB_SEARCH,
    headword,
    build_statement,
)
from sensefinder.plans.searching_sql import HASHED_HITS, REQUEST_ANSWERS, VOCAB_HITS

SUMMARY_COLUMNS = """
count(*) AS results, max(word) FILTER (rank = 1) AS top_word,
max(similarity) AS max_similarity, avg(similarity) AS avg_similarity, min(similarity) AS min_similarity"""

RESULT_SUMMARIES = f"""
SELECT query_id, {SUMMARY_COLUMNS}, printf('%.4f', max_similarity) AS max_text,
       printf('%.4f', avg_similarity) AS avg_text, printf('%.4f', min_similarity) AS min_text
FROM ({HASHED_HITS}) GROUP BY query_id"""

FORMATTED_SCORES = f"SELECT query_id, rank, word, printf('%.4f', similarity) AS similarity_text FROM ({HASHED_HITS})"

EXPORTED_RESULTS = f"SELECT query_id, rank, nullif(word, '') AS word, similarity, definition FROM ({VOCAB_HITS})"

TERM_CONTRIBUTIONS = build_statement(
    VOCAB_SEARCH,
    """SELECT query_id, entry_id, q.feature AS term, rank, q.weight AS query_weight, e.weight AS entry_weight,
              q.weight * e.weight AS contribution
       FROM vocab_hits JOIN vocab_query_vectors q ON q.id = query_id
       JOIN vocab_vectors e ON e.id = entry_id AND e.feature = q.feature""",
)

RECOMMENDATION_COUNTS = f"""
SELECT {headword("word")} AS headword, count(*) AS appearances, count(DISTINCT request_id) AS requests,
       count(*) FILTER (rank = 1) AS first_places, min(rank) AS best_rank, avg(similarity) AS avg_similarity
FROM ({REQUEST_ANSWERS}) WHERE similarity > 0 AND headword IS NOT NULL GROUP BY ALL"""

SCORE_HISTOGRAM = build_statement(
    HASHED_SEARCH,
    """above_zero AS (
        SELECT query_id, ceil(similarity::DECIMAL(10, 9) * 20)::INT AS bin, count(*) AS entries
        FROM hashed_scores WHERE round(similarity, 9) > 0 GROUP BY ALL)""",
    """at_zero AS (
        SELECT query_id, 0 AS bin,
               ((SELECT count(*) FROM hashed_entries) - coalesce(sum(entries), 0))::BIGINT AS entries
        FROM hashed_asked LEFT JOIN above_zero USING (query_id) GROUP BY query_id)""",
    "SELECT * FROM above_zero UNION ALL SELECT * FROM at_zero WHERE entries > 0",
)

HITS_WITHOUT_SHARED_WORD = build_statement(
    HASHED_SEARCH,
    """shared AS (
        SELECT query_id, rank, entry_id, similarity, list_intersect(q.kept, e.kept) AS tokens
        FROM hashed_hits JOIN hashed_query q ON q.id = query_id JOIN hashed e ON e.id = entry_id
        WHERE similarity > 0)""",
    """SELECT query_id, rank, entry_id, similarity,
               CASE WHEN tokens = [] THEN 'collision' ELSE 'empty_token' END AS cause,
              count(*) AS shared_buckets
       FROM shared JOIN hashed_query_counts q ON q.id = query_id
       JOIN hashed_counts e ON e.id = entry_id AND e.feature = q.feature
       WHERE tokens = [] OR tokens = [''] GROUP BY ALL""",
)
