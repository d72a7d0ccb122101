"""DuckDB SQL for the expected final tables of the streaming jobs."""

from sensefinder.plans.common_sql import (
    EDITED_ENTRIES,
    REQUESTS,
    VOCAB_INDEX,
    VOCAB_SEARCH,
    analysis_ctes,
    counts,
    index,
    is_non_blank,
    build_statement,
)
from sensefinder.plans.results_sql import SUMMARY_COLUMNS
from sensefinder.plans.searching_sql import REQUEST_ANSWERS

ANSWER_SUMMARIES = f"""SELECT request_id, profile, {SUMMARY_COLUMNS}
    FROM ({REQUEST_ANSWERS}) GROUP BY request_id, profile"""

CURRENT_BUCKET_FREQUENCIES = build_statement(
    EDITED_ENTRIES,
    index("hashed", "fresh", "edited"),
    "SELECT feature AS bucket, df, idf, (SELECT count(*) FROM fresh_entries) AS entries FROM fresh_model",
)

ALERTS = build_statement(
    VOCAB_SEARCH,
    "upserts AS (SELECT DISTINCT edit_id, entry_id, definition FROM dictionary_edits WHERE action = 'upsert')",
    counts("vocab", "arrived", "SELECT edit_id, definition FROM upserts"),
    """arrived_vectors AS (
        SELECT id AS edit_id, feature, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id)) AS weight
        FROM arrived_counts JOIN vocab_model USING (feature))""",
    """SELECT edit_id, q.id AS query_id, entry_id, sum(a.weight * q.weight) AS similarity
       FROM arrived_vectors a JOIN vocab_query_vectors q USING (feature) JOIN upserts USING (edit_id)
       GROUP BY ALL HAVING round(similarity, 9) >= 0.25""",
)

DAILY_UNKNOWN_TERMS = build_statement(
    VOCAB_INDEX,
    analysis_ctes("vocab", "asked", f"SELECT request_id, query FROM {REQUESTS}"),
    f"""SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, token, count(DISTINCT request_id) AS requests,
               token IN (SELECT token FROM vocab_tokens) AS in_dictionary
        FROM asked_tokens JOIN {REQUESTS} ON id = request_id
        WHERE token NOT IN (SELECT feature FROM vocab_model) GROUP BY day, token""",
)

SEARCH_BURSTS = build_statement(
    f"""paused AS (
        SELECT *, epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER in_time) > 30 * 60 * 1000000 AS opens
        FROM {REQUESTS} WHERE session_id IS NOT NULL AND {is_non_blank("query")}
        WINDOW in_time AS (PARTITION BY session_id ORDER BY submitted_at, request_id))""",
    """numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY submitted_at, request_id) AS burst
        FROM paused)""",
    """SELECT session_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS requests,
              count(DISTINCT query) AS wordings, last(query ORDER BY submitted_at, request_id) AS last_query
       FROM numbered GROUP BY session_id, burst""",
)
