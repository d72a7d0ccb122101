"""DuckDB SQL for the expected results of the jobs that apply dictionary edits."""

from sensefinder.plans.common_sql import EDITED_ENTRIES, index, search, build_statement
from sensefinder.plans.quality_sql import relevance_scores_sql

MERGED_DICTIONARY = build_statement(EDITED_ENTRIES, "SELECT * FROM edited")

REFRESHED_WEIGHTS = build_statement(
    EDITED_ENTRIES,
    index("hashed", "fresh", "edited"),
    "SELECT id AS entry_id, feature AS bucket, tf, tfidf AS weight FROM fresh_vectors",
)

VOCABULARY_CHANGES = build_statement(
    EDITED_ENTRIES,
    index("vocab", "stale"),
    index("vocab", "fresh", "edited"),
    """SELECT feature AS term,
               CASE WHEN b.rank IS NULL THEN 'added' WHEN a.rank IS NULL THEN 'dropped' ELSE 'kept' END AS status,
              b.rank AS rank_before, a.rank AS rank_after, b.idf AS idf_before, a.idf AS idf_after
       FROM stale_model b FULL JOIN fresh_model a USING (feature)""",
)

RESULT_CHANGES = build_statement(
    EDITED_ENTRIES,
    search("vocab", "stale"),
    search("vocab", "fresh", entries="edited"),
    """SELECT query_id, entry_id, b.rank AS rank_before, a.rank AS rank_after,
              CASE WHEN b.rank IS NULL THEN 'gained' WHEN a.rank IS NULL THEN 'lost'
                   WHEN a.rank = b.rank THEN 'same' ELSE 'moved' END AS status
       FROM (FROM stale_hits WHERE similarity > 0) b
       FULL JOIN (FROM fresh_hits WHERE similarity > 0) a USING (query_id, entry_id)""",
)

ENTRY_VERSIONS = """
WITH events AS (
    SELECT *, true AS present, NULL AS valid_from, NULL AS edit_id FROM dictionary_entries
    UNION ALL
    (SELECT entry_id, word, pos, definition, subject, source, action = 'upsert', edited_at, edit_id
     FROM dictionary_edits WHERE action IN ('upsert', 'delete')
     QUALIFY row_number() OVER (PARTITION BY entry_id, edited_at ORDER BY edit_id DESC) = 1)),
changes AS (
    SELECT *, CASE WHEN present THEN [word, pos, definition, subject, source] END AS state FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY entry_id ORDER BY valid_from NULLS FIRST))
SELECT entry_id, (count(state) OVER in_time)::INT AS version, word, pos, definition, subject, source,
       valid_from, lead(valid_from) OVER in_time AS valid_to, edit_id
FROM changes WINDOW in_time AS (PARTITION BY entry_id ORDER BY valid_from NULLS FIRST) QUALIFY present"""


def _release_sql(profile: str, release: int, entries: str) -> str:
    return build_statement(
        index(profile, "released", entries),
        f"""SELECT '{profile}' AS profile, {release} AS release, (SELECT count(*) FROM released_entries) AS entries,
                   (SELECT count(*) FROM released_vectors) AS postings, count(*) AS queries, avg(ndcg) AS mean_ndcg
            FROM ({relevance_scores_sql(profile, entries)})""",
    )


_RELEASES = " UNION ALL ".join(
    f"({_release_sql(profile, release, entries)})"
    for profile in ("vocab", "hashed")
    for release, entries in enumerate(
        ["dictionary_entries", f"({MERGED_DICTIONARY})"], 1
    )
)

RELEASE_DECISIONS = f"""
SELECT *, row_number() OVER (PARTITION BY profile ORDER BY release = 2 AND entries = 0,
                             round(coalesce(mean_ndcg, 0), 9) DESC, release DESC) = 1 AS served
FROM ({_RELEASES})"""
