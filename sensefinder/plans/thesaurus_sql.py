"""DuckDB SQL for the expected results of the thesaurus jobs (entry similarity and word graphs)."""

from sensefinder.plans.common_sql import analysis_ctes, headword, index, build_statement

_ALL_TERMS_INDEX = index("vocab", "every", all_terms=True)
_NEIGHBOUR_WINDOW = (
    "PARTITION BY entry_id ORDER BY round(similarity, 9) DESC, neighbour_id"
)

_PAIRS = """
pairs AS (
    SELECT a.id AS entry_id, b.id AS neighbour_id, sum(a.weight * b.weight) AS similarity
    FROM every_vectors a JOIN every_vectors b USING (feature) WHERE a.id <> b.id GROUP BY ALL)"""

ENTRY_SIMILARITIES = build_statement(_ALL_TERMS_INDEX, _PAIRS, "SELECT * FROM pairs")

NEAREST_NEIGHBOURS = f"""
SELECT entry_id, row_number() OVER ({_NEIGHBOUR_WINDOW})::INT AS rank, neighbour_id, neighbour_word, similarity
FROM ({ENTRY_SIMILARITIES})
JOIN (SELECT entry_id AS neighbour_id, word AS neighbour_word FROM dictionary_entries) USING (neighbour_id)
WHERE round(similarity, 9) >= 0.6 QUALIFY rank <= 5"""

ALIGNED_SENSES = build_statement(
    _ALL_TERMS_INDEX,
    f"""senses AS (SELECT id, feature, weight, source, {headword('word')} AS headword
        FROM every_vectors JOIN every_entries ON id = entry_id)""",
    """pairs AS (
        SELECT a.id AS entry_id, headword, b.id AS neighbour_id, b.source, sum(a.weight * b.weight) AS similarity
        FROM senses a JOIN senses b USING (headword, feature) WHERE a.source <> b.source GROUP BY ALL)""",
    f"""SELECT entry_id, headword, neighbour_id AS match_id, source AS match_source, similarity
        FROM pairs QUALIFY row_number() OVER ({_NEIGHBOUR_WINDOW}) = 1""",
)

SYNONYM_CLUSTERS = build_statement(
    _ALL_TERMS_INDEX,
    _PAIRS,
    "links AS MATERIALIZED (SELECT entry_id, neighbour_id FROM pairs WHERE round(similarity, 9) >= 0.6)",
    """reached(origin, entry_id) AS (
        SELECT entry_id, entry_id FROM links GROUP BY entry_id HAVING entry_id < min(neighbour_id)
        UNION
        SELECT origin, neighbour_id FROM reached JOIN links USING (entry_id))""",
    "members AS (SELECT entry_id, min(origin) AS group_id FROM reached GROUP BY entry_id)",
    """SELECT entry_id, word, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
       FROM members JOIN dictionary_entries USING (entry_id)""",
)

RESOLVED_CROSS_REFERENCES = build_statement(
    f"""defined AS (
        SELECT entry_id, {headword("word")} AS headword, definition LIKE 'See _%.' AS is_pointer,
               {headword("definition[5:-2]")} AS target
        FROM dictionary_entries WHERE definition IS NOT NULL)""",
    """words AS (
        SELECT headword, min(entry_id) FILTER (NOT is_pointer) AS sense, first(target ORDER BY entry_id) AS onward
        FROM defined GROUP BY headword)""",
    """walks(entry_id, target, passed) AS (
        SELECT entry_id, target, []::VARCHAR[] FROM defined WHERE is_pointer
        UNION ALL
        SELECT entry_id, onward, passed || [target] FROM walks JOIN words ON headword = target
        WHERE sense IS NULL AND NOT list_contains(passed, target))""",
    "ends AS (SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY len(passed) DESC) = 1)",
    """SELECT entry_id, CASE WHEN sense IS NOT NULL THEN 'resolved'
                             WHEN headword IS NULL THEN 'missing' ELSE 'loop' END AS status,
              CASE WHEN sense IS NOT NULL THEN headword END AS final_headword, sense AS final_entry_id,
              CASE WHEN sense IS NOT NULL THEN len(passed)::INT + 1 END AS hops
       FROM ends LEFT JOIN words ON headword = target""",
)

_USAGE_GRAPH = f"""{analysis_ctes("vocab", "senses", f"SELECT {headword('word')}, definition FROM dictionary_entries")},
words AS MATERIALIZED (SELECT DISTINCT {headword("word")} AS headword
    FROM dictionary_entries WHERE headword IS NOT NULL),
edges AS MATERIALIZED (SELECT DISTINCT id AS source, token AS target
    FROM senses_tokens JOIN words ON token = headword WHERE id <> token)"""


def _build_pagerank_step_sql(step: int) -> str:
    prev_scores = f"scores{step - 1}"
    num_vertices = "(SELECT count(*) FROM words)"
    return f"""scores{step} AS MATERIALIZED (
        SELECT headword, 0.15 / {num_vertices} + 0.85 * (coalesce(received, 0)
               + (SELECT coalesce(sum(score), 0) FROM {prev_scores} WHERE uses = 0) / {num_vertices}) AS score, uses, used_by
        FROM {prev_scores}
        LEFT JOIN (SELECT target, sum(score / uses) AS received
                   FROM edges JOIN {prev_scores} ON source = headword GROUP BY target)
        ON target = headword)"""


PAGERANK_SCORES = build_statement(
    _USAGE_GRAPH,
    """scores0 AS MATERIALIZED (
        SELECT headword, 1 / count(*) OVER () AS score, (SELECT count(*) FROM edges WHERE source = headword) AS uses,
               (SELECT count(*) FROM edges WHERE target = headword) AS used_by
        FROM words)""",
    *map(_build_pagerank_step_sql, range(1, 21)),
    "SELECT * FROM scores20",
)

PEELING_ORDER = build_statement(
    _USAGE_GRAPH,
    """remaining(headword, step, size, size_before) AS (
        SELECT headword, 1, count(*) OVER (), -1::BIGINT FROM words
        UNION ALL
        SELECT target, step + 1, count(*) OVER (), size FROM remaining JOIN edges ON source = headword
        WHERE size <> size_before GROUP BY target, step, size)""",
    """SELECT headword, CASE WHEN NOT bool_or(size = size_before) THEN max(step) END AS removed_in,
              bool_or(size = size_before) AS in_core
       FROM remaining GROUP BY headword""",
)
