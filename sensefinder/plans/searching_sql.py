"""DuckDB SQL for the expected results of the search jobs."""

from sensefinder.plans.common_sql import (
    RANKING_ORDER,
    HASHED_SEARCH,
    REQUESTS,
    SAVED_QUERIES,
    VOCAB_SEARCH,
    analysis_ctes,
    fold_ascii,
    headword,
    is_non_blank,
    saved_queries_sql,
    search,
    build_statement,
)
from sensefinder.plans.searching import PRESET_DESCRIPTIONS

_RANK = (
    f"row_number() OVER (PARTITION BY query_id ORDER BY {RANKING_ORDER})::INT AS rank"
)
_EXAMPLE_QUERY = (
    "SELECT 0 AS query_id, 'a small tool used for cutting wood' AS query, 15 AS top_n"
)
_HIT_COLUMNS = "query_id, rank, entry_id, word, similarity"

VOCAB_EXAMPLE = build_statement(
    search("vocab", "one", _EXAMPLE_QUERY),
    "SELECT rank, word, similarity, definition FROM one_hits",
)
HASHED_EXAMPLE = build_statement(
    search("hashed", "one", _EXAMPLE_QUERY),
    "SELECT rank, word, similarity, definition FROM one_hits",
)


def _build_preset_results_sql(profile: str) -> str:
    rows = ", ".join(
        f"('{title}', '{text}', 15)" for title, text in PRESET_DESCRIPTIONS.items()
    )
    return build_statement(
        search(
            profile,
            "preset",
            f"SELECT * FROM (VALUES {rows}) presets(query_id, query, top_n)",
        ),
        f"SELECT '{profile}' AS profile, query_id AS preset, rank, word, similarity, definition FROM preset_hits",
    )


PRESET_RESULTS = f"SELECT * FROM ({_build_preset_results_sql('vocab')}) UNION ALL SELECT * FROM ({_build_preset_results_sql('hashed')})"

VOCAB_HITS = build_statement(
    VOCAB_SEARCH, f"SELECT {_HIT_COLUMNS}, definition FROM vocab_hits"
)
HASHED_HITS = build_statement(
    HASHED_SEARCH, f"SELECT {_HIT_COLUMNS}, definition FROM hashed_hits"
)
_BOTH_PROFILE_HITS = f"SELECT 'vocab' AS profile, * FROM ({VOCAB_HITS}) UNION ALL SELECT 'hashed', * FROM ({HASHED_HITS})"
RESULTS_PER_PROFILE = f"SELECT * EXCLUDE (entry_id) FROM ({_BOTH_PROFILE_HITS})"
HITS_PER_PROFILE = f"SELECT * EXCLUDE (definition) FROM ({_BOTH_PROFILE_HITS})"

VOCAB_SCORES = build_statement(VOCAB_SEARCH, "SELECT * FROM vocab_scores")
HASHED_SCORES = build_statement(HASHED_SEARCH, "SELECT * FROM hashed_scores")
_JUDGED_SCORES = """
SELECT query_id, entry_id, coalesce(similarity, 0) AS similarity
FROM (SELECT DISTINCT query_id, entry_id FROM relevance_labels) LEFT JOIN ({}) USING (query_id, entry_id)"""
JUDGED_VOCAB_SCORES = _JUDGED_SCORES.format(VOCAB_SCORES)
JUDGED_HASHED_SCORES = _JUDGED_SCORES.format(HASHED_SCORES)
TOP_ENTRIES = f"SELECT query_id, rank, entry_id, similarity FROM ({HASHED_HITS})"
RANKED_MATCHES = f"SELECT query_id, rank, entry_id, similarity FROM ({VOCAB_HITS}) WHERE similarity > 0"
HITS_WITH_ENTRIES = build_statement(HASHED_SEARCH, "SELECT * FROM hashed_hits")
RESULT_LISTS = f"SELECT * EXCLUDE (entry_id) FROM ({HASHED_HITS})"
NON_BLANK_REQUESTS = (
    f"SELECT request_id, query FROM {REQUESTS} WHERE {is_non_blank('query')}"
)

THRESHOLD_MATCHES = f"""
SELECT query_id, entry_id, word, similarity
FROM ({VOCAB_SCORES}) JOIN dictionary_entries USING (entry_id) WHERE round(similarity, 9) >= 0.25"""

HEADWORD_HITS = build_statement(
    VOCAB_SEARCH,
    f"named AS (SELECT *, {headword('word')} AS headword FROM vocab_scores JOIN vocab_entries USING (entry_id))",
    f"""best AS (
        SELECT *, count(*) OVER (PARTITION BY query_id, headword) AS matching_senses
        FROM named WHERE headword IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY query_id, headword ORDER BY {RANKING_ORDER}) = 1)""",
    f"""SELECT query_id, {_RANK}, headword, entry_id, similarity, matching_senses
        FROM best JOIN vocab_asked USING (query_id) QUALIFY rank <= top_n""",
)

MERGED_SENSE_HITS = build_statement(
    HASHED_SEARCH,
    f"named AS (SELECT entry_id AS id, {headword('word')} AS headword FROM hashed_entries WHERE headword IS NOT NULL)",
    """words AS (SELECT headword, count(*) AS senses, row_number() OVER (ORDER BY headword) AS place
        FROM named GROUP BY headword)""",
    "merged AS (SELECT headword, feature, sum(tf) AS tf FROM hashed_counts JOIN named USING (id) GROUP BY ALL)",
    """model AS (
        SELECT feature, ln(((SELECT count(*) FROM words) + 1) / (count(headword) + 1)) AS idf
        FROM range(10000) buckets(feature) LEFT JOIN merged USING (feature) GROUP BY feature)""",
    """word_vectors AS (
        SELECT headword, feature, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY headword)) AS weight
        FROM merged JOIN model USING (feature) WHERE idf > 0)""",
    """query_vectors AS (
        SELECT id AS query_id, feature, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id)) AS weight
        FROM hashed_query_counts JOIN model USING (feature) WHERE idf > 0)""",
    """scores AS (
        SELECT query_id, headword, sum(product) AS similarity
        FROM (SELECT query_id, headword, q.weight * w.weight AS product
              FROM query_vectors q JOIN word_vectors w USING (feature)
              UNION ALL
              SELECT query_id, headword, 0 FROM hashed_asked JOIN words ON place <= top_n)
        GROUP BY ALL)""",
    """SELECT query_id,
               row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, headword)::INT AS rank,
              headword, similarity, senses
       FROM scores JOIN words USING (headword) JOIN hashed_asked USING (query_id) QUALIFY rank <= top_n""",
)

FILTERED_HITS = build_statement(
    HASHED_SEARCH,
    f"filters AS (SELECT query_id, pos, '%' || {fold_ascii('word_pattern')} || '%' AS pattern FROM search_queries)",
    f"folded AS MATERIALIZED (SELECT *, {fold_ascii('word')} AS spelling FROM hashed_entries)",
    """eligible AS (
        SELECT query_id, entry_id, word, e.pos FROM filters f JOIN folded e
        ON (f.pos IS NULL OR f.pos = e.pos) AND (pattern IS NULL OR spelling LIKE pattern))""",
    """scored AS (SELECT eligible.*, coalesce(similarity, 0) AS similarity
        FROM eligible LEFT JOIN hashed_scores USING (query_id, entry_id))""",
    f"""SELECT query_id, {_RANK}, entry_id, word, pos, similarity
        FROM scored JOIN hashed_asked USING (query_id) QUALIFY rank <= top_n""",
)

HITS_PER_SOURCE = build_statement(
    VOCAB_SEARCH,
    "sizes AS (SELECT source, count(*) AS size FROM vocab_entries GROUP BY source)",
    "sourced AS (SELECT source, entry_id, word, feature, tf FROM vocab_counts JOIN vocab_entries ON id = entry_id)",
    """models AS (
        SELECT source, feature, ln((size + 1) / (count(*) + 1)) + 1 AS idf
        FROM sourced JOIN sizes USING (source) GROUP BY source, feature, size
        QUALIFY row_number() OVER (PARTITION BY source ORDER BY sum(tf) DESC, feature) <= 10000)""",
    """entry_vectors AS (
        SELECT *, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY entry_id)) AS weight
        FROM sourced JOIN models USING (source, feature))""",
    """query_vectors AS (
        SELECT *, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id, source)) AS weight
        FROM vocab_query_counts JOIN models USING (feature))""",
    """scores AS (
        SELECT id AS query_id, source, entry_id, word, sum(q.weight * e.weight) AS similarity
        FROM query_vectors q JOIN entry_vectors e USING (source, feature) GROUP BY ALL)""",
    f"""SELECT query_id, source, row_number() OVER (PARTITION BY query_id, source ORDER BY {RANKING_ORDER})::INT AS rank,
               entry_id, word, similarity
        FROM scores QUALIFY rank <= 3""",
)

DOCUMENT_HITS = build_statement(
    search(
        "vocab",
        "docs",
        "SELECT item_id AS query_id, text AS query, 15 AS top_n FROM benchmark",
        "(SELECT doc_id AS entry_id, text AS definition FROM documents)",
    ),
    "SELECT query_id AS item_id, rank, entry_id AS doc_id, similarity FROM docs_hits",
)

FEEDBACK_HITS = build_statement(
    search("vocab", "first", saved_queries_sql(5)),
    "feedback AS (SELECT *, count(*) OVER (PARTITION BY query_id) AS hits FROM first_hits WHERE similarity > 0)",
    """summed AS (
        SELECT query_id, feature, sum(weight) AS total
        FROM (SELECT id AS query_id, feature, weight FROM first_query_vectors
              UNION ALL
              SELECT query_id, feature, 0.75 * weight / hits FROM feedback JOIN first_vectors ON id = entry_id)
        GROUP BY ALL)""",
    "widened AS (SELECT *, total / sqrt(sum(total * total) OVER (PARTITION BY query_id)) AS share FROM summed)",
    """scores AS (SELECT query_id, id AS entry_id, sum(share * weight) AS similarity
        FROM widened JOIN first_vectors USING (feature) GROUP BY ALL)""",
    f"""second AS (SELECT query_id, {_RANK}, entry_id, similarity
        FROM scores JOIN ({SAVED_QUERIES}) USING (query_id) QUALIFY rank <= top_n)""",
    """SELECT second.*, coalesce(f.similarity, 0) AS first_similarity
        FROM second LEFT JOIN first_scores f USING (query_id, entry_id)""",
)

FUSED_HITS = build_statement(
    search("vocab", "vocab", saved_queries_sql(50)),
    search("hashed", "hashed", saved_queries_sql(50)),
    """fused AS (
        SELECT query_id, entry_id, coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + h.rank), 0) AS similarity,
               v.rank AS vocab_rank, h.rank AS hashed_rank
        FROM (FROM vocab_hits WHERE similarity > 0) v
        FULL JOIN (FROM hashed_hits WHERE similarity > 0) h USING (query_id, entry_id))""",
    f"""SELECT query_id, {_RANK}, entry_id, similarity AS score, vocab_rank, hashed_rank
        FROM fused JOIN ({SAVED_QUERIES}) USING (query_id) QUALIFY rank <= top_n""",
)

SPELLING_SUGGESTIONS = build_statement(
    analysis_ctes(
        "vocab", "defined", "SELECT entry_id, definition FROM dictionary_entries"
    ),
    analysis_ctes("vocab", "searched", "SELECT request_id, query FROM search_log"),
    "known AS (SELECT token AS suggestion, count(DISTINCT id) AS df FROM defined_tokens GROUP BY token)",
    """strange AS (
        SELECT token, count(DISTINCT id) AS requests FROM searched_tokens
        WHERE token NOT IN (SELECT suggestion FROM known) GROUP BY token)""",
    """SELECT token, requests, suggestion, levenshtein(token, suggestion)::INT AS distance
       FROM strange LEFT JOIN known ON levenshtein(token, suggestion) <= 2
       QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, df DESC, suggestion) = 1""",
)

VALIDATED_REQUESTS = f"""
SELECT *, CASE WHEN {is_non_blank("query")} IS NOT TRUE THEN 'blank_query' WHEN top_n < 1 THEN 'bad_top_n'
               WHEN profile NOT IN ('hashed', 'vocab') THEN 'bad_profile' ELSE 'ok' END AS status
FROM (SELECT request_id, query, coalesce(top_n, 15) AS top_n, coalesce(profile, 'hashed') AS profile FROM {REQUESTS})"""


def _build_answers_sql(profile: str) -> str:
    queries_sql = f"""SELECT request_id AS query_id, query, top_n
        FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok' AND profile = '{profile}'"""
    return build_statement(
        search(profile, "log", queries_sql),
        f"SELECT query_id AS request_id, rank, '{profile}' AS profile, entry_id, word, similarity FROM log_hits",
    )


REQUEST_ANSWERS = f"SELECT * FROM ({_build_answers_sql('vocab')}) UNION ALL SELECT * FROM ({_build_answers_sql('hashed')})"

SHARED_PHRASES = build_statement(
    analysis_ctes(
        "vocab", "defined", "SELECT entry_id, definition FROM dictionary_entries"
    ),
    f"asked AS ({SAVED_QUERIES})",
    analysis_ctes("vocab", "described", "SELECT query_id, query FROM asked"),
    """equal_tokens AS (
        SELECT q.id AS query_id, e.id AS entry_id, token, e.place, e.place - q.place AS diagonal,
               e.place - row_number() OVER (PARTITION BY q.id, e.id, diagonal ORDER BY e.place) AS run
        FROM (SELECT id, unnest(kept) AS token, generate_subscripts(kept, 1) AS place FROM described) q
        JOIN (SELECT id, unnest(kept) AS token, generate_subscripts(kept, 1) AS place FROM defined) e USING (token))""",
    """longest AS (
        SELECT * FROM (SELECT query_id, entry_id, count(*)::INT AS length, min(place)::INT AS position,
                              string_agg(token, ' ' ORDER BY place) AS phrase
                       FROM equal_tokens GROUP BY query_id, entry_id, diagonal, run HAVING length > 1)
        QUALIFY row_number() OVER (PARTITION BY query_id, entry_id ORDER BY length DESC, position) = 1)""",
    """SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY length DESC, entry_id)::INT AS rank,
              entry_id, word, length, phrase, position
       FROM longest JOIN asked USING (query_id) JOIN dictionary_entries USING (entry_id) QUALIFY rank <= top_n""",
)
