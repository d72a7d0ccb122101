"""DuckDB SQL for the expected results of the evaluation and tuning jobs."""

from sensefinder.plans.common_sql import (
    RANKING_ORDER,
    HASHED_INDEX,
    HASHED_SEARCH,
    REQUESTS,
    VOCAB_INDEX,
    VOCAB_SEARCH,
    analysis_ctes,
    counts,
    headword,
    index,
    is_non_blank,
    saved_queries_sql,
    search,
    build_statement,
)

PROFILE_AGREEMENT = build_statement(
    VOCAB_SEARCH,
    HASHED_SEARCH,
    """either AS (
        SELECT query_id, entry_id, v.rank AS vocab_rank, h.rank AS hashed_rank,
               round(abs(v.similarity - h.similarity), 9) AS gap
        FROM (FROM vocab_hits WHERE similarity > 0) v
        FULL JOIN (FROM hashed_hits WHERE similarity > 0) h USING (query_id, entry_id))""",
    """SELECT query_id, count(vocab_rank) AS vocab_hits, count(hashed_rank) AS hashed_hits, count(gap) AS shared_hits,
              count(gap) / nullif(count(entry_id), 0) AS overlap,
              count(*) FILTER (vocab_rank = 1 AND hashed_rank = 1) = 1 AS same_top, avg(gap) AS mean_gap
       FROM vocab_asked LEFT JOIN either USING (query_id) GROUP BY query_id""",
)


def relevance_scores_sql(profile: str, entries: str = "dictionary_entries") -> str:
    """Return SQL that evaluates a profile's search over ``entries`` against the relevance labels, per query."""
    return build_statement(
        search(profile, "listed", saved_queries_sql(15), entries),
        """gains AS (
            SELECT query_id, entry_id, max(grade) AS gain,
                   row_number() OVER (PARTITION BY query_id ORDER BY max(grade) DESC) AS best
            FROM relevance_labels SEMI JOIN listed_entries USING (entry_id) SEMI JOIN listed_asked USING (query_id)
            WHERE grade > 0 GROUP BY query_id, entry_id)""",
        f"""SELECT '{profile}' AS profile, query_id, count(*) AS relevant, count(rank) AS found,
                   coalesce(1 / min(rank), 0) AS reciprocal_rank,
                   coalesce(sum(gain / log2(rank + 1)), 0) / sum(gain / log2(best + 1)) FILTER (best <= 15) AS ndcg
            FROM gains LEFT JOIN (FROM listed_hits WHERE similarity > 0) USING (query_id, entry_id)
            GROUP BY query_id""",
    )


RELEVANCE_SCORES = f"SELECT * FROM ({relevance_scores_sql('vocab')}) UNION ALL SELECT * FROM ({relevance_scores_sql('hashed')})"

_KNOWN_ITEM_QUERIES = f"""
SELECT DISTINCT edit_id AS query_id, definition AS query, 15 AS top_n, entry_id AS sought FROM dictionary_edits
WHERE action = 'upsert' AND {is_non_blank("definition")} AND entry_id IN (SELECT entry_id FROM known_entries)"""

KNOWN_ITEM_RANKS = build_statement(
    search("vocab", "known", _KNOWN_ITEM_QUERIES),
    """SELECT q.query_id AS edit_id, sought AS entry_id, coalesce(s.similarity, 0) AS similarity, own.rank,
               best.entry_id AS top_entry_id
       FROM known_asked q
       LEFT JOIN known_scores s ON s.query_id = q.query_id AND s.entry_id = sought
       LEFT JOIN (FROM known_hits WHERE similarity > 0) own ON own.query_id = q.query_id AND own.entry_id = sought
       LEFT JOIN (FROM known_hits WHERE similarity > 0 AND rank = 1) best ON best.query_id = q.query_id""",
)

SENSE_RETRIEVAL_SCORES = build_statement(
    VOCAB_INDEX,
    f"named AS (SELECT entry_id, source, {headword('word')} AS headword FROM vocab_entries)",
    """probes AS (
        SELECT entry_id AS probe, source, headword FROM named WHERE headword IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY headword) > 1)""",
    """scores AS (
        SELECT probe, e.id AS entry_id, sum(q.weight * e.weight) AS similarity
        FROM probes JOIN vocab_vectors q ON q.id = probe JOIN vocab_vectors e USING (feature) WHERE e.id <> probe
        GROUP BY ALL)""",
    f"""lists AS (SELECT *, row_number() OVER (PARTITION BY probe ORDER BY {RANKING_ORDER}) AS rank
        FROM scores QUALIFY rank <= 15)""",
    """places AS (SELECT probe, min(rank) AS place
        FROM lists JOIN named USING (entry_id) JOIN probes USING (probe, headword) GROUP BY probe)""",
    """SELECT source, count(*) AS probes, count(*) FILTER (place = 1) AS found_first, count(place) AS found,
              avg(coalesce(1 / place, 0)) AS mean_reciprocal_rank
       FROM probes LEFT JOIN places USING (probe) GROUP BY source""",
)

COLLISIONS_BY_SIZE = build_statement(
    HASHED_INDEX,
    """loads AS (
        SELECT buckets, (hash % buckets + buckets) % buckets AS bucket, count(DISTINCT token) AS tokens,
               count(*) AS occurrences
        FROM (SELECT *, unnest([1000, 10000, 100000, 1000000]) AS buckets FROM hashed_tokens)
        JOIN hashed_hashes USING (token)
        GROUP BY ALL)""",
    """SELECT buckets, coalesce(sum(tokens), 0)::BIGINT AS distinct_tokens, count(bucket) AS used_buckets,
              coalesce(sum(tokens) FILTER (tokens > 1), 0)::BIGINT AS colliding_tokens,
              coalesce(sum(occurrences) FILTER (tokens > 1), 0)::BIGINT AS colliding_occurrences,
              coalesce(max(tokens), 0) AS largest_bucket
       FROM unnest([1000, 10000, 100000, 1000000]) sizes(buckets) LEFT JOIN loads USING (buckets) GROUP BY buckets""",
)


def _covered_count_sql(name: str) -> str:
    return f"(SELECT count(DISTINCT id) FROM {name}_counts JOIN every_model USING (feature) WHERE rank <= max_terms)"


COVERAGE_BY_SIZE = build_statement(
    index("vocab", "every", all_terms=True),
    counts(
        "vocab",
        "asked",
        f"SELECT request_id, query FROM {REQUESTS} WHERE {is_non_blank('query')}",
    ),
    f"""SELECT max_terms, count(feature) AS terms, count(*) FILTER (feature LIKE '% %') AS pairs,
               sum(total_count) / (SELECT sum(tf) FROM every_counts) AS coverage,
               (SELECT count(*) FROM every_entries) - {_covered_count_sql("every")} AS empty_entries,
               (SELECT count(*) FROM asked) - {_covered_count_sql("asked")} AS empty_requests
        FROM unnest([1000, 10000, 100000]) sizes(max_terms) LEFT JOIN every_model ON rank <= max_terms
        GROUP BY max_terms""",
)

STOP_WORD_CANDIDATES = build_statement(
    VOCAB_INDEX,
    analysis_ctes("vocab", "asked", "SELECT request_id, query FROM search_log"),
    """frequent AS (
        SELECT token, count(DISTINCT id) AS df, df / (SELECT count(*) FROM vocab_entries) AS share,
               count(DISTINCT source) AS sources
        FROM vocab_tokens JOIN vocab_entries ON id = entry_id GROUP BY token
        HAVING 100 * df >= (SELECT count(*) FROM vocab_entries))""",
    "SELECT frequent.*, count(DISTINCT id) AS requests FROM frequent LEFT JOIN asked_tokens USING (token) GROUP BY ALL",
)
