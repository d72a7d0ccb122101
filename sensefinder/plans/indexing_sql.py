"""DuckDB SQL for the expected results of the indexing jobs."""

from sensefinder.plans.common_sql import (
    HASHED_INDEX,
    REQUESTS,
    VOCAB_INDEX,
    is_non_blank,
    build_statement,
    vectors,
)

VOCABULARY_MODEL = build_statement(
    VOCAB_INDEX, "SELECT feature AS term, rank, total_count, df, idf FROM vocab_model"
)
VOCABULARY = f"SELECT term, rank, total_count FROM ({VOCABULARY_MODEL})"
TERM_FREQUENCIES = f"SELECT term, df, idf FROM ({VOCABULARY_MODEL})"
BUCKET_FREQUENCIES = build_statement(
    HASHED_INDEX, "SELECT feature AS bucket, df, idf FROM hashed_model"
)

BUCKET_LOAD = build_statement(
    HASHED_INDEX,
    """placed AS (SELECT token, (hash % 10000 + 10000) % 10000 AS feature
        FROM hashed_tokens JOIN hashed_hashes USING (token))""",
    """SELECT feature::INT AS bucket, df, idf, count(DISTINCT token) AS distinct_tokens, count(token) AS total_count
       FROM hashed_model LEFT JOIN placed USING (feature) GROUP BY ALL""",
)

TERM_WEIGHTS = build_statement(
    VOCAB_INDEX, "SELECT id AS entry_id, feature AS term, tf, weight FROM vocab_vectors"
)
BUCKET_WEIGHTS = build_statement(
    HASHED_INDEX,
    "SELECT id AS entry_id, feature AS bucket, tf, tfidf AS weight FROM hashed_vectors",
)


def _norms(name: str) -> str:
    return f"""{name}_norms AS (
        SELECT entry_id, sqrt(coalesce(sum(tfidf * tfidf), 0)) AS {name}_norm
        FROM {name}_entries LEFT JOIN {name}_vectors ON id = entry_id GROUP BY ALL)"""


VECTOR_NORMS = build_statement(
    VOCAB_INDEX,
    HASHED_INDEX,
    _norms("vocab"),
    _norms("hashed"),
    """SELECT entry_id, vocab_norm, hashed_norm, coalesce(greatest(vocab_norm, hashed_norm), 0) > 0 AS findable
       FROM dictionary_entries LEFT JOIN vocab_norms USING (entry_id) LEFT JOIN hashed_norms USING (entry_id)""",
)

KEYWORDS = f"""
SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY round(weight, 9) DESC, term)::INT AS rank, term,
       weight
FROM ({TERM_WEIGHTS}) QUALIFY rank <= 3"""


def _term_vectors_sql(key: str, table: str) -> str:
    vector_ctes = vectors("vocab", "vocab", f"SELECT {key}, query FROM {table}")
    return build_statement(
        VOCAB_INDEX,
        vector_ctes,
        f"SELECT id AS {key}, feature AS term, tf, weight FROM vocab_query_vectors",
    )


def _bucket_vectors_sql(key: str, table: str) -> str:
    vector_ctes = vectors(
        "hashed",
        "hashed",
        f"SELECT {key}, query FROM {table} WHERE {is_non_blank('query')}",
    )
    return build_statement(
        HASHED_INDEX,
        vector_ctes,
        f"SELECT id AS {key}, feature AS bucket, tf, tfidf AS weight FROM hashed_query_vectors",
    )


SAVED_QUERY_TERM_VECTORS = _term_vectors_sql("query_id", "search_queries")
SAVED_QUERY_BUCKET_VECTORS = _bucket_vectors_sql("query_id", "search_queries")
REQUEST_TERM_VECTORS = _term_vectors_sql("request_id", REQUESTS)
REQUEST_BUCKET_VECTORS = _bucket_vectors_sql("request_id", REQUESTS)


def _index_sizes_sql(name: str) -> str:
    return f"""SELECT '{name}' AS profile, (SELECT count(*) FROM {name}_entries) AS entries,
                      count(DISTINCT feature) AS features, count(*) AS postings FROM {name}_vectors"""


INDEX_SIZES = build_statement(
    VOCAB_INDEX,
    HASHED_INDEX,
    f"{_index_sizes_sql('vocab')} UNION ALL {_index_sizes_sql('hashed')}",
)

STARTUP_RUNS = f"""
SELECT * FROM (VALUES (1, 'hashed', true), (2, 'hashed', false), (3, 'vocab', true)) runs(run, profile, rebuilt)
JOIN ({INDEX_SIZES}) USING (profile)"""
