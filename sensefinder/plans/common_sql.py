"""Shared SQL fragments for the DuckDB queries that define each job's expected results.

The CTE builders prefix their CTE names with a given name, so that one statement can hold two
indexes. The input tables must be registered as views under their own names.
"""

from __future__ import annotations

WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
RANKING_ORDER = "round(similarity, 9) DESC, entry_id"


def build_statement(*parts: str) -> str:
    """Build a statement from CTEs followed by a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def is_non_blank(text: str) -> str:
    """Return a predicate that checks whether the text contains a non-whitespace character."""
    return f"regexp_matches({text}, '[^{WHITE_SPACE}]')"


def has_letters(text: str) -> str:
    """Return a predicate that checks whether the lowercased text contains a letter a-z."""
    return f"regexp_matches(lower({text}), '[a-z]')"


def fold_ascii(text: str) -> str:
    """Return an expression that lowercases only the ASCII letters A-Z."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def headword(word: str) -> str:
    """Return an expression that normalizes a word to its headword: ASCII-lowercased, trimmed, null if empty."""
    return f"nullif(trim({fold_ascii(word)}, ' '), '')"


def clean_strict(text: str) -> str:
    """Return an expression that applies the vocabulary profile's text cleaning."""
    filtered_text = f"regexp_replace(lower({text}), '[^a-z{WHITE_SPACE}]', '', 'g')"
    return f"trim(regexp_replace({filtered_text}, '[{WHITE_SPACE}]+', ' ', 'g'))"


def analysis_ctes(profile: str, name: str, texts_sql: str) -> str:
    """Build the CTEs that clean and tokenize a relation of ``id, text`` rows and remove stop words.

    ``name`` holds the output of each stage, and ``name_tokens`` has one row per remaining token.
    """
    if profile == "vocab":
        clean_expr = clean_strict("text")
        tokens_expr = "list_filter(string_split(clean, ' '), lambda t: length(t) > 1)"
    else:
        clean_expr = r"lower(regexp_replace(text, '[^a-zA-Z \t-\r]', '', 'g'))"
        tokens_expr = """CASE WHEN clean = '' THEN [''] WHEN NOT regexp_matches(clean, '[a-z]') THEN []
                    ELSE regexp_split_to_array(regexp_replace(clean, '[^a-z]+$', ''), '[^a-z]') END"""
    return f"""
{name} AS (
    SELECT id, clean, tokens, list_filter(tokens, lambda t: NOT list_contains(stops, t)) AS kept
    FROM (SELECT id, clean, {tokens_expr} AS tokens,
                 (SELECT coalesce(list(word), []) FROM stop_words WHERE profile = '{profile}') AS stops
          FROM (SELECT id, {clean_expr} AS clean FROM ({texts_sql}) given(id, text) WHERE text IS NOT NULL))),
{name}_tokens AS (SELECT id, unnest(kept) AS token FROM {name})"""


TERMS_EXPR = "kept || list_transform(range(1, len(kept)), lambda i: kept[i] || ' ' || kept[i + 1])"


def _low_32_bits(value: str) -> str:
    return f"(({value}) % 4294967296)::UBIGINT"


def _rotate_left(value: str, bits: int) -> str:
    return _low_32_bits(f"({value} * 4294967297::UBIGINT) >> {32 - bits}")


def murmur_hash_ctes(name: str, tokens_table: str) -> str:
    """Build the CTE ``name``, which maps each distinct token to its signed MurmurHash3 x86-32 hash (seed 42)."""
    block = " + ".join(
        f"ascii(substr(token, 4 * i + {byte + 1}, 1))::UBIGINT * {256**byte}"
        for byte in range(4)
    )
    mixed_block = _low_32_bits(
        _rotate_left(_low_32_bits(f"({block}) * 3432918353"), 15) + " * 461845907"
    )
    hash_update = _low_32_bits(_rotate_left("xor(h, k)", 13) + " * 5 + 3864292196")
    return f"""
{name} AS (
    SELECT token,
           list_transform(range(length(token) // 4 + 1), lambda i: {mixed_block}) AS blocks,
           list_reduce([42::UBIGINT] || blocks[:length(token) // 4], lambda h, k: {hash_update}) AS body,
           xor(xor(body, blocks[-1]), length(token)::UBIGINT) AS ended,
           {_low_32_bits("xor(ended, ended >> 16) * 2246822507")} AS once,
           {_low_32_bits("xor(once, once >> 13) * 3266489909")} AS twice,
           (xor(twice, twice >> 16)::BIGINT + 2147483648) % 4294967296 - 2147483648 AS hash
    FROM (SELECT DISTINCT token FROM {tokens_table}))"""


def counts(profile: str, name: str, texts_sql: str) -> str:
    """Build the term frequency CTE ``name_counts`` (``id, feature, tf``). A feature is a term or a hash bucket."""
    if profile == "vocab":
        hash_ctes = ""
        features_sql = f"SELECT id, unnest({TERMS_EXPR}) AS feature FROM {name}"
    else:
        hash_ctes = murmur_hash_ctes(f"{name}_hashes", f"{name}_tokens") + ","
        features_sql = f"""SELECT id, ((hash % 10000 + 10000) % 10000)::INT AS feature
            FROM {name}_tokens JOIN {name}_hashes USING (token)"""
    return f"""{analysis_ctes(profile, name, texts_sql)},{hash_ctes}
{name}_counts AS (SELECT id, feature, count(*) AS tf FROM ({features_sql}) GROUP BY ALL)"""


def _tfidf_vectors_cte(name: str, model_name: str) -> str:
    return f"""
{name}_vectors AS (
    SELECT id, feature, tf, tf * idf AS tfidf,
           coalesce(tfidf / nullif(sqrt(sum(tfidf * tfidf) OVER (PARTITION BY id)), 0), 0) AS weight
    FROM {name}_counts JOIN {model_name}_model USING (feature))"""


def index(
    profile: str,
    name: str,
    entries: str = "dictionary_entries",
    all_terms: bool = False,
) -> str:
    """Build the index CTEs: ``name_entries``, ``name_model`` and the entries' TF-IDF ``name_vectors``."""
    idf_expr = f"ln(((SELECT count(*) FROM {name}_entries) + 1) / (count(id) + 1))"
    if profile == "vocab":
        entry_filter = has_letters("definition")
        model_sql = f"""
    SELECT feature, row_number() OVER (ORDER BY sum(tf) DESC, feature)::INT AS rank,
           sum(tf)::BIGINT AS total_count, count(id) AS df, {idf_expr} + 1 AS idf
    FROM {name}_counts GROUP BY feature {"" if all_terms else "QUALIFY rank <= 10000"}"""
    else:
        entry_filter = "definition IS NOT NULL"
        model_sql = f"""
    SELECT feature::INT AS feature, count(id) AS df, {idf_expr} AS idf
    FROM range(10000) buckets(feature) LEFT JOIN {name}_counts USING (feature) GROUP BY feature"""
    return f"""
{name}_entries AS (SELECT * FROM {entries} WHERE {entry_filter}),
{counts(profile, name, f"SELECT entry_id, definition FROM {name}_entries")},
{name}_model AS ({model_sql}),{_tfidf_vectors_cte(name, name)}"""


def vectors(profile: str, name: str, texts_sql: str) -> str:
    """Build ``name_query_vectors``, the TF-IDF vectors of ``id, text`` rows under the model of index ``name``."""
    return f"""{counts(profile, f"{name}_query", texts_sql)},{_tfidf_vectors_cte(f"{name}_query", name)}"""


SAVED_QUERIES = f"SELECT query_id, query, coalesce(top_n, 15) AS top_n FROM search_queries WHERE {is_non_blank('query')}"
REQUESTS = "(SELECT DISTINCT * FROM search_log)"

EDITED_ENTRIES = """
last_edits AS (
    SELECT * FROM dictionary_edits WHERE action IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited AS (
    SELECT *, NULL::BIGINT AS last_edit_id FROM dictionary_entries ANTI JOIN last_edits USING (entry_id)
    UNION ALL
    SELECT entry_id, word, pos, definition, subject, source, edit_id FROM last_edits WHERE action = 'upsert')"""


def saved_queries_sql(top_n: int) -> str:
    """Return SQL that selects the non-blank saved queries with a fixed ``top_n``."""
    return f"SELECT query_id, query, {top_n} AS top_n FROM ({SAVED_QUERIES})"


def search(
    profile: str,
    name: str,
    queries: str = SAVED_QUERIES,
    entries: str = "dictionary_entries",
) -> str:
    """Build the CTEs for an index and a search over it.

    ``name_scores`` holds all query-entry pairs with a positive similarity, and ``name_hits`` holds
    each query's top N results, padded with zero-similarity entries.
    """
    return f"""{index(profile, name, entries)},
{name}_asked AS ({queries}),{vectors(profile, name, f"SELECT query_id, query FROM {name}_asked")},
{name}_scores AS (
    SELECT q.id AS query_id, e.id AS entry_id, sum(q.weight * e.weight) AS similarity
    FROM {name}_query_vectors q JOIN {name}_vectors e USING (feature) GROUP BY ALL HAVING similarity > 0),
{name}_candidates AS (
    SELECT query_id, entry_id, max(similarity) AS similarity
    FROM (SELECT * FROM {name}_scores
          UNION ALL
          SELECT query_id, entry_id, 0 FROM {name}_asked
          JOIN (SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS place FROM {name}_entries) ON place <= top_n)
    GROUP BY ALL),
{name}_hits AS (
    SELECT * FROM (
        SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY {RANKING_ORDER})::INT AS rank, entry_id,
               similarity
        FROM {name}_candidates JOIN {name}_asked USING (query_id) QUALIFY rank <= top_n)
    JOIN {name}_entries USING (entry_id))"""


VOCAB_INDEX = index("vocab", "vocab")
HASHED_INDEX = index("hashed", "hashed")
VOCAB_SEARCH = search("vocab", "vocab")
HASHED_SEARCH = search("hashed", "hashed")
