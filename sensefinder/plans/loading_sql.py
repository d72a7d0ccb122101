"""DuckDB SQL for the expected results of the loading jobs."""

from sensefinder.plans.common_sql import (
    clean_strict,
    fold_ascii,
    has_letters,
    build_statement,
)
from sensefinder.sources.csv import NULL_MARKERS

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)

# Split a CSV record into fields. Each follows a comma and is either quoted (possibly unterminated) or unquoted.
_FIELDS_EXPR = """list_transform(
    regexp_extract_all(',' || record, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda f: CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END)"""

_PARSED_CTES = rf"""
records AS (SELECT file_id, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM dictionary_files),
parsed AS (
    SELECT file_id, list_transform({_FIELDS_EXPR}, lambda v: CASE WHEN v NOT IN ({_NULL_MARKERS_SQL}) THEN v END) AS fields,
           fields[1] AS word, fields[2] AS pos, fields[3] AS definition
    FROM records)"""

LENIENT_RECORDS = build_statement(
    _PARSED_CTES,
    "SELECT file_id, word, pos, definition FROM parsed WHERE len(fields) <= 3",
)

LINE_RECORDS = build_statement(
    r"records AS (SELECT file_id, unnest(regexp_extract_all(content, '[^\r\n]+')[2:]) AS record FROM dictionary_files)",
    f"parsed AS (SELECT file_id, list_transform({_FIELDS_EXPR}, lambda v: nullif(v, '')) AS fields FROM records)",
    """SELECT file_id, fields[1] AS word, fields[2] AS pos, fields[3] AS definition
        FROM parsed WHERE fields[3] IS NOT NULL""",
)

LOAD_REPORT = build_statement(
    _PARSED_CTES,
    f"""SELECT file_id, file_name, count(fields) AS records,
               count(*) FILTER (len(fields) > 3) AS too_long,
               count(*) FILTER (len(fields) <= 3 AND definition IS NULL) AS no_definition,
               count(*) FILTER (len(fields) <= 3 AND NOT {has_letters("definition")}) AS no_letters,
               count(*) FILTER (len(fields) <= 3 AND {has_letters("definition")}) AS kept,
               count(*) FILTER (len(fields) < 3) AS too_short
        FROM dictionary_files LEFT JOIN parsed USING (file_id) GROUP BY ALL""",
)


def _cleaned_rows_sql(relation: str) -> str:
    return f"SELECT *, {clean_strict('definition')} AS definition_clean FROM {relation} WHERE definition_clean <> ''"


INGESTED_RECORDS = _cleaned_rows_sql(f"({LENIENT_RECORDS})")
CLEANED_ENTRIES = _cleaned_rows_sql("dictionary_entries")
DEFINED_ENTRIES = "SELECT * FROM dictionary_entries WHERE definition IS NOT NULL"

NUMBERED_TABLE = f"""SELECT row_number() OVER (ORDER BY entry_id) AS id, word, definition, definition_clean
    FROM ({CLEANED_ENTRIES})"""
ENTRY_IDS = f"SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS id, word FROM ({CLEANED_ENTRIES})"

ENTRY_TOTAL = "SELECT count(*) AS loaded FROM dictionary_entries"

ENTRY_COUNTS = f"""
SELECT source, count(*) AS loaded, count(definition) AS hashed_entries,
       count(*) FILTER ({has_letters("definition")}) AS vocab_entries,
       count(*) FILTER (word IS NULL) AS null_words, count(DISTINCT word) AS distinct_words
FROM dictionary_entries GROUP BY source"""

PATTERN_MATCHES = f"""
SELECT pattern_id, entry_id, word, pos, definition
FROM ({CLEANED_ENTRIES}) JOIN word_patterns ON {fold_ascii("word")} LIKE '%' || {fold_ascii("pattern")} || '%'"""
