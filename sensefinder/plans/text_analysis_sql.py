"""DuckDB SQL for the expected results of the text analysis jobs."""

from sensefinder.plans.common_sql import TERMS_EXPR, counts, build_statement

_DEFINITIONS = "SELECT entry_id, definition FROM dictionary_entries"
_VOCAB = counts("vocab", "vocab", _DEFINITIONS)
_HASHED = counts("hashed", "hashed", _DEFINITIONS)
_STAGE_COLUMNS = (
    "id AS entry_id, clean AS definition_clean, tokens, kept AS kept_tokens"
)

VOCAB_STAGES = build_statement(
    _VOCAB, f"SELECT {_STAGE_COLUMNS}, {TERMS_EXPR} AS terms FROM vocab"
)
HASHED_STAGES = build_statement(_HASHED, f"SELECT {_STAGE_COLUMNS} FROM hashed")

STRICTLY_CLEANED = f"SELECT entry_id, definition_clean FROM ({VOCAB_STAGES})"
LIGHTLY_CLEANED = f"SELECT entry_id, definition_clean FROM ({HASHED_STAGES})"
WORD_TOKENS = f"SELECT entry_id, tokens FROM ({VOCAB_STAGES})"
WHITESPACE_TOKENS = f"SELECT entry_id, tokens FROM ({HASHED_STAGES})"
UNIGRAMS_AND_BIGRAMS = f"SELECT entry_id, terms FROM ({VOCAB_STAGES})"

FILTERED_TOKENS = f"""
SELECT 'vocab' AS profile, entry_id, kept_tokens FROM ({VOCAB_STAGES})
UNION ALL
SELECT 'hashed', entry_id, kept_tokens FROM ({HASHED_STAGES})"""

TERM_COUNTS = build_statement(
    _VOCAB, "SELECT id AS entry_id, feature AS term, tf FROM vocab_counts"
)
BUCKET_COUNTS = build_statement(
    _HASHED, "SELECT id AS entry_id, feature AS bucket, tf FROM hashed_counts"
)
