"""Wildcard patterns: ``%`` matches any sequence of characters, ``_`` matches one, and all others are literal.

Matching is case-insensitive for A-Z only. Patterns are column values and are never interpolated into SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensefinder.functions.text import lower_ascii


def contains_pattern(word: Column | str, pattern: Column | str) -> Column:
    """Return true if the pattern matches anywhere in the word, or null if either is null."""
    escaped_pattern = F.replace(lower_ascii(pattern), F.lit("\\"), F.lit("\\\\"))
    wildcard_match = F.like(
        lower_ascii(word), F.concat(F.lit("%"), escaped_pattern, F.lit("%"))
    )
    # LIKE recompiles a non-constant pattern for every row, so use a substring check when there are no wildcards.
    is_literal = ~(F.contains(pattern, F.lit("%")) | F.contains(pattern, F.lit("_")))
    return F.when(
        is_literal, F.contains(lower_ascii(word), lower_ascii(pattern))
    ).otherwise(wildcard_match)


def literal_segments(pattern: Column | str) -> Column:
    """Extract the ASCII-lowercased literals between wildcards. A matching word must contain all of them."""
    return F.regexp_extract_all(lower_ascii(pattern), F.lit("[^%_]+"), 0)
