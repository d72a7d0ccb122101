"""Text cleaning and tokenization as native Spark expressions.

Functions that reference their input more than once take a column name, so that an expensive
expression is never evaluated twice.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contents of regex character classes. Classes tested against every character are enumerated: the JVM checks
# enumerated characters with a single bitset lookup, which is several times faster than a chain of ranges.
ASCII_WHITE_SPACE = r" \t\n\x0b\f\r"
OTHER_WHITE_SPACE = r"\x1c-\x1f\x85\p{Z}"
WHITE_SPACE = ASCII_WHITE_SPACE + OTHER_WHITE_SPACE

# Every character whose lowercase form contains a letter a-z: ASCII letters, dotted capital I, Kelvin sign.
LETTERS = r"a-zA-Z\x{0130}\x{212a}"


def _contains(text: Column | str, pattern: str) -> Column:
    return F.isnotnull(text) & F.rlike(text, F.lit(pattern))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~_contains(text, f"[^{WHITE_SPACE}]")


def has_letters(text: Column | str) -> Column:
    """Return true if the text is non-empty after :func:`clean_strict`, and false for null."""
    return _contains(text, f"[{LETTERS}]")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def headword(word: Column | str) -> Column:
    """Normalize a word to the grouping key for its senses: trimmed, ASCII-lowercased, and null if empty."""
    return F.nullif(lower_ascii(F.trim(word)), F.lit(""))


def lower_letters(text: Column | str) -> Column:
    """Lowercase, then remove everything except a-z and whitespace: ``Well-known`` becomes ``wellknown``."""
    return F.regexp_replace(
        F.lower(text),
        f"[^{string.ascii_lowercase}{ASCII_WHITE_SPACE}](?<![{OTHER_WHITE_SPACE}])",
        "",
    )


def clean_strict(text: Column | str) -> Column:
    """Apply :func:`lower_letters`, collapse consecutive whitespace to a single space, and trim."""
    return F.trim(
        F.regexp_replace(lower_letters(text), f"[^{string.ascii_lowercase}]+", " ")
    )


def clean_light(text: Column | str) -> Column:
    """Remove everything except ASCII letters and ASCII whitespace, then lowercase. Spacing is preserved."""
    return F.lower(
        F.regexp_replace(text, f"[^{string.ascii_letters}{ASCII_WHITE_SPACE}]", "")
    )


def word_tokens(cleaned_text: Column | str) -> Column:
    """Extract tokens of two or more letters from cleaned text."""
    return F.regexp_extract_all(cleaned_text, F.lit("[a-z]{2,}"), 0)


def whitespace_tokens(cleaned_text: str) -> Column:
    """Split the output of :func:`clean_light` on each whitespace character.

    Leading and interior empty tokens are kept and trailing ones are dropped. An empty string yields
    one empty token, and whitespace-only text yields none.
    """
    tokens = F.split(
        F.expr(f"trim(TRAILING '{string.whitespace}' FROM `{cleaned_text}`)"), r"\s"
    )
    return F.when(F.rlike(cleaned_text, F.lit(r"\A\s++\z")), F.array()).otherwise(
        tokens
    )


def remove_stop_words(tokens: str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from an array of cleaned tokens, preserving order and duplicates."""
    # Cleaned tokens contain only a-z, so other stop words cannot match and the remaining ones need no escaping.
    in_list = ", ".join(
        f"'{word}'" for word in sorted(set(stop_words)) if re.fullmatch("[a-z]*", word)
    )
    return (
        F.expr(f"filter(`{tokens}`, token -> token NOT IN ({in_list}))")
        if in_list
        else F.col(tokens)
    )


def bigrams(tokens: str) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    next_tokens = F.slice(tokens, 2, F.array_size(tokens))
    return F.transform(
        next_tokens, lambda token, i: F.concat(F.get(tokens, i), F.lit(" "), token)
    )


def with_bigrams(tokens: str) -> Column:
    """Return the tokens followed by their :func:`bigrams`."""
    return F.concat(tokens, bigrams(tokens))
