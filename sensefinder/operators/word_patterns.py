"""Substring and wildcard search over words.

A table of patterns is matched using a trigram index of the distinct words. Every match of a pattern contains each
of its *fragments* (up to three consecutive literal characters), so a pattern is evaluated only on the words that
contain its rarest fragment. Each word is evaluated once, however many senses it has.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.patterns import contains_pattern, literal_segments
from sensefinder.functions.text import lower_ascii
from sensefinder.operators.distribution import (
    lookup_join,
    selective_lookup_join,
    repartition_if_few_files,
)
from sensefinder.sources.workspace import materialize

GRAM_LENGTH = 3

# Words are lowercased, so capitals are safe as boundary markers. With this padding, every shorter substring of a word
# is a prefix of one of its trigrams, and the start marker is a fragment of every pattern, even an all-wildcard one.
_OPENING, _CLOSING = "A", "Z" * (GRAM_LENGTH - 1)


def search_words(entries: DataFrame, pattern: str) -> DataFrame:
    """Return the entries whose ``word`` contains a match for ``pattern``."""
    return entries.filter(contains_pattern("word", F.lit(pattern)))


def with_boundary_markers(words: DataFrame) -> DataFrame:
    """Add ``_marked``: the lowercased ``word`` wrapped in boundary markers."""
    return words.withColumn(
        "_marked", F.concat(F.lit(_OPENING), lower_ascii("word"), F.lit(_CLOSING))
    )


class TrigramSearch(ABC):
    """Base class for matching patterns against word trigrams, independent of how they are stored."""

    word_columns: ClassVar[tuple[str, ...]] = ("word",)

    @abstractmethod
    def gram_counts(self) -> DataFrame:
        """Return each ``_gram`` with its ``_count``. Any extra columns are passed through to its probes."""

    @abstractmethod
    def meet(self, probes: DataFrame) -> DataFrame:
        """Join materialized probes to each occurrence of their ``_gram``: a ``_marked`` word and start ``_place``."""

    def probes(self, patterns: DataFrame) -> DataFrame:
        """Return each row of ``patterns`` with its rarest fragment (``_piece``), once per ``_gram`` with that prefix.

        A pattern with a fragment that occurs in no word produces no probes.
        """
        prefixes = ", ".join(
            f"left(_gram, {length})" for length in range(1, GRAM_LENGTH + 1)
        )
        counts = self.gram_counts()
        gram_prefixes = counts.selectExpr("*", f"explode(array({prefixes})) AS _piece")
        fragment_grams = (
            _explode_pattern_fragments(patterns.select("pattern").distinct())
            .join(gram_prefixes, "_piece", "left")
            .repartition("pattern")
        )
        fragment_totals = fragment_grams.selectExpr(
            "*", "coalesce(sum(_count) OVER (PARTITION BY pattern, _piece), 0) AS total"
        )
        ranked = fragment_totals.selectExpr(
            "*", "rank() OVER (PARTITION BY pattern ORDER BY total, _piece) AS rank"
        )
        rarest = ranked.filter("rank = 1 AND total > 0").select(
            "pattern", "_piece", *counts.drop("_count").columns
        )
        return patterns.join(rarest, "pattern")

    def candidates(self, patterns: DataFrame) -> DataFrame:
        """Join each row of ``patterns`` to every ``word`` containing its rarest fragment (first occurrence only)."""
        occurrences = self.meet(materialize(self.probes(patterns)))
        return occurrences.filter("instr(_marked, _piece) = _place").select(
            *patterns.columns, *self.word_columns
        )

    def matches(self, patterns: DataFrame) -> DataFrame:
        """Join each row of ``patterns`` to every distinct ``word`` it matches and materialize the result."""
        is_long_enough = F.expr("length(word) >= length(replace(pattern, '%'))")
        return materialize(
            self.candidates(patterns).filter(
                is_long_enough & contains_pattern("word", "pattern")
            )
        )


@dataclass(frozen=True)
class WordIndex(TrigramSearch):
    """A trigram index over distinct ``words``, each with its lowercased, boundary-padded ``_marked`` form."""

    words: DataFrame

    @classmethod
    def build(cls, entries: DataFrame) -> WordIndex:
        """Index the non-null values of ``word``."""
        return cls(
            materialize(
                with_boundary_markers(
                    repartition_if_few_files(
                        entries.select("word").filter("word IS NOT NULL"), "word"
                    ).distinct()
                )
            )
        )

    def trigrams(self) -> DataFrame:
        """Explode each word into one row per trigram (``_gram``), with its start position (``_place``)."""
        positions = self.words.selectExpr(
            "*", f"explode(sequence(1, length(_marked) - {len(_CLOSING)})) AS _place"
        )
        return positions.selectExpr(
            "*", f"substring(_marked, _place, {GRAM_LENGTH}) AS _gram"
        )

    def gram_counts(self) -> DataFrame:
        return self.trigrams().groupBy("_gram").agg(F.expr("count(*) AS _count"))

    def meet(self, probes: DataFrame) -> DataFrame:
        return lookup_join(self.trigrams(), probes, ["_gram"])


def _explode_pattern_fragments(patterns: DataFrame) -> DataFrame:
    def extract_fragments(segment: Column) -> Column:
        positions = F.sequence(
            F.lit(1), F.greatest(F.length(segment) - GRAM_LENGTH + 1, F.lit(1))
        )
        return F.transform(
            positions, lambda position: F.substr(segment, position, F.lit(GRAM_LENGTH))
        )

    fragments = F.array_union(
        F.flatten(F.transform(literal_segments("pattern"), extract_fragments)),
        F.array(F.lit(_OPENING)),
    )
    return patterns.filter("pattern IS NOT NULL").withColumn(
        "_piece", F.explode(fragments)
    )


def join_matches_to_entries(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Join :meth:`TrigramSearch.matches` rows to ``entries`` on ``word`` without shuffling unmatched entries."""
    return selective_lookup_join(entries, matches, "word").select(
        *matches.drop("word").columns, *entries.columns
    )


def match_patterns(entries: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each entry to every row of ``patterns`` whose ``pattern`` matches within its ``word``."""
    return join_matches_to_entries(entries, WordIndex.build(entries).matches(patterns))
