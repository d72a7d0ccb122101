"""Preparing, storing and counting dictionary rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.text import clean_strict, has_letters, headword
from sensefinder.sources.catalog import CatalogTable
from sensefinder.sources.store import StoredTable

# Schema of a dictionary table before any data has been loaded.
EMPTY_DICTIONARY_SCHEMA = (
    "id bigint, word string, definition string, definition_clean string"
)

LOAD_OUTCOMES = ("too_long", "no_definition", "no_letters", "kept")


def with_clean_definitions(df: DataFrame) -> DataFrame:
    """Add ``definition_clean``, dropping rows whose definition is null or empty after cleaning."""
    return df.filter(has_letters("definition")).withColumn(
        "definition_clean", clean_strict("definition")
    )


def with_headwords(entries: DataFrame) -> DataFrame:
    """Add ``headword``, dropping entries whose word is null or blank."""
    return entries.filter("trim(word) <> ''").withColumn("headword", headword("word"))


def store_dictionary(
    df: DataFrame, location: str, name: str | None = None
) -> DataFrame:
    """Overwrite the dictionary table with the cleaned rows, creating it if needed, and return the stored table.

    If ``name`` is given, the table is also registered in the session catalog.
    """
    table = (
        CatalogTable(df.sparkSession, location, name)
        if name
        else StoredTable(df.sparkSession, location)
    )
    table.create(EMPTY_DICTIONARY_SCHEMA)
    return table.replace(with_clean_definitions(df))


def count_entries_per_source(entries: DataFrame) -> DataFrame:
    """Count the loaded rows, rows indexed by each profile, null words and distinct words per source."""
    return entries.groupBy("source").agg(
        F.expr("count(*) AS loaded"),
        F.expr("count(definition) AS hashed_entries"),
        F.count_if(has_letters("definition")).alias("vocab_entries"),
        F.expr("count_if(word IS NULL) AS null_words"),
        F.expr("count(DISTINCT word) AS distinct_words"),
    )


def with_load_outcome(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the load ``outcome`` and a ``too_short`` flag to parsed CSV records."""
    outcome = (
        F.when(F.col("field_count") > len(columns), "too_long")
        .when(F.isnull("definition"), "no_definition")
        .when(~has_letters("definition"), "no_letters")
        .otherwise("kept")
    )
    return records.withColumns(
        {"outcome": outcome, "too_short": F.col("field_count") < len(columns)}
    )


def build_load_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records per outcome for every row of ``files``, including files with no records."""
    counts = records.groupBy("file_id").agg(
        F.expr("count(*) AS records"),
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in LOAD_OUTCOMES
        ),
        F.expr("count_if(too_short) AS too_short"),
    )
    return files.join(counts, "file_id", "left").fillna(0, counts.columns[1:])
