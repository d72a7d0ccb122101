"""Jobs that load, store, count and look up dictionary rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.functions.text import has_letters
from sensefinder.operators import dictionary
from sensefinder.operators.distribution import (
    run_concurrently,
    repartition_if_few_files,
)
from sensefinder.operators.index import require_columns
from sensefinder.operators.ranking import with_consecutive_ids
from sensefinder.operators.saved_words import SavedWordIndex
from sensefinder.operators.word_patterns import (
    WordIndex,
    match_patterns,
    join_matches_to_entries,
)
from sensefinder.sources import csv
from sensefinder.sources.catalog import CatalogTable
from sensefinder.sources.delivery import extract_file_id, unpack
from sensefinder.sources.store import StoredTable, VersionedFolder
from sensefinder.sources.tables import Tables
from sensefinder.sources.workspace import materialize, resolve_output_dir

_MATCH_COLUMNS = ("entry_id", "word", "pos", "definition")


def write_source_files(tables: Tables, base_dir: str) -> str:
    """Write ``dictionary_files`` as CSV files to a new directory under ``base_dir`` and return its path."""
    with VersionedFolder(tables.spark, f"{base_dir}/delivery").publish() as source_dir:
        unpack(tables.read("dictionary_files"), source_dir)
    return source_dir


def select_record_fields(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``file_id``, extracted from the ``path`` column, followed by the record fields and ``extra_columns``."""
    return records.select(
        extract_file_id("path"),
        "word",
        records["pos"].cast("string"),
        "definition",
        *extra_columns,
    )


def csv_scan_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the source files, keeping quoted line breaks, skipping records with extra fields and padding short ones."""
    source_dir = write_source_files(
        Tables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return select_record_fields(csv.read_lenient(spark, source_dir, path_column="path"))


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the source files line by line with schema inference, dropping records without a definition."""
    source_dir = write_source_files(
        Tables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return select_record_fields(csv.read_by_line(spark, source_dir, path_column="path"))


def csv_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the records a lenient load accepts and rejects, by source file and rejection reason.

    Rejected records are written to ``quarantine`` with their source file and reason.
    """
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    source_dir = write_source_files(tables, base_dir)
    columns = csv.read_header(spark, source_dir)
    parsed = csv.scan_records(spark, source_dir, columns, path_column="path")
    rejected_text = F.expr("IF(outcome = 'kept', NULL, record) AS record")
    classified = dictionary.with_load_outcome(parsed, columns)
    records = materialize(
        classified.select(
            extract_file_id("path"), "outcome", "too_short", rejected_text
        )
    )
    files = tables.read("dictionary_files").select("file_id", "file_name")
    rejected = files.join(records.filter("outcome <> 'kept'"), "file_id")
    StoredTable(spark, f"{base_dir}/quarantine").replace(
        rejected.selectExpr("file_id", "file_name", "outcome AS reason", "record")
    )
    return dictionary.build_load_report(files, records)


def ingest_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored dictionary with the valid records from the source files, and read it back."""
    base_dir = resolve_output_dir(spark, output_dir)
    return dictionary.store_dictionary(
        csv_scan_lenient(spark, data_dir, base_dir), f"{base_dir}/dictionary"
    )


def dictionary_table(
    spark: SparkSession, output_dir: str | None = None, name: str | None = None
) -> CatalogTable:
    """Return the dictionary table in ``output_dir``. The default table name is derived from a hash of its path."""
    location = f"{resolve_output_dir(spark, output_dir)}/dictionary"
    return CatalogTable(
        spark,
        location,
        name or f"dictionary_{sha256(location.encode()).hexdigest()[:12]}",
    )


def create_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Create and populate the dictionary table with its declared schema if it does not exist, then read it."""
    table = dictionary_table(spark, output_dir, name)
    if table.current() is None:
        cleaned = dictionary.with_clean_definitions(
            Tables(spark, data_dir).entries.select("entry_id", "word", "definition")
        )
        table.replace(
            with_consecutive_ids(cleaned, ["entry_id"], "id").select(
                "id", "word", "definition", "definition_clean"
            )
        )
    return table.read()


def overwrite_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Overwrite the dictionary table's data and schema with the cleaned entries, and read it back."""
    table = dictionary_table(spark, output_dir, name)
    return dictionary.store_dictionary(
        repartition_if_few_files(Tables(spark, data_dir).entries, "entry_id"),
        table.location,
        table.name,
    )


def scan_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Read the dictionary table, first loading it from the entries if it does not exist."""
    base_dir = resolve_output_dir(spark, output_dir)
    table = dictionary_table(spark, base_dir, name)
    if table.current() is None:
        overwrite_table(spark, data_dir, base_dir, name)
    return table.read()


def replace_dictionary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the cleaned entries twice and return the dictionary table. The second load overwrites the first."""
    base_dir = resolve_output_dir(spark, output_dir)
    overwrite_table(spark, data_dir, base_dir)
    return overwrite_table(spark, data_dir, base_dir)


def defined_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with a non-null definition, which the hashed profile indexes. ``word`` may be null."""
    return Tables(spark, data_dir).entries.filter("definition IS NOT NULL")


def cleaned_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with a non-empty ``definition_clean``, which the vocabulary profile indexes."""
    return dictionary.with_clean_definitions(Tables(spark, data_dir).entries)


def entry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs from 1, ordered by ``entry_id``, to the entries that remain after cleaning."""
    valid_entries = (
        Tables(spark, data_dir)
        .entries.filter(has_letters("definition"))
        .select("entry_id", "word")
    )
    return with_consecutive_ids(valid_entries, ["entry_id"], "id").select(
        "entry_id", "id", "word"
    )


def entry_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the number of entries loaded."""
    return Tables(spark, data_dir).entries.selectExpr("count(*) AS loaded")


def entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded rows, rows indexed by each profile, null words and distinct words per source."""
    return dictionary.count_entries_per_source(Tables(spark, data_dir).entries)


def search_stored_words(table: StoredTable, patterns: DataFrame) -> DataFrame:
    """Return the stored dictionary entries whose word matches, for each ``pattern_id, pattern`` row.

    Raises ``ValueError`` if the stored table is missing a required output column.
    """
    entries = table.read()
    require_columns(entries, *_MATCH_COLUMNS)
    return match_patterns(entries.select(*_MATCH_COLUMNS), patterns).select(
        "pattern_id", *_MATCH_COLUMNS
    )


def word_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored dictionary and return the entries whose word matches each pattern in ``word_patterns``.

    Word indexing and matching run concurrently with the write.
    """
    tables = Tables(spark, data_dir)
    location = f"{resolve_output_dir(spark, output_dir)}/dictionary"
    stored_entries, matches = run_concurrently(
        spark,
        lambda: dictionary.store_dictionary(
            repartition_if_few_files(tables.entries, "entry_id"), location
        ),
        lambda: WordIndex.build(tables.entries).matches(tables.read("word_patterns")),
    )
    return join_matches_to_entries(stored_entries, matches).select(
        "pattern_id", *_MATCH_COLUMNS
    )


def search_saved_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the dictionary with a trigram index of its words, then match each pattern using only the saved data."""
    tables = Tables(spark, data_dir)
    index_store = VersionedFolder(
        spark, f"{resolve_output_dir(spark, output_dir)}/spellings"
    )
    with index_store.publish() as version_dir:
        SavedWordIndex.write(
            tables.entries.filter(has_letters("definition")).select(*_MATCH_COLUMNS),
            version_dir,
        )
    matches = SavedWordIndex.open(spark, index_store.require()).search(
        tables.read("word_patterns")
    )
    return matches.select("pattern_id", *_MATCH_COLUMNS)
