"""End-to-end pipeline from a directory of CSV files to exported search results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.operators.dictionary import store_dictionary
from sensefinder.operators.distribution import run_concurrently
from sensefinder.operators.index import Index, require_columns
from sensefinder.operators.profiles import Profile, VocabProfile, make_profile
from sensefinder.operators.reports import summarize
from sensefinder.operators.requests import report_rejected
from sensefinder.operators.search import RESULT_COLUMNS
from sensefinder.operators.search_modes import search_in_dictionary_order
from sensefinder.plans.common import load_profile
from sensefinder.plans.loading import write_source_files
from sensefinder.sources import csv, files
from sensefinder.sources.store import StoredTable, VersionedFolder
from sensefinder.sources.tables import Tables
from sensefinder.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def read_records(spark: SparkSession, input_dir: str, profile: Profile) -> DataFrame:
    """Read CSV files: leniently for the vocabulary profile, line by line for the hashed one."""
    if isinstance(profile, VocabProfile):
        return csv.read_lenient(spark, input_dir)
    return csv.read_by_line(spark, input_dir, infer_types=False)


def ingest_entries(
    entries: DataFrame, profile: Profile, output_dir: str, table_name: str | None = None
) -> tuple[DataFrame, int]:
    """Return the entries to index and the loaded row count, and log the count.

    The vocabulary profile also writes the cleaned entries to the ``dictionary`` table, and registers it in the
    session catalog if ``table_name`` is given.
    """
    require_columns(entries, "word", "definition")
    loaded_count = entries.count()
    log.info("loaded %d rows", loaded_count)
    if isinstance(profile, VocabProfile):
        entries = store_dictionary(entries, f"{output_dir}/dictionary", table_name)
    return entries, loaded_count


def csv_to_results(
    spark: SparkSession,
    input_dir: str,
    queries: DataFrame,
    output_dir: str,
    profile: Profile | None = None,
) -> DataFrame:
    """Index the CSV files in ``input_dir`` once and run all queries, using the hashed profile by default.

    Ties are broken by word, then definition. Writes to ``output_dir`` the ``results`` as CSV,
    their ``summaries``, the ``rejected`` queries, a ``report`` of row counts and, for the vocabulary
    profile, the cleaned ``dictionary``.
    """
    profile = profile or make_profile()
    records = read_records(spark, input_dir, profile).withColumn(
        "entry_id", F.monotonically_increasing_id()
    )
    entries, loaded_count = ingest_entries(materialize(records), profile, output_dir)
    index = Index.build(entries, profile)
    hits = search_in_dictionary_order(index, queries)
    results = materialize(hits.select("query_id", *RESULT_COLUMNS))
    rejected_count, _, _ = run_concurrently(
        spark,
        lambda: report_rejected(queries, f"{output_dir}/rejected"),
        lambda: StoredTable(spark, f"{output_dir}/summaries").replace(
            summarize(results, "query_id")
        ),
        lambda: csv.export_results(results, f"{output_dir}/results"),
    )
    with VersionedFolder(spark, f"{output_dir}/report").publish() as report_dir:
        counts = {
            "rows_loaded": loaded_count,
            "entries_indexed": index.model.size,
            "queries_rejected": rejected_count,
        }
        files.write_json(spark, f"{report_dir}/counts.json", counts)
    return results


def _run_on_delivered_files(
    tables: Tables, profile_name: str, output_dir: str
) -> DataFrame:
    return csv_to_results(
        tables.spark,
        write_source_files(tables, output_dir),
        tables.queries,
        output_dir,
        load_profile(tables, profile_name),
    )


def csv_to_results_hashed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the source files and saved queries with the hashed profile."""
    return _run_on_delivered_files(
        Tables(spark, data_dir), "hashed", resolve_output_dir(spark, output_dir)
    )


def csv_to_results_vocab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the source files and saved queries with the vocabulary profile."""
    return _run_on_delivered_files(
        Tables(spark, data_dir), "vocab", resolve_output_dir(spark, output_dir)
    )
