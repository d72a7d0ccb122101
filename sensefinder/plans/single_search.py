"""Single-search workflow behind the two CLI steps: index a dictionary, then search it for a description."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.operators.index import (
    Index,
    open_or_build,
    require_columns,
    with_entry_ids,
)
from sensefinder.operators.profiles import Profile, VocabProfile
from sensefinder.operators.reports import summarize, with_report_text
from sensefinder.operators.search import DEFAULT_TOP_N, validate_request, find_similar
from sensefinder.plans.common import load_profile, run_per_profile
from sensefinder.plans.end_to_end import read_records, ingest_entries
from sensefinder.sources import csv
from sensefinder.sources.tables import Tables
from sensefinder.sources.workspace import materialize, resolve_output_dir

EXAMPLE_DESCRIPTION = "a thin metal blade having a sharp edge"


@dataclass(frozen=True)
class IndexingResult:
    """A saved ``index`` with the number of rows ``loaded`` from the input and ``stored`` in the cleaned dictionary.

    Both counts are None when an existing index is reused. Only the vocabulary profile stores a dictionary.
    """

    index: Index
    loaded: int | None = None
    stored: int | None = None


@dataclass(frozen=True)
class SearchResult:
    """The ``hits`` for one description, with their count, formatted summary statistics and export ``file`` path."""

    hits: DataFrame
    file: str | None
    results: int
    top_word: str | None
    max_text: str | None
    avg_text: str | None
    min_text: str | None


def read_dictionary(spark: SparkSession, path: str, profile: Profile) -> DataFrame:
    """Read a profile's dictionary rows from CSV files, or from a Parquet table if ``path`` ends in ``.parquet``."""
    if not path.rstrip("/").endswith(".parquet"):
        return with_entry_ids(read_records(spark, path, profile))
    df = spark.read.parquet(path)
    require_columns(df, "word", "definition")
    if not isinstance(profile, VocabProfile):
        df = df.filter(profile.accepts("definition"))
    return df if "entry_id" in df.columns else with_entry_ids(df)


def index_dictionary(
    spark: SparkSession,
    path: str,
    index_path: str,
    profile: Profile,
    reinitialize: bool = False,
    table_name: str | None = None,
    index_spellings: bool = False,
) -> IndexingResult:
    """Index the dictionary at ``path`` into ``index_path``, reusing an existing index unless ``reinitialize`` is set.

    The vocabulary profile also overwrites the ``dictionary`` table there and registers it in Spark SQL as ``table_name``.
    If ``index_spellings`` is set, a newly built index supports word pattern lookups without a full scan of its entries.
    """
    counts = {}

    def load_entries() -> DataFrame:
        entries, counts["loaded"] = ingest_entries(
            read_dictionary(spark, path, profile), profile, index_path, table_name
        )
        if isinstance(profile, VocabProfile):
            counts["stored"] = entries.count()
        return entries

    return IndexingResult(
        open_or_build(
            spark, index_path, load_entries, profile, reinitialize, index_spellings
        )[0],
        **counts,
    )


def answer_description(
    index: Index,
    description: str,
    top_n: int = DEFAULT_TOP_N,
    export_dir: str | None = None,
) -> SearchResult:
    """Search for one description and summarise the hits, exporting them to one CSV file if ``export_dir`` is set."""
    hits = materialize(find_similar(index, description, top_n))
    summary = with_report_text(summarize(hits)).select(
        "results", "top_word", "max_text", "avg_text", "min_text"
    )
    return SearchResult(
        hits,
        csv.export_hits(hits, export_dir) if export_dir else None,
        *summary.first(),
    )


def run_single_search(
    spark: SparkSession,
    data_dir: str,
    description: str = EXAMPLE_DESCRIPTION,
    top_n: int = DEFAULT_TOP_N,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the dictionary and run one search per profile, returning the exported hits with the run's statistics."""
    validate_request(description, top_n)
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)

    def run_profile(profile: str) -> DataFrame:
        index_path = f"{output_path}/{profile}/index"
        dictionary_path = tables.path("dictionary_entries")
        index_result = index_dictionary(
            spark,
            dictionary_path,
            index_path,
            load_profile(tables, profile),
            reinitialize=True,
        )
        search_result = answer_description(
            Index.open(spark, index_path),
            description,
            top_n,
            f"{output_path}/{profile}/export",
        )
        counts = {
            "loaded": index_result.loaded,
            "stored": index_result.stored,
            "results": search_result.results,
        }
        summary_fields = {
            name: getattr(search_result, name)
            for name in ("top_word", "max_text", "avg_text", "min_text")
        }
        return csv.read_hits(spark, search_result.file).select(
            F.lit(profile).alias("profile"),
            "*",
            *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
            *(
                F.lit(text).cast("string").alias(name)
                for name, text in summary_fields.items()
            ),
        )

    return reduce(DataFrame.union, run_per_profile(tables, run_profile).values())
