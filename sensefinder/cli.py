"""Command-line interface: index CSV files, search an index, or run a predefined job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sensefinder.functions.scores import format_score
from sensefinder.operators.index import Index
from sensefinder.operators.profiles import (
    DEFAULT_FEATURES,
    DEFAULT_PROFILE,
    PROFILES,
    Profile,
    make_profile,
)
from sensefinder.operators.releases import Releases
from sensefinder.operators.search import DEFAULT_TOP_N
from sensefinder.plans.end_to_end import csv_to_results
from sensefinder.plans.searching import PRESET_DESCRIPTIONS
from sensefinder.plans.single_search import answer_description, index_dictionary
from sensefinder.session import build_session
from sensefinder.sources.store import StoredTable
from sensefinder.sources.tables import Tables


def _build_profile(spark: SparkSession, options: argparse.Namespace) -> Profile:
    stop_words = None
    if options.stop_words:
        stop_words = options.stop_words.read_text(encoding="utf-8").split()
    elif options.stop_tables:
        stop_words = Tables(spark, options.stop_tables).stop_words(options.profile)
    return make_profile(options.profile, stop_words, options.max_features)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    csv_to_results(
        spark,
        options.input,
        spark.read.parquet(options.queries),
        options.output,
        _build_profile(spark, options),
    )


def _index_command(spark: SparkSession, options: argparse.Namespace) -> None:
    profile = _build_profile(spark, options)
    result = index_dictionary(
        spark,
        options.input,
        options.location,
        profile,
        options.reinitialize,
        options.table,
        options.spellings,
    )
    model = result.index.model
    print(
        f"{'kept' if result.loaded is None else 'built'} a {model.profile.name} index of {model.size} entries"
    )


def _search_command(spark: SparkSession, options: argparse.Namespace) -> None:
    releases = Releases(spark, options.location)
    index = (
        releases.served() if releases.exist() else Index.open(spark, options.location)
    )
    for query_number, description in enumerate(options.descriptions, 1):
        export_dir = options.export and f"{options.export}/{query_number}"
        result = answer_description(
            index,
            PRESET_DESCRIPTIONS.get(description, description),
            options.top_n,
            export_dir,
        )
        print(description)
        display_df = result.hits.orderBy("rank").withColumn(
            "similarity", format_score("similarity")
        )
        display_df.show(options.top_n, truncate=False)
        print(
            f"{result.results} results, led by {result.top_word};"
            f" similarity at most {result.max_text}, on average {result.avg_text}, at least {result.min_text}"
        )
        if result.file:
            print(result.file)


def _release_command(spark: SparkSession, options: argparse.Namespace) -> None:
    releases = Releases(spark, options.location)
    releases.refresh(
        *map(spark.read.parquet, [options.edits, options.queries, options.verdicts])
    )
    releases.report().show(truncate=False)


def _parse_description(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("a description must not be blank")
    return text


def _words(spark: SparkSession, options: argparse.Namespace) -> None:
    matches = Index.open(spark, options.location).words_like(options.pattern)
    matches.select("word", "definition").orderBy("word", "definition").show(
        options.show, truncate=False
    )


def _job_command(spark: SparkSession, options: argparse.Namespace) -> None:
    accepts_output_dir = "output_dir" in inspect.signature(options.job).parameters
    result = options.job(
        spark,
        options.data,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    table = StoredTable(spark, f"{options.output}/result")
    table.replace(result)
    print(table.require())


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, job_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"sensefinder.plans.{module_name}"), job_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"no job {name!r}; write it like thesaurus.similar_entries"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "input",
        help="CSV files with columns word and definition; index also takes a .parquet table",
    )
    parent_parser.add_argument(
        "--profile", choices=sorted(PROFILES), default=DEFAULT_PROFILE
    )
    stop_words_group = parent_parser.add_mutually_exclusive_group()
    stop_words_group.add_argument(
        "--stop-tables",
        help="a folder whose table stop_words has a list for each profile",
    )
    stop_words_group.add_argument(
        "--stop-words",
        type=Path,
        help="a local text file of words; default: Spark's English list",
    )
    parent_parser.add_argument(
        "--max-features",
        type=int,
        default=DEFAULT_FEATURES,
        help="vocabulary size or hash buckets",
    )

    parser = argparse.ArgumentParser(
        prog="sensefinder", description="A reverse dictionary on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[parent_parser], help="answer a table of queries from CSV files"
    )
    run_parser.add_argument(
        "queries", help="a Parquet table with query_id, query and, optionally, top_n"
    )
    run_parser.add_argument(
        "output", help="the folder for results, summaries and rejected queries"
    )
    run_parser.set_defaults(command=_run_command)

    index_parser = subparsers.add_parser(
        "index", parents=[parent_parser], help="build an index unless one is kept"
    )
    index_parser.add_argument("location", help="where the index is kept")
    index_parser.add_argument(
        "--reinitialize", action="store_true", help="replace a kept index"
    )
    index_parser.add_argument(
        "--table",
        help="a name in Spark's catalog for the cleaned dictionary that vocab stores",
    )
    index_parser.add_argument(
        "--spellings",
        action="store_true",
        help="also save a trigram index for the words command",
    )
    index_parser.set_defaults(command=_index_command)

    search_parser = subparsers.add_parser(
        "search", help="show the words closest to each description"
    )
    search_parser.add_argument(
        "location", help="where the index or its releases are kept"
    )
    presets = ", ".join(PRESET_DESCRIPTIONS)
    search_parser.add_argument(
        "descriptions",
        nargs="+",
        type=_parse_description,
        help=f"free text, or one of: {presets}",
    )
    search_parser.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)
    search_parser.add_argument(
        "--export",
        help="a folder for one CSV file per description, in subfolders numbered from 1",
    )
    search_parser.set_defaults(command=_search_command)

    release_parser = subparsers.add_parser(
        "release",
        help="rebuild a served index after edits, and serve it if it is no worse",
    )
    release_parser.add_argument("location", help="where the releases are kept")
    for table in ("edits", "queries", "verdicts"):
        release_parser.add_argument(table, help=f"a Parquet table of {table}")
    release_parser.set_defaults(command=_release_command)

    words_parser = subparsers.add_parser(
        "words", help="show the words that contain a spelling pattern"
    )
    words_parser.add_argument("location", help="where the index is kept")
    words_parser.add_argument(
        "pattern", help="%% stands for any run of characters and _ for one"
    )
    words_parser.add_argument(
        "--show", type=int, default=50, help="how many matches to print"
    )
    words_parser.set_defaults(command=_words)

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job and store its result"
    )
    job_parser.add_argument(
        "job", type=_resolve_job, help="a job in sensefinder.plans, as theme.name"
    )
    job_parser.add_argument("data", help="the folder of input tables")
    job_parser.add_argument(
        "output", help="the folder for the result and the job's tables"
    )
    job_parser.set_defaults(command=_job_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sensefinder").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)
