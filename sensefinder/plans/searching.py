"""Search jobs for a single description, a table of queries or the request log."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.functions.scores import meets_threshold
from sensefinder.operators import requests, search_modes
from sensefinder.operators.distribution import run_concurrently
from sensefinder.operators.index import Index, as_entries, open_or_build
from sensefinder.operators.phrases import search_phrases
from sensefinder.operators.search import (
    DEFAULT_TOP_N,
    RESULT_COLUMNS,
    score_all_pairs,
    validate_request,
    find_similar,
    filter_non_blank,
    score_pairs,
    search,
    search_texts,
)
from sensefinder.operators.spelling import spelling_suggestions
from sensefinder.plans.common import (
    build_index,
    build_indexes,
    load_profile,
    run_per_profile,
)
from sensefinder.sources.store import StoredTable
from sensefinder.sources.tables import Tables
from sensefinder.sources.workspace import materialize, resolve_output_dir

EXAMPLE_DESCRIPTION = "a small tool used for cutting wood"

# Sample descriptions for trying out a dictionary, keyed by title.
PRESET_DESCRIPTIONS = {
    "preset:bird": "a large water bird with a long neck",
    "preset:craft": "to shape metal by heating and beating it",
    "preset:mood": "calm and not easily made angry",
}

MATCH_THRESHOLD = 0.25
APPROXIMATE_TAIL_SHARE = 0.8


def _find_similar(
    tables: Tables, profile: str, description: str, top_n: int, index_dir: str | None
) -> DataFrame:
    validate_request(description, top_n)
    if index_dir is None:
        return find_similar(build_index(tables, profile), description, top_n)
    index_path = f"{index_dir}/{profile}"
    index, _ = open_or_build(
        tables.spark, index_path, lambda: tables.entries, load_profile(tables, profile)
    )
    return find_similar(index, description, top_n)


def find_similar_vocab(
    spark: SparkSession,
    data_dir: str,
    description: str = EXAMPLE_DESCRIPTION,
    top_n: int = DEFAULT_TOP_N,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the words whose definitions are most similar to ``description``, using the vocabulary profile.

    If ``index_dir`` is set, the index is saved there and reused by later searches.
    """
    return _find_similar(
        Tables(spark, data_dir), "vocab", description, top_n, index_dir
    )


def find_similar_hashed(
    spark: SparkSession,
    data_dir: str,
    description: str = EXAMPLE_DESCRIPTION,
    top_n: int = DEFAULT_TOP_N,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the words whose definitions are most similar to ``description``, using the hashed profile.

    If ``index_dir`` is set, the index is saved there and reused by later searches.
    """
    return _find_similar(
        Tables(spark, data_dir), "hashed", description, top_n, index_dir
    )


def search_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the preset descriptions with each profile."""
    presets = spark.range(1).select(
        F.explode(F.create_map(*map(F.lit, chain(*PRESET_DESCRIPTIONS.items()))))
    )
    indexes = build_indexes(Tables(spark, data_dir))
    hits = search_modes.search_each_profile(
        indexes, presets.toDF("query_id", "query"), columns=["word", "definition"]
    )
    return hits.selectExpr("profile", "query_id AS preset", *RESULT_COLUMNS)


def _search_batch(tables: Tables, profile: str, output_path: str) -> DataFrame:
    index, _ = run_concurrently(
        tables.spark,
        lambda: build_index(tables, profile),
        lambda: requests.report_rejected(tables.queries, f"{output_path}/rejected"),
    )
    hits = search(index, tables.queries, ["word", "definition"])
    return hits.select(
        "query_id", "rank", "entry_id", "word", "similarity", "definition"
    )


def search_batch_vocab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved queries against one vocabulary index, writing invalid queries to ``rejected``."""
    return _search_batch(
        Tables(spark, data_dir), "vocab", resolve_output_dir(spark, output_dir)
    )


def search_batch_hashed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved queries against one hashed index, writing invalid queries to ``rejected``."""
    return _search_batch(
        Tables(spark, data_dir), "hashed", resolve_output_dir(spark, output_dir)
    )


def search_both_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved queries with each profile and return the hits labelled by profile."""
    tables = Tables(spark, data_dir)
    hits = search_modes.search_each_profile(
        build_indexes(tables), tables.queries, columns=["word", "definition"]
    )
    return hits.select("profile", "query_id", *RESULT_COLUMNS)


def search_saved_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an index per profile, then reload each from storage and run the saved queries against it."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    run_per_profile(
        tables,
        lambda profile: build_index(tables, profile).save(f"{output_path}/{profile}"),
    )
    saved_indexes = run_per_profile(
        tables, lambda profile: Index.open(spark, f"{output_path}/{profile}")
    )
    hits = search_modes.search_each_profile(
        saved_indexes, tables.queries, columns=["word"]
    )
    return hits.select("profile", "query_id", "rank", "entry_id", "word", "similarity")


def get_non_blank_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request log and drop requests with a blank query."""
    return filter_non_blank(
        requests.deduplicate_requests(Tables(spark, data_dir).request_log, "query")
    )


def cosine_scores_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each query-entry pair in ``relevance_labels`` with the vocabulary profile, including zero scores."""
    tables = Tables(spark, data_dir)
    return score_pairs(
        build_index(tables, "vocab"), tables.queries, tables.read("relevance_labels")
    )


def cosine_scores_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each query-entry pair in ``relevance_labels`` with the hashed profile, including zero scores."""
    tables = Tables(spark, data_dir)
    return score_pairs(
        build_index(tables, "hashed"), tables.queries, tables.read("relevance_labels")
    )


def get_top_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``top_n`` entry IDs for each saved query using the hashed profile, including zero scores."""
    tables = Tables(spark, data_dir)
    return search(build_index(tables, "hashed"), tables.queries)


def rank_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved query's positive-score hits using the vocabulary profile, breaking ties by entry ID."""
    tables = Tables(spark, data_dir)
    return search(build_index(tables, "vocab"), tables.queries, fill=False)


def join_hits_with_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's hashed-profile hits joined with all entry columns."""
    tables = Tables(spark, data_dir)
    return search(
        build_index(tables, "hashed"),
        tables.queries,
        ["word", "pos", "definition", "subject", "source"],
    )


def get_result_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's hashed-profile hits with the display columns: rank, word, score and definition."""
    return join_hits_with_entries(spark, data_dir).select("query_id", *RESULT_COLUMNS)


def find_matches_above_threshold(
    spark: SparkSession, data_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return all entries scoring at least ``threshold`` for each saved query, with no top-N limit."""
    tables = Tables(spark, data_dir)
    matches = score_all_pairs(build_index(tables, "vocab"), tables.queries).filter(
        meets_threshold("similarity", threshold)
    )
    return matches.join(tables.entries, "entry_id").select(
        "query_id", "entry_id", "word", "similarity"
    )


def search_distinct_headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's hits deduplicated by headword, keeping the highest-scoring sense."""
    tables = Tables(spark, data_dir)
    hits = search_modes.search_headwords(build_index(tables, "vocab"), tables.queries)
    return hits.select(
        "query_id", "rank", "headword", "entry_id", "similarity", "matching_senses"
    )


def search_merged_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index that merges all senses of a headword, across all sources, into one document."""
    tables = Tables(spark, data_dir)
    index = search_modes.build_merged_sense_index(
        tables.entries, load_profile(tables, "hashed")
    )
    return search(index, tables.queries, ["senses"]).withColumnRenamed(
        "entry_id", "headword"
    )


def search_with_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved query against the entries that match its part-of-speech and spelling pattern filters."""
    tables = Tables(spark, data_dir)
    hits = search_modes.search_filtered(build_index(tables, "hashed"), tables.queries)
    return hits.select("query_id", "rank", "entry_id", "word", "pos", "similarity")


def search_per_source(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the top hits per saved query and source dictionary, fitting a separate vocabulary for each source."""
    tables = Tables(spark, data_dir)
    hits = search_modes.search_each_source(
        tables.entries, load_profile(tables, "vocab"), tables.queries, top_n
    )
    hits_with_words = hits.join(tables.entries.select("entry_id", "word"), "entry_id")
    return hits_with_words.select(
        "query_id", "source", "rank", "entry_id", "word", "similarity"
    )


def search_documents(
    spark: SparkSession,
    data_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Search a generic text corpus, returning the ``documents`` most similar to each ``benchmark`` passage."""
    tables = Tables(spark, data_dir)
    documents = as_entries(tables.read_undeclared("documents"), id_column, text_column)
    index = Index.build(documents, load_profile(tables, "vocab"))
    passages = tables.read("benchmark").selectExpr(
        "item_id AS query_id", "text AS query", f"{DEFAULT_TOP_N} AS top_n"
    )
    return search_texts(index, passages).toDF(
        "item_id", "rank", id_column, "similarity"
    )


def search_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each saved query with pseudo-relevance feedback to match differently worded definitions."""
    tables = Tables(spark, data_dir)
    return search_modes.search_widened(build_index(tables, "vocab"), tables.queries)


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the definitions that share the longest phrase with each saved query, along with the phrase's position."""
    tables = Tables(spark, data_dir)
    return search_phrases(tables.entries, tables.queries, load_profile(tables, "vocab"))


def fuse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both profiles' rankings for each saved query using reciprocal rank fusion."""
    tables = Tables(spark, data_dir)
    fused_hits = search_modes.search_fused(build_indexes(tables), tables.queries)
    return fused_hits.select(
        "query_id", "rank", "entry_id", "score", "vocab_rank", "hashed_rank"
    )


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known spelling within edit distance 2 for each query token that appears in no definition."""
    tables = Tables(spark, data_dir)
    logged_queries = requests.deduplicate_requests(tables.request_log, "query")
    return spelling_suggestions(
        tables.entries, logged_queries, load_profile(tables, "vocab")
    )


def _load_validated_requests(tables: Tables) -> DataFrame:
    return materialize(
        requests.with_status(
            requests.deduplicate_requests(
                tables.request_log, "query", "top_n", "profile"
            )
        )
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate logged requests, add defaults and a status, and write each to ``accepted`` or ``rejected``."""
    validated = _load_validated_requests(Tables(spark, data_dir))
    output_path = resolve_output_dir(spark, output_dir)
    accepted, rejected = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output_path}/accepted").replace(
            validated.filter(requests.IS_ACCEPTED)
        ),
        lambda: StoredTable(spark, f"{output_path}/rejected").replace(
            validated.filter(requests.IS_REJECTED)
        ),
    )
    return accepted.union(rejected)


def answer_logged_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the request log in one batch, writing hits to ``answers`` and invalid requests to ``rejected``."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    indexes, validated = run_concurrently(
        spark, lambda: build_indexes(tables), lambda: _load_validated_requests(tables)
    )
    answers, _ = run_concurrently(
        spark,
        lambda: requests.answer_requests(
            indexes, validated.filter(requests.IS_ACCEPTED)
        ),
        lambda: requests.report_rejected(validated, f"{output_path}/rejected"),
    )
    return StoredTable(spark, f"{output_path}/answers").replace(answers)


def search_approximate(
    spark: SparkSession, data_dir: str, tail_share: float = APPROXIMATE_TAIL_SHARE
) -> DataFrame:
    """Return up to 15 hits per logged request. Scores are exact, but a few of the true top hits may be missed."""
    tables = Tables(spark, data_dir)
    queries = get_non_blank_queries(spark, data_dir).withColumn(
        "top_n", F.lit(DEFAULT_TOP_N)
    )
    hits = requests.search_requests(
        build_index(tables, "vocab"), queries, fill=False, tail_share=tail_share
    )
    return hits.select("request_id", "entry_id", "rank", "similarity")
