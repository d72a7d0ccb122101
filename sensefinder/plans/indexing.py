"""Jobs that fit TF-IDF models, vectorize text, and build, save and reload indexes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.operators.dictionary import with_clean_definitions
from sensefinder.operators.index import Index, open_or_build
from sensefinder.operators.model import Model, compute_vector_norms
from sensefinder.operators.profiles import DEFAULT_PROFILE
from sensefinder.operators.reports import keywords
from sensefinder.operators.requests import deduplicate_requests
from sensefinder.operators.search import filter_non_blank
from sensefinder.operators.tuning import compute_bucket_load
from sensefinder.plans.common import (
    build_index,
    build_indexes,
    fit_model,
    load_profile,
    run_per_profile,
)
from sensefinder.sources.tables import Tables
from sensefinder.sources.workspace import resolve_output_dir

KEYWORDS_PER_ENTRY = 3


def _to_term_weights(model: Model, vectors: DataFrame, key: str) -> DataFrame:
    return model.describe(vectors, "term").select(key, "term", "tf", "weight")


def _to_bucket_weights(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.selectExpr(key, "feature AS bucket", "tf", "tfidf AS weight")


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary model: the most frequent terms with their rank, counts and IDF."""
    model = fit_model(Tables(spark, data_dir), "vocab")
    return model.idf_table().selectExpr(
        "term", "feature AS rank", "total_count", "df", "idf"
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unigrams and bigrams, ranked by total count. Rare bigrams are never shuffled."""
    tables = Tables(spark, data_dir)
    profile = load_profile(tables, "vocab")
    top_term_stats = profile.leading_statistics(tables.entries, "definition")
    return profile.commonest(top_term_stats).selectExpr(
        "term", "feature AS rank", "total_count"
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF of each vocabulary term."""
    return vocabulary_idf(spark, data_dir).select("term", "df", "idf")


def bucket_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF of each hash bucket, including empty buckets."""
    return (
        fit_model(Tables(spark, data_dir), "hashed")
        .idf_table()
        .withColumnRenamed("feature", "bucket")
    )


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed model with the distinct and total token counts of each bucket."""
    tables = Tables(spark, data_dir)
    return compute_bucket_load(tables.entries, fit_model(tables, "hashed"))


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's L2-normalized TF-IDF vector over the vocabulary, computed map-side."""
    tables = Tables(spark, data_dir)
    model = fit_model(tables, "vocab")
    return _to_term_weights(
        model, model.vectors(tables.entries, "entry_id", "definition"), "entry_id"
    )


def bucket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's unnormalized TF-IDF vector over the hash buckets, computed map-side."""
    tables = Tables(spark, data_dir)
    return _to_bucket_weights(
        fit_model(tables, "hashed").vectors(tables.entries, "entry_id", "definition"),
        "entry_id",
    )


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's L2 norm per profile (null if not indexed) and whether a search can match it."""
    tables = Tables(spark, data_dir)
    entries = tables.entries
    for profile_name, index in build_indexes(tables).items():
        norm_if_indexed = F.when(
            index.model.profile.accepts("definition"), F.expr("coalesce(norm, 0D)")
        )
        entries = entries.join(
            compute_vector_norms(index.postings, "entry_id"), "entry_id", "left"
        )
        entries = entries.withColumn(f"{profile_name}_norm", norm_if_indexed).drop(
            "norm"
        )
    return entries.selectExpr(
        "entry_id",
        "vocab_norm",
        "hashed_norm",
        "(vocab_norm > 0 OR hashed_norm > 0) IS TRUE AS findable",
    )


def entry_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three vocabulary terms with the highest TF-IDF weight in each definition."""
    return keywords(build_index(Tables(spark, data_dir), "vocab"), KEYWORDS_PER_ENTRY)


def _build_term_vectors(tables: Tables, queries: DataFrame, key: str) -> DataFrame:
    model = fit_model(tables, "vocab")
    return _to_term_weights(model, model.vectors(queries, key, "query"), key)


def _build_bucket_vectors(tables: Tables, queries: DataFrame, key: str) -> DataFrame:
    return _to_bucket_weights(
        fit_model(tables, "hashed").vectors(filter_non_blank(queries), key, "query"),
        key,
    )


def saved_query_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized vectors of the saved queries under the vocabulary model, dropping unseen terms."""
    tables = Tables(spark, data_dir)
    return _build_term_vectors(tables, tables.queries, "query_id")


def saved_query_bucket_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unnormalized vectors of the saved queries under the hashed model. Unseen words still get a weight."""
    tables = Tables(spark, data_dir)
    return _build_bucket_vectors(tables, tables.queries, "query_id")


def request_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized vector of each logged request under the vocabulary model."""
    tables = Tables(spark, data_dir)
    return _build_term_vectors(
        tables, deduplicate_requests(tables.request_log, "query"), "request_id"
    )


def request_bucket_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unnormalized vector of each non-blank logged request under the hashed model."""
    tables = Tables(spark, data_dir)
    return _build_bucket_vectors(
        tables, deduplicate_requests(tables.request_log, "query"), "request_id"
    )


def build_index_vocab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a vocabulary index with the cleaned entries, overwriting any existing index, and read its weights back."""
    tables = Tables(spark, data_dir)
    index = Index.build(
        with_clean_definitions(tables.entries), load_profile(tables, "vocab")
    )
    saved_index = index.save(f"{resolve_output_dir(spark, output_dir)}/index")
    return _to_term_weights(saved_index.model, saved_index.postings, "entry_id")


def build_index_hashed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a hashed index, overwriting any existing index, and read its unnormalized weights back."""
    saved_index = build_index(Tables(spark, data_dir), "hashed").save(
        f"{resolve_output_dir(spark, output_dir)}/index"
    )
    return _to_bucket_weights(saved_index.postings, "entry_id")


def saved_index_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload an index per profile, and count its entries, features and postings."""
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    sizes = run_per_profile(
        tables,
        lambda name: build_index(tables, name).save(f"{base_dir}/{name}").sizes(),
    )
    return reduce(DataFrame.union, sizes.values())


def reinitialize_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the state of one index location after each of three startups.

    The first builds an index with the default profile, the second requests ``vocab`` but reuses the
    existing index, and the third forces a rebuild, which switches the profile to ``vocab``.
    """
    tables = Tables(spark, data_dir)
    location = f"{resolve_output_dir(spark, output_dir)}/index"
    reports = []
    for run, (profile, reinitialize) in enumerate(
        [(DEFAULT_PROFILE, False), ("vocab", False), ("vocab", True)], 1
    ):
        index, rebuilt = open_or_build(
            spark,
            location,
            lambda: tables.entries,
            load_profile(tables, profile),
            reinitialize,
        )
        reports.append(
            index.sizes().selectExpr(
                f"{run} AS run",
                "profile",
                f"{rebuilt} AS rebuilt",
                "* EXCEPT (profile)",
            )
        )
    return reduce(DataFrame.union, reports)
