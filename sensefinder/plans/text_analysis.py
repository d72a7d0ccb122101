"""Jobs that expose each stage of a profile's text preprocessing pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensefinder.functions import text
from sensefinder.operators.distribution import (
    repartition_by_key,
    repartition_if_few_files,
)
from sensefinder.plans.common import load_profile
from sensefinder.sources.tables import Tables


def _load_definitions(tables: Tables) -> DataFrame:
    return repartition_if_few_files(
        tables.entries.filter("definition IS NOT NULL").select(
            "entry_id", "definition"
        ),
        "entry_id",
    )


def analyze_text_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition's cleaned text, tokens, non-stop-word tokens and terms for the vocabulary profile."""
    tables = Tables(spark, data_dir)
    return (
        _load_definitions(tables)
        .select("entry_id", text.clean_strict("definition").alias("definition_clean"))
        .withColumn("tokens", text.word_tokens("definition_clean"))
        .withColumn(
            "kept_tokens", text.remove_stop_words("tokens", tables.stop_words("vocab"))
        )
        .withColumn("terms", text.with_bigrams("kept_tokens"))
    )


def analyze_text_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition's cleaned text, tokens and non-stop-word tokens for the hashed profile."""
    tables = Tables(spark, data_dir)
    return (
        _load_definitions(tables)
        .select("entry_id", text.clean_light("definition").alias("definition_clean"))
        .withColumn("tokens", text.whitespace_tokens("definition_clean"))
        .withColumn(
            "kept_tokens", text.remove_stop_words("tokens", tables.stop_words("hashed"))
        )
    )


def clean_definitions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each definition to lowercase words separated by single spaces."""
    return analyze_text_vocab(spark, data_dir).select("entry_id", "definition_clean")


def clean_definitions_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each definition to lowercase ASCII letters, preserving whitespace."""
    return analyze_text_hashed(spark, data_dir).select("entry_id", "definition_clean")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each definition into words of two or more letters."""
    return analyze_text_vocab(spark, data_dir).select("entry_id", "tokens")


def tokenize_on_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each definition on every whitespace character, keeping interior empty tokens."""
    return analyze_text_hashed(spark, data_dir).select("entry_id", "tokens")


def remove_definition_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each profile's stop words from the definition tokens, preserving order and duplicates."""
    vocab_df = analyze_text_vocab(spark, data_dir).selectExpr(
        "'vocab' AS profile", "entry_id", "kept_tokens"
    )
    return vocab_df.union(
        analyze_text_hashed(spark, data_dir).selectExpr(
            "'hashed'", "entry_id", "kept_tokens"
        )
    )


def extract_unigrams_and_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition's unigrams followed by its bigrams, after stop word removal."""
    return analyze_text_vocab(spark, data_dir).select("entry_id", "terms")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram and bigram term frequencies per definition, before any vocabulary size limit."""
    tables = Tables(spark, data_dir)
    return load_profile(tables, "vocab").term_counts(
        repartition_by_key(tables.entries, "entry_id"), "definition", ["entry_id"]
    )


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each definition's tokens per hash bucket."""
    tables = Tables(spark, data_dir)
    counts = load_profile(tables, "hashed").bucket_counts(
        _load_definitions(tables), "definition", ["entry_id"]
    )
    return counts.withColumnRenamed("feature", "bucket")
