"""End-to-end jobs for each operator. Each job takes a SparkSession and a directory of ``<table>.parquet`` inputs.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.llm.collocations import mine_collocations
from sensefinder.llm.decontamination import mark_contamination
from sensefinder.llm.embedding_dedup import find_near_duplicate_vectors
from sensefinder.llm.filter_audit import audit_filters, flag_quality_issues
from sensefinder.llm.html_extraction import extract_main_text
from sensefinder.llm.jaccard_join import jaccard_join
from sensefinder.llm.language import fit_language_model, identify_languages
from sensefinder.llm.packing import pack_documents
from sensefinder.llm.quality import fit_quality_model, quality_score
from sensefinder.llm.quality_rules import apply_quality_rules
from sensefinder.llm.sentence_dedup import remove_repeated_sentences
from sensefinder.llm.suffix_dedup import remove_repeated_strings
from sensefinder.llm.tokenization import BatchTokenizer
from sensefinder.llm.toxicity import fit_toxicity, toxicity_score
from sensefinder.operators.distribution import lookup_join, repartition_if_few_files
from sensefinder.sources.workspace import materialize_as_table

# Scores at or above this threshold are classified as label 1.
DECISION_THRESHOLD = 0.3

VOCABULARY_FILE = "byte_bpe_50k.json"
SEPARATOR_ID = 1

# Maps each letter used in a filter ordering to the quality issue it checks.
AUDITED_FILTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbols",
    "E": "copy",
}


@dataclass(frozen=True)
class Holdout:
    """Deterministic evaluation split: a row is held out if ``crc32(string(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether a row is held out. Rows with a null id are in neither the holdout nor the training set."""
        return (
            (F.crc32(F.col("doc_id").cast("string")) % self.folds)
            .eqNullSafe(self.remainder)
            .alias("held_out")
        )

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training split."""
        return df.filter(F.col("doc_id").isNotNull() & ~self.held_out())


LANGUAGE_HOLDOUT = Holdout(folds=5, remainder=0)
QUALITY_HOLDOUT = Holdout(folds=5, remainder=0)
TOXICITY_HOLDOUT = Holdout(folds=4, remainder=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, column: str, holdout: Holdout
) -> DataFrame:
    """Read one column of ``labels`` as ``doc_id, label``, excluding held-out rows."""
    return holdout.training_rows(read_table(spark, data_dir, "labels")).select(
        "doc_id", F.col(column).alias("label")
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BatchTokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BatchTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def summarize_pieces(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each piece's position in its document and its sequence, with a CRC-32 checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _with_predictions(
    documents: DataFrame, holdout: Holdout, score: Column
) -> DataFrame:
    scored = repartition_if_few_files(documents, "doc_id").select(
        "doc_id", holdout.held_out(), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _removal_count_columns() -> list[Column | str]:
    return [
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
    ]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` column of an 80% split."""
    model = fit_language_model(
        LANGUAGE_HOLDOUT.training_rows(read_table(spark, data_dir, "documents"))
    )
    predictions = identify_languages(
        repartition_if_few_files(_read_texts(spark, data_dir), "doc_id"), model
    )
    return predictions.select(
        "doc_id", LANGUAGE_HOLDOUT.held_out(), "lang_pred", "score"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and the remainder's SHA-256."""
    deduplicated = remove_repeated_strings(_read_texts(spark, data_dir))
    return deduplicated.select(
        *_removal_count_columns(), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans, returning each document's removal counts and remaining text."""
    return remove_repeated_sentences(_read_texts(spark, data_dir)).select(
        *_removal_count_columns(), "text"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the overlapping items."""
    return mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and summarize the resulting pieces."""
    pieces = pack_documents(
        _read_texts(spark, data_dir),
        load_default_tokenizer(tokenizer_dir),
        SEPARATOR_ID,
    )
    return summarize_pieces(pieces, "curve_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    documents = _read_texts(spark, data_dir)
    model = fit_toxicity(
        documents, read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return _with_predictions(documents, TOXICITY_HOLDOUT, toxicity_score(model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    documents = _read_texts(spark, data_dir)
    model = fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )
    return _with_predictions(documents, QUALITY_HOLDOUT, quality_score(model))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree, at Jaccard similarity 0.8 over five-word shingles."""
    return jaccard_join(_read_texts(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and degree, at cosine similarity 0.93 within its label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per language, the documents that each of five filters removes in each of the 120 filter orderings.

    Good and toxic documents are also counted separately. A document with multiple label rows is good, or toxic,
    if any of those rows marks it as such.
    """
    label_aggs = [F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")]
    labels = materialize_as_table(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    flagged = lookup_join(
        flag_quality_issues(read_table(spark, data_dir, "documents"), "lang"),
        labels,
        ["doc_id"],
        "left",
    )
    filters = {
        letter: F.col("faults")[issue] for letter, issue in AUDITED_FILTERS.items()
    }
    return audit_filters(
        flagged,
        filters,
        F.col("lang"),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its base-rule and outlier check results, and any rejection reason."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance", "cause"
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
