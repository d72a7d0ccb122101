"""Turn raw documents into packed training data: filter, deduplicate, decontaminate and pack.

    spark-submit corpus_pipeline.py <input directory> <output directory>

The input directory contains ``documents``, ``labels`` and ``benchmark``, described in :mod:`sensefinder.llm.queries`.
Each stage takes ``(spark, docs, sf_dir)``. All stages but the last return exactly their input columns, regardless of
column names. Every stage processes texts without truncation and returns no rows for an empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder import build_session
from sensefinder.llm import queries
from sensefinder.llm.decontamination import drop_contaminated
from sensefinder.llm.frames import phases
from sensefinder.llm.jaccard_join import drop_near_duplicates
from sensefinder.llm.packing import pack_documents, build_training_sequences
from sensefinder.llm.quality import fit_quality_model, quality_score
from sensefinder.llm.spans import remove_spans
from sensefinder.llm.suffix_dedup import find_repeated_spans


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept.

    The score depends only on the text, so duplicate rows and rows with a null id are treated like any other.
    Null and blank texts are scored as the empty string, so they are all kept or all dropped, depending on the labels.
    """
    model = fit_quality_model(
        docs,
        queries.read_training_labels(spark, sf_dir, "quality", queries.QUALITY_HOLDOUT),
    )
    return docs.filter(quality_score(model) >= queries.DECISION_THRESHOLD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Null and blank texts are never considered duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_duplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and update ``n_chars``.

    Every row is kept, even if its text becomes empty. Null texts remain null, duplicate rows get the same edits,
    and rows with a null id are unchanged.
    """
    deduplicated_df = remove_spans(docs, find_repeated_spans(docs))
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item.

    Each row is checked independently, including duplicates and rows with a null id. Null and blank texts are kept.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids and pack them into 2,048-token sequences.

    A null or empty text yields only the separator. Duplicate rows and rows with a null id are packed like any other.
    """
    return queries.summarize_pieces(
        pack_documents(docs, queries.load_default_tokenizer(), queries.SEPARATOR_ID),
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("suffix_array_dedup", remove_duplicate_substrings),
    ("benchmark_decontamination", decontaminate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized in the shared directory. Only the final output is retained after the run.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, sf_dir, "documents")
    with phases(spark) as materialize_result:
        for stage in intermediate_stages:
            with phases(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Write the training sequences of a folder of tables."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that completes the last sequence"
    )
    args = parser.parse_args()
    build_training_sequences(
        run(build_session(), args.tables), args.pad_id
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
