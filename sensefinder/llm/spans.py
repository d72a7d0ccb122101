"""Removal of byte ranges from documents, the final step of both substring deduplication methods."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensefinder.llm.frames import select_with_outputs
from sensefinder.operators.distribution import repartition_if_few_files

RANGE_SCHEMA = "doc_id bigint, variant int, start int, end int"


def _utf8_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def select_document_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id, variant, text`` for rows with a non-null id and non-empty text, encoded as UTF-8 bytes.

    ``variant`` is a hash of the text that distinguishes different texts sharing an id.
    """
    texts = repartition_if_few_files(
        documents.select("doc_id", "text").filter("doc_id IS NOT NULL AND text <> ''"),
        "doc_id",
    )
    return texts.selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS variant", "binary(text) AS text"
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into ``doc_id, variant, spans``, sorted by start."""
    doc_window = Window.partitionBy("doc_id", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("reached", prev_max_end).withColumn(
        "opens", F.expr("start > coalesce(reached, -1)")
    )
    boundaries = flagged.groupBy("doc_id", "variant").agg(
        F.expr("sort_array(collect_list(IF(opens, start, NULL))) AS start"),
        F.expr(
            "sort_array(array_append(collect_list(IF(opens, reached, NULL)), max(end))) AS end"
        ),
    )
    return boundaries.select(
        "doc_id", "variant", F.arrays_zip("start", "end").alias("spans")
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans produced by :func:`merge_ranges` from ``text``, preserving all input rows and columns.

    Partial UTF-8 characters left at span boundaries are also dropped. Null text stays null.
    """
    return select_with_outputs(
        _join_spans(documents, spans),
        documents,
        text=_remaining_text(documents["text"], spans["spans"]),
    )


def remove_spans_with_stats(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans like :func:`remove_spans` and add four columns describing the removal.

    ``n_bytes`` is the original text size, ``removed_spans`` the ``start, end`` of each removed byte range,
    ``n_removed`` the total number of bytes removed, and ``kept_bytes`` the exact remaining bytes.
    """
    text = documents["text"]
    matched_spans = spans["spans"]
    removed_spans = F.coalesce(
        matched_spans, F.array().cast(spans.schema["spans"].dataType)
    )
    return select_with_outputs(
        _join_spans(documents, spans),
        documents,
        text=_remaining_text(text, matched_spans),
        n_bytes=F.length(_utf8_bytes(text)).cast("long"),
        n_removed=F.aggregate(
            removed_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=removed_spans,
        kept_bytes=_remaining_bytes(text, matched_spans),
    )


def _join_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    join_condition = (documents["doc_id"] == spans["doc_id"]) & (
        F.hash(documents["text"]) == spans["variant"]
    )
    return documents.join(spans.hint("shuffle_hash"), join_condition, "left")


def _remaining_bytes(text: Column, spans: Column) -> Column:
    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(pieces) for pieces in _iter_remaining_pieces(texts, span_lists)],
            pa.binary(),
        )

    return F.when(spans.isNull(), _utf8_bytes(text)).otherwise(
        remove_spans_udf(_affected_bytes(text, spans), spans)
    )


def _remaining_text(text: Column, spans: Column) -> Column:
    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        decoded = [
            "".join(piece.decode(errors="ignore") for piece in pieces)
            for pieces in _iter_remaining_pieces(texts, span_lists)
        ]
        return pa.array(decoded, pa.string())

    return F.when(spans.isNull(), text).otherwise(
        remove_spans_udf(_affected_bytes(text, spans), spans)
    )


def _affected_bytes(text: Column, spans: Column) -> Column:
    """Return the text's bytes only if it has spans to remove, to avoid serializing unaffected texts to Python."""
    return _utf8_bytes(F.when(spans.isNotNull(), text))


def _iter_remaining_pieces(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts, span_lists):
        data = text.as_py()
        boundaries = [
            0,
            *(
                offset
                for span in spans.as_py() or ()
                for offset in (span["start"], span["end"])
            ),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
