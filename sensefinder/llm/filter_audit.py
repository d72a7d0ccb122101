"""Measure the overlap between document filters and attribute removed rows to each filter under every ordering.

The counts depend only on a document's *mask*, a bitmask of the filters it fails. The corpus is therefore scanned once
and aggregated into one *cell* per part and mask (32 masks for five filters). The rest uses higher-order functions:

1. ``transform`` maps each cell over the array of all filter orders, a literal that is broadcast with the plan.
2. ``aggregate`` folds over the steps of one order, producing a struct of weighted counts per step.
3. ``zip_with`` sums the arrays of a part's cells element-wise (600 structs each for five filters).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.frames import sanitize_text
from sensefinder.operators.distribution import lookup_join, repartition_if_few_files
from sensefinder.sources.workspace import materialize_as_table

# With n filters, a part's cells hold 2^n * n! * n structs, all summed in a single task.
MAX_FILTERS = 6

_MIN_WORDS = 100
_MIN_DISTINCT_PERCENT = 80
_MAX_UPPERCASE_PERCENT = 10
_SYMBOL_PATTERN = "[#$%&*|]"


def flag_quality_issues(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and a ``faults`` struct of five flags for each ``doc_id, text`` row.

    ``short``       fewer than 100 words, split on ASCII whitespace
    ``repetitive``  fewer than 80% of the words are distinct (case-sensitive)
    ``shouting``    more than 10% of the code points are A-Z
    ``symbols``     contains any of ``# $ % & * |``
    ``copy``        exact duplicate of the text of a row with a smaller id

    Null text is treated as empty, and text is never truncated. Rows with the same id and text are not duplicates of
    each other, and rows with a null id are excluded from duplicate detection. Other columns are ignored, and empty
    input gives an empty result.
    """
    texts = repartition_if_few_files(documents, "doc_id").select(
        F.struct("doc_id", *passthrough_cols).alias("row"),
        sanitize_text().alias("text"),
    )
    flagged = materialize_as_table(
        texts.withColumn(
            "words", F.regexp_extract_all("text", F.lit(r"\S+"), 0)
        ).selectExpr(
            "row",
            "unhex(sha2(text, 256)) AS digest",
            f"size(words) < {_MIN_WORDS} AS short",
            f"100L * size(array_distinct(words)) < {_MIN_DISTINCT_PERCENT}L * size(words) AS repetitive",
            f"100L * length(regexp_replace(text, '[^A-Z]+', '')) > {_MAX_UPPERCASE_PERCENT}L * length(text)"
            " AS shouting",
            f"text RLIKE '{_SYMBOL_PATTERN}' AS symbols",
        )
    )
    id_ranges = flagged.groupBy("digest").agg(
        F.expr("min(row.doc_id) AS original"), F.expr("max(row.doc_id) AS latest")
    )
    duplicate_digests = materialize_as_table(
        id_ranges.filter("original < latest").drop("latest")
    )
    return lookup_join(flagged, duplicate_digests, ["digest"], "left").selectExpr(
        "row.*",
        "struct(short, repetitive, shouting, symbols, (original < row.doc_id) IS TRUE AS copy) AS faults",
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps a single letter to the filter's failure condition. A filter order is a string of these letters.

    ``kept``          rows remaining after the step
    ``removed``       rows removed by the step
    ``redundant``     rows that fail the step's ``filter`` but were removed earlier
    ``unique_fails``  rows that fail only that filter
    each of ``losses``  rows removed by the step that also satisfy this condition
    ``shapley``       the filter's ``removed`` summed over all orders: its Shapley value times the number of orders

    A null condition is treated as false, and a null part becomes the empty string. Duplicate rows are all counted.
    Only the given expressions are evaluated, so input column names do not matter. Empty input gives an empty result.
    """
    letters, losses = "".join(filters), losses or {}
    if not (len(letters) == len(filters) <= MAX_FILTERS and letters.isalpha()):
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters by one letter each, not {list(filters)}"
        )
    mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(filters.values())
    )
    weights = F.struct(
        F.count("*").alias("removed"),
        *(F.count_if(condition).alias(name) for name, condition in losses.items()),
    )
    cells = df.groupBy(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")
    )
    cell_steps = cells.agg(weights.alias("weights")).select(
        "part", _cell_step_counts(letters, list(losses)).alias("steps")
    )

    count_cols = ["kept", "removed", "redundant", "unique_fails", *losses]
    part_totals = (
        cell_steps.groupBy("part")
        .agg(F.collect_list("steps").alias("cells"))
        .select("part", _sum_step_counts(count_cols))
    )
    removed_by_filter = F.array(
        *(_total_removed_by_filter(letter) for letter in letters)
    ).alias("credits")
    steps = part_totals.select("part", "steps", removed_by_filter).select(
        "part", "credits", F.inline("steps")
    )
    shapley = F.element_at("credits", F.position("filter", F.lit(letters))).alias(
        "shapley"
    )
    return steps.select("part", "filter_order", "step", *count_cols, shapley, "filter")


def _cell_step_counts(letters: str, loss_cols: Sequence[str]) -> Column:
    """Compute a cell's contribution to each step of each filter order from its ``mask`` and ``weights``."""
    mask, weights = F.col("mask"), F.col("weights")
    orders = F.split(F.lit(" ".join(map("".join, permutations(letters)))), " ")

    def weight_if(condition: Column, weight_field: str = "removed") -> Column:
        return F.when(condition, weights[weight_field]).otherwise(0)

    def apply_order(order: Column) -> Column:
        def apply_step(acc: Column, step: Column) -> Column:
            letter = F.substr(order, step, F.lit(1))
            bit = F.call_function(
                "shiftleft", F.lit(1), F.position(letter, F.lit(letters)) - 1
            )
            retained = acc["alive"]
            fails = mask.bitwiseAND(bit) != 0
            step_counts = F.struct(
                order.alias("filter_order"),
                step.alias("step"),
                letter.alias("filter"),
                weight_if(retained & ~fails).alias("kept"),
                weight_if(~retained & fails).alias("redundant"),
                weight_if(mask == bit).alias("unique_fails"),
                *(
                    weight_if(retained & fails, name).alias(name)
                    for name in ["removed", *loss_cols]
                ),
            )
            return F.struct(
                (retained & ~fails).alias("alive"),
                F.array_append(acc["steps"], step_counts).alias("steps"),
            )

        counts_ddl = ", ".join(
            f"`{name}` bigint"
            for name in ["kept", "redundant", "unique_fails", "removed", *loss_cols]
        )
        empty_steps = F.array().cast(
            f"array<struct<filter_order string, step int, filter string, {counts_ddl}>>"
        )
        initial = F.struct(F.lit(True).alias("alive"), empty_steps.alias("steps"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(len(letters))),
            initial,
            apply_step,
            lambda acc: acc["steps"],
        )

    return F.flatten(F.transform(orders, apply_order))


def _sum_step_counts(count_cols: Sequence[str]) -> Column:
    """Merge the arrays in ``cells`` into a single ``steps`` array by summing ``count_cols`` element-wise."""

    def add_counts(left: Column, right: Column) -> Column:
        key_fields = (
            left[name].alias(name) for name in ("filter_order", "step", "filter")
        )
        return F.struct(
            *key_fields,
            *((left[name] + right[name]).alias(name) for name in count_cols),
        )

    def reset_counts(step: Column) -> Column:
        key_fields = (
            step[name].alias(name) for name in ("filter_order", "step", "filter")
        )
        return F.struct(
            *key_fields, *(F.lit(0).cast("long").alias(name) for name in count_cols)
        )

    zeros = F.transform(F.col("cells")[0], reset_counts)
    return F.aggregate(
        "cells", zeros, lambda acc, cell: F.zip_with(acc, cell, add_counts)
    ).alias("steps")


def _total_removed_by_filter(letter: str) -> Column:
    """Sum the rows removed by one filter across all ``steps``."""
    filter_steps = F.filter("steps", lambda step: step["filter"] == letter)
    return F.aggregate(
        filter_steps, F.lit(0).cast("long"), lambda acc, step: acc + step["removed"]
    )
