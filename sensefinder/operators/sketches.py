"""Approximate term statistics from mergeable sketches, whose shuffle size does not grow with term cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.text import with_bigrams
from sensefinder.operators.distribution import repartition_if_few_files
from sensefinder.operators.profiles import VocabProfile

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks m items overcounts by less than 3 / m of all occurrences.
_OVERCOUNT_FACTOR = 3
_SKETCHES_PER_MERGE = 256


def estimate_distinct_terms_per_source(
    entries: DataFrame, profile: VocabProfile
) -> DataFrame:
    """Return the exact row count and approximate distinct token and term counts per source."""
    tokenized = profile.tokenize(
        repartition_if_few_files(entries, "entry_id"), "definition"
    )
    terms = tokenized.select(
        "source", F.posexplode_outer(with_bigrams("tokens")).alias("place", "term")
    )

    def approx_distinct_sql(expression: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expression}, {_REGISTER_BITS}))"

    source_counts = terms.groupBy("source").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS entries"),
        F.expr(approx_distinct_sql("IF(contains(term, ' '), NULL, term)")).alias(
            "distinct_tokens"
        ),
        F.expr(approx_distinct_sql("IF(contains(term, ' '), term, NULL)")).alias(
            "pairs"
        ),
    )
    return source_counts.selectExpr(
        "source",
        "entries",
        "distinct_tokens",
        "distinct_tokens + pairs AS distinct_terms",
    )


def estimate_frequent_terms(
    entries: DataFrame, profile: VocabProfile, inverse_support: int
) -> DataFrame:
    """Return ``term, estimated_count, total`` for all terms with at least ``1 / inverse_support`` of the total.

    Estimates never undercount and overcount by at most half that threshold, so no term below half the
    threshold is reported.
    """
    max_items_tracked = 2 * inverse_support * _OVERCOUNT_FACTOR
    occurrences = profile.occurrences(
        repartition_if_few_files(entries, "entry_id"), "definition"
    )
    merge_aggs = [
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(total) AS total"),
    ]
    partition_sketches = (
        occurrences.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS total"),
        )
    )
    merged = (
        partition_sketches.groupBy(F.expr(f"task DIV {_SKETCHES_PER_MERGE}"))
        .agg(*merge_aggs)
        .groupBy(F.lit(True))
        .agg(*merge_aggs)
    )
    top_terms_expr = f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (term, estimated_count)"
    return merged.selectExpr(top_terms_expr, "total").filter(
        f"estimated_count * {inverse_support} >= total"
    )
