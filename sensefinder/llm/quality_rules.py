"""Unsupervised quality rules: two fixed thresholds, followed by outlier detection within peer groups.

A document's statistics are transformed into a feature vector that is roughly normal for ordinary text. Its *peers*
are the documents with the same language and source. Their mean and covariance are estimated robustly
(:mod:`sensefinder.llm.robust_covariance`), and a document with an improbably large Mahalanobis distance is rejected.
Traits that are typical of a source, such as symbols in a programming forum, are therefore not penalised there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.frames import phases, sanitize_text
from sensefinder.llm.robust_covariance import (
    MinCovDetSearch,
    chi_square_quantile,
    fit_group_covariances,
)
from sensefinder.llm.text_statistics import STATISTIC_NAMES, text_statistics
from sensefinder.operators.distribution import lookup_join, repartition_if_few_files
from sensefinder.sources.workspace import materialize_as_table

_TOO_SHORT_SQL = "n_words < 50"
_BASE_FAILED_SQL = f"{_TOO_SHORT_SQL} OR 100 * n_repeat_words > 50 * n_words"

# Each feature's SQL expression and scale, a difference too small to indicate quality. The estimated spread is
# floored at this scale, so a near-constant statistic does not turn tiny deviations into outliers.
OUTLIER_FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.03),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.03),
    "punctuation": ("asin(sqrt(n_marks / word_chars))", 0.03),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.15),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", 0.15),
}

# A document's peer groups, from most to least specific: language and source, language, whole corpus.
_PEER_GROUPS_SQL = "transform(sequence(2, 0), size -> to_json(slice(origin, 1, size)))"


def apply_quality_rules(
    documents: DataFrame,
    false_alarm_rate: float = 1e-9,
    support: float = 0.7,
    min_peers: int = 50,
) -> DataFrame:
    """Apply the base rules and outlier detection to every ``doc_id, text, lang, source`` row.

    Returns ``doc_id``, the counts from :func:`~sensefinder.llm.text_statistics.text_statistics`, and:

    ``base_failed``  under 50 words, or over half of the words in repeated trigrams
    ``kept``         not ``base_failed`` and not an outlier
    ``distance``     the Mahalanobis distance from the peer group; null if ``base_failed`` or there is no group
    ``peers``        the peer group's language and source, as a JSON array
    ``cause``        null if kept, ``too_short`` or ``repetitive`` under the base rules, and otherwise the feature in
                     ``OUTLIER_FEATURES`` that contributes most to the distance

    Normally distributed data would be rejected at ``false_alarm_rate``; real data has heavier tails, hence the tiny
    default. The estimates tolerate a contamination rate of up to ``1 - support``. They use only texts that pass the
    base rules, and duplicate texts count once. A language and source with fewer than ``min_peers`` peers falls back
    to the language, and then to the whole corpus; if that is also too small, only the base rules apply.

    A null text has no words, and long texts are never truncated. A null language or source is a distinct group value.
    Every row is returned, including duplicates and rows with a null id, and identical texts with the same language
    and source get identical results. Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < false_alarm_rate < 1:
        raise ValueError(
            f"the false alarm rate must be in (0, 1), not {false_alarm_rate}"
        )
    search = MinCovDetSearch(len(OUTLIER_FEATURES), support)
    max_squared_distance = chi_square_quantile(
        1 - false_alarm_rate, len(OUTLIER_FEATURES)
    )
    with phases(documents.sparkSession) as materialize_result:
        features_df = _with_feature_vectors(
            materialize_as_table(_compute_text_statistics(documents))
        )
        peers = features_df.filter("NOT base_failed").selectExpr(
            f"explode({_PEER_GROUPS_SQL}) AS group", "digest AS key", "point"
        )
        estimates = _most_specific_estimates(
            features_df, fit_group_covariances(peers.distinct(), search, min_peers)
        )
        joined_df = lookup_join(features_df, estimates, ["origin"], "left")
        is_outlier_sql = f"squared > {max_squared_distance}D"
        return materialize_result(
            joined_df.withColumn(
                "squared", F.expr(search.squared_distance())
            ).selectExpr(
                "doc_id",
                *STATISTIC_NAMES,
                "base_failed",
                f"NOT base_failed AND ({is_outlier_sql}) IS NOT TRUE AS kept",
                "sqrt(squared) AS distance",
                "group AS peers",
                f"{_failure_reason_sql(is_outlier_sql, search)} AS cause",
            )
        )


def _failure_reason_sql(is_outlier_sql: str, search: MinCovDetSearch) -> str:
    feature_names_sql = f"array({', '.join(map(repr, OUTLIER_FEATURES))})"
    top_feature_sql = f"array_max(zip_with({search.contributions()}, {feature_names_sql}, (part, name) -> struct(part, name))).name"
    base_cases_sql = (
        f"WHEN {_TOO_SHORT_SQL} THEN 'too_short' WHEN base_failed THEN 'repetitive'"
    )
    return f"CASE {base_cases_sql} WHEN {is_outlier_sql} THEN {top_feature_sql} END"


def _compute_text_statistics(documents: DataFrame) -> DataFrame:
    origin = F.expr("array(string(lang), string(source)) AS origin")
    texts = repartition_if_few_files(
        documents.select("doc_id", origin, "text"), "doc_id"
    )
    stats_df = texts.withColumns(
        {"digest": F.xxhash64(sanitize_text()), "counts": text_statistics()}
    )
    return stats_df.select("doc_id", "origin", "digest", "counts.*")


def _with_feature_vectors(stats_df: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"{expression} / {scale}D" for expression, scale in OUTLIER_FEATURES.values()
    )
    flagged_df = stats_df.withColumn("base_failed", F.expr(_BASE_FAILED_SQL))
    return flagged_df.withColumn(
        "point", F.expr(f"IF(base_failed, NULL, array({features_sql}))")
    )


def _most_specific_estimates(features_df: DataFrame, estimates: DataFrame) -> DataFrame:
    """For each ``origin``, return the estimate of the most specific peer group that has one."""
    peer_groups = (
        features_df.select("origin")
        .distinct()
        .selectExpr("origin", f"posexplode({_PEER_GROUPS_SQL}) AS (width, group)")
    )
    most_specific = F.min_by(F.struct(*estimates.columns), "width").alias("closest")
    origin_estimates = (
        lookup_join(peer_groups, estimates, ["group"])
        .groupBy("origin")
        .agg(most_specific)
    )
    return materialize_as_table(origin_estimates.select("origin", "closest.*"))
