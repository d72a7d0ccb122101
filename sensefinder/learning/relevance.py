"""Predict the probability that an entry is relevant to a query, trained on human relevance judgments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.operators.distribution import broadcast_if_small
from sensefinder.operators.index import Index
from sensefinder.operators.ranking import with_prefix_sum
from sensefinder.operators.search import query_vectors
from sensefinder.operators.similarity import join_shared_features
from sensefinder.sources.store import VersionedFolder

# Model features for a query-entry pair, each aggregated over the terms they have in common.
FEATURE_EXPRESSIONS = {
    "similarity": "sum(weight * other_weight)",
    "root_similarity": "sqrt(sum(weight * other_weight))",
    "shared_terms": "ln(1 + count(*))",
    "entry_coverage": "sum(weight * weight)",
    "query_coverage": "sum(other_weight * other_weight)",
}

_PAIR_KEYS = ["query_id", "entry_id"]


def with_relevance_features(
    index: Index, queries: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add feature columns to distinct ``query_id, entry_id`` pairs. Only the referenced entries are vectorized."""
    referenced_entries = index.entries.join(
        broadcast_if_small(pairs.select("entry_id")), "entry_id", "left_semi"
    )
    postings = index.model.vectors(referenced_entries, "entry_id", "definition")
    shared_terms = join_shared_features(
        pairs.select(*_PAIR_KEYS),
        postings,
        "entry_id",
        query_vectors(index.model, queries).rows,
        "query_id",
    )
    features_df = shared_terms.groupBy(*_PAIR_KEYS).agg(
        *(F.expr(expr).alias(name) for name, expr in FEATURE_EXPRESSIONS.items())
    )
    return pairs.join(features_df, _PAIR_KEYS, "left").fillna(
        0.0, list(FEATURE_EXPRESSIONS)
    )


@dataclass(frozen=True)
class RelevanceModel:
    """Logistic regression on the relevance features. Falls back to the similarity if there is no training data."""

    stages: PipelineModel | None

    @classmethod
    def fit(
        cls, training_df: DataFrame, regularization: float = 0.02
    ) -> RelevanceModel:
        """Train on pairs with feature columns and a boolean ``relevant`` label."""
        if training_df.isEmpty():
            return cls(None)
        stages = [
            VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
            LogisticRegression(regParam=regularization, tol=1e-4),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                training_df.withColumn("label", F.expr("double(relevant)"))
            )
        )

    def save(self, target: VersionedFolder) -> None:
        """Publish the model in a format readable by ``PipelineModel.load``."""
        if self.stages is not None:
            with target.publish() as path:
                self.stages.save(path)

    def with_probability(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted relevance ``probability`` to pairs that have feature columns."""
        if self.stages is None:
            return pairs.withColumn("probability", F.expr("least(similarity, 1D)"))
        return self.stages.transform(pairs).select(
            *pairs.columns,
            (1 - vector_to_array(F.col("probability"))[0]).alias("probability"),
        )


def auc_report(pairs: DataFrame, *score_columns: str) -> DataFrame:
    """Return ``score, auc`` with the ROC AUC of each score column. Ties count as 0.5."""
    label_counts = (
        pairs.unpivot("relevant", list(score_columns), "score", "value")
        .groupBy("score", "value")
        .agg(
            F.expr("double(count_if(relevant)) AS good"),
            F.expr("count_if(NOT relevant) AS bad"),
        )
    )
    # The prefix sum does not reset between score columns, so subtract each one's starting offset.
    u_statistic = "sum(good * (below + bad / 2)) - sum(good) * min(below)"
    cumulative_counts = with_prefix_sum(
        label_counts, ["score", "value"], "bad", "below"
    )
    return cumulative_counts.groupBy("score").agg(
        F.expr(f"try_divide({u_statistic}, sum(good) * sum(bad)) AS auc")
    )
