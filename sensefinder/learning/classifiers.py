"""Naive Bayes classification of an entry's part of speech or subject from its definition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.text import lower_letters
from sensefinder.sources.store import VersionedFolder

MAX_LABELS = 1000
HASH_BUCKETS = 2**16
HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return true for the 20% of ids held out from training for evaluation."""
    return F.expr(f"{id_column} % {HOLDOUT_MODULUS} = 0")


def with_grammar_tokens(entries: DataFrame) -> DataFrame:
    """Add part-of-speech features as ``tokens``: all words, even short ones, and the definition's leading n-grams."""
    tokenized_df = entries.withColumn(
        "tokens", F.regexp_extract_all(lower_letters("definition"), F.lit("[a-z]+"), 0)
    )
    prefix_ngrams = "transform(sequence(1, 3), length -> concat(length, ':', array_join(slice(tokens, 1, length), ' ')))"
    return tokenized_df.withColumn("tokens", F.expr(f"concat(tokens, {prefix_ngrams})"))


@dataclass(frozen=True)
class TokenClassifier:
    """Predicts one of ``labels`` from ``tokens``. With no training rows, it has no labels and ``stages`` is None."""

    labels: list[str]
    stages: PipelineModel | None

    @classmethod
    def fit(
        cls, training_df: DataFrame, label_column: str, smoothing: float = 0.1
    ) -> TokenClassifier:
        """Train on rows with ``tokens`` and a non-null label, using a single aggregation."""
        labels = sorted(
            row[0]
            for row in training_df.select(label_column).distinct().take(MAX_LABELS + 1)
        )
        if len(labels) > MAX_LABELS:
            raise ValueError(
                f"{label_column} has over {MAX_LABELS} values, too many for a class label"
            )
        if not labels:
            return cls([], None)
        hashing_tf = HashingTF(
            numFeatures=HASH_BUCKETS, inputCol="tokens", outputCol="features"
        )
        indexed_df = training_df.select(
            "tokens",
            (F.array_position(F.lit(labels), F.col(label_column)) - 1.0).alias("label"),
        )
        nb_model = NaiveBayes(smoothing=smoothing).fit(hashing_tf.transform(indexed_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=labels
        )
        return cls(labels, PipelineModel([hashing_tf, nb_model, label_decoder]))

    def save(self, target: VersionedFolder) -> None:
        """Publish the model in a format readable by ``PipelineModel.load``."""
        if self.stages is not None:
            with target.publish() as path:
                self.stages.save(path)

    def with_guesses(self, df: DataFrame, top_k: int) -> DataFrame:
        """Add ``guesses``: up to ``top_k`` predictions as ``probability, label`` structs, most probable first."""
        if self.stages is None:
            return df.withColumn(
                "guesses",
                F.array().cast("array<struct<probability: double, label: string>>"),
            )
        # Round down so that floating-point error cannot push the sum of a row's probabilities above 1.
        probabilities = F.transform(
            vector_to_array(F.col("probability")),
            lambda p: F.floor(p * 2.0**40) / 2.0**40,
        )
        predictions = F.arrays_zip(
            probabilities.alias("probability"), F.lit(self.labels).alias("label")
        )
        return self.stages.transform(df).select(
            *df.columns,
            F.slice(F.sort_array(predictions, False), 1, top_k).alias("guesses"),
        )


def accuracy_report(
    predictions_df: DataFrame, label_column: str, predicted_column: str
) -> DataFrame:
    """Return a single row with the number of evaluated rows (``tested``) and their ``accuracy``."""
    return predictions_df.selectExpr(
        "count(*) AS tested",
        f"avg(double({label_column} <=> {predicted_column})) AS accuracy",
    )
