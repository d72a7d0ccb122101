"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning (2012). The ratios are computed from all labelled rows, and the regression is
fitted on all of them by Spark's distributed solver. Only n-grams that are significantly more frequent in
toxic texts are used as features.

Feature values of long texts are scaled down, which on its own would let harmless text dilute an insult. A text
therefore gets the maximum score over the full text and its overlapping windows, which are not length-normalised.
Every window of a clean text is also clean, so the one that naive Bayes rates most toxic is added as a hard negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sensefinder.llm.arrays import (
    bounded_slices,
    lists,
    concat_ranges,
    find_equal_runs,
    slice_batches,
)
from sensefinder.llm.char_ngrams import CharNgrams, count_features_by_label
from sensefinder.llm.frames import join_labels, phases, sanitize_text
from sensefinder.sources.workspace import materialize_as_table

DEFAULT_NGRAMS = CharNgrams(orders=(3, 4, 5, 6, 7, 8), bits=22)

# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83

# Total pseudo-count added to an n-gram's two class counts, split in proportion to each class's share of n-grams.
_SMOOTHING_DOC_COUNT = 2

# Long texts match features by chance, so above this n-gram count values are divided by the fourth root of the
# text's count relative to it.
_TYPICAL_NGRAM_COUNT = 2000

# Window size in characters, giving roughly _TYPICAL_NGRAM_COUNT n-grams. Consecutive windows overlap by half.
_WINDOW_SIZE = 600


@dataclass(frozen=True)
class ScaledNgrams:
    """The selected ``features`` of ``ngrams``, in ascending order, and their log-count ratios."""

    ngrams: CharNgrams
    features: np.ndarray
    ratios: np.ndarray

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of a batch as rows, columns and values. An n-gram counts once per text."""
        counts = self.ngrams.count(texts)
        length_scale = (
            np.maximum(
                np.bincount(counts.rows, minlength=len(texts)) / _TYPICAL_NGRAM_COUNT, 1
            )
            ** -0.25
        )
        is_selected = np.isin(counts.features, self.features, kind="table")
        rows = counts.rows[is_selected]
        columns = np.searchsorted(self.features, counts.features[is_selected])
        return rows, columns, self.ratios[columns] * length_scale[rows]

    def strongest_windows(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of each text's highest-margin window, ignoring windows without features."""
        rows, positions, matched_features = self.ngrams.find(texts, self.features)
        windows_per_text = positions.max(initial=0) // (_WINDOW_SIZE // 2) + 2
        half_windows = positions // (_WINDOW_SIZE // 2)
        keys = (rows * windows_per_text + half_windows) * len(
            self.features
        ) + np.searchsorted(self.features, matched_features)
        keys = np.sort(np.append(keys, keys + len(self.features)))
        windows, columns = np.divmod(keys[find_equal_runs(keys)[0]], len(self.features))
        starts, lengths = find_equal_runs(windows)
        text_ids = windows[starts] // windows_per_text
        margins = np.add.reduceat((self.ratios * weights)[columns], starts)
        best = np.lexsort((-margins, text_ids))[find_equal_runs(text_ids)[0]]
        best_columns = columns[concat_ranges(starts[best], lengths[best])]
        return (
            np.repeat(text_ids[best], lengths[best]),
            best_columns,
            self.ratios[best_columns],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model: one weight per scaled n-gram, and an intercept."""

    scaled: ScaledNgrams
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1: the maximum over the full text and its most toxic window."""
        rows, columns, values = self.scaled(texts)
        text_margins = np.bincount(rows, values * self.weights[columns], len(texts))
        rows, columns, values = self.scaled.strongest_windows(texts, self.weights)
        margins = self.intercept + np.maximum(
            text_margins, np.bincount(rows, values * self.weights[columns], len(texts))
        )
        return (1 + np.tanh(margins / 2)) / 2


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    ngrams: CharNgrams = DEFAULT_NGRAMS,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train on every ``doc_id, text`` row that has a matching ``doc_id, label`` row; label 1 is toxic.

    The model uses every significant n-gram, up to the hash space of ``ngrams``. ``penalty`` is the L2 regularisation
    strength relative to the summed loss. Null ids and labels are skipped, conflicting labels are resolved by majority
    vote, duplicate texts count once, and extra columns are ignored. If no n-gram is significant, the model predicts
    the fraction of toxic examples for every text, or 0 if there were no examples.
    """
    with phases(documents.sparkSession):
        examples = materialize_as_table(join_labels(documents, labels).distinct())
        num_examples, num_toxic = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        scaled = _compute_log_count_ratios(examples, ngrams)
        if not len(scaled.features):
            with np.errstate(divide="ignore"):
                return ToxicityModel(
                    scaled,
                    np.empty(0),
                    2 * np.arctanh(2 * num_toxic / max(num_examples, 1) - 1),
                )
        vectors = materialize_as_table(_build_feature_vectors(examples, scaled))
        lr_model = LogisticRegression(
            regParam=penalty / num_examples, standardization=False, tol=1e-4
        ).fit(vectors)
        return ToxicityModel(
            scaled, lr_model.coefficients.toArray(), lr_model.intercept
        )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text, or any part of it, is toxic. Null is scored as the empty string."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.probabilities(texts[rows]) for rows in bounded_slices(texts)]
            )
        )

    return probability(sanitize_text(text))


def _compute_log_count_ratios(examples: DataFrame, ngrams: CharNgrams) -> ScaledNgrams:
    totals = count_features_by_label(examples, ngrams, once_per_text=True)
    counts = materialize_as_table(
        totals.groupBy("feature").agg(
            F.expr("sum(total * label) AS toxic"), F.expr("sum(total) AS texts")
        )
    )
    toxic_share = counts.selectExpr("sum(toxic) / sum(texts)").first()[0]
    if toxic_share in (None, 0, 1):
        return ScaledNgrams(ngrams, np.empty(0, np.int64), np.empty(0))

    doc_freq = F.col("texts")
    classes = [
        (F.col("toxic"), toxic_share),
        (doc_freq - F.col("toxic"), 1 - toxic_share),
    ]
    toxic_rate, clean_rate = (
        count / share + _SMOOTHING_DOC_COUNT for count, share in classes
    )
    g_statistic = 2 * sum(
        count * F.log(F.greatest(count, F.lit(1)) / (doc_freq * share))
        for count, share in classes
    )
    feature_stats = counts.select(
        "feature",
        F.log(toxic_rate / clean_rate).alias("ratio"),
        g_statistic.alias("evidence"),
    )
    significant = feature_stats.where(
        f"ratio > 0 AND evidence >= {_SIGNIFICANCE_THRESHOLD}"
    )
    selected = significant.toArrow().sort_by("feature")
    return ScaledNgrams(
        ngrams, selected["feature"].to_numpy(), selected["ratio"].to_numpy()
    )


def _build_feature_vectors(examples: DataFrame, scaled: ScaledNgrams) -> DataFrame:
    """Return ``features, label`` for every text, plus the top-scoring window of each clean text longer than a window."""
    vector_type = to_arrow_type(VectorUDT())

    def to_record_batch(
        labels: pa.Array, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        # Sparse vectors have type 0 in Spark's encoding.
        lengths = np.bincount(rows, minlength=len(labels))
        type_codes = np.zeros(len(labels), np.int8)
        sizes = np.full(len(labels), len(scaled.features), np.int32)
        arrays = [
            type_codes,
            sizes,
            lists(columns.astype(np.int32), lengths),
            lists(values, lengths),
        ]
        vectors = pa.StructArray.from_arrays(
            arrays, [field.name for field in vector_type]
        ).cast(vector_type)
        return pa.record_batch({"features": vectors, "label": labels})

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield to_record_batch(batch["label"], *scaled(batch["text"]))
            is_long = pc.greater(pc.utf8_length(batch["text"]), _WINDOW_SIZE)
            if len(
                clean := batch.filter(pc.and_(is_long, pc.equal(batch["label"], 0)))
            ):
                yield to_record_batch(
                    clean["label"],
                    *scaled.strongest_windows(
                        clean["text"], np.ones_like(scaled.ratios)
                    ),
                )

    return examples.mapInArrow(
        vectorise, StructType().add("features", VectorUDT()).add("label", "integer")
    )
