"""A quality classifier: Gaussian-kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed-width dot product. Fitting
therefore reduces to one set of normal equations, summed per partition over all labelled rows. Calibration
uses each row's leave-one-out score, so it reflects out-of-sample error.
"""

from __future__ import annotations

import math
import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.arrays import MAX_SLICE_ROWS, bounded_slices, lists, slice_batches
from sensefinder.llm.frames import join_labels, phases, sanitize_text
from sensefinder.sources.workspace import materialize_as_table

# Unicode category groups: uppercase letters, other letters, digits, punctuation, symbols, and whitespace or controls.
_UNICODE_CATEGORY_GROUPS = (
    ("Lu", "Lt"),
    ("L", "M"),
    ("N",),
    ("P",),
    ("S",),
    ("Z", "C"),
)
_PROSE_PUNCTUATION = ".,;:'\""
_NUM_STATISTICS = len(_UNICODE_CATEGORY_GROUPS) + 10

# Statistics are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 5

# For calibration, scores are clipped to this range and grouped into bins of this width.
_BIN_WIDTH = 1 / 512
_SCORE_RANGE = (-1.0, 2.0)


def _character_shares(text: str) -> list[float]:
    counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    ratios = [0.0] * len(_UNICODE_CATEGORY_GROUPS)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))
        group_idx = next(
            i
            for i, prefixes in enumerate(_UNICODE_CATEGORY_GROUPS)
            if category.startswith(prefixes)
        )
        ratios[group_idx] += int(counts[code_point]) / len(text)
    return ratios


def document_statistics(text: str) -> list[float]:
    """Compute the classifier's inputs for a text: character class ratios, repetition ratios and lengths."""
    words, lines = text.split(), text.split("\n")
    if not words:
        return [0.0] * _NUM_STATISTICS
    word_counts = Counter(words)
    ratios = [
        *_character_shares(text),
        sum(map(text.count, _PROSE_PUNCTUATION)) / len(text),
        1 - sum(map(str.isalpha, words)) / len(words),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        1
        - sum(line.rstrip().endswith((".", "?", "!", '"')) for line in lines)
        / len(lines),
    ]
    lengths = [len(words), len(text) / len(words), len(words) / len(lines)]
    return [*map(math.sqrt, ratios), *map(math.log1p, lengths)]


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([document_statistics(text) for text in texts.to_pylist()])


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of standardised statistics, whose dot products approximate a Gaussian kernel."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stddevs: np.ndarray,
        size: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        """Sample ``size`` random features for the kernel ``exp(-distance ** 2 / (2 * bandwidth ** 2))``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(scale=1 / bandwidth, size=(len(means), size))
        return cls(
            means,
            np.where(stddevs > 1e-9, stddevs, 1),
            frequencies,
            rng.uniform(0, 2 * np.pi, size),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, followed by a constant 1 for the intercept."""
        z_scores = ((statistics - self.means) / self.deviations).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        features = np.cos(z_scores @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on Fourier features, and the isotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a slice."""
        scores = self.features(_statistics_matrix(texts)) @ self.weights
        return np.interp(scores, self.curve_scores, self.curve_probabilities)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    size: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``doc_id, text`` rows joined to ``doc_id, label`` rows. Label 1 means high quality.

    ``size`` is the number of Fourier features, and ``bandwidth`` is the kernel width in standard deviations.
    Null ids and labels are ignored, conflicting labels are resolved by majority vote, and duplicate documents are
    counted each time. Extra columns are ignored. With no labels, as with empty input, the model scores every text 0.5.
    """
    with phases(documents.sparkSession):
        examples = materialize_as_table(
            join_labels(documents, labels).mapInArrow(
                _compute_statistics_batches, "statistics array<double>, label int"
            )
        )
        feature_map = FourierFeatures.draw(
            *_means_and_stddevs(examples), size, bandwidth, seed
        )
        gram, rhs = _normal_equations(examples, feature_map)
        inverse = _ridge_inverse(gram, ridge)
        weights = inverse @ rhs
        return QualityModel(
            feature_map,
            weights,
            *fit_isotonic_curve(
                _leave_one_out_bins(examples, feature_map, weights, inverse)
            ),
        )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. A null text is scored as an empty string."""

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.probabilities(texts[rows]) for rows in bounded_slices(texts)]
            )
        )

    return predict_probability(sanitize_text(text))


def _compute_statistics_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        statistics = lists(
            _statistics_matrix(batch["text"]).ravel(),
            np.full(len(batch), _NUM_STATISTICS),
        )
        yield pa.record_batch({"statistics": statistics, "label": batch["label"]})


def _means_and_stddevs(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def elementwise_agg_sql(agg_func: str) -> str:
        return f"array({', '.join(f'coalesce({agg_func}(statistics[{i}]), 0)' for i in range(_NUM_STATISTICS))})"

    means, stddevs = examples.selectExpr(
        elementwise_agg_sql("avg"), elementwise_agg_sql("stddev_pop")
    ).first()
    return np.array(means), np.array(stddevs)


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(features, labels)`` arrays of at most ``MAX_SLICE_ROWS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), MAX_SLICE_ROWS):
            rows = batch.slice(start, MAX_SLICE_ROWS)
            yield feature_map(
                rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            ), rows["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` as blocks of the symmetric Gram matrix of the augmented matrix ``[Z y]``."""
    num_cols = len(feature_map.phases) + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_cols, num_cols))
        for augmented in map(
            np.column_stack, _iter_feature_batches(batches, feature_map)
        ):
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.take(flat_indices)})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((num_cols, num_cols))
    upper.put(sums["cell"].to_numpy(), sums["value"].to_numpy())
    return (upper + np.triu(upper, 1).T)[:-1, :-1], upper[:-1, -1]


def _ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert ``gram`` with ``ridge`` added to its diagonal.

    Uses an eigendecomposition because OpenBLAS's multithreaded LU factorisation can deadlock in a process
    that has forked, which includes any process that starts Spark.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (eigenvectors / (eigenvalues.clip(0) + ridge)) @ eigenvectors.T


def _leave_one_out_bins(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Bin the leave-one-out scores and return ``(score, row count, positive count)`` for each bin."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _iter_feature_batches(batches, feature_map):
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores = ((features @ weights - leverage * labels) / (1 - leverage)).clip(
                *_SCORE_RANGE
            )
            yield pa.record_batch(
                {"score": np.round(scores / _BIN_WIDTH) * _BIN_WIDTH, "label": labels}
            )

    scored = examples.mapInArrow(score_leave_one_out, "score double, label int")
    return [
        tuple(row)
        for row in scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    ]


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ``(score, row count, positive count)`` bins by pooling adjacent violators.

    Returns the scores and probabilities at the knots of the fitted curve.
    """
    pools: list[tuple[float, float, int, int]] = []
    for max_score, count, positives in sorted(bins):
        min_score = max_score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((min_score, max_score, count, positives))
    knots = {
        score: positives / count
        for *bounds, count, positives in pools
        for score in bounds
    } or {0.0: 0.5}
    return np.array(list(knots)), np.array(list(knots.values()))
