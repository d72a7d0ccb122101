"""Language identification by multinomial naive Bayes over hashed character n-grams.

Fitting shuffles only per-task totals. The model is a matrix of log-probabilities whose size is fixed by
the numbers of languages and features; it is broadcast, and scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.arrays import bounded_slices, find_equal_runs
from sensefinder.llm.char_ngrams import CharNgrams, count_features_by_label
from sensefinder.llm.frames import broadcast_model, sanitize_text, select_with_outputs
from sensefinder.operators.distribution import repartition_if_few_files

UNDETERMINED = "und"
DEFAULT_NGRAMS = CharNgrams(orders=(1, 2, 3, 4), bits=17)

# Maximum size of the model matrix (languages x features). Caps the broadcast at 128 MiB.
MAX_CELLS = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per entry in the sorted ``languages``."""

    ngrams: CharNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text in a slice, using sparse n-gram counts."""
        sparse_counts = self.ngrams.count(texts)
        row_starts, _ = find_equal_runs(sparse_counts.rows)
        counts = sparse_counts.counts.astype(np.float64)
        scores = np.tile(self.log_priors, (len(texts), 1))
        for lang_idx, weights in enumerate(self.log_likelihoods):
            scores[sparse_counts.rows[row_starts], lang_idx] += np.add.reduceat(
                counts * weights.take(sparse_counts.features), row_starts
            )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_language_model(
    examples: DataFrame, ngrams: CharNgrams = DEFAULT_NGRAMS, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a language model on all ``text, lang`` rows.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are counted each time.
    Raises ``ValueError`` if the model would exceed ``MAX_CELLS``.
    """
    valid_df = examples.select(sanitize_text().alias("text"), "lang").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    max_languages = MAX_CELLS // ngrams.size
    doc_counts = dict(
        sorted(valid_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model of {ngrams.size} features holds at most {max_languages} languages"
        )

    label = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    totals = count_features_by_label(
        repartition_if_few_files(valid_df.select("text", label.alias("label")), "text"),
        ngrams,
    ).toArrow()
    counts = np.full((len(doc_counts), ngrams.size), smoothing, np.float64)
    counts[totals["label"].to_numpy(), totals["feature"].to_numpy()] += totals[
        "total"
    ].to_numpy()
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(ngrams, tuple(doc_counts), log_priors, log_likelihoods)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full ``text``, and its probability ``score``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Existing columns with these names are replaced.
    """
    if not model.languages:
        return select_with_outputs(
            documents, documents, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0)
        )
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        posteriors = np.concatenate(
            [
                model_broadcast.value.posteriors(texts[rows])
                for rows in bounded_slices(texts)
            ]
        )
        languages = pa.array(model_broadcast.value.languages).take(
            posteriors.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [languages, pa.array(posteriors.max(axis=1))], ["language", "score"]
        )

    prediction = predict_language(sanitize_text())
    has_letter = sanitize_text().rlike(r"\p{L}")
    return select_with_outputs(
        documents,
        documents,
        lang_pred=F.when(has_letter, prediction["language"]).otherwise(UNDETERMINED),
        score=F.when(has_letter, prediction["score"]).otherwise(0.0),
    )
