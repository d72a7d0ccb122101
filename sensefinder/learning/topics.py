"""Unsupervised topic modelling with a mixture of multinomials, fitted by expectation maximisation (EM).

Definitions are about a dozen words on one subject, so each is modelled as drawn from a single topic
(Nigam, McCallum, Thrun and Mitchell, 2000). Its ``mix`` is the posterior topic distribution given its terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.learning.kernels import SparseBatch, softmax_columns, to_lists
from sensefinder.learning.matrix import NotConverged, SparseRows
from sensefinder.learning.terms import leading_terms
from sensefinder.learning.words import Lexicon
from sensefinder.operators.distribution import broadcast_if_few_rows
from sensefinder.operators.profiles import VocabProfile

# Number of most frequent words with a dedicated feature. The rest are hashed into as many additional buckets.
MAX_VOCABULARY_SIZE = 20_000

# Weight of the corpus-wide background distribution in each topic's term distribution.
BACKGROUND_SHARE = 0.8


@dataclass(frozen=True)
class TopicModelResult:
    """``terms`` has ``topic, leading_terms``; ``mixes`` has ``entry_id, mix``, with one probability per topic."""

    terms: DataFrame
    mixes: DataFrame


def fit_topics(
    entries: DataFrame,
    profile: VocabProfile,
    num_topics: int,
    tolerance: float = 0.005,
    max_iterations: int = 200,
    seed: int = 0,
) -> TopicModelResult:
    """Fit topics on all words of the entries the profile accepts. Entries with no words get the overall distribution.

    Stops when the relative change in the expected log-likelihood ratio against the background is within
    ``tolerance``. Raises :class:`NotConverged` if this takes more than ``max_iterations``.
    """
    lexicon = Lexicon.gather(entries, profile, MAX_VOCABULARY_SIZE)
    vocabulary_df = broadcast_if_few_rows(
        lexicon.common.features.select("term", "feature"), MAX_VOCABULARY_SIZE
    )
    feature = F.expr(
        f"coalesce(feature, {MAX_VOCABULARY_SIZE} + 1 + pmod(hash(term), {MAX_VOCABULARY_SIZE})) AS feature"
    )
    occurrences_df = lexicon.occurrences(
        lexicon.entries, "entry_id", "definition"
    ).join(vocabulary_df, "term", "left")
    matrix = SparseRows.pack(
        occurrences_df.groupBy("entry_id", feature).count(),
        "entry_id",
        2 * MAX_VOCABULARY_SIZE,
        value="count",
    )
    num_features = matrix.width

    def compute_expected_counts(
        batch: SparseBatch, log_lifts: np.ndarray
    ) -> np.ndarray:
        return batch.combine(softmax_columns(batch.project(log_lifts)), num_features)

    # Near-uniform initialization lets the dominant structure emerge first instead of amplifying the initial noise.
    log_lifts, objective = (
        np.random.default_rng(seed).normal(scale=0.01, size=(num_topics, num_features)),
        np.inf,
    )
    for _ in range(max_iterations):
        counts = matrix.total(log_lifts, compute_expected_counts, log_lifts.shape)
        term_probs, log_lifts = _term_lifts(counts)
        prev_objective = objective
        objective = (counts * log_lifts).sum()
        if np.isclose(prev_objective, objective, rtol=tolerance):
            break
    else:
        raise NotConverged(
            f"the topics were still changing after {max_iterations} passes"
        )

    posteriors_df = matrix.map(
        log_lifts,
        lambda batch, lifts: [to_lists(softmax_columns(batch.project(lifts)).T)],
        "mix array<double>",
    )
    topic_sizes = counts.sum(axis=1) if counts.any() else np.ones(num_topics)
    topic_distribution = F.coalesce(
        "mix", F.lit((topic_sizes / topic_sizes.sum()).tolist())
    ).alias("mix")
    return TopicModelResult(
        leading_terms(
            lexicon.common,
            (term_probs * log_lifts)[:, : MAX_VOCABULARY_SIZE + 1],
            "topic",
        ),
        lexicon.entries.join(posteriors_df, "entry_id", "left").select(
            "entry_id", topic_distribution
        ),
    )


def _term_lifts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each topic's term probabilities and their smoothed log lift over the background distribution."""
    tiny = np.finfo(float).tiny
    term_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), tiny)
    background_probs = counts.sum(axis=0) / max(counts.sum(), tiny)
    return term_probs, np.log(
        BACKGROUND_SHARE
        + (1 - BACKGROUND_SHARE) * term_probs / np.maximum(background_probs, tiny)
    )
