"""The two scoring profiles, each defining its text filter, feature extraction and IDF formula."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensefinder.functions import text
from sensefinder.operators.distribution import (
    broadcast_if_few_rows,
    estimate_task_count,
)
from sensefinder.operators.ranking import top_n_with_row_number
from sensefinder.sources import files
from sensefinder.sources.workspace import materialize_as_table

DEFAULT_FEATURES = 10_000

# Above this many bytes of text, scanning it twice is cheaper than shuffling all of its bigrams.
TWO_PASS_THRESHOLD_SETTING = "spark.sensefinder.twoPassVocabularyAboveBytes"
DEFAULT_TWO_PASS_THRESHOLD = 256 * 2**20

# Spark estimates a column's size from its compressed files, and may underestimate it by up to this factor.
_ESTIMATE_SLACK = 32

# Number of hash buckets per vocabulary term used to count bigrams in the first pass.
_BUCKETS_PER_FEATURE = 32

# Approximate number of bytes of text per term (unigram or bigram).
_BYTES_PER_TERM = 5


def explode_non_null(
    df: DataFrame, keep_cols: Sequence[str], array_col: Column | str, name: str
) -> DataFrame:
    """Return one row per non-null array element, retaining ``keep_cols``.

    Using ``explode_outer`` stops the optimizer from evaluating the array a second time for a size filter.
    """
    return df.select(*keep_cols, F.explode_outer(array_col).alias(name)).filter(
        f"`{name}` IS NOT NULL"
    )


def _count_terms(
    occurrences: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    return occurrences.groupBy(*group_cols).agg(
        F.expr("count(*) AS total_count"), F.expr("count_if(first) AS df")
    )


def _count_text_bytes(texts: DataFrame, text_col: str) -> int:
    return texts.selectExpr(f"coalesce(sum(octet_length(`{text_col}`)), 0)").first()[0]


@dataclass(frozen=True)
class Profile(ABC):
    """Base class for text scoring profiles, configured with stop words and a maximum feature count."""

    name: ClassVar[str]
    stop_words: tuple[str, ...]
    max_features: int = DEFAULT_FEATURES

    def __post_init__(self) -> None:
        if self.max_features < 1:
            raise ValueError(
                f"max_features must be at least 1, not {self.max_features}"
            )

    @abstractmethod
    def accepts(self, text_col: str) -> Column:
        """Return a predicate for the texts that are indexed and therefore count toward the IDF."""

    @abstractmethod
    def split(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Add a ``tokens`` column, including stop words."""

    @abstractmethod
    def idf(self, num_docs: Column | int) -> Column:
        """Compute the inverse document frequency from the ``df`` column and the number of indexed texts."""

    @abstractmethod
    def fit_features(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Fit the features and return at most ``max_features`` rows with ``feature`` and ``df``."""

    @abstractmethod
    def count_features(
        self, texts: DataFrame, key_col: str, text_col: str, features: DataFrame
    ) -> DataFrame:
        """Return ``key_col`` and ``feature, df, tf`` for each text and each fitted feature it contains."""

    @abstractmethod
    def counting_stages(self, features: pa.Table) -> list[Transformer]:
        """Return the stages that convert ``tokens`` to ``_counts``, a sparse vector over the sorted features."""

    def tokenize(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Add a ``tokens`` column with stop words removed."""
        return self.split(texts, text_col).withColumn(
            "tokens", text.remove_stop_words("tokens", self.stop_words)
        )

    def distinct_tokens(
        self, texts: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per distinct ``token`` in each text, retaining ``keep_cols``."""
        return explode_non_null(
            self.tokenize(texts, text_col),
            keep_cols,
            F.array_distinct("tokens"),
            "token",
        )


class VocabProfile(Profile):
    """Uses the most frequent unigrams and bigrams as features, numbered by rank. Other terms are ignored."""

    name = "vocab"

    def accepts(self, text_col: str) -> Column:
        return text.has_letters(text_col)

    def split(self, texts: DataFrame, text_col: str) -> DataFrame:
        return texts.withColumn(
            "tokens", text.word_tokens(text.lower_letters(text_col))
        )

    def idf(self, num_docs: Column | int) -> Column:
        return F.log((num_docs + 1) / F.expr("df + 1")) + 1

    def occurrences(
        self, texts: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per occurrence of a ``term``, retaining ``keep_cols``."""
        exploded = self.tokenize(texts, text_col).select(
            *keep_cols, "tokens", F.posexplode_outer("tokens").alias("_at", "_word")
        )
        return explode_non_null(
            exploded,
            keep_cols,
            F.expr("array(_word, concat(_word, ' ', get(tokens, _at + 1)))"),
            "term",
        )

    def marked_occurrences(
        self, texts: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`occurrences`, with one row per text and term flagged as ``first``."""
        return self._sorted_terms(
            texts, text_col, text.with_bigrams("tokens"), keep_cols
        )

    def term_tasks(self, texts: DataFrame, text_col: str) -> int | None:
        """Call :func:`~sensefinder.operators.distribution.estimate_task_count` for these texts' term occurrences."""
        return estimate_task_count(
            texts, _count_text_bytes(texts, text_col) // _BYTES_PER_TERM
        )

    def term_counts(
        self, texts: DataFrame, text_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``key_cols`` and ``term, tf`` for every term, without applying the vocabulary limit."""
        return (
            self.occurrences(texts, text_col, key_cols)
            .groupBy(*key_cols, "term")
            .agg(F.expr("count(*) AS tf"))
        )

    def term_statistics(
        self,
        texts: DataFrame,
        text_col: str,
        group_cols: Sequence[str] = (),
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Return ``group_cols`` and ``term, total_count, df`` for every term, in one pass and one shuffle.

        If ``num_partitions`` is set, terms are repartitioned before aggregation, so each task holds only its own keys.
        """
        terms = self._sorted_terms(
            texts, text_col, text.with_bigrams("tokens"), group_cols
        )
        key_cols = [*group_cols, "term"]
        return _count_terms(
            terms.repartition(num_partitions, *key_cols) if num_partitions else terms,
            key_cols,
        )

    def leading_statistics(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Compute exact ``term, total_count, df`` for every vocabulary candidate, in two passes.

        The first pass counts unigrams individually but bigrams only per hash bucket, which bounds the bigram rows
        each task shuffles (Park, Chen and Yu, 1995). The lowest count in a unigram-only vocabulary is a lower bound
        on the count needed to enter the full vocabulary. A bigram's count cannot exceed its bucket's, so the second
        pass counts only the bigrams whose bucket meets that bound.
        """
        num_buckets = _BUCKETS_PER_FEATURE * self.max_features
        bucket = F.pmod(F.hash("term"), F.lit(num_buckets))
        is_bigram = F.col("term").contains(" ")
        group_cols = [
            F.when(~is_bigram, F.col("term")).alias("word"),
            F.when(is_bigram, bucket).alias("bucket"),
        ]
        counts = materialize_as_table(
            _count_terms(
                self._sorted_terms(texts, text_col, text.with_bigrams("tokens")),
                group_cols,
            )
        )
        unigrams = counts.filter("bucket IS NULL").selectExpr(
            "word AS term", "total_count", "df"
        )
        cutoff_row = (
            self.commonest(unigrams).filter(f"feature = {self.max_features}").first()
        )
        meets_cutoff = F.col("total_count") >= (
            cutoff_row.total_count if cutoff_row else 1
        )

        frequent_buckets = broadcast_if_few_rows(
            counts.filter(meets_cutoff & F.isnotnull("bucket")).select("bucket"),
            num_buckets,
        )
        bigrams = self._sorted_terms(
            texts, text_col, text.bigrams("tokens")
        ).withColumn("bucket", bucket)
        return unigrams.union(
            _count_terms(
                bigrams.join(frequent_buckets, "bucket", "left_semi"), ["term"]
            )
        ).filter(meets_cutoff)

    def _sorted_terms(
        self,
        texts: DataFrame,
        text_col: str,
        terms: Column,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per ``term`` occurrence, flagged ``first`` if it differs from its text's previous sorted term."""
        sorted_terms = self.tokenize(texts, text_col).select(
            *keep_cols, F.sort_array(terms).alias("terms")
        )
        exploded = sorted_terms.select(
            "*", F.posexplode_outer("terms").alias("_at", "term")
        ).filter("term IS NOT NULL")
        return exploded.selectExpr(
            *keep_cols, "term", "NOT term <=> get(terms, _at - 1) AS first"
        )

    def commonest(self, term_stats: DataFrame) -> DataFrame:
        """Select the most frequent terms as the vocabulary, with their rank as ``feature``. Ties use byte order."""
        with_sort_key = term_stats.selectExpr(
            "-total_count AS rarity", "term", "total_count", "df"
        )
        return top_n_with_row_number(with_sort_key, self.max_features, "feature").drop(
            "rarity"
        )

    def fit_features(self, texts: DataFrame, text_col: str) -> DataFrame:
        threshold = int(
            texts.sparkSession.conf.get(
                TWO_PASS_THRESHOLD_SETTING, str(DEFAULT_TWO_PASS_THRESHOLD)
            )
        )
        size_bytes = files.estimate_size_bytes(texts)
        if size_bytes <= threshold < size_bytes * _ESTIMATE_SLACK:
            size_bytes = _count_text_bytes(texts, text_col)
        compute_stats = (
            self.leading_statistics if size_bytes > threshold else self.term_statistics
        )
        return self.commonest(compute_stats(texts, text_col))

    def count_features(
        self, texts: DataFrame, key_col: str, text_col: str, features: DataFrame
    ) -> DataFrame:
        vocabulary = broadcast_if_few_rows(
            features.select("term", "feature", "df"), self.max_features
        )
        in_vocabulary = self.occurrences(texts, text_col, [key_col]).join(
            vocabulary, "term"
        )
        return in_vocabulary.groupBy(key_col, "feature", "df").agg(
            F.expr("count(*) AS tf")
        )

    def counting_stages(self, features: pa.Table) -> list[Transformer]:
        # Ranks start at 1, so index 0 holds a placeholder term that never occurs. Passing one joined string takes
        # a single JVM call, whereas ``from_vocabulary`` makes one call per term.
        jvm = SparkSession.active()._jvm
        joined_terms = ",".join(["0", *features["term"].to_pylist()])
        vocabulary = jvm.java.util.regex.Pattern.compile(",").split(joined_terms)
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
        )
        return [
            _WithBigrams(),
            vectorizer.setInputCol("tokens").setOutputCol("_counts"),
        ]


class _WithBigrams(Transformer):
    """Adds bigrams to the ``tokens`` column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("tokens", text.with_bigrams("tokens"))


class HashedProfile(Profile):
    """Uses hash buckets of unigrams as features, so unseen and colliding words still get a weight."""

    name = "hashed"

    def accepts(self, text_col: str) -> Column:
        return F.isnotnull(text_col)

    def split(self, texts: DataFrame, text_col: str) -> DataFrame:
        cleaned = texts.withColumn("_clean", text.clean_light(text_col))
        return cleaned.withColumn("tokens", text.whitespace_tokens("_clean")).drop(
            "_clean"
        )

    def idf(self, num_docs: Column | int) -> Column:
        return F.log((num_docs + 1) / F.expr("df + 1"))

    def counting_stages(self, features: pa.Table) -> list[Transformer]:
        return [self._hashing()]

    def _hashing(self) -> HashingTF:
        # Spark SQL's hash() handles a string's trailing bytes in a nonstandard way; HashingTF is standard MurmurHash3.
        return HashingTF(
            numFeatures=self.max_features, inputCol="tokens", outputCol="_counts"
        )

    def _hash(self, tokenized: DataFrame) -> DataFrame:
        return (
            self._hashing()
            .transform(tokenized)
            .withColumn("_counts", F.unwrap_udt("_counts"))
        )

    def with_buckets(self, tokenized: DataFrame) -> DataFrame:
        """Add a ``buckets`` column with the distinct hash buckets of each row's ``tokens``."""
        return (
            self._hash(tokenized)
            .withColumn("buckets", F.col("_counts.indices"))
            .drop("_counts")
        )

    def token_buckets(self, tokens: DataFrame) -> DataFrame:
        """Add the hash ``bucket`` of each row's ``token``."""
        hashed = self.with_buckets(tokens.withColumn("tokens", F.array("token")))
        return hashed.select(*tokens.columns, F.expr("buckets[0] AS bucket"))

    def bucket_counts(
        self, texts: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols`` and ``feature, tf`` for each text and each bucket it contains, without a shuffle."""
        hashed = self._hash(
            self.tokenize(texts.filter(self.accepts(text_col)), text_col)
        )
        counts = hashed.selectExpr(
            *keep_cols,
            "inline(arrays_zip(_counts.indices, _counts.values)) AS (feature, tf)",
        )
        return counts.withColumn("tf", F.expr("bigint(tf)"))

    def bucket_frequencies(self, deltas: DataFrame) -> DataFrame:
        """Sum ``feature, df`` rows into one row per bucket, including empty buckets."""
        zero_counts = deltas.sparkSession.range(self.max_features).selectExpr(
            "int(id) AS feature", "0L AS df"
        )
        return (
            deltas.unionByName(zero_counts)
            .groupBy("feature")
            .agg(F.expr("sum(df) AS df"))
        )

    def fit_features(self, texts: DataFrame, text_col: str) -> DataFrame:
        return self.bucket_frequencies(
            self.bucket_counts(texts, text_col).selectExpr("feature", "1L AS df")
        )

    def count_features(
        self, texts: DataFrame, key_col: str, text_col: str, features: DataFrame
    ) -> DataFrame:
        doc_frequencies = broadcast_if_few_rows(
            features.select("feature", "df"), self.max_features
        )
        return self.bucket_counts(texts, text_col, [key_col]).join(
            doc_frequencies, "feature"
        )


PROFILES = {profile.name: profile for profile in (HashedProfile, VocabProfile)}
DEFAULT_PROFILE = HashedProfile.name


def make_profile(
    name: str = DEFAULT_PROFILE,
    stop_words: Iterable[str] | None = None,
    max_features: int = DEFAULT_FEATURES,
) -> Profile:
    """Create a profile by name. ``stop_words`` defaults to Spark's English list."""
    if name not in PROFILES:
        raise ValueError(f"unknown profile {name!r}; choose from {sorted(PROFILES)}")
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return PROFILES[name](tuple(stop_words), max_features)
