"""A fitted TF-IDF model that converts text into sparse vectors.

A vector is stored as one row per feature, with the text's key and these columns:

``feature``  vocabulary rank or hash bucket
``tf``       number of occurrences in the text
``df``       number of indexed texts that contain the feature
``tfidf``    ``tf`` times the feature's IDF
``weight``   L2-normalized ``tfidf``; 0 in a zero vector

Term counts and norms are computed within each text's row, so vectorization needs no shuffle. Only a model with too
many features to broadcast falls back to a join with the texts' terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensefinder.operators.distribution import (
    broadcast_if_few_rows,
    run_concurrently,
    repartition_for_output_rows,
    fits_broadcast,
    repartition_if_few_files,
)
from sensefinder.operators.profiles import Profile, make_profile
from sensefinder.sources import files
from sensefinder.sources.workspace import materialize

VECTOR_COLUMNS = ("feature", "tf", "df", "tfidf", "weight")


def l2_normalize(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``weight`` column: ``tfidf`` divided by the L2 norm of its vector."""
    norm = F.sqrt(F.sum(F.expr("tfidf * tfidf")).over(Window.partitionBy(*keys)))
    return vectors.withColumn(
        "weight", F.coalesce(F.try_divide("tfidf", norm), F.lit(0.0))
    )


def with_tfidf_weights(
    counts: DataFrame, keys: Sequence[str], idf: Column
) -> DataFrame:
    """Add ``tfidf`` and ``weight`` columns to rows that have ``tf``."""
    return l2_normalize(counts.withColumn("tfidf", idf * F.expr("tf")), keys)


def compute_vector_norms(vectors: DataFrame, key: str) -> DataFrame:
    """Return ``key, norm``: the L2 norm of each vector before normalization."""
    return vectors.groupBy(key).agg(F.expr("sqrt(sum(tfidf * tfidf)) AS norm"))


@dataclass(frozen=True)
class Model:
    """A profile fitted on ``size`` texts. ``features`` has ``feature`` and ``df``, plus the terms for a vocabulary."""

    profile: Profile
    size: int
    features: DataFrame

    @classmethod
    def fit(cls, entries: DataFrame, profile: Profile) -> Model:
        """Fit a model on the definitions that the profile accepts."""
        texts = entries.select("entry_id", "definition").filter(
            profile.accepts("definition")
        )
        features = profile.fit_features(
            repartition_if_few_files(texts, "entry_id"), "definition"
        )
        return cls(
            profile,
            *run_concurrently(
                entries.sparkSession, texts.count, lambda: materialize(features)
            ),
        )

    def save(self, path: str) -> None:
        """Write the IDF table and the profile settings, including stop words, to a directory."""
        settings = {"name": self.profile.name, **asdict(self.profile)}
        metadata = {
            "profile": settings,
            "size": self.size,
            "schema": self.features.schema.jsonValue(),
        }
        self.idf_table().write.parquet(f"{path}/features")
        files.write_json(self.features.sparkSession, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model from a directory written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        reader = (
            spark.read.schema(StructType.fromJson(metadata["schema"]))
            if "schema" in metadata
            else spark.read
        )
        return cls(
            make_profile(**metadata["profile"]),
            metadata["size"],
            reader.parquet(f"{path}/features").drop("idf"),
        )

    @cached_property
    def postings(self) -> int:
        """The number of postings, i.e. rows in the vectors of the indexed texts."""
        if self.fits_in_tasks():
            return int(self._feature_table["df"].to_numpy().sum())
        return self.features.selectExpr("coalesce(sum(df), 0)").first()[0]

    def idf_table(self) -> DataFrame:
        """Return the feature table with an ``idf`` column."""
        return self.features.withColumn("idf", self.profile.idf(self.size))

    def describe(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Join columns of the feature table, such as ``term`` or ``df``, to ``rows`` on ``feature``."""
        lookup = broadcast_if_few_rows(
            self.features.select("feature", *columns), self.profile.max_features
        )
        return rows.join(lookup, "feature")

    def vectors(
        self, texts: DataFrame, key: str, column: str, by_key: bool = False
    ) -> DataFrame:
        """Vectorize each text without refitting the model. ``key`` must be unique.

        With ``by_key`` the vectors are partitioned by key, so scores against broadcast queries can be summed without
        another shuffle. They are shuffled as packed counts, unless the input is so small that the raw texts must be
        repartitioned first to keep all cores busy.
        """
        texts = texts.select(key, column)
        if not self.fits_in_tasks():
            return self.weigh(
                self.profile.count_features(texts, key, column, self.features), key
            )
        partitioned = repartition_if_few_files(texts, key) if by_key else texts
        packed = self.packed_vectors(partitioned, key, column)
        if by_key and partitioned is texts:
            packed = repartition_for_output_rows(packed, key, self.postings)
        counts = packed.selectExpr(
            key, "norm", "inline(arrays_zip(features, counts)) AS (feature, tf)"
        )
        tfidf = self.profile.idf(self.size) * F.col("tf")
        weight = F.coalesce(F.try_divide(tfidf, "norm"), F.lit(0.0))
        new_columns = {"tf": F.expr("bigint(tf)"), "tfidf": tfidf, "weight": weight}
        return (
            self.describe(counts, "df")
            .withColumns(new_columns)
            .select(key, *VECTOR_COLUMNS)
        )

    def packed_vectors(self, texts: DataFrame, key: str, column: str) -> DataFrame:
        """Return one row per non-null text with its ``key``, ``features``, ``counts`` and vector ``norm``."""
        vectors = self._vectorizer.transform(
            self.profile.tokenize(texts.filter(F.isnotnull(column)), column)
        )
        sparse = vectors.select(
            key, *(F.unwrap_udt(name).alias(name) for name in ("_counts", "_tfidf"))
        )
        norm_sql = "sqrt(aggregate(_tfidf.values, 0D, (sum, value) -> sum + value * value)) AS norm"
        counts_sql = "CAST(_counts.values AS array<int>) AS counts"
        return sparse.selectExpr(
            key, "_counts.indices AS features", counts_sql, norm_sql
        )

    def weigh(self, counts: DataFrame, key: str) -> DataFrame:
        """Compute TF-IDF vectors from rows with ``key, feature, tf, df``."""
        return with_tfidf_weights(
            counts.select(key, "feature", "tf", "df"),
            [key],
            self.profile.idf(self.size),
        )

    def fits_in_tasks(self) -> bool:
        """Return whether the feature table is small enough to broadcast to every task."""
        return fits_broadcast(self.features, self.profile.max_features)

    @cached_property
    def _feature_table(self) -> pa.Table:
        return self.idf_table().toArrow().sort_by("feature")

    @cached_property
    def _vectorizer(self) -> PipelineModel:
        """The pipeline that transforms ``tokens`` into the sparse vectors ``_counts`` and ``_tfidf``."""
        feature_ids = self._feature_table["feature"].to_numpy()
        idf = np.zeros(feature_ids.max(initial=0) + 1)
        idf[feature_ids] = self._feature_table["idf"].to_numpy()
        idf_stage = ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="_counts", outputCol="_tfidf"
        )
        return PipelineModel(
            [*self.profile.counting_stages(self._feature_table), idf_stage]
        )
