"""A hashed model updated incrementally from an edit stream, at a per-batch cost independent of dictionary size.

Spark's keyed state holds each entry's latest *version*: the sort key of its edit and the hash buckets of its
definition. An incoming version is added to the counts and compared with the stored one; the older of the two is
subtracted and discarded. The result is therefore unaffected by out-of-order or duplicate delivery.

The initial entries are counted when the model is fitted. They are loaded into the state in the first micro-batch,
as versions that sort before any edit, and are never read again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensefinder.operators.distribution import repartition_if_few_files
from sensefinder.operators.edits import KNOWN_ACTION
from sensefinder.operators.model import Model
from sensefinder.operators.profiles import HashedProfile
from sensefinder.sources.store import StoredTable, VersionedFolder
from sensefinder.sources.workspace import materialize
from sensefinder.streaming import runner

# Entry IDs that differ only in this many low bits share a state key, so each key holds at most 256 entries.
KEY_BITS = 8

# Sentinel bucket added to every definition, so that its frequency is the model's document count.
_DOC_COUNT_FEATURE = -1

_MIN_LONG = -(2**63)
_VERSION_SCHEMA = "entry_id bigint, edited boolean, edited_at bigint, edit_id bigint, buckets array<int>"


@dataclass(frozen=True)
class LiveModel:
    """A persisted hashed model whose document frequencies are updated from a stream of edits."""

    spark: SparkSession
    location: str

    def initialize(self, entries: DataFrame, profile: HashedProfile) -> None:
        """Fit and save the initial model, unless one already exists at this location."""
        if self._models.current() is not None:
            return
        unedited = repartition_if_few_files(entries, "entry_id").selectExpr(
            "entry_id",
            "definition",
            "false AS edited",
            "timestamp(NULL) AS edited_at",
            "bigint(NULL) AS edit_id",
        )
        versions = self._first_versions.replace(_to_versions(unedited, profile))
        self._publish(
            _build_model(
                profile, versions.selectExpr("explode(buckets) AS feature", "1L AS df")
            ),
            next_batch=0,
        )

    def start(self, edits: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that applies edits, ignoring those with a null ``entry_id`` or unknown action."""
        valid_edits = edits.where(
            f"{KNOWN_ACTION} AND entry_id IS NOT NULL"
        ).withColumns(
            {
                "definition": F.expr("IF(action = 'upsert', definition, NULL)"),
                "edited": F.lit(True),
            }
        )
        initial_versions = self.spark.readStream.schema(_VERSION_SCHEMA).parquet(
            self._first_versions.require()
        )
        versions = initial_versions.unionByName(
            _drop_superseded_versions(_to_versions(valid_edits, self.model().profile))
        )
        return runner.start(
            runner.each_batch(_compute_frequency_deltas(versions), self.apply),
            self.location,
            every,
        )

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``feature, df`` deltas to the model idempotently."""
        # State is committed only if the whole batch is read, so read it even if it was already applied.
        net_deltas = materialize(deltas.groupBy("feature").agg(F.expr("sum(df) AS df")))
        if batch_id >= runner.next_batch(self._models):
            model = self.model()
            doc_count = self.spark.range(1).selectExpr(
                f"{_DOC_COUNT_FEATURE} AS feature", f"{model.size}L AS df"
            )
            self._publish(
                _build_model(
                    model.profile,
                    net_deltas.unionByName(model.features).unionByName(doc_count),
                ),
                batch_id + 1,
            )

    def model(self) -> Model:
        """Load the model as of the latest micro-batch."""
        return Model.load(self.spark, self._models.require())

    def _publish(self, model: Model, next_batch: int) -> None:
        with self._models.publish() as version_dir:
            model.save(version_dir)
            runner.record_next_batch(self.spark, version_dir, next_batch)

    @property
    def _models(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/model")

    @property
    def _first_versions(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/first_versions")


def _to_versions(records: DataFrame, profile: HashedProfile) -> DataFrame:
    """Convert records to versions. A missing definition has no buckets; a null timestamp or edit ID sorts first."""
    texts = records.withColumns(
        {
            "defined": profile.accepts("definition"),
            "definition": F.expr("nvl(definition, '')"),
        }
    )
    return profile.with_buckets(profile.tokenize(texts, "definition")).select(
        F.expr("bigint(entry_id) AS entry_id"),
        "edited",
        F.coalesce(F.unix_micros("edited_at"), F.lit(_MIN_LONG)).alias("edited_at"),
        F.coalesce("edit_id", F.lit(_MIN_LONG)).alias("edit_id"),
        F.expr(
            f"IF(defined, array_append(buckets, {_DOC_COUNT_FEATURE}), array()) AS buckets"
        ),
    )


def _drop_superseded_versions(versions: DataFrame) -> DataFrame:
    """Keep each entry's latest version per Arrow batch, to reduce skew from frequently edited entries."""

    def keep_latest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.sort_values(["edited_at", "edit_id"]).drop_duplicates(
                "entry_id", keep="last"
            )

    return versions.mapInPandas(keep_latest, _VERSION_SCHEMA)


def _compute_frequency_deltas(versions: DataFrame) -> DataFrame:
    """Return a stream of ``feature, df`` rows: the change in each bucket's frequency per state key and micro-batch."""

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_versions = (
            {version[0]: tuple(version) for version in state.get[0]}
            if state.exists
            else {}
        )
        deltas = Counter()
        for pdf in batches:
            for entry_id, edited, edited_at, edit_id, buckets in pdf.drop(
                columns="key"
            ).itertuples(index=False):
                version = (entry_id, edited, edited_at, edit_id, buckets.tolist())
                if edited:
                    deltas.update(version[-1])
                if entry_id in latest_versions:
                    superseded, version = sorted(
                        [latest_versions[entry_id], version], key=lambda v: v[:-1]
                    )
                    deltas.subtract(superseded[-1])
                latest_versions[entry_id] = version
        state.update((list(latest_versions.values()),))
        if nonzero_deltas := [
            (feature, delta) for feature, delta in deltas.items() if delta
        ]:
            yield pd.DataFrame(nonzero_deltas, columns=["feature", "df"])

    grouped = versions.withColumn("key", F.shiftright("entry_id", KEY_BITS)).groupBy(
        "key"
    )
    state_schema = f"versions array<struct<{_VERSION_SCHEMA}>>"
    return grouped.applyInPandasWithState(
        update_state,
        "feature int, df bigint",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _build_model(profile: HashedProfile, counts: DataFrame) -> Model:
    """Build a model by summing ``feature, df`` rows into document frequencies."""
    frequencies = materialize(profile.bucket_frequencies(counts))
    doc_count = (
        frequencies.where(f"feature = {_DOC_COUNT_FEATURE}")
        .selectExpr("coalesce(sum(df), 0)")
        .first()[0]
    )
    return Model(
        profile, doc_count, frequencies.where(f"feature <> {_DOC_COUNT_FEATURE}")
    )
