"""Streaming consumers of dictionary edits, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensefinder.functions.scores import meets_threshold
from sensefinder.operators.edits import (
    UNKNOWN_ACTION,
    Changes,
    EditableDictionary,
    last_edits,
    newer_edits,
)
from sensefinder.operators.model import Model
from sensefinder.operators.search import query_vectors
from sensefinder.operators.similarity import cosine_scores
from sensefinder.sources.store import BatchTable, VersionedFolder
from sensefinder.sources.tables import SCHEMAS
from sensefinder.sources.workspace import materialize
from sensefinder.streaming import runner


@dataclass(frozen=True)
class LiveDictionary:
    """A merge-on-read dictionary table that reflects each micro-batch of edits as soon as it is written.

    To avoid rewriting a large table for every batch, edits are appended to a journal. The journal is
    applied at read time and compacted into the base table every ``merge_every`` batches.
    """

    spark: SparkSession
    location: str
    merge_every: int = 50

    def initialize(self, entries: DataFrame) -> None:
        """Load the initial entries, unless a dictionary already exists at this location."""
        if self._table.current() is None:
            self._table.load(entries)

    def start(self, edits: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that applies the edits."""
        return runner.start(runner.each_batch(edits, self.apply), self.location, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of edits idempotently."""
        self._journal.append(batch_id, last_edits(batch_df))
        self._rejected.append(batch_id, batch_df.filter(UNKNOWN_ACTION))
        if batch_id + 1 - runner.next_batch(self._merged) >= self.merge_every:
            self._table.merge(self._unmerged())
            with self._merged.publish() as version_dir:
                runner.record_next_batch(self.spark, version_dir, batch_id + 1)

    def entries(self) -> DataFrame:
        """Return the current entries, each with the ``last_edit_id`` that wrote it."""
        return Changes.of(self._table.unapplied(self._unmerged())).apply(
            self._table.read()
        )

    def unapplied(self, edits: DataFrame) -> DataFrame:
        """Return the latest edit for each entry, if it is newer than every edit already applied to that entry."""
        return newer_edits(self._table.unapplied(edits), last_edits(self._unmerged()))

    def rejected(self) -> DataFrame:
        """Return the distinct edits rejected for having an unknown action."""
        return self._rejected.read().drop("batch_id").distinct()

    def _unmerged(self) -> DataFrame:
        return self._journal.read(first_batch=runner.next_batch(self._merged))

    @property
    def _table(self) -> EditableDictionary:
        return EditableDictionary(self.spark, f"{self.location}/table")

    @property
    def _merged(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/merged")

    @property
    def _journal(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.location}/journal", SCHEMAS["dictionary_edits"]
        )

    @property
    def _rejected(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.location}/rejected", SCHEMAS["dictionary_edits"]
        )


@dataclass(frozen=True)
class SavedQueryAlerts:
    """Emits an alert when an incoming definition meets the similarity threshold for a saved query."""

    spark: SparkSession
    location: str

    def start(
        self,
        edits: DataFrame,
        model: Model,
        queries: DataFrame,
        threshold: float,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that scores each deduplicated upsert against all queries using a fixed model."""
        saved_query_vectors = query_vectors(model, queries)

        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            # Deduplication state is committed only if the whole batch is read, which a join with no queries would skip.
            texts = materialize(
                batch_df.selectExpr("struct(edit_id, entry_id) AS edit", "definition")
            )
            scored = cosine_scores(
                saved_query_vectors,
                model.vectors(texts.repartition("edit"), "edit", "definition"),
            )
            matches = scored.filter(meets_threshold("similarity", threshold))
            self._alerts.append(
                batch_id,
                matches.select(
                    "edit.edit_id", "query_id", "edit.entry_id", "similarity"
                ),
            )

        upserts = (
            edits.filter("action = 'upsert'")
            .select("edit_id", "entry_id", "definition")
            .dropDuplicates(["edit_id"])
        )
        return runner.start(
            runner.each_batch(upserts, write_alerts), self.location, every
        )

    def alerts(self) -> DataFrame:
        """Return the alerts emitted so far as ``edit_id, query_id, entry_id, similarity``."""
        return self._alerts.read().drop("batch_id")

    @property
    def _alerts(self) -> BatchTable:
        schema = "edit_id bigint, query_id bigint, entry_id bigint, similarity double"
        return BatchTable(self.spark, f"{self.location}/alerts", schema)
