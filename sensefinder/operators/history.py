"""Entry version history with validity periods (SCD Type 2).

An entry's *events* are its initial row and its edits in time order. Each has a resulting *state*: the entry's values,
or null after a delete. Events that do not change the state are dropped. Edits can be heavily skewed toward one entry,
so events are range-partitioned and each window is limited to one range. Values needed from an entry's other ranges
come from a second window over one summary row per range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.operators.distribution import broadcast_if_small
from sensefinder.operators.edits import KNOWN_ACTION
from sensefinder.operators.ranking import top_n_per_group
from sensefinder.sources.workspace import materialize

_VERSION_COLUMNS = ("version", "valid_from", "valid_to", "edit_id")
_RANGE_KEYS = ["entry_id", "range"]

_WITHIN_RANGE_WINDOW = (
    "OVER (PARTITION BY entry_id, range ORDER BY edited_at NULLS FIRST)"
)
_OTHER_RANGES_WINDOW = "OVER (PARTITION BY entry_id ORDER BY range {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_EARLIER_RANGES = _OTHER_RANGES_WINDOW.format("ASC")
_LATER_RANGES = _OTHER_RANGES_WINDOW.format("DESC")


def build_entry_history(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per version: ``entry_id, version``, the other entry columns and ``valid_from, valid_to, edit_id``.

    The input entries are the initial versions and have null ``valid_from`` and ``edit_id``. ``valid_to`` is exclusive,
    and null for the current version. Edits to an entry with the same timestamp are deduplicated by keeping the highest
    ``edit_id``, and a no-op upsert does not create a version. Out-of-order and duplicate deliveries do not affect the
    result. Unedited entries are not shuffled unless the edited IDs are too large to broadcast.
    """
    value_cols = [f"`{name}`" for name in entries.columns if name != "entry_id"]
    state_sql = f"struct({', '.join(value_cols)})"
    deduped_edits = top_n_per_group(
        edits.filter(KNOWN_ACTION), ["entry_id", "edited_at"], [F.desc("edit_id")], 1
    )
    edit_events = materialize(
        deduped_edits.selectExpr(
            "entry_id",
            "edited_at",
            "edit_id",
            f"IF(action = 'upsert', {state_sql}, NULL) AS state",
        )
    )
    edited_ids = broadcast_if_small(edit_events.select("entry_id"))
    initial_events = entries.join(edited_ids, "entry_id", "left_semi").selectExpr(
        "entry_id", f"{state_sql} AS state"
    )
    events = edit_events.unionByName(
        initial_events, allowMissingColumns=True
    ).repartitionByRange("entry_id", "edited_at")
    changes = materialize(
        _drop_unchanged_events(
            materialize(events.withColumn("range", F.spark_partition_id()))
        )
    )

    unedited_entries = entries.join(edited_ids, "entry_id", "left_anti").withColumn(
        "version", F.lit(1)
    )
    history = _build_versions(changes).unionByName(
        unedited_entries, allowMissingColumns=True
    )
    return history.select("entry_id", "version", *value_cols, *_VERSION_COLUMNS[1:])


def snapshot_as_of(history: DataFrame, timestamp: datetime | str) -> DataFrame:
    """Return the entries as of ``timestamp`` (inclusive), without version columns and ready for indexing."""
    as_of = F.lit(timestamp).cast("timestamp")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    return history.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    ).drop(*_VERSION_COLUMNS)


def _drop_unchanged_events(events: DataFrame) -> DataFrame:
    """Keep only the events whose state differs from the entry's previous state."""
    end_states = events.groupBy(*_RANGE_KEYS).agg(
        F.expr("max_by(state, struct(edited_at)) AS state")
    )
    start_states = end_states.selectExpr(
        *_RANGE_KEYS, f"last(state) {_EARLIER_RANGES} AS opening"
    )
    prev_state_sql = f"IF(row_number() {_WITHIN_RANGE_WINDOW} = 1, opening, lag(state) {_WITHIN_RANGE_WINDOW}) AS before"
    with_prev_state = events.join(start_states, _RANGE_KEYS).selectExpr(
        *events.columns, prev_state_sql
    )
    return with_prev_state.filter("NOT state <=> before").drop("before")


def _build_versions(changes: DataFrame) -> DataFrame:
    """Convert each non-delete change into a numbered version that is valid until the next change."""
    range_stats = changes.groupBy(*_RANGE_KEYS).agg(
        F.expr("count(state) AS begun"), F.expr("min(edited_at) AS opened")
    )
    cross_range_stats = range_stats.selectExpr(
        *_RANGE_KEYS,
        f"sum(begun) {_EARLIER_RANGES} AS earlier",
        f"min(opened) {_LATER_RANGES} AS next_change",
    )
    periods = changes.join(cross_range_stats, _RANGE_KEYS).selectExpr(
        "*",
        f"int(coalesce(earlier, 0) + count(state) {_WITHIN_RANGE_WINDOW}) AS version",
        "edited_at AS valid_from",
        f"coalesce(lead(edited_at) {_WITHIN_RANGE_WINDOW}, next_change) AS valid_to",
    )
    return periods.filter("state IS NOT NULL").select(
        "entry_id", "state.*", *_VERSION_COLUMNS
    )
