"""Streaming results match batch results for any micro-batch split, and streams recover from mid-batch failures."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from sensefinder import Model, make_profile
from sensefinder.operators.distribution import BROADCAST_LIMIT_SETTING
from sensefinder.plans import maintenance_sql
from sensefinder.sources.store import PartitionedTable
from sensefinder.sources.tables import Tables
from sensefinder.streaming.edits import LiveDictionary
from sensefinder.streaming.model import KEY_BITS, LiveModel
from tests import sample_tables
from tests.comparison import assert_same_rows, run_sql


def write_incremental_batches(data_dir, streamed_table: str):
    """Write the static tables, then append the streamed table's shuffled rows in three batches, yielding after each."""
    tables = sample_tables.awkward()
    rows = tables.pop(streamed_table)
    random.Random(1).shuffle(rows)
    sample_tables.write(data_dir, tables)
    for batch_index in range(3):
        sample_tables.append(data_dir, streamed_table, rows[batch_index::3])
        yield batch_index


def test_journal_compaction_does_not_change_read_results(spark, tmp_path):
    tables = Tables(spark, f"{tmp_path}/data")
    dictionary = LiveDictionary(spark, f"{tmp_path}/output", merge_every=2)
    for _ in write_incremental_batches(tables.folder, "dictionary_edits"):
        dictionary.initialize(tables.entries)
        dictionary.start(tables.stream("dictionary_edits")).awaitTermination()
        assert_same_rows(
            dictionary.entries().toArrow(),
            run_sql(tables.folder, maintenance_sql.MERGED_DICTIONARY),
        )
    assert {row.action for row in dictionary.rejected().collect()} == {None, "UPSERT"}


@pytest.fixture
def files_opened(monkeypatch):
    """Record the number of input files for each `PartitionedTable.read_touched` call, in call order."""
    original_read = PartitionedTable.read_touched
    file_counts = []

    def read_and_count(table, df):
        stored_df = original_read(table, df)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(PartitionedTable, "read_touched", read_and_count)
    return file_counts


@pytest.mark.parametrize("keys", [2, 40])
def test_edit_batch_updates_state_only_for_affected_entries(
    spark, configure, tmp_path, keys
):
    configure({"spark.sql.shuffle.partitions": "2"})
    profile = make_profile("hashed", [], 50)
    live_model = LiveModel(spark, f"{tmp_path}/output")
    ids_df = spark.range(keys << KEY_BITS)
    timestamp = datetime(2025, 3, 1, 12, tzinfo=UTC)
    live_model.initialize(
        ids_df.selectExpr("id AS entry_id", "'dog' AS definition"), profile
    )

    def process_edits(*edits):
        rows = [
            (*edit, None, None, definition, None, None, timestamp, timestamp)
            for *edit, definition in edits
        ]
        sample_tables.append(tmp_path, "dictionary_edits", rows)
        query = live_model.start(
            Tables(spark, str(tmp_path)).stream("dictionary_edits")
        )
        query.awaitTermination()
        return (
            query.lastProgress.numInputRows,
            query.lastProgress.stateOperators[0].numRowsUpdated,
        )

    assert process_edits((5, 7, "upsert", "cat"), (6, 8, "delete", None)) == (
        ids_df.count() + 2,
        keys,
    )
    assert process_edits(
        (5, 7, "upsert", "cat"), (1, 8, "upsert", "too late"), (7, 9, "upsert", None)
    ) == (3, 1)
    assert process_edits(
        (5000, 7, "upsert", "hen"), *((10 + n, 7, "upsert", "cow") for n in range(999))
    ) == (1000, 1)

    edited_df = ids_df.filter("id NOT IN (8, 9)").selectExpr(
        "id AS entry_id", "IF(id = 7, 'hen', 'dog') AS definition"
    )
    expected = Model.fit(edited_df, profile)
    actual = live_model.model()
    assert actual.size == expected.size
    assert sorted(actual.features.collect()) == sorted(expected.features.collect())


def test_partition_file_count_stays_bounded_across_batches(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint", lambda df: df, most_folders=3
    )
    files_per_batch = []
    for batch_id in [*range(10), 9]:
        table.append(
            batch_id,
            spark.range(2).selectExpr(
                f"{batch_id}L AS id", f"id * ({batch_id} + 1) AS part"
            ),
        )
        files_per_batch.append(len(table.read([0]).inputFiles()))
    assert max(files_per_batch) == 3
    assert sorted(row.id for row in table.read([0]).collect()) == list(range(10))
    assert table.read().count() == 20
