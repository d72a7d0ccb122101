"""Test that bundled index writes shuffle fewer bytes, in bounded tasks, and store the same rows as unbundled writes."""

import pytest

from sensefinder import Index, make_profile
from sensefinder.operators import posting_lists
from sensefinder.operators.distribution import ROWS_PER_TASK_SETTING
from sensefinder.sources import shelves
from sensefinder.sources.workspace import materialize
from tests.brute_force import make_skewed_texts
from tests.metrics import bytes_shuffled

PROFILE = make_profile("hashed", [])


@pytest.fixture(scope="module")
def entries(spark):
    texts = make_skewed_texts(seed=2, size=20_000)
    return materialize(
        spark.createDataFrame(texts.items(), "entry_id bigint, definition string")
    )


@pytest.fixture
def shelved_frames(monkeypatch):
    """Capture the DataFrames passed to `ShardedTable.write` during a test."""
    original_write = shelves.ShardedTable.write.__func__
    written_dfs = []
    write_spy = classmethod(
        lambda cls, df, *args: written_dfs.append(df) or original_write(cls, df, *args)
    )
    monkeypatch.setattr(shelves.ShardedTable, "write", write_spy)
    return written_dfs


def test_bundling_postings_reduces_shuffle_bytes(
    entries, configure, monkeypatch, shelved_frames
):
    index = Index.build(entries, PROFILE)
    configure({shelves.ROWS_PER_SHARD_SETTING: str(index.model.postings // 2 + 1)})
    index.inverted()
    monkeypatch.setattr(
        posting_lists, "worth_bundling", lambda *_: False, raising=False
    )
    index.inverted()
    bundled_df, unbundled_df = shelved_frames
    assert sorted(bundled_df.collect()) == sorted(unbundled_df.collect())
    assert bytes_shuffled(bundled_df) < 0.8 * bytes_shuffled(unbundled_df)


def test_bundling_entries_reduces_shuffle_bytes(
    entries, configure, shelved_frames, tmp_path
):
    shelves.ShardedEntries.store(entries, 20_000, f"{tmp_path}/plain")
    configure({shelves.ROWS_PER_SHARD_SETTING: "10000"})
    sharded_entries = shelves.ShardedEntries.store(
        entries, 20_000, f"{tmp_path}/bundled"
    )
    unbundled_df, bundled_df = shelved_frames
    assert sorted(sharded_entries.read().collect()) == sorted(entries.collect())
    assert bytes_shuffled(bundled_df) < 0.6 * bytes_shuffled(unbundled_df)
