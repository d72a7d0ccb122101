"""Test stored tables, saved indexes and the shared working directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from sensefinder import Index, find_similar, make_profile, open_or_build
from sensefinder.plans.searching import find_similar_vocab
from sensefinder.sources.catalog import CatalogTable
from sensefinder.sources.store import BatchTable, StoredTable, VersionedFolder
from sensefinder.sources.workspace import resolve_output_dir, get_checkpoint_dir
from tests import sample_tables


@pytest.fixture
def entries(spark):
    rows = [
        (1, "puppy", "A small dog"),
        (2, "kitten", "A small cat"),
        (3, "digits", "123"),
    ]
    return spark.createDataFrame(
        rows, "entry_id bigint, word string, definition string"
    )


def fail_on_load():
    raise AssertionError("the dictionary was read")


def test_create_is_noop_for_existing_table(spark, entries, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.create("id bigint, word string")
    assert (table.read().columns, table.read().count()) == (["id", "word"], 0)
    table.replace(entries)
    table.create("id bigint, word string")
    assert (table.read().columns, table.read().count()) == (entries.columns, 3)


def test_replace_supports_self_overwrite_and_is_atomic(spark, entries, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = StoredTable(spark, str(tmp_path))
    table.replace(table.replace(entries).filter("entry_id < 3"))
    with pytest.raises(RuntimeError), table.publish() as version_dir:
        entries.write.parquet(version_dir)
        raise RuntimeError("stopped midway")
    assert table.read().count() == 2
    assert table.replace(entries.limit(1)).count() == table.read().count() == 1
    assert (tmp_path / "notes.txt").exists()


def test_catalog_table_is_queryable_after_create_and_each_replace(
    spark, entries, tmp_path
):
    table = CatalogTable(spark, f"{tmp_path}/a table's folder", "pets")
    table.create("id bigint, word string")
    assert (spark.table("pets").columns, spark.table("pets").count()) == (
        ["id", "word"],
        0,
    )
    table.replace(entries)
    table.create("id bigint, word string")
    assert sorted(spark.table("pets").collect()) == entries.collect()
    table.replace(spark.sql("SELECT * FROM pets WHERE entry_id = 2"))
    assert spark.sql("SELECT word FROM pets").collect() == [("kitten",)]

    StoredTable(spark, table.location).replace(entries.select("word"))
    assert table.read().count() == spark.table("pets").count() == 3
    assert len(list(tmp_path.glob("*/version-*/_PUBLISHED"))) == 4


def test_rejects_name_used_by_another_table_or_view(spark, entries, tmp_path):
    CatalogTable(spark, f"{tmp_path}/first", "taken").replace(entries)
    entries.createOrReplaceTempView("viewed")
    for name in ("taken", "viewed"):
        with pytest.raises(ValueError, match="belongs to a table"):
            CatalogTable(spark, f"{tmp_path}/second", name).replace(entries.limit(1))
        assert spark.table(name).count() == 3


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(batch_id, spark.range(2))
    assert sorted(table.read().collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_saved_index_is_self_contained(spark, entries, tmp_path):
    original = Index.build(entries, make_profile("vocab", ["small"], max_features=1))
    original.save(f"{tmp_path}/here")
    reopened = Index.open(
        spark, str(shutil.copytree(tmp_path / "here", tmp_path / "there"))
    )
    assert reopened.model.profile == original.model.profile
    assert (
        find_similar(reopened, "small cat").collect()
        == find_similar(original, "small cat").collect()
    )


def test_saved_index_is_reused_and_persists_idf(spark, tmp_path):
    def write_tables(name, word):
        rows = {
            "dictionary_entries": [(1, word, None, "A small dog", None, None)],
            "stop_words": [],
        }
        return sample_tables.write(tmp_path / name, rows)

    for data_dir in (write_tables("first", "puppy"), write_tables("later", "whelp")):
        assert (
            find_similar_vocab(spark, data_dir, "dog", index_dir=str(tmp_path))
            .first()
            .word
            == "puppy"
        )
    features = spark.read.parquet(
        f"{VersionedFolder(spark, f'{tmp_path}/vocab').require()}/features"
    )
    assert dict(features.select("term", "idf").collect()) == {
        "small": 1,
        "dog": 1,
        "small dog": 1,
    }


def test_open_or_build_reuses_complete_index_and_rebuilds_incomplete_index(
    spark, entries, tmp_path
):
    location = str(tmp_path)
    with pytest.raises(RuntimeError), VersionedFolder(
        spark, location
    ).publish() as version_dir:
        Path(version_dir, "postings").mkdir(parents=True)
        raise RuntimeError("stopped midway")
    with pytest.raises(FileNotFoundError):
        Index.open(spark, location)

    results = [
        open_or_build(spark, location, lambda: entries),
        open_or_build(spark, location, fail_on_load, make_profile("vocab")),
        open_or_build(
            spark, location, lambda: entries, make_profile("vocab"), reinitialize=True
        ),
    ]
    assert [
        (index.model.profile.name, index.model.size, was_built)
        for index, was_built in results
    ] == [
        ("hashed", 3, True),
        ("hashed", 3, False),
        ("vocab", 2, True),
    ]


def test_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in resolve_output_dir(spark)
        != resolve_output_dir(spark)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
        ),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
