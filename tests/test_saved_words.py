"""Test that the saved word index matches a full scan while reading only a few evenly sized files."""

import random
import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sensefinder.operators.saved_words import SavedWordIndex
from sensefinder.sources.shelves import ROWS_PER_SHARD_SETTING

ROWS_PER_SHARD = 200


def make_skewed_words() -> list[str | None]:
    """Generate skewed data: one word makes up a third of the entries, and half of the rest share a prefix."""
    rng = random.Random(3)
    rare_words = [
        "".join(rng.choices("aAbZé\\%\n\U0001f33f", k=rng.randint(0, 6)))
        for _ in range(600)
    ]
    return [
        *["set"] * 600,
        *rare_words,
        *(f"un{word}" for word in rare_words),
        "Quokka",
        "quokkas",
        "Quokka",
        None,
    ]


WORDS = make_skewed_words()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("words") / "spellings"
    spark.conf.set(ROWS_PER_SHARD_SETTING, ROWS_PER_SHARD)
    try:
        SavedWordIndex.write(
            spark.createDataFrame(enumerate(WORDS), "entry_id bigint, word string"),
            str(index_dir),
        )
    finally:
        spark.conf.unset(ROWS_PER_SHARD_SETTING)
    return index_dir


def search_saved_words(spark, index_dir, patterns: list[str | None]) -> Counter:
    patterns_df = spark.createDataFrame(zip(patterns), "pattern string")
    return Counter(
        map(
            tuple,
            SavedWordIndex.open(spark, str(index_dir)).search(patterns_df).collect(),
        )
    )


def brute_force_matches(patterns: list[str]) -> Counter:
    matches = Counter()
    for pattern in patterns:
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        find_match = re.compile(regex, re.ASCII | re.IGNORECASE | re.DOTALL).search
        matches.update(
            (pattern, key, word)
            for key, word in enumerate(WORDS)
            if word is not None and find_match(word)
        )
    return matches


def test_saved_word_search_matches_brute_force(spark, folder):
    rng = random.Random(4)
    patterns = [
        "",
        "SET",
        "un",
        *("".join(rng.choices("aBzné\\%_", k=rng.randint(1, 5))) for _ in range(80)),
    ]
    assert search_saved_words(spark, folder, [*patterns, None]) == brute_force_matches(
        patterns
    )


def test_pattern_with_unknown_trigram_matches_nothing(spark, folder):
    assert search_saved_words(spark, folder, ["un%xyz"]) == Counter()


@pytest.mark.parametrize("table", ["entries", "trigrams"])
def test_shard_size_is_bounded_despite_word_and_trigram_skew(folder, table):
    row_counts = [
        pq.ParquetFile(path).metadata.num_rows
        for path in folder.glob(f"{table}/*/*.parquet")
    ]
    assert len(row_counts) > 8 and max(row_counts) <= 2 * ROWS_PER_SHARD


def test_selective_pattern_reads_only_files_with_matching_words(
    spark, folder, tmp_path
):
    # Copy the index and corrupt the files with no matching word, so reading one fails the test.
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    words_by_file = {
        p: pq.ParquetFile(p).read(["word"])["word"].to_pylist()
        for p in copy_dir.glob("*/*/*.parquet")
    }
    skippable_files = [
        path
        for path, words in words_by_file.items()
        if {"Quokka", "quokkas"}.isdisjoint(words)
    ]
    assert len(skippable_files) > 0.7 * len(words_by_file)
    for path in skippable_files:
        path.write_bytes(b"unreadable")
    assert (
        search_saved_words(spark, copy_dir, ["q_okk"]) == brute_force_matches(["q_okk"])
        and len(brute_force_matches(["q_okk"])) == 3
    )
