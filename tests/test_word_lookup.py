"""Tests for the stored dictionary table, wildcard word search and spelling correction."""

import random
import re

import pytest

from sensefinder.operators import spelling
from sensefinder.operators.word_patterns import WordIndex
from sensefinder.plans import loading
from sensefinder.sources.store import StoredTable
from sensefinder.sources.tables import Tables
from tests import sample_tables
from tests.comparison import fetch_sql_rows


def write_dictionary(data_dir, *words: str) -> str:
    tables = {
        "dictionary_entries": [
            (i, word, "noun", "An animal.", None, None) for i, word in enumerate(words)
        ],
        "dictionary_files": [
            (1, "delivered.csv", "word,pos,definition\nbat,noun,An animal.\n")
        ],
        "word_patterns": [(1, "at")],
    }
    return sample_tables.write(data_dir, tables)


def collect_words(df) -> list[str]:
    return sorted(row.word for row in df.collect())


@pytest.mark.parametrize(
    "earlier_job",
    [loading.word_search, loading.create_table, loading.ingest_dictionary],
)
def test_word_search_uses_current_input_regardless_of_stored_data(
    spark, tmp_path, earlier_job
):
    output = f"{tmp_path}/output"
    earlier_job(spark, write_dictionary(tmp_path / "old", "cat"), output)
    assert collect_words(
        loading.word_search(
            spark, write_dictionary(tmp_path / "new", "rat", "dog"), output
        )
    ) == ["rat"]


@pytest.mark.parametrize("job", [loading.create_table, loading.scan_table])
def test_existing_table_is_not_overwritten(spark, tmp_path, job):
    output = f"{tmp_path}/output"
    job(spark, write_dictionary(tmp_path / "old", "cat"), output)
    assert collect_words(
        job(spark, write_dictionary(tmp_path / "new", "rat", "dog"), output)
    ) == ["cat"]


def test_search_stored_words_reports_missing_entry_id_column(spark, tmp_path):
    data_dir = write_dictionary(tmp_path / "data", "cat")
    loading.create_table(spark, data_dir, str(tmp_path))
    patterns_df = Tables(spark, data_dir).read("word_patterns")
    with pytest.raises(ValueError, match="entry_id"):
        loading.search_stored_words(
            StoredTable(spark, f"{tmp_path}/dictionary"), patterns_df
        )


def test_trigram_index_matches_brute_force(spark):
    rng = random.Random(2)
    words = {
        "".join(rng.choices("aAzZéÉ\\%\n\U0001f33f", k=rng.randint(0, 9)))
        for _ in range(600)
    }
    patterns = {
        "".join(rng.choices("aAzZé\\%_\U0001f33f", k=rng.randint(0, 6)))
        for _ in range(300)
    }

    def matches(pattern: str, word: str) -> bool:
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        return bool(re.search(regex, word, re.ASCII | re.IGNORECASE | re.DOTALL))

    index = WordIndex.build(
        spark.createDataFrame(zip([*words, *words, None]), "word string")
    )
    actual_df = index.matches(
        spark.createDataFrame(zip([*patterns, None]), "pattern string")
    )
    assert sorted(actual_df.collect()) == sorted(
        (pat, word) for pat in patterns for word in words if matches(pat, word)
    )


def test_candidates_are_limited_to_words_with_rarest_pattern_trigram(spark):
    words_df = spark.range(30_000).selectExpr(
        "concat('under', id % 10000, 'ing') AS word"
    )
    patterns_df = spark.createDataFrame(
        zip(["under%987_ing", "under%qqq"]), "pattern string"
    )
    assert WordIndex.build(words_df).candidates(patterns_df).count() == sum(
        "987" in str(i) for i in range(10_000)
    )


def test_closest_spellings_match_brute_force_across_word_lengths(spark, tmp_path):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abcd", k=length))
        for length in [*range(1, 22), 400]
        for _ in range(6)
    }

    def misspell(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", *"abcd"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    vocab_df = spark.createDataFrame(
        [(word, rng.randint(1, 3)) for word in sorted(words)], "token string, df bigint"
    )
    typos_df = spark.createDataFrame(
        zip({misspell(word) for word in sorted(words) * 3} - words - {""}),
        "token string",
    )
    expected = fetch_sql_rows(
        str(tmp_path),
        """SELECT u.token, k.token AS suggestion, levenshtein(u.token, k.token) AS distance
           FROM asked u, known k WHERE distance <= 2
           QUALIFY row_number() OVER (PARTITION BY u.token ORDER BY distance, df DESC, k.token) = 1""",
        asked=typos_df.toArrow(),
        known=vocab_df.toArrow(),
    )
    assert sorted(
        spelling.find_closest_spellings(typos_df, vocab_df).collect()
    ) == sorted(expected)


def test_long_common_prefix_does_not_skew_deletion_keys(spark):
    suffix_expr = "translate(md5(string(id)), '0123456789', 'ghijklmnop')"
    tokens_df = spark.range(100).selectExpr(f"'httpswwwexampleorg' || {suffix_expr}")
    keys_df = spelling.with_deletion_keys(tokens_df.toDF("token"), "token")
    assert keys_df.groupBy("key").count().agg({"count": "max"}).first()[0] <= 3
