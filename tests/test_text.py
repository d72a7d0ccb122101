"""Tests for text cleaning, tokenization, spelling patterns and score formatting."""

import re
import sqlite3
import sys
from contextlib import closing

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer

from sensefinder import make_profile, search_words
from sensefinder.functions import text
from sensefinder.functions.scores import format_score
from sensefinder.operators.word_patterns import match_patterns
from tests import brute_force
from tests.sample_tables import EDGE_CASE_TEXTS

EDGE_CASE_TEXT = st.text(
    "abAB \u0130K\u00e9\t\n\x0b\x1c\x85\xa0 \u200b-1'\U0001f33f", max_size=20
)
SPELLING = st.text("abA%_\\.\u00e9\u00c9\n\U0001f33f", max_size=5)


def test_code_point_classification_matches_python(spark):
    chars_df = spark.range(sys.maxunicode + 1).filter("id NOT BETWEEN 55296 AND 57343")
    chars_df = chars_df.selectExpr(
        "id", "decode(unhex('0000feff' || lpad(hex(id), 8, '0')), 'UTF-32') AS text"
    )
    assert {row.id for row in chars_df.filter(text.is_blank("text")).collect()} == {
        code_point
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    letters = {
        code_point
        for code_point in range(sys.maxunicode + 1)
        if re.search("[a-z]", chr(code_point).lower())
    }
    assert {
        row.id for row in chars_df.filter(text.has_letters("text")).collect()
    } == letters
    assert {
        row.id for row in chars_df.filter(text.clean_strict("text") != "").collect()
    } == letters


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT, min_size=30, max_size=60))
def test_text_analysis_matches_python_and_mllib(spark, texts):
    df = spark.createDataFrame(
        [(value,) for value in texts + EDGE_CASE_TEXTS[1:]], "text string"
    )
    tokens_df = (
        make_profile("vocab", ["ab", "it's"])
        .tokenize(df, "text")
        .withColumn("light", text.clean_light("text"))
    )
    tokens_df = (
        Tokenizer(inputCol="light", outputCol="mllib")
        .transform(tokens_df)
        .withColumns(
            {
                "strict": text.clean_strict("text"),
                "terms": text.with_bigrams("tokens"),
                "split": text.whitespace_tokens("light"),
            }
        )
    )
    for row in tokens_df.collect():
        assert row.strict == " ".join(re.sub(r"[^a-z\s]", "", row.text.lower()).split())
        assert row.light == re.sub(r"[^a-zA-Z\s]", "", row.text, flags=re.ASCII).lower()
        assert sorted(row.terms) == sorted(
            brute_force.terms(row.text, ["ab"]).elements()
        )
        assert row.split == row.mllib


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(SPELLING, min_size=30, max_size=60))
def test_pattern_matching_agrees_with_sqlite_like(spark, spellings):
    words_df = spark.createDataFrame(
        [(value,) for value in [None, *spellings]], "word string"
    )
    with closing(sqlite3.connect(":memory:")) as connection:
        expected = [
            (pattern, word)
            for pattern in spellings
            for word in spellings
            if connection.execute("SELECT ? LIKE ?", (word, f"%{pattern}%")).fetchone()[
                0
            ]
        ]
    assert sorted(
        map(tuple, match_patterns(words_df, words_df.toDF("pattern")).collect())
    ) == sorted(expected)


def test_search_pattern_is_safe_from_sql_injection(spark):
    words_df = spark.createDataFrame([("O'Clock",), ("clock",), (None,)], "word string")
    assert [row.word for row in search_words(words_df, "o'c_o").collect()] == [
        "O'Clock"
    ]
    assert search_words(words_df, "' OR '1' = '1").isEmpty()


def test_known_hash_buckets(spark):
    tokens_df = spark.createDataFrame(
        [("cat",), ("dog",), ("small",), ("",)], "token string"
    )
    assert dict(make_profile("hashed").token_buckets(tokens_df).collect()) == {
        "cat": 2451,
        "dog": 9564,
        "small": 222,
        "": 3372,
    }


def test_format_score_rounds_half_to_even(spark):
    scores_df = spark.createDataFrame(
        [(0.03125,), (0.09375,), (0.0,), (1.0,), (0.99996,)], "score double"
    )
    assert [row[0] for row in scores_df.select(format_score("score")).collect()] == [
        "0.0312",
        "0.0938",
        "0.0000",
        "1.0000",
        "1.0000",
    ]
