"""Test phrase search against brute-force n-gram matching of every query-entry pair."""

import random
from itertools import product

import pytest

from sensefinder import make_profile
from sensefinder.operators.phrases import search_phrases


def find_longest_shared_phrase(
    query: list[str], tokens: list[str]
) -> tuple[int, str, int] | None:
    for length in range(min(len(query), len(tokens)), 1, -1):
        query_ngrams = {
            tuple(query[start : start + length])
            for start in range(len(query) - length + 1)
        }
        for start in range(len(tokens) - length + 1):
            if tuple(tokens[start : start + length]) in query_ngrams:
                return length, " ".join(tokens[start : start + length]), start + 1
    return None


@pytest.mark.parametrize("deepest", [6, 2000])
def test_finds_longest_phrases_with_repeated_tokens_and_duplicate_entries(
    spark, deepest
):
    rng = random.Random(1)
    words = ["".join(letters) for letters in product("bd", "aeo")]

    def random_tokens(max_length: int) -> list[str]:
        return rng.choices(words, k=rng.randint(0, max_length))

    texts = (
        [random_tokens(12) for _ in range(700)]
        + [["ba"] * 30]
        + [["de", "do", "ba", "be"]] * 400
    )
    entries = dict(zip(rng.sample(range(5000), len(texts)), texts))
    queries = [
        *(random_tokens(9) for _ in range(25)),
        ["ba"] * 40,
        texts[-1],
        ["do", "ba"],
    ]
    limits = [deepest, *(rng.randint(1, 6) for _ in queries[1:])][::-1]

    hits = search_phrases(
        spark.createDataFrame(
            [(key, None, " the ".join(tokens)) for key, tokens in entries.items()],
            "entry_id bigint, word string, definition string",
        ),
        spark.createDataFrame(
            [
                (query_id, ", ".join(query).upper(), limits[query_id])
                for query_id, query in enumerate(queries)
            ],
            "query_id bigint, query string, top_n int",
        ),
        make_profile("vocab", ["the"]),
    )

    expected = []
    for query_id, query in enumerate(queries):
        matches = {
            key: hit
            for key, tokens in entries.items()
            if (hit := find_longest_shared_phrase(query, tokens))
        }
        top_keys = sorted(matches, key=lambda key: (-matches[key][0], key))[
            : limits[query_id]
        ]
        expected += [
            (query_id, rank, key, None, *matches[key])
            for rank, key in enumerate(top_keys, 1)
        ]
    assert sorted(hits.collect()) == expected
