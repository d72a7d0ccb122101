"""Test benchmark overlap detection against a brute-force search of every alignment."""

import random
import re
from itertools import combinations

import pytest

from sensefinder.llm import queries
from sensefinder.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
    find_uncheckable_items,
)
from sensefinder.operators.distribution import BROADCAST_LIMIT_SETTING
from tests.llm.samples import documents, prose, with_conflicting_columns


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def has_overlap(doc_words: list[str], item_words: list[str]) -> bool:
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if sum(matches) >= 7 and any(
            sum(matches[i : i + 13]) >= min(len(item_words), 11)
            for i in range(len(item_words))
        ):
            return True
    return False


def test_window_tolerates_two_substitutions_but_not_three(spark):
    item_words = [f"word{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )
        for positions in substitutions
    )
    marked_df = mark_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(1, " ".join(item_words))]),
    )
    assert [row.contaminated for row in sorted(marked_df.collect())] == [
        len(positions) == 2 for positions in substitutions
    ]


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_edited_passages_match_brute_force(spark, configure, broadcast_limit):
    configure(
        {
            BROADCAST_LIMIT_SETTING: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(1)
    items = {
        item_id: prose(rng, length)
        for item_id, length in enumerate([3, 6, 7, 9, 11, 12, 13, 25, 40])
    }
    texts = {}
    for doc_id in range(150):
        passage = rng.choice(list(items.values())).split()[rng.choice([0, 0, 5]) :]
        edited = [
            prose(rng, 1) if rng.random() < doc_id / 400 else f"{word.title()},"
            for word in passage
        ]
        texts[doc_id] = " ".join(
            [prose(rng, rng.randint(0, 3)), *edited, prose(rng, rng.randint(0, 3))]
        )
    marked_df = mark_contamination(
        documents(spark, texts.items()), benchmark(spark, items.items())
    )
    assert {row.doc_id: row.item_ids for row in marked_df.collect()} == {
        doc_id: [
            item_id
            for item_id, item in items.items()
            if has_overlap(words(text), words(item))
        ]
        for doc_id, text in texts.items()
    }


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item = prose(rng, 20)
    null_id_item = prose(rng, 15)
    chinese_item = "春眠不觉晓处处闻啼鸟夜来风雨声"
    benchmark_df = benchmark(
        spark,
        [
            (5, item),
            (3, item),
            (None, null_id_item),
            (6, None),
            (7, ""),
            (8, chinese_item),
        ],
    )
    cases = [
        (1, item, [3], 20),
        (1, item, [3], 20),
        (1, "clean", [], 0),
        (None, item, [3], 20),
        (2, null_id_item, [], 15),
        (3, f"{prose(rng, 100_000)} {item}", [3], 20),
        (4, f"他说{chinese_item}。", [8], 15),
        (5, None, [], 0),
        (6, "", [], 0),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases])
    )
    marked_df = mark_contamination(documents_df, benchmark_df).select(
        "doc_id", "text", "item_ids", "matched_words", "contaminated"
    )
    assert sorted(map(tuple, marked_df.collect()), key=repr) == sorted(
        ((*case, case[3] > 0) for case in cases), key=repr
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 5, 6]


def test_empty_tables(spark):
    text = prose(random.Random(3), 20)
    assert (
        mark_contamination(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, text)]), benchmark(spark, [])).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("1111111",))


def test_marks_exactly_the_documents_containing_benchmark_items(spark, small_dir):
    items, texts = (
        {
            key: " ".join(words(text))
            for key, text, *_ in queries.read_table(spark, small_dir, name).collect()
        }
        for name in ("benchmark", "documents")
    )
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in queries.benchmark_overlaps(spark, small_dir).collect()
    } == expected


def test_short_items_are_reported_and_can_be_matched_exactly(spark, caplog):
    benchmark_df = benchmark(
        spark,
        [
            (1, "Who wrote this?"),
            (2, "Yes"),
            (3, None),
            (4, "one two three four five six seven"),
        ],
    )
    documents_df = documents(
        spark, [(1, "So who wrote this, then? Yes."), (2, "Who wrote that?")]
    )
    assert (
        drop_contaminated(documents_df, benchmark_df).count() == 2
        and "3 benchmark items have under 7 words" in caplog.text
    )
    seeds = SpacedSeeds().down_to(2)
    assert sorted(
        row.item_id for row in find_uncheckable_items(benchmark_df, seeds).collect()
    ) == [2, 3]
    assert [
        row.doc_id
        for row in drop_contaminated(documents_df, benchmark_df, seeds).collect()
    ] == [2]
