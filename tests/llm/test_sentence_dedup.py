"""Test sentence span deduplication against handwritten cases and a brute-force reference."""

import random
import re
from itertools import compress, islice

import pytest

from sensefinder.llm import queries, sentence_dedup
from sensefinder.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    find_sentence_boundaries,
)
from tests.llm.samples import documents, prose, sentences, with_conflicting_columns


def run_sentence_dedup(spark, rows, rule=SpanRule()) -> list[tuple]:
    deduped_df = remove_repeated_sentences(
        with_conflicting_columns(documents(spark, rows)), rule
    )
    return sorted(map(tuple, deduped_df.select("doc_id", "text").collect()), key=repr)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (' One. "Two?" 3.5 kg\n\nEnd', ["One. ", '"Two?" ', "3.5 kg\n\n", "End"]),
        ("一。二！", ["一。", "二！"]),
        (" \n", []),
    ],
)
def test_sentences_split_on_terminal_punctuation_and_line_breaks(text, expected):
    boundaries = find_sentence_boundaries(text.encode())
    assert [
        text.encode()[start:end].decode()
        for start, end in zip(boundaries, boundaries[1:])
    ] == expected


def test_edge_case_rows_produce_expected_text(spark):
    rng = random.Random(1)
    passage = " ".join(sentences(rng, 5))
    other_passage = " ".join(sentences(rng, 3))
    unique = sentences(rng, 4)
    long_span = f"{prose(rng, 60)}. Yes."
    long_text = " ".join(sentences(rng, 20_000))
    cases = [
        (1, f"{unique[0]} {passage}", f"{unique[0]} {passage}"),
        (1, f"{unique[0]} {passage}", f"{unique[0]} {passage}"),
        (
            2,
            f"{unique[1]} {passage.replace(' ', '  ')}\n{unique[2]}",
            f"{unique[1]} {unique[2]}",
        ),
        (3, f"{unique[0]} {unique[3]}", f"{unique[0]} {unique[3]}"),
        (4, f"{other_passage}\n{other_passage}", f"{other_passage}\n"),
        (5, "No. Oh. Ah. No.", "No. Oh. Ah. No."),
        (6, "No. Oh. Ah. No.", "No. Oh. Ah. No."),
        (7, long_span, long_span),
        (8, f"Before. {long_span} After.", "Before. After."),
        (9, long_text, long_text),
        (10, long_text, ""),
        (11, None, None),
        (12, "", ""),
        (13, " \n", " \n"),
        (None, passage, passage),
    ]
    assert run_sentence_dedup(spark, [case[:2] for case in cases]) == sorted(
        (case[::2] for case in cases), key=repr
    )


@pytest.mark.parametrize("slice_bytes", [300, 2**20])
def test_three_sentence_spans_match_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(sentence_dedup, "_SLICE_BYTES", slice_bytes)
    rng = random.Random(2)
    sentence_pool = [f"{sentence} " for sentence in sentences(rng, 9)]
    texts = {
        doc_id: rng.choices(sentence_pool, k=rng.randint(0, 12))
        for doc_id in rng.sample(range(1000), 100)
    }
    texts |= dict.fromkeys(range(1000, 1050), sentence_pool)
    seen, expected = set(), []
    for doc_id, doc_sentences in sorted(texts.items()):
        removed = set()
        for start, span in enumerate(
            zip(doc_sentences, doc_sentences[1:], doc_sentences[2:])
        ):
            removed |= {start, start + 1, start + 2} if span in seen else set()
            seen.add(span)
        expected.append(
            (
                doc_id,
                "".join(
                    sentence
                    for i, sentence in enumerate(doc_sentences)
                    if i not in removed
                ),
            )
        )
    rows = [(doc_id, "".join(doc_sentences)) for doc_id, doc_sentences in texts.items()]
    assert run_sentence_dedup(spark, rows, SpanRule(3, 1, 10**6)) == sorted(
        expected, key=repr
    )


def test_fully_removes_passages_that_start_and_end_mid_sentence(spark):
    rng, rows, expected = random.Random(3), [], {}
    for length in range(49, 81):
        source = " ".join(f"{prose(rng, rng.randint(15, 45))}." for _ in range(8))
        start = rng.randint(1, 14)
        passage = " ".join(source.split()[start : start + length])
        if length < 50:
            source = source.replace(".", "")
            passage = passage.replace(".", "")
        rows += [(length, source), (100 + length, f"Before {passage} after.")]
        expected |= {
            length: source,
            100 + length: "Before after." if length >= 50 else rows[-1][1],
        }
    assert dict(run_sentence_dedup(spark, rows)) == expected


@pytest.mark.parametrize(("slice_bytes", "size"), [(300, 7), (2**20, 50)])
def test_word_windows_match_brute_force(spark, monkeypatch, slice_bytes, size):
    monkeypatch.setattr(sentence_dedup, "_SLICE_BYTES", slice_bytes)
    rng = random.Random(4)
    seen = set()
    rows = []
    expected = {}
    word_pool = [
        *prose(rng, 100 * size).split(),
        *["la"] * 3 * size,
        *rng.choices(["a", "b"], k=20 * size),
    ]
    for doc_id in range(100):
        starts = rng.choices(range(len(word_pool)), k=rng.randint(0, 4))
        words = [
            word
            for start in starts
            for word in word_pool[start : start + rng.randint(1, 3 * size)]
        ]
        padded_words, removed = [
            word + rng.choice([" ", "  ", "\t"]) for word in words
        ], set()
        for start in range(len(words) - size + 1):
            window = tuple(words[start : start + size])
            removed.update(range(start, start + size) if window in seen else ())
            seen.add(window)
        rows.append((doc_id, "".join(padded_words)))
        expected[doc_id] = "".join(
            word for i, word in enumerate(padded_words) if i not in removed
        )
    rng.shuffle(rows)
    assert (
        dict(run_sentence_dedup(spark, rows, SpanRule(3, 1, 10**6, size))) == expected
    )


def brute_force_dedup(texts: dict[int, str], window_size: int | None) -> dict[int, str]:
    """Apply the default span rule to each text in ID order, tracking all previously seen spans in a set."""

    def is_valid_span(span_sentences: list[bytes]) -> bool:
        num_bytes = sum(map(len, span_sentences))
        return num_bytes >= 160 or num_bytes >= 50 and len(span_sentences) >= 3

    seen, deduped = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        boundaries = find_sentence_boundaries(data)
        doc_sentences = [
            b" ".join(data[start:end].split())
            for start, end in zip(boundaries, boundaries[1:])
        ]
        ranges = set()
        for i in range(len(boundaries)):
            forward_ranges = ((i, stop) for stop in range(i, len(boundaries)))
            for candidates in (
                forward_ranges,
                ((first, i) for first in range(i, -1, -1)),
            ):
                ranges.update(
                    islice(
                        (
                            bounds
                            for bounds in candidates
                            if is_valid_span(doc_sentences[slice(*bounds)])
                        ),
                        1,
                    )
                )
        spans = [
            (b"\n".join(doc_sentences[first:stop]), boundaries[first], boundaries[stop])
            for first, stop in sorted(ranges)
        ]
        matches = list(re.finditer(rb"(\S+)\s*", data)) if window_size else []
        words = [match[1] for match in matches]
        for first in range(len(matches) - (window_size or 1) + 1):
            spans.append(
                (
                    tuple(words[first : first + window_size]),
                    matches[first].start(),
                    matches[first + window_size - 1].end(),
                )
            )
        keep_mask = bytearray([1]) * len(data)
        for span, start, end in spans:
            if span in seen:
                keep_mask[start:end] = bytes(end - start)
            seen.add(span)
        deduped[doc_id] = bytes(compress(data, keep_mask)).decode()
    return deduped


def test_documents_table_matches_brute_force_with_and_without_word_windows(
    spark, small_dir
):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    deduped_df = queries.repeated_sentences(spark, small_dir).select("doc_id", "text")
    assert dict(deduped_df.collect()) == brute_force_dedup(texts, 50) != texts
    assert dict(
        run_sentence_dedup(spark, texts.items(), SpanRule(words=None))
    ) == brute_force_dedup(texts, None)


@pytest.mark.parametrize("rows", [[], [(1, " ")]])
def test_input_without_sentences_is_unchanged(spark, rows):
    assert run_sentence_dedup(spark, rows) == rows
