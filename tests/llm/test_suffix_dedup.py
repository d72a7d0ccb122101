"""Test byte-level substring deduplication against a brute-force reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensefinder.llm import queries, suffix_array, suffix_dedup
from sensefinder.llm.spans import remove_spans_with_stats
from sensefinder.llm.suffix_dedup import remove_repeated_strings, find_repeated_spans
from sensefinder.operators.distribution import BROADCAST_LIMIT_SETTING
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length=50) -> list[tuple]:
    """Return the expected ``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded_rows:
        removed_mask = [False] * len(data)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                sum(is_removed for is_removed, _ in groupby(removed_mask)),
                kept_bytes,
            )
        )
    return sorted(results, key=repr)


def outcome(deduped_df) -> list[tuple]:
    rows = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    ).collect()
    return sorted(((*row[:4], bytes(row[4])) for row in rows), key=repr)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = prose(rng, 80)
    long_text = prose(rng, 30_000)
    texts = [
        None,
        "",
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 500,
        "ab" * 300,
        "ba" * 200,
        "\0" * 70,
        "\0" * 60,
    ]
    texts += [
        long_text,
        long_text[70_000:],
        long_text[:40] + long_text[41:66_000],
        passage[:30],
        passage[30:60],
        *[passage] * 40,
    ]
    for _ in range(150):
        start = rng.randrange(len(passage))
        texts.append(
            prose(rng, rng.randint(0, 9))
            + passage[start : start + rng.randint(35, 90)]
            + prose(rng, 4)
        )
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    other_text = prose(rng, 30)
    return [
        *rows,
        *rows[9:20],
        (None, passage),
        (2**41, other_text),
        (2**41, f"{other_text} {passage}"),
        (2**42, other_text * 2),
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"ab" * 9, b"\xff" * 20]), min_size=1),
    st.integers(8, 70),
)
def test_suffixes_are_sorted_to_requested_depth(chunks, depth):
    data = b"".join(chunks)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SUFFIXES_PER_STEP", 7)
        order = suffix_array.sort_suffixes(
            np.frombuffer(data, np.uint8), depth
        ).tolist()
    prefixes = [
        data[start : start + depth] for start in order if start + depth <= len(data)
    ]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


def test_edge_case_rows_match_brute_force(spark):
    deduped_df = remove_repeated_strings(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "n_removed",
        "removed_spans",
        "kept_bytes",
    ]
    assert outcome(deduped_df) == brute_force_dedup(make_edge_case_rows())


@pytest.mark.parametrize("length", [11, 50])
def test_bucket_splitting_and_sharding_preserve_results(
    spark, configure, monkeypatch, length
):
    configure({BROADCAST_LIMIT_SETTING: "-1"})
    for name in (
        "_SLICE_BYTES",
        "_RUNS_PER_SHARD",
        "_RUNS_PER_STEP",
        "_BYTES_PER_SORT",
    ):
        monkeypatch.setattr(suffix_dedup, name, 2000)
    docs_df = documents(spark, make_edge_case_rows())
    deduped_df = remove_spans_with_stats(
        docs_df, find_repeated_spans(docs_df, length, crowded_above=3)
    )
    assert outcome(deduped_df) == brute_force_dedup(make_edge_case_rows(), length)


def test_task_emits_hot_bucket_run_and_its_bytes_only_once(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SLICE_ROWS", 10)
    text = prose(random.Random(2), 20).encode()[:50]
    batch = pa.RecordBatch.from_pylist(
        [
            {
                "doc_id": doc_id,
                "variant": 0,
                "text": text,
                "anchors": [*range(50)],
                "crowded": [0],
            }
            for doc_id in range(1000)
        ]
    )
    blocks = pa.Table.from_batches(suffix_dedup._shard_runs(50, 7, [batch]))
    assert [
        weight for block in blocks["weight"].to_pylist() for weight in block if weight
    ] == [1000]
    segments = pa.Table.from_batches(suffix_dedup._extract_segments(50, [batch]))
    assert len(segments) == 1000 and segments["bytes"].drop_null().to_pylist() == [text]


def test_splitting_multibyte_character_leaves_valid_text(spark):
    shared = "s" * 49
    docs_df = documents(spark, [(1, f"{shared}é"), (2, f"<{shared}ü>")])
    row = remove_repeated_strings(docs_df).filter("doc_id = 2").first()
    assert (row.text, bytes(row.kept_bytes), row.removed_spans) == (
        "<>",
        b"<\xbc>",
        [(1, 51)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "short")]])
def test_empty_or_short_input_is_unchanged(spark, rows):
    assert (
        sorted(
            remove_repeated_strings(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )


def test_documents_table_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    digests = sorted((*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected)
    assert sorted(queries.repeated_strings(spark, small_dir).collect()) == digests
