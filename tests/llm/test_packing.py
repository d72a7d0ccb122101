"""Test lossless round-tripping of token IDs through sequence packing, and Hilbert curve ordering."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from sensefinder.llm import queries, tokenization
from sensefinder.llm.packing import (
    TOKEN_ID_DTYPE,
    hilbert_keys,
    pack_documents,
    build_training_sequences,
)
from tests.llm.samples import documents, prose, with_conflicting_columns

TOKENIZER = queries.load_default_tokenizer()
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER.definition)
FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'",
    "s",
    "é",
    "7",
    ".",
    "語",
    "🌿",
]


def encode_token_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "word", "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenization, "_MEMO_BYTES", 2000)
        token_ids, lengths = TOKENIZER.encode(pa.array(texts))
    assert [
        text_token_ids.tolist()
        for text_token_ids in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == list(map(encode_token_ids, texts))


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    lowercase_tokenizer = Tokenizer.from_str(TOKENIZER.definition)
    lowercase_tokenizer.normalizer = Lowercase()
    tokenizer = tokenization.BatchTokenizer(lowercase_tokenizer.to_str())
    assert not tokenizer.by_word
    assert tokenizer.encode(pa.array(["Some Words"]))[0].tolist() == encode_token_ids(
        "Some Words", lowercase_tokenizer
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_through_sequences(spark):
    rng = random.Random(1)
    rows = [(doc_id, prose(rng, rng.randint(0, 60))) for doc_id in range(40)] + [
        (doc_id, "copy") for doc_id in range(40, 70)
    ]
    rows += [
        (70, None),
        (71, prose(rng, 20_000)),
        (None, "no id"),
        rows[3],
        (3, "another text"),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        TOKENIZER,
        1,
        sequence_length=100,
    )
    sequences = sorted(
        build_training_sequences(pieces_df, pad_id=-1, sequence_length=100).collect()
    )

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(sum(row.lengths) == len(row.input_ids) == 100 for row in sequences[:-1])
    token_stream = np.array(
        [token for row in sequences for token in row.input_ids[: sum(row.lengths)]]
    )
    token_doc_ids = [
        doc_id
        for row in sequences
        for doc_id, length in zip(row.doc_ids, row.lengths)
        for _ in range(length)
    ]
    doc_boundaries = [0, *np.flatnonzero(token_stream == 1) + 1]
    unpacked = [
        (*set(token_doc_ids[start:end]), token_stream[start : end - 1].tolist())
        for start, end in pairwise(doc_boundaries)
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((doc_id, encode_token_ids(text)) for doc_id, text in rows), key=repr
    )

    shuffled_pieces_df = pack_documents(
        documents(spark, rows[::-1]).repartition(5), TOKENIZER, 1, sequence_length=100
    )
    assert sorted(shuffled_pieces_df.collect(), key=repr) == sorted(
        pieces_df.collect(), key=repr
    )


@pytest.mark.parametrize(
    ("texts", "expected"), [(0, []), (2, [[1, 1]]), (3, [[1, 1, 1, 0, 0, 0, 0, 0]])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, texts, expected):
    pieces_df = pack_documents(
        documents(spark, enumerate([""] * texts)), TOKENIZER, 1, sequence_length=8
    )
    assert [
        row.input_ids
        for row in build_training_sequences(pieces_df, 0, sequence_length=8).collect()
    ] == expected


def test_documents_table_is_packed_contiguously_in_similarity_order(spark, small_dir):
    docs_by_id = {
        row.doc_id: row
        for row in queries.read_table(spark, small_dir, "documents").collect()
    }
    token_ids_by_doc = {
        doc_id: np.array([*encode_token_ids(row.text), 1], TOKEN_ID_DTYPE)
        for doc_id, row in docs_by_id.items()
    }
    packed_counts, global_offset = {}, 0
    for piece in (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts.get(piece.doc_id, 0),
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id], global_offset = (
            piece.start + piece.length,
            global_offset + piece.length,
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    languages = np.array([docs_by_id[doc_id].lang for doc_id in packed_counts])
    assert (
        np.mean(languages[1:] == languages[:-1])
        > np.mean(languages[:, None] == languages) + 0.2
    )
