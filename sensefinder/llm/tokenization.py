"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sensefinder.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    lists,
)

# When the word-to-ids cache exceeds this size, the newer half is evicted, since common words are cached early.
_MEMO_BYTES = 2**26

_WORDS_PER_CALL = 2**6

# Lead bytes of the two- and three-byte UTF-8 sequences that cover all non-ASCII whitespace.
_TWO_BYTE_SPACE_LEAD_BYTE = 0xC2
_THREE_BYTE_SPACE_LEAD_BYTES = (0xE1, 0xE2, 0xE3)

_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = (string.punctuation + "\n").encode()


class BatchTokenizer:
    """Batch tokenizer that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges a visible character with a following space, or a letter or digit
    with following punctuation. For such tokenizers, texts are split into words at those boundaries, and the
    library encodes each distinct word only once.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.by_word = _is_plain_byte_level_bpe(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def from_file(cls, path: str) -> BatchTokenizer:
        """Load a tokenizer definition. It is serialized with the tasks, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. The vocabulary represents each byte as one character."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token) for token_id, token in self._added_tokens.items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)

    @cached_property
    def _added_tokens(self) -> dict[int, bytes]:
        return {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }

    @cached_property
    def _parts(self) -> np.ndarray:
        """Lookup table of the byte pairs that no token can span, indexed by the pair as a big-endian integer."""
        is_boundary = np.zeros((256, 256), bool)
        is_boundary[ord(" ") + 1 :, ord(" ")] = True
        is_boundary[np.ix_(list(_LETTERS_AND_DIGITS), list(_PUNCTUATION))] = True
        for token in self._added_tokens.values():
            for pair in pairwise(token):
                is_boundary[pair] = False
        return is_boundary.ravel()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, self._ids.type)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        data, bounds = flatten_bytes(texts)
        word_bounds = self._word_edges(data, bounds)
        words = unflatten_bytes(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return ids.flatten().to_numpy(), np.diff(
            token_offsets[np.searchsorted(word_bounds, bounds)]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        self._words, self._ids = pa.concat_arrays([self._words, uncached_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, mapping ids to words by token byte length because offset tracking is much slower."""
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        flat_ids = []
        for start in range(0, len(word_strings), _WORDS_PER_CALL):
            batch = [word_strings[start : start + _WORDS_PER_CALL]]
            flat_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.uint32)
        return lists(
            ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_sizes[ids]), flatten_bytes(words)[1]
                )
            ),
        )

    def _word_edges(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text and word boundaries. Texts are never split right after possible whitespace."""
        is_boundary = np.zeros(len(data) + 4, bool)
        is_boundary[1 : len(data)] = self._parts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[np.flatnonzero(data == _TWO_BYTE_SPACE_LEAD_BYTE) + 2] = False
        for lead_byte in _THREE_BYTE_SPACE_LEAD_BYTES:
            is_boundary[np.flatnonzero(data == lead_byte) + 3] = False
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE that encodes every text losslessly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or model.get("type") != "BPE"
    ):
        return False
    missing_bytes = set(ByteLevel.alphabet()) - set(model["vocab"])
    unsupported_features = [
        config.get("normalizer"),
        pre_tokenizer["add_prefix_space"],
        missing_bytes,
    ]
    unsupported_features += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_features += [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    return not any(unsupported_features)
