"""Encode text as token ids using the ``tokenizers`` library."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from beatbook.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_string_array,
    flatten_list_array,
    lengths_to_offsets,
)
from beatbook.llm.words import WordCache, split_at_boundaries, to_python_strings

_SPACE, _LINE_FEED = b" \n"
# Bytes below the ASCII digits are whitespace, control characters and the most common punctuation.
_FIRST_DIGIT = ord("0")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 256


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE always starts a token at a space followed by a visible character, at the end of a run of letters,
    and after a single line feed. For these tokenizers, texts are split at those boundaries and each distinct word is
    encoded once and cached. All other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        config = json.loads(tokenizer_json)
        if _is_plain_byte_bpe(config):
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
            self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
            self._opens_word = np.arange(256) > _SPACE
            self._opens_word[
                _WIDE_SPACE_BYTES + [token[0] for token in added_tokens.values()]
            ] = False
            self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets into them."""
        if self._memo is None:
            return self._encode(texts)
        data, offsets = flatten_string_array(texts)
        words, word_offsets = split_at_boundaries(
            data, offsets, self._cuts(data, offsets)
        )
        ids, id_offsets = flatten_list_array(self._memo(words))
        return ids, id_offsets[word_offsets]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = data < _FIRST_DIGIT
        is_boundary[offsets[offsets > 0] - 1] = False
        positions = np.flatnonzero(is_boundary)
        previous = data[positions - 1]
        current = data[positions]
        word_follows = self._opens_word[data[positions + 1]]
        is_boundary[positions] = (
            _IS_LETTER[previous] | (current == _SPACE) & word_follows
        )
        is_boundary[
            positions[
                (current == _LINE_FEED)
                & (previous > _SPACE)
                & (previous < 128)
                & word_follows
            ]
            + 1
        ] = True
        return is_boundary

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Return each word's token ids, concatenating space-prefixed words to amortise tokenizer call overhead."""
        data, offsets = flatten_string_array(words)
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_batch_boundary = np.append(
            (first_bytes != _SPACE) | ~self._opens_word[second_bytes], True
        )
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode(to_string_array(data, offsets[is_batch_boundary]))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in to_python_strings(texts)
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_never_split, config["added_tokens"]))
    )


def _is_never_split(token: dict) -> bool:
    is_context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
    return min(token["content"].encode()) >= _FIRST_DIGIT and not is_context_dependent
