"""Batch-encode texts with the `tokenizers` library, caching token ids so each distinct word is encoded once."""

from __future__ import annotations

import json
import os
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayframe.llm.words import lengths_to_offsets

# A task clears its token id cache once the cached words exceed this many bytes.
CACHE_BYTES = 16 << 20

_WORDS_PER_CALL = 256
# UTF-8 lead bytes that cannot start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without padding or truncation.

    A plain byte-level tokenizer always starts a new token at a space before a visible character, and at a
    comma or period after a letter. For these tokenizers, texts are split at those boundaries and repeated
    words are served from a cache. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the `len(texts) + 1` offsets that delimit them."""
        if not self._cuts_at_spaces:
            return self._ask(texts)
        if self._words.nbytes > CACHE_BYTES:
            self._forget()
        data, text_offsets = _to_utf8_buffers(texts)
        is_boundary = _word_start_mask(data, text_offsets)
        punctuation_offsets = (
            np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        )
        is_boundary[punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]] = (
            is_boundary[text_offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, _from_utf8_buffers(data, word_offsets)]
        ).dictionary_encode()
        self._learn(dict_encoded.dictionary[n_cached:])
        self._words = dict_encoded.dictionary
        ids = self._ids.take(dict_encoded.indices[n_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode new words in batches and cache their ids.

        A word without a leading space could merge with the previous word, so it starts a new batch.
        """
        data, offsets = _to_utf8_buffers(words)
        is_batch_start = ~_word_start_mask(data, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._ask(_from_utf8_buffers(data, offsets[is_batch_start]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(token_offsets, ids)]
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _cuts_at_spaces(config: dict) -> bool:
    """Return whether the tokenizer splits only on the standard byte-level pattern and has a token for every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or model.get("type") != "BPE"
    ):
        return False
    unsupported_features = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported_features += [token["lstrip"], token["rstrip"], token["single_word"]]
        unsupported_features += [
            char in ",." or not "!" <= char <= "~" for char in token["content"]
        ]
    return (
        not any(unsupported_features)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark each space that precedes a visible character in the same text. The mask has `len(data) + 1` entries."""
    is_word_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_offsets[_IS_VISIBLE_LEAD_BYTE[data[space_offsets + 1]]]] = True
    is_word_start[offsets - 1] = False
    return is_word_start


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the byte offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
