"""Batch tokenisation with a word-level cache, so that the cost scales with the number of distinct words."""

import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlens.llm.chunks import to_flat_bytes, from_flat_bytes

TOKEN_ID = np.dtype("<u4")
# Each task caches the first distinct words it sees, up to this limit. These include the most frequent words.
MAX_CACHED_WORDS = 400_000
WORDS_PER_CALL = 64


def load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Build the ``Encoder`` constructor arguments from a tokenizer's JSON definition.

    Broadcast the result so that each worker builds one tokenizer for all its tasks: the library never frees
    a tokenizer's cache once it has been used.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _token_sizes(json.loads(tokenizer_json))


class Encoder:
    """Encodes texts as token ids. With a byte-level BPE tokenizer, each distinct word is encoded only once."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None):
        # Each task has a single core, and every extra thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        # A special token can span word boundaries, so the rare text that contains one is encoded without splitting.
        if self._added_tokens:
            has_special_token = pc.match_substring_regex(
                texts, "|".join(map(re.escape, self._added_tokens))
            )
            for row in pc.indices_nonzero(has_special_token).to_pylist():
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = to_flat_bytes(
            self._look_up(from_flat_bytes(data, word_offsets, pa.large_string()))
        )
        return (
            ids.view(TOKEN_ID),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are indexed in first-seen order, so cached words keep their indices."""
        cached_words = self._words[:MAX_CACHED_WORDS]
        dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [
                self._ids[: len(cached_words)],
                self._encode_words(self._words[len(cached_words) :]),
            ]
        )
        return self._ids.take(dict_encoded.indices[len(cached_words) :])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating the plain ones (a space followed by letters) to avoid most tokenizer calls.

        Concatenation does not change their tokens, and the result is split back into words by token byte length.
        """
        is_plain = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        data, offsets = to_flat_bytes(words.filter(is_plain))
        ids, _ = self._encode_each(
            from_flat_bytes(
                data,
                np.append(offsets[:-1:WORDS_PER_CALL], len(data)),
                pa.large_string(),
            )
        )
        plain_ids = from_flat_bytes(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        )
        other_ids = from_flat_bytes(*self._encode_each(words.filter(~is_plain)))
        return pa.concat_arrays([other_ids, plain_ids]).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), TOKEN_ID
        ), np.cumsum([0, *map(len, id_lists)])


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None if a token could span a ``_find_word_boundaries`` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    ):
        return None
    return np.bincount(
        list(model["vocab"].values()), list(map(len, model["vocab"]))
    ).astype(np.int64)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pre-tokenizer splits regardless of context.

    It always splits before whitespace that follows a visible character, before an ASCII non-letter that follows
    a letter, and after a single newline between visible characters.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_ascii_non_letter = ~is_letter & (data < 0x80)
    # All two-byte characters from U+00C0 onwards are visible, and all but two of those up to U+00FF are letters.
    is_lead_byte = data - np.uint8(0xC3) <= 0xDF - 0xC3
    ends_visible = data - np.uint8(0x21) < 0x7F - 0x21
    starts_visible = ends_visible | is_lead_byte
    ends_visible[1:] |= is_lead_byte[:-1]
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
        | is_letter[:-1] & is_ascii_non_letter[1:]
    )
    is_boundary[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & starts_visible[2:]
    return is_boundary
