"""Tokenise texts with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE never merges across the boundaries of its pre-tokenizer regex. Splitting a text only where that
regex is guaranteed to split therefore gives the same ids, and most of the resulting words are cache hits.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from payladder.llm import arrays

_MEMORY_BYTES = 48 << 20
_SPLIT_AT_ONCE = 5 << 20
_ENCODE_BATCH_SIZE = 1 << 17
_BEFORE, _BETWEEN = 1, 2
_WORD_AWARE_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
    "fuse_unk",
)


class WordLevelCachingEncoder:
    """Encoder that returns exactly the ids of the tokenizer in ``tokenizer_json``, without adding special tokens.

    Broadcast it so that each worker has one instance, whose word cache is shared by all tasks of the job and
    released with the next job.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_safe_split_table(json.loads(tokenizer_json)).ravel()
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the offsets of each text's ids."""
        data, offsets = arrays.byte_view(texts)
        chunk_size = len(data) // (len(data) // _SPLIT_AT_ONCE + 1) + 1
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        for start in range(0, len(data), chunk_size):
            chunk = data[start : start + chunk_size + 1]
            split_types = self._cuts[chunk[:-1].astype(np.uint16) << 8 | chunk[1:]]
            is_word_start[start : start + len(split_types)] |= split_types == _BEFORE
            is_word_start[start + 1 : start + len(chunk)] |= split_types == _BETWEEN

        id_chunks = [np.empty(0, np.uint32)]
        id_offsets = np.zeros_like(offsets)
        start = 0
        while start < len(data):
            end = min(start + chunk_size, len(data))
            word_offsets = is_word_start[
                start : end + is_word_start[end:].argmax() + 1
            ].nonzero()[0]
            words = arrays.binary_array(data[start:], word_offsets).dictionary_encode()
            ids, token_counts = arrays.list_view(
                self._ids_of(words.dictionary).take(words.indices)
            )
            id_chunks.append(ids)
            id_offsets += arrays.sizes_to_offsets(token_counts)[
                word_offsets.searchsorted(np.minimum(offsets - start, word_offsets[-1]))
            ]
            start += word_offsets[-1]
        return np.concatenate(id_chunks), id_offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        batch_slices = arrays.slice_by_size(
            pc.binary_length(uncached_words).to_numpy(), _ENCODE_BATCH_SIZE
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._tokenize(uncached_words[batch_slice])
                    for batch_slice in batch_slices
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _build_safe_split_table(tokenizer_config: dict) -> np.ndarray:
    """Mark each byte pair that is safe to split ``_BEFORE`` or ``_BETWEEN``. Unsupported tokenizers get no splits."""
    split_table = np.zeros((256, 256), np.uint8)
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    added_tokens = tokenizer_config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or tokenizer_config["normalizer"]
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
    ):
        return split_table

    letters = list(string.ascii_letters.encode())
    punctuation = list(string.punctuation.encode())
    # UTF-8 lead bytes from C3 upwards, except E1 to E3, never start a whitespace character.
    non_whitespace_bytes = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    split_table[ord(" "), non_whitespace_bytes] = _BEFORE
    split_table[np.ix_(letters, punctuation)] = _BETWEEN
    split_table[0x21:0x7F, ord("\n")] = _BETWEEN
    # Split scripts without spaces between characters that no BPE merge can join. These bytes never end whitespace.
    last_bytes = [
        byte for byte in range(0x8B, 0xC0) if byte not in (0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
    ]
    model = tokenizer_config["model"]
    if model.get("type") == "BPE" and not any(map(model.get, _WORD_AWARE_OPTIONS)):
        split_table[last_bytes, 0xE3:0xF5] = np.where(
            _build_byte_adjacency_table(model["vocab"])[last_bytes, 0xE3:0xF5],
            0,
            _BETWEEN,
        )
    for token in added_tokens:
        token_bytes = list(f" {token['content']}".encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = 0
        if token["content"].endswith(" "):
            split_table[ord(" ")] = 0
    return split_table


def _build_byte_adjacency_table(vocabulary: Iterable[str]) -> np.ndarray:
    """Return a table of whether each byte pair occurs consecutively within any token."""
    # A byte-level vocabulary maps printable bytes to themselves, and the rest to characters starting at U+0100.
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    decoded_vocabulary = " ".join(vocabulary).translate(
        dict(enumerate(unprintable, 0x100))
    )
    data = np.frombuffer(decoded_vocabulary.encode("latin-1", "replace"), np.uint8)
    is_adjacent = np.zeros((256, 256), bool)
    is_adjacent[data[:-1], data[1:]] = True
    return is_adjacent
