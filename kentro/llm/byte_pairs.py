"""Encode texts to token ids with ``tokenizers``, caching the ids of each distinct word."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kentro.llm.batches import SPACE, to_binary_array, lengths_to_bounds, flatten_bytes

_CACHE_BYTES = 24 << 20
_PARTS_PER_CALL = 256

# Byte class flags: ASCII letters, word terminators, and lead bytes of whitespace characters.
_LETTER, _STOP, _BLANK = 1, 2, 4
_STOP_BYTES = b".,\n"
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    _LETTER * bytes([byte]).isalpha()
    + _STOP * (byte in _STOP_BYTES)
    + _BLANK * (byte in _WHITESPACE_LEAD_BYTES)
    for byte in range(256)
)


class TokenEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, plus an end id.

    A byte-level tokenizer never merges across the space before a word, or a letter with a following
    period, comma or newline. Texts are therefore split at those points and the ids of each part are
    cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_byte_level_tokenizer(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        max_id = max(end_id, *vocabulary.values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = end_id
        # Byte-level tokens represent each byte as one character.
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._parts = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._may_cut:
            encodings = self._tokenizer.encode_batch_fast(
                texts.tolist(), add_special_tokens=False
            )
            return [
                np.array([*encoding.ids, self._end_id], self.dtype)
                for encoding in encodings
            ]
        data, bounds = flatten_bytes(texts)
        split_points = _find_split_points(data, bounds)
        parts = to_binary_array(data, split_points).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._recall(parts.dictionary).take(parts.indices)
        )
        ends = offsets[split_points.searchsorted(bounds[1:])] // self.dtype.itemsize
        ids = np.insert(packed.view(self.dtype), ends, self._end_id)
        return np.split(ids, ends + np.arange(1, len(ends) + 1))[:-1]

    def _recall(self, parts: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct parts, encoding only the cache misses."""
        if self._parts.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._parts) // 2
            self._parts, self._ids = self._parts[:half], self._ids[:half]
        # Arrow rehashes the second argument on every call, so it must be the smaller array.
        matches = pc.index_in(self._parts, parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(misses))
        self._parts = pa.concat_arrays([self._parts, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_parts(misses)])
        return self._ids.take(cache_indices)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Encode parts, joining word-initial ones to the previous to save per-string overhead."""
        (data, offsets), ids = flatten_bytes(parts), []
        is_boundary = np.append(~_word_starts(data, offsets)[offsets[:-1]], True)
        is_boundary[::_PARTS_PER_CALL] = True
        for start in range(0, len(parts), _PARTS_PER_CALL):
            batch = slice(start, start + _PARTS_PER_CALL + 1)
            strings = (
                to_binary_array(data, offsets[batch][is_boundary[batch]])
                .cast(pa.string())
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
        ids = np.array(ids, self.dtype)
        bounds = lengths_to_bounds(self._token_bytes[ids]).searchsorted(offsets)
        return to_binary_array(ids, bounds * ids.itemsize)


def _classes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a word, with an extra entry for the end offset."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == SPACE) & (_classes(data[1:]) & _BLANK == 0)
    # A trailing space does not start a word: the following bytes belong to the next text.
    is_start[bounds[1:] - 1] = False
    return is_start


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    classes = _classes(data)
    is_split = _word_starts(data, bounds)
    is_split[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] & _STOP != 0)
    is_split[bounds] = True
    return np.flatnonzero(is_split)


def _is_byte_level_tokenizer(config: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        has_options = token["lstrip"] or token["rstrip"] or token["single_word"]
        content = token["content"].encode()
        return (
            not has_options
            and content.isascii()
            and set(content).isdisjoint(b" " + _STOP_BYTES)
        )

    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(map(is_split_safe, config["added_tokens"]))
    )
