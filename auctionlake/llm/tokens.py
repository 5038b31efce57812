"""Encode texts as token ids using a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from auctionlake.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization regex that a byte-level tokenizer applies before the BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The lookahead doubles the cost per word and only matters for consecutive whitespace characters.
_FAST_SPLIT_PATTERN = _SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
_DOUBLE_WHITESPACE = r"[\t-\r\x85\p{Z}]{2}"
# Tokenizer files map these bytes to the same code points, and all other bytes, in order, to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Word delimiter for batch encoding. It cannot occur inside a word, because texts are split before its space.
_WORD_END = "! ?"
_WORDS_PER_CALL = 20_000
# Words of up to this many bytes are stored whole as cache keys, so a hash collision never causes a false hit.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)).view(
    np.uint64
)
_KEY_HASH_MULTIPLIERS = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
_IDS_PER_SLOT = 8


class Vocabulary(NamedTuple):
    """Token ids for the BPE byte strings (`ranks`) and for the `added` tokens, which are matched whole."""

    ranks: dict[bytes, int]
    added: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a `tokenizers` JSON file. Defaults to the byte-level vocabulary in the `TOKENIZER_DIR` directory."""
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_bytes()
    )
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            "The tokenizer must be byte-level, split words, and neither normalise nor prefix a text."
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError("The tokenizer's ids must follow the order of its merges.")

    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    bpe_tokens = (
        (token, token_id)
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    )
    return Vocabulary(
        {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in bpe_tokens
        },
        added_tokens,
    )


class Encoder:
    """A caching BPE encoder that produces the same ids as `tokenizers`, running merges only on cache misses.

    A byte-level tokenizer never merges whitespace with a preceding non-whitespace character, so a text
    can be split at those boundaries and encoded word by word.

    The cache is direct-mapped with `2 ** slot_bits` slots, each holding the last word that hashed to it.
    By default it uses about 50 MB, regardless of how much text is encoded.
    """

    def __init__(
        self, vocabulary: Vocabulary, end_id: int, slot_bits: int = 20
    ) -> None:
        max_id = max(*vocabulary.ranks.values(), *vocabulary.added.values(), end_id)
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._word_end_id = max_id + 1
        special_tokens = {**vocabulary.added, _WORD_END: self._word_end_id}
        self._merges, self._quick_merges = (
            tiktoken.Encoding(
                "words",
                pat_str=pattern,
                mergeable_ranks=vocabulary.ranks,
                special_tokens=special_tokens,
            )
            for pattern in (_SPLIT_PATTERN, _FAST_SPLIT_PATTERN)
        )
        # Each slot stores the two halves of a word's key, then the offset and count of its token ids in `_ids`.
        self._slots = np.zeros((1 << slot_bits, 4), np.uint64)
        self._slot_bits = slot_bits
        self._ids = np.empty(_IDS_PER_SLOT << slot_bits, self.dtype)
        self._ids_used = 0

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode each text as its ids plus the end id, packed as `dtype` bytes, in one array per `iter_text_slices` slice."""
        batches = []
        for row_slice in iter_text_slices(texts):
            words, word_offsets = _split_into_words(texts[row_slice])
            starts, counts = self._locate(words)
            offsets = lengths_to_offsets(counts)[word_offsets]
            ids = np.insert(
                self._ids.take(concat_ranges(starts, counts)), offsets[1:], self._end_id
            )
            batches.append(
                unflatten_bytes(
                    ids.view(np.uint8),
                    (offsets + np.arange(len(offsets))) * self.dtype.itemsize,
                )
            )
        return batches

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of each word's token ids in `_ids`, encoding and appending cache misses."""
        data, offsets = flatten_bytes(words)
        # Reset the cache if `_ids` could overflow. A word never has more tokens than bytes.
        if self._ids_used + len(data) > len(self._ids):
            self._slots[:], self._ids_used = 0, 0
            self._ids = np.empty(
                max(len(data), _IDS_PER_SLOT << self._slot_bits), self.dtype
            )

        keys, fits_key = _compute_cache_keys(data, offsets)
        hashes = (keys[:, 0] ^ (keys[:, 0] >> 29)) * _KEY_HASH_MULTIPLIERS[0] + keys[
            :, 1
        ] * _KEY_HASH_MULTIPLIERS[1]
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0]) | (entries[:, 1] != keys[:, 1]) | ~fits_key
        )
        if len(misses):
            new_entries = np.hstack(
                [keys.take(misses, axis=0), self._add(words.take(misses))]
            )
            is_cacheable = fits_key[misses]
            entries[misses], self._slots[slots[misses[is_cacheable]]] = (
                new_entries,
                new_entries[is_cacheable],
            )
        return entries[:, 2].astype(np.int64), entries[:, 3].astype(np.int64)

    def _add(self, words: pa.Array) -> np.ndarray:
        """Append the token ids of the distinct words to `_ids` and return an (offset, count) row per input word."""
        dict_array = pc.dictionary_encode(words)
        data, offsets = flatten_bytes(self._encode_words(dict_array.dictionary))
        bounds = self._ids_used + offsets // self.dtype.itemsize
        self._ids[bounds[0] : bounds[-1]], self._ids_used = (
            data.view(self.dtype),
            bounds[-1],
        )
        return (
            np.column_stack([bounds[:-1], np.diff(bounds)])
            .astype(np.uint64)
            .take(dict_array.indices.to_numpy(), axis=0)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = words
        needs_lookahead = pc.match_substring_regex(
            words.view(pa.string()), _DOUBLE_WHITESPACE
        )
        for encoding, mask in (
            (self._merges, needs_lookahead),
            (self._quick_merges, pc.invert(needs_lookahead)),
        ):
            if mask.true_count:
                encoded = pc.replace_with_mask(
                    encoded, mask, self._merged(encoding, words.filter(mask))
                )
        return encoded

    def _merged(self, encoding: tiktoken.Encoding, words: pa.Array) -> pa.Array:
        batches = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            delimited, _ = flatten_bytes(
                words[start : start + _WORDS_PER_CALL], _WORD_END.encode()
            )
            ids = encoding.encode_to_numpy(
                delimited.tobytes().decode(), allowed_special="all"
            )
            word_ends = np.flatnonzero(ids == self._word_end_id)
            offsets = (
                np.append(0, word_ends - np.arange(len(word_ends)))
                * self.dtype.itemsize
            )
            batches.append(
                unflatten_bytes(
                    np.delete(ids, word_ends).astype(self.dtype).view(np.uint8), offsets
                )
            )
        return pa.concat_arrays(batches)


def make_worker_encoder_getter(
    spark: SparkSession, vocabulary: Vocabulary, end_id: int
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per Python worker, so tasks reuse its word cache.

    The encoder is stored in the worker's copy of a broadcast variable, so it is released when the worker
    moves on to tasks that do not use the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": tuple(vocabulary)})

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                Vocabulary(*worker_state["vocabulary"]), end_id
            )
        return worker_state["encoder"]

    return get_encoder


def _compute_cache_keys(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key and whether the whole word fits in it.

    A key is the word's leading bytes, bitwise inverted and zero-padded, as two uint64 values. UTF-8 never
    contains 0xFF, so padding cannot be mistaken for text, and an unused slot represents the empty word.
    """
    lengths = np.diff(offsets)
    inverted = np.append(~data, np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", inverted, strides=(1,))
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
    return keys, lengths <= _KEY_BYTES


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words with their leading whitespace, plus a final empty word, and each text's first word index."""
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last, third_last = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace has the lead byte 0xC2 if it is two bytes long, or 0xE1 to 0xE3 if it is three.
    maybe_whitespace = (last >= 0x80) & (
        (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        candidates[(last > ord(" ")) & ~maybe_whitespace]
    ] = True
    starts = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )
