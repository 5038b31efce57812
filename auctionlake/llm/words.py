"""Vectorized tokenization and character normalization for text batches, with no per-word or per-character objects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auctionlake.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE_BYTE = ord(" ")
# Regex character ranges for scripts written without spaces: Thai, Lao, kana and Han.
UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    `data` holds the texts, each followed by a space, at `byte_offsets`. Word `i` is
    `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = flatten_bytes(texts, b" ")
        self.in_word = (self.data != SPACE_BYTE) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of the words, each followed by exactly one space, and the word offsets."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = SPACE_BYTE, True
        return data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunk_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(
                    chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
                + remaining_bytes.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(long_word_indices), extra_chunk_counts
        )
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes


class CharacterMap:
    """Maps each character to one character or none, calling the mapping function once per distinct character."""

    _UNSEEN, _DROPPED = 0, 0x110000

    def __init__(self, map_fn: Callable[[str], str]) -> None:
        self._rule = map_fn
        self._table = np.zeros(0x110000, np.uint32)

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the mapped texts, each followed by a mapped space, and the text offsets."""
        code_points = to_code_points(flatten_bytes(texts, b" ")[0].tobytes().decode())
        mapped = self._table[code_points]
        if not mapped.all():
            for code_point in np.flatnonzero(
                np.bincount(code_points[mapped == self._UNSEEN])
            ).tolist():
                replacement = self._rule(chr(code_point))
                self._table[code_point] = (
                    ord(replacement) if replacement else self._DROPPED
                )
            mapped = self._table[code_points]
        return _drop_code_points(
            mapped,
            lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1),
            mapped == self._DROPPED,
        )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalize_whitespace(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[str, np.ndarray]:
    """Return the mapped texts as one string with exactly one space after each word, and the updated offsets."""
    is_extra_space = code_points == SPACE_BYTE
    is_extra_space[1:] &= code_points[:-1] == SPACE_BYTE
    code_points, offsets = _drop_code_points(code_points, offsets, is_extra_space)
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le"), offsets


def _drop_code_points(
    code_points: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not drop_mask.any():
        return code_points, offsets
    return code_points[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )
