"""Vectorised CRC-32 over many spans of one buffer, using a lookup table keyed by byte and distance from the end.

CRC-32 is affine: a span's checksum equals the checksum of the same number of zero bytes, XORed with one contribution
per byte that depends only on its value and how many bytes follow it. Bytes can therefore be processed independently.
"""

from __future__ import annotations

import numpy as np

from auctionlake.llm.arrays import lengths_to_offsets, concat_ranges

# The reflected CRC-32 polynomial, and the mask used as both the initial register value and the final XOR.
_POLYNOMIAL, _ALL_ONES = 0xEDB88320, 0xFFFFFFFF


class PositionTable:
    """Byte contributions and length constants for spans of up to `block_size` bytes. Longer spans are combined blockwise."""

    def __init__(self, block_size: int = 256) -> None:
        if block_size < 4:
            raise ValueError("A block must hold the four bytes of a checksum.")
        byte_table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte_table = byte_table >> 1 ^ (byte_table & 1) * np.uint32(_POLYNOMIAL)
        # Each row advances the previous one by a zero byte. The extra column tracks the initial register value.
        rows = [np.append(byte_table, np.uint32(_ALL_ONES))]
        for _ in range(block_size):
            rows.append(rows[-1] >> 8 ^ byte_table[rows[-1] & 255])
        table = np.array(rows)
        self.block = block_size
        self._contributions = table[:block_size, :256].ravel()
        self._length_constants = table[:, 256] ^ np.uint32(_ALL_ONES)

    def checksums(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute the CRC-32 of each span of `data`. Spans may overlap but must not be empty."""
        extra_blocks = (ends - starts - 1) // self.block
        head_ends = ends - extra_blocks * self.block
        checksums = self._within_block(data, starts, head_ends)

        long_spans = np.flatnonzero(extra_blocks)
        counts = extra_blocks[long_spans]
        block_starts = np.repeat(
            head_ends[long_spans], counts
        ) + self.block * concat_ranges(np.zeros_like(long_spans), counts)
        block_crcs = self._within_block(data, block_starts, block_starts + self.block)
        offsets = lengths_to_offsets(counts)[:-1]
        for step in range(counts.max(initial=0)):
            is_active = counts > step
            long_spans = long_spans[is_active]
            counts = counts[is_active]
            offsets = offsets[is_active]
            checksums[long_spans] = (
                self._across_block(checksums[long_spans]) ^ block_crcs[offsets + step]
            )
        return checksums

    def _within_block(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        lengths = ends - starts
        positions = concat_ranges(starts, lengths)
        table_indices = np.repeat(ends - 1, lengths) - positions << 8 | data[positions]
        xor_sums = np.bitwise_xor.reduceat(
            self._contributions[table_indices], lengths_to_offsets(lengths)[:-1]
        )
        return xor_sums ^ self._length_constants[lengths]

    def _across_block(self, checksums: np.ndarray) -> np.ndarray:
        """Return each checksum's contribution to the next block's CRC: that of its four bytes at the block's start."""
        checksum_bytes = checksums.astype("<u4").view(np.uint8).reshape(-1, 4)
        return np.bitwise_xor.reduce(
            self._contributions[self.block - 1 - np.arange(4) << 8 | checksum_bytes],
            axis=1,
        )
