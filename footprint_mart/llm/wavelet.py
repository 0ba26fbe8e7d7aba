"""Wavelet matrix: stores a sequence of ids as bit planes that can be queried without decoding.

The first plane holds the most significant bit of every id. The ids are then stably partitioned by
that bit, zeros first, and the next plane holds the next bit in the new order. Rank (counting ones)
maps a position down through the planes, and select (finding the n-th one or zero) maps it back up.
See Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BITS = np.array([2**bits - 1 for bits in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in blocks of eight 64-bit words, with the number of ones before each block."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        padding = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed)
        blocks = np.pad(packed, (0, padding)).view("<u8").reshape(-1, 8)
        ones = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(ones) - ones).astype("<u4"))

    @classmethod
    def from_bytes(cls, blocks: bytes, ones_before: bytes) -> BitPlane:
        return cls(
            np.frombuffer(blocks, "<u8").reshape(-1, 8),
            np.frombuffer(ones_before, "<u4"),
        )

    def bits(self, size: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        words = self.blocks.ravel()[positions // 64]
        return (words >> (positions % 64).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        words = (
            self.blocks[block]
            & _LOW_BITS[np.clip(offset[:, None] - _WORD_STARTS, 0, 64)]
        )
        return self.ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block])[:, None] - (
            np.cumsum(counts, axis=1) - counts
        )
        rows = np.arange(len(ranks))
        word = (remaining < counts).argmax(axis=1)
        bits = np.unpackbits(
            words[rows, word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        offset = (
            np.cumsum(bits, axis=1, dtype=np.uint8) > remaining[rows, word, None]
        ).argmax(axis=1)
        return block * _BLOCK_BITS + word * 64 + offset


class WaveletMatrix:
    """Stores ``size`` ids (fewer than 2**32) using one plane per bit of the largest id."""

    def __init__(self, size: int, planes: Sequence[BitPlane]):
        self.size, self.planes = size, planes
        self._zeros = [size - int(plane.rank(np.array([size]))[0]) for plane in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's partitioning, from last to first."""
        ids = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, (plane, zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bits = plane.bits(self.size)
            reordered = np.empty_like(ids)
            reordered[np.flatnonzero(~bits)] = ids[:zeros]
            reordered[np.flatnonzero(bits)] = ids[zeros:] | (1 << shift)
            ids = reordered
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane, zeros in zip(self.planes, self._zeros):
            bits = plane.at(positions)
            ones = plane.rank(positions)
            ids = 2 * ids + bits
            positions = np.where(bits, zeros + ones, positions - ones)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, stop)``."""
        lower, upper = self._descend(token, start, self.size if stop is None else stop)
        return upper - lower

    def locate(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``token``."""
        positions = self._descend(token, 0, self.size)[0] + occurrences
        for shift, (plane, zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * zeros)
        return positions

    def _descend(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Map occurrences of ``token`` in ``[start, stop)`` to a contiguous bottom-level range."""
        if token >> len(self.planes):
            return 0, 0
        bounds = np.array([start, stop])
        for level, (plane, zeros) in enumerate(zip(self.planes, self._zeros), start=1):
            ones = plane.rank(bounds)
            bounds = (
                zeros + ones
                if token >> (len(self.planes) - level) & 1
                else bounds - ones
            )
        return int(bounds[0]), int(bounds[1])
