"""A sequence of token ids as a wavelet matrix: one plane of bits for each binary digit.

Every plane holds one digit of all ids, the highest first, and each plane's order puts
the ids with a 0 in the plane before in front of those with a 1. Counts of ones at
every 512th place let any id be looked up, counted and found without unpacking the
sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 512


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits in bytes, filled up with zeros to whole steps."""
    out = np.zeros((len(bits) // STEP + 1) * STEP // 8, np.uint8)
    found = np.packbits(bits)
    out[:len(found)] = found
    return out


@dataclass
class WaveletMatrix:
    """``planes`` of packed bits, the number of ``zeros`` of each, and the ones before each step of it."""

    size: int
    planes: list[np.ndarray]
    zeros: list[int]
    ones: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """The matrix of ids below ``2 ** bits``."""
        planes, zeros, now = [], [], ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for digit in range(bits - 1, -1, -1):
            up = (now >> digit & 1).astype(bool)
            planes.append(_packed(up))
            low = now[~up]
            zeros.append(len(low))
            now = np.concatenate((low, now[up]))
        return cls.of(len(ids), planes, zeros)

    @classmethod
    def of(cls, size: int, planes: list[np.ndarray], zeros: list[int]) -> WaveletMatrix:
        """A matrix from stored planes; the counts are made anew, since that takes less time than reading them."""
        ones = [np.concatenate(([0], np.cumsum(np.bitwise_count(p.view(np.uint64)).reshape(-1, STEP // 64).sum(axis=1, dtype=np.int64)))) for p in planes]
        return cls(size, planes, zeros, ones)

    def _step(self, plane: int, step: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.planes[plane].reshape(-1, STEP // 8)[step], axis=1)

    def _rank(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        step, rest = at // STEP, at % STEP
        return self.ones[plane][step] + (self._step(plane, step) * (np.arange(STEP) < rest[:, None])).sum(axis=1, dtype=np.int64)

    def _select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Where the ``nth`` (from 0) zeros or ones of a plane are."""
        before = self.ones[plane] if bit else np.arange(len(self.ones[plane])) * STEP - self.ones[plane]
        step = np.searchsorted(before, nth, "right") - 1
        seen = np.cumsum(self._step(plane, step) == bit, axis=1)
        return step * STEP + np.argmax(seen > (nth - before[step])[:, None], axis=1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane, zeros in enumerate(self.zeros):
            rank = self._rank(plane, at)
            bit = self._step(plane, at // STEP)[np.arange(len(at)), at % STEP]
            ids = ids << 1 | bit
            at = np.where(bit, zeros + rank, at - rank)
        return ids

    def _range(self, token: int, begin: int, end: int) -> np.ndarray:
        """Where the token's occurrences between two places stand after the last plane."""
        ends = np.array([begin, end], np.int64)
        for plane, zeros in enumerate(self.zeros):
            rank = self._rank(plane, ends)
            ends = zeros + rank if token >> (len(self.planes) - 1 - plane) & 1 else ends - rank
        return ends

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often a token occurs from place ``begin`` to before ``end``."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, begin, self.size if end is None else end)
        return int(high - low)

    def find(self, token: int) -> np.ndarray:
        """All places of a token, in order."""
        if token >> len(self.planes):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(token, 0, self.size))
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            at = self._select(plane, bit, at - self.zeros[plane] * bit)
        return at

    def all(self) -> np.ndarray:
        """The whole sequence, digit by digit from the lowest."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            up = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(ids)
            before[~up] = ids[:zeros]
            before[up] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = before
        return ids
