"""Elias-Fano coding of ascending numbers, for whole arrays of queries at once.

Each number's low bits are stored as they are; the high bits as a unary code of about two bits per
number. Arrays live in one anonymous memory map, and are read in place.
"""

from __future__ import annotations

import mmap

import numpy as np


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The arrays as read-only views of one memory map."""
    starts = np.cumsum([0] + [-(-a.nbytes // 8) * 8 for a in arrays]).tolist()
    memory = mmap.mmap(-1, max(8, starts[-1]))
    for start, a in zip(starts, arrays):
        memory[start:start + a.nbytes] = a.tobytes()
    return [np.frombuffer(memory, a.dtype, a.size, start).reshape(a.shape) for start, a in zip(starts, arrays)]


class Ascending:
    """An ascending sequence of unsigned 64-bit numbers; equal neighbours are allowed."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.low_bits = max(0, (top // max(1, self.size)).bit_length() - 1)
        self.width = -(-self.low_bits // 8)
        self.top = top >> self.low_bits
        low = (values & np.uint64((1 << self.low_bits) - 1)).view(np.uint8).reshape(-1, 8)[:, :self.width]
        at = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.size)
        bits = np.zeros(-(-(self.top + self.size + 1) // 64) * 64, np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little").view("<u8").astype(np.uint64)
        ones = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))
        self.low, self.high, self.ones, self.zeros = mapped(
            [np.ascontiguousarray(low), high, ones, 64 * np.arange(len(ones)) - ones])

    def _place(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the k-th (from 0) set or unset high bit."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, k, side="right") - 1
        left, place = k - before[word], word * 64
        x = self.high[word] if ones else ~self.high[word]
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(x & np.uint64((1 << width) - 1)).astype(np.int64)
            up = left >= count
            left, place = left - count * up, place + width * up
            x = np.where(up, x >> np.uint64(width), x)
        return place

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros((len(i), 8), np.uint8)
        out[:, :self.width] = self.low[i]
        return out.view("<u8").ravel()

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        high = (self._place(i, True) - i).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(i)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Index of each number, or -1 where the sequence lacks it. The high bits lead to the few
        numbers that share them; the successor among those is searched by the low bits."""
        out = np.full(len(x), -1)
        high = (x >> np.uint64(self.low_bits)).astype(np.int64)
        near = np.flatnonzero((high <= self.top) & (high >= 0)) if self.size else np.zeros(0, np.int64)
        high, low = high[near], x[near] & np.uint64((1 << self.low_bits) - 1)
        begin = np.where(high > 0, self._place(np.maximum(high - 1, 0), False) + 1 - high, 0)
        stop = self._place(high, False) - high
        end = stop.copy()
        while (open_ := np.flatnonzero(begin < end)).size:
            middle = (begin[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            begin[open_], end[open_] = np.where(less, middle + 1, begin[open_]), np.where(less, end[open_], middle)
        inside = np.flatnonzero(begin < stop)
        hit = inside[self._low(begin[inside]) == low[inside]]
        out[near[hit]] = begin[hit]
        return out
