"""An FM-index over a sequence of numbers: a wavelet matrix of its Burrows-Wheeler transform, searched backwards."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A packed row of bits that counts the ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool))), bitorder="little").view(np.uint64)
        self.words, self.zeros = packed, int(len(bits) - np.count_nonzero(bits))
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Finds where runs of up to `reach` numbers occur in `text`, which holds numbers from 0 up."""

    def __init__(self, text: np.ndarray, reach: int) -> None:
        n, rank, step = len(text), text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while step < reach:
            # Order by twice as many numbers: those of each position, then those that follow them.
            key = rank * (n + 1)
            key[: n - step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([0], np.cumsum(key[order[1:]] != key[order[:-1]])))
            rank[order] = new
            step *= 2
        self.order = order
        column = text[order - 1]
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.levels = []
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (column >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bits)))
            column = np.concatenate((column[~bits], column[bits]))
        numbers = np.arange(int(text.max()) + 1)
        self.origin = self._down(numbers, np.zeros(len(numbers), np.int64))

    def _down(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(number >> shift & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with a number and go on as those from `low` up to `high`."""
        both = self._down(np.concatenate((number, number)), np.concatenate((low, high)))
        move = self.first[number] - self.origin[number]
        return both[: len(low)] + move, both[len(low) :] + move

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest position in each range; ranges are equal or apart."""
        if not len(low):
            return low
        starts, back = np.unique(low, return_inverse=True)
        ends = np.zeros(len(starts), np.int64)
        ends[back] = high
        cuts = np.stack((starts, ends), 1).ravel()
        return np.minimum.reduceat(np.append(self.order, len(self.order)), cuts)[::2][back]


def matched_ends(index: FMIndex, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Matching statistics: how many numbers before each end occur elsewhere too, `length` at most.

    With them comes, for ends that reach `length`, the first position where the whole run occurs; -1 for others.
    """
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(text), np.int64)
    matched, where, live = np.zeros(len(ends), np.int64), np.full(len(ends), -1, np.int64), np.arange(len(ends))
    for k in range(1, length + 1):
        low[live], high[live] = index.extend(text[ends[live] - k], low[live], high[live])
        live = live[high[live] - low[live] > 1]
        matched[live] = k
    where[live] = index.earliest(low[live], high[live])
    return matched, where
