"""Signatures of shingle sets: sets that are similar enough are sure to share some."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from pricelens.llm.words import mixed

#: Bits of the parity sketch, which bounds from below how many elements two sets differ in.
PARITY_BITS = 1024


def parity_sketch(items: np.ndarray) -> np.ndarray:
    """One bit per slot of the domain: whether the set has an odd number of elements there."""
    slots = np.bincount((items & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def most_differences(size: int, similarity: Fraction) -> int:
    """The most elements in which a set of this size differs from one with at least this Jaccard."""
    return int(size * (1 - similarity) / similarity)


def spare_signatures(size: int, similarity: Fraction) -> int:
    """Signatures emitted beyond the guarantee of one, so that a few very common ones can be skipped."""
    return 3 + most_differences(size, similarity) // 8


def skipped_signatures(size: int, missing: int, similarity: Fraction) -> int:
    """How many common signatures a set may skip and still keep one that it shares with each similar set.

    Two sets are only sure to share one more than the smaller one's spare signatures, so the smallest
    set that can be similar counts. `missing` is what `signatures` could not give.
    """
    return min(spare_signatures(math.ceil(size * similarity), similarity), spare_signatures(size, similarity) - missing)


def _band(size: int) -> int:
    """Upper end of the size band, a power of two."""
    return 1 << max(3, (size - 1).bit_length())


def signatures(items: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, int]:
    """Signatures of a sorted set, and how many of those owed it could not give.

    The hashed domain is cut into ranges, more of them than two similar sets can differ in; the
    number depends on the size band alone. A signature is one range's subset of the items. Two sets
    with d differences agree on all but d ranges. Of the ranges ordered by falling number of items
    (then by hash), the first d + 1 + s therefore hold s + 1 or more that both sets share. Small
    subsets, which dissimilar sets share by chance, come last and are mostly left out. Empty ranges
    are never emitted and count as missing. A set near the top of its band also gives the next
    band's signatures. If all of a set's non-empty ranges could differ, its single items are added.
    """
    size = len(items)
    differ = most_differences(size, similarity)
    owed = differ + 1 + spare_signatures(size, similarity)
    top = (items >> np.uint64(32)).astype(np.uint64)
    own = mixed(items)
    bands = [_band(size)]
    if size > bands[0] * similarity:
        bands.append(2 * bands[0])
    found, missing = [], 0
    for band in bands:
        ranges = int(0.36 * band) + 32
        part = (top * np.uint64(ranges)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        held = np.diff(np.append(first, size))
        subset = mixed(np.add.reduceat(own, first) + mixed(np.array([band], np.uint64)) + part[first])
        keys = ((255 - np.minimum(held, 255)).astype(np.uint64) << np.uint64(56)) | (subset >> np.uint64(8))
        missing = max(missing, owed - len(keys))
        if len(keys) > owed:
            keys = np.partition(keys, owed - 1)[:owed]
        elif len(keys) <= differ:
            keys = np.concatenate((keys, mixed(own + np.uint64(band)) | (np.uint64(255) << np.uint64(56))))
        found.append(keys)
    return np.concatenate(found), max(0, missing)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common elements of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int(np.count_nonzero(b[at] == a))
