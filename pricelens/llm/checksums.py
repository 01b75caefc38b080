"""CRC-32 of joined byte strings from those of their parts."""

from __future__ import annotations

from zlib import crc32

import numpy as np

#: Tables reach this many bytes at a time; longer parts take several steps.
_REACH = 64


def _tables() -> np.ndarray:
    """For each number of bytes, place and value of a checksum's byte: what it becomes behind so many zero bytes."""
    one = np.array([crc32(bytes([v])) ^ crc32(b"\0") for v in range(256)], np.uint32)
    state = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])).astype(np.uint32)
    tables = [state]
    for _ in range(_REACH):
        tables.append((tables[-1] >> np.uint32(8)) ^ one[tables[-1] & np.uint32(255)])
    return np.array(tables)


_SHIFTED = _tables()


def _shifted(sums: np.ndarray, by: np.ndarray) -> np.ndarray:
    found = _SHIFTED[by, 0, sums & np.uint32(255)]
    for k in range(1, 4):
        found ^= _SHIFTED[by, k, (sums >> np.uint32(8 * k)) & np.uint32(255)]
    return found


def joined_checksum(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of each first string with its second one behind it."""
    moved = _shifted(first, np.minimum(second_length, _REACH))
    left = second_length - _REACH
    live = np.flatnonzero(left > 0)
    while len(live):
        moved[live] = _shifted(moved[live], np.minimum(left[live], _REACH))
        left[live] -= _REACH
        live = live[left[live] > 0]
    return moved ^ second
