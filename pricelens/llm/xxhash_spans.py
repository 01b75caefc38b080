"""xxhash64 of many spans of one byte array at once."""

from __future__ import annotations

import numpy as np

# The hash's five constants.
_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: Per number of bytes, the mask that keeps as many low bytes of eight.
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _eights(data: np.ndarray) -> np.ndarray:
    """At each position, the eight bytes from there on as a number; `data` ends in eight spare bytes."""
    data = np.ascontiguousarray(data)
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _round(state: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _turned(state + lane * _P2, 31) * _P1


def hash_spans(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """xxhash64 with seed 0 of each span; `data` ends in eight bytes that no span uses."""
    eights = _eights(data)
    found = np.full(len(begin), _P5, np.uint64)
    at, rest = begin.copy(), length.copy()
    with np.errstate(over="ignore"):
        long = np.flatnonzero(length >= 32)
        if len(long):
            lanes = [np.full(len(long), v, np.uint64) for v in (_P1 + _P2, _P2, np.uint64(0), np.uint64(0) - _P1)]
            live = np.arange(len(long))
            while len(live):
                rows = long[live]
                for k in range(4):
                    lanes[k][live] = _round(lanes[k][live], eights[at[rows] + 8 * k])
                at[rows] += 32
                rest[rows] -= 32
                live = live[rest[rows] >= 32]
            total = _turned(lanes[0], 1) + _turned(lanes[1], 7) + _turned(lanes[2], 12) + _turned(lanes[3], 18)
            for lane in lanes:
                total = (total ^ _round(np.uint64(0), lane)) * _P1 + _P4
            found[long] = total
        found += length.astype(np.uint64)
        live = np.flatnonzero(rest >= 8)
        while len(live):
            found[live] = _turned(found[live] ^ _round(np.uint64(0), eights[at[live]]), 27) * _P1 + _P4
            at[live] += 8
            rest[live] -= 8
            live = live[rest[live] >= 8]
        live = np.flatnonzero(rest >= 4)
        found[live] = _turned(found[live] ^ ((eights[at[live]] & _LOW_BYTES[4]) * _P1), 23) * _P2 + _P3
        at[live] += 4
        rest[live] -= 4
        live = np.flatnonzero(rest > 0)
        while len(live):
            found[live] = _turned(found[live] ^ (data[at[live]].astype(np.uint64) * _P5), 11) * _P1
            at[live] += 1
            rest[live] -= 1
            live = live[rest[live] > 0]
        found = (found ^ (found >> np.uint64(33))) * _P2
        found = (found ^ (found >> np.uint64(29))) * _P3
        return found ^ (found >> np.uint64(32))


def equal_spans(data: np.ndarray, a: np.ndarray, a_length: np.ndarray, b: np.ndarray, b_length: np.ndarray) -> np.ndarray:
    """Whether the spans of a and b hold the same bytes, pair by pair."""
    eights = _eights(data)
    equal = a_length == b_length
    live, done = np.flatnonzero(equal & (a != b)), 0
    while len(live):
        left = np.minimum(a_length[live] - done, 8)
        same = ((eights[a[live] + done] ^ eights[b[live] + done]) & _LOW_BYTES[left]) == 0
        equal[live[~same]] = False
        done += 8
        live = live[same & (a_length[live] > done)]
    return equal
