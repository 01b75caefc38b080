"""Words of whole text columns as numpy arrays, for use inside Spark's Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_IS_WORD = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: A-Z in lower case, white space as 0, every other byte plus nothing.
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_FOLDED[~_IS_WORD] = 0
#: The same with A-Z as they are.
_CASED = np.where(_IS_WORD, _BYTES.astype(np.uint64) + np.uint64(1), np.uint64(0))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """The words of some texts in order: 64-bit hashes, the text each stands in, and byte spans."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    count: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, kept between calls."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:size], _powers[1]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows holding about `size` bytes of text each, with the first row's position."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, cased: bool = False) -> Words:
    """Words are runs of bytes other than the space and 0x09 to 0x0D; hashes ignore the case of A-Z unless `cased`.

    `texts` is a large_string array without nulls, as `chunks` gives it.
    """
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, data, np.zeros(len(texts), np.int64))
    inside = _IS_WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | border[:-1]))
    after = np.concatenate((inside[1:], [False]))
    end = np.flatnonzero(inside & (~after | border[1:])) + 1
    text = np.searchsorted(at, start, "right") - 1
    up, down = _power_tables(len(data))
    hashes = np.zeros(0, np.uint64)
    if len(start):
        hashes = mixed(np.add.reduceat((_CASED if cased else _FOLDED)[data] * up, start) * down[start])
    return Words(hashes, text, start, end, data, np.bincount(text, minlength=len(texts)))


def rolled(words: Words, width: int) -> np.ndarray:
    """For each word, the hash of the run of `width` words that starts there, running on into later texts."""
    h, step = words.hashes, np.uint64(0xD6E8FEB86659FD93)
    size = max(len(h) - width + 1, 0)
    run = h[:size].copy()
    for k in range(1, width):
        run = mixed(run * step + h[k : k + size])
    return run


def short_runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts of one to `width` - 1 words, and of each the one shingle that `shingle_sets` gives it."""
    text = np.flatnonzero((words.count > 0) & (words.count < width))
    first, size = (np.cumsum(words.count) - words.count)[text], words.count[text]
    run, step = words.hashes[first], np.uint64(0xD6E8FEB86659FD93)
    for k in range(1, width - 1):
        longer = size > k
        run[longer] = mixed(run[longer] * step + words.hashes[first[longer] + k])
    return text, run + size.astype(np.uint64)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has its whole sequence as one shingle, one without words has none.
    """
    h, n = words.hashes, words.count
    first = np.cumsum(n) - n
    step = np.uint64(0xD6E8FEB86659FD93)
    runs = rolled(words, width)
    sets = []
    for at, size in zip(first.tolist(), n.tolist()):
        if size >= width:
            sets.append(np.unique(runs[at : at + size - width + 1]))
        elif size:
            run = h[at : at + 1]
            for k in range(1, size):
                run = mixed(run * step + h[at + k : at + k + 1])
            sets.append(run + np.uint64(size))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
