"""Token ids of whole text columns, encoding each distinct word once per worker."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from pricelens.llm.words import Words, split_words

#: Distinct words, and distinct pre-tokens, remembered by a worker before it starts over.
REMEMBERED, PIECES = 400_000, 50_000


@dataclass
class WordEncoder:
    """Encodes words with a tokenizer that has a normaliser and pre-tokens without white space."""

    path: str
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    pieces: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(self.path)
        self.tokenizer.encode_special_tokens = True

    def _encode_words(self, fresh: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all of them; the model runs once per distinct pre-token."""
        text = self.tokenizer.normalizer.normalize_str(" ".join(fresh))
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        if len(spaces) != len(fresh) - 1:  # a word holds white space beyond ASCII
            found = self.tokenizer.encode(fresh, is_pretokenized=True, add_special_tokens=False)
            return np.bincount(np.array(found.word_ids, np.int64), minlength=len(fresh)), np.array(found.ids, np.uint32)
        if len(self.pieces) > PIECES:
            self.pieces.clear()
        tokenize, pieces, ids, starts, sizes = self.tokenizer.model.tokenize, self.pieces, [], [], []
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            known = pieces.get(piece)
            if known is None:
                known = pieces[piece] = tuple([token.id for token in tokenize(piece)])
            ids += known
            starts.append(start)
            sizes.append(len(known))
        return np.bincount(np.searchsorted(spaces, starts), sizes, len(fresh)).astype(np.int64), np.array(ids, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, where: np.ndarray) -> None:
        """Encode words not met before and put them among the known ones."""
        data = words.data.tobytes()
        fresh = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.start[where].tolist(), words.end[where].tolist())]
        sizes, ids = [], []
        for at in range(0, len(fresh), 1000):
            size, some = self._encode_words(fresh[at : at + 1000])
            sizes.append(size)
            ids.append(some)
        sizes = np.concatenate(sizes)
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *ids])
        at = np.searchsorted(self.keys, hashes)
        self.keys, self.first, self.size = (
            np.insert(old, at, new) for old, new in ((self.keys, hashes), (self.first, first), (self.size, sizes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts (see `words.chunks`) in order, and how many each text has."""
        words = split_words(texts)
        if not len(words.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        distinct, where, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.keys, self.first, self.size, self.ids = (np.zeros(0, x.dtype) for x in (self.keys, self.first, self.size, self.ids))
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            self._learn(words, distinct[new], where[new])
        at = np.searchsorted(self.keys, distinct)[back]
        size = self.size[at]
        ends = np.cumsum(size)
        taken = np.repeat(self.first[at] - (ends - size), size) + np.arange(ends[-1])
        counts = np.bincount(words.text, weights=size, minlength=len(texts)).astype(np.int64)
        return self.ids[taken], counts


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
