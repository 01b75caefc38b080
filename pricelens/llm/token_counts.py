"""Token counts of documents under a unigram model, with scores shared between words that begin alike."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelens.llm.words import chunks, split_words
from pricelens.sources.tables import read_table

#: Distinct words remembered by a worker before it starts over.
REMEMBERED = 1_000_000
#: The mark that a vocabulary puts before a word.
WORD_START = "▁"


def zipf_scores(path: str) -> dict[str, float]:
    """Log probabilities of a sentencepiece vocabulary's pieces, from their order by frequency.

    The k-th piece has a probability in proportion to 1 / k (Zipf's law). Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    total = math.log(sum(1 / k for k in range(1, len(pieces) + 1)))
    return {piece: -math.log(k) - total for k, piece in enumerate(pieces, 1)}


def count_tokens(words: list[str], scores: dict[str, float]) -> list[int]:
    """Tokens in the most probable split of each word; `words` must be sorted.

    Sorted words walk a trie depth first. The stack holds, for each prefix of the current word, the
    best score and its number of tokens, so a shared prefix is scored once. A character that no piece
    covers counts as one token a UTF-8 byte, each less probable than any piece.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    best, tokens, last, counts = [0.0], [0], "", []
    for word in words:
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            width = len(word[end - 1].encode("utf-8", "replace"))
            top, n = best[end - 1] + unknown * width, tokens[end - 1] + width
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(n)
        last = word
        counts.append(tokens[-1])
    return counts


class _Counter:
    """Counts of the distinct words that a worker has met, by hash."""

    def __init__(self, path: str) -> None:
        self.scores = zipf_scores(path)
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def totals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text of a run."""
        words = split_words(texts, cased=True)
        if not len(words.hashes):
            return words.count, words.count
        if len(self.keys) > REMEMBERED:
            self.keys, self.counts = self.keys[:0], self.counts[:0]
        distinct, where, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        data, where, hashes = words.data.tobytes(), where[new], distinct[new]
        spans = zip(words.start[where].tolist(), words.end[where].tolist(), range(len(where)))
        fresh = sorted((WORD_START + data[a:b].decode("utf-8", "replace"), k) for a, b, k in spans)
        counts = np.zeros(len(fresh), np.int64)
        counts[[k for _, k in fresh]] = count_tokens([word for word, _ in fresh], self.scores)
        at = np.searchsorted(self.keys, hashes)
        self.keys, self.counts = np.insert(self.keys, at, hashes), np.insert(self.counts, at, counts)
        found = self.counts[np.searchsorted(self.keys, distinct)][back]
        return words.count, np.bincount(words.text, found, len(texts)).astype(np.int64)


_counters: dict[str, _Counter] = {}


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and unigram tokens of every whole text: doc_id, n_words, n_tokens.

    `docs` needs doc_id and text; other columns are ignored. `vocabulary` is a sentencepiece model
    file, of which only the pieces and their order are used. Words are split at ASCII white space and
    keep their case, as the pieces do. A null, empty or blank text has 0 of both.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _counters:
            _counters[vocabulary] = _Counter(vocabulary)
        counter = _counters[vocabulary]
        for batch in batches:
            found = [counter.totals(run) for _, run in chunks(batch.column("text"))] or [(np.zeros(0, np.int64),) * 2]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                                             names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the folder's `documents` with the piece vocabulary in TOKENIZER_DIR."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
