"""Token ids of many texts, looked up word by word.

The tokenizers used here never merge across white space, so a text's ids are
those of its words one after another.  ``WordTokenizer`` encodes each distinct
word once and keeps its ids; the ids of a batch are then gathered by numpy.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd

from reviewlens.llm.words import Words

Encoder = Callable[[list[str]], list[list[int]]]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def json_encoder(path: str) -> Encoder:
    """Encode words with a vocabulary file of the ``tokenizers`` library, adding no special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def piece_encoder(path: str) -> Encoder:
    """Encode words with a ``sentencepiece`` model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda words: model.encode(words, num_threads=1)


class WordTokenizer:
    """Ids of words, each distinct word encoded once.

    ``capacity`` bounds the words kept in memory: when a batch would exceed it,
    what earlier batches left is forgotten first.
    """

    def __init__(self, encode: Encoder, capacity: int = 2_000_000):
        self.encode, self.capacity = encode, capacity
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the words kept, in order
        self.slots = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)
        self.begin = np.zeros(1, np.int64)

    def slots_of(self, words: Words) -> np.ndarray:
        """The slot of each word; slot s holds the ids ``ids[begin[s]:begin[s + 1]]``."""
        codes, distinct = pd.factorize(words.hashes)
        if len(self.known) + len(distinct) > self.capacity:
            self._clear()
        at = np.searchsorted(self.known, distinct)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == distinct[found]
        slots = np.empty(len(distinct), np.int32)
        slots[found] = self.slots[at[found]]
        new = np.flatnonzero(~found)
        if len(new):
            slots[new] = np.arange(len(self.begin) - 1, len(self.begin) - 1 + len(new))
            where = np.empty(len(distinct), np.int64)
            where[codes] = np.arange(len(codes))  # a place where each distinct word stands
            self._add(words, where[new])
            self.known = np.concatenate([self.known, distinct[new]])
            order = np.argsort(self.known, kind="stable")
            self.known = self.known[order]
            self.slots = np.concatenate([self.slots, slots[new]])[order]
        return slots[codes]

    def _add(self, words: Words, at: np.ndarray, step: int = 8_192) -> None:
        """Encode the words that stand at ``at`` into the next slots.

        Encoders return objects many times the size of the ids, so only
        ``step`` words are encoded at once.
        """
        ids, lengths = [self.ids], []
        for i in range(0, len(at), step):
            ranges = zip(words.starts[at[i : i + step]].tolist(), words.ends[at[i : i + step]].tolist())
            encoded = self.encode([words.data[s:e].tobytes().decode("utf-8", "replace") for s, e in ranges])
            lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths[-1].sum())))
        self.ids = np.concatenate(ids)
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(np.concatenate(lengths))])

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a batch's texts end to end, and where each document's ids begin (one more than documents)."""
        slots = self.slots_of(words)
        begin = self.begin[slots]
        lengths = self.begin[slots + 1] - begin
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], lengths)
        return self.ids[at], ends[words.first]
