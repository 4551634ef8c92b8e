"""Packing documents into training sequences of equal length.

Documents are tokenised and laid into windows of at most ``capacity`` tokens.
Each task packs a bounded block of documents at a time, so packing needs no
shuffle and no task ever holds more than a block.  Within a block, what is
left of each document after its full windows is spread over the open windows
by multiway Karmarkar-Karp differencing: partial partitions are merged so that
the fullest window of one meets the emptiest of the other, which leaves all
windows nearly equal.  When the fullest window exceeds the capacity, the block
gets one more window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reviewlens.llm.tokens import WordTokenizer, json_encoder, tokenizer_file
from reviewlens.llm.words import split_words, text_slices

PIECES = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def spread(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Deal items to ``windows`` windows with nearly equal sums; returns each item's window.

    Karmarkar-Karp differencing over tuples of window sums: the two partial
    partitions with the largest differences are merged, largest against
    smallest, until one is left.
    """
    n = len(lengths)
    parent = np.arange(n)
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums, roots = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[-1], roots[-1] = length, i
        heap.append((-length, i, sums, roots))
    heapq.heapify(heap)
    made = n
    while len(heap) > 1:
        _, _, sums, roots = heapq.heappop(heap)
        _, _, others, theirs = heap[0]
        sums, theirs = sums + others[::-1], theirs[::-1]
        both = (roots >= 0) & (theirs >= 0)
        parent[theirs[both]] = roots[both]
        roots = np.where(roots >= 0, roots, theirs)
        order = np.argsort(sums, kind="stable")
        sums, roots = sums[order], roots[order]
        heapq.heapreplace(heap, (int(sums[0] - sums[-1]), made, sums, roots))
        made += 1
    window = np.full(n, -1, np.int64)
    if heap:
        roots = heap[0][3]
        used = roots >= 0
        window[roots[used]] = np.flatnonzero(used)
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return window[parent]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return WordTokenizer(json_encoder(path))


BLOCK_ITEMS = 20_000  # at most so many documents are spread at once, however short they are


class _Packer:
    """Packs the documents of one task, a block at a time."""

    def __init__(self, capacity: int, block_windows: int, first_sequence: int):
        self.capacity, self.block, self.sequence = capacity, capacity * block_windows, first_sequence
        self.ids: list[int | None] = []
        self.tails: list[np.ndarray] = []
        self.starts: list[int] = []
        self.totals: list[int] = []
        self.waiting = 0

    def add(self, doc_id: int | None, tokens: np.ndarray, done: list[tuple]) -> None:
        """Take one document; its full windows, and the block when that is full, go to ``done``."""
        total, whole = len(tokens), len(tokens) // self.capacity * self.capacity
        for at in range(0, whole, self.capacity):
            done.append((doc_id, at, tokens[at : at + self.capacity], total, self.sequence, 0))
            self.sequence += 1
        if total > whole:
            self.ids.append(doc_id)
            self.tails.append(tokens[whole:].copy())
            self.starts.append(whole)
            self.totals.append(total)
            self.waiting += total - whole
            if self.waiting >= self.block or len(self.tails) >= BLOCK_ITEMS:
                self.flush(done)

    def flush(self, done: list[tuple]) -> None:
        """Pack what waits; the window count rises until no window exceeds the capacity."""
        if not self.tails:
            return
        lengths = np.fromiter(map(len, self.tails), np.int64, len(self.tails))
        windows = int(-(-lengths.sum() // self.capacity))
        while True:
            window = spread(lengths, windows)
            if np.bincount(window, lengths, windows).max() <= self.capacity:
                break
            windows += 1
        filled = np.zeros(windows, np.int64)
        for i, w in enumerate(window.tolist()):
            done.append((self.ids[i], self.starts[i], self.tails[i], self.totals[i], self.sequence + w, int(filled[w])))
            filled[w] += lengths[i]
        self.sequence += windows
        self.ids, self.tails, self.starts, self.totals, self.waiting = [], [], [], [], 0


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    block_windows: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Each document's ids are followed by ``end_id``.  A row of the result is a
    piece of a document: its ids (little-endian unsigned 32-bit, in
    ``token_ids``), where they start in the document, the document's tokens, and
    the sequence and offset where the piece lies.  The pieces of a sequence fill
    it without gaps from offset 0.  Documents longer than the capacity are cut.

    A null or empty text gives only ``end_id``; a null id stays null; repeated
    rows are packed like any others; no rows give no pieces.  Other columns are
    ignored.  Sequence ids depend on how the input is partitioned.
    """
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, block_windows, TaskContext.get().partitionId() << 40)
        tokenizer = _tokenizer(path)
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                ids, first = tokenizer.tokens(split_words(part.column("text"), cut_punctuation=True))
                done: list[tuple] = []
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, np.append(ids[first[i] : first[i + 1]], end_id).astype("<u4"), done)
                if done:
                    yield _pieces(done)
        done = []
        packer.flush(done)
        if done:
            yield _pieces(done)

    columns = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, PIECES)


def _pieces(done: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, tokens, totals, sequences, offsets = zip(*done)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.concatenate([[0], np.cumsum(lengths * 4)]).astype(np.int32)
    data = pa.py_buffer(np.concatenate(tokens))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "length": pa.array(lengths),
            "token_ids": pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends), data]),
            "doc_tokens": pa.array(totals, pa.int64()),
            "sequence_id": pa.array(sequences, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
    )
