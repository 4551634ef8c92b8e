"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the ASCII controls tab
to carriage return.  ``split_words`` finds the words of a whole Arrow batch in
one vectorised pass and identifies each by a 64-bit hash, so operators count,
compare and look up words without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reviewlens.llm.memory import release_memory

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[list(range(ord("a"), ord("z") + 1)) + list(range(ord("A"), ord("Z") + 1))] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[list(b".,;:!?*$&%#")] = True

# An odd multiplier of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Words:
    """The words of a batch: byte ranges in ``data``, and where each document's words begin."""

    data: np.ndarray  # uint8, the texts one after another
    starts: np.ndarray  # int64 per word
    ends: np.ndarray  # int64 per word
    hashes: np.ndarray  # uint64 per word
    first: np.ndarray  # int64 per document and one more: index of its first word
    text_offsets: np.ndarray  # int64 per document and one more: its byte range in data

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array laid end to end and the offsets of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array, lower: bool = True, cut_punctuation: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z, and no other letters, to lower case.

    With ``cut_punctuation`` a punctuation mark that follows a letter A-Z begins
    a word of its own, so that a text has fewer distinct words.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    if lower:
        data = _LOWER[data]
    space = IS_SPACE[data]
    begins = np.ones(n, dtype=bool)
    begins[1:] = space[:-1]
    if cut_punctuation:
        begins[1:] |= _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]
    begins[offsets[offsets < n]] = True  # a text's first byte begins a word, whatever the previous text ends in
    ends = np.ones(n, dtype=bool)
    ends[:-1] = begins[1:] | space[1:]
    starts, ends = np.flatnonzero(begins & ~space), np.flatnonzero(ends & ~space) + 1
    return Words(data, starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets), offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    """A 64-bit hash of each byte range: a polynomial in its bytes, read off running sums.

    The ranges are ordered and don't overlap.  They are hashed some 64 KB at a
    time, so the running sums stay small next to the texts.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + step, side="right")))
        part = data[base : ends[upto - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _powers(_BASE, len(part)), out=sums[1:])
        s, e = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = (sums[e] - sums[s]) * _powers(_INVERSE, len(part))[s]
        at = upto
    return mix(out ^ (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; up to 64 Ki of them are kept between calls."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 1 << 16:
            _POWERS[base] = known
    return known[:n]


def text_slices(batch: pa.RecordBatch, column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts take about ``size`` bytes each, so that work arrays stay bounded.

    After the last part, the memory that work on them has freed is handed back.
    """
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
    release_memory()
