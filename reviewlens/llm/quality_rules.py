"""Quality rules for documents: plain text heuristics and tokeniser fertility.

A public vocabulary splits ordinary prose of a language it knows into a
typical number of characters per token.  Text that it splits far finer or
coarser, that it must spell out in bytes, or whose tokens hardly vary is
seldom prose.  Each language has its band of accepted values, and a text in
any other language takes the band of its script: the vocabulary spells many
scripts out in single letters or bytes, which says nothing about their prose.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.tokens import WordTokenizer, piece_encoder, tokenizer_file
from reviewlens.llm.words import IS_SPACE, Words, hash_ranges, mix, split_words, text_slices

MEASURES = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "chars_per_token double, byte_share double, token_entropy double, base_failed boolean, kept boolean"
)

_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[list(b"#*$%&|<>")] = 1


class Band(NamedTuple):
    """Accepted values of a language's prose."""

    least_chars: float  # characters of words per token
    most_chars: float
    most_byte_share: float  # tokens that stand for a single byte
    least_entropy: float  # bits per token, as a share of log2 of the tokens, of which at most 256 count


# Prose lies well inside these bands; lists of capitals, symbol noise and repeated phrases fall below the entropy.
BANDS: Mapping[str, Band] = {
    "de": Band(1.2, 8.0, 0.1, 0.735),
    "en": Band(1.2, 8.0, 0.1, 0.745),
    "es": Band(1.2, 8.0, 0.1, 0.735),
    "fr": Band(1.2, 8.0, 0.1, 0.735),
}
# Set around short passages of prose, with room for longer texts: their entropy is a smaller share once 256 tokens are reached.
SCRIPT_BANDS: Mapping[str, Band] = {
    "Latin": Band(0.8, 12.0, 0.5, 0.70),
    "Cyrillic": Band(0.8, 12.0, 0.5, 0.70),
    "Greek": Band(0.5, 3.0, 0.4, 0.43),
    "Armenian": Band(0.5, 3.0, 0.5, 0.44),
    "Hebrew": Band(0.5, 3.0, 0.4, 0.40),
    "Arabic": Band(0.5, 3.0, 0.5, 0.44),
    "Devanagari": Band(0.45, 3.0, 0.5, 0.45),
    "Bengali": Band(0.45, 3.0, 0.5, 0.47),
    "Gujarati": Band(0.3, 3.0, 1.0, 0.38),
    "Tamil": Band(0.45, 3.0, 0.5, 0.45),
    "Telugu": Band(0.35, 3.0, 0.9, 0.43),
    "Georgian": Band(0.5, 3.0, 0.4, 0.42),
    "Hangul": Band(0.35, 3.0, 0.7, 0.55),
    "Ethiopic": Band(0.3, 3.0, 1.0, 0.40),
}
ANY = Band(0.0, np.inf, 1.0, 0.0)  # for scripts without a band

# The first code point of each range of letters; "" are marks and symbols, which belong to no script.
_RANGES = {
    0x80: "", 0xC0: "Latin", 0x250: "other", 0x2B0: "", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew",
    0x600: "Arabic", 0x700: "other", 0x750: "Arabic", 0x780: "other", 0x8A0: "Arabic", 0x900: "Devanagari", 0x980: "Bengali",
    0xA00: "other", 0xA80: "Gujarati", 0xB00: "other", 0xB80: "Tamil", 0xC00: "Telugu", 0xC80: "other", 0x10A0: "Georgian",
    0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "other", 0x1C80: "Cyrillic", 0x1C90: "Georgian", 0x1CC0: "other",
    0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "", 0x2C00: "other", 0x2D00: "Georgian", 0x2D30: "other", 0x2D80: "Ethiopic",
    0x2DE0: "Cyrillic", 0x2E00: "", 0x2E80: "other", 0x3000: "", 0x3040: "other", 0x3130: "Hangul", 0x3190: "other",
    0xAC00: "Hangul", 0xD7B0: "other", 0xE000: "", 0xF900: "other", 0xFB50: "Arabic", 0xFE00: "", 0xFE70: "Arabic",
    0xFEFF: "", 0x10000: "other", 0x1F000: "", 0x20000: "other", 0xE0000: "",
}
_STARTS = np.array(list(_RANGES))
SCRIPTS = ["Latin", *sorted({*_RANGES.values()} - {"Latin", ""}), ""]
_SCRIPT_OF = np.array([SCRIPTS.index(x) for x in _RANGES.values()])
_IS_LATIN = np.zeros(256, bool)
_IS_LATIN[list(range(ord("A"), ord("Z") + 1)) + list(range(ord("a"), ord("z") + 1))] = True


def scripts(words: Words) -> list[str]:
    """The script of most letters of each document; Latin where there are none."""
    data, offsets = words.data, words.text_offsets
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    points = lead & (0x7F >> size)
    for i in range(1, 4):
        follows = size > i
        points[follows] = points[follows] << 6 | (data[at[follows] + i] & 0x3F)
    kinds = _SCRIPT_OF[np.searchsorted(_STARTS, points, side="right") - 1]
    n = len(offsets) - 1
    doc = np.searchsorted(offsets, at, side="right") - 1
    letters = np.bincount(doc * len(SCRIPTS) + kinds, minlength=n * len(SCRIPTS)).reshape(n, -1)
    letters[:, 0] += _per_document(_IS_LATIN[data], offsets)
    return [SCRIPTS[i] for i in letters[:, :-1].argmax(axis=1)]


def _per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive borders."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def repeated_lines(words: Words) -> np.ndarray:
    """Per document, the lines that hold a word and equal an earlier line."""
    data, offsets = words.data, words.text_offsets
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.concatenate([starts[1:], [len(data)]]) if len(starts) else starts
    ends = ends - (data[ends - 1] == 10)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    doc = np.searchsorted(offsets, starts, side="right") - 1
    again = pd.Series(hash_ranges(data, starts, ends) + mix(doc.astype(np.uint64))).duplicated().to_numpy()
    return np.bincount(doc[again], minlength=len(offsets) - 1)


def repeated_words(words: Words, window: int = 8) -> np.ndarray:
    """Per document, the words that lie in a run of ``window`` words found twice or more in the document."""
    first, n = words.first, len(words.hashes)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if n < window:
        return np.zeros(len(first) - 1, np.int64)
    runs = mix(doc[: n - window + 1].astype(np.uint64))
    for i in range(window):
        runs = (runs ^ words.hashes[i : n - window + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    inside = np.flatnonzero(doc[: n - window + 1] == doc[window - 1 :])
    again = inside[pd.Series(runs[inside]).duplicated(keep=False).to_numpy()]
    steps = np.bincount(again, minlength=n + 1) - np.bincount(again + window, minlength=n + 1)
    return _per_document(np.cumsum(steps)[:n] > 0, first)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(piece_encoder(path))


def fertility(words: Words, tokenizer: WordTokenizer, chars: np.ndarray, byte_ids: tuple[int, int]) -> tuple:
    """Per document: characters per token, share of byte tokens, and token entropy relative to the text's length."""
    ids, first = tokenizer.tokens(words)
    n = np.diff(first)
    some = np.maximum(n, 1)
    doc = np.repeat(np.arange(len(n)), n)
    keys = np.sort(doc * (1 << 32) + ids)
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate([begins, [len(keys)]]))
    owner = keys[begins] >> 32
    logs = np.bincount(owner, counts * np.log2(np.maximum(counts, 1)), minlength=len(n))
    entropy = np.log2(some) - logs / some
    most = np.log2(np.clip(n, 2, 256))
    byte_tokens = _per_document((ids >= byte_ids[0]) & (ids <= byte_ids[1]), first)
    return chars / some, byte_tokens / some, entropy / most


class Rules:
    """The quality rules and their parameters.

    A document fails the base rules with fewer than ``least_words`` words, or
    when more than ``most_repeated`` percent of its words lie in repeated runs.
    Others are kept when their fertility lies in the band of their language or,
    where it has none, of their script; a script without a band accepts any.
    ``byte_ids`` are the vocabulary's first and last id of a single byte.
    """

    def __init__(
        self,
        model_path: str | None = None,
        bands: Mapping[str, Band] = BANDS,
        script_bands: Mapping[str, Band] = SCRIPT_BANDS,
        least_words: int = 20,
        most_repeated: int = 30,
        byte_ids: tuple[int, int] = (3, 258),
    ):
        self.path = model_path or tokenizer_file("piece_bpe_32k.model")
        self.bands, self.script_bands = dict(bands), dict(script_bands)
        self.least_words, self.most_repeated, self.byte_ids = least_words, most_repeated, byte_ids

    def measure(self, texts: pa.Array, languages: pa.Array) -> dict[str, np.ndarray]:
        """All measures of some documents, by name."""
        words = split_words(texts, lower=False)
        n_words = np.diff(words.first)
        in_word = ((words.data & 0xC0) != 0x80) & ~IS_SPACE[words.data]
        chars = _per_document(in_word, words.text_offsets)
        again = repeated_words(words)
        failed = (n_words < self.least_words) | (100 * again > self.most_repeated * n_words)
        per_token, byte_share, entropy = fertility(words, _tokenizer(self.path), chars, self.byte_ids)
        bands = [self.bands.get(x) for x in languages.to_pylist()]
        if None in bands:
            bands = [band or self.script_bands.get(script, ANY) for band, script in zip(bands, scripts(words))]
        band = np.array(bands).reshape(-1, 4).T
        good = (per_token >= band[0]) & (per_token <= band[1]) & (byte_share <= band[2]) & (entropy >= band[3])
        return {
            "n_words": n_words,
            "word_chars": chars,
            "n_symbols": _per_document(_IS_SYMBOL[words.data], words.text_offsets),
            "n_dup_lines": repeated_lines(words),
            "n_repeat_words": again,
            "chars_per_token": per_token,
            "byte_share": byte_share,
            "token_entropy": entropy,
            "base_failed": failed,
            "kept": good & ~failed,
        }


def measure_quality(
    docs: DataFrame,
    rules: Rules | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Measure each document and say whether the rules keep it.

    A null text counts as empty and fails; a null or unknown language takes the
    band of the text's script; null ids stay null; repeated rows each get their own row; no
    rows give no rows.  Other columns are ignored.
    """
    rules = rules or Rules()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                yield pa.record_batch({"doc_id": part.column("doc_id"), **rules.measure(part.column("text"), part.column("lang"))})

    columns = docs.select(
        docs[id_column].cast("bigint").alias("doc_id"),
        docs[text_column].cast("string").alias("text"),
        docs[language_column].cast("string").alias("lang"),
    )
    return columns.mapInArrow(run, MEASURES)


def keep_good(docs: DataFrame, rules: Rules | None = None, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Only the documents that the rules keep, with all their columns; no shuffle is needed."""
    rules = rules or Rules()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column, 2 << 20):
                kept = rules.measure(part.column(text_column), part.column(language_column))["kept"]
                yield part.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
