"""A document classifier trained from overlapping weak labels.

Several cheap labellers vote on each document or abstain; annotations that
cover part of the corpus are one labeller among them.  Junk shows in the form
of a text.  Abuse shows in its words, which differ by language and over time,
so no list of them is kept here: the annotated documents are dealt to folds,
and each fold teaches one labeller the words that go with abuse in it.  A
document is judged only by the labellers that other folds taught, so these err
independently.  Expectation-maximisation
estimates how reliable each labeller is from their agreement alone, over the
vote patterns of all documents.  The resulting posterior labels train a linear
scorer over hashed word features, which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import Words, hash_ranges, mix, split_words, text_slices
from reviewlens.plans.storage import materialized

BITS = 20  # features are hashed to so many bits; the lower half of them are words
ABSTAIN = 2
JUNK_LABELLERS = 5  # the other labellers vote on abuse
FOLDS = 3


def _share(hit: np.ndarray, words: Words) -> np.ndarray:
    """The share of each document's words for which ``hit`` holds."""
    sums = np.concatenate([[0], np.cumsum(hit)])
    return (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)


def _echoes(lower: Words) -> np.ndarray:
    """The share of each document's words that repeat the word before them."""
    again = np.zeros(len(lower.hashes), bool)
    again[1:] = lower.hashes[1:] == lower.hashes[:-1]
    again[lower.first[:-1][np.diff(lower.first) > 0]] = False
    return _share(again, lower)


def junk_votes(texts: pa.Array) -> np.ndarray:
    """One row of votes on junk per document, from the form of its text."""
    words, lower = split_words(texts, lower=False), split_words(texts)
    n = np.diff(words.first)
    last, first = words.data[words.ends - 1], words.data[words.starts]
    symbol = _share(np.isin(last, np.frombuffer(b"#*$%&|<>", np.uint8)), words)
    shout = _share((last == ord("!")) | ((first >= 65) & (first <= 90)), words)
    size = _share((words.ends - words.starts) > 14, words)
    stops = _share((words.ends - words.starts) <= 3, words)
    echoes = _echoes(lower)
    votes = [
        np.where(symbol > 0.2, 1, np.where(symbol < 0.02, 0, ABSTAIN)),
        np.where(shout > 0.4, 1, np.where(shout < 0.25, 0, ABSTAIN)),
        np.where((n < 10) | (size > 0.5), 1, np.where(size < 0.3, 0, ABSTAIN)),
        np.where(stops < 0.1, 1, np.where(stops > 0.2, 0, ABSTAIN)),
        np.where(echoes > 0.2, 1, np.where(echoes < 0.05, 0, ABSTAIN)),
    ]
    return np.stack(votes, axis=1).astype(np.int8)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of each document: its words without punctuation or case, how they end, and how often one follows itself."""
    words, bare = split_words(texts, lower=False), split_words(texts, cut_punctuation=True)
    ends = hash_ranges(words.data, np.maximum(words.starts, words.ends - 2), words.ends)
    shift, half = np.uint64(64 - BITS + 1), np.uint64(1 << (BITS - 1))
    echoes = (1 << BITS) - 1 - np.searchsorted([0.05, 0.2, 0.5], _echoes(split_words(texts)))
    hashed = np.concatenate([(bare.hashes >> shift).astype(np.int64), ((ends >> shift) + half).astype(np.int64), echoes])
    docs = np.arange(len(texts))
    docs = np.concatenate([np.repeat(docs, np.diff(bare.first)), np.repeat(docs, np.diff(words.first)), docs])
    keys = np.unique((docs << BITS) | hashed)
    return keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(len(texts) + 1))


def folds(doc_ids: np.ndarray) -> np.ndarray:
    """The fold of each document, by its id."""
    return (mix(doc_ids.astype(np.uint64)) % np.uint64(FOLDS)).astype(np.int64)


def abusive_words(
    ids: np.ndarray, first: np.ndarray, abuse: np.ndarray, fold: np.ndarray, least: int = 3, purity: float = 0.8
) -> list[np.ndarray]:
    """Per fold, the words that go with abuse among its annotated documents.

    Such a word occurs in ``least`` abusive documents or more, and they make up
    ``purity`` of all that hold it.
    """
    found = []
    owner = np.repeat(np.where(abuse == ABSTAIN, -1, 2 * fold + abuse), np.diff(first))
    for i in range(FOLDS):
        clean, abusive = (np.bincount(ids[owner == 2 * i + c], minlength=1 << BITS)[: 1 << (BITS - 1)] for c in (0, 1))
        found.append(np.flatnonzero((abusive >= least) & (abusive >= purity * (abusive + clean))))
    return found


def abuse_votes(ids: np.ndarray, first: np.ndarray, fold: np.ndarray, known: list[np.ndarray]) -> np.ndarray:
    """One row of votes on abuse per document.

    Two abusive words speak for abuse and none against it; one may be there by
    chance.  The labeller of the document's own fold abstains, and so does one
    that learned nothing.
    """
    votes = np.full((len(fold), FOLDS), ABSTAIN, np.int8)
    for i, terms in enumerate(known):
        if not len(terms):
            continue
        sums = np.concatenate([[0], np.cumsum(np.isin(ids, terms))])
        held = sums[first[1:]] - sums[first[:-1]]
        votes[:, i] = np.where((fold == i) | (held == 1), ABSTAIN, held > 1)
    return votes


def estimate_accuracies(
    patterns: np.ndarray, counts: np.ndarray, annotated: np.ndarray, rounds: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (0, 1 or abstain; one row each) and how often each occurs.

    ``annotated`` holds each pattern's annotated class, which stands, or
    abstain.  Returns each pattern's posterior of class 1, and each labeller's
    probability of voting 1, where it votes, given either class.  An abstention
    says nothing about the class.
    """
    ones, zeros = (patterns == 1).astype(float), (patterns == 0).astype(float)
    posterior = (ones.sum(1) + 0.1) / (ones.sum(1) + zeros.sum(1) + 0.5)
    posterior = np.where(annotated == ABSTAIN, posterior, annotated)
    rates = np.full((2, patterns.shape[1]), 0.5)
    for _ in range(rounds):
        logs = []
        for c, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            # A labeller is taken to be right more often than wrong until the votes say otherwise.
            hits = weight @ ones + (2.0 if c else 0.5)
            rates[c] = hits / (hits + weight @ zeros + (0.5 if c else 2.0))
            logs.append(np.log(weight.sum() + 1) + ones @ np.log(rates[c]) + zeros @ np.log(1 - rates[c]))
        posterior = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        posterior = np.where(annotated == ABSTAIN, posterior, annotated)
    return posterior, rates


def train(ids: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 300, penalty: float = 5e-5) -> np.ndarray:
    """Weights of a logistic scorer over hashed features, the last one its bias; most weights end at zero."""
    weights, scale = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-8)
    sizes = np.diff(first)
    labels = 0.1 + 0.8 * labels  # soft targets, so that no weight has to grow without end
    share = 1 / max(len(labels), 1)
    for _ in range(rounds if len(labels) else 0):
        sums = np.concatenate([[0.0], np.cumsum(weights[ids])])
        scores = sums[first[1:]] - sums[first[:-1]] + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) * share
        gradient = np.append(np.bincount(ids, np.repeat(error, sizes), 1 << BITS), error.sum())
        scale += gradient**2
        step = 0.1 / np.sqrt(scale)
        weights -= step * gradient
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - step[:-1] * penalty, 0)
    return weights


def classify(
    docs: DataFrame,
    annotations: DataFrame | None = None,
    sample: int = 8_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every document for junk and for abuse; those below one half on both are kept.

    ``annotations`` may hold doc_id, quality and toxic (0 or 1) for some
    documents; without them no document counts as abusive.  Abusive words are
    learned and the scorers fitted on at most ``sample`` documents, those with
    the smallest id hashes, annotated ones first; labeller accuracies come from
    all documents.

    A null text counts as empty; null ids stay null and have no annotation;
    repeated rows get a row each; no rows give no rows.  Other columns are
    ignored.
    """
    docs = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))

    def annotated(rows: DataFrame) -> DataFrame:
        if annotations is None:
            return rows.withColumn("junk", F.lit(ABSTAIN)).withColumn("abuse", F.lit(ABSTAIN))
        notes = annotations.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
            (1 - F.max("quality")).cast("int").alias("junk"), F.max("toxic").cast("int").alias("abuse")
        )
        return rows.join(notes, "doc_id", "left").fillna(ABSTAIN, ["junk", "abuse"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, first = features(part.column("text"))
                ids = pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int32))
                votes = pa.array(junk_votes(part.column("text")).tolist(), pa.list_(pa.int32()))
                yield pa.record_batch([part.column("doc_id"), ids, votes], ["doc_id", "features", "votes"])

    order = [(F.col("junk") == ABSTAIN).cast("int"), F.xxhash64("doc_id"), "doc_id"]
    ids_only = docs.select("doc_id").where("doc_id is not null").distinct()
    chosen = materialized(annotated(ids_only).orderBy(*order).limit(sample), "sample")
    # At most ``sample`` ids are broadcast and as many feature lists collected.
    texts = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    held = texts.mapInArrow(extract, "doc_id bigint, features array<int>, votes array<int>").join(F.broadcast(chosen), "doc_id")
    held = held.limit(sample).toArrow().combine_chunks()
    lists = held["features"].combine_chunks() if held.num_rows else pa.array([], pa.list_(pa.int32()))
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    notes = [held[name].to_numpy().astype(np.int64) for name in ("junk", "abuse")]
    fold = folds(held["doc_id"].to_numpy())
    terms = abusive_words(ids, first, notes[1], fold)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, doc_ids = part.column("text"), part.column("doc_id")
                votes = np.hstack([junk_votes(texts), abuse_votes(*features(texts), folds(doc_ids.fill_null(0).to_numpy()), terms)])
                yield pa.record_batch({"doc_id": doc_ids, "votes": pa.array(votes.tolist(), pa.list_(pa.int32()))})

    said = annotated(docs.mapInArrow(vote, "doc_id bigint, votes array<int>"))
    patterns = said.groupBy("votes", "junk", "abuse").count().collect()
    counts = np.array([r["count"] for r in patterns], float)
    table = np.array([[*r.votes, r.junk, r.abuse] for r in patterns], np.int64).reshape(len(patterns), JUNK_LABELLERS + FOLDS + 2)
    sampled = (np.array(held["votes"].to_pylist(), np.int64).reshape(-1, JUNK_LABELLERS), abuse_votes(ids, first, fold, terms))
    models = []
    for votes, note, part, column in zip(sampled, notes, (slice(0, JUNK_LABELLERS), slice(JUNK_LABELLERS, -2)), (-2, -1)):
        posterior, _ = estimate_accuracies(table[:, part], counts, table[:, column])
        posteriors = dict(zip(map(tuple, np.column_stack([table[:, part], table[:, column]]).tolist()), posterior))
        labels = np.array([posteriors[tuple(r)] for r in np.column_stack([votes, note]).tolist()])
        models.append(train(ids, first, labels).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, first = features(part.column("text"))
                chances = []
                for weights in models:
                    sums = np.concatenate([[0.0], np.cumsum(weights[ids], dtype=np.float64)])
                    chances.append(1 / (1 + np.exp(-np.clip(sums[first[1:]] - sums[first[:-1]] + weights[-1], -50, 50))))
                junk, abuse = chances
                yield pa.record_batch({"doc_id": part.column("doc_id"), "junk": junk, "abuse": abuse, "kept": (junk < 0.5) & (abuse < 0.5)})

    return docs.mapInArrow(score, "doc_id bigint, junk double, abuse double, kept boolean")
