"""Near duplicates: documents whose sets of five-word shingles largely agree.

The steps: (1) each distinct shingle set is kept once, so exact and trivially
different copies never meet each other again; (2) many universal-hash minima
per set, grouped into bands, bring similar sets into common buckets; (3) the
members of a bucket are compared with the bucket's pivot instead of with each
other, first by their minima, then on their full shingle sets; (4) links are
joined to components by alternating large-star and small-star steps.  Buckets
whose members still lie in several components are compared exactly afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.set_links import candidate_clusters, cluster_links
from reviewlens.llm.words import mix, split_words, text_slices
from reviewlens.operators.graphs import connected_components
from reviewlens.plans.storage import materialized

BANDS, ROWS = 60, 6
MINIMA = 720  # the first BANDS * ROWS of them make the bands; all of them estimate a pair's similarity
WIDTH = 5


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each text, and where each text's begin.

    A text with fewer words has one shingle, all of its words; one without words has none.
    """
    words = split_words(texts)
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(min(width, len(hashes))):
        runs[: len(hashes) - i] = mix(runs[: len(hashes) - i] * np.uint64(0x9E3779B97F4A7C15) + hashes[i:])
    sets = []
    for start, n in zip(first[:-1].tolist(), counts.tolist()):
        if n >= width:
            sets.append(np.unique(runs[start : start + n - width + 1]))
        elif n:
            short = np.uint64(n)
            for h in hashes[start : start + n]:
                short = mix(np.array([short ^ h]))[0]
            sets.append(np.array([short]))
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), ends


@lru_cache(maxsize=2)
def _coefficients(n: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(seed)
    return draw.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 2**63, n, np.uint64)


def minima(shingles: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """For each set and each of ``n`` universal hash functions, the smallest hash; one row per set that has members."""
    a, b = _coefficients(n)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((n, len(starts)), np.uint64)
    hashed = np.empty_like(shingles)
    for i in range(n if len(starts) else 0):
        np.multiply(shingles, a[i], out=hashed)
        np.add(hashed, b[i], out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[i])
    return out.T


def signatures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: the size and a digest of its shingle set, and one byte of each minimum.

    ``ROWS`` of these bytes, one after another, are a band, for ``BANDS`` bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                shingles, first = shingle_sets(part.column("text"))
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                least = minima(shingles, first, MINIMA)
                digests: list[bytes | None] = [None] * len(part)
                marks: list[bytes | None] = [None] * len(part)
                low = mix(least).astype(np.uint8)
                for row, i in enumerate(some.tolist()):
                    digests[i] = hashlib.blake2b(shingles[first[i] : first[i + 1]], digest_size=16).digest()
                    marks[i] = low[row].tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": sizes,
                        "digest": pa.array(digests, pa.binary()),
                        "minima": pa.array(marks, pa.binary()),
                    }
                )

    columns = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, minima binary")


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal minima, an estimate of the sets' similarity."""
    return (a == b).mean(axis=-1)


def _matrix(column: pa.Array) -> np.ndarray:
    """The minima of many sets, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, MINIMA)


def likely_links(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose minima agree in at least the share ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (_matrix(batch.column(c)) for c in ("left", "right"))
                yield batch.select(["a", "b"]).filter(pa.array(_agreement(left, right) >= least))

    left = sets.select(F.col("doc_id").alias("a"), F.col("minima").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("minima").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a bigint, b bigint")


def written_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents in ``ids``, written once."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                shingles, first = shingle_sets(part.column("text"))
                held = [shingles[s:e].tobytes() for s, e in zip(first, first[1:])]
                yield pa.record_batch({"id": part.column("doc_id"), "shingles": pa.array(held, pa.binary())})

    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(build, "id bigint, shingles binary")
    return materialized(sets, "shingle-sets")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` percent of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("id").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "left"), ("b", "right")))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return materialized(both.mapInArrow(confirm, "a bigint, b bigint"), "confirmed-links")


def near_duplicates(
    docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that share at least ``percent`` percent of their five-word shingles.

    One row per document: doc_id, n_shingles, component_id (the smallest id that
    links reach, its own included) and kept (whether it is that one).  A-Z
    count as lower case.  Texts with fewer than five words have one shingle, all
    of their words; texts that are null, empty or without words have none and
    are linked with nothing.

    Rows without an id are linked with nothing, have no component and are kept.
    Rows that repeat an id are judged each by its own text.  No rows give no
    rows.  Other columns are ignored.  At 75 percent, a pair at the threshold
    passes both the bands and the comparison of minima with a chance above
    0.99999; the full sets then decide.
    """
    docs = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    marked = materialized(signatures(docs), "signatures")
    linkable = marked.where("doc_id is not null and digest is not null")
    # Equal sets have equal minima, so any row of a class has those of its smallest id.
    classes = linkable.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.first("minima").alias("minima"))
    classes = materialized(classes, "classes")
    sets = classes.select(F.col("class_id").alias("doc_id"), "minima")

    # Each set meets the pivot of every bucket that it shares with others.  As all
    # buckets choose their pivot by one order, similar sets have few different ones.
    key = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(F.substring("minima", i * ROWS + 1, F.lit(ROWS)), i))
    banded = sets.select("doc_id", F.explode(key).alias("key"))
    buckets = banded.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("pivot"))
    members = materialized(banded.join(buckets.where("members > 1"), "key"), "buckets")
    least = percent / 100 - 0.08  # about five standard deviations of the estimate below the threshold
    pairs = members.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b"))
    likely = materialized(likely_links(pairs.where("a != b").distinct(), sets, least), "likely-links")
    full = written_sets(docs, members.select("doc_id").distinct())
    links = confirmed_links(likely, full, percent)

    # What the pivots left apart within a bucket is compared on full sets, each set once with all that it could meet.
    joined = connected_components(links).toDF("doc_id", "component_id")
    members = members.join(joined, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    mixed = members.groupBy("key").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x != y")
    apart = members.join(mixed.select("key"), "key", "left_semi").groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("key").alias("keys"))
    clusters = materialized(candidate_clusters(apart), "clusters")
    near = full.join(clusters.hint("merge"), "id").select("id", "cluster", F.col("shingles").alias("members"))
    links = links.union(cluster_links(materialized(near, "unsettled-sets"), percent))

    joined = connected_components(links).toDF("class_id", "component_id")
    found = classes.join(joined, "class_id", "left").select("digest", F.coalesce("component_id", "class_id").alias("component_id"))
    out = marked.join(found, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
