"""Documents whose sets of three-word shingles agree in nine tenths: a size-aware set similarity join.

Small sets are light: each writes down its subsets of the size that it must
share with a partner, and similar sets meet at a common subset.  The number of
subsets explodes with the size, so larger sets are heavy: their shingles are
dealt over a few more blocks than two similar sets can differ in, and similar
sets meet in the inverted list of a block that they have in common.  Both find
every similar pair.  The size from which sets are heavy is the cheapest one for
the sizes at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.near_dedup import shingle_sets
from reviewlens.llm.set_links import candidate_clusters, cluster_links
from reviewlens.llm.words import mix, text_slices
from reviewlens.operators.graphs import connected_components
from reviewlens.plans.storage import materialized

WIDTH = 3
LIGHT_AT_MOST = 40  # larger sets have too many subsets at any useful similarity


def overlap(n: int, m: int, percent: int) -> int:
    """The members that sets of ``n`` and ``m`` must share to agree in ``percent`` percent of their union."""
    return -(-percent * (n + m) // (100 + percent))


@lru_cache(maxsize=None)
def partners(n: int, percent: int, upto: int) -> list[tuple[int, int]]:
    """Sizes up to ``upto`` that a set of ``n`` can agree with, and the overlap that each needs.

    Sets that are equal are combined before the join, so the pair of two sets of
    ``n`` that would have to share everything is left out.
    """
    sizes = range(ceil(Fraction(percent * n, 100)), min(upto, 100 * n // percent) + 1)
    needed = [(m, overlap(n, m, percent)) for m in sizes]
    return [(m, o) for m, o in needed if o <= min(n, m) and not o == n == m]


@lru_cache(maxsize=None)
def left_out(n: int, k: int) -> np.ndarray:
    """Every choice of ``k`` of ``n`` members, one row each."""
    return np.array(list(combinations(range(n), k)), np.int64).reshape(comb(n, k), k)


def subset_keys(members: np.ndarray, percent: int, light: int) -> np.ndarray:
    """A key for each subset of a small set that a similar set of at most ``light`` members may share."""
    n = len(members)
    spread = mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    keys = []
    for m, shared in partners(n, percent, light):
        sums = spread.sum() - spread[left_out(n, n - shared)].sum(axis=1, dtype=np.uint64)
        keys.append(mix(sums ^ np.uint64(min(n, m) << 8 | max(n, m))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


@lru_cache(maxsize=None)
def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each class of set sizes begins, and into how many blocks it deals a set.

    A set can agree with sets of its own class and of the next one.  Two sets of
    at most u members that agree differ in at most (100 - percent) / (100 +
    percent) * 2u members, so with one block more they have a block in common.
    The further blocks make up for those that happen to be empty.
    """
    begins = [1]
    while begins[-1] < 1 << 40:
        begins.append(max(begins[-1] + 1, ceil(begins[-1] * 90 / (0.75 * percent))))
    differ = [2 * (end - 1) * (100 - percent) // (100 + percent) for end in begins[1:]]
    return np.array(begins), np.array([d + 2 + d // 16 for d in differ] + [0])


def block_keys(members: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the blocks of many sets, and how many each set has."""
    begins, blocks = size_classes(percent)
    sizes = np.diff(first)
    level = np.searchsorted(begins, sizes, side="right") - 1
    upper = 100 * sizes >= percent * begins[level + 1]  # may agree with a set of the next class
    sets = np.concatenate([np.arange(len(sizes)), np.flatnonzero(upper)])
    level = np.concatenate([level, level[upper] + 1])
    n = sizes[sets]
    starts = np.concatenate([[0], np.cumsum(n)])
    held = members[np.arange(starts[-1]) + np.repeat(first[:-1][sets] - starts[:-1], n)]
    salt = mix(level.astype(np.uint64) + np.uint64(77))
    offsets = np.concatenate([[0], np.cumsum(blocks[level])])
    dealt = mix(held ^ np.repeat(salt, n)) % np.repeat(blocks[level].astype(np.uint64), n)
    slots = dealt.astype(np.int64) + np.repeat(offsets[:-1], n)
    sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(sums, slots, mix(held + np.uint64(0x5851F42D4C957F2D)))
    filled = np.zeros(offsets[-1], bool)
    filled[slots] = True
    # Similar sets have 1 + spare blocks in common.  Only if that many may be empty must empty ones count.
    owner = np.repeat(np.arange(len(sets)), blocks[level])
    empty = np.bincount(owner, ~filled, len(sets)).astype(np.int64)
    differ = 2 * (begins[level + 1] - 1) * (100 - percent) // (100 + percent)
    use = filled | (empty >= blocks[level] - differ)[owner]
    block = np.arange(offsets[-1]) - np.repeat(offsets[:-1], blocks[level])
    keys = mix(sums ^ mix(np.repeat(salt, blocks[level]) + block.astype(np.uint64)))[use]
    owner = sets[owner[use]]
    order = np.argsort(owner, kind="stable")
    return keys[order], np.bincount(owner, minlength=len(sizes))


def light_limit(counts: dict[int, int], percent: int) -> int:
    """The largest size of a light set at which the join costs least, given how many sets there are of each size.

    A light set costs its subsets.  A heavy one costs its blocks and, as sets
    that meet in a block need not be similar, a look at all its members.
    """
    begins, blocks = size_classes(percent)

    def cost(light: int) -> int:
        heavy_from = ceil(Fraction(percent * (light + 1), 100))
        total = 0
        for n, times in counts.items():
            if n <= light:
                total += times * sum(comb(n, o) for _, o in partners(n, percent, light))
            if n >= heavy_from:
                total += times * (int(blocks[np.searchsorted(begins, n, side="right") - 1]) + n)
        return total

    return min(range(LIGHT_AT_MOST + 1), key=cost)


def similar_documents(
    docs: DataFrame, percent: int = 90, width: int = WIDTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Join documents that share at least ``percent`` percent of their ``width``-word shingles.

    One row per document: doc_id, n_shingles and component_id, the smallest id
    that links reach, its own included.  A-Z count as lower case.  A text with
    fewer words than a shingle has one, all of its words.  Texts that are null,
    empty or without words have none and are linked with nothing.

    Rows without an id are linked with nothing and have no component.  Rows that
    repeat an id are measured each by its own text, and the links of all of them
    count for the id.  No rows give no rows.  Other columns are ignored.
    Shingles are compared by 64-bit hashes.
    """
    docs = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                shingles, first = shingle_sets(part.column("text"), width)
                digests = [hashlib.blake2b(shingles[s:e], digest_size=16).digest() if e > s else None for s, e in zip(first, first[1:])]
                yield pa.record_batch(
                    {"doc_id": part.column("doc_id"), "n_shingles": np.diff(first), "digest": pa.array(digests, pa.binary())}
                )

    sized = materialized(docs.mapInArrow(size, "doc_id bigint, n_shingles bigint, digest binary"), "set-sizes")
    named = sized.where("doc_id is not null and digest is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.min("n_shingles").alias("n_shingles"))
    classes = materialized(classes, "distinct-sets")
    few = classes.where(F.col("n_shingles") <= 2 * LIGHT_AT_MOST).groupBy("n_shingles").count()
    light = light_limit({r.n_shingles: r["count"] for r in few.collect()}, percent)  # at most 80 rows
    heavy = ceil(Fraction(percent * (light + 1), 100))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                shingles, first = shingle_sets(part.column("text"), width)
                sizes = np.diff(first)
                keys, counts = block_keys(shingles, first, percent)
                keep = np.repeat(sizes >= heavy, counts)
                keys, counts = keys[keep], np.where(sizes >= heavy, counts, 0)
                ends = np.cumsum(counts)
                lists = [keys[e - c : e] for c, e in zip(counts, ends)]
                for i in np.flatnonzero((sizes > 0) & (sizes <= light)).tolist():
                    lists[i] = np.concatenate([lists[i], subset_keys(shingles[first[i] : first[i + 1]], percent, light)])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
                flat = pa.array(np.concatenate(lists).astype(np.int64))
                yield pa.record_batch({"id": part.column("doc_id"), "keys": pa.ListArray.from_arrays(offsets, flat)})

    first_of = classes.select(F.col("class_id").alias("id"))
    keyed = docs.mapInArrow(mark, "id bigint, keys array<bigint>").join(first_of, "id", "left_semi")
    clusters = materialized(candidate_clusters(keyed), "clusters")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                shingles, first = shingle_sets(part.column("text"), width)
                held = [shingles[s:e].tobytes() for s, e in zip(first, first[1:])]
                yield pa.record_batch({"id": part.column("id"), "cluster": part.column("cluster"), "members": pa.array(held, pa.binary())})

    # The clusters grow with the documents, so the plan doesn't rest on their fitting into memory.
    near = docs.withColumnRenamed("doc_id", "id").join(clusters.hint("merge"), "id")
    sets = materialized(near.mapInArrow(build, "id bigint, cluster bigint, members binary"), "shingle-sets")
    joined = connected_components(cluster_links(sets, percent)).toDF("class_id", "component_id")

    found = classes.join(joined, "class_id", "left").select("digest", F.coalesce("component_id", "class_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sized.join(found, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
