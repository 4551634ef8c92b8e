"""Which of many sets are similar, once candidates are known: exact comparison in bounded blocks.

Candidates come as lists of ids that share a key.  ``candidate_clusters`` joins
overlapping lists to clusters, so each set is sent to its comparison once and
not once per key.  ``cluster_links`` compares the sets of a cluster exactly and
returns links that connect every pair of similar sets, directly or through
others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.words import mix
from reviewlens.operators.graphs import connected_components
from reviewlens.plans.storage import materialized

PIVOTS = 8  # sets of a large cluster that meet all others


def candidate_clusters(keyed: DataFrame) -> DataFrame:
    """Ids that share keys, directly or through others: (id, cluster), without ids that share none.

    ``keyed`` has a row (id, keys) per id.  Equal keys within one batch are joined
    on the spot and only one of their ids goes on, so a key of very many ids is a
    small group after the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            ids = np.repeat(batch.column("id").to_numpy(), np.diff(lists.offsets.to_numpy()))
            keys = lists.flatten().to_numpy()
            order = np.lexsort((ids, keys))
            ids, keys = ids[order], keys[order]
            first = np.ones(len(keys), bool)
            first[1:] = keys[1:] != keys[:-1]
            least = ids[np.flatnonzero(first)][np.cumsum(first) - 1] if len(ids) else ids
            rest = ~first & (ids != least)
            pairs = np.unique(np.stack([ids[rest], least[rest]]), axis=1)
            # A pair found here travels under a key of its own.
            own = mix(pairs[0].astype(np.uint64) * np.uint64(3) ^ mix(pairs[1].astype(np.uint64))).astype(np.int64)
            n = int(first.sum())
            yield pa.record_batch(
                {
                    "key": np.concatenate([keys[first], own]),
                    "a": np.concatenate([ids[first], pairs[0]]),
                    "b": pa.array(np.concatenate([np.zeros(n, np.int64), pairs[1]]), mask=np.arange(n + len(own)) < n),
                }
            )

    rows = keyed.select("id", "keys").mapInArrow(run, "key bigint, a bigint, b bigint")
    pivot = F.min("a").over(Window.partitionBy("key"))
    links = rows.select("a", F.coalesce("b", pivot).alias("b")).where("a != b").distinct()
    return connected_components(links).toDF("id", "cluster")


def overlaps(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many members each pair of sets shares, as a square matrix.

    Members of many sets are counted by a matrix product, the others by listing
    the pairs of sets that hold them.
    """
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], members[1:] != members[:-1]])) if len(members) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(members)))
    shared = np.zeros((n, n), np.float32)
    common = np.flatnonzero(sizes > max(n // 10, 1))
    for at in range(0, len(common), 1024):
        part = common[at : at + 1024]
        held = np.zeros((n, len(part)), np.float32)
        rows = np.concatenate([owner[starts[i] : starts[i] + sizes[i]] for i in part])
        held[rows, np.repeat(np.arange(len(part)), sizes[part])] = 1
        shared += held @ held.T
    flat = shared.reshape(-1)
    for size in np.unique(sizes[(sizes > 1) & (sizes <= max(n // 10, 1))]).tolist():
        lists = starts[sizes == size]
        step = max(1, (1 << 21) // size**2)
        for at in range(0, len(lists), step):
            own = owner[lists[at : at + step, None] + np.arange(size)]
            np.add.at(flat, (own[:, :, None] * n + own[:, None, :]).ravel(), np.float32(1))
    return shared


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least row that it reaches."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(linked)).min(axis=1, initial=len(linked))
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar sets of a block, except those in one component already."""
    table = table.combine_chunks()
    ids, known = table.column("id").to_numpy(), table.column("component").to_numpy()
    held = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("members").chunk(0)]
    sizes = np.array([len(v) for v in held], np.int32)
    shared = overlaps(np.concatenate(held), np.concatenate([[0], np.cumsum(sizes)])).astype(np.int32)
    linked = (100 + percent) * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    least = _groups(linked | (known[:, None] == known))
    new = np.flatnonzero(known != known[least])
    new = new[np.unique(known[new], return_index=True)[1]]  # one link per component that joins another
    return pa.table({"a": ids[new], "b": ids[least[new]]})


def cluster_links(sets: DataFrame, percent: int, block_sets: int = 2000, block_members: int = 1 << 20) -> DataFrame:
    """Links (a, b) that connect all sets of a cluster which share at least ``percent`` percent of their union.

    ``sets`` is a written table of (id, cluster, members), the members as packed
    64-bit hashes.  A cluster beyond ``block_sets`` sets or ``block_members``
    members is dealt over several blocks, and a few sets of the cluster go to
    all of them.  That connects a large group of close copies in work
    proportional to its size.  Then only the sets outside the cluster's largest
    component meet its other blocks.
    """

    def compare(rows: DataFrame, *block: str) -> DataFrame:
        # Dealt by block: a join on the cluster alone would leave all blocks of a cluster to one task.
        rows = rows.select("cluster", *block, "id", "component", "members").repartition("cluster", *block)
        return rows.groupBy("cluster", *block).applyInArrow(lambda t: _compare(t, percent), "a bigint, b bigint")

    def parts(n: Column, total: Column, share: int = 1) -> Column:
        return F.greatest(F.ceil(n * share / block_sets), F.ceil(total * share / block_members), F.lit(1))

    size = F.octet_length("members") / 8
    picked = F.array(*[F.min_by("id", F.xxhash64("id", F.lit(i))) for i in range(PIVOTS)])
    totals = sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("total"), picked.alias("pivots"))
    totals = totals.withColumn("blocks", parts(F.col("n"), F.col("total")))
    sets = sets.join(totals.select("cluster", "blocks", "pivots"), "cluster").withColumn("component", F.col("id"))
    own = F.array(F.pmod(F.xxhash64("id"), "blocks"))
    everywhere = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    block = F.explode(F.when(F.array_contains("pivots", F.col("id")), everywhere).otherwise(own))
    links = materialized(compare(sets.withColumn("block", block), "block"), "block-links")

    large = sets.where("blocks > 1").select("id", "cluster", "members")
    if large.isEmpty():
        return links
    found = connected_components(links).toDF("id", "component_id")
    large = large.join(found, "id", "left").withColumn("component", F.coalesce("component_id", "id"))
    large = materialized(large.select("id", "cluster", "members", "component"), "large-clusters")
    counted = large.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("total"))
    main = counted.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        parts(F.sum("n"), F.sum("total"), 2).alias("blocks"),
        parts(F.sum("n") - F.max("n"), F.sum("total") - F.max_by("total", F.struct("n", "component")), 2).alias("outer_blocks"),
        F.count(F.lit(1)).alias("components"),
    )
    large = large.join(main.where("components > 1"), "cluster")

    def count(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(name) - 1))

    outside = large.where("component != main")
    outside = outside.withColumn("outer", F.pmod(F.xxhash64("id", F.lit(1)), "outer_blocks")).withColumn("inner", count("blocks"))
    others = large.withColumn("outer", count("outer_blocks")).withColumn("inner", F.pmod(F.xxhash64("id", F.lit(2)), "blocks"))
    crossing = compare(outside.unionByName(others), "outer", "inner")
    return links.union(materialized(crossing, "block-links"))
