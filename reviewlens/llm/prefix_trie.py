"""What conversations have in common: the tree of their shared beginnings.

A node is a distinct sequence of first turns.  Long stretches of nodes with one
child are held as a single edge of a z-fast trie: each edge can be looked up at
its two-fattest depth, the one that is divisible by the highest power of two.
The edge where a conversation leaves the trie is then found by a binary search
of few hash lookups, however long the conversation.

Every task inserts its conversations in batches, expands the edges of each
batch's trie to nodes, and Spark sums equal nodes.  A beginning shared by very
many conversations so arrives as one row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.storage import materialized

DIGEST = 16  # bytes that stand for a sequence of turns
ROOT = bytes(DIGEST)


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Edge:
    """Nodes at the depths above ``low`` up to ``high`` of a path, with one child each except the last."""

    __slots__ = ("path", "low", "high", "parent", "members", "least")

    def __init__(self, path: bytes, low: int, high: int, parent: Edge | None):
        self.path, self.low, self.high, self.parent = path, low, high, parent
        self.members, self.least = 0, None  # of conversations that end at the last node, until they are summed


def at(path: bytes, depth: int) -> bytes:
    """The digest of the first ``depth`` turns."""
    return path[(depth - 1) * DIGEST : depth * DIGEST] if depth else ROOT


class ZFastTrie:
    """A compacted trie over paths: the digests of a conversation's first 1, 2, ... turns, one after another."""

    def __init__(self) -> None:
        self.root = Edge(b"", -1, 0, None)
        self.edges = [self.root]
        self.handles: dict[bytes, Edge] = {}  # by the digest at the edge's two-fattest depth
        self.names: dict[bytes, Edge] = {}  # by the digest of the edge's first node

    def exit_edge(self, path: bytes) -> Edge:
        """The deepest edge that the path enters."""
        found, low, high = self.root, 0, len(path) // DIGEST
        while low < high:
            depth = two_fattest(low, high)
            edge = self.handles.get(at(path, depth))
            if edge is None:
                high = depth - 1
            else:
                found, low = edge, edge.high
        # The path may pass the last edge that it was found on and end or turn off before the next one's handle.
        while found.high * DIGEST < len(path) and at(path, found.high) == at(found.path, found.high):
            below = self.names.get(at(path, found.high + 1))
            if below is None:
                break
            found = below
        return found

    def insert(self, conv_id: int, path: bytes) -> None:
        length, edge = len(path) // DIGEST, self.exit_edge(path)
        low, high = max(edge.low, 0), min(edge.high, length)  # the last depth at which they agree lies here
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if at(path, middle) == at(edge.path, middle) else (low, middle - 1)
        if low < edge.high:
            edge = self._split(edge, low)
        if low < length:
            edge = self._add(Edge(path, low, length, edge))
        edge.members += 1
        edge.least = conv_id if edge.least is None else min(edge.least, conv_id)

    def _add(self, edge: Edge) -> Edge:
        self.edges.append(edge)
        self.names[at(edge.path, edge.low + 1)] = edge
        self.handles[at(edge.path, two_fattest(edge.low, edge.high))] = edge
        return edge

    def _split(self, edge: Edge, depth: int) -> Edge:
        """Cut an edge below ``depth``, and return its upper part."""
        del self.handles[at(edge.path, two_fattest(edge.low, edge.high))]
        upper = self._add(Edge(edge.path, edge.low, depth, edge.parent))
        edge.low, edge.parent = depth, upper
        self.names[at(edge.path, depth + 1)] = edge
        self.handles[at(edge.path, two_fattest(depth, edge.high))] = edge
        return upper

    def summed(self) -> list[Edge]:
        """All edges, with the number and the least id of the conversations that reach them."""
        for edge in sorted(self.edges, key=lambda e: -e.high):
            if edge.parent is not None:
                edge.parent.members += edge.members
                if edge.parent.least is None or edge.least < edge.parent.least:
                    edge.parent.least = edge.least
        return self.edges


PATH_SCHEMA = "conv_id bigint, path binary, sizes binary"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Per conversation the digests of its first 1, 2, ... turns, and the UTF-8 bytes of each turn's text.

    Texts pass their task one at a time, in order; only digests are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, path, sizes, done = None, [], [], []

        def packed() -> pa.RecordBatch:
            columns = zip(*done)
            types = (pa.int64(), pa.binary(), pa.binary())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "path", "sizes"])

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if path and conv_id != now:
                    done.append((now, b"".join(path), np.array(sizes, np.int64).tobytes()))
                    path, sizes = [], []
                    if len(done) >= 10_000:
                        yield packed()
                        done.clear()
                now, said = conv_id, text.encode()
                turn = b"%d %b%b" % (len(role.encode()), role.encode(), said)
                path.append(hashlib.blake2b((path[-1] if path else ROOT) + turn, digest_size=DIGEST).digest())
                sizes.append(len(said))
        if path:
            done.append((now, b"".join(path), np.array(sizes, np.int64).tobytes()))
        if done:
            yield packed()

    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *said)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, PATH_SCHEMA)


def batch_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of each batch's trie, with the batch's members of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie, sizes = ZFastTrie(), {b"": b""}
            for conv_id, path, own in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(conv_id, path)
                sizes.setdefault(path, own)
            rows = []
            for edge in trie.summed() if len(batch) else []:
                own = np.frombuffer(sizes[edge.path], np.int64)
                for depth in range(edge.low + 1, edge.high + 1):
                    parent = at(edge.path, depth - 1) if depth else None
                    rows.append((at(edge.path, depth), parent, depth, edge.members, edge.least, int(own[depth - 1]) if depth else 0))
            if rows:
                types = (pa.binary(), pa.binary(), *[pa.int64()] * 4)
                names = ["node", "parent", "depth", "n_convs", "conv_id", "size"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return paths.select("conv_id", "path", "sizes").mapInArrow(
        run, "node binary, parent binary, depth bigint, n_convs bigint, conv_id bigint, size bigint"
    )


def subtree_sums(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Per node, the childless nodes and the saved tokens in its subtree, its own included.

    Each node counts for its least member.  Those nodes are the lower end of
    that conversation's path, so one pass along the path passes them on to all
    nodes above.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[bytes, list[int]] = {}
            for path, owned in zip(batch.column("path").to_pylist(), batch.column("owned").to_pylist()):
                values = {o["depth"]: (o["leaf"], o["saved"]) for o in owned}
                leaves = saved = 0
                for depth in range(len(path) // DIGEST, -1, -1):
                    leaf, more = values.get(depth, (0, 0))
                    leaves, saved = leaves + leaf, saved + more
                    total = sums.setdefault(at(path, depth), [0, 0])
                    total[0] += leaves
                    total[1] += saved
            columns = [pa.array(sums, pa.binary()), *(pa.array([s[i] for s in sums.values()], pa.int64()) for i in (0, 1))]
            yield pa.record_batch(columns, names=["node", "n_leaves", "saved_tokens"])

    saved = (F.col("n_convs") - 1) * F.col("size")
    own = F.struct("depth", (F.col("n_children") == 0).cast("bigint").alias("leaf"), saved.alias("saved"))
    owners = nodes.groupBy("conv_id").agg(F.collect_list(own).alias("owned"))
    found = paths.join(owners, "conv_id").select("path", "owned").mapInArrow(run, "node binary, n_leaves bigint, saved_tokens bigint")
    return found.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in order, separated by commas.

    The ids pass the task one after another and are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            nodes, ids, done = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), []
            for node, conv_id in zip(nodes, ids):
                if node == now:
                    digest.update(b",%d" % conv_id)
                else:
                    if now is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256(b"%d" % conv_id)
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])
        if now is not None:
            yield pa.record_batch([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    last = F.when(F.octet_length("path") == 0, F.lit(ROOT)).otherwise(F.expr(f"substring(path, -{DIGEST}, {DIGEST})"))
    ends = paths.select(last.alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ends.mapInArrow(run, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared beginnings of all conversations, one row per node.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` (conv_id) may
    name further ones, which count as members of the root if they have no turn.

    Columns: conv_id (the node's least member), depth, parent_conv_id (null at
    the root), n_convs (members: conversations that begin so), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (UTF-8 bytes of text
    that sharing saves in the subtree) and ends_sha256 (SHA-256 of the comma
    separated ids of the conversations that end here).

    Turns are ordered by turn, nulls first, then role and text; a repeated row is
    a turn of its own.  Null roles and texts count as empty, rows without a
    conversation are left out, and other columns are ignored.  No conversations
    give no rows.  A task holds 24 bytes per turn of a conversation, not its texts.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
        silent = silent.join(turns.select(F.col("conv_id").cast("bigint").alias("conv_id")), "conv_id", "left_anti")
        paths = paths.union(silent.select("conv_id", F.lit(b"").alias("path"), F.lit(b"").alias("sizes")))
    paths = materialized(paths, "conversation-paths")

    merged = batch_nodes(paths).groupBy("node", "parent", "depth", "size").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    merged = materialized(merged, "trie-nodes")
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialized(merged.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(subtree_sums(nodes, paths), "node").join(end_digests(paths), "node", "left").join(above, "parent", "left")
    nobody = hashlib.sha256().hexdigest()
    return out.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
    )
