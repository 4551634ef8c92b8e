"""Exact duplicates through an extendible-hash index on shared files.

Texts are fingerprinted once.  The index's directory doubles until no bucket
holds more than its capacity, so buckets stay bounded at any number of texts.
Each bucket lies in files of its own under the session's shared folder and is
processed by the one task that owns it: entries are read in hash order, texts
whose hashes collide are chained, and a chain compares the bytes of the full
SHA-256 digest and the text's length before it joins two entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import text_bytes, text_slices
from reviewlens.plans.storage import materialized, new_run_folder

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's hash, SHA-256 digest and length in bytes, of its text with A-Z in lower case; null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                data, at = data.tobytes().translate(_LOWER), offsets.tolist()
                digests = [hashlib.sha256(data[s:e]).digest() for s, e in zip(at, at[1:])]
                hashes = np.frombuffer(b"".join(digests), ">i8")[::4].astype(np.int64)
                yield pa.record_batch(
                    {"doc_id": part.column("doc_id"), "hash": hashes, "digest": pa.array(digests, pa.binary()), "bytes": np.diff(offsets)}
                )

    columns = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id bigint, hash bigint, digest binary, bytes bigint")


def split_directory(entries: DataFrame, capacity: int, step: int = 12, most_bits: int = 60) -> list[tuple[int, int]]:
    """The directory's buckets as (prefix, depth): the hashes whose first ``depth`` bits are ``prefix``.

    A bucket with more than ``capacity`` entries is split by its next bit, and
    again until each part fits.  Entries are counted ``step`` bits at a time, so
    at most 2**step counts per overfull bucket reach the Spark driver.
    """
    done: list[tuple[int, int]] = []
    overfull, depth = [0], 0
    while overfull:
        deeper = depth + step
        inside = entries.where(_prefix(F.col("hash"), depth).isin(overfull))
        counts = inside.groupBy(_prefix(F.col("hash"), deeper).alias("prefix")).count()
        sizes = {r["prefix"]: r["count"] for r in counts.collect()}
        again: list[int] = []
        for top in overfull:
            first = top << step
            running = np.concatenate([[0], np.cumsum([sizes.get(first + i, 0) for i in range(1 << step)])])
            waiting = [(0, 0)]
            while waiting:
                prefix, bits = waiting.pop()
                width = 1 << (step - bits)
                if running[(prefix + 1) * width] - running[prefix * width] <= capacity:
                    done.append(((top << bits) + prefix, depth + bits))
                elif bits < step:
                    waiting += [(2 * prefix + 1, bits + 1), (2 * prefix, bits + 1)]
                elif deeper >= most_bits:
                    done.append((first + prefix, deeper))
                else:
                    again.append(first + prefix)
        overfull, depth = again, deeper
    return done


def _prefix(hash_: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hash_, 64 - bits) if bits else F.lit(0).cast("bigint")


def _bucket(hash_: Column, directory: list[tuple[int, int]]) -> Column:
    """The bucket of a hash, as its prefix and depth in one number."""
    bucket = F.lit(None).cast("bigint")
    for depth in sorted({d for _, d in directory}):
        prefix = _prefix(hash_, depth)
        held = prefix.isin([p for p, d in directory if d == depth])
        bucket = F.when(held, prefix * 64 + depth).otherwise(bucket)
    return bucket


def duplicate_groups(prints: DataFrame, capacity: int = 100_000, salts: int = 32) -> DataFrame:
    """One row per distinct text: digest, length, the largest id and the number of documents.

    Copies are first counted in up to ``salts`` shares per text, so a text that
    makes up much of the corpus reaches its bucket as a few rows.  The entries
    are written to the index by bucket, one folder each, and every bucket is
    then read by the task that owns it.
    """
    spark = prints.sparkSession
    share = F.pmod(F.xxhash64("doc_id"), F.lit(salts))
    entries = materialized(
        prints.groupBy("hash", "digest", "bytes", share.alias("share")).agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")
        ),
        "dedup-entries",
    )
    directory = split_directory(entries, capacity)
    index = new_run_folder(spark, "dedup-index")
    stored = entries.drop("share").withColumn("bucket", _bucket(F.col("hash"), directory))
    stored.repartition("bucket").write.partitionBy("bucket").parquet(index)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the equal texts of each hash; a hash's entries follow one another."""
        now, chained, done = None, {}, []
        for batch in batches:
            for h, digest, size, keep_id, n in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if h != now:
                    done += ((*k, *v) for k, v in chained.items())
                    now, chained = h, {}
                    if len(done) >= 10_000:
                        yield _groups(done)
                        done = []
                known = chained.setdefault((digest, size), [keep_id, 0])
                known[0] = max((x for x in (known[0], keep_id) if x is not None), default=None)
                known[1] += n
        done += ((*k, *v) for k, v in chained.items())
        if done:
            yield _groups(done)

    owned = spark.read.schema("hash bigint, digest binary, bytes bigint, keep_id bigint, n bigint, bucket bigint").parquet(index)
    owned = owned.repartition("bucket").sortWithinPartitions("bucket", "hash").select("hash", "digest", "bytes", "keep_id", "n")
    return owned.mapInArrow(chain, "digest binary, bytes bigint, keep_id bigint, group_size bigint")


def _groups(done: list[tuple]) -> pa.RecordBatch:
    digests, sizes, keeps, counts = zip(*done)
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()),
            "bytes": pa.array(sizes, pa.int64()),
            "keep_id": pa.array(keeps, pa.int64()),
            "group_size": pa.array(counts, pa.int64()),
        }
    )


def exact_duplicates(
    docs: DataFrame, capacity: int = 100_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Say for each document which one of its equal texts stays: that with the largest id.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty.  One row per document: doc_id, keep_id, group_size, kept and
    text_sha256.  A document without an id stays only where none of its equals
    has one.  Rows that repeat both id and text share their verdict.  An empty
    table gives no rows.  Other columns are ignored.
    """
    prints = materialized(fingerprints(docs, id_column, text_column), "dedup-fingerprints")
    groups = duplicate_groups(prints, capacity)
    return prints.join(groups, ["digest", "bytes"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
