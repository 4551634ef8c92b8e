"""Flat token files and counting their documents' tokens.

A flat token file holds the ids of many documents one after another, two bytes
each, with an end-of-document id behind every document and no index.  Document
lengths are recovered by searching the ids for that separator a block at a
time; a prefix scan over the blocks then joins what a document has in each.

Each task writes the documents it read as shards of bounded size, so token ids
are never shuffled and a reader holds little at once, however much a task read.
Beside the token files lie lists of the document ids in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.tokens import Encoder, piece_encoder, tokenizer_file
from reviewlens.llm.words import text_slices


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return piece_encoder(path)


def write_token_files(
    docs: DataFrame, folder: str, model_path: str | None = None, end_id: int = 2, shard_tokens: int = 1 << 20
) -> None:
    """Write the ids of all documents into flat files under the new folder ``folder``.

    A file ends with the document that brings it to ``shard_tokens`` ids, separators included.

    ``docs`` has doc_id and text; a null text has no ids.  ``folder/names=false``
    holds the token files and ``folder/names=true`` the document ids as text, each
    followed by the same separator.  The separator's two bytes must be ASCII but
    not digits, as it is written as the line end of a text file.
    """
    path = model_path or tokenizer_file("piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = written = shard = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = _encoder(path)([t or "" for t in part.column("text").to_pylist()])
                ends = np.concatenate([[0], np.cumsum([2 * len(x) for x in ids])]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), "<u2", int(ends[-1]) // 2)
                tokens = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
                names = part.column("doc_id").cast(pa.string()).fill_null("").cast(pa.binary())
                places = pa.array(range(place, place + len(ids)), pa.int64())
                place += len(ids)
                shards = []
                for x in ids:
                    shards.append(shard)
                    written += len(x) + 1
                    if written >= shard_tokens:
                        shard, written = shard + 1, 0
                for named, values in ((False, tokens), (True, names)):
                    yield pa.record_batch({"names": pa.array([named] * len(ids)), "part": pa.array(shards, pa.int64()), "place": places, "value": values})

    rows = docs.select("doc_id", "text").mapInArrow(encode, "names boolean, part bigint, place bigint, value binary")
    shard = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("part")
    rows = rows.select("names", shard.alias("shard"), "place", F.col("value").cast("string"))
    rows = rows.sortWithinPartitions("names", "shard", "place").drop("place")
    separator = int(end_id).to_bytes(2, "little").decode("ascii")
    rows.write.partitionBy("names", "shard").option("lineSep", separator).option("maxRecordsPerFile", 0).text(folder)


def document_names(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """The document at each place of the flat files: shard, place (from 1) and doc_id."""
    separator = int(end_id).to_bytes(2, "little").decode("ascii")
    files = spark.read.format("binaryFile").load(f"{folder}/names=true")
    names = files.select("shard", F.split(F.col("content").cast("string"), separator).alias("names"))
    # What follows the last separator is no name.
    names = names.select("shard", F.posexplode(F.slice("names", 1, F.size("names") - 1)).alias("i", "name"))
    return names.select(
        F.col("shard").cast("bigint"), (F.col("i") + 1).cast("bigint").alias("place"), F.expr("nullif(name, '')").cast("bigint").alias("doc_id")
    )


def document_lengths(spark: SparkSession, folder: str, end_id: int = 2, block: int = 1 << 20) -> DataFrame:
    """Tokens of every document in flat files: shard, place (from 1, in file order) and n_tokens, separators left out."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(*batch.columns):
                ids = np.frombuffer(content.as_buffer(), "<u2")
                starts = range(0, len(ids), block)
                ends = [np.flatnonzero(ids[s : s + block] == end_id) + s for s in starts]
                for i, found in enumerate(ends):
                    yield pa.record_batch(
                        {
                            "shard": pa.array([shard.as_py()], pa.int64()),
                            "block": pa.array([i], pa.int64()),
                            "ends": pa.array([found], pa.list_(pa.int64())),
                        }
                    )

    files = spark.read.format("binaryFile").load(f"{folder}/names=false").select(F.col("shard").cast("bigint"), "content")
    blocks = files.mapInArrow(search, "shard bigint, block bigint, ends array<bigint>")
    # The scan over blocks: the last separator before each block, and the documents that end before it.
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)))
    blocks = blocks.withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
    ends = blocks.select("shard", "before", F.concat(F.array("open"), "ends").alias("all"), F.posexplode("ends").alias("i", "end"))
    return ends.select("shard", (F.col("before") + F.col("i") + 1).alias("place"), (F.col("end") - F.col("all")[F.col("i")] - 1).alias("n_tokens"))


def token_counts(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Write documents to flat token files in the new folder ``folder`` and count each one's tokens from the files.

    One row per document: doc_id and n_tokens.  Null and empty texts have 0
    tokens.  Rows that repeat an id, null included, each keep their own count.
    No rows give no rows.  Other columns are ignored.
    """
    docs = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    if docs.isEmpty():
        return docs.select("doc_id", F.lit(0).cast("bigint").alias("n_tokens"))
    write_token_files(docs, folder, **options)
    spark = docs.sparkSession
    return document_names(spark, folder).join(document_lengths(spark, folder), ["shard", "place"]).select("doc_id", "n_tokens")
