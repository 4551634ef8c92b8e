"""From raw documents to packed training sequences.

Each stage works on all documents that the stage before it kept.  Null and empty
texts count as texts without words: the quality rules reject them.  An empty
table gives empty results.  ``run`` writes
what a stage returns as Parquet before the next one reads it, so a lost executor
never costs more than its running tasks.

    from corpus_pipeline import run
    run(spark, "s3://bucket/corpus").write.parquet("s3://bucket/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from reviewlens.plans.storage import materialized


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts.

    Rows that repeat both id and text are one document and stay once.  Rows that
    share an id but not the text stand or fall together.
    """
    judged = materialized(exact_dedup.exact_duplicates(docs).select("doc_id", "kept"), "exact-duplicates")
    left = docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if judged.groupBy("doc_id").count().where("count > 1").isEmpty():
        return left
    return left.dropDuplicates(["doc_id", "text"])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; documents without an id stay, and rows that share one go together."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources does."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder`` and return the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
