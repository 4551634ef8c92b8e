"""Ready-made corpus jobs of ``(spark, folder)`` over a folder with the corpus tables.

``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet``
(page_id, url, html) and ``conversations.parquet`` (conv_id, turn, role, text)
lie in the folder.  Each job applies one operator to a whole table and returns
a compact digest of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    exact_dedup,
    filter_audit,
    mixing,
    near_dedup,
    ngram_join,
    packing,
    quality_rules,
    token_files,
    warc,
    weak_labels,
)
from reviewlens.plans.storage import materialized, new_run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack(documents(spark, folder))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at set weights takes."""
    sized = mixing.sized_documents(documents(spark, folder)).drop("row")
    mixed = mixing.mix(materialized(sized, "mix-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    measured = quality_rules.measure_quality(documents(spark, folder))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of near duplicates stays."""
    return near_dedup.near_duplicates(documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report the records as they are read back."""
    archive = new_run_folder(spark, "archive")
    warc.write_archive(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), archive)
    records = warc.read_archive(spark, archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chances of being junk or abusive, and whether it is kept."""
    annotations = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return weak_labels.classify(documents(spark, folder), annotations)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, counted from flat token files."""
    return token_files.token_counts(documents(spark, folder), new_run_folder(spark, "token-files"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents agree in at least nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from each source, for every order of the filters."""
    annotations = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return filter_audit.audit_filters(documents(spark, folder), annotations)
