"""A content-addressed web archive.

Every page becomes a WARC record, but payloads are stored once: the archive
keeps the exact header of each record in one table and each distinct payload in
another, under its SHA-256 digest.  Reading joins the two back to the original
records and checks every payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def record_headers(pages: DataFrame, captured: str, least_bytes: int) -> DataFrame:
    """The exact header of each page's record, WARC and HTTP part, with the digest of its payload.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest id is a response and the others revisit it.
    """
    digests = pages.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    pages = digests.join(first, "digest")
    revisit = (F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("first_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"), _line("Content-Length", F.col("bytes").cast("string")), F.lit(CRLF))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "first_id"))),
        _line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        _line("Content-Length", length.cast("string")),
        F.lit(CRLF),
        http,
    )
    return pages.select(header.alias("header"), "digest")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured: str = "2000-01-01T00:00:00Z",
    least_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write a WARC record per page into the new folder ``folder``, each distinct payload once.

    A null page is an empty payload, a null address has no header line, and a
    page without an id is always a response.  Repeated rows get a record each.
    Other columns are ignored.  An empty table gives an empty archive.
    """
    payload = F.coalesce(pages[html_column].cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        pages[id_column].cast("bigint").alias("page_id"), pages[url_column].cast("string").alias("url"), payload.alias("payload")
    )
    record_headers(pages, captured, least_bytes).write.parquet(f"{folder}/headers")
    stored = pages.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.first("payload").alias("payload"))
    stored.write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: header, payload, and what the header says.

    A payload that doesn't match its digest fails the job.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads")
    actual = F.sha2("payload", 256)
    checked = F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    payloads = payloads.select(
        "digest", "payload", checked.alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes")
    )

    def said(name: str, pattern: str) -> Column:
        # Only the WARC part is searched: the first line of that name.
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    return headers.select(
        "header",
        said("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("digest"),
        said("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("bigint").alias("page_id"),
        said("WARC-Type", "([a-z]+)").alias("record_type"),
        said("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("bigint").alias("refers_to"),
    ).join(payloads, "digest")


def record_bytes(records: DataFrame) -> Column:
    """The original record, without the two line ends that follow it in a WARC file."""
    payload = F.when(records["record_type"] == "response", records["payload"]).otherwise(F.lit(b""))
    return F.concat(records["header"].cast("binary"), payload)


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write records as plain WARC files into the new folder ``folder``."""
    records.select(record_bytes(records).cast("string").alias("value")).write.option("lineSep", CRLF * 2).text(folder)
