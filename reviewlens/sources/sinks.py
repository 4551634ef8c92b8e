"""CSV extracts for dashboard tools.

The dashboard tool reads plain CSV with a header line.  Spark's CSV defaults
differ from what such tools expect (quotes escaped by backslash, strings
trimmed, ISO timestamps), so these writers fix the options once.  Output is a
folder of part files named like the extract, written by the executors in
parallel; small summaries are first coalesced to a single part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.sources.versions import VersionedTable

# Options that make text survive a write/read round trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# The reader's null marker is a control character that the writer never emits
# alone: an unquoted empty field then reads as null and a quoted empty field
# ("") as empty text, so both survive the round trip.
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, one_file_by: str | None = None) -> None:
    """Write ``df`` as CSV with a header, replacing what ``path`` held for its readers.

    Each write adds a version folder under ``path`` and marks it as complete at
    the end.  ``read_csv`` and ``current_csv`` take the newest complete version,
    so a failed write leaves the earlier output in place and nothing is deleted.
    ``one_file_by`` writes a single file in the order of that column; use it
    only for small summaries, because it funnels the write through one task.
    """
    if one_file_by:
        df = df.coalesce(1).sortWithinPartitions(one_file_by)
    versions = VersionedTable(df.sparkSession, path)
    latest = versions.latest()
    folder = versions.new_folder(latest[0] + 1 if latest else 0)
    df.write.options(**CSV_OPTIONS).csv(folder)
    versions.commit(folder)


def current_csv(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of an extract."""
    latest = VersionedTable(spark, path).latest()
    if latest is None:
        raise FileNotFoundError(f"no complete extract under {path}")
    return latest[1]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract written by ``write_csv`` back with an explicit schema.

    Quoted empty fields read as empty text and unquoted empty fields as null,
    so both survive the round trip.
    """
    return read_csv_folders(spark, [current_csv(spark, path)], schema)


def read_csv_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    """Read folders of CSV parts written with ``CSV_OPTIONS`` as one table."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(folders)
