"""Review and location files read as streams.

Each export lands as Parquet files in its own folder.  The file source picks up
files as they appear (writers must move finished files in, not write them in
place) and remembers in its checkpoint which files it has handed out, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.geo import GEO_COLUMNS
from reviewlens.sources.reviews import align_review_columns, align_review_parts


def _file_stream(
    spark: SparkSession, folder: str, schema: T.StructType | None, max_files_per_trigger: int | None
) -> DataFrame:
    if schema is None:
        # Streams need a fixed schema; take it from the files delivered so far.
        schema = spark.read.option("mergeSchema", "true").parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def review_stream(
    spark: SparkSession,
    exports: Sequence[str],
    schemas: Sequence[T.StructType | None] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One aligned review stream over several export folders, earliest export first.

    Rows carry the same input-order key as the batch reader, (export, file,
    row), so operators that keep the first known value give the batch answer
    however the files are grouped into micro-batches.
    """
    schemas = list(schemas) if schemas is not None else [None] * len(exports)
    parts = [
        align_review_columns(_file_stream(spark, folder, schema, max_files_per_trigger), i)
        for i, (folder, schema) in enumerate(zip(exports, schemas))
    ]
    return align_review_parts(parts)


def geo_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Location records as a stream, with the columns of ``load_business_geo``."""
    raw = _file_stream(spark, folder, schema, max_files_per_trigger)
    return raw.select(*[F.col(n).cast(t).alias(n) for n, t in GEO_COLUMNS])
