"""Loading business location records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.parts import read_parts

GEO_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("business_id", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("updated_at", T.TimestampNTZType()),
)


def load_business_geo(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read location records with their columns in a fixed order and type."""
    parts = [part.select(*[F.col(n).cast(t).alias(n) for n, t in GEO_COLUMNS]) for part in read_parts(spark, paths)]
    return reduce(DataFrame.union, parts)
