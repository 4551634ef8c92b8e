"""Loading review exports into one aligned review table.

Review exports drift over time: an older export stores votes as doubles and
dates as text, and lacks some columns.  ``load_review_parts`` reads any number
of exports, aligns them by column name, widens numbers, parses dates and
attaches an input-order key so that "first value" operators are deterministic
regardless of how Spark shuffles the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.columns import nan_to_null
from reviewlens.sources.parts import read_parts

# Output schema of the aligned review table, in order.
REVIEW_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("review_id", T.StringType()),
    ("business_id", T.StringType()),
    ("user_id", T.StringType()),
    ("review_stars", T.DoubleType()),
    ("review_useful", T.DoubleType()),
    ("review_funny", T.DoubleType()),
    ("review_cool", T.LongType()),
    ("date", T.TimestampNTZType()),
    ("text", T.StringType()),
    ("business_name", T.StringType()),
    ("categories", T.StringType()),
    ("business_stars", T.DoubleType()),
    ("business_review_count", T.LongType()),
)

# Hidden column carrying the input position of a row: (source, file, row).
ORDER_COLUMN = "_input_order"

_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_review_date(c: Column, source_type: T.DataType) -> Column:
    """Parse a review date into a zone-less timestamp.

    Timestamps pass through (a zoned one keeps its wall-clock value in the
    session zone).  Text must be ``YYYY-MM-DD HH:MM:SS``; empty text and null
    give null, and any other text raises an error that fails the job.
    """
    if isinstance(source_type, T.TimestampNTZType):
        return c
    if isinstance(source_type, (T.TimestampType, T.DateType)):
        return c.cast(T.TimestampNTZType())
    text = c.cast("string")
    parsed = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast(T.TimestampNTZType()))
        .when(text.rlike(_DATE_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("malformed review date: "), text)).cast(T.TimestampNTZType()))
    )


def align_review_columns(raw: DataFrame, source: int, with_order: bool = True) -> DataFrame:
    """Bring one review export, batch or stream, to the aligned review columns.

    Absent columns become typed nulls, numbers widen, NaN stars become null and
    dates are parsed.  With ``with_order``, ``ORDER_COLUMN`` is a struct of
    (source, file path, row index) that orders rows by export, then file name,
    then position in the file; it comes from the scan's hidden metadata, so it
    costs no shuffle.  Once a plan refers to that metadata the scan reads it
    even where the column is later dropped, so jobs that never pick a first
    value leave it out.
    """
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name, dtype in REVIEW_COLUMNS:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif name == "date":
            cols.append(parse_review_date(F.col(name), present[name]).alias(name))
        elif name in ("review_stars", "business_stars"):
            cols.append(nan_to_null(F.col(name).cast(dtype)).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    if not with_order:
        return raw.select(*cols)
    order = F.struct(
        F.lit(source).alias("source"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return raw.select(*cols, order.alias(ORDER_COLUMN))


def read_review_table(
    spark: SparkSession, paths: str | Sequence[str], source: int, with_order: bool = True
) -> DataFrame:
    """Read one review export (one or more Parquet files or globs), aligned."""
    return align_review_parts([align_review_columns(part, source, with_order) for part in read_parts(spark, paths)])


def align_review_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Append review tables by column name, filling absent columns with null."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def load_review_parts(
    spark: SparkSession,
    exports: Sequence[str | Sequence[str]],
    keep_order: bool = True,
) -> DataFrame:
    """Read review exports in the given order into one aligned review table.

    ``exports`` lists the exports, earliest first; each is a path, glob or list
    of paths.  Every input row is kept, including repeated rows.  With
    ``keep_order`` the hidden ``ORDER_COLUMN`` is attached for operators that
    pick the first known value.
    """
    parts = [read_review_table(spark, p, i, keep_order) for i, p in enumerate(exports)]
    return align_review_parts(parts)


def review_columns(df: DataFrame) -> DataFrame:
    """Only the 13 public review columns, without the order key."""
    return df.select(*[name for name, _ in REVIEW_COLUMNS])


# Reference SQL (DuckDB) of the aligned review table, used by the tests to check
# the Spark operators: a CTE named ``reviews`` over the raw tables
# ``reviews_enriched`` and ``reviews_legacy``; ``ord`` is the input order.
# NaN is tested on the value's text form: DuckDB folds a plain ``isnan`` of a
# Parquet column to false when the file statistics record no NaN.
REVIEWS_CTE_SQL = """
reviews AS (
    SELECT review_id, business_id, user_id,
           CASE WHEN isnan(CAST(CAST(review_stars AS VARCHAR) AS DOUBLE)) THEN NULL ELSE review_stars END AS review_stars,
           CAST(review_useful AS DOUBLE) AS review_useful,
           CAST(review_funny AS DOUBLE) AS review_funny,
           review_cool,
           CAST(date AS TIMESTAMP) AS date,
           text, business_name, categories,
           CASE WHEN isnan(CAST(CAST(business_stars AS VARCHAR) AS DOUBLE)) THEN NULL ELSE business_stars END AS business_stars,
           business_review_count,
           row_number() OVER () AS ord
    FROM reviews_enriched
    UNION ALL
    SELECT review_id, business_id, user_id,
           CASE WHEN isnan(CAST(CAST(review_stars AS VARCHAR) AS DOUBLE)) THEN NULL ELSE review_stars END,
           CAST(review_useful AS DOUBLE),
           CAST(review_funny AS DOUBLE),
           CAST(NULL AS BIGINT),
           CASE WHEN date IS NULL OR date = '' THEN NULL
                ELSE strptime(date, '%Y-%m-%d %H:%M:%S') END,
           CAST(NULL AS VARCHAR), business_name, categories,
           CASE WHEN isnan(CAST(CAST(business_stars AS VARCHAR) AS DOUBLE)) THEN NULL ELSE business_stars END,
           business_review_count,
           10000000000000 + row_number() OVER ()
    FROM reviews_legacy
)"""

LOAD_REVIEW_PARTS_SQL = f"""
WITH {REVIEWS_CTE_SQL}
SELECT {", ".join(name for name, _ in REVIEW_COLUMNS)} FROM reviews
"""
