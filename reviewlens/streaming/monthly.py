"""The monthly review series, kept by a streaming aggregation.

Per-month counts and means live in Spark's state store, keyed by month.  No
watermark is set: a late review, older than others already seen, still counts
in its own month, and the state stays small because it holds one row per
month.  Each micro-batch emits the complete series, which replaces the output
table as one committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.temporal import monthly_counts
from reviewlens.streaming.runner import start_batches
from reviewlens.sources.versions import VersionedTable


def monthly_reviews_stream(
    reviews: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the monthly series of an aligned review stream at ``table_root``."""
    table = VersionedTable(reviews.sparkSession, table_root)
    return start_batches(
        monthly_counts(reviews),
        lambda df, bid: table.write(bid, df),
        checkpoint,
        available_now,
        processing_time,
        output_mode="complete",
    )


def read_monthly_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current monthly series kept at ``table_root``, in month order."""
    rows = VersionedTable(spark, table_root).read()
    return None if rows is None else rows.orderBy("date")
