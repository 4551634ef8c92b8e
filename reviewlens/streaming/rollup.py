"""The business rollup as a mergeable state, and its streaming upsert.

The batch rollup is one group-by over every review.  To keep it current as
reviews arrive, each business is instead held as a state row whose columns
merge by associative aggregates:

* each attribute is ``struct(order, value)`` of its earliest non-null value, and
  two states merge by ``min`` (the order key decides, nulls are skipped);
* mean stars are kept as a sum and a count, review counts as counts, first and
  last review as ``min`` and ``max``.

Merging the states of any split of the reviews, in any order, gives exactly
the batch rollup; a later batch can only fill an attribute that is still null
or replace one whose row came later in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.business import BUSINESS_ATTRIBUTES, ROLLUP_COLUMNS
from reviewlens.sources.reviews import ORDER_COLUMN
from reviewlens.streaming.runner import start_batches
from reviewlens.sources.versions import VersionedTable


def rollup_state(reviews: DataFrame, order_by: str | Column = ORDER_COLUMN) -> DataFrame:
    """The mergeable state of the reviews in ``reviews``, one row per business."""
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    firsts = [
        F.min(F.when(F.col(a).isNotNull(), F.struct(order.alias("o"), F.col(a).alias("v")))).alias(a)
        for a in BUSINESS_ATTRIBUTES
    ]
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            *firsts,
            F.sum("review_stars").alias("stars_sum"),
            F.count("review_stars").alias("stars_n"),
            F.count("review_id").alias("review_n"),
            F.min("date").alias("date_first"),
            F.max("date").alias("date_last"),
        )
    )


def merge_states(*states: DataFrame | None) -> DataFrame:
    """Merge rollup states; one shuffle on ``business_id`` of their rows."""
    present = [s for s in states if s is not None]
    rows = present[0]
    for s in present[1:]:
        rows = rows.unionByName(s)
    return rows.groupBy("business_id").agg(
        *[F.min(a).alias(a) for a in BUSINESS_ATTRIBUTES],
        F.sum("stars_sum").alias("stars_sum"),
        F.sum("stars_n").alias("stars_n"),
        F.sum("review_n").alias("review_n"),
        F.min("date_first").alias("date_first"),
        F.max("date_last").alias("date_last"),
    )


def finish_rollup(state: DataFrame) -> DataFrame:
    """The business rollup table of a state, with the batch rollup's columns."""
    return state.select(
        "business_id",
        *[F.col(f"{a}.v").alias(a) for a in BUSINESS_ATTRIBUTES],
        F.when(F.col("stars_n") > 0, F.col("stars_sum") / F.col("stars_n")).alias("avg_review_stars"),
        F.col("review_n").alias("review_count_in_data"),
        "date_first",
        "date_last",
    ).select(*ROLLUP_COLUMNS)


def upsert_rollup(table: VersionedTable, batch: DataFrame, batch_id: int) -> str:
    """Merge one batch of reviews into the business table as version ``batch_id``."""
    merged = merge_states(table.read(before=batch_id), rollup_state(batch))
    return table.write(batch_id, merged)


def business_rollup_stream(
    reviews: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the business table at ``table_root`` current from a review stream.

    ``reviews`` is an aligned review stream (``review_stream``).  Every
    micro-batch is merged into the table as a new committed version; progress
    and the files seen are kept in ``checkpoint``.
    """
    table = VersionedTable(reviews.sparkSession, table_root)
    return start_batches(
        reviews, lambda df, bid: upsert_rollup(table, df, bid), checkpoint, available_now, processing_time
    )


def read_business_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current business rollup kept at ``table_root``; None before the first batch."""
    state = VersionedTable(spark, table_root).read()
    return None if state is None else finish_rollup(state)
