"""The dashboard kept current as review files land.

A full dashboard run reads every review, which grows without end.  The refresh
instead keeps three mergeable states, each updated by one micro-batch of newly
delivered files:

* the business rollup state (``rollup.rollup_state``), from which scores,
  quadrants and category means are recomputed globally on every refresh,
  because the score bounds depend on every business;
* per-month review counts and star sums;
* the light review rows, to which each batch adds its own CSV parts.

After that, the other three CSV files are written into a fresh output version
folder, which becomes visible to readers only when its commit marker appears.
The light extract of a version consists of the parts of all batches up to that
version, so readers see either the previous four files or the new four, never
a mix, and no refresh writes earlier reviews again.  The stream's checkpoint records which files were handed out, and
a replayed batch rebuilds the same versions from the same base, so a refresh
stopped part way and restarted leaves the same outputs as a single run: no
file is counted twice or skipped.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import month_start
from reviewlens.operators import business, temporal
from reviewlens.plans.dashboard import REVIEWS_FILE, REVIEWS_LITE_SCHEMA, category_extract, slim_reviews, write_summaries
from reviewlens.sources.sinks import CSV_OPTIONS, read_csv_folders
from reviewlens.streaming.rollup import finish_rollup, merge_states, rollup_state
from reviewlens.streaming.runner import start_batches
from reviewlens.sources.versions import MARKER, VersionedTable, touch

COUNTS_FOLDER = "_counts"


def month_state(reviews: DataFrame) -> DataFrame:
    """Mergeable monthly figures: review count, star sum and star count per month."""
    return (
        reviews.where(F.col("date").isNotNull())
        .groupBy(month_start("date").alias("date"))
        .agg(
            F.count("review_id").alias("reviews"),
            F.sum("review_stars").alias("stars_sum"),
            F.count("review_stars").alias("stars_n"),
        )
    )


def merge_month_states(*states: DataFrame | None) -> DataFrame:
    present = [s for s in states if s is not None]
    rows = present[0]
    for s in present[1:]:
        rows = rows.unionByName(s)
    return rows.groupBy("date").agg(
        F.sum("reviews").alias("reviews"), F.sum("stars_sum").alias("stars_sum"), F.sum("stars_n").alias("stars_n")
    )


def finish_months(state: DataFrame) -> DataFrame:
    """The monthly series of a month state, in month order."""
    return state.select(
        "date",
        "reviews",
        F.when(F.col("stars_n") > 0, F.col("stars_sum") / F.col("stars_n")).alias("avg_stars"),
    ).orderBy("date")


class DashboardRefresh:
    """State and output folders of one incrementally refreshed dashboard."""

    def __init__(self, spark: SparkSession, state_root: str, output_root: str, minimum_support: int = 50):
        self.spark = spark
        self.output_root = output_root.rstrip("/")
        self.minimum_support = minimum_support
        root = state_root.rstrip("/")
        self.businesses = VersionedTable(spark, f"{root}/businesses")
        self.months = VersionedTable(spark, f"{root}/months")
        self.reviews = VersionedTable(spark, f"{self.output_root}/{REVIEWS_FILE}", keep=None)
        self.outputs = VersionedTable(spark, self.output_root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of reviews into the states, then publish the four files."""
        slim = slim_reviews(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            biz = self.businesses.write(
                batch_id, merge_states(self.businesses.read(before=batch_id), rollup_state(slim))
            )
            months = self.months.write(
                batch_id, merge_month_states(self.months.read(before=batch_id), month_state(slim))
            )
            lite = temporal.reviews_lite(slim).select(*REVIEWS_LITE_SCHEMA.names)
            parts = self.reviews.new_folder(batch_id)
            lite.write.options(**CSV_OPTIONS).csv(parts)
            self.reviews.commit(parts)
            added = lite.count()
        finally:
            slim.unpersist()
        self.publish(batch_id, biz, months, added)

    def publish(self, batch_id: int, biz_folder: str, months_folder: str, added_reviews: int) -> str:
        """Write the dashboard of the committed states into a new output version."""
        spark = self.spark
        folder = f"{self.output_root}/v={batch_id:012d}-{uuid.uuid4().hex}"
        enriched = business.businesses_enriched(finish_rollup(spark.read.parquet(biz_folder))).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        monthly = finish_months(spark.read.parquet(months_folder))
        cats = category_extract(enriched, self.minimum_support).persist(StorageLevel.MEMORY_AND_DISK)
        before = self.outputs.latest(before=batch_id)
        if before:
            counted = spark.read.parquet(f"{before[1]}/{COUNTS_FOLDER}").where(F.col("output") == REVIEWS_FILE)
            added_reviews += counted.first().rows
        try:
            counts = [*write_summaries(enriched, monthly, cats, folder), (REVIEWS_FILE, added_reviews)]
        finally:
            enriched.unpersist()
            cats.unpersist()
        spark.createDataFrame(counts, "output string, rows bigint").coalesce(1).write.parquet(
            f"{folder}/{COUNTS_FOLDER}"
        )
        touch(spark, f"{folder}/{MARKER}")
        return folder


def dashboard_incremental_refresh(
    reviews: DataFrame,
    state_root: str,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    minimum_support: int = 50,
) -> StreamingQuery:
    """Start refreshing the dashboard at ``output_root`` from an aligned review stream."""
    refresh = DashboardRefresh(reviews.sparkSession, state_root, output_root, minimum_support)
    return start_batches(reviews, refresh.apply, checkpoint, available_now, processing_time)


def current_dashboard(spark: SparkSession, output_root: str) -> str | None:
    """Folder of the newest published business, monthly and category files under ``output_root``."""
    found = VersionedTable(spark, output_root).latest()
    return None if found is None else found[1]


def current_reviews(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The light review extract of the newest published dashboard."""
    found = VersionedTable(spark, output_root).latest()
    if found is None:
        return None
    parts = VersionedTable(spark, f"{output_root.rstrip('/')}/{REVIEWS_FILE}").folders_upto(found[0])
    return read_csv_folders(spark, parts, REVIEWS_LITE_SCHEMA)


def published_counts(spark: SparkSession, output_root: str) -> DataFrame | None:
    """Rows written per file by the newest published dashboard: (output, rows)."""
    folder = current_dashboard(spark, output_root)
    return None if folder is None else spark.read.parquet(f"{folder}/{COUNTS_FOLDER}")
