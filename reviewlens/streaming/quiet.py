"""Alerts for businesses whose reviews have stopped, kept current from a stream.

What is stored per business is when it was active: stretches of time, from one
review to another, without a pause longer than the quiet period.  Pauses
between stretches are quiet spells.  Merging stretches gives the same result in
any order and any number of times, so late reviews shorten, split or remove the
spells that they fall into, and repeated ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.sources.versions import VersionedTable
from reviewlens.streaming.runner import start_batches

QUIET_DAYS = 365

# What read_quiet_alerts returns once every review has arrived.
QUIET_BUSINESS_ALERTS_SQL = """
WITH seen AS (
    SELECT DISTINCT business_id, date FROM reviews_enriched WHERE business_id IS NOT NULL AND date IS NOT NULL
), pauses AS (
    SELECT business_id, date AS quiet_since, lead(date) OVER (PARTITION BY business_id ORDER BY date) AS resumed FROM seen
)
SELECT business_id, quiet_since, resumed FROM pauses
WHERE coalesce(resumed, (SELECT max(date) FROM seen)) > quiet_since + INTERVAL 365 DAY
"""


def _days(days: int):
    return F.make_dt_interval(days=F.lit(days))


def active_days(reviews: DataFrame) -> DataFrame:
    """The first and last review of each business and day; reviews without a business or date are left out.

    However many reviews a business has, it has one row per day.
    """
    known = reviews.where("business_id is not null and date is not null")
    return (
        known.groupBy("business_id", F.to_date("date").alias("day"))
        .agg(F.min("date").alias("start"), F.max("date").alias("end"))
        .drop("day")
    )


def merge_stretches(stretches: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Join the stretches of each business that no more than ``quiet_days`` days part."""
    ordered = Window.partitionBy("business_id").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before + _days(quiet_days), F.lit(True))
    numbered = stretches.withColumn("begins", begins.cast("int")).withColumn("stretch", F.sum("begins").over(ordered))
    return numbered.groupBy("business_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch")


def quiet_spells(stretches: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """One row per business and quiet spell; ``resumed`` is null while it lasts.

    The clock is the latest review of any business, so a business is reported
    without another review of its own.
    """
    clock = stretches.agg(F.max("end").alias("clock"))
    later = F.lead("start").over(Window.partitionBy("business_id").orderBy("start"))
    pauses = stretches.select("business_id", F.col("end").alias("quiet_since"), later.alias("resumed"))
    quiet = F.coalesce("resumed", "clock") > F.col("quiet_since") + _days(quiet_days)
    return pauses.crossJoin(F.broadcast(clock)).where(quiet).drop("clock")


def quiet_business_alerts(
    reviews: DataFrame,
    table_root: str,
    checkpoint: str,
    quiet_days: int = QUIET_DAYS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the active stretches of all businesses at ``table_root`` from a review stream.

    ``read_quiet_alerts`` gives the alerts as of the latest batch.  A stop and
    restart neither loses nor repeats one.
    """
    table = VersionedTable(reviews.sparkSession, table_root)

    def merge(batch: DataFrame, batch_id: int) -> str:
        stored, days = table.read(before=batch_id), active_days(batch)
        return table.write(batch_id, merge_stretches(days if stored is None else stored.unionByName(days), quiet_days))

    return start_batches(reviews, merge, checkpoint, available_now, processing_time)


def read_quiet_alerts(spark: SparkSession, table_root: str, quiet_days: int = QUIET_DAYS) -> DataFrame | None:
    """The quiet spells known at present, past ones included; None before the first batch."""
    stretches = VersionedTable(spark, table_root).read()
    return None if stretches is None else quiet_spells(stretches, quiet_days)
