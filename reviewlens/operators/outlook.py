"""How kinds of business develop: how long new ones last, how demand will move, and where to open what."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_tokens, strip_whitespace
from reviewlens.operators.market import _named_categories
from reviewlens.plans.storage import materialized


def business_survival(rollup: DataFrame, reviews: DataFrame, quiet_days: int = 365) -> DataFrame:
    """Per category and age in years, how many businesses got so old and what share survives to that age.

    A business without a review in the last ``quiet_days`` of the data has
    closed with its last review; the others are still open, and count only up
    to the age that they have reached (the product-limit estimate).  Businesses
    are summed per category and day of age first, so what is ordered is one
    row for each day that a category has seen, never its businesses.
    """
    last = reviews.agg((F.max("date") - F.expr(f"interval {quiet_days} days")).alias("end"))
    age = F.expr("extract(DAY from least(date_last, end) - date_first)").cast("bigint")
    lives = rollup.crossJoin(F.broadcast(last)).where("date_first < end").select(
        F.explode(_named_categories()).alias("cat"), age.alias("age"), (F.col("date_last") < F.col("end")).cast("bigint").alias("closed")
    )
    days = lives.groupBy("cat", "age").agg(F.count(F.lit(1)).alias("n"), F.sum("closed").alias("closed"))
    # A row without businesses for each full year, at which the result is read off.
    oldest = days.groupBy("cat").agg(F.max("age").alias("oldest"))
    years = oldest.select("cat", F.explode(F.sequence(F.lit(0), F.floor(F.col("oldest") / 365).cast("int"))).alias("years"))
    marks = years.select("cat", (F.col("years") * 365).cast("bigint").alias("age"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("closed"), "years")
    days = days.withColumn("years", F.lit(None).cast("int")).unionByName(marks)
    days = days.groupBy("cat", "age").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed"), F.max("years").alias("years"))
    reached = F.sum("n").over(Window.partitionBy("cat").orderBy(F.desc("age")))
    days = days.withColumn("businesses", reached)
    left = F.product(1 - F.col("closed") / F.col("businesses")).over(Window.partitionBy("cat").orderBy("age"))
    return days.withColumn("survival", left).where("years is not null").select("cat", "years", "businesses", "survival")


def _forecast(counts: np.ndarray, first: int, fade: float) -> float:
    """The total of the next 12 months after a series whose first value is for calendar month ``first`` (0 to 11)."""
    months = np.arange(len(counts) + 12)
    features = np.column_stack([np.ones(len(months)), months, np.eye(12)[(first + months) % 12]])
    known, weights = features[: len(counts)], fade ** np.arange(len(counts) - 1, -1, -1.0)
    penalty = np.diag([0.0] + [1.0] * 13)
    fitted = np.linalg.solve(known.T @ (known * weights[:, None]) + penalty, known.T @ (weights * counts))
    return float(np.maximum(features[len(counts) :] @ fitted, 0).sum())


def demand_forecast(released: DataFrame, businesses: DataFrame, fade: float = 0.9) -> DataFrame:
    """Next year's reviews per category, with the error of the same forecast for the year that just ended.

    Monthly counts are fitted by a constant, a slope and an effect of each
    calendar month; a month weighs ``fade`` times the one after it, and slope
    and effects are held small.  Only whole months count.  ``released`` has
    business_id and date, ``businesses`` business_id and categories; a review
    counts once for each category of its business.

    Reviews are counted per business and month before they meet the categories;
    a category then has one number per month, fitted in one task.
    """
    rows = released.where("date is not null")
    end = rows.agg(F.max("date").cast("date").alias("last"))
    whole = F.when(F.last_day("last") == F.col("last"), F.col("last")).otherwise(F.add_months("last", -1))
    end = end.select((F.year(whole) * 12 + F.month(whole) - 1).alias("end"))
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    cats = F.array_remove(F.array_distinct(category_tokens("categories", None)), "")
    counts = rows.groupBy("business_id", month).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(businesses.select("business_id", "categories"), "business_id").select(F.explode(cats).alias("cat"), "month", "n").groupBy("cat", "month").agg(F.sum("n").alias("n"))
    counts = counts.crossJoin(F.broadcast(end)).where("month <= end")

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        month, n = table.column("month").to_numpy(), table.column("n").to_numpy()
        first, end = int(month.min()), int(table.column("end")[0].as_py())
        series = np.zeros(end - first + 1)
        series[month - first] = n
        reviews = int(series[-12:].sum())
        expected = _forecast(series[:-12], first % 12, fade) if len(series) > 12 else None
        error = abs(expected - reviews) / reviews if expected is not None and reviews else None
        columns = [[key[0].as_py()], [reviews], [_forecast(series, first % 12, fade)], [expected], [error]]
        types = [pa.string(), pa.int64(), *[pa.float64()] * 3]
        names = ["cat", "reviews", "next_reviews", "expected_reviews", "error"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "cat string, reviews bigint, next_reviews double, expected_reviews double, error double"
    return counts.groupBy("cat").applyInArrow(fit, schema)


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Which rows no other row beats: none is at least as good (as large) in every column and better in one."""
    order = np.lexsort(-points.T[::-1])  # whatever beats a row comes before it
    keep = np.zeros(len(points), bool)
    front = np.empty((0, points.shape[1]))
    for i in order:
        row = points[i]
        if not ((front >= row).all(axis=1) & (front > row).any(axis=1)).any():
            keep[i] = True
            front = np.vstack([front, row])
    return keep


def opening_shortlist(gaps: DataFrame, located: DataFrame, released: DataFrame, days: int = 365) -> DataFrame:
    """The city and category pairs that no other pair beats on shortage, demand and weak competition together.

    ``gaps`` is the result of ``city_category_gaps``, ``located`` the businesses
    with their places, and ``released`` has the reviews' business_id and date.
    Each task first drops the pairs that are beaten within its own part.  What
    is left of them all is a short list next to the pairs and is settled together.
    """
    end = released.agg((F.max("date") - F.expr(f"interval {days} days")).alias("end"))
    recent = released.crossJoin(F.broadcast(end)).where("date > end").groupBy("business_id").agg(F.count(F.lit(1)).alias("recent"))
    placed = located.select("business_id", F.upper(strip_whitespace("state")).alias("state"), F.lower(strip_whitespace("city")).alias("city"), F.explode(_named_categories()).alias("cat"))
    demand = placed.join(recent, "business_id").groupBy("state", "city", "cat").agg(F.sum("recent").alias("recent"))
    rows = gaps.where("businesses > 0 and avg_business_stars is not null and round(expected_businesses - businesses, 6) > 0")
    rows = rows.join(demand, ["state", "city", "cat"], "left").select(
        "state",
        "city",
        "cat",
        "businesses",
        (F.col("expected_businesses") - F.col("businesses")).alias("shortage"),
        (F.coalesce("recent", F.lit(0)) / F.col("businesses")).alias("reviews_per_business"),
        "avg_business_stars",
    )

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            measures = [np.round(held.column(c).to_numpy(), 6) for c in ("shortage", "reviews_per_business", "avg_business_stars")]
            measures[2] = -measures[2]
            held = held.filter(pa.array(unbeaten(np.column_stack(measures))))
        if held is not None:
            yield from held.combine_chunks().to_batches()

    parts = materialized(rows.mapInArrow(best, rows.schema), "unbeaten-pairs")
    return parts.coalesce(1).mapInArrow(best, rows.schema)
