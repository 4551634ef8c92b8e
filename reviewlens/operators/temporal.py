"""Calendar keys and time series of reviews.

Dates are zone-less timestamps; the month is derived with date arithmetic
(``trunc`` of the date), never with a session-zone conversion.  Series are
sparse: a period with no reviews has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import month_start


def with_calendar(reviews: DataFrame) -> DataFrame:
    """Add ``year`` (int) and ``month`` (first day of the month, a date)."""
    return reviews.withColumn("year", F.year("date").cast("int")).withColumn("month", month_start("date"))


def review_calendar(reviews: DataFrame) -> DataFrame:
    """Review id, timestamp and its calendar keys, for every review row."""
    return with_calendar(reviews).select("review_id", "date", "year", "month")


def yearly_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with a review id per calendar year, over rows with a date."""
    return (
        reviews.where(F.col("date").isNotNull())
        .groupBy(F.year("date").cast("int").alias("year"))
        .agg(F.count("review_id").alias("reviews"))
        .orderBy("year")
    )


def flag_period(yearly: DataFrame, first: int = 2020, last: int = 2021) -> DataFrame:
    """Mark the years inside ``[first, last]``, by default the pandemic years."""
    return yearly.withColumn("in_period", F.col("year").between(first, last))


def monthly_counts(reviews: DataFrame) -> DataFrame:
    """Review count and mean review stars per month, in no particular order.

    Both aggregates have partial forms, so each input partition sends one row
    per month to the shuffle; the same plan runs as a streaming aggregation.
    """
    return (
        reviews.where(F.col("date").isNotNull())
        .groupBy(month_start("date").alias("date"))
        .agg(F.count("review_id").alias("reviews"), F.avg("review_stars").alias("avg_stars"))
    )


def monthly_reviews(reviews: DataFrame) -> DataFrame:
    """Review count and mean review stars per month, ordered by month."""
    return monthly_counts(reviews).orderBy("date")


def business_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per (business, calendar year): review count, mean review stars and change from the prior year.

    Rows without a business or a date are left out; counts are of review ids
    and the mean skips missing stars.  ``stars_change`` is the mean minus the
    mean of the business's previous year with reviews (null for its first
    year).  Follows each business's rating over time, to find ratings that
    improve while the business is still little known.  Partial aggregation
    keeps even the busiest business to one row per year and input partition
    before the shuffle.  The window over each business needs a second one, of
    one row per business and year.
    """
    yearly = (
        reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("business_id", F.year("date").cast("int").alias("year"))
        .agg(F.count("review_id").alias("reviews"), F.avg("review_stars").alias("avg_stars"))
    )
    prior = Window.partitionBy("business_id").orderBy("year")
    return yearly.withColumn("stars_change", F.col("avg_stars") - F.lag("avg_stars").over(prior))


LITE_COLUMNS = (
    "review_id",
    "business_id",
    "user_id",
    "review_stars",
    "review_useful",
    "review_funny",
    "review_cool",
    "date",
    "year",
)


def reviews_lite(reviews: DataFrame) -> DataFrame:
    """Every review row without its text: ids, stars, votes, date and year."""
    return reviews.select(*LITE_COLUMNS[:-1], F.year("date").cast("int").alias("year"))


# Reference SQL (DuckDB) of the calendar queries, used by the tests.
def _with_reviews(select: str) -> str:
    from reviewlens.sources.reviews import REVIEWS_CTE_SQL

    return f"WITH {REVIEWS_CTE_SQL}\n{select}"


REVIEW_CALENDAR_SQL = _with_reviews(
    "SELECT review_id, date, CAST(year(date) AS INTEGER) AS year, "
    "CAST(date_trunc('month', date) AS DATE) AS month FROM reviews"
)
YEARLY_REVIEWS_SQL = _with_reviews(
    "SELECT CAST(year(date) AS INTEGER) AS year, count(review_id) AS reviews FROM reviews "
    "WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"
)
YEARLY_PERIOD_FLAG_SQL = _with_reviews(
    "SELECT CAST(year(date) AS INTEGER) AS year, count(review_id) AS reviews, "
    "year(date) BETWEEN 2020 AND 2021 AS in_period FROM reviews "
    "WHERE date IS NOT NULL GROUP BY 1, 3 ORDER BY 1"
)
MONTHLY_REVIEWS_SQL = _with_reviews(
    "SELECT CAST(date_trunc('month', date) AS DATE) AS date, count(review_id) AS reviews, "
    "avg(review_stars) AS avg_stars FROM reviews WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"
)
BUSINESS_RATING_TREND_SQL = _with_reviews(
    "SELECT business_id, year, reviews, avg_stars, "
    "avg_stars - lag(avg_stars) OVER (PARTITION BY business_id ORDER BY year) AS stars_change FROM "
    "(SELECT business_id, CAST(year(date) AS INTEGER) AS year, count(review_id) AS reviews, "
    "avg(review_stars) AS avg_stars FROM reviews "
    "WHERE business_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)"
)
REVIEWS_LITE_SQL = _with_reviews(
    "SELECT review_id, business_id, user_id, review_stars, review_useful, review_funny, review_cool, "
    "date, CAST(year(date) AS INTEGER) AS year FROM reviews"
)
