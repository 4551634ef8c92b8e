"""Category operators: token rows, statistics, support filter and rankings.

A business's ``categories`` text is split into tokens with built-in array
functions and exploded, so the step stays inside whole-stage code generation.
Category groups are very uneven in size; the aggregates are algebraic, so
partial aggregation before the shuffle absorbs the large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_tokens, month_start

CATEGORY_STATS_COLUMNS = ("cat", "n_negocios", "avg_stars", "avg_rc", "avg_divergence")
TOP_CATEGORY_COLUMNS = ("cat", "n_negocios", "avg_stars", "avg_rc")


def explode_categories(enriched: DataFrame, null_label: str | None = "None") -> DataFrame:
    """One row per category token of each business.

    Each row carries the business's declared stars (``stars``), declared review
    count (``rc``) and divergence score.  A business without a category list
    gives one row of ``null_label``; with ``null_label=None`` it gives none.
    """
    return enriched.select(
        F.explode(category_tokens("categories", null_label)).alias("cat"),
        F.col("business_stars").alias("stars"),
        F.col("business_review_count").alias("rc"),
        F.col("divergence_score").alias("divergence"),
    )


def category_stats(tokens: DataFrame) -> DataFrame:
    """Per category: businesses with known stars and unweighted means, by name."""
    return (
        tokens.groupBy("cat")
        .agg(
            F.count("stars").alias("n_negocios"),
            F.avg("stars").alias("avg_stars"),
            F.avg("rc").alias("avg_rc"),
            F.avg("divergence").alias("avg_divergence"),
        )
        .orderBy("cat")
    )


def with_min_support(cats: DataFrame, minimum: int = 50) -> DataFrame:
    """Categories with at least ``minimum`` businesses, ordered by name."""
    return cats.where(F.col("n_negocios") >= minimum).orderBy("cat")


def top_categories(cats: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest ``metric``; ties go to the smaller name."""
    return (
        cats.where(F.col(metric).isNotNull())
        .orderBy(F.desc(metric), F.asc("cat"))
        .limit(k)
        .select(*TOP_CATEGORY_COLUMNS)
    )


def category_quadrant_counts(enriched: DataFrame, null_label: str | None = "None") -> DataFrame:
    """Token occurrences per (category, quadrant)."""
    return (
        enriched.select(F.explode(category_tokens("categories", null_label)).alias("cat"), "quadrant")
        .groupBy("cat", "quadrant")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_yearly_reviews(reviews: DataFrame, biz: DataFrame, null_label: str | None = "None") -> DataFrame:
    """Reviews per (category token, calendar year).

    Reviews are first counted per (business, year), which collapses even the
    busiest business to at most one row per year, and only then joined to the
    business tokens; the join never sees a skewed key.
    """
    per_year = (
        reviews.where(F.col("business_id").isNotNull() & F.col("review_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    tokens = biz.select("business_id", F.explode(category_tokens("categories", null_label)).alias("cat"))
    return (
        per_year.join(tokens, "business_id")
        .groupBy("cat", "year")
        .agg(F.sum("reviews").alias("reviews"))
    )


def category_monthly_reviews(reviews: DataFrame, biz: DataFrame, null_label: str | None = "None") -> DataFrame:
    """Review count and mean review stars per (category token, calendar month).

    The monthly series of the dashboard broken down by category, over reviews
    with a date.  Counts are of review ids and the mean skips missing stars,
    as in the overall series.  Reviews are first reduced per (business, month)
    to a count, a star sum and a star count, so even the busiest business
    sends one row per month to the join with its tokens.  A token repeated in a
    business's list counts that business twice, as in every category query.
    """
    per_month = (
        reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("business_id", month_start("date").alias("date"))
        .agg(
            F.count("review_id").alias("_reviews"),
            F.sum("review_stars").alias("_stars_sum"),
            F.count("review_stars").alias("_stars_n"),
        )
    )
    tokens = biz.select("business_id", F.explode(category_tokens("categories", null_label)).alias("cat"))
    summed = (
        per_month.join(tokens, "business_id")
        .groupBy("cat", "date")
        .agg(F.sum("_reviews").alias("reviews"), F.sum("_stars_sum").alias("_s"), F.sum("_stars_n").alias("_n"))
    )
    return summed.select(
        "cat", "date", "reviews", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_stars")
    )


def category_star_distribution(reviews: DataFrame, biz: DataFrame, null_label: str | None = "None") -> DataFrame:
    """Review rows per (category token, review star value), nulls left out.

    Reviews are first counted per (business, star value), so the join to the
    business tokens sees at most a handful of rows per business.
    """
    per_star = (
        reviews.where(F.col("business_id").isNotNull() & F.col("review_stars").isNotNull())
        .groupBy("business_id", "review_stars")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    tokens = biz.select("business_id", F.explode(category_tokens("categories", null_label)).alias("cat"))
    return per_star.join(tokens, "business_id").groupBy("cat", "review_stars").agg(F.sum("_n").alias("n"))


# Reference SQL (DuckDB) of the category queries, used by the tests.
def _tokens_cte(source: str, null_label: str | None = "None") -> str:
    from reviewlens.functions.columns import WHITESPACE_SQL

    text = f"coalesce(categories, '{null_label}')" if null_label is not None else "categories"
    return f"""tokens AS (
    SELECT trim(tok, {WHITESPACE_SQL}) AS cat, stars, rc, divergence, quadrant, business_id
    FROM (SELECT unnest(string_split({text}, ',')) AS tok, business_stars AS stars,
                 business_review_count AS rc, divergence_score AS divergence, quadrant, business_id
          FROM {source})
)"""


def _with_tokens(select: str, null_label: str | None = "None") -> str:
    from reviewlens.operators.business import _with_business

    return _with_business(select, _tokens_cte("enriched", null_label))


_STATS_SELECT = (
    "SELECT cat, count(stars) AS n_negocios, avg(stars) AS avg_stars, avg(rc) AS avg_rc, "
    "avg(divergence) AS avg_divergence FROM tokens GROUP BY cat"
)

CATEGORY_EXPLODE_SQL = _with_tokens("SELECT cat, stars, rc, divergence FROM tokens")
CATEGORY_STATS_SQL = _with_tokens(f"{_STATS_SELECT} ORDER BY cat")
CATEGORY_STATS_WITHOUT_NONE_SQL = _with_tokens(f"{_STATS_SELECT} ORDER BY cat", null_label=None)
CATEGORY_MIN_SUPPORT_SQL = _with_tokens(f"{_STATS_SELECT} HAVING count(stars) >= 50 ORDER BY cat")


def _top_sql(metric: str, k: int) -> str:
    return _with_tokens(
        f"SELECT cat, n_negocios, avg_stars, avg_rc FROM ({_STATS_SELECT} HAVING count(stars) >= 50) "
        f"WHERE {metric} IS NOT NULL ORDER BY {metric} DESC, cat LIMIT {k}"
    )


TOP10_CATEGORIES_BY_STARS_SQL = _top_sql("avg_stars", 10)
TOP10_CATEGORIES_BY_VOLUME_SQL = _top_sql("avg_rc", 10)
TOP15_CATEGORIES_BY_STARS_SQL = _top_sql("avg_stars", 15)
TOP15_CATEGORIES_BY_VOLUME_SQL = _top_sql("avg_rc", 15)
CATEGORY_QUADRANT_COUNTS_SQL = _with_tokens("SELECT cat, quadrant, count(*) AS n FROM tokens GROUP BY cat, quadrant")
CATEGORY_YEARLY_REVIEWS_SQL = _with_tokens(
    """SELECT t.cat, CAST(year(r.date) AS INTEGER) AS year, count(*) AS reviews
    FROM reviews r JOIN tokens t ON r.business_id = t.business_id
    WHERE r.review_id IS NOT NULL AND r.date IS NOT NULL
    GROUP BY t.cat, year(r.date)"""
)
CATEGORY_MONTHLY_REVIEWS_SQL = _with_tokens(
    """SELECT t.cat, CAST(date_trunc('month', r.date) AS DATE) AS date,
           count(r.review_id) AS reviews, avg(r.review_stars) AS avg_stars
    FROM reviews r JOIN tokens t ON r.business_id = t.business_id
    WHERE r.date IS NOT NULL
    GROUP BY t.cat, date_trunc('month', r.date)"""
)
CATEGORY_STAR_DISTRIBUTION_SQL = _with_tokens(
    """SELECT t.cat, r.review_stars, count(*) AS n
    FROM reviews r JOIN tokens t ON r.business_id = t.business_id
    WHERE r.review_stars IS NOT NULL
    GROUP BY t.cat, r.review_stars"""
)
