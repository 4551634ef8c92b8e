"""Business-level operators: rollup, scores, quadrants and extracts.

Reviews carry a copy of their business's attributes, so the business table is
a group-by over reviews.  Every aggregate here is algebraic (it has a partial
form), so Spark combines map-side before the shuffle and a business holding a
large share of all reviews still sends only one partial row per input
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import OPPORTUNITY, first_non_null, min_max, quadrant
from reviewlens.sources.reviews import ORDER_COLUMN

ROLLUP_COLUMNS = (
    "business_id",
    "business_name",
    "categories",
    "business_stars",
    "business_review_count",
    "avg_review_stars",
    "review_count_in_data",
    "date_first",
    "date_last",
)

SCORE_COLUMNS = ("business_id", "log_review_count", "stars_norm", "log_rc_norm", "divergence_score")

ENRICHED_COLUMNS = (
    "business_id",
    "business_name",
    "categories",
    "business_stars",
    "business_review_count",
    "avg_review_stars",
    "review_count_in_data",
    "divergence_score",
    "stars_norm",
    "log_rc_norm",
    "quadrant",
    "date_first",
    "date_last",
)

# Attributes copied onto each review; the rollup keeps the first known value.
BUSINESS_ATTRIBUTES = ("business_name", "categories", "business_stars", "business_review_count")


def business_rollup(reviews: DataFrame, order_by: str | Column = ORDER_COLUMN) -> DataFrame:
    """One row per non-null ``business_id``.

    Attributes are the first non-null value in ``order_by`` order; the observed
    figures are the mean of review stars, the number of rows with a review id
    and the first and last review timestamp.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            *[first_non_null(c, order).alias(c) for c in BUSINESS_ATTRIBUTES],
            F.avg("review_stars").alias("avg_review_stars"),
            F.count("review_id").alias("review_count_in_data"),
            F.min("date").alias("date_first"),
            F.max("date").alias("date_last"),
        )
    )


def log_review_count(rc: str | Column = "business_review_count") -> Column:
    """ln(1 + declared review count); null for a null or negative count."""
    c = F.col(rc) if isinstance(rc, str) else rc
    return F.when(c >= 0, F.log1p(c.cast("double")))


def score_businesses(biz: DataFrame) -> DataFrame:
    """Add quality and popularity scores to a business table.

    ``stars_norm`` and ``log_rc_norm`` scale the declared stars and log declared
    review count to [0, 1] over all businesses; ``divergence_score`` is their
    difference, high for well-rated but little-known businesses.  The four
    global bounds are one aggregate row, broadcast to every partition.
    """
    with_log = biz.withColumn("log_review_count", log_review_count())
    bounds = with_log.agg(
        F.min("business_stars").alias("_stars_lo"),
        F.max("business_stars").alias("_stars_hi"),
        F.min("log_review_count").alias("_lrc_lo"),
        F.max("log_review_count").alias("_lrc_hi"),
    )
    scored = with_log.crossJoin(F.broadcast(bounds))
    stars_norm = min_max("business_stars", "_stars_lo", "_stars_hi")
    log_rc_norm = min_max("log_review_count", "_lrc_lo", "_lrc_hi")
    return (
        scored.withColumn("stars_norm", stars_norm)
        .withColumn("log_rc_norm", log_rc_norm)
        .withColumn("divergence_score", F.col("stars_norm") - F.col("log_rc_norm"))
        .drop("_stars_lo", "_stars_hi", "_lrc_lo", "_lrc_hi")
    )


def business_scores(biz: DataFrame) -> DataFrame:
    """Only the key and the score columns of ``score_businesses``."""
    return score_businesses(biz).select(*SCORE_COLUMNS)


def with_quadrant(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Label each scored business with its quality/popularity quadrant."""
    return scored.withColumn("quadrant", quadrant("stars_norm", "log_rc_norm", threshold))


def businesses_enriched(biz: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The 13-column scored business extract of the dashboard."""
    return with_quadrant(score_businesses(biz), threshold).select(*ENRICHED_COLUMNS)


def quadrant_points(enriched: DataFrame) -> DataFrame:
    """Plot coordinates of businesses whose two scores are both known."""
    return enriched.where(F.col("stars_norm").isNotNull() & F.col("log_rc_norm").isNotNull()).select(
        "business_id", "quadrant", "log_rc_norm", "stars_norm"
    )


def opportunity_businesses(enriched: DataFrame) -> DataFrame:
    """Businesses in the well-rated, little-known quadrant."""
    return enriched.where(F.col("quadrant") == OPPORTUNITY).select(
        "business_id", "business_name", "categories", "divergence_score", "stars_norm", "log_rc_norm"
    )


def top_opportunity_businesses(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` businesses with the highest divergence score, ties by business id.

    Spark plans the sort and limit as a per-partition top-k followed by one
    merge of ``k`` rows per partition.
    """
    return (
        enriched.where(F.col("divergence_score").isNotNull())
        .orderBy(F.desc("divergence_score"), F.asc("business_id"))
        .limit(k)
        .select("business_id", "business_name", "quadrant", "divergence_score", "stars_norm", "log_rc_norm")
    )


def attribute_conflicts(reviews: DataFrame) -> DataFrame:
    """Businesses whose review rows carry more than one value of an attribute.

    Counts distinct non-null names, category lists, star ratings and declared
    review counts per business and keeps those where any count exceeds one.
    Repeated combinations are dropped first, as counting several distinct
    columns copies each row once per column.
    """
    counts = (
        reviews.where(F.col("business_id").isNotNull())
        .select("business_id", *BUSINESS_ATTRIBUTES)
        .distinct()
        .groupBy("business_id")
        .agg(
            F.count_distinct("business_name").alias("names"),
            F.count_distinct("categories").alias("category_lists"),
            F.count_distinct("business_stars").alias("star_values"),
            F.count_distinct("business_review_count").alias("review_count_values"),
        )
    )
    return counts.where(
        (F.col("names") > 1)
        | (F.col("category_lists") > 1)
        | (F.col("star_values") > 1)
        | (F.col("review_count_values") > 1)
    )


def review_velocity(reviews: DataFrame, enriched: DataFrame, months: int = 12) -> DataFrame:
    """Per business: reviews in the latest ``months`` of the data against the ``months`` before.

    The anchor is the latest review date over all reviews, one aggregate row
    broadcast to every task.  ``recent_reviews`` counts review ids dated
    after ``anchor - months``, and ``prior_reviews`` those after
    ``anchor - 2 * months`` up to ``anchor - months``.  Every business of
    ``enriched`` appears, with zeros when it has no such reviews, next to its
    quadrant and divergence score: a rising count on a well-rated, little-known
    business is the opportunity the dashboard looks for.  Reviews are counted
    per business with partial aggregation before the one-row-per-business
    join.
    """
    dated = reviews.where(F.col("date").isNotNull())
    anchor = dated.agg(F.max("date").alias("_anchor"))
    window = F.expr(f"INTERVAL {int(months)} MONTHS")
    recent_from = F.col("_anchor") - window
    prior_from = F.col("_anchor") - window - window
    counted = (
        dated.where(F.col("business_id").isNotNull() & F.col("review_id").isNotNull())
        .select("business_id", "date")
        .crossJoin(F.broadcast(anchor))
        .groupBy("business_id")
        .agg(
            F.count_if(F.col("date") > recent_from).alias("_recent"),
            F.count_if((F.col("date") <= recent_from) & (F.col("date") > prior_from)).alias("_prior"),
        )
    )
    recent = F.coalesce(F.col("_recent"), F.lit(0).cast("long"))
    prior = F.coalesce(F.col("_prior"), F.lit(0).cast("long"))
    return enriched.select("business_id", "business_name", "quadrant", "divergence_score").join(
        counted, "business_id", "left"
    ).select(
        "business_id",
        "business_name",
        "quadrant",
        "divergence_score",
        recent.alias("recent_reviews"),
        prior.alias("prior_reviews"),
        (recent - prior).alias("review_change"),
    )


# Reference SQL (DuckDB) of the business tables, used by the tests: CTEs
# ``biz`` (the rollup) and ``enriched`` (scores and quadrant), to follow
# ``REVIEWS_CTE_SQL``.
BUSINESS_CTE_SQL = """
biz AS (
    SELECT business_id,
           arg_min(business_name, ord) FILTER (WHERE business_name IS NOT NULL) AS business_name,
           arg_min(categories, ord) FILTER (WHERE categories IS NOT NULL) AS categories,
           arg_min(business_stars, ord) FILTER (WHERE business_stars IS NOT NULL) AS business_stars,
           arg_min(business_review_count, ord) FILTER (WHERE business_review_count IS NOT NULL)
               AS business_review_count,
           avg(review_stars) AS avg_review_stars,
           count(review_id) AS review_count_in_data,
           min(date) AS date_first,
           max(date) AS date_last
    FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
),
logged AS (
    SELECT *, CASE WHEN business_review_count >= 0 THEN ln(1 + business_review_count) END AS log_review_count
    FROM biz
),
bounds AS (
    SELECT min(business_stars) AS s_lo, max(business_stars) AS s_hi,
           min(log_review_count) AS l_lo, max(log_review_count) AS l_hi
    FROM logged
),
normed AS (
    SELECT logged.*,
           CASE WHEN s_hi > s_lo THEN (business_stars - s_lo) / (s_hi - s_lo) END AS stars_norm,
           CASE WHEN l_hi > l_lo THEN (log_review_count - l_lo) / (l_hi - l_lo) END AS log_rc_norm
    FROM logged CROSS JOIN bounds
),
enriched AS (
    SELECT *, stars_norm - log_rc_norm AS divergence_score,
           CASE WHEN stars_norm >= 0.5 AND log_rc_norm >= 0.5 THEN 'High Q / High Pop'
                WHEN stars_norm >= 0.5 AND log_rc_norm < 0.5 THEN 'High Q / Low Pop (Oportunidad)'
                WHEN stars_norm < 0.5 AND log_rc_norm >= 0.5 THEN 'Low Q / High Pop'
                ELSE 'Low Q / Low Pop' END AS quadrant
    FROM normed
)"""


def _with_business(select: str, extra_ctes: str = "") -> str:
    from reviewlens.sources.reviews import REVIEWS_CTE_SQL

    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {REVIEWS_CTE_SQL},\n{BUSINESS_CTE_SQL}{extra}\n{select}"


BUSINESS_ROLLUP_SQL = _with_business(f"SELECT {', '.join(ROLLUP_COLUMNS)} FROM biz")
BUSINESS_SCORES_SQL = _with_business(f"SELECT {', '.join(SCORE_COLUMNS)} FROM enriched")
BUSINESSES_ENRICHED_SQL = _with_business(f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched")
QUADRANT_POINTS_SQL = _with_business(
    "SELECT business_id, quadrant, log_rc_norm, stars_norm FROM enriched "
    "WHERE stars_norm IS NOT NULL AND log_rc_norm IS NOT NULL"
)
OPPORTUNITY_BUSINESSES_SQL = _with_business(
    "SELECT business_id, business_name, categories, divergence_score, stars_norm, log_rc_norm "
    "FROM enriched WHERE quadrant = 'High Q / Low Pop (Oportunidad)'"
)
TOP_OPPORTUNITY_BUSINESSES_SQL = _with_business(
    "SELECT business_id, business_name, quadrant, divergence_score, stars_norm, log_rc_norm "
    "FROM enriched WHERE divergence_score IS NOT NULL "
    "ORDER BY divergence_score DESC, business_id LIMIT 20"
)
ATTRIBUTE_CONFLICTS_SQL = _with_business(
    """SELECT * FROM (
        SELECT business_id, count(DISTINCT business_name) AS names,
               count(DISTINCT categories) AS category_lists,
               count(DISTINCT business_stars) AS star_values,
               count(DISTINCT business_review_count) AS review_count_values
        FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id)
    WHERE names > 1 OR category_lists > 1 OR star_values > 1 OR review_count_values > 1"""
)
REVIEW_VELOCITY_SQL = _with_business(
    """SELECT e.business_id, e.business_name, e.quadrant, e.divergence_score,
           coalesce(c.recent, 0) AS recent_reviews, coalesce(c.prior, 0) AS prior_reviews,
           coalesce(c.recent, 0) - coalesce(c.prior, 0) AS review_change
    FROM enriched e LEFT JOIN counts c ON e.business_id = c.business_id""",
    """anchor AS (SELECT max(date) AS a FROM reviews WHERE date IS NOT NULL),
counts AS (
    SELECT r.business_id,
           count(*) FILTER (WHERE r.date > x.a - INTERVAL 12 MONTH) AS recent,
           count(*) FILTER (WHERE r.date <= x.a - INTERVAL 12 MONTH AND r.date > x.a - INTERVAL 24 MONTH) AS prior
    FROM reviews r CROSS JOIN anchor x
    WHERE r.business_id IS NOT NULL AND r.review_id IS NOT NULL AND r.date IS NOT NULL
    GROUP BY r.business_id
)""",
)
