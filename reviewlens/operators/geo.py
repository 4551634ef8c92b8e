"""Location operators: current record per business, merge, audit and city summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import OPPORTUNITY, category_tokens, strip_whitespace
from reviewlens.sources.geo import GEO_COLUMNS

LOCATION_COLUMNS = ("city", "state", "postal_code", "latitude", "longitude")


def current_locations(geo: DataFrame) -> DataFrame:
    """Each business's record with the latest ``updated_at``, values unchanged.

    ``max_by`` is an algebraic aggregate, so the pick is combined map-side and a
    business with many records costs one partial row per input partition.
    Records equal in ``(business_id, updated_at)`` are copies, so which of them
    wins does not matter.
    """
    rest = [n for n, _ in GEO_COLUMNS if n != "business_id"]
    picked = geo.groupBy("business_id").agg(
        F.max_by(F.struct(*rest), F.col("updated_at")).alias("_rec")
    )
    return picked.select("business_id", *[F.col(f"_rec.{n}").alias(n) for n in rest])


def merge_locations(enriched: DataFrame, current: DataFrame) -> DataFrame:
    """Left-join each business to its current location; unmatched keep nulls.

    Both sides have one row per business, so the join key is never skewed;
    adaptive execution turns it into a broadcast join when the location side
    is measured small at run time.
    """
    return enriched.join(current.select("business_id", *LOCATION_COLUMNS), "business_id", "left")


def location_audit(merged: DataFrame) -> DataFrame:
    """Businesses with and without each location value, from one aggregate."""
    counts = merged.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(c) for c in LOCATION_COLUMNS]
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("non_null_rows"),
            (F.col("_total") - F.col(c)).alias("missing_rows"),
        )
        for c in LOCATION_COLUMNS
    ]
    return counts.select(F.inline(F.array(*rows)))


def city_opportunity_summary(merged: DataFrame) -> DataFrame:
    """Businesses, opportunity businesses and mean scores per (state, city).

    State is trimmed and upper-cased, city trimmed and lower-cased, so that the
    same place spelt differently falls into one group.
    """
    norm = merged.select(
        F.upper(strip_whitespace("state")).alias("state"),
        F.lower(strip_whitespace("city")).alias("city"),
        "quadrant",
        "divergence_score",
        "business_stars",
    ).where(
        F.col("state").isNotNull() & (F.col("state") != "") & F.col("city").isNotNull() & (F.col("city") != "")
    )
    return norm.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("quadrant") == OPPORTUNITY).alias("opportunity_businesses"),
        F.avg("divergence_score").alias("avg_divergence"),
        F.avg("business_stars").alias("avg_business_stars"),
    )


def state_category_summary(merged: DataFrame, null_label: str | None = "None") -> DataFrame:
    """Businesses, opportunity businesses and mean scores per (state, category token).

    The category ranking broken down by place: which categories hold the
    well-rated, little-known businesses in each state.  State is trimmed and
    upper-cased as in ``city_opportunity_summary``; businesses without a state
    are left out.  Category tokens follow the category queries, so a token
    repeated in a list counts its business twice.  All aggregates are
    algebraic, so partial aggregation absorbs a large (state, category) pair
    before the shuffle.
    """
    tokens = merged.select(
        F.upper(strip_whitespace("state")).alias("state"),
        F.explode(category_tokens("categories", null_label)).alias("cat"),
        "quadrant",
        "divergence_score",
        "business_stars",
    ).where(F.col("state").isNotNull() & (F.col("state") != ""))
    return tokens.groupBy("state", "cat").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("quadrant") == OPPORTUNITY).alias("opportunity_businesses"),
        F.avg("business_stars").alias("avg_business_stars"),
        F.avg("divergence_score").alias("avg_divergence"),
    )


# Reference SQL (DuckDB) of the location queries, used by the tests.
CURRENT_LOCATIONS_CTE_SQL = """current_geo AS (
    SELECT business_id, city, state, postal_code, latitude, longitude, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rn
          FROM business_geo)
    WHERE rn = 1
),
merged AS (
    SELECT e.business_id, e.business_name, e.categories, e.business_stars, e.business_review_count,
           e.avg_review_stars, e.review_count_in_data, e.divergence_score, e.stars_norm, e.log_rc_norm,
           e.quadrant, e.date_first, e.date_last,
           g.city, g.state, g.postal_code, g.latitude, g.longitude
    FROM enriched e LEFT JOIN current_geo g ON e.business_id = g.business_id
)"""


def _geo_sql(select: str) -> str:
    from reviewlens.operators.business import _with_business

    return _with_business(select, CURRENT_LOCATIONS_CTE_SQL)


BUSINESS_GEO_CURRENT_SQL = (
    "SELECT business_id, city, state, postal_code, latitude, longitude, updated_at FROM "
    "(SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY updated_at DESC) AS rn FROM business_geo) "
    "WHERE rn = 1"
)
BUSINESSES_GEO_MERGE_SQL = _geo_sql("SELECT * FROM merged")
MERGED_GEO_AUDIT_SQL = _geo_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS non_null_rows, count(*) - count({c}) AS missing_rows FROM merged"
        for c in LOCATION_COLUMNS
    )
)


def _city_summary_sql() -> str:
    from reviewlens.functions.columns import WHITESPACE_SQL

    return _geo_sql(
        f"""SELECT state, city, count(*) AS businesses,
       count(*) FILTER (WHERE quadrant = 'High Q / Low Pop (Oportunidad)') AS opportunity_businesses,
       avg(divergence_score) AS avg_divergence, avg(business_stars) AS avg_business_stars
FROM (SELECT upper(trim(state, {WHITESPACE_SQL})) AS state, lower(trim(city, {WHITESPACE_SQL})) AS city,
             quadrant, divergence_score, business_stars FROM merged)
WHERE state IS NOT NULL AND state <> '' AND city IS NOT NULL AND city <> ''
GROUP BY state, city"""
    )


CITY_OPPORTUNITY_SUMMARY_SQL = _city_summary_sql()


def _state_category_sql() -> str:
    from reviewlens.functions.columns import WHITESPACE_SQL

    return _geo_sql(
        f"""SELECT state, cat, count(*) AS businesses,
       count(*) FILTER (WHERE quadrant = 'High Q / Low Pop (Oportunidad)') AS opportunity_businesses,
       avg(business_stars) AS avg_business_stars, avg(divergence_score) AS avg_divergence
FROM (SELECT upper(trim(state, {WHITESPACE_SQL})) AS state, trim(tok, {WHITESPACE_SQL}) AS cat,
             quadrant, divergence_score, business_stars
      FROM (SELECT *, unnest(string_split(coalesce(categories, 'None'), ',')) AS tok FROM merged))
WHERE state IS NOT NULL AND state <> ''
GROUP BY state, cat"""
    )


STATE_CATEGORY_SUMMARY_SQL = _state_category_sql()
