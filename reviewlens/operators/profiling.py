"""Profiling of review and business tables: totals, completeness, summaries, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.columns import round_half_even
from reviewlens.operators.distributions import exact_quantiles
from reviewlens.sources.reviews import ORDER_COLUMN

GEO_NAMES = ("city", "state", "latitude", "longitude", "postal_code")
DESCRIBE_MEASURES = ("business_stars", "business_review_count", "avg_review_stars", "divergence_score")
DESCRIBE_COLUMNS = ("measure", "n", "mean", "std", "min", "p25", "p50", "p75", "max")
QUARTILES = (0.25, 0.5, 0.75)


def dataset_overview(reviews: DataFrame) -> DataFrame:
    """Review rows, distinct businesses and the first and last review day."""
    return reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("business_id").alias("unique_businesses"),
        F.min("date").cast("date").alias("date_min"),
        F.max("date").cast("date").alias("date_max"),
    )


def _non_null(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count(F.nanvl(c, F.lit(None).cast(dtype)))
    return F.count(c)


def column_audit(reviews: DataFrame, expected: Sequence[str] = GEO_NAMES) -> DataFrame:
    """Completeness of every column, and which expected columns are missing.

    One row per loaded column and per expected name: whether it was expected,
    whether the table has it, and how many rows hold a value (NaN counts as
    missing; an absent column has 0).  All counts come from one aggregate.
    """
    present = [c for c in reviews.columns if c != ORDER_COLUMN]
    names = present + [e for e in expected if e not in present]
    counts = reviews.agg(*[_non_null(reviews, c).alias(f"_{i}") for i, c in enumerate(present)])
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name in expected).alias("expected"),
            F.lit(name in present).alias("present"),
            (F.col(f"_{present.index(name)}") if name in present else F.lit(0).cast("long")).alias("non_null_rows"),
        )
        for name in names
    ]
    return counts.select(F.inline(F.array(*rows)))


def _long_measures(biz: DataFrame, measures: Sequence[str]) -> DataFrame:
    return biz.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
            )
        ).alias("_m")
    ).select("_m.measure", "_m.value")


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _with_all_measures(stats: DataFrame, measures: Sequence[str]) -> DataFrame:
    spark = stats.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(measures)], "measure string, _pos int")
    return F.broadcast(names).join(stats, "measure", "left")


def describe(biz: DataFrame, measures: Sequence[str] = DESCRIBE_MEASURES, decimals: int | None = 2) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum.

    One row per measure, nulls skipped.  Quartiles interpolate linearly
    between order statistics (see ``exact_quantiles``).  With ``decimals`` every
    statistic but the count is rounded half to even.
    """
    long = _long_measures(biz, measures).where(F.col("value").isNotNull())
    quarts = exact_quantiles(long, "measure", "value", QUARTILES, ["p25", "p50", "p75"])
    stats = _moments(long).join(quarts, "measure", "left")
    out = _with_all_measures(stats, measures)
    rnd = (lambda c: round_half_even(c, decimals) + F.lit(0.0)) if decimals is not None else (lambda c: c)
    return out.orderBy("_pos").select(
        "measure",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        *[rnd(F.col(c)).alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
    )


def describe_approx(
    biz: DataFrame, measures: Sequence[str] = DESCRIBE_MEASURES, accuracy: int = 10000
) -> DataFrame:
    """``describe`` with approximate quartiles, unrounded.

    Quartiles come from ``percentile_approx``, whose rank error is at most
    ``n / accuracy``; its sketch is bounded in size, so a measure of any length
    aggregates in bounded memory.  The other statistics stay exact.
    """
    long = _long_measures(biz, measures).where(F.col("value").isNotNull())
    stats = long.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    out = _with_all_measures(stats, measures)
    return out.orderBy("_pos").select(
        "measure",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def user_review_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews written, businesses reviewed, mean stars given, first and last review.

    Rows without a ``user_id`` are left out; counts are of review ids and the
    mean skips missing stars.  Even a reviewer who wrote a large share of all
    reviews is spread over the cluster.  The counts and means aggregate
    partially before the shuffle, and Spark's distinct-aggregate rewrite
    counts the businesses per (reviewer, business) first.
    """
    return (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("review_id").alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
            F.avg("review_stars").alias("avg_stars_given"),
            F.min("date").alias("first_review"),
            F.max("date").alias("last_review"),
        )
    )


def text_lengths(reviews: DataFrame) -> DataFrame:
    """How many reviews there are per star value and text length in characters; rows without either are left out."""
    rated = reviews.where(F.col("review_stars").isNotNull() & F.col("text").isNotNull())
    return rated.groupBy("review_stars", F.length("text").cast("double").alias("length")).agg(F.count(F.lit(1)).alias("n"))


def review_length_by_stars(lengths: DataFrame) -> DataFrame:
    """Per review star value: reviews with text, and exact quartiles of text length in characters.

    ``lengths`` comes from ``text_lengths``.  It is read several times, so callers
    write it first; it is bounded by the number of distinct lengths, not by the
    number of reviews.  Quartiles interpolate linearly (see ``exact_quantiles``).
    """
    names = ["p25", "p50", "p75"]
    return exact_quantiles(lengths, "review_stars", "length", QUARTILES, names, "reviews", times="n").orderBy("review_stars")


CHECK_NAMES = (
    "null_review_id",
    "null_business_id",
    "null_date",
    "nan_stars",
    "null_stars",
    "stars_out_of_range",
    "repeated_row",
    "repeated_review_id",
)


def _missing_date(df: DataFrame) -> Column:
    c = F.col("date")
    if isinstance(df.schema["date"].dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def row_digest(df: DataFrame) -> Column:
    """A 32-byte SHA-256 digest of each row's values, for finding repeated rows.

    Rows equal as group keys get the same digest.  Doubles are normalised the
    way grouping normalises them (-0.0 equals 0.0, every NaN equals every
    NaN).  Timestamps enter as exact microseconds, and zone-less ones as their
    full text, so no precision is lost.  Two different rows share a digest
    only by a SHA-256 collision.  Grouping by the digest shuffles 32 bytes per
    distinct row instead of the row itself, review text included.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
        elif isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.TimestampNTZType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))


def _long_checks(name: str, counts: DataFrame, checks: Sequence[str]) -> DataFrame:
    """One aggregate row of check counts turned into (table_name, check_name, rows) rows."""
    rows = [
        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("check_name"), F.col(c).cast("long").alias("rows"))
        for c in checks
    ]
    return counts.select(F.inline(F.array(*rows)))


def review_input_checks(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows failing basic checks, per raw review table and check.

    ``tables`` pairs a table name with its raw rows as read.  Simple checks are
    one aggregate per table; ``repeated_row`` groups a table by a digest of
    all of its columns (see ``row_digest``); ``repeated_review_id`` counts ids
    across all tables together.
    """
    spark = tables[0][1].sparkSession
    parts = []
    for name, df in tables:
        stars = F.col("review_stars")
        simple = df.agg(
            F.count_if(F.col("review_id").isNull()).alias("null_review_id"),
            F.count_if(F.col("business_id").isNull()).alias("null_business_id"),
            F.count_if(_missing_date(df)).alias("null_date"),
            F.count_if(F.isnan(stars)).alias("nan_stars"),
            F.count_if(stars.isNull()).alias("null_stars"),
            F.count_if(stars.isNotNull() & ~F.isnan(stars) & ((stars < 1) | (stars > 5))).alias("stars_out_of_range"),
        )
        repeated = (
            df.select(row_digest(df).alias("_digest"))
            .groupBy("_digest")
            .agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("repeated_row"))
        )
        parts.append(_long_checks(name, simple, CHECK_NAMES[:-2]))
        parts.append(_long_checks(name, repeated, ["repeated_row"]))
    ids = None
    for name, df in tables:
        tagged = df.select("review_id", F.lit(name).alias("table_name")).where(F.col("review_id").isNotNull())
        ids = tagged if ids is None else ids.unionByName(tagged)
    per_id = ids.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("table_name") == name).alias(f"_t{i}") for i, (name, _) in enumerate(tables)],
    )
    repeated_ids = per_id.where(F.col("_total") > 1).agg(
        *[F.coalesce(F.sum(f"_t{i}"), F.lit(0)).cast("long").alias(f"_t{i}") for i in range(len(tables))]
    )
    parts.append(
        repeated_ids.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("table_name"),
                            F.lit("repeated_review_id").alias("check_name"),
                            F.col(f"_t{i}").alias("rows"),
                        )
                        for i, (name, _) in enumerate(tables)
                    ]
                )
            )
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    del spark
    return out


# Reference SQL (DuckDB) of the profiling queries, used by the tests.
def _reviews_sql(select: str, extra_ctes: str = "") -> str:
    from reviewlens.sources.reviews import REVIEWS_CTE_SQL

    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {REVIEWS_CTE_SQL}{extra}\n{select}"


DATASET_OVERVIEW_SQL = _reviews_sql(
    "SELECT count(*) AS total_reviews, count(DISTINCT business_id) AS unique_businesses, "
    "CAST(min(date) AS DATE) AS date_min, CAST(max(date) AS DATE) AS date_max FROM reviews"
)


def _column_audit_sql() -> str:
    from reviewlens.sources.reviews import REVIEW_COLUMNS

    def counted(name, dtype):
        if isinstance(dtype, T.DoubleType):
            return f"count(CASE WHEN isnan(CAST(CAST({name} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {name} END) AS {name}"
        return f"count({name}) AS {name}"

    present = [name for name, _ in REVIEW_COLUMNS]
    counts = f"counts AS (SELECT {', '.join(counted(n, t) for n, t in REVIEW_COLUMNS)} FROM reviews)"
    rows = [
        f"SELECT '{n}' AS column_name, {str(n in GEO_NAMES).lower()} AS expected, true AS present, "
        f"{n} AS non_null_rows FROM counts"
        for n in present
    ] + [
        f"SELECT '{n}', true, false, CAST(0 AS BIGINT) FROM counts" for n in GEO_NAMES if n not in present
    ]
    return _reviews_sql("\nUNION ALL\n".join(rows), counts)


COLUMN_AUDIT_SQL = _column_audit_sql()


def _input_checks_sql() -> str:
    ids = """ids AS (
    SELECT review_id FROM reviews_enriched WHERE review_id IS NOT NULL
    UNION ALL SELECT review_id FROM reviews_legacy WHERE review_id IS NOT NULL
),
repeated_ids AS (SELECT review_id FROM ids GROUP BY review_id HAVING count(*) > 1)"""

    def checks(table: str, text_date: bool) -> str:
        missing_date = "date IS NULL OR date = ''" if text_date else "date IS NULL"
        return f"""{table}_checks AS (
    SELECT count(*) FILTER (WHERE review_id IS NULL) AS null_review_id,
           count(*) FILTER (WHERE business_id IS NULL) AS null_business_id,
           count(*) FILTER (WHERE {missing_date}) AS null_date,
           count(*) FILTER (WHERE isnan(CAST(CAST(review_stars AS VARCHAR) AS DOUBLE))) AS nan_stars,
           count(*) FILTER (WHERE review_stars IS NULL) AS null_stars,
           count(*) FILTER (WHERE NOT isnan(CAST(CAST(review_stars AS VARCHAR) AS DOUBLE)) AND (review_stars < 1 OR review_stars > 5))
               AS stars_out_of_range,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_row,
           count(*) FILTER (WHERE review_id IN (SELECT review_id FROM repeated_ids)) AS repeated_review_id
    FROM {table}
)"""

    rows = [
        f"SELECT '{table}' AS table_name, '{c}' AS check_name, CAST({c} AS BIGINT) AS rows FROM {table}_checks"
        for table in ("reviews_enriched", "reviews_legacy")
        for c in CHECK_NAMES
    ]
    ctes = ",\n".join([ids, checks("reviews_enriched", False), checks("reviews_legacy", True)])
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(rows)


REVIEW_INPUT_CHECKS_SQL = _input_checks_sql()


def _describe_sql() -> str:
    from reviewlens.operators.business import _with_business

    long = "long AS (" + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM enriched" for m in DESCRIBE_MEASURES
    ) + ")"
    names = "measures AS (SELECT * FROM (VALUES " + ", ".join(
        f"('{m}', {i})" for i, m in enumerate(DESCRIBE_MEASURES)
    ) + ") AS t(measure, pos))"

    def rnd(expr):
        return f"round_even(({expr}) * 100, 0) / 100 + 0.0"

    select = f"""SELECT m.measure, count(l.v) AS n, {rnd('avg(l.v)')} AS mean, {rnd('stddev_samp(l.v)')} AS std,
       {rnd('min(l.v)')} AS min, {rnd('quantile_cont(l.v, 0.25)')} AS p25,
       {rnd('quantile_cont(l.v, 0.5)')} AS p50, {rnd('quantile_cont(l.v, 0.75)')} AS p75,
       {rnd('max(l.v)')} AS max
FROM measures m LEFT JOIN long l ON m.measure = l.measure
GROUP BY m.measure, m.pos ORDER BY m.pos"""
    return _with_business(select, f"{long},\n{names}")


BUSINESS_DESCRIBE_SQL = _describe_sql()

USER_REVIEW_SUMMARY_SQL = _reviews_sql(
    """SELECT user_id, count(review_id) AS reviews, count(DISTINCT business_id) AS businesses,
           avg(review_stars) AS avg_stars_given, min(date) AS first_review, max(date) AS last_review
    FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id"""
)

REVIEW_LENGTH_BY_STARS_SQL = _reviews_sql(
    """SELECT review_stars, count(*) AS reviews,
           quantile_cont(length(text), 0.25) AS p25, quantile_cont(length(text), 0.5) AS p50,
           quantile_cont(length(text), 0.75) AS p75
    FROM reviews WHERE review_stars IS NOT NULL AND text IS NOT NULL
    GROUP BY review_stars ORDER BY review_stars"""
)
