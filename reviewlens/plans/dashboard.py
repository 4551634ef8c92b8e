"""The dashboard export: score businesses, rank categories, build the monthly
series and write four CSV files.

The review parts are read once.  Their projection without the review text (the
bulk of the bytes) is written to the session's shared folder.  Writing it
parses every date, so a malformed date fails the job before any dashboard file
is written.  The business rollup, the monthly series and the light review
extract then read that written table, each pruning it to the columns it
needs.  A written table rather than a cache means a lost executor costs only
its running tasks, never a re-read of the review parts.  The rollup and the
scored businesses hold one row per business, small next to the reviews, and
are written too.  The scores, the category ranking and the business file read
them, and the light extract counts its rows while it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import business, categories, temporal
from reviewlens.operators.categories import CATEGORY_STATS_COLUMNS
from reviewlens.plans.storage import passing_tables
from reviewlens.sources.reviews import ORDER_COLUMN, REVIEW_COLUMNS
from reviewlens.sources.sinks import read_csv, write_csv
from reviewlens.sources.tables import TableSet

BUSINESSES_FILE = "businesses_enriched.csv"
MONTHLY_FILE = "monthly_reviews.csv"
CATEGORIES_FILE = "categories_agg.csv"
REVIEWS_FILE = "reviews_lite.csv"

_TYPES = dict(REVIEW_COLUMNS)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("business_name", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("business_stars", T.DoubleType()),
        T.StructField("business_review_count", T.LongType()),
        T.StructField("avg_review_stars", T.DoubleType()),
        T.StructField("review_count_in_data", T.LongType()),
        T.StructField("divergence_score", T.DoubleType()),
        T.StructField("stars_norm", T.DoubleType()),
        T.StructField("log_rc_norm", T.DoubleType()),
        T.StructField("quadrant", T.StringType()),
        T.StructField("date_first", T.TimestampNTZType()),
        T.StructField("date_last", T.TimestampNTZType()),
    ]
)

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("avg_stars", T.DoubleType()),
    ]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("cat", T.StringType()),
        T.StructField("n_negocios", T.LongType()),
        T.StructField("avg_stars", T.DoubleType()),
        T.StructField("avg_rc", T.DoubleType()),
        T.StructField("avg_divergence", T.DoubleType()),
    ]
)

REVIEWS_LITE_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[c]) for c in temporal.LITE_COLUMNS[:-1]] + [T.StructField("year", T.IntegerType())]
)

GEO_MERGE_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields
    + [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def _target(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def export_businesses_csv(enriched: DataFrame, folder: str) -> DataFrame:
    """Write the business extract as ``businesses_enriched.csv``; return it read back."""
    path = _target(folder, BUSINESSES_FILE)
    write_csv(enriched.select(*ENRICHED_SCHEMA.names), path)
    return read_csv(enriched.sparkSession, path, ENRICHED_SCHEMA)


def export_monthly_csv(monthly: DataFrame, folder: str) -> DataFrame:
    """Write the monthly series, in month order, as one ``monthly_reviews.csv`` part."""
    path = _target(folder, MONTHLY_FILE)
    write_csv(monthly.select(*MONTHLY_SCHEMA.names), path, one_file_by="date")
    return read_csv(monthly.sparkSession, path, MONTHLY_SCHEMA)


def export_categories_csv(cats: DataFrame, folder: str) -> DataFrame:
    """Write the supported categories, by name, as one ``categories_agg.csv`` part."""
    path = _target(folder, CATEGORIES_FILE)
    write_csv(cats.select(*CATEGORY_STATS_COLUMNS), path, one_file_by="cat")
    return read_csv(cats.sparkSession, path, CATEGORIES_SCHEMA)


def export_reviews_csv(lite: DataFrame, folder: str) -> DataFrame:
    """Write the light review extract as ``reviews_lite.csv``, one part per task."""
    path = _target(folder, REVIEWS_FILE)
    write_csv(lite.select(*REVIEWS_LITE_SCHEMA.names), path)
    return read_csv(lite.sparkSession, path, REVIEWS_LITE_SCHEMA)


def export_geo_merge_csv(merged: DataFrame, folder: str, name: str = "businesses_geo.csv") -> DataFrame:
    """Write the business extract with locations as CSV; return it read back."""
    path = _target(folder, name)
    write_csv(merged.select(*GEO_MERGE_SCHEMA.names), path)
    return read_csv(merged.sparkSession, path, GEO_MERGE_SCHEMA)


def slim_reviews(reviews: DataFrame) -> DataFrame:
    """The review columns the dashboard uses: everything but the text."""
    keep = [c for c, _ in REVIEW_COLUMNS if c != "text"] + [ORDER_COLUMN]
    return reviews.select(*keep)


def write_summaries(enriched: DataFrame, monthly: DataFrame, cats: DataFrame, folder: str) -> list[tuple[str, int]]:
    """Write the business, monthly and category files into ``folder``; return (file, data rows) per file.

    Each table is read twice (counted, then written), so callers pass written
    or persisted tables.
    """
    counts = [
        (BUSINESSES_FILE, enriched.count()),
        (MONTHLY_FILE, monthly.count()),
        (CATEGORIES_FILE, cats.count()),
    ]
    export_businesses_csv(enriched, folder)
    export_monthly_csv(monthly, folder)
    export_categories_csv(cats, folder)
    return counts


def category_extract(enriched: DataFrame, minimum_support: int = 50) -> DataFrame:
    """Category statistics of the scored businesses, kept at ``minimum_support`` businesses."""
    return categories.with_min_support(
        categories.category_stats(categories.explode_categories(enriched)), minimum_support
    )


def write_dashboard(reviews: DataFrame, folder: str, minimum_support: int = 50) -> DataFrame:
    """Compute the dashboard from ``reviews`` and write its four CSV files into ``folder``, replacing earlier ones.

    Returns one row per written file with the number of data rows written.
    """
    spark = reviews.sparkSession
    with passing_tables(spark) as written:
        slim = written(slim_reviews(reviews), "reviews")
        rollup = written(business.business_rollup(slim), "businesses")
        enriched = written(business.businesses_enriched(rollup), "enriched")
        monthly = written(temporal.monthly_reviews(slim), "monthly")
        cats = written(category_extract(enriched, minimum_support), "categories")
        counts = write_summaries(enriched, monthly, cats, folder)
        rows = Observation("reviews_lite")
        export_reviews_csv(temporal.reviews_lite(slim).observe(rows, F.count(F.lit(1)).alias("rows")), folder)
        counts.append((REVIEWS_FILE, rows.get["rows"]))
    return spark.createDataFrame(counts, "output string, rows bigint")


def dashboard_export_run(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The whole dashboard job over the review exports in ``root``."""
    return write_dashboard(TableSet(root).reviews(spark), folder)


def _dashboard_counts_sql() -> str:
    from reviewlens.operators.business import _with_business
    from reviewlens.operators.categories import _tokens_cte

    select = f"""SELECT '{BUSINESSES_FILE}' AS output, (SELECT count(*) FROM enriched) AS rows
UNION ALL SELECT '{MONTHLY_FILE}', (SELECT count(DISTINCT date_trunc('month', date)) FROM reviews WHERE date IS NOT NULL)
UNION ALL SELECT '{CATEGORIES_FILE}', (SELECT count(*) FROM (SELECT cat FROM tokens GROUP BY cat HAVING count(stars) >= 50))
UNION ALL SELECT '{REVIEWS_FILE}', (SELECT count(*) FROM reviews)"""
    return _with_business(select, _tokens_cte("enriched"))


# Reference SQL (DuckDB) of the rows the dashboard job writes, used by the tests.
DASHBOARD_EXPORT_RUN_SQL = _dashboard_counts_sql()
