"""Ready-made jobs over a review data folder.

Each job takes a ``SparkSession`` and the folder that holds
``reviews_enriched.parquet``, ``reviews_legacy.parquet`` and
``business_geo.parquet`` (see ``TableSet``) and returns a lazy DataFrame.
Jobs that write files also take the folder to write into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import (
    business,
    categories,
    distributions,
    geo,
    market,
    outlook,
    places,
    profiling,
    release,
    reviewers,
    temporal,
)
from reviewlens.plans import dashboard
from reviewlens.plans.storage import materialized, new_run_folder
from reviewlens.sources.parts import read_table
from reviewlens.sources.reviews import load_review_parts as load_parts
from reviewlens.sources.reviews import review_columns
from reviewlens.sources.tables import TableSet
from reviewlens.sources.versions import VersionedTable


def reviews(spark: SparkSession, root: str, keep_order: bool = True) -> DataFrame:
    """All review rows of both exports, aligned.

    ``keep_order`` attaches the hidden input-order key, which only the jobs
    that pick a business's first known values need.
    """
    return TableSet(root).reviews(spark, keep_order)


def load_review_parts(spark: SparkSession, root: str) -> DataFrame:
    return review_columns(reviews(spark, root, keep_order=False))


def review_calendar(spark: SparkSession, root: str) -> DataFrame:
    return temporal.review_calendar(reviews(spark, root, keep_order=False))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dataset_overview(reviews(spark, root, keep_order=False))


def column_audit(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_audit(review_columns(reviews(spark, root, keep_order=False)))


def review_input_checks(spark: SparkSession, root: str) -> DataFrame:
    tables = TableSet(root)
    raw = [
        ("reviews_enriched", read_table(spark, tables.path(tables.enriched))),
        ("reviews_legacy", read_table(spark, tables.path(tables.legacy))),
    ]
    return profiling.review_input_checks(raw)


def business_rollup(spark: SparkSession, root: str) -> DataFrame:
    return business.business_rollup(reviews(spark, root))


def rollup_base(spark: SparkSession, root: str) -> DataFrame:
    """The business rollup, written once for this call and read back.

    Scoring reads the businesses twice, for the rows and for the global bounds.
    Writing the rollup (one row per business, small next to the reviews) keeps
    the pass over all reviews to one.  Each call rolls up the files that are
    there at that time.
    """
    return materialized(business_rollup(spark, root), "businesses")


def business_scores(spark: SparkSession, root: str) -> DataFrame:
    return business.business_scores(rollup_base(spark, root))


def businesses_enriched(spark: SparkSession, root: str) -> DataFrame:
    return business.businesses_enriched(rollup_base(spark, root))


def business_describe(spark: SparkSession, root: str) -> DataFrame:
    # The moments, the distinct values and the per-measure totals all read the
    # business measures; computing them once keeps the review rollup to one pass.
    measures = businesses_enriched(spark, root).select(*profiling.DESCRIBE_MEASURES)
    return profiling.describe(materialized(measures, "measures"))


def business_describe_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_approx(businesses_enriched(spark, root))


def quadrant_counts(spark: SparkSession, root: str) -> DataFrame:
    return distributions.value_counts(businesses_enriched(spark, root), "quadrant", order="count")


def quadrant_points(spark: SparkSession, root: str) -> DataFrame:
    return business.quadrant_points(businesses_enriched(spark, root))


def opportunity_businesses(spark: SparkSession, root: str) -> DataFrame:
    return business.opportunity_businesses(businesses_enriched(spark, root))


def top_opportunity_businesses(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return business.top_opportunity_businesses(businesses_enriched(spark, root), k)


def business_review_velocity(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    return business.review_velocity(reviews(spark, root, keep_order=False), businesses_enriched(spark, root), months)


def business_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return business.attribute_conflicts(reviews(spark, root, keep_order=False))


def business_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    return distributions.value_counts(business_rollup(spark, root), "business_stars", order="value")


def review_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    return distributions.value_counts(reviews(spark, root, keep_order=False), "review_stars", order="value")


def divergence_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return distributions.histogram(business_scores(spark, root), "divergence_score", bins)


def log_review_count_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return distributions.histogram(business_scores(spark, root), "log_review_count", bins)


def category_explode(spark: SparkSession, root: str) -> DataFrame:
    return categories.explode_categories(businesses_enriched(spark, root))


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_stats(category_explode(spark, root))


def category_stats_without_none(spark: SparkSession, root: str) -> DataFrame:
    tokens = categories.explode_categories(businesses_enriched(spark, root), null_label=None)
    return categories.category_stats(tokens)


def category_min_support(spark: SparkSession, root: str, minimum: int = 50) -> DataFrame:
    return categories.with_min_support(category_stats(spark, root), minimum)


def top10_categories_by_stars(spark: SparkSession, root: str) -> DataFrame:
    return categories.top_categories(category_min_support(spark, root), "avg_stars", 10)


def top10_categories_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return categories.top_categories(category_min_support(spark, root), "avg_rc", 10)


def top15_categories_by_stars(spark: SparkSession, root: str) -> DataFrame:
    return categories.top_categories(category_min_support(spark, root), "avg_stars", 15)


def top15_categories_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return categories.top_categories(category_min_support(spark, root), "avg_rc", 15)


def category_quadrant_counts(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_quadrant_counts(businesses_enriched(spark, root))


def category_yearly_reviews(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_yearly_reviews(reviews(spark, root, keep_order=False), business_rollup(spark, root))


def category_monthly_reviews(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_monthly_reviews(reviews(spark, root, keep_order=False), business_rollup(spark, root))


def category_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_star_distribution(reviews(spark, root, keep_order=False), business_rollup(spark, root))


def user_review_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.user_review_summary(reviews(spark, root, keep_order=False))


def review_length_by_stars(spark: SparkSession, root: str) -> DataFrame:
    lengths = profiling.text_lengths(reviews(spark, root, keep_order=False))
    return profiling.review_length_by_stars(materialized(lengths, "text-lengths"))


def business_geo_current(spark: SparkSession, root: str) -> DataFrame:
    return geo.current_locations(TableSet(root).business_geo(spark))


def merged_locations(spark: SparkSession, root: str) -> DataFrame:
    return geo.merge_locations(businesses_enriched(spark, root), business_geo_current(spark, root))


def businesses_geo_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The business extract with current locations, written as CSV and read back."""
    folder = folder or new_run_folder(spark, "geo-merge")
    return dashboard.export_geo_merge_csv(merged_locations(spark, root), folder)


def merged_geo_audit(spark: SparkSession, root: str) -> DataFrame:
    return geo.location_audit(merged_locations(spark, root))


def city_opportunity_summary(spark: SparkSession, root: str) -> DataFrame:
    return geo.city_opportunity_summary(merged_locations(spark, root))


def state_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return geo.state_category_summary(merged_locations(spark, root))


def yearly_reviews(spark: SparkSession, root: str) -> DataFrame:
    return temporal.yearly_reviews(reviews(spark, root, keep_order=False))


def business_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return temporal.business_rating_trend(reviews(spark, root, keep_order=False))


def yearly_period_flag(spark: SparkSession, root: str, first: int = 2020, last: int = 2021) -> DataFrame:
    return temporal.flag_period(yearly_reviews(spark, root), first, last)


def monthly_reviews(spark: SparkSession, root: str) -> DataFrame:
    return temporal.monthly_reviews(reviews(spark, root, keep_order=False))


def reviews_lite(spark: SparkSession, root: str) -> DataFrame:
    return temporal.reviews_lite(reviews(spark, root, keep_order=False))


def export_businesses_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_folder(spark, "export")
    return dashboard.export_businesses_csv(businesses_enriched(spark, root), folder)


def export_monthly_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_folder(spark, "export")
    return dashboard.export_monthly_csv(monthly_reviews(spark, root), folder)


def export_categories_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_folder(spark, "export")
    return dashboard.export_categories_csv(category_min_support(spark, root), folder)


def export_reviews_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_folder(spark, "export")
    return dashboard.export_reviews_csv(reviews_lite(spark, root), folder)


def dashboard_export_run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_folder(spark, "dashboard")
    return dashboard.dashboard_export_run(spark, root, folder)


def reviews_release(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every review once, in its latest version, with consistent business attributes and location.

    Writes the tables ``quarantine`` (rows without a review or business id, every
    copy kept) and ``reviews`` into ``folder``, replacing earlier ones for their
    readers, and returns the released reviews.
    """
    folder = folder or new_run_folder(spark, "release")
    rows = reviews(spark, root)
    released = release.release(rows, rollup_base(spark, root), business_geo_current(spark, root))
    VersionedTable(spark, f"{folder}/quarantine").replace(review_columns(rows.where(~release.has_keys())))
    return VersionedTable(spark, f"{folder}/reviews").replace(released)


def publish_reviews(spark: SparkSession, parts: str, folder: str) -> DataFrame:
    """One uniform review table from part files that differ in columns and number types, replacing the earlier one in ``folder``."""
    return VersionedTable(spark, folder).replace(load_parts(spark, [parts], keep_order=False))


def category_complaint_terms(spark: SparkSession, root: str, minimum: int = 50, top: int = 20) -> DataFrame:
    released = release.release(reviews(spark, root), rollup_base(spark, root))
    needed = released.select("text", "review_stars", "categories")
    return release.complaint_terms(materialized(needed, "released-texts"), minimum, top)


def _market(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The scored businesses with their locations, written once, and the categories with enough businesses."""
    merged = materialized(merged_locations(spark, root), "located")
    return merged, categories.with_min_support(categories.category_stats(categories.explode_categories(merged)))


def city_category_gaps(spark: SparkSession, root: str) -> DataFrame:
    return market.city_category_gaps(*_market(spark, root))


def nearby_competition(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    return market.nearby_competition(materialized(merged_locations(spark, root), "located"), radius_km)


def rating_factors(spark: SparkSession, root: str, penalty: float = 1.0) -> DataFrame:
    return market.rating_factors(*_market(spark, root), penalty)


def _latest(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The given columns of every released review."""
    return release.latest_versions(reviews(spark, root), columns)


def reviews_with_location_then(spark: SparkSession, root: str) -> DataFrame:
    released = _latest(spark, root, "business_id", "date", "review_stars")
    return places.locations_at_review(released, TableSet(root).business_geo(spark))


def adjusted_business_stars(spark: SparkSession, root: str, penalty: float = 5.0) -> DataFrame:
    return reviewers.adjusted_stars(_latest(spark, root, "business_id", "user_id", "review_stars"), penalty)


def businesses_reviewed_together(spark: SparkSession, root: str, minimum: int = 10) -> DataFrame:
    return reviewers.reviewed_together(_latest(spark, root, "business_id", "user_id"), minimum)


def business_trade_areas(spark: SparkSession, root: str, radius_km: float = 1.0, minimum: int = 5) -> DataFrame:
    return places.trade_areas(merged_locations(spark, root), radius_km, minimum)


def write_reviewer_sketches(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The mergeable reviewer counts per city and month, replacing the earlier table in ``folder``."""
    located = _latest(spark, root, "business_id", "user_id", "date").join(business_geo_current(spark, root).select("business_id", "state", "city"), "business_id")
    return VersionedTable(spark, folder).replace(places.reviewer_sketches(located))


def unique_reviewers_by_area(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    sketches = write_reviewer_sketches(spark, root, folder or new_run_folder(spark, "reviewers"))
    return places.reviewers_by_area(sketches)


def business_survival(spark: SparkSession, root: str, quiet_days: int = 365) -> DataFrame:
    return outlook.business_survival(business_rollup(spark, root), reviews(spark, root, keep_order=False), quiet_days)


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return outlook.demand_forecast(_latest(spark, root, "business_id", "date"), business_rollup(spark, root))


def opening_shortlist(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    located, supported = _market(spark, root)
    return outlook.opening_shortlist(market.city_category_gaps(located, supported), located, _latest(spark, root, "business_id", "date"), days)
