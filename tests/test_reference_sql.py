"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from comparison import assert_same, duck_views
from reviewlens.operators import business, categories, distributions, geo, profiling, temporal
from reviewlens.plans import dashboard, jobs
from reviewlens.sources import reviews

# (job, reference SQL, whether row order is part of the answer)
CASES = {
    "load_review_parts": (jobs.load_review_parts, reviews.LOAD_REVIEW_PARTS_SQL, False),
    "review_calendar": (jobs.review_calendar, temporal.REVIEW_CALENDAR_SQL, False),
    "dataset_overview": (jobs.dataset_overview, profiling.DATASET_OVERVIEW_SQL, False),
    "column_audit": (jobs.column_audit, profiling.COLUMN_AUDIT_SQL, False),
    "review_input_checks": (jobs.review_input_checks, profiling.REVIEW_INPUT_CHECKS_SQL, False),
    "business_rollup": (jobs.business_rollup, business.BUSINESS_ROLLUP_SQL, False),
    "business_scores": (jobs.business_scores, business.BUSINESS_SCORES_SQL, False),
    "businesses_enriched": (jobs.businesses_enriched, business.BUSINESSES_ENRICHED_SQL, False),
    "business_describe": (jobs.business_describe, profiling.BUSINESS_DESCRIBE_SQL, True),
    "quadrant_counts": (jobs.quadrant_counts, distributions.QUADRANT_COUNTS_SQL, False),
    "quadrant_points": (jobs.quadrant_points, business.QUADRANT_POINTS_SQL, False),
    "opportunity_businesses": (jobs.opportunity_businesses, business.OPPORTUNITY_BUSINESSES_SQL, False),
    "top_opportunity_businesses": (jobs.top_opportunity_businesses, business.TOP_OPPORTUNITY_BUSINESSES_SQL, True),
    "business_attribute_conflicts": (jobs.business_attribute_conflicts, business.ATTRIBUTE_CONFLICTS_SQL, False),
    "business_review_velocity": (jobs.business_review_velocity, business.REVIEW_VELOCITY_SQL, False),
    "business_star_distribution": (
        jobs.business_star_distribution,
        distributions.BUSINESS_STAR_DISTRIBUTION_SQL,
        True,
    ),
    "review_star_distribution": (jobs.review_star_distribution, distributions.REVIEW_STAR_DISTRIBUTION_SQL, True),
    "divergence_histogram": (jobs.divergence_histogram, distributions.DIVERGENCE_HISTOGRAM_SQL, True),
    "log_review_count_histogram": (
        jobs.log_review_count_histogram,
        distributions.LOG_REVIEW_COUNT_HISTOGRAM_SQL,
        True,
    ),
    "category_explode": (jobs.category_explode, categories.CATEGORY_EXPLODE_SQL, False),
    "category_stats": (jobs.category_stats, categories.CATEGORY_STATS_SQL, True),
    "category_stats_without_none": (
        jobs.category_stats_without_none,
        categories.CATEGORY_STATS_WITHOUT_NONE_SQL,
        False,
    ),
    "category_min_support": (jobs.category_min_support, categories.CATEGORY_MIN_SUPPORT_SQL, True),
    "top10_categories_by_stars": (jobs.top10_categories_by_stars, categories.TOP10_CATEGORIES_BY_STARS_SQL, True),
    "top10_categories_by_volume": (jobs.top10_categories_by_volume, categories.TOP10_CATEGORIES_BY_VOLUME_SQL, True),
    "top15_categories_by_stars": (jobs.top15_categories_by_stars, categories.TOP15_CATEGORIES_BY_STARS_SQL, True),
    "top15_categories_by_volume": (jobs.top15_categories_by_volume, categories.TOP15_CATEGORIES_BY_VOLUME_SQL, True),
    "category_quadrant_counts": (jobs.category_quadrant_counts, categories.CATEGORY_QUADRANT_COUNTS_SQL, False),
    "category_yearly_reviews": (jobs.category_yearly_reviews, categories.CATEGORY_YEARLY_REVIEWS_SQL, False),
    "category_monthly_reviews": (jobs.category_monthly_reviews, categories.CATEGORY_MONTHLY_REVIEWS_SQL, False),
    "category_star_distribution": (jobs.category_star_distribution, categories.CATEGORY_STAR_DISTRIBUTION_SQL, False),
    "user_review_summary": (jobs.user_review_summary, profiling.USER_REVIEW_SUMMARY_SQL, False),
    "review_length_by_stars": (jobs.review_length_by_stars, profiling.REVIEW_LENGTH_BY_STARS_SQL, True),
    "business_geo_current": (jobs.business_geo_current, geo.BUSINESS_GEO_CURRENT_SQL, False),
    "merged_geo_audit": (jobs.merged_geo_audit, geo.MERGED_GEO_AUDIT_SQL, False),
    "city_opportunity_summary": (jobs.city_opportunity_summary, geo.CITY_OPPORTUNITY_SUMMARY_SQL, False),
    "state_category_summary": (jobs.state_category_summary, geo.STATE_CATEGORY_SUMMARY_SQL, False),
    "yearly_reviews": (jobs.yearly_reviews, temporal.YEARLY_REVIEWS_SQL, True),
    "yearly_period_flag": (jobs.yearly_period_flag, temporal.YEARLY_PERIOD_FLAG_SQL, True),
    "business_rating_trend": (jobs.business_rating_trend, temporal.BUSINESS_RATING_TREND_SQL, False),
    "monthly_reviews": (jobs.monthly_reviews, temporal.MONTHLY_REVIEWS_SQL, True),
    "reviews_lite": (jobs.reviews_lite, temporal.REVIEWS_LITE_SQL, False),
}

# Jobs that write files: (job, reference SQL of the rows they write back).
WRITING_CASES = {
    "businesses_geo_merge": (jobs.businesses_geo_merge, geo.BUSINESSES_GEO_MERGE_SQL),
    "export_businesses_csv": (jobs.export_businesses_csv, business.BUSINESSES_ENRICHED_SQL),
    "export_monthly_csv": (jobs.export_monthly_csv, temporal.MONTHLY_REVIEWS_SQL),
    "export_categories_csv": (jobs.export_categories_csv, categories.CATEGORY_MIN_SUPPORT_SQL),
    "export_reviews_csv": (jobs.export_reviews_csv, temporal.REVIEWS_LITE_SQL),
    "dashboard_export_run": (jobs.dashboard_export_run, dashboard.DASHBOARD_EXPORT_RUN_SQL),
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    job, sql, ordered = CASES[name]
    root = f"{data_dir}/{folder}"
    got = job(spark, root).collect()
    expected = duck_views(root).execute(sql).fetchall()
    assert_same(got, expected, ordered=ordered)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_written_files_match_reference_sql(spark, data_dir, out_dir, folder, name):
    job, sql = WRITING_CASES[name]
    root = f"{data_dir}/{folder}"
    got = job(spark, root, out_dir).collect()
    expected = duck_views(root).execute(sql).fetchall()
    assert_same(got, expected)
