"""Streaming jobs: the monthly series, business rollup, current locations, quiet
businesses and dashboard kept current as review and location files land.

Every job reads files with Structured Streaming's file source and keeps its
progress in a checkpoint folder, so a stop and restart neither loses nor
repeats input.
"""

from reviewlens.streaming.locations import business_geo_upsert, read_location_table
from reviewlens.streaming.monthly import monthly_reviews_stream, read_monthly_table
from reviewlens.streaming.quiet import quiet_business_alerts, read_quiet_alerts
from reviewlens.streaming.refresh import current_dashboard, current_reviews, dashboard_incremental_refresh, published_counts
from reviewlens.streaming.rollup import business_rollup_stream, read_business_table
from reviewlens.streaming.sources import geo_stream, review_stream
from reviewlens.sources.versions import VersionedTable

__all__ = [
    "VersionedTable",
    "business_geo_upsert",
    "business_rollup_stream",
    "current_dashboard",
    "current_reviews",
    "dashboard_incremental_refresh",
    "geo_stream",
    "monthly_reviews_stream",
    "published_counts",
    "quiet_business_alerts",
    "read_business_table",
    "read_location_table",
    "read_monthly_table",
    "read_quiet_alerts",
    "review_stream",
]
