"""The standard layout of a review data folder: one Parquet path per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.geo import load_business_geo
from reviewlens.sources.reviews import load_review_parts


@dataclass(frozen=True)
class TableSet:
    """Paths of the review exports and the location table inside one folder."""

    root: str
    enriched: str = "reviews_enriched.parquet"
    legacy: str = "reviews_legacy.parquet"
    geo: str = "business_geo.parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def review_exports(self) -> list[str]:
        """Review exports in input order: the current export, then the legacy one."""
        return [self.path(self.enriched), self.path(self.legacy)]

    def reviews(self, spark: SparkSession, keep_order: bool = True) -> DataFrame:
        return load_review_parts(spark, self.review_exports, keep_order)

    def business_geo(self, spark: SparkSession) -> DataFrame:
        return load_business_geo(spark, self.path(self.geo))
