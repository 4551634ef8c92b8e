"""Readers for the review and location tables, and CSV writers for the dashboard extracts."""

from reviewlens.sources.reviews import (
    REVIEW_COLUMNS,
    ORDER_COLUMN,
    align_review_columns,
    align_review_parts,
    load_review_parts,
    parse_review_date,
    read_review_table,
)
from reviewlens.sources.geo import GEO_COLUMNS, load_business_geo
from reviewlens.sources.tables import TableSet
from reviewlens.sources.sinks import read_csv, write_csv

__all__ = [
    "REVIEW_COLUMNS",
    "ORDER_COLUMN",
    "GEO_COLUMNS",
    "TableSet",
    "align_review_columns",
    "align_review_parts",
    "load_review_parts",
    "load_business_geo",
    "parse_review_date",
    "read_csv",
    "read_review_table",
    "write_csv",
]
