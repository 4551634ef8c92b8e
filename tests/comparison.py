"""Comparing Spark results with those of DuckDB."""

import math
from datetime import date, datetime


def duck_views(root):
    import duckdb

    con = duckdb.connect()
    for name in ("reviews_enriched", "reviews_legacy", "business_geo"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normalise(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    return value


def rows_of(records, digits=6):
    return [tuple(normalise(v, digits) for v in r) for r in records]


def sort_key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_rows, duck_rows, ordered=False, digits=6):
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
