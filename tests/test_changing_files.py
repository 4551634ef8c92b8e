"""Part files that differ or arrive later, and exports that are run again, on small files built here."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens.plans import jobs
from reviewlens.plans.dashboard import export_monthly_csv
from reviewlens.sources import parts
from reviewlens.sources.reviews import load_review_parts


def part(first, n, **changed):
    """Made-up reviews; ``changed`` replaces columns, or drops those given as None."""
    table = {
        "review_id": [f"r{i}" for i in range(first, first + n)],
        "business_id": [f"b{i % 3}" for i in range(n)],
        "user_id": ["u"] * n,
        "review_stars": [4.0] * n,
        "review_useful": [1] * n,
        "review_funny": [0] * n,
        "review_cool": [2] * n,
        "date": pa.array([datetime(2020, 1, 1)] * n, pa.timestamp("us")),
        "text": ["fine"] * n,
        "business_name": ["x"] * n,
        "categories": ["Food"] * n,
        "business_stars": [4.0] * n,
        "business_review_count": [n] * n,
    } | changed
    return pa.table({k: v for k, v in table.items() if v is not None})


def test_parts_with_other_columns_and_number_types(spark, tmp_path):
    pq.write_table(part(0, 4, review_cool=None), tmp_path / "a.parquet")
    pq.write_table(part(4, 3), tmp_path / "b.parquet")
    assert load_review_parts(spark, [str(tmp_path)]).where("review_cool = 2").count() == 3
    pq.write_table(part(7, 5, review_useful=[1.0] * 5), tmp_path / "c.parquet")
    rows = load_review_parts(spark, [str(tmp_path)])
    assert rows.count() == 12 and rows.where("review_useful = 1.0").count() == 12
    assert rows.where("review_cool = 2").count() == 8


def test_many_parts_are_not_read_one_by_one(spark, tmp_path, monkeypatch):
    """A change of number types among many parts takes a few merges, and equal types are one table again."""
    for i in range(48):
        kind = float if 20 <= i < 37 else int
        pq.write_table(part(i, 1, review_useful=[kind(i)]), tmp_path / f"{i:02}.parquet")
    merges, merge = [], parts._mergeable
    monkeypatch.setattr(parts, "_mergeable", lambda spark, files, paths: merges.append(len(files)) or merge(spark, files, paths))
    tables = parts.read_parts(spark, str(tmp_path))
    assert [t.count() for t in tables] == [20, 17, 11]
    assert len(merges) < 30
    assert load_review_parts(spark, [str(tmp_path)]).selectExpr("sum(review_useful)").first()[0] == sum(range(48))


def test_files_that_land_in_mid_session_are_read(spark, tmp_path):
    for name in ("reviews_enriched.parquet", "reviews_legacy.parquet"):
        (tmp_path / name).mkdir()
        pq.write_table(part(0, 3), tmp_path / name / "a.parquet")
    total = lambda job: sum(r.review_count_in_data for r in job(spark, str(tmp_path)).collect())
    assert total(jobs.businesses_enriched) == total(jobs.business_rollup) == 6
    pq.write_table(part(3, 6), tmp_path / "reviews_enriched.parquet" / "b.parquet")
    assert total(jobs.businesses_enriched) == total(jobs.business_rollup) == 12


def test_a_second_export_replaces_the_first(spark, tmp_path):
    schema = "date date, reviews long, avg_stars double"
    for n in (1, 2):
        rows = [(datetime(2020, m, 1).date(), n, 4.0) for m in (3, 1, 2)]
        read = export_monthly_csv(spark.createDataFrame(rows, schema), str(tmp_path)).collect()
        assert [(r.date.month, r.reviews) for r in read] == [(1, n), (2, n), (3, n)]


def test_impossible_dates_fail_with_ansi_mode_off(spark, tmp_path):
    pq.write_table(part(0, 1, date=["2012-02-30 00:00:00"]), tmp_path / "a.parquet")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="malformed review date"):
            load_review_parts(spark, [str(tmp_path)]).select("date").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
