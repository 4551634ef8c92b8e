"""Loading drifted review exports into one aligned table, on small files built here."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens.operators.business import business_rollup
from reviewlens.sources.reviews import ORDER_COLUMN, REVIEW_COLUMNS, load_review_parts, review_columns

# Made-up review rows for the tests; ids, names and texts are invented.
CURRENT = pa.table(
    {
        "review_id": ["r1", "r2", "r2", None, "r4"],
        "business_id": ["b1", "b1", "b1", "b2", None],
        "user_id": ["u1", "u2", "u2", "u3", "u4"],
        "review_stars": [5.0, float("nan"), float("nan"), 3.0, 1.0],
        "review_useful": pa.array([1, 0, 0, 2, 0], pa.int64()),
        "review_funny": pa.array([0, 0, 0, 1, 0], pa.int64()),
        "review_cool": pa.array([0, 1, 1, 0, 0], pa.int64()),
        "date": pa.array(
            [datetime(2020, 1, 5, 10), datetime(2021, 3, 1), datetime(2021, 3, 1), None, datetime(2019, 7, 7)],
            pa.timestamp("us"),
        ),
        "text": ["fine", "ok", "ok", "meh", "bad"],
        "business_name": [None, "Cafe One", "Cafe One", "Shop Two", "Nobody"],
        "categories": ["Food, Cafes", None, None, "Shopping", "X"],
        "business_stars": [4.0, float("nan"), float("nan"), 3.5, 2.0],
        "business_review_count": pa.array([10, 10, 10, 3, 1], pa.int64()),
    }
)

LEGACY = pa.table(
    {
        "review_id": ["r9", "r10"],
        "business_id": ["b1", "b3"],
        "user_id": ["u9", "u10"],
        "review_stars": [2.0, 4.0],
        "review_useful": [1.0, 0.0],
        "review_funny": [0.0, 3.0],
        "date": ["2012-12-27 11:27:46", ""],
        "business_name": ["Old Name", "Third"],
        "categories": ["Legacy", None],
        "business_stars": [1.0, float("nan")],
        "business_review_count": pa.array([99, 4], pa.int64()),
    }
)


@pytest.fixture
def exports(tmp_path):
    current, legacy = tmp_path / "current", tmp_path / "legacy"
    current.mkdir()
    legacy.mkdir()
    pq.write_table(CURRENT, current / "part-0.parquet")
    pq.write_table(LEGACY, legacy / "part-0.parquet")
    return [str(current), str(legacy)]


def test_columns_align_by_name_and_widen(spark, exports):
    df = review_columns(load_review_parts(spark, exports))
    assert [(f.name, f.dataType) for f in df.schema.fields] == list(REVIEW_COLUMNS)
    rows = {r.review_id: r for r in df.collect() if r.review_id}
    assert rows["r9"].review_useful == 1.0 and rows["r9"].review_cool is None and rows["r9"].text is None
    assert rows["r9"].date == datetime(2012, 12, 27, 11, 27, 46)
    assert rows["r10"].date is None


def test_every_row_is_kept_and_nan_stars_become_null(spark, exports):
    rows = load_review_parts(spark, exports).collect()
    assert len(rows) == CURRENT.num_rows + LEGACY.num_rows
    r2 = [r for r in rows if r.review_id == "r2"]
    assert len(r2) == 2
    assert all(r.review_stars is None and r.business_stars is None for r in r2)
    assert not any(isinstance(r.review_stars, float) and math.isnan(r.review_stars) for r in rows)


def test_malformed_legacy_date_fails_the_job(spark, tmp_path):
    bad = LEGACY.set_column(LEGACY.schema.get_field_index("date"), "date", pa.array(["2012/12/27", ""]))
    folder = tmp_path / "bad"
    folder.mkdir()
    pq.write_table(bad, folder / "part-0.parquet")
    with pytest.raises(Exception, match="malformed review date"):
        load_review_parts(spark, [str(folder)]).collect()


def test_first_values_follow_input_order(spark, exports):
    biz = {r.business_id: r for r in business_rollup(load_review_parts(spark, exports)).collect()}
    assert set(biz) == {"b1", "b2", "b3"}
    b1 = biz["b1"]
    # The first non-null name comes from the current export, ahead of the legacy one.
    assert b1.business_name == "Cafe One"
    assert b1.categories == "Food, Cafes"
    assert b1.business_stars == 4.0
    assert b1.business_review_count == 10
    # NaN stars are skipped: the mean is over 5.0 and 2.0.
    assert b1.avg_review_stars == pytest.approx(3.5)
    assert b1.review_count_in_data == 4
    assert b1.date_first == datetime(2012, 12, 27, 11, 27, 46)
    assert biz["b2"].review_count_in_data == 0
    assert biz["b3"].business_stars is None


def _scan_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_key_is_read_only_when_asked(spark, exports):
    plain = load_review_parts(spark, exports, keep_order=False)
    assert ORDER_COLUMN not in plain.columns
    assert "row_index" not in _scan_plan(plain.select("review_id"))
    assert "row_index" in _scan_plan(load_review_parts(spark, exports))


def test_scan_reads_only_needed_columns(spark, exports):
    df = load_review_parts(spark, exports, keep_order=False).where("business_id = 'b1'").select("review_id")
    plan = _scan_plan(df)
    assert "ReadSchema: struct<review_id:string,business_id:string>" in plan
    assert "EqualTo(business_id,b1)" in plan
    assert sorted(r.review_id for r in df.collect()) == ["r1", "r2", "r2", "r9"]


def test_malformed_date_fails_the_dashboard_before_any_file(spark, tmp_path):
    from reviewlens.plans.dashboard import dashboard_export_run

    root = tmp_path / "tables"
    root.mkdir()
    pq.write_table(CURRENT, root / "reviews_enriched.parquet")
    bad = LEGACY.set_column(LEGACY.schema.get_field_index("date"), "date", pa.array(["27/12/2012 11:27", ""]))
    pq.write_table(bad, root / "reviews_legacy.parquet")
    out = tmp_path / "dashboard"
    with pytest.raises(Exception, match="malformed review date"):
        dashboard_export_run(spark, str(root), str(out))
    assert not out.exists()
