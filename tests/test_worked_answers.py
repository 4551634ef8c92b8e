"""The jobs on nine made-up reviews, against answers worked out by hand."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comparison import assert_same
from reviewlens.plans import jobs

OPPORTUNITY, LOW_HIGH, HIGH_HIGH, LOW_LOW = (
    "High Q / Low Pop (Oportunidad)",
    "Low Q / High Pop",
    "High Q / High Pop",
    "Low Q / Low Pop",
)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    a, b = ("Food, Bars", 5.0, 0), ("Food,Food,", 1.0, 99)
    rows = [
        ("r1", "A", "u1", 5.0, datetime(2019, 12, 31, 23, 59, 59), "aaaa", None, *a),
        ("r2", "A", None, 4.0, datetime(2020, 1, 1), None, "Alfa", *a),
        ("r3", "A", None, None, datetime(2020, 3, 15, 12), "no stars", "Aaa", *a),
        ("r4", "B", "u1", 1.0, datetime(2020, 3, 31, 12), None, "Beta", *b),
        (None, "B", None, 3.0, datetime(2021, 12, 31, 12), None, "Beta", *b),
        ("r6", "C", None, 3.0, datetime(2022, 1, 1, 12), None, "Gama", None, 3.0, 99),
        ("r7", "D", None, 2.0, None, "été", "Delta", "\tBars ", None, 99),
        ("r8", None, None, 5.0, datetime(2020, 1, 20, 12), "bbbbbbbb", None, None, None, None),
        ("r9", "E", "u1", 2.0, datetime(2020, 1, 5, 12), None, "Eco", "food", 2.0, 0),
    ]
    names = "review_id business_id user_id review_stars date text business_name categories business_stars business_review_count".split()
    pq.write_table(pa.table(dict(zip(names, map(list, zip(*rows))))), folder / "reviews_enriched.parquet")
    pq.write_table(pa.table({"review_id": pa.array([], pa.string())}), folder / "reviews_legacy.parquet")
    day = datetime(2021, 1, 1)
    places = [("A", " Phoenix", "az", 1.0, day), ("B", "phoenix ", "AZ", None, day), ("C", "", "NV", 2.0, day), ("Z", "Reno", "NV", 3.0, day)]
    geo = dict(zip(("business_id", "city", "state", "latitude", "updated_at"), map(list, zip(*places))))
    geo |= {"postal_code": ["1", None, None, "2"], "longitude": geo["latitude"]}
    pq.write_table(pa.table(geo), folder / "business_geo.parquet")
    return str(folder)


ANSWERS = {
    "businesses_enriched": (
        "business_id business_name avg_review_stars review_count_in_data stars_norm log_rc_norm divergence_score quadrant",
        [
            ("A", "Alfa", 4.5, 3, 1.0, 0.0, 1.0, OPPORTUNITY),
            ("B", "Beta", 2.0, 1, 0.0, 1.0, -1.0, LOW_HIGH),
            ("C", "Gama", 3.0, 1, 0.5, 1.0, -0.5, HIGH_HIGH),
            ("D", "Delta", 2.0, 1, None, 1.0, None, LOW_LOW),
            ("E", "Eco", 2.0, 1, 0.25, 0.0, 0.25, LOW_LOW),
        ],
    ),
    "category_stats": (
        "cat n_negocios avg_stars avg_rc avg_divergence",
        [("", 1, 1.0, 99.0, -1.0), ("Bars", 1, 5.0, 49.5, 1.0), ("Food", 3, 7 / 3, 66.0, -1 / 3), ("None", 1, 3.0, 99.0, -0.5), ("food", 1, 2.0, 0.0, 0.25)],
    ),
    "dataset_overview": ("total_reviews unique_businesses date_min date_max", [(9, 5, date(2019, 12, 31), date(2022, 1, 1))]),
    "yearly_reviews": ("year reviews", [(2019, 1), (2020, 5), (2021, 0), (2022, 1)]),
    "monthly_reviews": (
        "date reviews avg_stars",
        [(date(2019, 12, 1), 1, 5.0), (date(2020, 1, 1), 3, 11 / 3), (date(2020, 3, 1), 2, 1.0), (date(2021, 12, 1), 0, 3.0), (date(2022, 1, 1), 1, 3.0)],
    ),
    "category_yearly_reviews": (
        "cat year reviews",
        [("Food", 2019, 1), ("Bars", 2019, 1), ("Food", 2020, 4), ("Bars", 2020, 2), ("", 2020, 1), ("None", 2022, 1), ("food", 2020, 1)],
    ),
    "category_star_distribution": (
        "cat review_stars n",
        [("Food", 5.0, 1), ("Food", 4.0, 1), ("Food", 1.0, 2), ("Food", 3.0, 2), ("Bars", 5.0, 1), ("Bars", 4.0, 1), ("Bars", 2.0, 1)]
        + [("", 1.0, 1), ("", 3.0, 1), ("None", 3.0, 1), ("food", 2.0, 1)],
    ),
    "user_review_summary": (
        "user_id reviews businesses avg_stars_given first_review last_review",
        [("u1", 3, 3, 8 / 3, datetime(2019, 12, 31, 23, 59, 59), datetime(2020, 3, 31, 12))],
    ),
    "review_length_by_stars": ("review_stars reviews p25 p50 p75", [(2.0, 1, 3.0, 3.0, 3.0), (5.0, 2, 5.0, 6.0, 7.0)]),
    "business_rating_trend": (
        "business_id year reviews avg_stars stars_change",
        [("A", 2019, 1, 5.0, None), ("A", 2020, 2, 4.0, -1.0), ("B", 2020, 1, 1.0, None), ("B", 2021, 0, 3.0, 2.0), ("C", 2022, 1, 3.0, None), ("E", 2020, 1, 2.0, None)],
    ),
    "merged_geo_audit": (
        "column_name non_null_rows missing_rows",
        [("city", 3, 2), ("state", 3, 2), ("postal_code", 1, 4), ("latitude", 2, 3), ("longitude", 2, 3)],
    ),
    "city_opportunity_summary": (
        "state city businesses opportunity_businesses avg_divergence avg_business_stars",
        [("AZ", "phoenix", 2, 1, 0.0, 3.0)],
    ),
    "state_category_summary": (
        "state cat businesses opportunity_businesses avg_business_stars avg_divergence",
        [("AZ", "Food", 3, 1, 7 / 3, -1 / 3), ("AZ", "Bars", 1, 1, 5.0, 1.0), ("AZ", "", 1, 0, 1.0, -1.0), ("NV", "None", 1, 0, 3.0, -0.5)],
    ),
}


@pytest.mark.parametrize("name", ANSWERS)
def test_worked_answers(spark, root, name):
    columns, expected = ANSWERS[name]
    assert_same(getattr(jobs, name)(spark, root).select(*columns.split()).collect(), expected)


def test_column_audit(spark, root):
    got = {r.column_name: (r.expected, r.present, r.non_null_rows) for r in jobs.column_audit(spark, root).collect()}
    assert got["review_id"] == (False, True, 8) and got["text"] == (False, True, 4)
    assert got["city"] == (True, False, 0) and got["review_cool"] == (False, True, 0)
