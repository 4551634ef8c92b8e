"""Business rollup, scores, quadrants and rankings on rows built here."""

import math
from datetime import datetime

import pytest

from reviewlens.functions.columns import HIGH_HIGH, LOW_HIGH, LOW_LOW, OPPORTUNITY
from reviewlens.operators.business import (
    attribute_conflicts,
    business_rollup,
    businesses_enriched,
    score_businesses,
    top_opportunity_businesses,
)
from reviewlens.operators.categories import category_stats, explode_categories, top_categories, with_min_support

ROLLUP_SCHEMA = (
    "business_id string, business_name string, categories string, business_stars double, "
    "business_review_count long, avg_review_stars double, review_count_in_data long, "
    "date_first timestamp_ntz, date_last timestamp_ntz"
)


def _biz(spark, rows):
    full = [(b, f"name {b}", cats, stars, rc, None, 1, None, None) for b, cats, stars, rc in rows]
    return spark.createDataFrame(full, ROLLUP_SCHEMA)


def test_scores_scale_over_all_businesses(spark):
    rows = [("a", "X", 5.0, 0), ("b", "X", 1.0, 99), ("c", "Y", 3.0, 9), ("d", None, None, None)]
    got = {r.business_id: r for r in score_businesses(_biz(spark, rows)).collect()}
    assert got["a"].stars_norm == 1.0 and got["a"].log_rc_norm == 0.0 and got["a"].divergence_score == 1.0
    assert got["b"].stars_norm == 0.0 and got["b"].log_rc_norm == 1.0
    assert got["c"].log_review_count == pytest.approx(math.log(10))
    assert got["c"].log_rc_norm == pytest.approx(0.5)
    assert got["d"].stars_norm is None and got["d"].divergence_score is None


def test_equal_stars_give_no_scale(spark):
    got = score_businesses(_biz(spark, [("a", None, 4.0, 1), ("b", None, 4.0, 7)])).collect()
    assert all(r.stars_norm is None and r.divergence_score is None for r in got)
    assert sorted(r.log_rc_norm for r in got) == [0.0, 1.0]


def test_quadrants_and_top_opportunities(spark):
    rows = [("a", "X", 5.0, 0), ("b", "X", 1.0, 99), ("c", "Y", 5.0, 99), ("d", "Y", 4.0, 1), ("e", None, None, 5)]
    enriched = businesses_enriched(_biz(spark, rows))
    quad = {r.business_id: r.quadrant for r in enriched.collect()}
    assert quad["a"] == OPPORTUNITY and quad["c"] == HIGH_HIGH and quad["b"] == LOW_HIGH and quad["e"] == LOW_LOW
    top = [r.business_id for r in top_opportunity_businesses(enriched, k=2).collect()]
    assert top == ["a", "d"]


def test_rollup_skips_null_business_and_counts_repeats(spark):
    schema = ("business_id string, review_id string, business_name string, categories string, business_stars double, "
              "business_review_count long, review_stars double, date timestamp_ntz, _input_order long")
    rows = [
        ("b", "r1", None, None, None, None, 4.0, datetime(2020, 1, 1), 3),
        ("b", "r1", "Late", "C", 2.0, 5, 4.0, datetime(2020, 1, 1), 4),
        ("b", "r2", "Early", None, None, 9, None, datetime(2019, 1, 1), 1),
        ("b", None, None, None, None, None, 1.0, None, 2),
        (None, "r3", "Ghost", "Z", 5.0, 1, 5.0, datetime(2021, 1, 1), 0),
    ]
    got = business_rollup(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 1
    b = got[0]
    assert (b.business_name, b.categories, b.business_stars, b.business_review_count) == ("Early", "C", 2.0, 9)
    assert b.avg_review_stars == pytest.approx(3.0)
    assert b.review_count_in_data == 3
    assert (b.date_first, b.date_last) == (datetime(2019, 1, 1), datetime(2020, 1, 1))


def test_categories_rank_with_support_and_ties(spark):
    rows = [(f"b{i}", "Food, Bars" if i % 2 else " Food ", 3.0 + (i % 3), 10 * i) for i in range(12)]
    rows += [("n0", None, 2.0, 1)]
    enriched = businesses_enriched(_biz(spark, rows))
    tokens = explode_categories(enriched)
    stats = {r.cat: r for r in category_stats(tokens).collect()}
    assert stats["Food"].n_negocios == 12 and stats["Bars"].n_negocios == 6 and stats["None"].n_negocios == 1
    assert stats["Food"].avg_stars == pytest.approx(sum(3.0 + (i % 3) for i in range(12)) / 12)
    kept = with_min_support(category_stats(tokens), 6)
    assert sorted(r.cat for r in kept.collect()) == ["Bars", "Food"]
    top = [r.cat for r in top_categories(kept, "avg_rc", 1).collect()]
    assert top == ["Bars"]


def test_attribute_conflicts(spark):
    schema = "business_id string, business_name string, categories string, business_stars double, business_review_count long"
    rows = [("a", "One", "X", 4.0, 1), ("a", "One", "X", 4.0, 2), ("b", "Two", None, 3.0, 5), ("b", None, None, 3.0, 5)]
    got = attribute_conflicts(spark.createDataFrame(rows, schema)).collect()
    assert [(r.business_id, r.names, r.review_count_values) for r in got] == [("a", 1, 2)]


def test_category_monthly_reviews_with_a_hot_business(spark):
    from datetime import date

    from reviewlens.operators.categories import category_monthly_reviews

    reviews_schema = "business_id string, review_id string, review_stars double, date timestamp_ntz"
    hot = [("h", f"r{i}", float(1 + i % 5), datetime(2021, 5, 1 + i % 28)) for i in range(3000)]
    rows = hot + [("c", "x1", None, datetime(2021, 5, 2)), ("c", None, 4.0, datetime(2021, 6, 1)), ("c", "x3", 2.0, None)]
    reviews = spark.createDataFrame(rows, reviews_schema).repartition(8)
    biz = spark.createDataFrame([("h", "Food, Food"), ("c", None)], "business_id string, categories string")
    got = {(r.cat, r.date): (r.reviews, r.avg_stars) for r in category_monthly_reviews(reviews, biz).collect()}
    # "Food" is listed twice for the hot business, so its reviews count twice.
    assert got[("Food", date(2021, 5, 1))] == (6000, pytest.approx(3.0))
    assert got[("None", date(2021, 5, 1))] == (1, None)
    assert got[("None", date(2021, 6, 1))] == (0, 4.0)
    assert len(got) == 3


def test_review_velocity_windows(spark):
    from reviewlens.operators.business import review_velocity

    schema = "business_id string, review_id string, date timestamp_ntz"
    rows = [
        ("a", "r1", datetime(2021, 3, 31)),  # the latest review: the anchor
        ("a", "r2", datetime(2020, 4, 1)),  # recent
        ("a", "r3", datetime(2020, 3, 31)),  # exactly twelve months before: prior
        ("a", "r4", datetime(2019, 3, 31)),  # exactly twenty-four months before: neither
        ("b", "r5", datetime(2019, 6, 1)),  # prior
        ("b", None, datetime(2021, 1, 1)),  # no review id: not counted
        (None, "r6", datetime(2021, 1, 1)),
    ]
    enriched = businesses_enriched(_biz(spark, [("a", "X", 4.0, 3), ("b", "Y", 2.0, 9), ("c", "Z", 3.0, 1)]))
    got = {r.business_id: r for r in review_velocity(spark.createDataFrame(rows, schema), enriched).collect()}
    assert (got["a"].recent_reviews, got["a"].prior_reviews, got["a"].review_change) == (2, 1, 1)
    assert (got["b"].recent_reviews, got["b"].prior_reviews, got["b"].review_change) == (0, 1, -1)
    assert (got["c"].recent_reviews, got["c"].prior_reviews) == (0, 0)
