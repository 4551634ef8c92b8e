"""Releases, complaint terms and market figures on made-up rows, against plain Python."""

import math
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens.operators import market
from reviewlens.plans import jobs

COLUMNS = """business_id string, categories string, business_stars double, avg_review_stars double,
    log_rc_norm double, state string, city string, latitude double, longitude double"""


def _businesses():
    # Made up for the test: crowded points, the 180th meridian, a pole and unknown places.
    draw = random.Random(5)
    places = [(33.45, -112.07), (10.0, 180.0), (10.0, -179.999), (89.9999, 20.0), (89.9999, -150.0), (0.0, 0.0), (None, 5.0), (float("nan"), 5.0)]
    lists = ["Food, Bars", "Bars,Food,Food", "Spas", "None", "", None, "Food"]
    rows = []
    for i in range(160):
        lat, lon = draw.choice(places)
        if lat and lat < 80 and i % 3:
            lat, lon = lat + draw.uniform(-0.01, 0.01), lon
        stars = draw.choice([None, 1.0, 2.5, 5.0])
        mean = None if i % 17 == 0 else draw.uniform(1, 5)
        state, city = draw.choice([("AZ", "Phoenix"), (" az", "PHOENIX "), ("NV", "Reno"), (None, "Reno"), ("", "X"), ("CA", " ")])
        rows.append((f"b{i}", draw.choice(lists), stars, mean, draw.random(), state, city, lat, lon))
    return rows


@pytest.fixture(scope="module")
def businesses(spark):
    return spark.createDataFrame(_businesses(), COLUMNS)


def _tokens(text):
    return [] if text is None else [t.strip() for t in text.split(",")]


def test_nearby_competition_matches_all_pairs(businesses):
    def known(r):
        lat, lon = r[7], r[8]
        return lat is not None and lat == lat and (lat, lon) != (0, 0)

    def km(a, b):
        la, lb = math.radians(a[7]), math.radians(b[7])
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(a[8] - b[8]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    points = [r for r in _businesses() if known(r)]
    got = {r.business_id: r for r in market.nearby_competition(businesses).collect()}
    assert set(got) == {r[0] for r in points}
    for a in points:
        shared = [b for b in points if b[0] != a[0] and (set(_tokens(a[1])) & set(_tokens(b[1])) - {"", "None"}) and km(a, b) <= 1]
        assert got[a[0]].competitors == len(shared)
        if shared:
            assert got[a[0]].nearest_km == pytest.approx(min(km(a, b) for b in shared), abs=1e-6)
        else:
            assert got[a[0]].nearest_km is None and got[a[0]].avg_competitor_stars is None


def test_nearby_competition_gathers_no_table_on_the_driver(spark, small_broadcasts):
    rows = [("a", 4.0, 10.0, 20.0, "Food"), ("b", 3.0, 10.0, 20.0, "Food, Bars"), ("c", 1.0, 10.0, 20.0, "Pets")]
    merged = spark.createDataFrame(rows, "business_id string, business_stars double, latitude double, longitude double, categories string")
    found = market.nearby_competition(merged).collect()
    assert sorted((r.business_id, r.competitors, r.avg_competitor_stars) for r in found) == [("a", 1, 3.0), ("b", 1, 4.0), ("c", 0, None)]


def test_city_category_gaps(spark, businesses):
    supported = spark.createDataFrame([("Food",), ("Spas",), ("None",), ("",), ("Zoo",)], "cat string")
    got = {(r.state, r.city, r.cat): r for r in market.city_category_gaps(businesses, supported).collect()}
    placed = [r for r in _businesses() if r[5] and r[6].strip()]
    cities = defaultdict(list)
    for r in placed:
        cities[r[5].strip().upper(), r[6].strip().lower()].append(r)
    assert set(got) == {(*c, cat) for c in cities for cat in ("Food", "Spas", "Zoo")}
    for (state, city, cat), row in got.items():
        here = [r for r in cities[state, city] if cat in _tokens(r[1])]
        share = sum(cat in _tokens(r[1]) for r in placed) / len(placed)
        assert (row.city_businesses, row.businesses) == (len(cities[state, city]), len(here))
        assert row.expected_businesses == pytest.approx(len(cities[state, city]) * share)


def test_rating_factors_match_least_squares(spark, businesses):
    supported = spark.createDataFrame([("Food",), ("None",), ("",), ("Zoo",)], "cat string")
    got = {(r.kind, r.feature): r for r in market.rating_factors(businesses, supported, penalty=2.0).collect()}
    rows = [r for r in _businesses() if r[3] is not None]
    names = [("intercept", ""), ("popularity", "")] + [("category", c) for c in ("Food", "None", "")] + [("state", s) for s in ("AZ", "NV", "CA")]

    def value(r, kind, name):
        if kind == "category":
            return float(name in (_tokens(r[1]) if r[1] is not None else ["None"]))
        return {"intercept": 1.0, "popularity": r[4]}.get(kind, float((r[5] or "").strip().upper() == name))

    x = np.array([[value(r, *n) for n in names] for r in rows])
    # The penalty as extra rows of an ordinary least squares problem.
    extra = np.sqrt(2.0) * np.eye(len(names))[1:]
    solved = np.linalg.lstsq(np.vstack([x, extra]), np.array([r[3] for r in rows] + [0.0] * len(extra)), rcond=None)[0]
    assert set(got) == set(names)
    for name, c in zip(names, solved):
        assert got[name].coefficient == pytest.approx(c, abs=1e-9)
    assert got["category", "Food"].businesses == int(x[:, 2].sum())
    assert market.rating_factors(businesses.limit(0), supported).count() == 0


def test_release_keeps_the_latest_version_and_replaces_the_earlier_release(spark, data_dir, out_dir):
    root = f"{data_dir}/odd"
    rows = jobs.reviews(spark, root).collect()
    for _ in range(2):
        got = jobs.reviews_release(spark, root, out_dir).collect()
    best = {}
    for r in rows:
        if r.review_id is not None and r.business_id is not None:
            o = r["_input_order"]
            key = (r.date or datetime.min, -o.source, o.file, o.row)
            if r.review_id not in best or key > best[r.review_id][0]:
                best[r.review_id] = (key, r)
    assert sorted(r.review_id for r in got) == sorted(best)
    for r in got:
        kept = best[r.review_id][1]
        assert (r.business_id, r.user_id, r.review_stars, r.date, r.text) == (kept.business_id, kept.user_id, kept.review_stars, kept.date, kept.text)
    held = jobs.VersionedTable(spark, f"{out_dir}/quarantine").read()
    assert held.count() == sum(r.review_id is None or r.business_id is None for r in rows)


def test_published_reviews_unify_parts(spark, tmp_path):
    parts = tmp_path / "parts"
    parts.mkdir()
    pq.write_table(pa.table({"review_id": ["a"], "review_useful": [1.5]}), parts / "one.parquet")
    jobs.publish_reviews(spark, str(parts), str(tmp_path / "out"))
    pq.write_table(pa.table({"review_cool": [7], "review_useful": [2], "review_id": ["b"]}), parts / "two.parquet")
    got = jobs.publish_reviews(spark, str(parts), str(tmp_path / "out")).collect()
    assert sorted((r.review_id, r.review_useful, r.review_cool) for r in got) == [("a", 1.5, None), ("b", 2.0, 7)]
