"""Places, reviewers and the outlook of categories on made-up rows, against plain Python."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import outlook, places
from reviewlens.operators.graphs import connected_components
from reviewlens.plans import jobs
from reviewlens.plans.storage import materialized

GEO = "business_id string, city string, state string, postal_code string, latitude double, longitude double, updated_at timestamp_ntz"


def released_rows(spark, root):
    """The latest version of every review, as dictionaries."""
    best = {}
    for r in jobs.reviews(spark, root).collect():
        if r.review_id is not None and r.business_id is not None:
            o = r["_input_order"]
            key = (r.date or datetime.min, -o.source, o.file, o.row)
            if r.review_id not in best or key > best[r.review_id][0]:
                best[r.review_id] = (key, r)
    return [r for _, r in best.values()]


def test_locations_at_review_follow_the_records(spark):
    day = lambda n: datetime(2020, 1, 1) + timedelta(days=n)
    records = [("a", "old", "AZ", None, 1.0, 2.0, day(10)), ("a", None, "NV", "01", None, 2.0, day(20)), ("b", "x", "CA", "", 0.0, 0.0, day(5))]
    dates = [("r1", "a", day(9)), ("r2", "a", day(10)), ("r3", "a", day(19)), ("r4", "a", day(500)), ("r5", "a", None), ("r6", "b", day(6)), ("r7", "c", day(6))]
    reviews = spark.createDataFrame([(*r, 4.0) for r in dates], "review_id string, business_id string, date timestamp_ntz, review_stars double")
    got = {r.review_id: (r.city, r.state, r.located_since) for r in places.locations_at_review(reviews, spark.createDataFrame(records + records[:1], GEO)).collect()}
    nowhere = (None, None, None)
    first, second = ("old", "AZ", day(10)), (None, "NV", day(20))
    assert got == {"r1": nowhere, "r2": first, "r3": first, "r4": second, "r5": nowhere, "r6": ("x", "CA", day(5)), "r7": nowhere}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_locations_at_review_of_given_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    records = defaultdict(dict)
    for g in spark.read.parquet(f"{root}/business_geo.parquet").collect():
        records[g.business_id][g.updated_at] = g
    expected = {}
    for r in released_rows(spark, root):
        since = max((t for t in records[r.business_id] if r.date and t <= r.date), default=None)
        g = records[r.business_id].get(since)
        expected[r.review_id] = (r.business_id, r.date, r.review_stars, *((g.city, g.state, g.postal_code, g.latitude, g.longitude) if g else [None] * 5), since)
    assert {r.review_id: tuple(r)[1:] for r in jobs.reviews_with_location_then(spark, root).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_businesses_reviewed_together(spark, data_dir, folder):
    root, minimum = f"{data_dir}/{folder}", 4
    seen = defaultdict(set)
    for r in released_rows(spark, root):
        if r.user_id is not None:
            seen[r.business_id].add(r.user_id)
    everyone, expected = len(set().union(*seen.values())), {}
    for a in seen:
        for b in seen:
            shared, chance = len(seen[a] & seen[b]), len(seen[a]) * len(seen[b]) / everyone
            if a < b and shared >= minimum and shared >= chance + 3 * math.sqrt(chance):
                expected[a, b] = (shared, len(seen[a]), len(seen[b]), pytest.approx(chance))
    got = jobs.businesses_reviewed_together(spark, root, minimum).collect()
    assert expected and {(r.business_a, r.business_b): tuple(r)[2:] for r in got} == expected
    assert len(got) == len(expected)


def test_components_of_a_long_chain(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(60)] + [("x", "y"), ("y", "x"), ("z", "z")]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"{i:03}": "000" for i in range(61)} | {"x": "x", "y": "x"}


def test_few_links_are_written_in_few_files(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = connected_components(spark.range(1000).selectExpr("id as a", "id % 10 as b"))
        assert len(found.inputFiles()) <= spark.sparkContext.defaultParallelism
        assert {(r.id, r.component) for r in found.collect()} == {(i, i % 10) for i in range(1000)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_trade_areas_match_all_pairs(spark):
    # Made up: dense and sparse spots, shared points, the 180th meridian, a pole and unknown places.
    draw = random.Random(9)
    spots = [(40.0, -100.0, 0.03), (40.0, -99.95, 0.02), (10.0, 180.0, 0.01), (89.999, 0.0, 0.001), (5.0, 5.0, 0.0)]
    rows = [("zero", 0.0, 0.0), ("none", None, 1.0), ("nan", float("nan"), 1.0)]
    for i in range(260):
        lat, lon, spread = draw.choice(spots)
        lat, lon = min(lat + draw.uniform(-spread, spread), 90.0), lon + draw.uniform(-spread, spread)
        rows.append((f"b{draw.random()}", lat, lon - 360 if lon > 180 else lon))
    merged = spark.createDataFrame(rows, "business_id string, latitude double, longitude double")
    got = {r.business_id: (r.area, r.central, r.area_businesses) for r in places.trade_areas(merged).collect()}

    known = {b: (math.radians(lat), math.radians(lon)) for b, lat, lon in rows[3:]}

    def km(a, b):
        h = math.sin((a[0] - b[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))

    near = {a: sorted((km(known[a], known[b]), b) for b in known if km(known[a], known[b]) <= 1) for a in known}
    central = {a for a in known if len(near[a]) >= 5}
    area = {}
    for a in sorted(central):
        todo = [] if a in area else [a]
        while todo:
            b = todo.pop()
            if b not in area:
                area[b] = a
                todo += [c for _, c in near[b] if c in central]
    for a in set(known) - central:
        area[a] = next((area[b] for _, b in near[a] if b in central), None)
    sizes = Counter(area.values())
    assert len(sizes) > 3 and None in sizes
    assert got == {a: (area[a], a in central, sizes[area[a]] if area[a] else None) for a in known}


def test_trade_areas_gather_no_table_on_the_driver(spark, small_broadcasts):
    rows = [(f"b{i}", 10.0 + i * 1e-3, 20.0) for i in range(12)]
    areas = places.trade_areas(spark.createDataFrame(rows, "business_id string, latitude double, longitude double"))
    assert {r.area for r in areas.collect()} == {"b0"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unique_reviewers_by_area(spark, data_dir, out_dir, folder):
    root = f"{data_dir}/{folder}"
    where = {}
    for g in jobs.business_geo_current(spark, root).collect():
        where[g.business_id] = ((g.state or "").strip().upper(), (g.city or "").strip().lower())
    seen = defaultdict(set)
    for r in released_rows(spark, root):
        state, city = where.get(r.business_id, ("", ""))
        if r.user_id is not None and r.date and state and city:
            for place in ((state, city), (state, ""), ("", "")):
                seen[place, r.date.year * 12 + r.date.month - 1].add(r.user_id)
    got = {((r.state, r.city), r.month.year * 12 + r.month.month - 1): r.reviewers for r in jobs.unique_reviewers_by_area(spark, root, out_dir).collect()}
    assert set(got) == set(seen)
    for (place, month), n in got.items():
        true = len(set().union(*[seen.get((place, m), set()) for m in range(month - 11, month + 1)]))
        assert n == pytest.approx(true, rel=0.05)
    # The written table alone answers for any mix of places and months.
    sketches = jobs.VersionedTable(spark, out_dir).read()
    total = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers"))).first()[0]
    assert total == pytest.approx(len(set().union(*seen.values())), rel=0.05)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_business_survival(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    end = jobs.reviews(spark, root).agg(F.max("date")).first()[0] - timedelta(days=365)
    lives = defaultdict(list)
    for b in jobs.business_rollup(spark, root).collect():
        if b.date_first and b.date_first < end:
            for cat in {t.strip() for t in (b.categories or "").split(",")} - {"", "None"}:
                lives[cat].append(((min(b.date_last, end) - b.date_first).days, b.date_last < end))
    expected = {}
    for cat, own in lives.items():
        left, ages = 1.0, sorted({age for age, _ in own})
        for years in range(max(ages) // 365 + 1):
            left = 1.0
            for age in [a for a in ages if a <= 365 * years]:
                left *= 1 - sum(c for a, c in own if a == age) / sum(a >= age for a, _ in own)
            expected[cat, years] = (sum(a >= 365 * years for a, _ in own), pytest.approx(left))
    got = jobs.business_survival(spark, root).collect()
    assert {(r.cat, r.years): (r.businesses, r.survival) for r in got} == expected


def test_demand_forecast(spark):
    draw = random.Random(2)
    month = lambda n: datetime(2015 + n // 12, n % 12 + 1, 1)
    rows = [("b1", month(n)) for n in range(5, 70) for _ in range(3 + n // 10 + 4 * (n % 12 == 6) + draw.randrange(3))]
    rows += [("b2", month(64)), ("b2", month(64)), ("b1", None), ("b1", datetime(2020, 11, 15))]
    businesses = spark.createDataFrame([("b1", "Food, Bars,Food,"), ("b2", "Spas"), ("b3", None)], "business_id string, categories string")
    reviews = spark.createDataFrame(rows, "business_id string, date timestamp_ntz")
    got = {r.cat: r for r in outlook.demand_forecast(reviews, businesses).collect()}
    assert set(got) == {"Food", "Bars", "Spas"} and got["Food"][1:] == got["Bars"][1:]

    def forecast(upto):
        """Ordinary least squares, with weights and penalties as factors and extra rows."""
        n = Counter(d.year * 12 + d.month - 1 - 2015 * 12 for b, d in rows if b == "b1" and d)
        row = lambda m: [1.0, m, *[float(m % 12 == k) for k in range(12)]]
        w = [math.sqrt(0.9 ** (upto - m)) for m in range(5, upto + 1)]
        x = np.array([[w_ * v for v in row(m)] for w_, m in zip(w, range(5, upto + 1))] + np.eye(14)[1:].tolist())
        y = np.array([w_ * n[m] for w_, m in zip(w, range(5, upto + 1))] + [0.0] * 13)
        solved = np.linalg.lstsq(x, y, rcond=None)[0]
        return sum(max(0.0, float(np.dot(row(m), solved))) for m in range(upto + 1, upto + 13))

    # The last date is in the middle of November 2020, so October (month 69) is the last whole month.
    reviews = sum(1 for b, d in rows if b == "b1" and d and datetime(2019, 11, 1) <= d < datetime(2020, 11, 1))
    food = got["Food"]
    assert (food.reviews, food.next_reviews, food.expected_reviews) == (reviews, pytest.approx(forecast(69)), pytest.approx(forecast(57)))
    assert food.error == pytest.approx(abs(forecast(57) - reviews) / reviews)
    assert (got["Spas"].reviews, got["Spas"].expected_reviews, got["Spas"].error) == (2, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_opening_shortlist(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    gaps = [r for r in jobs.city_category_gaps(spark, root).collect() if r.businesses and r.avg_business_stars is not None]
    released = released_rows(spark, root)
    end = max(r.date for r in released if r.date) - timedelta(days=365)
    recent = Counter(r.business_id for r in released if r.date and r.date > end)
    demand = Counter()
    for b in jobs.merged_locations(spark, root).collect():
        for cat in {t.strip() for t in (b.categories or "").split(",")}:
            demand[(b.state or "").strip().upper(), (b.city or "").strip().lower(), cat] += recent[b.business_id]
    measures = {}
    for r in gaps:
        key = (r.state, r.city, r.cat)
        value = (round(r.expected_businesses - r.businesses, 6), round(demand[key] / r.businesses, 6), -round(r.avg_business_stars, 6))
        if value[0] > 0:
            measures[key] = value
    beaten = lambda v: any(all(x >= y for x, y in zip(w, v)) and w != v for w in measures.values())
    expected = {k: v for k, v in measures.items() if not beaten(v)}
    got = jobs.opening_shortlist(spark, root).collect()
    assert {(r.state, r.city, r.cat): (round(r.shortage, 6), round(r.reviews_per_business, 6), -round(r.avg_business_stars, 6)) for r in got} == expected
