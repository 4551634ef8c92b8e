"""Where businesses stand in their market: city gaps, nearby competitors and what goes with good ratings.

Every operator takes the scored businesses with their current locations, one
row per business.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_tokens, strip_whitespace

EARTH_KM = 6371.0


def _named_categories() -> Column:
    """The distinct categories of a business, without the empty one and the label of missing lists."""
    tokens = F.array_distinct(category_tokens("categories", None))
    return F.coalesce(F.array_except(tokens, F.array(F.lit(""), F.lit("None"))), F.array().cast("array<string>"))


def city_category_gaps(merged: DataFrame, supported: DataFrame) -> DataFrame:
    """Per city and supported category: businesses there, and how many the city's size would lead one to expect.

    A category is expected in each city at its share of all located businesses.
    Pairs without a business are listed too, as they are the widest gaps, so the
    result has a row per city and category.  ``supported`` holds the categories
    in ``cat``: a vocabulary, not data that grows with the businesses.
    """
    placed = merged.select(
        F.upper(strip_whitespace("state")).alias("state"),
        F.lower(strip_whitespace("city")).alias("city"),
        "business_stars",
        _named_categories().alias("cats"),
    ).where("state != '' and city != ''")
    cats = supported.select("cat").where("cat not in ('', 'None')")
    cities = placed.groupBy("state", "city").agg(F.count(F.lit(1)).alias("city_businesses"))
    found = placed.select("state", "city", "business_stars", F.explode("cats").alias("cat")).join(cats, "cat", "left_semi")
    found = found.groupBy("state", "city", "cat").agg(
        F.count(F.lit(1)).alias("businesses"), F.avg("business_stars").alias("avg_business_stars")
    )
    in_cat = found.groupBy("cat").agg(F.sum("businesses").alias("n"))
    listed = cats.join(in_cat, "cat", "left").select("cat", F.coalesce("n", F.lit(0)).alias("n"))
    # One row: all supported categories, and the number of located businesses.
    shares = listed.agg(F.collect_list(F.struct("cat", "n")).alias("listed")).crossJoin(cities.agg(F.sum("city_businesses").alias("total")))
    pairs = cities.crossJoin(F.broadcast(shares)).select("state", "city", "city_businesses", "total", F.inline("listed"))
    return pairs.join(found, ["state", "city", "cat"], "left").select(
        "state",
        "city",
        "cat",
        "city_businesses",
        F.coalesce("businesses", F.lit(0)).alias("businesses"),
        (F.col("city_businesses") * F.col("n") / F.col("total")).alias("expected_businesses"),
        "avg_business_stars",
    )


def nearby_competition(merged: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Per located business: others within ``radius_km`` that share a category, the nearest one and their mean stars.

    Points are placed in a grid of cubes around the globe whose edge is the
    radius, so only neighbouring cubes are compared, also across the 180th
    meridian and at the poles.  Work grows with the businesses that really are
    near each other.  Both sides of that comparison are shuffled: with a row per
    neighbouring cube they are far larger than Spark estimates, too large to be
    gathered on its driver.
    """
    known = "latitude between -90 and 90 and longitude between -180 and 180 and not (latitude = 0 and longitude = 0)"
    lat, lon = F.radians("latitude"), F.radians("longitude")
    edge = radius_km * (1 + 1e-6) / EARTH_KM
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = [F.floor(value / edge).alias(name) for name, value in axes.items()]
    points = merged.where(known).select("business_id", "business_stars", lat.alias("lat"), lon.alias("lon"), _named_categories().alias("cats"), *cells)

    near = points.where(F.size("cats") > 0)
    for axis in axes:
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    others = points.select(*axes, *[F.col(c).alias(f"other_{c}") for c in ("business_id", "business_stars", "lat", "lon", "cats")])
    half = F.pow(F.sin((F.col("other_lat") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("other_lat") * F.pow(
        F.sin((F.col("other_lon") - F.col("lon")) / 2), 2
    )
    pairs = near.join(others.hint("merge"), list(axes)).where("business_id != other_business_id and arrays_overlap(cats, other_cats)")
    pairs = pairs.withColumn("km", 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).where(F.col("km") <= radius_km)
    found = pairs.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("competitors"), F.min("km").alias("nearest_km"), F.avg("other_business_stars").alias("avg_competitor_stars")
    )
    return points.select("business_id").join(found.hint("merge"), "business_id", "left").fillna(0, ["competitors"])


def rating_factors(merged: DataFrame, supported: DataFrame, penalty: float = 1.0) -> DataFrame:
    """The separate effect of popularity, each supported category and each state on a business's mean review stars.

    A ridge regression with an unpenalised intercept.  Spark sums the products of
    all pairs of features that occur in one business; what reaches the Spark
    driver is one number per pair of features, bounded by the vocabulary of
    categories and states, and the small linear system is solved there.
    """
    rows = merged.where("avg_review_stars is not null and log_rc_norm is not null").select(
        "business_id",
        F.col("avg_review_stars").alias("stars"),
        F.col("log_rc_norm").alias("popularity"),
        F.upper(strip_whitespace("state")).alias("state"),
        F.array_distinct(category_tokens("categories")).alias("cats"),
    )

    def feature(kind: str, name: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.alias("feature"), value.cast("double").alias("x"))

    one, unnamed = F.lit(1.0), F.lit("")
    allowed = F.broadcast(supported.agg(F.collect_set("cat").alias("allowed")))
    features = F.concat(
        F.array(feature("intercept", unnamed, one), feature("popularity", unnamed, F.col("popularity")), feature("stars", unnamed, F.col("stars"))),
        F.transform(F.array_intersect("cats", "allowed"), lambda c: feature("category", c, one)),
        F.when(F.col("state") != "", F.array(feature("state", F.col("state"), one))).otherwise(F.array().cast("array<struct<kind:string,feature:string,x:double>>")),
    )
    held = rows.crossJoin(allowed).select(features.alias("f"))
    pairs = held.select("f", F.explode("f").alias("a")).select("a", F.explode("f").alias("b"))
    sums = pairs.groupBy(F.struct("a.kind", "a.feature").alias("a"), F.struct("b.kind", "b.feature").alias("b")).agg(
        F.sum(F.col("a.x") * F.col("b.x")).alias("s"), F.count(F.lit(1)).alias("n")
    ).collect()

    schema = "kind string, feature string, businesses bigint, coefficient double"
    target = ("stars", "")
    counts = {tuple(r.a): r.n for r in sums if r.a == r.b and tuple(r.a) != target}
    names = sorted(counts)
    at = {name: i for i, name in enumerate(names)}
    products, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in sums:
        a, b = tuple(r.a), tuple(r.b)
        if a in at and b in at:
            products[at[a], at[b]] = r.s
        elif a in at:
            right[at[a]] = r.s
    products += np.diag([0.0 if kind == "intercept" else penalty for kind, _ in names])
    solved = np.linalg.solve(products, right) if names else right
    found = [(*name, counts[name], float(c)) for name, c in zip(names, solved)]
    return merged.sparkSession.createDataFrame(found, schema)
