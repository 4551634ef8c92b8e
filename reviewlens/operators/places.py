"""Reviews and businesses by place: locations at the time of a review, shopping areas, and local reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import month_start, strip_whitespace
from reviewlens.operators.geo import LOCATION_COLUMNS
from reviewlens.operators.graphs import connected_components
from reviewlens.operators.market import EARTH_KM
from reviewlens.plans.storage import materialized


def locations_at_review(released: DataFrame, geo: DataFrame) -> DataFrame:
    """Each review with the location that its business had on that day.

    A location record holds from its ``updated_at`` until the next one of the
    business.  As these spans don't overlap, a review meets one of them at most,
    and Spark can split a business with very many reviews over several tasks.
    Reviews without a date or before the first record keep null places.
    """
    records = geo.groupBy("business_id", "updated_at").agg(F.max(F.struct(*LOCATION_COLUMNS)).alias("place"))
    following = F.lead("updated_at").over(Window.partitionBy("business_id").orderBy("updated_at"))
    spans = records.select(F.col("business_id").alias("_id"), F.col("updated_at").alias("located_since"), "place", following.alias("_until"))
    valid = (F.col("date") >= F.col("located_since")) & (F.col("_until").isNull() | (F.col("date") < F.col("_until")))
    joined = released.join(spans, (F.col("business_id") == F.col("_id")) & valid, "left")
    places = [F.col(f"place.{c}").alias(c) for c in LOCATION_COLUMNS]
    return joined.select("review_id", "business_id", "date", "review_stars", *places, "located_since")


def _cubes(radius_km: float) -> dict[str, Column]:
    """The cube around the globe, with the radius as its edge, that a point lies in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    edge = radius_km * (1 + 1e-6) / EARTH_KM
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {name: F.floor(value / edge) for name, value in axes.items()}


def _km(a: str, b: str) -> Column:
    """Great-circle distance between two points, each a column with lat and lon in radians."""
    north, east = F.col(f"{b}.lat") - F.col(f"{a}.lat"), F.col(f"{b}.lon") - F.col(f"{a}.lon")
    half = F.pow(F.sin(north / 2), 2) + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def trade_areas(merged: DataFrame, radius_km: float = 1.0, minimum: int = 5) -> DataFrame:
    """Groups of businesses packed closely together, whatever city they belong to.

    A business with ``minimum`` businesses within ``radius_km``, itself included,
    is central.  Central businesses within the radius of each other share an
    area, and others within the radius of a central one join the nearest one's
    area without linking areas.  The area is named by its smallest central id.

    Businesses at one point are counted as one place with a weight, so a shared
    coordinate of very many businesses costs no more than one.  Only places in
    neighbouring cubes around the globe are compared, also across the 180th
    meridian.  All joins are shuffled: their tables grow with the businesses and
    are larger than Spark estimates, so none is gathered on its driver.
    """
    known = "latitude between -90 and 90 and longitude between -180 and 180 and not (latitude = 0 and longitude = 0)"
    located = merged.where(known).select("business_id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))
    located = materialized(located, "located-businesses")
    points = located.groupBy("latitude", "longitude").agg(F.min("business_id").alias("id"), F.count(F.lit(1)).alias("n"))
    cubes = _cubes(radius_km)
    radians = F.struct(F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    placed = points.select("id", "n", radians.alias("at"), *[c.alias(axis) for axis, c in cubes.items()])
    near = placed.select(F.col("id").alias("a"), F.col("at").alias("at_a"), *cubes)
    for axis in cubes:
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    others = placed.select(F.col("id").alias("b"), F.col("at").alias("at_b"), "n", *cubes)
    pairs = near.join(others.hint("merge"), list(cubes)).withColumn("km", F.when(F.col("a") == F.col("b"), 0.0).otherwise(_km("at_a", "at_b")))
    pairs = materialized(pairs.where(F.col("km") <= radius_km).select("a", "b", "km", "n"), "near-places")

    central = pairs.groupBy("a").agg(F.sum("n").alias("near")).where(F.col("near") >= minimum).select(F.col("a").alias("b"))
    central = materialized(central, "central-places")
    reached = pairs.join(central.hint("merge"), "b")  # places within the radius of a central one
    linked = reached.join(central.select(F.col("b").alias("a")).hint("merge"), "a", "left_semi")
    joined = connected_components(linked.select("a", "b")).withColumnRenamed("id", "b")
    nearest = reached.groupBy("a").agg(F.min_by("b", F.struct("km", "b")).alias("b"))
    areas = nearest.join(joined.hint("merge"), "b", "left").select(F.col("a").alias("id"), F.coalesce("component", "b").alias("area"))
    areas = areas.join(central.select(F.col("b").alias("id"), F.lit(True).alias("central")).hint("merge"), "id", "left")
    sizes = points.select("id", "n").join(areas.hint("merge"), "id").groupBy("area").agg(F.sum("n").alias("area_businesses"))
    found = points.select("id", "latitude", "longitude").join(areas.join(sizes.hint("merge"), "area").hint("merge"), "id", "left").drop("id")
    return located.join(found.hint("merge"), ["latitude", "longitude"]).select(
        "business_id", "area", F.coalesce("central", F.lit(False)).alias("central"), "area_businesses"
    )


def reviewer_sketches(located: DataFrame, precision: int = 14) -> DataFrame:
    """Per city and month, a sketch of who reviewed there: (state, city, month, reviewers).

    Sketches can be merged, so the different reviewers of any mix of cities and
    months can be counted from this table alone (``hll_union_agg``, then
    ``hll_sketch_estimate``).  At precision 14 an estimate is off by 0.8 percent
    on average, and small numbers are exact.
    """
    rows = located.where("user_id is not null and date is not null").select(
        F.upper(strip_whitespace("state")).alias("state"), F.lower(strip_whitespace("city")).alias("city"), month_start("date").alias("month"), "user_id"
    )
    rows = rows.where("state != '' and city != ''")
    return rows.groupBy("state", "city", "month").agg(F.hll_sketch_agg("user_id", F.lit(precision)).alias("reviewers"))


def reviewers_by_area(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Different reviewers of the last ``months`` months per city, per state (city '') and overall (both '').

    A row for each month in which the place has a review.
    """
    nowhere = F.lit("")
    places = F.array(
        F.struct("state", "city"), F.struct("state", nowhere.alias("city")), F.struct(nowhere.alias("state"), nowhere.alias("city"))
    )
    # A month of a city counts for the months that follow; the state and overall sketches are merged first.
    merged = sketches.select(F.explode(places).alias("place"), "month", "reviewers").groupBy("place", "month").agg(F.hll_union_agg("reviewers").alias("reviewers"))
    later = merged.select("place", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("after"), "month", "reviewers")
    later = later.select("place", F.add_months("month", F.col("after")).alias("month"), "reviewers", (F.col("after") == 0).alias("own"))
    totals = later.groupBy("place", "month").agg(F.hll_union_agg("reviewers").alias("reviewers"), F.bool_or("own").alias("own")).where("own")
    return totals.select("place.state", "place.city", "month", F.hll_sketch_estimate("reviewers").cast("double").alias("reviewers"))
