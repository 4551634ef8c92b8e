"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.storage import materialized

LINKS_PER_FILE = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id that it can reach: (id, component) from links (a, b).

    Large-star steps, which hang the larger neighbours of a node on its smallest
    one, alternate with small-star steps for the others until nothing changes.  A
    node's neighbours are never gathered: a step is a minimum per node and a
    join, both of which Spark can spread; it gathers neither side.  Each step turns
    a link into one other link and drops repeated ones, so their number never grows.
    The smallest id of a component is listed with itself.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    edges = materialized(edges, "edges")
    # Few links in as many files as there are shuffle partitions would take longer to write than to compute.
    files = max(edges.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // LINKS_PER_FILE))
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        hung = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        smaller = larger.join(least.hint("merge"), "u").select(hung.alias("u"), F.col("m").alias("v"))
        edges = materialized(smaller.distinct().coalesce(files), "edges")
        now = edges.agg(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            found = edges.union(edges.select("v", "v")).toDF("id", "component")
            return found.groupBy("id").agg(F.min("component").alias("component"))
        before = now
