"""Frequency tables, equal-width histograms and exact quantiles.

All three are distributed: frequency tables and histograms are partial
aggregates over the data; exact quantiles rank distinct values across range
partitions rather than gathering a measure into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, order: str = "count") -> DataFrame:
    """Rows per distinct non-null value of ``column``, as ``(column, n)``.

    ``order="count"`` sorts by ``n`` descending (ties by value); ``order="value"``
    sorts by value ascending.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    if order == "count":
        return counts.orderBy(F.desc("n"), F.asc(column))
    if order == "value":
        return counts.orderBy(column)
    raise ValueError(f"order must be 'count' or 'value', not {order!r}")


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the non-null values of ``column``.

    Bins span the least to the greatest value; bin ``i`` holds
    ``bin_lo <= x < bin_hi`` and the last bin also holds the maximum.  A
    constant column is widened by 0.5 on each side and an empty one spans
    [0, 1].  Every bin appears, empty ones with ``n = 0``.  The bounds are one
    aggregate row, broadcast; counting is a partial aggregate per bin.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    raw = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    bounds = raw.select(
        F.when(F.col("mn").isNull(), F.lit(0.0))
        .when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5)
        .otherwise(F.col("mn"))
        .alias("lo"),
        F.when(F.col("mx").isNull(), F.lit(1.0))
        .when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5)
        .otherwise(F.col("mx"))
        .alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * width)

    guess = F.least(
        F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins)).cast("long"),
        F.lit(bins - 1).cast("long"),
    )
    lowered = F.when(F.col("x") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i"))
    binned = (
        values.crossJoin(F.broadcast(bounds))
        .withColumn("_i", guess)
        .withColumn("_i", lowered)
        .withColumn(
            "bin",
            F.when((F.col("_i") < bins - 1) & (F.col("x") >= edge(F.col("_i") + 1)), F.col("_i") + 1).otherwise(
                F.col("_i")
            ),
        )
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(bins).withColumnRenamed("id", "bin").crossJoin(F.broadcast(bounds))
    edges = edges.select(
        "bin",
        edge(F.col("bin")).alias("bin_lo"),
        edge(F.col("bin") + 1).alias("bin_hi"),
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))
        .orderBy("bin")
    )


def value_ranges(values: DataFrame, key: str, value: str, coarse: int = 32) -> DataFrame:
    """Each row with ``_part``: which of ``coarse * coarse`` ranges of its key's values it lies in.

    The ranges hold about equally many rows, however unevenly the values lie:
    their limits are approximate quantiles, a small sketch per key.  They follow
    the order of the values, and equal values share a range.
    """
    count = coarse * coarse
    limits = F.percentile_approx(value, F.lit([i / count for i in range(count)]), F.lit(10 * count))
    limits = values.groupBy(key).agg(limits.alias("_limits"))
    firsts = F.transform(F.sequence(F.lit(0), F.lit(coarse - 1)), lambda i: F.get("_limits", i * coarse))

    def below(among: Column) -> Column:
        return F.size(F.filter(among, lambda limit: limit < F.col(value)))

    ranged = values.join(limits.withColumn("_firsts", firsts), key).withColumn("_coarse", F.greatest(below(F.col("_firsts")), F.lit(1)) - 1)
    fine = below(F.slice("_limits", F.col("_coarse") * coarse + 1, F.lit(coarse)))
    return ranged.withColumn("_part", F.col("_coarse") * coarse + fine).drop("_limits", "_firsts", "_coarse")


def exact_quantiles(
    long: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    count_name: str | None = None,
    times: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``key`` with linear interpolation.

    For ``n`` values the quantile ``q`` sits at rank ``h = q * (n - 1)`` and is
    interpolated between the values at ranks ``floor(h)`` and ``ceil(h)``.
    ``count_name`` adds the number of values.  ``times`` names a column that says
    how often a row's value occurs, for values that are counted already.

    A key's values are never gathered in one task: equal values are counted
    first, each key's values are cut into ranges of about equally many, the
    totals of the ranges give each range its starting rank, and a running count
    within the range completes the rank.  Only the rows at the wanted ranks remain.
    """
    names = list(names or [f"p{int(round(q * 100))}" for q in probs])
    occurs = F.col(times) if times else F.lit(1)
    vals = long.select(key, value, occurs.cast("long").alias("_times")).where(F.col(value).isNotNull())
    distinct = vals.groupBy(key, value).agg(F.sum("_times").alias("_cnt"))
    bounds = distinct.groupBy(key).agg(F.sum("_cnt").alias("_n"))
    ranged = value_ranges(distinct, key, value)

    blocks = ranged.groupBy("_part", key).agg(F.sum("_cnt").alias("_block"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_part", key, F.coalesce(F.sum("_block").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part", key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    located = ranged.withColumn("_start", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
    ranked = located.join(offsets, ["_part", key]).select(
        key,
        value,
        (F.col("_offset") + F.col("_start")).alias("_first"),
        (F.col("_offset") + F.col("_start") + F.col("_cnt") - 1).alias("_last"),
    )

    targets = bounds.select(
        key,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_q"), (F.lit(q) * (F.col("_n") - 1)).alias("_h"))
                    for i, q in enumerate(probs)
                ]
            )
        ).alias("_t"),
    ).select(key, "_n", "_t._q", "_t._h")
    targets = targets.select(
        key,
        "_n",
        "_q",
        "_h",
        F.explode(F.array(F.floor("_h"), F.ceil("_h"))).alias("_r"),
    )
    # One row per key, quantile and bracketing rank: a few rows per key.
    targets = targets.select(F.col(key).alias("_tkey"), "_n", "_q", "_h", "_r")
    hits = ranked.join(
        targets,
        (F.col("_tkey") == F.col(key)) & F.col("_r").between(F.col("_first"), F.col("_last")),
    )
    per_q = hits.groupBy(key, "_n", "_q", "_h").agg(
        F.min(value).alias("_v_lo"),
        F.max(value).alias("_v_hi"),
        F.min("_r").alias("_r_lo"),
    )
    interp = per_q.select(
        key,
        "_n",
        "_q",
        (F.col("_v_lo") + (F.col("_h") - F.col("_r_lo")) * (F.col("_v_hi") - F.col("_v_lo"))).alias("_value"),
    )
    counted = [F.max("_n").alias(count_name)] if count_name else []
    return interp.groupBy(key).agg(
        *counted,
        *[F.max(F.when(F.col("_q") == i, F.col("_value"))).alias(n) for i, n in enumerate(names)]
    )


# Reference SQL (DuckDB) of the frequency tables and histograms, used by the tests.
def _histogram_sql(source: str, column: str, bins: int = 50) -> str:
    return f"""vals AS (SELECT CAST({column} AS DOUBLE) AS x FROM {source} WHERE {column} IS NOT NULL),
hist_raw AS (SELECT min(x) AS mn, max(x) AS mx FROM vals),
hist_bounds AS (
    SELECT CASE WHEN mn IS NULL THEN 0.0 WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
           CASE WHEN mx IS NULL THEN 1.0 WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
    FROM hist_raw
),
edges AS (
    SELECT i AS bin, lo + i * ((hi - lo) / {bins}) AS bin_lo,
           CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}) END AS bin_hi
    FROM range({bins}) AS t(i) CROSS JOIN hist_bounds
)"""


def _histogram_select(bins: int = 50) -> str:
    return f"""SELECT e.bin, e.bin_lo, e.bin_hi, count(v.x) AS n
FROM edges e LEFT JOIN vals v
  ON v.x >= e.bin_lo AND (v.x < e.bin_hi OR (e.bin = {bins - 1} AND v.x <= e.bin_hi))
GROUP BY e.bin, e.bin_lo, e.bin_hi ORDER BY e.bin"""


def _business_sql(select: str, extra: str = "") -> str:
    from reviewlens.operators.business import _with_business

    return _with_business(select, extra)


QUADRANT_COUNTS_SQL = _business_sql("SELECT quadrant, count(*) AS n FROM enriched GROUP BY quadrant ORDER BY n DESC")
BUSINESS_STAR_DISTRIBUTION_SQL = _business_sql(
    "SELECT business_stars, count(*) AS n FROM biz WHERE business_stars IS NOT NULL GROUP BY 1 ORDER BY 1"
)
REVIEW_STAR_DISTRIBUTION_SQL = _business_sql(
    "SELECT review_stars, count(*) AS n FROM reviews WHERE review_stars IS NOT NULL GROUP BY 1 ORDER BY 1"
)
DIVERGENCE_HISTOGRAM_SQL = _business_sql(_histogram_select(), _histogram_sql("enriched", "divergence_score"))
LOG_REVIEW_COUNT_HISTOGRAM_SQL = _business_sql(_histogram_select(), _histogram_sql("enriched", "log_review_count"))
