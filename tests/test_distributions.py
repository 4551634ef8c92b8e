"""Quantiles, histograms and frequency tables against brute-force versions on rows built here."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from reviewlens.operators.distributions import exact_quantiles, histogram, value_counts, value_ranges
from reviewlens.operators.profiling import describe, describe_approx

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def _groups(seed=7):
    rng = np.random.default_rng(seed)
    return {
        "ties": rng.integers(0, 5, 3000).astype(float),  # few distinct values, many repeats
        "spread": rng.normal(0, 100, 2500),
        "single": np.array([42.0]),
        "pair": np.array([1.0, 4.0]),
        "hot": np.concatenate([np.full(4000, 3.0), rng.uniform(-1, 7, 500)]),  # one value holds most rows
    }


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_exact_quantiles_match_brute_force(spark, adaptive):
    groups = _groups()
    # The result must not hinge on Spark reusing or re-planning a shuffle.
    for setting in ("spark.sql.adaptive.enabled", "spark.sql.exchange.reuse"):
        spark.conf.set(setting, adaptive)
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    names = [f"q{i}" for i in range(len(PROBS))]
    got = {r.k: r for r in exact_quantiles(df, "k", "v", PROBS, names, "n").collect()}
    for setting in ("spark.sql.adaptive.enabled", "spark.sql.exchange.reuse"):
        spark.conf.unset(setting)
    assert set(got) == set(groups)
    for k, vs in groups.items():
        expected = np.quantile(vs, PROBS, method="linear")
        assert got[k].n == len(vs)
        assert [getattr(got[k], n) for n in names] == pytest.approx(list(expected), rel=1e-12, abs=1e-12)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 1, 2000), [5.0, -4.0, 5.0]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    got = histogram(df, "x", bins=20).collect()
    counts, edges = np.histogram(values, bins=20)
    assert [r.bin for r in got] == list(range(20))
    assert [r.n for r in got] == list(counts)
    assert [r.bin_lo for r in got] == pytest.approx(list(edges[:-1]))
    assert got[-1].bin_hi == 5.0


def test_histogram_of_constant_and_empty_columns(spark):
    const = histogram(spark.createDataFrame([(2.0,)] * 5, "x double"), "x", bins=4).collect()
    assert [r.n for r in const] == [0, 0, 5, 0]
    assert (const[0].bin_lo, const[-1].bin_hi) == (1.5, 2.5)
    empty = histogram(spark.createDataFrame([(None,)], "x double"), "x", bins=4).collect()
    assert [r.n for r in empty] == [0, 0, 0, 0]
    assert (empty[0].bin_lo, empty[-1].bin_hi) == (0.0, 1.0)


def test_one_extreme_value_leaves_the_others_spread(spark):
    """The ranges that the tasks sort stay even, and the quantiles exact."""
    values = spark.range(50_000).select(F.lit("k").alias("k"), (F.col("id") / 50_000).alias("v"))
    values = values.union(spark.createDataFrame([("k", 1e300), ("other", 2.0)], "k string, v double"))
    sizes = [r["count"] for r in value_ranges(values, "k", "v").groupBy("k", "_part").count().collect()]
    assert len(sizes) > 500 and max(sizes) < 500
    got = {r.k: r for r in exact_quantiles(values, "k", "v", [0.0, 0.25, 1.0], ["low", "q", "high"], "n").collect()}
    assert (got["k"].low, got["k"].q, got["k"].high, got["k"].n) == (0.0, 0.25, 1e300, 50_001)
    assert got["other"].q == 2.0


def test_value_counts_orders(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("c",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("b", 2), ("c", 2), ("a", 1)]
    assert [r.v for r in value_counts(df, "v", order="value").collect()] == ["a", "b", "c"]
    with pytest.raises(ValueError):
        value_counts(df, "v", order="size")


def _business_measures(spark, seed=11, n=3000):
    rng = np.random.default_rng(seed)
    rows = [
        (
            float(rng.integers(2, 11) / 2),
            int(rng.integers(0, 500)),
            float(rng.uniform(1, 5)) if i % 17 else None,
            float(rng.uniform(-1, 1)),
        )
        for i in range(n)
    ]
    schema = "business_stars double, business_review_count long, avg_review_stars double, divergence_score double"
    return rows, spark.createDataFrame(rows, schema)


def test_describe_is_exact_and_rounded(spark):
    rows, df = _business_measures(spark)
    got = {r.measure: r for r in describe(df).collect()}
    for i, name in enumerate(("business_stars", "business_review_count", "avg_review_stars", "divergence_score")):
        vs = np.array([r[i] for r in rows if r[i] is not None], dtype=float)
        r = got[name]
        assert r.n == len(vs)
        expected = [vs.mean(), vs.std(ddof=1), vs.min(), *np.quantile(vs, [0.25, 0.5, 0.75]), vs.max()]
        assert [r.mean, r.std, r.min, r.p25, r.p50, r.p75, r.max] == pytest.approx(np.round(expected, 2), abs=1e-9)


def test_describe_of_a_measure_without_values(spark):
    df = spark.createDataFrame([(None, 1, None, None)], "business_stars double, business_review_count long, "
                               "avg_review_stars double, divergence_score double")
    got = {r.measure: r for r in describe(df).collect()}
    assert got["business_stars"].n == 0 and got["business_stars"].mean is None and got["business_stars"].p50 is None
    assert got["business_review_count"].n == 1 and got["business_review_count"].std is None


def test_approximate_quartiles_are_within_the_rank_bound(spark):
    rows, df = _business_measures(spark, seed=5)
    got = {r.measure: r for r in describe_approx(df).collect()}
    for i, name in enumerate(("business_stars", "business_review_count", "avg_review_stars", "divergence_score")):
        vs = np.sort(np.array([r[i] for r in rows if r[i] is not None], dtype=float))
        n = len(vs)
        for q, value in zip((0.25, 0.5, 0.75), (got[name].p25, got[name].p50, got[name].p75)):
            ranks = np.flatnonzero(vs == value)
            assert ranks.size, f"{name} p{q}: {value} is not a value of the measure"
            exact = q * (n - 1)
            assert np.min(np.abs(ranks - exact)) <= 0.01 * n
