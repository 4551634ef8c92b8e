"""Column building blocks on small rows."""

from datetime import date, datetime

from pyspark.sql import functions as F

from reviewlens.functions.columns import (
    HIGH_HIGH,
    LOW_HIGH,
    LOW_LOW,
    OPPORTUNITY,
    PYTHON_WHITESPACE,
    category_tokens,
    month_start,
    quadrant,
    round_half_even,
    strip_whitespace,
)


def test_whitespace_set_is_pythons():
    every = "".join(chr(i) for i in range(0x3001))
    assert set(PYTHON_WHITESPACE) == {ch for ch in every if not ch.strip()}


def test_category_tokens_split_every_comma_and_strip_like_python(spark):
    texts = [" Food,  Cafes ,, Bars ", None, "Solo", ""]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.t for r in df.select(category_tokens("c").alias("t")).collect()]
    assert got == [[p.strip() for p in t.split(",")] if t is not None else ["None"] for t in texts]
    without = df.select(category_tokens("c", null_label=None).alias("t")).collect()
    assert without[1].t is None


def test_strip_matches_python_on_unicode_spaces(spark):
    texts = ["　a b ", "\x1cx\x1f", "  ", "​z"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r.s for r in df.select(strip_whitespace("c").alias("s")).collect()] == [t.strip() for t in texts]


def test_quadrant_threshold_counts_as_high_and_null_as_low(spark):
    rows = [(0.5, 0.5), (0.9, 0.1), (0.1, 0.9), (0.1, 0.1), (None, 0.9), (0.9, None), (None, None)]
    df = spark.createDataFrame(rows, "q double, p double")
    got = [r.k for r in df.select(quadrant("q", "p").alias("k")).collect()]
    assert got == [HIGH_HIGH, OPPORTUNITY, LOW_HIGH, LOW_LOW, LOW_LOW, LOW_LOW, LOW_LOW]


def test_round_half_even_and_month_start(spark):
    df = spark.createDataFrame([(0.125, datetime(2021, 3, 31, 23, 59, 59)), (0.375, datetime(2020, 2, 29, 0, 0))],
                               "x double, t timestamp_ntz")
    got = df.select(round_half_even("x").alias("r"), month_start("t").alias("m")).collect()
    assert [r.r for r in got] == [0.12, 0.38]
    assert [r.m for r in got] == [date(2021, 3, 1), date(2020, 2, 1)]
    assert df.select(round_half_even(F.lit(None).cast("double")).alias("r")).first().r is None
