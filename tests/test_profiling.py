"""Input checks and profiling on rows built here."""

from datetime import datetime

from pyspark.sql import functions as F

from reviewlens.operators.profiling import review_input_checks, row_digest

SCHEMA = "review_id string, business_id string, review_stars double, date timestamp_ntz, text string"

# Made-up rows; pairs differ only in one awkward way, or not at all.
ROWS = [
    ("r1", "b1", 0.0, datetime(2020, 1, 1, 0, 0, 0, 1), "a"),
    ("r1", "b1", -0.0, datetime(2020, 1, 1, 0, 0, 0, 1), "a"),  # -0.0 groups with 0.0
    ("r1", "b1", 0.0, datetime(2020, 1, 1, 0, 0, 0, 2), "a"),  # differs by a microsecond
    ("r2", None, float("nan"), None, "x"),
    ("r2", None, float("nan"), None, "x"),
    ("r3", "b", None, None, None),
    (None, "r3", None, None, "b"),  # same values moved between columns
    ("r4", "b1", 3.0, None, "A"),
    ("r4", "b1", 3.0, None, "a"),  # case matters
    ("r4", "b1", 3.0, None, "a "),  # trailing space matters
]


def test_digest_groups_exactly_like_all_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    by_columns = sorted(r[-1] for r in df.groupBy(*df.columns).count().collect())
    by_digest = sorted(r[-1] for r in df.groupBy(row_digest(df).alias("d")).count().collect())
    assert by_digest == by_columns == [1, 1, 1, 1, 1, 1, 2, 2]


def test_input_checks_count_every_check(spark):
    current = spark.createDataFrame(ROWS, SCHEMA)
    legacy = spark.createDataFrame(
        [("r1", "b9", 6.0, "", None), ("r5", "b9", 2.0, "2020-01-01 00:00:00", None)],
        "review_id string, business_id string, review_stars double, date string, text string",
    ).withColumn("review_useful", F.lit(1.0))
    got = {(r.table_name, r.check_name): r.rows for r in review_input_checks([("cur", current), ("old", legacy)]).collect()}
    assert got[("cur", "repeated_row")] == 2
    assert got[("cur", "nan_stars")] == 2 and got[("cur", "null_stars")] == 2
    assert got[("cur", "null_review_id")] == 1 and got[("cur", "null_business_id")] == 2
    assert got[("old", "null_date")] == 1 and got[("old", "stars_out_of_range")] == 1
    assert got[("old", "repeated_row")] == 0
    # r1 appears three times in cur and once in old; r2 twice and r4 three times within cur.
    assert got[("cur", "repeated_review_id")] == 8 and got[("old", "repeated_review_id")] == 1
    assert len(got) == 16
