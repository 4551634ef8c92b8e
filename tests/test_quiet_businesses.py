"""Quiet spells from reviews that arrive in any order, in several batches."""

import itertools
from datetime import datetime
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq

from reviewlens.streaming import quiet_business_alerts, read_quiet_alerts, review_stream
from reviewlens.streaming.quiet import active_days, merge_stretches, quiet_spells

# Made-up reviews for the test: b1 pauses twice, b2 has stopped, b3 pauses for exactly 365 days.
FIRST = [("b1", datetime(2015, 1, 1)), ("b1", datetime(2018, 1, 1)), ("b3", datetime(2017, 1, 1)), (None, datetime(2030, 1, 1))]
SECOND = [("b2", datetime(2016, 5, 5)), ("b3", datetime(2018, 1, 1)), ("b2", None), ("b1", datetime(2018, 1, 1))]
LATE = [("b1", datetime(2016, 6, 1)), ("b1", datetime(2017, 3, 1))]
EXPECTED = {
    ("b1", datetime(2015, 1, 1), datetime(2016, 6, 1)),
    ("b2", datetime(2016, 5, 5), None),
}


def test_order_and_repeats_do_not_matter(spark):
    batches = [spark.createDataFrame(rows, "business_id string, date timestamp_ntz") for rows in (FIRST, SECOND, LATE)]
    for order in itertools.permutations(batches):
        merged = reduce(lambda known, batch: merge_stretches(known.unionByName(active_days(batch))), order, active_days(order[1]))
        found = [tuple(r) for r in quiet_spells(merged).collect()]
        assert len(found) == 2 and set(found) == EXPECTED


def test_late_reviews_correct_alerts_after_a_restart(spark, tmp_path):
    landing = tmp_path / "reviews"
    landing.mkdir()
    found = []
    for i, rows in enumerate((FIRST, SECOND, LATE)):
        ids, dates = zip(*rows)
        pq.write_table(pa.table({"business_id": pa.array(ids, pa.string()), "date": pa.array(dates, pa.timestamp("us"))}), landing / f"{i}.parquet")
        stream = review_stream(spark, [str(landing)])
        quiet_business_alerts(stream, str(tmp_path / "table"), str(tmp_path / "progress")).awaitTermination()
        found.append({tuple(r) for r in read_quiet_alerts(spark, str(tmp_path / "table")).collect()})
    assert found[0] == {("b1", datetime(2015, 1, 1), datetime(2018, 1, 1))}
    assert found[1] == found[0] | {("b2", datetime(2016, 5, 5), None)}
    assert found[2] == EXPECTED
