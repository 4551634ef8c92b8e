"""Streaming jobs on small files delivered in waves, with a restart between
waves, against the batch operators over the same files."""

import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewlens.operators.business import business_rollup
from reviewlens.operators.geo import current_locations
from reviewlens.operators.temporal import monthly_reviews
from reviewlens.plans import dashboard
from reviewlens.sources.geo import load_business_geo
from reviewlens.sources.reviews import load_review_parts
from reviewlens.sources.sinks import read_csv
from reviewlens.streaming import (
    VersionedTable,
    business_geo_upsert,
    business_rollup_stream,
    current_dashboard,
    current_reviews,
    dashboard_incremental_refresh,
    geo_stream,
    monthly_reviews_stream,
    published_counts,
    read_business_table,
    read_location_table,
    read_monthly_table,
    review_stream,
)

from reviewlens.streaming.refresh import DashboardRefresh

from comparison import assert_same


def _review_file(folder, name, rows):
    # Made-up reviews for the test.
    cols = list(zip(*rows))
    table = pa.table(
        {
            "review_id": list(cols[0]),
            "business_id": list(cols[1]),
            "review_stars": pa.array(cols[2], pa.float64()),
            "date": pa.array(cols[3], pa.timestamp("us")),
            "business_name": list(cols[4]),
            "business_review_count": pa.array(cols[5], pa.int64()),
        }
    )
    pq.write_table(table, folder / name)


WAVES = [
    [
        ("r1", "b1", 4.0, datetime(2020, 1, 3), None, 3),
        ("r2", "b2", float("nan"), datetime(2020, 2, 1), "Two", 8),
    ],
    [
        ("r3", "b1", 2.0, datetime(2019, 12, 31), "One", 3),
        ("r3", "b1", 2.0, datetime(2019, 12, 31), "One", 3),
        ("r4", None, 5.0, datetime(2020, 1, 9), "Nobody", 1),
    ],
    [("r5", "b2", 1.0, None, "Later Two", 9), (None, "b3", 3.0, datetime(2020, 2, 2), None, None)],
]


def _deliver_waves(tmp_path, run):
    """Deliver each wave as one file, then run the job; the job restarts from its checkpoint each time."""
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    for i, rows in enumerate(WAVES):
        _review_file(staged, f"part-{i:03d}.parquet", rows)
        shutil.move(staged / f"part-{i:03d}.parquet", landing / f"part-{i:03d}.parquet")
        run(str(landing))
    return str(landing)


def test_rollup_stream_equals_batch_rollup(spark, tmp_path):
    table, checkpoint = str(tmp_path / "businesses"), str(tmp_path / "checkpoint")

    def run(landing):
        stream = review_stream(spark, [landing], [spark.read.parquet(landing).schema], 1)
        business_rollup_stream(stream, table, checkpoint).awaitTermination()

    landing = _deliver_waves(tmp_path, run)
    batch = business_rollup(load_review_parts(spark, [landing])).collect()
    assert_same(read_business_table(spark, table).collect(), batch)
    one = {r.business_id: r for r in batch}["b1"]
    assert one.business_name == "One" and one.review_count_in_data == 3


def test_monthly_stream_equals_batch_series(spark, tmp_path):
    table, checkpoint = str(tmp_path / "months"), str(tmp_path / "checkpoint")

    def run(landing):
        stream = review_stream(spark, [landing], [spark.read.parquet(landing).schema], 1)
        monthly_reviews_stream(stream, table, checkpoint).awaitTermination()

    landing = _deliver_waves(tmp_path, run)
    batch = monthly_reviews(load_review_parts(spark, [landing])).collect()
    assert_same(read_monthly_table(spark, table).collect(), batch, ordered=True)


def test_refresh_equals_a_full_dashboard_after_a_stop(spark, tmp_path, monkeypatch):
    state, output, checkpoint = (str(tmp_path / n) for n in ("state", "dashboard", "checkpoint"))
    publish = DashboardRefresh.publish
    sizes = []

    def run(landing):
        def refresh():
            stream = review_stream(spark, [landing], [spark.read.parquet(landing).schema], 1)
            dashboard_incremental_refresh(stream, state, output, checkpoint, minimum_support=1).awaitTermination()

        if len(sizes) == 1:
            # The second refresh stops after its reviews are written but before it publishes.
            def stop(*args):
                raise RuntimeError("stopped")

            monkeypatch.setattr(DashboardRefresh, "publish", stop)
            with pytest.raises(StreamingQueryException):
                refresh()
            assert current_reviews(spark, output).count() == sizes[0]
            monkeypatch.setattr(DashboardRefresh, "publish", publish)
        refresh()
        sizes.append(current_reviews(spark, output).count())

    landing = _deliver_waves(tmp_path, run)
    assert sizes == [2, 5, 7]
    full = str(tmp_path / "full")
    counts = dashboard.write_dashboard(load_review_parts(spark, [landing]), full, minimum_support=1)
    assert_same(published_counts(spark, output).collect(), counts.collect())
    for name, schema in (
        (dashboard.BUSINESSES_FILE, dashboard.ENRICHED_SCHEMA),
        (dashboard.MONTHLY_FILE, dashboard.MONTHLY_SCHEMA),
        (dashboard.CATEGORIES_FILE, dashboard.CATEGORIES_SCHEMA),
    ):
        refreshed = read_csv(spark, f"{current_dashboard(spark, output)}/{name}", schema)
        assert_same(refreshed.collect(), read_csv(spark, f"{full}/{name}", schema).collect())
    lite = read_csv(spark, f"{full}/{dashboard.REVIEWS_FILE}", dashboard.REVIEWS_LITE_SCHEMA)
    assert_same(current_reviews(spark, output).collect(), lite.collect())


def _geo_file(folder, name, rows):
    # Made-up location records for the test.
    cols = list(zip(*rows))
    pq.write_table(
        pa.table(
            {
                "business_id": list(cols[0]),
                "city": list(cols[1]),
                "state": list(cols[2]),
                "postal_code": list(cols[3]),
                "latitude": pa.array(cols[4], pa.float64()),
                "longitude": pa.array(cols[5], pa.float64()),
                "updated_at": pa.array(cols[6], pa.timestamp("us")),
            }
        ),
        folder / name,
    )


def test_location_upsert_keeps_the_newest_record(spark, tmp_path):
    landing, staged = tmp_path / "landing", tmp_path / "staged"
    landing.mkdir()
    staged.mkdir()
    table, checkpoint = str(tmp_path / "locations"), str(tmp_path / "checkpoint")
    waves = [
        [("b1", "Old Town", "AZ", "85001", 33.4, -112.0, datetime(2021, 1, 1))],
        [("b1", "New Town", "AZ", "85002", 33.5, -112.1, datetime(2022, 1, 1)),
         ("b2", "Elsewhere", None, None, None, None, datetime(2020, 5, 5))],
        # A late record, older than the stored one, must not win.
        [("b1", "Stale Town", "AZ", "85003", 1.0, 1.0, datetime(2020, 1, 1)),
         ("b2", "Elsewhere", None, None, None, None, datetime(2020, 5, 5))],
    ]
    for i, rows in enumerate(waves):
        _geo_file(staged, f"part-{i:03d}.parquet", rows)
        shutil.move(staged / f"part-{i:03d}.parquet", landing / f"part-{i:03d}.parquet")
        stream = geo_stream(spark, str(landing), spark.read.parquet(str(landing)).schema, 1)
        business_geo_upsert(stream, table, checkpoint).awaitTermination()
    got = {r.business_id: r for r in read_location_table(spark, table).collect()}
    assert got["b1"].city == "New Town" and len(got) == 2
    batch = current_locations(load_business_geo(spark, str(landing))).collect()
    assert_same(read_location_table(spark, table).collect(), batch)


def test_replayed_version_reads_the_same_base(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.write(0, spark.createDataFrame([(1,)], "x int"))
    table.write(1, spark.createDataFrame([(1,), (2,)], "x int"))
    # A replay of batch 1 reads version 0 again, not its own earlier attempt.
    assert sorted(r.x for r in table.read(before=1).collect()) == [1]
    table.write(1, spark.createDataFrame([(1,), (2,)], "x int"))
    assert sorted(r.x for r in table.read().collect()) == [1, 2]
    assert sorted(table.committed()) == [0, 1]
    table.write(2, spark.createDataFrame([(3,)], "x int"))
    table.write(3, spark.createDataFrame([(4,)], "x int"))
    # Only this object's folders of versions below the two newest are removed.
    assert sorted(table.committed()) == [2, 3]
