"""The current-location table, upserted from a stream of location records.

Each micro-batch is reduced to its latest record per business and merged with
the stored table by the same rule: the record with the later ``updated_at``
wins.  A late record older than the stored one loses, and an exact repeat
leaves the row as it was, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.geo import current_locations
from reviewlens.streaming.runner import start_batches
from reviewlens.sources.versions import VersionedTable


def upsert_locations(table: VersionedTable, batch: DataFrame, batch_id: int) -> str:
    """Merge one batch of location records into the table as version ``batch_id``."""
    stored = table.read(before=batch_id)
    latest = current_locations(batch)
    rows = latest if stored is None else stored.unionByName(latest)
    return table.write(batch_id, current_locations(rows))


def business_geo_upsert(
    records: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start upserting a location-record stream (``geo_stream``) into ``table_root``."""
    table = VersionedTable(records.sparkSession, table_root)
    return start_batches(
        records, lambda df, bid: upsert_locations(table, df, bid), checkpoint, available_now, processing_time
    )


def read_location_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current-location table kept at ``table_root``."""
    return VersionedTable(spark, table_root).read()
