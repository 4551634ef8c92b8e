"""Starting a stream whose micro-batches are handled by a function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch of ``stream``.

    Progress (offsets, files seen, aggregation state) is kept in
    ``checkpoint``, which must be on a file system every executor and the
    Spark driver can reach.  With ``available_now`` the query stops once
    everything delivered so far is handled; otherwise it runs on a
    ``processing_time`` trigger until stopped.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda df, bid: handler(df, bid))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
