"""Stream sinks and run control: append to a table, republish a complete
result after every trigger, run until the input is drained.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewell.operators.tables import publish


def batch_version(spark: SparkSession, batch_id: int) -> str:
    """Name of a micro-batch's output: the query's id, which its checkpoint keeps, and the batch number.

    A replayed batch has the same name; a query on a new checkpoint, whose
    numbers start again at 0, does not repeat the names of the old one.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'batch'}-{batch_id:06d}"


def append_to(df: DataFrame, path: str, checkpoint: str, *, query_name: str | None = None,
              processing_time: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch to the Parquet folder ``path`` (exactly once, through the sink's log)."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = _trigger(writer, processing_time, available_now)
    return writer.start()


def publish_each_trigger(df: DataFrame, table: str, root: str, checkpoint: str, *,
                         processing_time: str | None = None, available_now: bool = True,
                         after_publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Complete output mode into a table: replace the table with the whole result after each trigger.

    Spark's file sinks accept only appends, so each micro-batch (which in
    complete mode is the whole aggregate) is published as a new table
    version named by the batch id. A replayed batch finds its version and
    publishes it again without rewriting it; readers never see a half-written
    table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        published = publish(batch, table, root, version=batch_version(df.sparkSession, batch_id))
        if after_publish is not None:
            after_publish(published, batch_id)

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = _trigger(writer, processing_time, available_now)
    return writer.start()


def _trigger(writer, processing_time: str | None, available_now: bool):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def run_once(query: StreamingQuery) -> StreamingQuery:
    """Block until an available-now query has read everything and stopped."""
    query.awaitTermination()
    return query


def observed_total(query: StreamingQuery, observation: str, metric: str) -> int:
    """Sum of a metric observed with ``DataFrame.observe`` over the query's latest 100 micro-batches, which Spark keeps."""
    total = 0
    for p in query.recentProgress:
        metrics = p.get("observedMetrics", {}) if isinstance(p, dict) else (p.observedMetrics or {})
        row = metrics.get(observation)
        if row is not None:
            total += int(row[metric] if not hasattr(row, "asDict") else row.asDict()[metric])
    return total
