"""A log of what streams read, written while they run."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

REPORT = {"table_name": "string", "refresh": "int", "query_id": "string", "run_id": "string", "batch_id": "bigint",
          "input_rows": "bigint", "duration_ms": "bigint", "reported_at": "timestamp", "error": "string"}


class StreamLog(StreamingQueryListener):
    """Appends a report to the Parquet table ``path`` whenever a stream has finished a micro-batch.

    It follows the streams whose query name is ``<database>.<table>``, and
    notes with each report the value that ``refresh`` had when the stream
    started. A stream that fails is reported with its error and without a
    batch. Only running streams are held in memory. Use it as a context::

        with StreamLog(spark, path, "bookstore") as log:
            log.refresh = 7
            refresh_bookstore(...)

    Leaving the context waits for the last reports. A log on the same path
    goes on where an earlier one ended; one log at a time may write to it.
    """

    def __init__(self, spark: SparkSession, path: str, database: str):
        self.session, self.path, self.refresh = spark, path, None
        self._prefix = f"{database}."
        self._running: dict[str, tuple[str, int | None]] = {}
        self._changed = threading.Condition()
        self._failure: Exception | None = None

    def __enter__(self) -> StreamLog:
        self.session.streams.addListener(self)
        return self

    def __exit__(self, kind, error, trace) -> None:
        try:
            self.wait()
        finally:
            self.session.streams.removeListener(self)

    def wait(self, seconds: float = 600) -> None:
        """Return once every stream followed has stopped and its reports are in the table."""
        with self._changed:
            if not self._changed.wait_for(lambda: not self._running, seconds):
                raise TimeoutError(f"streams still running: {sorted(name for name, _ in self._running.values())}")
        if self._failure is not None:
            raise RuntimeError(f"a report could not be written to {self.path}") from self._failure

    def onQueryStarted(self, event) -> None:
        if event.name and event.name.startswith(self._prefix):
            with self._changed:
                self._running[str(event.runId)] = (event.name.removeprefix(self._prefix), self.refresh)

    def onQueryProgress(self, event) -> None:
        done = event.progress
        if done.numInputRows:
            self._report(done, batch_id=done.batchId, input_rows=done.numInputRows, duration_ms=done.batchDuration)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            self._report(event, error=event.exception)
        with self._changed:
            self._running.pop(str(event.runId), None)
            self._changed.notify_all()

    def _report(self, event, **values) -> None:
        if str(event.runId) not in self._running:
            return
        name, refresh = self._running[str(event.runId)]
        values |= {"table_name": name, "refresh": refresh, "query_id": str(event.id), "run_id": str(event.runId)}
        columns = [F.lit(values.get(c)).cast(t).alias(c) if c != "reported_at" else F.current_timestamp().alias(c)
                   for c, t in REPORT.items()]
        try:
            self.session.range(1, numPartitions=1).select(*columns).write.mode("append").parquet(self.path)
        except Exception as failure:  # Spark only logs what a listener raises; wait() raises it for the caller
            self._failure = failure


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """One report per finished micro-batch; of one that was repeated after a crash, the first."""
    reports = spark.read.schema(", ".join(f"{c} {t}" for c, t in REPORT.items())).parquet(path).filter("error IS NULL")
    first = F.min_by(F.struct(*REPORT), "reported_at").alias("r")
    return reports.groupBy("query_id", "batch_id").agg(first).select("r.*").drop("error")


def read_failures(spark: SparkSession, path: str) -> DataFrame:
    """The streams that ended with an error."""
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in REPORT.items())).parquet(path).filter("error IS NOT NULL").select(
        "table_name", "refresh", "run_id", "reported_at", "error")


def rows_per_refresh(spark: SparkSession, path: str) -> DataFrame:
    """How many rows each stream read in each refresh, and how long its micro-batches took."""
    return read_reports(spark, path).groupBy("table_name", "refresh").agg(
        F.sum("input_rows").alias("input_rows"), F.sum("duration_ms").alias("duration_ms"))
