"""Jobs over the book catalog table read as a stream of appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.streaming.sinks import publish_each_trigger

RUNNING_COUNT_SQL = "SELECT author, count(book_id) AS total_books FROM {view} GROUP BY author"


def running_author_counts(spark: SparkSession, books_table: str, counts_table: str, root: str, checkpoint: str, *,
                          processing_time: str | None = None, available_now: bool = True,
                          audit_path: str | None = None, view: str = "books_stream") -> StreamingQuery:
    """Running count of book ids per author over a table's appends, republished whole each trigger.

    The table is read as a stream and registered as a temporary view, and
    the aggregate is written in SQL over that view. Counts only grow: an
    appended row counts once it is read, repeats included, and nothing is
    retracted. With ``audit_path`` every published result is also kept,
    tagged with its trigger number.
    """
    spark.readStream.table(books_table).createOrReplaceTempView(view)
    counts = spark.sql(RUNNING_COUNT_SQL.format(view=view))

    def audit(published: DataFrame, batch_id: int) -> None:
        published.withColumn("trigger", F.lit(batch_id).cast("int")).write.mode("overwrite").parquet(
            f"{audit_path.rstrip('/')}/batch={batch_id}")

    return publish_each_trigger(counts, counts_table, root, checkpoint, processing_time=processing_time,
                                available_now=available_now, after_publish=audit if audit_path else None)


def sorted_stream_is_refused(spark: SparkSession, view: str = "books_stream") -> bool:
    """Sorting a raw (unaggregated) stream is not supported; True when Spark refuses it."""
    query = None
    try:
        query = spark.sql(f"SELECT * FROM {view} ORDER BY author").writeStream.format("noop").start()
    except Exception as err:
        return "Sorting is not supported" in str(err) or "sort" in str(err).lower()
    finally:
        if query is not None:
            query.stop()
    return False


def read_multiline_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customer records stored as pretty-printed JSON spanning many lines, profile fields exposed.

    Field names are matched exactly, so a key spelled 'First_Name' does not
    fill ``first_name``.
    """
    schema = ("customer_id BIGINT, email STRING, updated TIMESTAMP, "
              "profile STRUCT<first_name: STRING, last_name: STRING, address: STRUCT<country: STRING>>")
    records = spark.read.option("multiLine", "true").schema(schema).json(path)
    return records.select("customer_id", "email", F.col("profile.first_name").alias("first_name"),
                          F.col("profile.last_name").alias("last_name"),
                          F.col("profile.address.country").alias("country"), "updated")
