"""Book jobs: the change feed of the catalog applied to current state, its
history, and the gold counts per author.

The change feed (``book_changes``) carries ``book_id``, the new values
(``title``, ``author``, ``category``, ``price``), ``row_status`` (INSERT,
UPDATE or DELETE), ``row_time`` (the sequence) and ``batch_no`` (the landing
file it arrived in). Arrival order never matters: ``row_time`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.time import utc_timestamp
from tidewell.operators import cdc
from tidewell.operators.tables import publish
from tidewell.session import run_database, workspace
from tidewell.sources.tables import read_table

KEY = "book_id"
SEQUENCE = "row_time"
PAYLOAD = ["title", "author", "category", "price"]
# Columns of the feed that are not part of a book's row.
FEED_ONLY = ["row_status", "batch_no"]


def is_delete() -> Column:
    """A change event deletes its book when ``row_status`` is exactly 'DELETE'."""
    return F.col("row_status") == F.lit("DELETE")


def current_books(changes: DataFrame, truncate_when: Column | None = None) -> DataFrame:
    """Current state of the books (type 1): one row per book not deleted."""
    return cdc.apply_changes(changes, KEY, SEQUENCE, delete_when=is_delete(),
                             truncate_when=truncate_when, except_columns=FEED_ONLY)


def book_history(changes: DataFrame) -> DataFrame:
    """Every version of every book with ``__START_AT`` and ``__END_AT`` (type 2)."""
    return cdc.scd2_history(changes, KEY, SEQUENCE, delete_when=is_delete(), except_columns=FEED_ONLY)


def author_counts(books: DataFrame) -> DataFrame:
    """Gold: current books per author (NULL author is its own row), stamped with the refresh time."""
    return (books.groupBy("author").agg(F.count(F.lit(1)).alias("books_count"))
            .withColumn("updated_time", F.current_timestamp()))


def refresh_author_counts(books: DataFrame, table: str, root: str) -> DataFrame:
    """Recompute the per-author counts in full and replace the gold table."""
    return publish(author_counts(books), table, root)


def utc(text: str) -> Column:
    """A UTC timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text, whatever the session time zone."""
    return utc_timestamp(text)


# ---------------------------------------------------------------- queries


def books_silver(spark: SparkSession, root: str) -> DataFrame:
    """Current books from the whole change feed of the data folder ``root``."""
    return current_books(read_table(spark, root, "book_changes"))


def author_counts_state(spark: SparkSession, root: str) -> DataFrame:
    """Gold table of current books per author, published as a table and read back."""
    ws = workspace(spark, "author-counts")
    db = run_database(spark, ws, "gold")
    return refresh_author_counts(books_silver(spark, root), f"{db}.author_counts_state", ws)


def books_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Full version history of every book."""
    return book_history(read_table(spark, root, "book_changes"))


def books_as_of(spark: SparkSession, root: str, point: str = "2026-04-01 00:00:00") -> DataFrame:
    """The books as they stood at ``point`` (UTC) in the change sequence."""
    return cdc.as_of(books_scd2_history(spark, root), utc(point))


def books_history_retention(spark: SparkSession, root: str, now: str = "2026-06-01 00:00:00",
                            retention_hours: int = 168) -> DataFrame:
    """Rewrite the history table without versions closed before ``now - retention``."""
    ws = workspace(spark, "books-history")
    db = run_database(spark, ws, "history")
    history = publish(books_scd2_history(spark, root), f"{db}.books_history", ws)
    kept = cdc.retention_purge(history, utc(now), retention_hours)
    return publish(kept, f"{db}.books_history", ws)


def books_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: events, deletes, exact repeats and late events.

    A repeat equals an earlier row in every column but ``batch_no``; a late
    event has a ``row_time`` below the greatest ``row_time`` its book had in
    earlier files. Both are computed from aggregates (copies per row and
    file, greatest time per book and file) so that a hot book or a row
    delivered many times is combined before any shuffle.
    """
    changes = read_table(spark, root, "book_changes")
    content = [c for c in changes.columns if c != "batch_no"]

    copies = changes.groupBy(*content, "batch_no").agg(F.count(F.lit(1)).alias("n"))
    first_batch = F.min("batch_no").over(Window.partitionBy(*content))
    repeats = (copies.withColumn("first_batch", first_batch)
               .groupBy("batch_no")
               .agg(F.sum(F.when(F.col("batch_no") == F.col("first_batch"), F.col("n") - 1)
                          .otherwise(F.col("n"))).alias("repeats")))

    per_file = changes.groupBy(KEY, "batch_no").agg(F.max(SEQUENCE).alias("file_max"))
    earlier = Window.partitionBy(KEY).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_file.withColumn("seen_max", F.max("file_max").over(earlier)).select(KEY, "batch_no", "seen_max")
    flagged = changes.join(seen, [KEY, "batch_no"], "left")
    per_batch = flagged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_delete()).alias("deletes"),
        F.count_if(F.col(SEQUENCE) < F.col("seen_max")).alias("late"),
    )
    return (per_batch.join(repeats, "batch_no", "left")
            .select("batch_no", "events", "deletes", F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
                    "late"))


def author_counts_per_refresh(spark: SparkSession, root: str, refreshes: int = 10) -> DataFrame:
    """Per-author counts as they stood after each refresh (one refresh per ``batch_no``).

    Rather than re-running the feed once per refresh, each book's winning
    event is found per file, a running maximum over files gives its state
    after every refresh, and that state counts for every refresh until the
    book's next change. At least ``refreshes`` refreshes are reported, also
    when the last of them brought no changes. The running window holds at most one row per file
    for a book, however hot the book is.
    """
    changes = read_table(spark, root, "book_changes")
    event = F.struct(F.col(SEQUENCE), is_delete().alias("deleted"), *[F.col(c) for c in PAYLOAD])
    per_file = changes.groupBy(KEY, "batch_no").agg(F.max(event).alias("ev"))
    w = Window.partitionBy(KEY).orderBy("batch_no")
    running = (per_file
               .withColumn("state", F.max("ev").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("until", F.lead("batch_no").over(w)))
    last_refresh = F.greatest(changes.agg(F.max("batch_no")).scalar(), F.lit(refreshes - 1))
    span = F.sequence(F.col("batch_no"), F.coalesce(F.col("until") - 1, last_refresh))
    return (running.filter(~F.col("state.deleted"))
            .select(F.explode(span).alias("refresh"), F.col("state.author").alias("author"))
            .groupBy("refresh", "author").agg(F.count(F.lit(1)).alias("books_count"))
            .select(F.col("refresh").cast("int"), "author", "books_count"))


# Reference SQL (DuckDB over the tables as views) for the batch book jobs.
BOOKS_SILVER_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY book_id
    ORDER BY row_time DESC, (row_status = 'DELETE') DESC,
             title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST
  ) AS rn
  FROM book_changes
)
SELECT book_id, title, author, category, price FROM ranked WHERE rn = 1 AND row_status <> 'DELETE'
"""

AUTHOR_COUNTS_SQL = f"""
SELECT author, count(*) AS books_count FROM ({BOOKS_SILVER_SQL}) GROUP BY author
"""

BOOKS_SCD2_HISTORY_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY book_id, row_time
      ORDER BY (row_status = 'DELETE') DESC, title DESC NULLS LAST, author DESC NULLS LAST,
               category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM book_changes) WHERE rn = 1
), linked AS (
  SELECT *, lead(row_time) OVER (PARTITION BY book_id ORDER BY row_time) AS next_time FROM kept
)
SELECT book_id, title, author, category, price, row_time AS __START_AT, next_time AS __END_AT
FROM linked WHERE row_status <> 'DELETE'
"""

BOOKS_AS_OF_SQL = f"""
SELECT book_id, title, author, category, price FROM ({BOOKS_SCD2_HISTORY_SQL})
WHERE __START_AT <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < __END_AT)
"""

BOOKS_HISTORY_RETENTION_SQL = f"""
SELECT * FROM ({BOOKS_SCD2_HISTORY_SQL})
WHERE __END_AT IS NULL OR __END_AT >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 168 HOUR
"""

BOOKS_CHANGE_SUMMARY_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY book_id, title, author, category, price, row_status, row_time ORDER BY batch_no) AS copy_no
  FROM book_changes
), seen AS (
  SELECT book_id, batch_no,
         max(file_max) OVER (PARTITION BY book_id ORDER BY batch_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM (SELECT book_id, batch_no, max(row_time) AS file_max FROM book_changes GROUP BY 1, 2)
)
SELECT n.batch_no, count(*) AS events, count(*) FILTER (WHERE row_status = 'DELETE') AS deletes,
       count(*) FILTER (WHERE copy_no > 1) AS repeats,
       count(*) FILTER (WHERE row_time < s.seen_max) AS late
FROM numbered n LEFT JOIN seen s USING (book_id, batch_no)
GROUP BY n.batch_no
"""

AUTHOR_COUNTS_PER_REFRESH_SQL = """
WITH refreshes AS (SELECT range AS refresh FROM range((SELECT greatest(max(batch_no), 9) + 1 FROM book_changes))),
ranked AS (
  SELECT r.refresh, c.*, row_number() OVER (
    PARTITION BY r.refresh, c.book_id
    ORDER BY c.row_time DESC, (c.row_status = 'DELETE') DESC, c.title DESC NULLS LAST,
             c.author DESC NULLS LAST, c.category DESC NULLS LAST, c.price DESC NULLS LAST) AS rn
  FROM refreshes r JOIN book_changes c ON c.batch_no <= r.refresh
)
SELECT CAST(refresh AS INTEGER) AS refresh, author, count(*) AS books_count
FROM ranked WHERE rn = 1 AND row_status <> 'DELETE' GROUP BY refresh, author
"""


def books_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Deleted books the change state keeps as tombstones: key and delete time.

    Tombstones are what stops a late update from reviving a deleted book;
    they never expire on their own, so this is the figure to watch when the
    state of a long-running stream grows.
    """
    state = cdc.latest_events(read_table(spark, root, "book_changes"), KEY, SEQUENCE, delete_when=is_delete(),
                              except_columns=FEED_ONLY)
    return state.filter("_is_delete").select(KEY, F.col("_seq").alias("deleted_at"))


BOOKS_TOMBSTONES_SQL = """
SELECT book_id, row_time AS deleted_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY book_id
    ORDER BY row_time DESC, (row_status = 'DELETE') DESC,
             title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM book_changes) WHERE rn = 1 AND row_status = 'DELETE'
"""
