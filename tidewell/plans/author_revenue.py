"""Revenue per author, kept current by changes.

A refresh brings new orders and the books as they now are. It publishes new
figures only for authors who gained or lost an item: by a sale, or because a
book changed its author, came or went. The stored state is small next to the
orders: sums per book of each refresh's new items, and who owned each book.

Every refresh writes under its own number and reads only lower ones, so a
refresh that broke off is run again without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.plans.books import current_books
from tidewell.session import workspace
from tidewell.sources.files import path_exists
from tidewell.sources.tables import read_table

_SOLD = "book_id STRING, items BIGINT, units BIGINT, revenue DOUBLE"
_OWNERS = "book_id STRING, author STRING"
_FIGURES = "author STRING, units BIGINT, revenue DOUBLE"


def _earlier(spark: SparkSession, root: str, name: str, schema: str, refresh: int) -> DataFrame:
    """What refreshes before ``refresh`` stored under ``name``."""
    folder = f"{root}/{name}"
    schema = f"{schema}, refresh INT"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).filter(F.col("refresh") < refresh)


def refresh_author_revenue(spark: SparkSession, root: str, refresh: int, new_orders: DataFrame, books: DataFrame) -> None:
    """Take in the orders that are new in refresh ``refresh`` and the current ``books`` (book_id, author)."""
    def store(rows: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}/refresh={refresh}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    item = new_orders.filter("order_id IS NOT NULL").select(F.explode("books").alias("item")).select("item.*")
    zero = F.lit(0)
    sold = store(item.groupBy("book_id").agg(
        F.count("*").alias("items"), F.coalesce(F.sum("quantity"), zero).cast("bigint").alias("units"),
        F.coalesce(F.sum("subtotal"), zero.cast("double")).alias("revenue")), "sold")
    owners = store(books.select("book_id", "author"), "owners")

    before = _earlier(spark, root, "sold", _SOLD, refresh).drop("refresh")
    totals = (before.withColumn("old_items", F.col("items")).unionByName(sold.withColumn("old_items", zero.cast("bigint")))
              .groupBy("book_id").agg(*[F.sum(c).alias(c) for c in ("items", "old_items", "units", "revenue")]))
    past = _earlier(spark, root, "owners", _OWNERS, refresh)
    past = past.filter(F.col("refresh") == past.agg(F.max("refresh")).scalar())
    was = past.select("book_id", F.struct("author").alias("was"))
    per_book = totals.join(was, "book_id", "left").join(owners.select("book_id", F.struct("author").alias("now")), "book_id", "left")
    # An owner is a struct, so that a book without an author differs from a book that is not on sale.
    moved = ~F.col("was").eqNullSafe(F.col("now"))
    lost = F.when(moved & (F.col("old_items") > 0), F.col("was"))
    gained = F.when(moved | (F.col("items") > F.col("old_items")), F.col("now"))
    affected = per_book.select(F.explode(F.array_compact(F.array(lost, gained))).alias("now")).distinct()
    figures = per_book.filter("now IS NOT NULL").groupBy("now").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    store(affected.join(figures, affected["now"].eqNullSafe(figures["now"]), "left").select(
        affected["now"]["author"].alias("author"), F.coalesce("units", zero.cast("bigint")).alias("units"),
        F.coalesce("revenue", zero.cast("double")).alias("revenue")), "figures")


def published_figures(spark: SparkSession, root: str) -> DataFrame:
    """Every figure as published; an author's row of the highest refresh is the current one."""
    return spark.read.schema(f"{_FIGURES}, refresh INT").parquet(f"{root}/figures").select("refresh", "author", "units", "revenue")


def author_revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    """The figures published after each batch of orders and book changes, for the authors it affected."""
    state = workspace(spark, "author-revenue")
    orders, changes = read_table(spark, root, "order_feed"), read_table(spark, root, "book_changes")
    batches = orders.select("batch_no").union(changes.select("batch_no")).distinct().orderBy("batch_no").collect()
    for (b,) in batches:
        books = current_books(changes.filter(F.col("batch_no") <= b))
        refresh_author_revenue(spark, state, b, orders.filter(F.col("batch_no") == b), books)
    return published_figures(spark, state)


# Reference SQL (DuckDB over the tables as views): a full recount after every batch.
AUTHOR_REVENUE_CHANGES_SQL = """
WITH refreshes AS (SELECT DISTINCT batch_no AS refresh FROM (SELECT batch_no FROM order_feed UNION ALL SELECT batch_no FROM book_changes)),
owners AS (
  SELECT refresh, book_id, author FROM (
    SELECT *, row_number() OVER (
      PARTITION BY refresh, book_id
      ORDER BY row_time DESC, (row_status = 'DELETE') DESC,
               title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM refreshes JOIN book_changes ON batch_no <= refresh) WHERE rn = 1 AND row_status <> 'DELETE'),
items AS (SELECT batch_no, unnest(books) AS item FROM order_feed WHERE order_id IS NOT NULL),
sold AS (
  SELECT refresh, item.book_id AS book_id, count(*) AS n, sum(item.quantity) AS units, sum(item.subtotal) AS revenue
  FROM refreshes JOIN items ON batch_no <= refresh GROUP BY ALL),
held AS (SELECT refresh, author, book_id, n, units, revenue FROM owners JOIN sold USING (refresh, book_id)),
later AS (SELECT refresh + 1 AS refresh, author, book_id, n FROM held WHERE refresh + 1 IN (SELECT refresh FROM refreshes)),
affected AS (
  SELECT DISTINCT refresh, author FROM (
    (SELECT refresh, author, book_id, n FROM held EXCEPT SELECT * FROM later)
    UNION ALL (SELECT * FROM later EXCEPT SELECT refresh, author, book_id, n FROM held)))
SELECT a.refresh, a.author, CAST(coalesce(sum(h.units), 0) AS BIGINT) AS units, coalesce(sum(h.revenue), 0) AS revenue
FROM affected a LEFT JOIN held h ON h.refresh = a.refresh AND h.author IS NOT DISTINCT FROM a.author GROUP BY a.refresh, a.author
"""
