"""Sales jobs: order items matched to the current books.

Every job here aggregates the items first (per book, or per book and
month) and joins the much smaller result to the current books, instead of
joining every item. One book is in a large share of all items; grouping
combines its items map-side, so no task receives that book's items whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.operators.cdc import END_AT, START_AT
from tidewell.functions.time import utc_day, utc_month_of_epoch
from tidewell.plans.books import BOOKS_SCD2_HISTORY_SQL, books_scd2_history, books_silver
from tidewell.plans.orders import order_items
from tidewell.plans.receipt_refresh import sales_once
from tidewell.sources.tables import read_table


def books_sales_view(items: DataFrame, books: DataFrame) -> DataFrame:
    """Each item of each cleaned order joined to its current book: title and the order's quantity.

    ``quantity`` is the order's total quantity, repeated for every matching
    item, so summing it overcounts units; items of deleted or unknown books
    drop out through the inner join.
    """
    return items.join(books.select("book_id", "title"), "book_id", "inner").select("title", "quantity")


def books_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sold-titles view, computed on demand and registered as the temp view ``books_sales``."""
    view = books_sales_view(order_items(spark, root), books_silver(spark, root))
    view.createOrReplaceTempView("books_sales")
    return view


def book_units_sold(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and distinct orders per current book with at least one item."""
    per_book = order_items(spark, root).groupBy("book_id").agg(
        F.sum("item_quantity").cast("bigint").alias("units"), F.sum("subtotal").alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    books = books_silver(spark, root).select("book_id", "title", "author")
    return per_book.join(books, "book_id", "inner").select("book_id", "title", "author", "units", "revenue", "orders")


def author_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per author of current books: books with sales, units and revenue."""
    return book_units_sold(spark, root).groupBy("author").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per book category and UTC calendar month of the order."""
    items = order_items(spark, root).withColumn(
        "month", utc_month_of_epoch(F.col("order_timestamp")))
    per_book = items.groupBy("book_id", "month").agg(
        F.sum("item_quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    books = books_silver(spark, root).select("book_id", "category")
    return (per_book.join(books, "book_id", "inner").groupBy("category", "month")
            .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue")))


def sales_per_title(spark: SparkSession, root: str) -> DataFrame:
    """The sold-titles view summed per title: rows and the (overcounting) order quantity."""
    per_book = order_items(spark, root).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"))
    books = books_silver(spark, root).select("book_id", "title")
    return (per_book.join(books, "book_id", "inner").groupBy("title")
            .agg(F.sum("sales").alias("sales"), F.sum("quantity").cast("bigint").alias("quantity")))


def books_bought_together(spark: SparkSession, root: str, companions: int = 10) -> DataFrame:
    """For each current book, the ``companions`` other books that most orders hold together with it.

    An order's books are gathered once and each pair is counted in one
    direction, so a best-seller's orders are never joined with each other.
    """
    books = books_silver(spark, root).select("book_id", "title")
    bought = (read_table(spark, root, "order_feed").filter("order_id IS NOT NULL")
              .select("order_id", F.explode("books.book_id").alias("book_id")).join(books, "book_id", "left_semi"))
    baskets = bought.groupBy("order_id").agg(F.array_sort(F.collect_set("book_id")).alias("basket"))
    pairs = baskets.select("basket", F.posexplode("basket").alias("place", "a")).select(
        "a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("together"))
    both_ways = counted.select("together", F.inline(F.array(
        F.struct(F.col("a").alias("book_id"), F.col("b").alias("companion_id")),
        F.struct(F.col("b").alias("book_id"), F.col("a").alias("companion_id")))))
    order = Window.partitionBy("book_id").orderBy(F.desc("together"), "companion_id")
    best = both_ways.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= companions)
    titles = books.select(F.col("book_id").alias("companion_id"), F.col("title").alias("companion_title"))
    return best.join(titles, "companion_id").select("book_id", "rank", "companion_id", "companion_title", "together")


def bookstore_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units of each book per month, from online orders and from receipts side by side.

    Orders and sales that were delivered several times count once. Each source
    is summed per book and month before the two meet.
    """
    feed = read_table(spark, root, "order_feed").filter("order_id IS NOT NULL")
    orders = feed.dropDuplicates([c for c in feed.columns if c != "batch_no"])
    items = orders.select(utc_month_of_epoch(F.col("order_timestamp")).alias("month"), F.explode("books").alias("item"))
    ordered = items.select("item.book_id", "month", F.col("item.quantity").alias("order_units"), F.lit(0).alias("receipt_units"))
    receipts = sales_once(read_table(spark, root, "landing_lines")).select(
        "book_id", F.trunc(utc_day(F.col("sale_date")), "month").alias("month"), F.lit(0).alias("order_units"),
        F.col("quantity").alias("receipt_units"))
    units = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("order_units", "receipt_units")]
    sums = ordered.unionByName(receipts).groupBy("book_id", "month").agg(*units)
    return sums.join(books_silver(spark, root).select("book_id", "title"), "book_id", "left").select(
        "book_id", "month", "title", "order_units", "receipt_units")


# Reference SQL (DuckDB over the tables as views).
_SILVER = """
(SELECT book_id, title, author, category, price FROM (
  SELECT *, row_number() OVER (
    PARTITION BY book_id
    ORDER BY row_time DESC, (row_status = 'DELETE') DESC,
             title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM book_changes) WHERE rn = 1 AND row_status <> 'DELETE')
"""

_ITEMS = """
(SELECT order_id, order_timestamp, quantity, item.book_id AS book_id, item.quantity AS item_quantity,
        item.subtotal AS subtotal
 FROM (SELECT *, unnest(books) AS item FROM order_feed WHERE order_id IS NOT NULL))
"""

BOOKS_SALES_SQL = f"SELECT b.title, i.quantity FROM {_ITEMS} i JOIN {_SILVER} b USING (book_id)"

BOOK_UNITS_SOLD_SQL = f"""
SELECT b.book_id, b.title, b.author, CAST(sum(i.item_quantity) AS BIGINT) AS units, sum(i.subtotal) AS revenue,
       count(DISTINCT i.order_id) AS orders
FROM {_ITEMS} i JOIN {_SILVER} b USING (book_id) GROUP BY b.book_id, b.title, b.author
"""

AUTHOR_REVENUE_SQL = f"""
SELECT author, count(*) AS titles, CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue
FROM ({BOOK_UNITS_SOLD_SQL}) GROUP BY author
"""

CATEGORY_SALES_SQL = f"""
SELECT b.category, CAST(date_trunc('month', CAST(timezone('UTC', to_timestamp(i.order_timestamp)) AS DATE)) AS DATE) AS month,
       CAST(sum(i.item_quantity) AS BIGINT) AS units, sum(i.subtotal) AS revenue
FROM {_ITEMS} i JOIN {_SILVER} b USING (book_id) GROUP BY 1, 2
"""

SALES_PER_TITLE_SQL = f"""
SELECT title, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({BOOKS_SALES_SQL}) GROUP BY title
"""


def order_items_book_version(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered item with the version of its book that was current when the order was placed.

    Items of unknown, deleted or not yet listed books keep NULLs. Versions of
    a book never overlap, so the join on the book gives at most one row per
    item, and a book in very many orders can be split over tasks.
    """
    items = (read_table(spark, root, "order_feed").filter("order_id IS NOT NULL")
             .select("order_id", F.timestamp_seconds("order_timestamp").alias("order_time"), F.explode("books").alias("item"))
             .select("order_id", "order_time", F.col("item.book_id").alias("book_id"),
                     F.col("item.quantity").alias("item_quantity"), F.col("item.subtotal").alias("subtotal")))
    versions = books_scd2_history(spark, root).select(
        F.col("book_id").alias("_book"), "title", "author", "category", F.col("price").alias("list_price"),
        F.col(START_AT).alias("version_start"), F.col(END_AT).alias("_until"))
    current = ((F.col("book_id") == F.col("_book")) & (F.col("version_start") <= F.col("order_time"))
               & (F.col("_until").isNull() | (F.col("order_time") < F.col("_until"))))
    return items.join(versions, current, "left").drop("_book", "_until")


ORDER_ITEMS_BOOK_VERSION_SQL = f"""
WITH items AS (
  SELECT order_id, make_timestamp(order_timestamp * 1000000) AS order_time, unnest(books) AS item
  FROM order_feed WHERE order_id IS NOT NULL
), versions AS ({BOOKS_SCD2_HISTORY_SQL})
SELECT i.order_id, i.order_time, i.item.book_id, i.item.quantity AS item_quantity, i.item.subtotal,
       v.title, v.author, v.category, v.price AS list_price, v."__START_AT" AS version_start
FROM items i LEFT JOIN versions v ON v.book_id = i.item.book_id AND v."__START_AT" <= i.order_time
 AND (v."__END_AT" IS NULL OR i.order_time < v."__END_AT")
"""

BOOKS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT order_id, book_id FROM {_ITEMS} WHERE book_id IN (SELECT book_id FROM {_SILVER})),
pairs AS (
  SELECT a.book_id, b.book_id AS companion_id, count(*) AS together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.book_id <> b.book_id GROUP BY ALL)
SELECT p.book_id, CAST(row_number() OVER (PARTITION BY p.book_id ORDER BY together DESC, companion_id) AS INTEGER) AS rank,
       companion_id, s.title AS companion_title, together
FROM pairs p JOIN {_SILVER} s ON s.book_id = companion_id
QUALIFY rank <= 10
"""
