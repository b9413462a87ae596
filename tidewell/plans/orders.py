"""Order jobs: validate the raw order feed, enrich it from the customers
lookup, and report on it.

``order_feed`` holds one row per order record of a landing file: order
number (NULL for invalid orders), epoch-second time, customer, quantity,
total, the list of items (book, quantity, subtotal) and ``batch_no``.
``customer_profiles`` is the lookup, unique on ``customer_id``, with the
customer's profile as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.json import profile_fields
from tidewell.functions.time import utc_day_of_epoch
from tidewell.operators.quality import Expectation, expect, report, violation_counts
from tidewell.session import workspace
from tidewell.sources.files import format_name, read_files
from tidewell.sources.tables import read_table

VALID_ORDER_NUMBER = Expectation("valid_order_number", "order_id IS NOT NULL", "drop")

REPORT_RULES = [
    Expectation("valid_order_number", "order_id IS NOT NULL"),
    Expectation("valid_customer", "customer_id IS NOT NULL"),
    Expectation("has_items", "books IS NOT NULL AND size(books) > 0"),
]

CLEANED_COLUMNS = ["order_id", "quantity", "customer_id", "f_name", "l_name", "order_timestamp",
                   "books", "country"]


def customer_lookup(customers: DataFrame) -> DataFrame:
    """The enrichment columns of the customers lookup: names and country."""
    return profile_fields(customers).select(
        "customer_id", F.col("first_name").alias("f_name"), F.col("last_name").alias("l_name"), "country")


def enrich_orders(valid_orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join orders to the lookup and convert the order time to a timestamp.

    The lookup side is projected to four columns before the join. Spark's
    adaptive execution broadcasts it when its measured size is small and
    otherwise splits the partitions of a customer with very many orders.
    """
    return (valid_orders.join(lookup, "customer_id", "left")
            .withColumn("order_timestamp", F.timestamp_seconds("order_timestamp"))
            .select(*CLEANED_COLUMNS))


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver orders: drop rows without an order number, enrich the rest."""
    return enrich_orders(orders.filter(VALID_ORDER_NUMBER.passes()), customer_lookup(customers))


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed").filter(VALID_ORDER_NUMBER.passes())


def explode_items(orders: DataFrame) -> DataFrame:
    """One row per element of ``books``: position, book, item quantity and subtotal.

    Empty and NULL lists give no row; repeated elements give repeated rows.
    """
    return orders.select(
        "*", F.posexplode("books").alias("position", "item")).select(
        *[c for c in orders.columns if c != "books"], F.col("position").cast("int").alias("position"),
        F.col("item.book_id").alias("book_id"), F.col("item.quantity").alias("item_quantity"),
        F.col("item.subtotal").alias("subtotal"))


def order_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of valid orders, without the customer columns.

    The lookup is unique on ``customer_id``, so its left join neither adds
    nor removes order rows; jobs that need only item columns skip the join
    (and its shuffle of the hottest customer's orders) entirely.
    """
    return explode_items(valid_orders(spark, root).select("order_id", "order_timestamp", "quantity", "books"))


# ---------------------------------------------------------------- queries


def orders_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders in batch over the whole feed (the stream writes the same rows)."""
    return clean_orders(read_table(spark, root, "order_feed"), read_table(spark, root, "customer_profiles"))


def order_items_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per ordered item of the cleaned orders, with order and customer columns."""
    items = explode_items(orders_cleaned(spark, root))
    return items.select("order_id", "position", "book_id", "item_quantity", "subtotal", "customer_id", "country")


def orders_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders and books per customer country, unknown country as NULL.

    Orders are first counted per customer (combined map-side, so the
    busiest customer costs one row), then the per-customer totals are
    joined to the lookup and summed per country.
    """
    per_customer = valid_orders(spark, root).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("books"))
    lookup = customer_lookup(read_table(spark, root, "customer_profiles")).select("customer_id", "country")
    return (per_customer.join(lookup, "customer_id", "left").groupBy("country")
            .agg(F.sum("orders").alias("orders"), F.sum("books").cast("bigint").alias("books")))


def customer_order_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, books, amount spent, first and last order, known or not."""
    per_customer = valid_orders(spark, root).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("books"),
        F.sum("total").alias("spent"),
        F.timestamp_seconds(F.min("order_timestamp")).alias("first_order"),
        F.timestamp_seconds(F.max("order_timestamp")).alias("last_order"))
    known = read_table(spark, root, "customer_profiles").select("customer_id", F.lit(True).alias("known"))
    return (per_customer.join(known, "customer_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def orders_unmatched_customers(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders whose customer is NULL or missing from the lookup."""
    customers = read_table(spark, root, "customer_profiles").select("customer_id")
    return (valid_orders(spark, root).join(customers, "customer_id", "left_anti")
            .select("order_id", "customer_id", F.timestamp_seconds("order_timestamp").alias("order_time"),
                    "batch_no"))


def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders, books and revenue per UTC calendar day of the order time."""
    return (valid_orders(spark, root)
            .groupBy(utc_day_of_epoch(F.col("order_timestamp")).alias("order_day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("books"),
                 F.sum("total").alias("revenue")))


def orders_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows, rows older than anything in earlier files, and the worst lag.

    The greatest order time of each file is an aggregate with one row per
    file; the running maximum over earlier files runs on that small table.
    """
    feed = read_table(spark, root, "order_feed").select("batch_no", "order_timestamp")
    per_file = feed.groupBy("batch_no").agg(F.max("order_timestamp").alias("file_max"))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_file.select("batch_no", F.max("file_max").over(earlier).alias("seen_max"))
    flagged = feed.join(seen, "batch_no", "left").withColumn(
        "lag", F.when(F.col("order_timestamp") < F.col("seen_max"), F.col("seen_max") - F.col("order_timestamp")))
    return flagged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"), F.count("lag").alias("late"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"))


def orders_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers held by several rows, and NULL if any row lacks one.

    ``rows`` counts rows with the value, ``distinct_rows`` how many different
    rows (all columns) share it: copies are first counted per whole row, so
    exact repeats collapse map-side before the per-key count.
    """
    feed = read_table(spark, root, "order_feed")
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = copies.groupBy("order_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter((F.col("rows") > 1) | F.col("order_id").isNull())


def orders_expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per rule on the raw orders; every row passes through to the target.

    The target write and the rule counts are one job: the counts are metrics
    observed on the rows as they are written.
    """
    feed = read_table(spark, root, "order_feed")
    out, observation = expect(feed, REPORT_RULES, "orders_raw_rules")
    out.write.parquet(workspace(spark, "orders-raw-checked"))
    return spark.createDataFrame(report(observation, REPORT_RULES), "rule STRING, violations BIGINT, rows BIGINT")


def orders_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """The same report as one aggregate query, for a caller with no target to write."""
    return violation_counts(read_table(spark, root, "order_feed"), REPORT_RULES)


def apply_updates_under_rule(feed: DataFrame, rule: Expectation, target: str) -> tuple[int | None, int]:
    """Append each landing file of ``feed`` to ``target`` in ``batch_no`` order, one update per file.

    An update whose rows break a ``fail`` rule raises inside its write job,
    so nothing of that file is committed; the run stops there. Returns the
    failing ``batch_no`` (or None) and the number of rows published before it.
    """
    batches = [r.batch_no for r in feed.select("batch_no").distinct().orderBy("batch_no").collect()]
    published = 0
    for b in batches:
        out, observation = expect(feed.filter(F.col("batch_no") == b), [rule], f"update_{b}")
        try:
            out.write.parquet(f"{target}/batch_no={b}")
        except Exception as err:
            if rule.name not in str(err):
                raise
            return b, published
        published += int(observation.get["rows"])
    return None, published


def orders_expect_fail(spark: SparkSession, root: str) -> DataFrame:
    """Process the landing files in order under a failing order-number rule.

    Each file is one update that appends to the target only if no row breaks
    the rule; the first failing update raises an error naming the rule and
    stops the run. The output says which file failed and how many rows the
    earlier updates published.
    """
    rule = Expectation("valid_order_number", "order_id IS NOT NULL", "fail")
    failed, published = apply_updates_under_rule(read_table(spark, root, "order_feed"), rule,
                                                 workspace(spark, "orders-expect-fail"))
    return spark.createDataFrame([(rule.name, failed, published)],
                                 "rule STRING, failed_batch INT, published_rows BIGINT")


def orders_quality_per_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh (landing file): rows in, rows dropped by the order-number rule, rows written."""
    feed = read_table(spark, root, "order_feed")
    return (feed.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(~VALID_ORDER_NUMBER.passes()).alias("dropped"))
        .withColumn("written", F.col("input_rows") - F.col("dropped")))


def orders_parquet_in_place(spark: SparkSession, root: str) -> DataFrame:
    """Count orders per landing file straight from the Parquet files, with no catalog table."""
    path = f"{root.rstrip('/')}/order_feed.parquet"
    return spark.sql(
        "SELECT batch_no, count(*) AS rows, count_if(order_id IS NULL) AS null_order_ids, "
        "sum(coalesce(size(books), 0)) AS items FROM parquet.`" + path + "` GROUP BY batch_no")


def round_trip(spark: SparkSession, df: DataFrame, fmt: str, label: str) -> DataFrame:
    """Write ``df`` in a file format and read it back with the same format."""
    path = workspace(spark, label)
    df.write.format(format_name(fmt)).save(path)
    return read_files(spark, path, fmt)


def orders_avro_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The raw orders written as Avro and read back: nested lists and NULLs intact."""
    return round_trip(spark, read_table(spark, root, "order_feed"), "avro", "orders-avro")


def orders_orc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The raw orders written as ORC and read back: nested lists and NULLs intact."""
    return round_trip(spark, read_table(spark, root, "order_feed"), "orc", "orders-orc")


# Reference SQL (DuckDB over the tables as views).
PROFILE_COLUMNS_SQL = """
SELECT customer_id, pj->>'$.first_name' AS f_name, pj->>'$.last_name' AS l_name, pj->>'$.address.country' AS country
FROM (SELECT customer_id,
             CASE WHEN (CASE WHEN json_valid(profile) THEN json_type(profile) = 'OBJECT' END) THEN profile END AS pj
      FROM customer_profiles)
"""

ORDERS_CLEANED_SQL = f"""
SELECT o.order_id, o.quantity, o.customer_id, c.f_name, c.l_name, to_timestamp(o.order_timestamp) AS order_timestamp,
       o.books, c.country
FROM order_feed o LEFT JOIN ({PROFILE_COLUMNS_SQL}) c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL
"""

ORDER_ITEMS_EXPLODED_SQL = f"""
SELECT order_id, CAST(pos - 1 AS INTEGER) AS position, item.book_id AS book_id, item.quantity AS item_quantity,
       item.subtotal AS subtotal, customer_id, country
FROM (SELECT *, unnest(books) AS item, unnest(generate_series(1, len(books))) AS pos FROM ({ORDERS_CLEANED_SQL}))
"""

ORDERS_PER_COUNTRY_SQL = f"""
SELECT country, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS books FROM ({ORDERS_CLEANED_SQL}) GROUP BY country
"""

CUSTOMER_ORDER_ACTIVITY_SQL = """
SELECT o.customer_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS books, sum(total) AS spent,
       to_timestamp(min(order_timestamp)) AS first_order, to_timestamp(max(order_timestamp)) AS last_order,
       bool_or(c.customer_id IS NOT NULL) AS known
FROM order_feed o LEFT JOIN customer_profiles c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL GROUP BY o.customer_id
"""

ORDERS_UNMATCHED_CUSTOMERS_SQL = """
SELECT order_id, customer_id, to_timestamp(order_timestamp) AS order_time, batch_no FROM order_feed o
WHERE order_id IS NOT NULL
  AND (customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = o.customer_id))
"""

DAILY_ORDERS_SQL = """
SELECT CAST(timezone('UTC', to_timestamp(order_timestamp)) AS DATE) AS order_day, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS books, sum(total) AS revenue
FROM order_feed WHERE order_id IS NOT NULL GROUP BY 1
"""

ORDERS_LATE_ARRIVALS_SQL = """
WITH seen AS (
  SELECT batch_no, max(file_max) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM (SELECT batch_no, max(order_timestamp) AS file_max FROM order_feed GROUP BY 1)
)
SELECT o.batch_no, count(*) AS rows, count(*) FILTER (WHERE o.order_timestamp < s.seen_max) AS late,
       CAST(max(s.seen_max - o.order_timestamp) FILTER (WHERE o.order_timestamp < s.seen_max) AS BIGINT) AS max_lag_seconds
FROM order_feed o JOIN seen s USING (batch_no) GROUP BY o.batch_no
"""

ORDERS_KEY_CHECK_SQL = """
SELECT order_id, count(*) AS rows,
       count(DISTINCT (order_id, order_timestamp, customer_id, quantity, total, books, batch_no)) AS distinct_rows
FROM order_feed GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
"""

ORDERS_EXPECTATION_REPORT_SQL = """
SELECT 'valid_order_number' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations, count(*) AS rows FROM order_feed
UNION ALL
SELECT 'valid_customer', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM order_feed
UNION ALL
SELECT 'has_items', count(*) FILTER (WHERE books IS NULL OR len(books) = 0), count(*) FROM order_feed
"""

ORDERS_EXPECT_FAIL_SQL = """
WITH f AS (SELECT min(batch_no) AS failed FROM order_feed WHERE order_id IS NULL)
SELECT 'valid_order_number' AS rule, CAST(f.failed AS INTEGER) AS failed_batch,
       (SELECT count(*) FROM order_feed WHERE f.failed IS NULL OR batch_no < f.failed) AS published_rows
FROM f
"""

ORDERS_QUALITY_PER_REFRESH_SQL = """
SELECT batch_no, count(*) AS input_rows, count(*) FILTER (WHERE order_id IS NULL) AS dropped,
       count(*) FILTER (WHERE order_id IS NOT NULL) AS written
FROM order_feed GROUP BY batch_no
"""

ORDERS_PARQUET_IN_PLACE_SQL = """
SELECT batch_no, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       CAST(sum(coalesce(len(books), 0)) AS BIGINT) AS items
FROM order_feed GROUP BY batch_no
"""

ORDERS_ROUND_TRIP_SQL = "SELECT * FROM order_feed"
