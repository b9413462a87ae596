"""The bookstore flow, bronze to silver to gold, one incremental refresh at a time.

::

    orders files    -> orders_raw    --+
    customers files -> customers     --+-> orders_cleaned --+
                                                            +-> books_sales (view)
    books files     -> books_bronze  ---> books_silver -----+
                                              +-> author_counts_state

A landing root holds ``orders/``, ``books/`` and ``customers/``. Every
refresh processes only the files that arrived since the last one: the file
streams and the stream over the bronze tables remember what they have read
in their checkpoints under the warehouse root, so a refresh after a stop
resumes where the last one ended. Ten incremental refreshes give the same
tables as one refresh over all files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.operators.maintenance import write_compacted
from tidewell.operators.quality import expect
from tidewell.operators.tables import point_table, publish, version_path
from tidewell.plans.books import FEED_ONLY, KEY, PAYLOAD, SEQUENCE, author_counts, is_delete
from tidewell.plans.orders import CLEANED_COLUMNS, VALID_ORDER_NUMBER, customer_lookup, enrich_orders, explode_items
from tidewell.plans.sales import books_sales_view
from tidewell.sources.files import finished_folders, path_exists
from tidewell.streaming.cdc import apply_changes_log_stream, apply_changes_stream, history_stream, log_current
from tidewell.streaming.files import follow_schema, load_schema, stream_files
from tidewell.streaming.sinks import append_to, run_once

CUSTOMERS_SCHEMA = "customer_id BIGINT, email STRING, profile STRING, updated TIMESTAMP"
ITEMS_TYPE = "array<struct<book_id:string,quantity:int,subtotal:double>>"
# The stored tables of the flow and the descriptions they carry in the catalog.
DESCRIPTIONS = {
    "orders_raw": "The raw books orders, ingested from orders-raw",
    "customers": "The customers lookup table, ingested from customers-json",
    "orders_cleaned": "The cleaned books orders with valid order_id",
    "books_bronze": "The raw books data, ingested from CDC feed",
    "books_silver": None,
    "author_counts_state": "Number of books per author",
}


@dataclass(frozen=True)
class Warehouse:
    """Where one flow keeps its tables and checkpoints, and its catalog database."""

    root: str
    database: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def ensure_database(spark: SparkSession, root: str, database: str) -> Warehouse:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/_db'")
    return Warehouse(root, database)


# ---------------------------------------------------------------- bronze


def _finish(query, wait: bool):
    return run_once(query) if wait else query


def ingest_orders_raw(spark: SparkSession, landing: str, wh: Warehouse, max_files_per_trigger: int | None = None,
                      wait: bool = True):
    """Stream new order files into ``orders_raw``, each column with the type inferred when it first appeared.

    With ``wait=False`` the running query is returned, so independent
    streams of one refresh can run side by side.
    """
    schema = follow_schema(spark, landing, "json", wh.checkpoint("orders_raw") + "_schema")
    stream = stream_files(spark, landing, "json", schema, max_files_per_trigger=max_files_per_trigger)
    return _finish(append_to(stream, wh.path("orders_raw"), wh.checkpoint("orders_raw"), query_name=wh.table("orders_raw")), wait)


def ingest_books_bronze(spark: SparkSession, landing: str, wh: Warehouse, max_files_per_trigger: int | None = None,
                        wait: bool = True):
    """Stream new book change files into ``books_bronze``, every value kept as text."""
    schema = follow_schema(spark, landing, "json", wh.checkpoint("books_bronze") + "_schema", typed=False)
    stream = stream_files(spark, landing, "json", schema, max_files_per_trigger=max_files_per_trigger)
    return _finish(append_to(stream, wh.path("books_bronze"), wh.checkpoint("books_bronze"), query_name=wh.table("books_bronze")), wait)


def bronze_schema(spark: SparkSession, wh: Warehouse, name: str) -> StructType:
    """Every column that the files of a bronze table have brought so far."""
    return load_schema(spark, wh.checkpoint(name) + "_schema")


def read_bronze(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """A bronze table; rows from files without a column are NULL there."""
    return spark.read.schema(bronze_schema(spark, wh, name)).parquet(wh.path(name))


def _with_missing(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the columns that no file has brought yet, as NULL."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns})


def refresh_customers(spark: SparkSession, landing: str, wh: Warehouse, version: str | None = None) -> DataFrame:
    """Rebuild the customers lookup from its JSON files and replace the table in one step.

    The enrichment columns (names and country, parsed from the profile JSON)
    are published beside it as ``customers_enrichment``, so the order stream
    joins a narrow, already-parsed table instead of parsing every profile in
    every micro-batch.
    """
    customers = publish(spark.read.schema(CUSTOMERS_SCHEMA).json(landing), wh.table("customers"), wh.root,
                        version=version)
    publish(customer_lookup(customers), wh.table("customers_enrichment"), wh.root, version=version)
    return customers


# ---------------------------------------------------------------- silver


def typed_orders(raw: DataFrame) -> DataFrame:
    """Bronze orders with the column types of the silver table."""
    raw = _with_missing(raw, {"order_id": "bigint", "order_timestamp": "bigint", "customer_id": "bigint", "quantity": "int", "books": ITEMS_TYPE})
    return (raw.withColumn("quantity", F.col("quantity").cast("int"))
            .withColumn("books", F.col("books").cast(ITEMS_TYPE)))


def clean_orders_stream(spark: SparkSession, wh: Warehouse, raw_schema: StructType,
                        max_files_per_trigger: int | None = None, wait: bool = True):
    """Stream ``orders_raw`` into ``orders_cleaned``: drop invalid orders, enrich, append.

    Each micro-batch is one update: the valid-order-number rule is counted
    before rows are dropped and recorded in the ``orders_quality_log`` event
    table, the lookup is read as it is at that moment (rows already written
    are never rewritten), and the batch is written to its own folder, so a
    replayed batch overwrites only itself.
    """
    source = stream_files(spark, wh.path("orders_raw"), "parquet", raw_schema,
                          max_files_per_trigger=max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        checked, observation = expect(typed_orders(batch), [VALID_ORDER_NUMBER], f"orders_cleaned_{batch_id}")
        lookup = spark.table(wh.table("customers_enrichment"))
        enrich_orders(checked, lookup).write.mode("overwrite").parquet(
            f"{wh.path('orders_cleaned')}/batch_id={batch_id}")
        m = observation.get
        log = spark.createDataFrame(
            [(batch_id, int(m["rows"]), int(m[VALID_ORDER_NUMBER.name]))],
            "batch_id BIGINT, input_rows BIGINT, dropped BIGINT")
        log.withColumn("written", F.col("input_rows") - F.col("dropped")) \
            .write.mode("overwrite").parquet(f"{wh.path('orders_quality_log')}/batch={batch_id}")

    query = (source.writeStream.queryName(wh.table("orders_cleaned")).option("checkpointLocation", wh.checkpoint("orders_cleaned"))
             .foreachBatch(step).trigger(availableNow=True).start())
    return _finish(query, wait)


def _cleaned_sql(spark: SparkSession, wh: Warehouse) -> str:
    """``orders_cleaned`` as SQL: the last finished full refresh, if any, and the micro-batches after it."""
    columns = ", ".join(CLEANED_COLUMNS)
    text = f"SELECT {columns} FROM parquet.`{wh.path('orders_cleaned')}`"
    full = [tuple(int(part) for part in name.split("-")) for name in finished_folders(spark, wh.path("orders_cleaned_full"))]
    if full:
        last, run = max(full)
        text += f" WHERE batch_id > {last} UNION ALL SELECT {columns} FROM parquet.`{wh.path('orders_cleaned_full')}/{last}-{run}`"
    return text


def read_orders_cleaned(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.sql(_cleaned_sql(spark, wh))


def show_orders_cleaned(spark: SparkSession, wh: Warehouse) -> None:
    """Point the name ``orders_cleaned`` at the table's present parts, in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {wh.table('orders_cleaned')} COMMENT '{DESCRIPTIONS['orders_cleaned']}' AS {_cleaned_sql(spark, wh)}")


def refresh_orders_in_full(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Enrich every order received so far anew, with the customers lookup now in force.

    The rebuilt rows take the place of the stored ones once their folder is
    complete; until then, and if the job breaks off, readers see the old ones.
    New files may follow only afterwards. Returns ``through_batch``,
    ``input_rows``, ``dropped`` and ``written`` of the refresh.
    """
    schema = bronze_schema(spark, wh, "orders_raw")
    clean_orders_stream(spark, wh, schema)  # takes in what has arrived, so no order falls between the two
    last = spark.read.parquet(wh.path("orders_cleaned")).agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    run = sum(name.startswith(f"{last}-") for name in finished_folders(spark, wh.path("orders_cleaned_full")))
    checked, observation = expect(typed_orders(read_bronze(spark, wh, "orders_raw")), [VALID_ORDER_NUMBER], f"orders_full_{last}_{run}")
    enrich_orders(checked, spark.table(wh.table("customers_enrichment"))).write.mode("overwrite").parquet(
        f"{wh.path('orders_cleaned_full')}/{last}-{run}")
    show_orders_cleaned(spark, wh)
    rows, dropped = int(observation.get["rows"]), int(observation.get[VALID_ORDER_NUMBER.name])
    return spark.createDataFrame([(last, rows, dropped, rows - dropped)], "through_batch BIGINT, input_rows BIGINT, dropped BIGINT, written BIGINT")


def read_quality_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.parquet(wh.path("orders_quality_log")).select("batch_id", "input_rows", "dropped", "written")


def typed_book_changes(bronze: DataFrame) -> DataFrame:
    """Bronze book changes with typed price and sequence (text would sort wrongly).

    Inferred JSON schemas list columns by name; tied events are compared
    column by column, so title, author, category and price come first here.
    """
    bronze = _with_missing(bronze, dict.fromkeys((KEY, *PAYLOAD, "row_status", SEQUENCE), "string"))
    ordered = [KEY, *PAYLOAD]
    return (bronze.select(*ordered, *[c for c in bronze.columns if c not in ordered]).withColumn("price", F.col("price").cast("double"))
            .withColumn(SEQUENCE, F.col(SEQUENCE).cast("timestamp")))


def books_silver_stream(spark: SparkSession, wh: Warehouse, schema: StructType,
                        max_files_per_trigger: int | None = None, wait: bool = True):
    """Stream ``books_bronze`` into the ``books_silver`` current-state table."""
    source = stream_files(spark, wh.path("books_bronze"), "parquet", schema,
                          max_files_per_trigger=max_files_per_trigger)
    query = apply_changes_stream(
        typed_book_changes(source), keys=[KEY], sequence_by=SEQUENCE, state_table=wh.table("books_state"),
        current_table=wh.table("books_silver"), root=wh.root, checkpoint=wh.checkpoint("books_silver"),
        query_name=wh.table("books_silver"), delete_when=is_delete(), except_columns=[c for c in FEED_ONLY if c != "batch_no"])
    return _finish(query, wait)


def books_silver_merge_on_read(spark: SparkSession, wh: Warehouse, schema: StructType,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """``books_silver`` from a merge-on-read change log, published once per run.

    Micro-batches only append their winning events (no state is read or
    rewritten while the stream runs); when the run has drained its input the
    current books are folded from the log and published as ``books_silver``.
    Same rows as :func:`books_silver_stream`, with write cost per micro-batch
    that follows the batch instead of the table.
    """
    source = stream_files(spark, wh.path("books_bronze"), "parquet", schema,
                          max_files_per_trigger=max_files_per_trigger)
    query = apply_changes_log_stream(
        typed_book_changes(source), keys=[KEY], sequence_by=SEQUENCE, log_root=wh.path("books_log"),
        checkpoint=wh.checkpoint("books_log"), delete_when=is_delete(),
        except_columns=[c for c in FEED_ONLY if c != "batch_no"])
    run_once(query)
    last = query.lastProgress
    token = f"run-{last['batchId'] if last else 0:06d}-{query.id}"
    return publish(log_current(spark, wh.path("books_log"), [KEY]), wh.table("books_silver"), wh.root, version=token)


def books_history_stream(spark: SparkSession, wh: Warehouse, schema: StructType,
                         max_files_per_trigger: int | None = None, wait: bool = True):
    """Stream ``books_bronze`` into the ``books_history`` type 2 table (late events rewrite their key only)."""
    source = stream_files(spark, wh.path("books_bronze"), "parquet", schema,
                          max_files_per_trigger=max_files_per_trigger)
    query = history_stream(
        typed_book_changes(source), keys=[KEY], sequence_by=SEQUENCE, events_table=wh.table("books_events"),
        history_table=wh.table("books_history"), root=wh.root, checkpoint=wh.checkpoint("books_history"),
        delete_when=is_delete(), except_columns=[c for c in FEED_ONLY if c != "batch_no"])
    return _finish(query, wait)


def orders_once_stream(spark: SparkSession, source: str, schema: StructType, wh: Warehouse, wait: bool = True):
    """Stream raw orders into ``orders_deduplicated``, which holds each order record once.

    Two rows are one record when they agree in everything but the file they
    came with (``batch_no``). The records seen so far are streaming state
    without a time limit, so a repeat is recognised however late it comes; for
    a feed larger than the executors' memory, keep that state on disk with the
    RocksDB state store. A micro-batch should hold the files of one delivery,
    as the first delivery of a record is the one that is kept.
    """
    orders = stream_files(spark, source, "parquet", schema).filter("order_id IS NOT NULL")
    once = orders.dropDuplicates([c for c in orders.columns if c != "batch_no"])
    return _finish(append_to(once, wh.path("orders_deduplicated"), wh.checkpoint("orders_deduplicated")), wait)


# ---------------------------------------------------------------- named tables


def show_orders_raw(spark: SparkSession, wh: Warehouse) -> None:
    """(Re)create ``orders_raw``: the last compacted copy, and the files that the stream has added since.

    The stream and its readers go on with the small files, whose folder must
    not change under them. A copy is named for the time of the latest file it
    covers; Spark skips files up to that time by their listing alone.
    """
    files = wh.table("orders_raw_files")
    schema = bronze_schema(spark, wh, "orders_raw")
    point_table(spark, files, wh.path("orders_raw"), schema)
    copies = [r.tableName for r in spark.sql(f"SHOW TABLES IN {wh.database} LIKE 'orders_raw_until_*'").collect()]
    text = f"SELECT {', '.join(f'`{c}`' for c in schema.names)} FROM {files}"
    if copies:
        copy = max(copies, key=lambda name: int(name.rsplit("_", 1)[1]))
        held = spark.table(wh.table(copy)).columns
        columns = [f"`{f.name}`" if f.name in held else f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields]
        text += (f" WHERE _metadata.file_modification_time > timestamp_micros({copy.rsplit('_', 1)[1]})"
                 f" UNION ALL SELECT {', '.join(columns)} FROM {wh.table(copy)}")
    spark.sql(f"CREATE OR REPLACE VIEW {wh.table('orders_raw')} COMMENT '{DESCRIPTIONS['orders_raw']}' AS {text}")


def compact_orders_raw(spark: SparkSession, wh: Warehouse, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact ``orders_raw`` between two refreshes; later refreshes go on adding to it under the same name.

    Readers of the name switch to the compacted files in one step.
    """
    latest = read_bronze(spark, wh, "orders_raw").agg(F.unix_micros(F.max("_metadata.file_modification_time"))).first()[0]
    copy = wh.table(f"orders_raw_until_{latest}")
    if latest is not None and not spark.catalog.tableExists(copy):
        path = version_path(wh.root, copy, uuid.uuid4().hex)
        rows = spark.table(wh.table("orders_raw"))
        write_compacted(rows, path, target_file_bytes)
        point_table(spark, copy, path, rows.schema)
    show_orders_raw(spark, wh)
    return spark.table(wh.table("orders_raw"))


def name_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Let SQL find every stored table of the flow by name, with its description and its latest rows."""
    show_orders_raw(spark, wh)
    point_table(spark, wh.table("books_bronze"), wh.path("books_bronze"), bronze_schema(spark, wh, "books_bronze"))
    if path_exists(spark, wh.path("orders_cleaned")):
        show_orders_cleaned(spark, wh)
    for name, text in DESCRIPTIONS.items():
        if text and name not in ("orders_raw", "orders_cleaned") and spark.catalog.tableExists(wh.table(name)):
            spark.sql(f"COMMENT ON TABLE {wh.table(name)} IS '{text}'")


def list_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Name, stored description and row count of every stored table of the flow."""
    lines = None
    for name in DESCRIPTIONS:
        if spark.catalog.tableExists(wh.table(name)):
            text = spark.catalog.getTable(wh.table(name)).description
            line = spark.table(wh.table(name)).agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(text).cast("string").alias("description"), "rows")
            lines = line if lines is None else lines.unionByName(line)
    return lines


# ---------------------------------------------------------------- refresh


def refresh_bookstore(spark: SparkSession, landing_root: str, warehouse_root: str,
                      database: str = "bookstore") -> DataFrame:
    """One refresh of the whole flow over what is new under ``landing_root``.

    Returns the ``author_counts_state`` table after the refresh. The
    ``books_sales`` view is (re)registered over the refreshed tables.
    """
    wh = ensure_database(spark, warehouse_root, database)
    landing = landing_root.rstrip("/")
    # The orders and books branches are independent: their streams run side by side.
    bronze = [ingest_orders_raw(spark, f"{landing}/orders", wh, wait=False),
              ingest_books_bronze(spark, f"{landing}/books", wh, wait=False)]
    refresh_customers(spark, f"{landing}/customers", wh)
    for q in bronze:
        run_once(q)
    silver = [clean_orders_stream(spark, wh, bronze_schema(spark, wh, "orders_raw"), wait=False),
              books_silver_stream(spark, wh, bronze_schema(spark, wh, "books_bronze"), wait=False)]
    for q in silver:
        run_once(q)
    silver = spark.table(wh.table("books_silver"))
    gold = publish(author_counts(silver), wh.table("author_counts_state"), wh.root)
    register_books_sales(spark, wh)
    name_tables(spark, wh)
    return gold


def register_books_sales(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The unpersisted sold-titles view over the current silver tables."""
    if not path_exists(spark, wh.path("orders_cleaned")):
        return None
    items = explode_items(read_orders_cleaned(spark, wh))
    view = books_sales_view(items, spark.table(wh.table("books_silver")))
    view.createOrReplaceTempView("books_sales")
    return view
