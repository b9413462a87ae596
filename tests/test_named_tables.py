"""Raw orders under one name while their files are compacted and more arrive."""

from tidewell.plans import bookstore
from tidewell.session import run_database, workspace
from tests.conftest import rows_of


def copies(spark, wh) -> list[str]:
    return [wh.table(r.tableName) for r in spark.sql(f"SHOW TABLES IN {wh.database} LIKE 'orders_raw_until_*'").collect()]


def test_compacted_orders_go_on_growing(spark):
    root = workspace(spark, "named")
    wh = bookstore.ensure_database(spark, root, run_database(spark, root, "named"))
    landing = f"{root}/landing"

    def deliver(rows: list, columns: str) -> None:
        spark.createDataFrame(rows, columns).repartition(len(rows)).write.mode("append").json(landing)
        bookstore.ingest_orders_raw(spark, landing, wh)
        bookstore.show_orders_raw(spark, wh)

    deliver([(1, 5), (2, 6), (2, 6)], "order_id BIGINT, quantity BIGINT")  # made-up orders, one of them twice
    deliver([(3, 7)], "order_id BIGINT, quantity BIGINT")
    before = rows_of(spark.table(wh.table("orders_raw")).select("order_id", "quantity"))
    assert len(before) == 4
    compacted = bookstore.compact_orders_raw(spark, wh)
    assert rows_of(compacted.select("order_id", "quantity")) == before
    assert len(spark.table(copies(spark, wh)[0]).inputFiles()) < 4
    assert bookstore.compact_orders_raw(spark, wh).count() == 4  # nothing new: compacting again changes nothing
    deliver([(4, 8, "gift")], "order_id BIGINT, quantity BIGINT, note STRING")
    table = spark.table(wh.table("orders_raw"))
    assert rows_of(table.select("order_id", "quantity")) == sorted([*before, (4, 8)], key=repr)
    assert rows_of(table.filter("note IS NOT NULL").select("order_id", "note")) == [(4, "gift")]
    assert bookstore.compact_orders_raw(spark, wh).count() == 5


def test_full_refresh_replaces_orders_once_it_is_complete(spark):
    root = workspace(spark, "full")
    wh = bookstore.ensure_database(spark, root, run_database(spark, root, "full"))

    def lookup(country: str) -> None:
        profile = f'{{"first_name": "Ada", "address": {{"country": "{country}"}}}}'  # made-up customer
        folder = workspace(spark, "customers")
        spark.createDataFrame([(7, profile)], "customer_id BIGINT, profile STRING").write.json(folder)
        bookstore.refresh_customers(spark, folder, wh)

    def deliver(order_id: int | None) -> None:
        row = (order_id, 1_770_000_000, 7, 1, [("B1", 1, 2.5)])
        schema = f"order_id BIGINT, order_timestamp BIGINT, customer_id BIGINT, quantity INT, books {bookstore.ITEMS_TYPE}"
        spark.createDataFrame([row, row], schema).write.mode("append").json(f"{root}/landing")
        bookstore.ingest_orders_raw(spark, f"{root}/landing", wh)
        bookstore.clean_orders_stream(spark, wh, bookstore.bronze_schema(spark, wh, "orders_raw"))

    def countries() -> list:
        return rows_of(bookstore.read_orders_cleaned(spark, wh).select("order_id", "country"))

    lookup("Norway")
    deliver(1)
    deliver(None)
    lookup("Chile")
    deliver(2)
    assert countries() == [(1, "Norway")] * 2 + [(2, "Chile")] * 2
    (log,) = bookstore.refresh_orders_in_full(spark, wh).collect()
    assert (log.input_rows, log.dropped, log.written) == (6, 2, 4)
    rebuilt = [(1, "Chile")] * 2 + [(2, "Chile")] * 2
    assert countries() == rebuilt
    bookstore.refresh_orders_in_full(spark, wh)
    assert countries() == rebuilt
    # Made up for the test: a later full refresh that broke off before its end.
    spark.createDataFrame([(1,)], "order_id BIGINT").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{wh.path('orders_cleaned_full')}/99-0")
    deliver(3)
    assert countries() == [*rebuilt, (3, "Chile"), (3, "Chile")]
    assert spark.table(wh.table("orders_cleaned")).count() == 6
