"""Structured Streaming jobs on small files the tests write: restarts load no
file twice, complete results are republished whole, change feeds applied per
micro-batch reach the batch result."""

import json
import os
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidewell.plans import bookstore
from tidewell.operators import cdc
from tidewell.plans.catalog import sorted_stream_is_refused
from tidewell.session import run_database, workspace
from tidewell.streaming.cdc import apply_changes_stream
from tidewell.streaming.files import stream_files
from tidewell.streaming.log import StreamLog, read_failures, read_reports, rows_per_refresh
from tidewell.streaming.sinks import append_to, publish_each_trigger, run_once
from tests.conftest import rows_of
from tests.test_cdc import EXAMPLE


def land(folder, name, records, seq):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("".join(json.dumps(r) + "\n" for r in records))
    os.utime(path, (1_770_000_000 + seq, 1_770_000_000 + seq))


SCHEMA = "k STRING, v BIGINT"


def test_restart_loads_no_file_twice(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(root, x) for x in ("in", "out", "ck"))
    land(landing, "a.json", [{"k": "x", "v": 1}, {"k": "x", "v": 1}], 0)
    land(landing, "b.json", [{"k": "y", "v": 2}], 1)
    first = run_once(append_to(stream_files(spark, landing, "json", SCHEMA, max_files_per_trigger=1), out, ck))
    assert [p.numInputRows for p in first.recentProgress if p.numInputRows] == [2, 1]
    land(landing, "c.json", [{"k": "x", "v": None}], 2)
    run_once(append_to(stream_files(spark, landing, "json", SCHEMA), out, ck))
    assert rows_of(spark.read.parquet(out)) == sorted([("x", 1), ("x", 1), ("y", 2), ("x", None)], key=repr)


def test_complete_result_republished_each_trigger(spark):
    root = tempfile.mkdtemp(prefix="complete-")
    landing, ck = os.path.join(root, "in"), os.path.join(root, "ck")
    ws = workspace(spark, "complete")
    table = f"{run_database(spark, ws, 'c')}.counts"
    for i, rows in enumerate([[{"k": "x", "v": 1}], [{"k": "x", "v": 2}, {"k": None, "v": 3}]]):
        land(landing, f"f{i}.json", rows, i)
        stream = stream_files(spark, landing, "json", SCHEMA)
        counts = stream.groupBy("k").agg(F.count("v").alias("n"))
        run_once(publish_each_trigger(counts, table, ws, ck))
    assert rows_of(spark.table(table)) == sorted([("x", 2), (None, 1)], key=repr)


def test_sorting_a_raw_stream_is_refused(spark):
    landing = tempfile.mkdtemp(prefix="sort-")
    land(landing, "a.json", [{"k": "x", "v": 1}], 0)
    stream_files(spark, landing, "json", SCHEMA).createOrReplaceTempView("raw_stream_for_sort")
    assert sorted_stream_is_refused(spark, "raw_stream_for_sort")


import pytest


@pytest.mark.parametrize("buckets", [None, 4])
def test_change_feed_one_event_per_file(spark, buckets):
    root = tempfile.mkdtemp(prefix="cdcstream-")
    landing, ck = os.path.join(root, "in"), os.path.join(root, "ck")
    names = ["shelf_id", "name", "place", "change", "moved_at"]
    for i, row in enumerate(EXAMPLE):
        land(landing, f"e{i:02d}.json", [dict(zip(names, row))], i)
    ws = workspace(spark, "cdc-stream")
    db = run_database(spark, ws, "s")
    schema = "shelf_id INT, name STRING, place STRING, change STRING, moved_at INT"
    stream = stream_files(spark, landing, "json", schema, max_files_per_trigger=3)
    run_once(apply_changes_stream(stream, keys=["shelf_id"], sequence_by="moved_at", state_table=f"{db}.state",
                                  current_table=f"{db}.current", root=ws, checkpoint=ck,
                                  delete_when=F.col("change") == "DELETE", except_columns=["change"],
                                  buckets=buckets))
    current = spark.table(f"{db}.current").drop("_bucket") if buckets else spark.table(f"{db}.current")
    assert rows_of(current) == [
        (10, "Diary", "study"), (8, "Bestiary", "cellar"), (9, "Codex", "vault")]
    tombstones = spark.table(f"{db}.state").filter("_is_delete").collect()
    assert [(r.shelf_id, r._seq) for r in tombstones] == [(7, 40)]
    batch = spark.createDataFrame(EXAMPLE, schema)
    want = cdc.apply_changes(batch, "shelf_id", "moved_at", delete_when=F.col("change") == "DELETE",
                             except_columns=["change"])
    assert rows_of(current) == rows_of(want)


def test_merge_on_read_log_matches_batch(spark):
    from tidewell.streaming.cdc import apply_changes_log_stream, compact_log, log_current, log_state
    root = tempfile.mkdtemp(prefix="cdclog-")
    landing, ck, log = (os.path.join(root, x) for x in ("in", "ck", "log"))
    names = ["shelf_id", "name", "place", "change", "moved_at"]
    rows = list(EXAMPLE) + [(None, None, None, "TRUNCATE", 1)]
    for i, row in enumerate(reversed(rows)):
        land(landing, f"e{i:02d}.json", [dict(zip(names, row))], i)
    schema = "shelf_id INT, name STRING, place STRING, change STRING, moved_at INT"
    stream = stream_files(spark, landing, "json", schema, max_files_per_trigger=2)
    kw = dict(keys=["shelf_id"], sequence_by="moved_at", delete_when=F.col("change") == "DELETE",
              truncate_when=F.col("change") == "TRUNCATE", except_columns=["change"])
    run_once(apply_changes_log_stream(stream, log_root=log, checkpoint=ck, **kw))
    batch = spark.createDataFrame(rows, schema)
    want = rows_of(cdc.apply_changes(batch, "shelf_id", "moved_at", delete_when=kw["delete_when"],
                                     truncate_when=kw["truncate_when"], except_columns=["change"]))
    assert rows_of(log_current(spark, log, ["shelf_id"])) == want
    compact_log(spark, log, ["shelf_id"])
    assert rows_of(log_current(spark, log, ["shelf_id"])) == want
    assert [r.shelf_id for r in log_state(spark, log, ["shelf_id"]).filter("_is_delete").collect()] == [7]


def test_a_new_checkpoint_does_not_skip_batches(spark, tmp_path):
    """A stream restarted on a fresh checkpoint numbers its batches from 0 again."""
    ws = str(tmp_path)
    db = run_database(spark, ws, "restart")
    schema = "book STRING, title STRING, seen INT"
    for turn, book in enumerate(("first", "second")):
        spark.createDataFrame([(book, "t", 1)], schema).write.json(f"{ws}/in{turn}")
        run_once(apply_changes_stream(stream_files(spark, f"{ws}/in{turn}", "json", schema), keys=["book"], sequence_by="seen",
                                      state_table=f"{db}.state", current_table=f"{db}.current", root=ws, checkpoint=f"{ws}/ck{turn}"))
    assert rows_of(spark.table(f"{db}.current").select("book")) == [("first",), ("second",)]


def test_tied_changes_compare_title_before_author(spark):
    bronze = spark.createDataFrame([("Z", "B1", 1, "c", "1.0", "UPDATE", "2026-01-01 00:00:00", "A"),
                                    ("A", "B1", 1, "c", "1.0", "UPDATE", "2026-01-01 00:00:00", "Z")],
                                   "author STRING, book_id STRING, batch_no INT, category STRING, price STRING, "
                                   "row_status STRING, row_time STRING, title STRING")
    won = cdc.apply_changes(bookstore.typed_book_changes(bronze), "book_id", "row_time", except_columns=["row_status", "batch_no"])
    assert rows_of(won.select("title", "author")) == [("Z", "A")]


def test_log_reports_batches_while_the_stream_runs_and_failures(spark):
    root = tempfile.mkdtemp(prefix="log-")
    landing, path = os.path.join(root, "in"), os.path.join(root, "log")
    for i in range(3):
        land(landing, f"{i}.json", [{"k": "x", "v": v} for v in range(i + 1)], i)
    seen = []

    def watch(batch, batch_id):
        batch.write.mode("overwrite").parquet(os.path.join(root, f"out-{batch_id}"))
        deadline = time.time() + 60
        while batch_id and not os.path.exists(os.path.join(path, "_SUCCESS")) and time.time() < deadline:
            time.sleep(0.1)
        seen.append(read_reports(spark, path).count() if batch_id else 0)
        if batch_id == 2:
            raise ValueError("no room left")  # made up for the test

    def run(refresh, step):
        with StreamLog(spark, path, "shop") as log:
            log.refresh = refresh
            stream = stream_files(spark, landing, "json", SCHEMA, max_files_per_trigger=1)
            query = (stream.writeStream.queryName("shop.items").option("checkpointLocation", os.path.join(root, "ck"))
                     .foreachBatch(step).trigger(availableNow=True).start())
            query.awaitTermination()

    with pytest.raises(StreamingQueryException):
        run(0, watch)
    assert seen[1] >= 1
    assert [(r.table_name, r.refresh) for r in read_failures(spark, path).collect()] == [("items", 0)]
    assert "no room left" in read_failures(spark, path).first().error
    run(1, lambda batch, batch_id: batch.write.mode("overwrite").parquet(os.path.join(root, f"out-{batch_id}")))
    assert rows_of(rows_per_refresh(spark, path).select("table_name", "refresh", "input_rows")) == [("items", 0, 3), ("items", 1, 3)]
    again = read_reports(spark, path).withColumns({"reported_at": F.current_timestamp(), "error": F.lit(None).cast("string")})
    again.write.mode("append").parquet(path)  # as if the batches had been repeated after a crash
    assert rows_per_refresh(spark, path).agg(F.sum("input_rows")).first()[0] == 6
