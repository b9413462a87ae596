"""File ingestion, publishing and parsing on small files the tests write.

The receipt lines below are made up for the tests, including broken ones.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tidewell.operators.quality import Expectation, expect, violation_counts, check_key
from tidewell.operators.tables import create_once, publish
from tidewell.session import run_database, workspace
from tidewell.sources.files import file_inventory, text_lines
from tidewell.streaming.files import load_schema, pinned_schema, widen_schema
from tests.conftest import rows_of


def write(folder, name, lines, mtime=None):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


OLD = ["sale_id,book_id,customer_id,quantity,sale_date",
       "1,B1,10,2,2026-02-01 10:00:00",
       "2,B2,,3,2026-02-01 11:00:00",
       "3,B3,12,two,2026-02-01 12:00:00",
       "4,B4,13,1,31/02/2026",
       "5,B5,14,1",
       ""]
SWAPPED = ["book_id,sale_id,customer_id,quantity,sale_date",
           "B6,6,15,4,2026-02-02 10:00:00"]
NEW = ["sale_id,book_id,customer_id,quantity,sale_date,channel,discount",
       "7,B7,16,5,2026-05-01 10:00:00,app,0.1",
       "8,B8,17,1,2026-05-01 11:00:00,store,x"]


@pytest.fixture()
def landing():
    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "csv/a.csv", OLD, 1_770_000_000)
    write(folder, "csv/b.csv", SWAPPED, 1_770_100_000)
    return folder


def test_inventory_and_text_lines(spark, landing):
    inv = {r.path: r for r in file_inventory(spark, landing).collect()}
    assert set(inv) == {"csv/a.csv", "csv/b.csv"}
    assert inv["csv/a.csv"].size_bytes == sum(len(x) + 1 for x in OLD)
    assert inv["csv/a.csv"].format == "csv"
    lines = text_lines(spark, landing).filter(F.col("source_file") == "csv/a.csv")
    assert sorted(r.value for r in lines.collect()) == sorted(OLD)


def test_publish_swaps_whole_versions(spark):
    ws = workspace(spark, "publish-test")
    db = run_database(spark, ws, "p")
    first = publish(spark.range(3), f"{db}.t", ws, version="v1")
    assert first.count() == 3
    assert publish(spark.range(5), f"{db}.t", ws, version="v2").count() == 5
    # A rerun of a version already published changes nothing: later versions stay.
    assert publish(spark.range(100), f"{db}.t", ws, version="v1").count() == 5


def test_create_once_keeps_the_first_result(spark):
    ws = workspace(spark, "create-once-test")
    db = run_database(spark, ws, "c")
    create_once(spark.range(2), f"{db}.t", ws)
    assert create_once(spark.range(9), f"{db}.t", ws).count() == 2


def test_expectations_count_before_dropping(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (None, None)], "id INT, name STRING")
    rules = [Expectation("has_id", "id IS NOT NULL", "drop"), Expectation("has_name", "name IS NOT NULL")]
    out, obs = expect(df, rules)
    assert out.count() == 2
    assert obs.get == {"rows": 4, "has_id": 2, "has_name": 2}
    assert rows_of(violation_counts(df, rules)) == [("has_id", 2, 4), ("has_name", 2, 4)]


def test_failing_expectation_raises_with_its_name(spark):
    df = spark.createDataFrame([(1,), (None,)], "id INT")
    out, _ = expect(df, [Expectation("has_id", "id IS NOT NULL", "fail")])
    with pytest.raises(Exception, match="has_id"):
        out.write.parquet(workspace(spark, "fail-test"))


def test_key_check_reports_repeats_and_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k STRING")
    assert rows_of(check_key(df, "k")) == sorted([("a", 2), (None, 1)], key=repr)


def test_schema_is_pinned_and_widening_rejects_type_changes(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    write(folder, "a.json", ['{"id": 1, "name": "x"}'])
    loc = os.path.join(tempfile.mkdtemp(prefix="schema-"), "s")
    first = pinned_schema(spark, folder, "json", loc)
    write(folder, "b.json", ['{"id": 2, "name": "y", "extra": 3}'])
    assert pinned_schema(spark, folder, "json", loc) == first
    wider = widen_schema(spark, loc, StructType([StructField("extra", LongType())]))
    assert [f.name for f in wider.fields] == ["id", "name", "extra"]
    assert load_schema(spark, loc) == wider
    with pytest.raises(TypeError, match="changes type"):
        widen_schema(spark, loc, StructType([StructField("id", StringType())]))


def test_failing_update_publishes_nothing_of_its_file(spark):
    from tidewell.plans.orders import apply_updates_under_rule
    feed = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (None, 1), (5, 2)], "order_id BIGINT, batch_no INT")
    target = os.path.join(tempfile.mkdtemp(prefix="fail-"), "t")
    failed, published = apply_updates_under_rule(feed, Expectation("has_id", "order_id IS NOT NULL", "fail"), target)
    assert (failed, published) == (1, 2)
    assert sorted(r.order_id for r in spark.read.parquet(target).collect()) == [1, 2]


def test_crash_between_write_and_switch_is_finished_by_a_rerun(spark):
    from tidewell.operators.tables import version_path
    ws = workspace(spark, "crash-test")
    db = run_database(spark, ws, "k")
    publish(spark.range(3), f"{db}.t", ws, version="v1")
    # A job that wrote version v2 and died before switching the table to it.
    spark.range(7).write.parquet(version_path(ws, f"{db}.t", "v2"))
    assert spark.table(f"{db}.t").count() == 3
    # The rerun finds the finished folder and switches to it without rewriting it.
    assert publish(spark.range(100), f"{db}.t", ws, version="v2").count() == 7
