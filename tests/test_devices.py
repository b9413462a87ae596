import os

import pytest
from pyspark.sql import functions as F

from tidewell.operators.merge import AmbiguousMergeError, merge, merge_outcomes, outcome_counts
from tidewell.plans import devices
from tests.conftest import assert_same, rows_of

CASES = [
    (devices.devices_create_once, devices.DEVICES_CREATE_ONCE_SQL),
    (devices.devices_merge_upsert, devices.DEVICES_MERGE_UPSERT_SQL),
    (devices.devices_merge_all_batches, devices.DEVICES_MERGE_ALL_BATCHES_SQL),
    (devices.devices_merge_update_columns, devices.DEVICES_MERGE_UPDATE_COLUMNS_SQL),
    (devices.devices_merge_insert_columns, devices.DEVICES_MERGE_INSERT_COLUMNS_SQL),
    (devices.devices_merge_outcome, devices.DEVICES_MERGE_OUTCOME_SQL),
    (devices.devices_zorder, devices.DEVICES_ZORDER_SQL),
    (devices.device_samples_plus_one, devices.DEVICE_SAMPLES_PLUS_ONE_SQL),
    (devices.device_samples_relative, devices.DEVICE_SAMPLES_RELATIVE_SQL),
    (devices.device_reading_series, devices.DEVICE_READING_SERIES_SQL),
    (devices.device_burst_totals, devices.DEVICE_BURST_TOTALS_SQL),
    (devices.devices_vacuum, devices.DEVICES_VACUUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_device_job_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), root, sql)


TARGET = [(1, "a", 10), (2, None, 20), (3, "c", 30)]
SOURCE = [(1, "a2", 11), (2, "b2", 21), (4, "d", 40), (None, "n", 0)]
SCHEMA = "device_id INT, device_name STRING, humidity INT"


def test_merge_cases(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    merged = merge_outcomes(t, s, "device_id", matched_if="t.device_name IS NOT NULL")
    assert rows_of(merged) == sorted([
        (1, "a2", 11, "updated"), (2, None, 20, "held"), (3, "c", 30, "untouched"),
        (4, "d", 40, "inserted"), (None, "n", 0, "inserted")], key=repr)
    assert dict(rows_of(outcome_counts(merged))) == {"updated": 1, "held": 1, "inserted": 2, "untouched": 1}


def test_merge_partial_update_and_insert(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    got = merge(t, s, "device_id", matched_if=F.col("t.device_name").isNotNull(),
                update={"humidity": "s.humidity"}, insert={"device_id": "s.device_id"})
    assert rows_of(got) == sorted([(1, "a", 11), (2, None, 20), (3, "c", 30), (4, None, None),
                                   (None, None, None)], key=repr)


def test_merge_rejects_two_source_rows_for_one_target(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE + [(1, "again", 1)], SCHEMA)
    with pytest.raises(AmbiguousMergeError):
        merge(t, s, "device_id")


def test_rerun_of_applied_merges_changes_nothing(spark, medium):
    first = rows_of(devices.devices_merge_all_batches(spark, medium))
    again = rows_of(devices.devices_merge_all_batches(spark, medium, batches=(1, 2, 3, 4, 2)))
    assert first == again


def test_zorder_files_cover_narrow_ranges(spark, medium):
    df = devices.devices_zorder(spark, medium)
    per_file = (df.groupBy(F.col("_metadata.file_path"))
                .agg(F.min("device_id").alias("lo"), F.max("device_id").alias("hi"),
                     F.min("reading_time").alias("t0"), F.max("reading_time").alias("t1")).collect())
    assert len(per_file) == 8
    ids = df.agg(F.min("device_id"), F.max("device_id")).first()
    span = ids[1] - ids[0]
    narrow = [r for r in per_file if (r.hi - r.lo) < span * 0.75]
    assert len(narrow) >= 4


def test_zorder_filters_touch_few_files(spark, medium):
    df = devices.devices_zorder(spark, medium)
    files = F.col("_metadata.file_path")
    some_device = df.select(F.min("device_id")).first()[0]
    one_device = df.filter(F.col("device_id") == some_device).select(files).distinct().count()
    day = df.select(F.to_date(F.min("reading_time"))).first()[0]
    one_day = df.filter(F.to_date("reading_time") == F.lit(day)).select(files).distinct().count()
    assert one_device <= 2
    assert one_day <= 4


def test_clustering_lets_filters_skip_files(spark, medium):
    report = {(r.layout, r.filter): r for r in devices.devices_zorder_skipping(spark, medium, rows_per_file=100).collect()}
    assert len(report) == 4
    for name in ("device", "day"):
        before, after = report["before", name], report["after", name]
        assert before.rows == after.rows > 0 and before.files == after.files >= 16
        assert 1 <= after.files_read <= before.files_read / 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_rewrite_only_touched_files(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    report = {r.update: r for r in devices.devices_corrections(spark, root).collect()}
    assert report["matched"].files >= 8
    assert (report["matched"].updated, report["matched"].files_rewritten) == (1, 1)
    if "held" in report:
        assert (report["held"].held, report["held"].files_rewritten) == (1, 0)
    assert (report["new"].inserted, report["new"].files_rewritten) == (1, 0)
    assert report["rest"].files_rewritten <= report["rest"].updated
    whole = {r.outcome: r.devices for r in devices.devices_merge_outcome(spark, root).collect()}
    for outcome in ("updated", "held", "inserted"):
        assert sum(r[outcome] for r in report.values()) == whole[outcome]
