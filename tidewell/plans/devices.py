"""Device jobs: create-once loads, guarded upserts of update files, array
transforms over raw samples, and Z-order clustering.

``device_readings`` holds one snapshot per device and ``batch_no``: batch 0
is the initial load, batches 1 to 4 are update files. A device is unique
within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.arrays import burst_totals, plus_one, relative_to, weighted_by_position
from tidewell.functions.time import utc_day, utc_timestamp
from tidewell.operators.maintenance import file_stats, files_read, zorder_cluster
from tidewell.operators.merge import merge, merge_outcomes, outcome_counts
from tidewell.operators.snapshots import VersionedTable
from tidewell.operators.tables import create_once, publish
from tidewell.session import run_database, workspace
from tidewell.sources.tables import read_table

KEY = "device_id"
# The guard of every device upsert: only devices whose stored name is known are updated.
NAMED_TARGET = "t.device_name IS NOT NULL"


def readings(spark: SparkSession, root: str, batch_no: int) -> DataFrame:
    return read_table(spark, root, "device_readings").filter(F.col("batch_no") == batch_no)


def upsert(target: DataFrame, source: DataFrame, **kw) -> DataFrame:
    """The guarded device upsert: matched named devices take the source row, new devices are inserted."""
    return merge(target, source, KEY, matched_if=NAMED_TARGET, **kw)


def _devices_table(spark: SparkSession, label: str) -> tuple[str, str]:
    ws = workspace(spark, label)
    return f"{run_database(spark, ws, 'devices')}.devices", ws


# ---------------------------------------------------------------- queries


def devices_create_once(spark: SparkSession, root: str) -> DataFrame:
    """Create the device table from the initial load, then run the creation again.

    The second run finds the table and leaves it as it is, even though its
    source (here the first update file) differs.
    """
    table, ws = _devices_table(spark, "devices-create")
    create_once(readings(spark, root, 0), table, ws)
    return create_once(readings(spark, root, 1), table, ws)


def devices_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert update file 1 into the initial device table and publish the result."""
    table, ws = _devices_table(spark, "devices-upsert")
    current = publish(readings(spark, root, 0), table, ws, version="load-0")
    return publish(upsert(current, readings(spark, root, 1)), table, ws, version="merge-1")


def devices_merge_all_batches(spark: SparkSession, root: str, batches: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Apply the update files in order, one published table version per merge.

    Each version is named by its update file, so a rerun of a merge already
    applied finds its version and changes nothing.
    """
    table, ws = _devices_table(spark, "devices-all")
    current = publish(readings(spark, root, 0), table, ws, version="load-0")
    for b in batches:
        current = publish(upsert(current, readings(spark, root, b)), table, ws, version=f"merge-{b}")
    return current


def devices_merge_update_columns(spark: SparkSession, root: str) -> DataFrame:
    """Upsert file 1 overwriting only name and humidity of matched devices; insert new ones whole."""
    return upsert(readings(spark, root, 0), readings(spark, root, 1),
                  update={"device_name": "s.device_name", "humidity": "s.humidity"})


def devices_merge_insert_columns(spark: SparkSession, root: str) -> DataFrame:
    """Upsert file 1 inserting new devices with only id, reading time and value."""
    return upsert(readings(spark, root, 0), readings(spark, root, 1),
                  insert={"device_id": "s.device_id", "reading_time": "s.reading_time", "value": "s.value"})


def devices_merge_outcome(spark: SparkSession, root: str) -> DataFrame:
    """What the upsert of file 1 does: devices updated, held by the guard, inserted and untouched."""
    merged = merge_outcomes(readings(spark, root, 0), readings(spark, root, 1), KEY, matched_if=NAMED_TARGET)
    return outcome_counts(merged)


def devices_zorder(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite all device readings clustered on device id and reading time, in at least 8 files."""
    table, ws = _devices_table(spark, "devices-zorder")
    rows = read_table(spark, root, "device_readings")
    return zorder_cluster(rows, table, ws, [KEY, "reading_time"], num_files=max(8, rows.count() // rows_per_file))


def devices_zorder_skipping(spark: SparkSession, root: str, rows_per_file: int = 20_000) -> DataFrame:
    """Files that a filter on one device and one on a day must read, before and after clustering on both.

    The filters take the middle device and the middle day of the table.
    """
    rows = read_table(spark, root, "device_readings")
    table, ws = _devices_table(spark, "devices-skipping")
    clustered = zorder_cluster(rows, table, ws, [KEY, "reading_time"], num_files=max(16, rows.count() // rows_per_file))
    n_files = file_stats(clustered).first().files
    spread = publish(rows.repartition(n_files), f"{table}_spread", ws)
    report = None
    for name, column in (("device", F.col(KEY)), ("day", F.unix_date(utc_day(F.col("reading_time"))))):
        middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY v)").cast("long")
        value = F.lit(rows.select(column.alias("v")).distinct().agg(middle).first()[0])
        for layout, stored in (("before", spread), ("after", clustered)):
            line = files_read(stored, column, value).select(F.lit(layout).alias("layout"), F.lit(name).alias("filter"), "*")
            report = line if report is None else report.unionByName(line)
    return report


def _stored_by_device(spark: SparkSession, rows: DataFrame, label: str, rows_per_file: int) -> VersionedTable:
    """A versioned device table; every file holds a range of devices, so one correction touches one file."""
    table = VersionedTable(spark, f"{workspace(spark, label)}/devices")
    first = rows.agg(F.max("reading_time")).scalar()
    table.publish(rows.repartitionByRange(max(16, rows.count() // rows_per_file), KEY), published_at=first)
    return table


def devices_corrections(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merge update file 1 in four steps and report how many files of the device table each one rewrites.

    The first three steps bring one device each: one that is stored with a
    name, one that is held because its stored name is missing, and a new one.
    The last step brings the rest.
    """
    table = _stored_by_device(spark, readings(spark, root, 0), "devices-corrections", rows_per_file)
    source = readings(spark, root, 1)
    stored = table.read().select(KEY, F.when(F.col("device_name").isNull(), "held").otherwise("matched").alias("kind"))
    kinds = source.select(KEY).join(stored, KEY, "left").groupBy(F.coalesce("kind", F.lit("new")).alias("kind")).agg(F.min(KEY).alias(KEY))
    first = {r.kind: r[KEY] for r in kinds.collect() if r[KEY] is not None}
    steps = [(kind, source.filter(F.col(KEY) == first[kind])) for kind in ("matched", "held", "new") if kind in first]
    rest = source.filter(~F.coalesce(F.col(KEY).isin(list(first.values())), F.lit(False)))
    if not rest.isEmpty():
        steps.append(("rest", rest))
    report = []
    for name, rows in steps:
        done = table.merge(rows, KEY, matched_if=NAMED_TARGET)
        report.append((name, done["updated"], done["held"], done["inserted"], done["files"], done["rewritten"]))
    return spark.createDataFrame(
        report, "update STRING, updated BIGINT, held BIGINT, inserted BIGINT, files BIGINT, files_rewritten BIGINT")


def devices_vacuum(spark: SparkSession, root: str, now: str = "2026-07-01 00:00:00", retention_hours: int = 168,
                   rows_per_file: int = 1_000_000) -> DataFrame:
    """Free the storage of device table versions replaced over ``retention_hours`` before ``now`` (UTC).

    The table gets one version per batch, published at the batch's latest
    reading. Returns every version with its row count as read after the purge;
    removed ones have none.
    """
    batches = [b for (b,) in read_table(spark, root, "device_readings").select("batch_no").distinct().orderBy("batch_no").collect()]
    table = _stored_by_device(spark, readings(spark, root, batches[0] if batches else 0), "devices-vacuum", rows_per_file)
    for b in batches[1:]:
        batch = readings(spark, root, b)
        table.merge(batch, KEY, matched_if=NAMED_TARGET, published_at=batch.agg(F.max("reading_time")).scalar())
    table.purge(utc_timestamp(now) - F.make_dt_interval(hours=F.lit(retention_hours)))
    counts = None
    for version in table.readable():
        count = table.read(version).agg(F.count("*").alias("rows")).withColumn("version", F.lit(version))
        counts = count if counts is None else counts.unionByName(count)
    return table.history().join(counts, "version", "left").select(
        "version", "published_at", "replaced_at", F.col("rows").isNotNull().alias("readable"), "rows")


def device_reading_series(spark: SparkSession, root: str) -> DataFrame:
    """Per device one array of values and one of [humidity, value] readings, aligned over all batches.

    Both have an element for every batch of the table, NULL where the device
    has no reading, so array functions can compare devices place by place.
    """
    rows = read_table(spark, root, "device_readings")
    batches = rows.select("batch_no").distinct().agg(F.array_sort(F.collect_list("batch_no"))).scalar()
    reading = F.struct(F.col("value"), F.array(F.col("humidity").cast("double"), F.col("value")).alias("pair"))
    per_batch = rows.groupBy(KEY, "batch_no").agg(F.max(reading).alias("reading"))
    series = per_batch.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("batch_no", "reading"))).alias("by_batch"))
    aligned = series.withColumn("batches", batches).withColumn(
        "readings", F.transform("batches", lambda b: F.try_element_at("by_batch", b)))
    return aligned.select(KEY, F.transform("readings", lambda r: r["value"]).alias("values"),
                          F.transform("readings", lambda r: r["pair"]).alias("nested_values"))


def device_samples_plus_one(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sample plus one, array shape kept."""
    return read_table(spark, root, "device_readings").select(
        "device_id", "batch_no", "samples", plus_one(F.col("samples")).alias("samples_plus_one"))


def device_samples_relative(spark: SparkSession, root: str) -> DataFrame:
    """Samples relative to the reading's humidity, and weighted by their position."""
    return read_table(spark, root, "device_readings").select(
        "device_id", "batch_no", relative_to(F.col("samples"), F.col("humidity")).alias("relative"),
        weighted_by_position(F.col("samples")).alias("weighted"))


def device_burst_totals(spark: SparkSession, root: str) -> DataFrame:
    """One total per burst of the nested sample groups, and the number of bursts."""
    return read_table(spark, root, "device_readings").select(
        "device_id", "batch_no", burst_totals(F.col("sample_groups")).alias("burst_totals"),
        F.size("sample_groups").alias("burst_count"))


# Reference SQL (DuckDB over the tables as views).
_T = "(SELECT * FROM device_readings WHERE batch_no = 0)"
_S = "(SELECT * FROM device_readings WHERE batch_no = 1)"
_COLS = ["device_id", "device_name", "humidity", "value", "reading_time", "samples", "sample_groups", "batch_no"]


def _merge_sql(update: dict[str, str] | None = None, insert: dict[str, str] | None = None) -> str:
    def pick(c: str) -> str:
        upd = (update or {}).get(c, f"t.{c}") if update is not None else f"s.{c}"
        ins = (insert or {}).get(c, "NULL") if insert is not None else f"s.{c}"
        return (f"CASE WHEN t.device_id IS NOT NULL AND s.device_id IS NOT NULL AND t.device_name IS NOT NULL "
                f"THEN {upd} WHEN t.device_id IS NOT NULL THEN t.{c} ELSE {ins} END AS {c}")
    return (f"SELECT {', '.join(pick(c) for c in _COLS)} FROM {_T} t FULL OUTER JOIN {_S} s "
            f"ON t.device_id = s.device_id")


DEVICES_CREATE_ONCE_SQL = f"SELECT * FROM {_T}"
DEVICES_MERGE_UPSERT_SQL = _merge_sql()
DEVICES_MERGE_UPDATE_COLUMNS_SQL = _merge_sql(update={"device_name": "s.device_name", "humidity": "s.humidity"})
DEVICES_MERGE_INSERT_COLUMNS_SQL = _merge_sql(
    insert={"device_id": "s.device_id", "reading_time": "s.reading_time", "value": "s.value"})
DEVICES_MERGE_OUTCOME_SQL = f"""
SELECT o.outcome, count(j.outcome) AS devices
FROM (VALUES ('updated'), ('held'), ('inserted'), ('untouched')) o(outcome)
LEFT JOIN (
  SELECT CASE WHEN t.device_id IS NOT NULL AND s.device_id IS NOT NULL AND t.device_name IS NOT NULL THEN 'updated'
              WHEN t.device_id IS NOT NULL AND s.device_id IS NOT NULL THEN 'held'
              WHEN t.device_id IS NOT NULL THEN 'untouched' ELSE 'inserted' END AS outcome
  FROM {_T} t FULL OUTER JOIN {_S} s ON t.device_id = s.device_id) j USING (outcome)
GROUP BY o.outcome
"""
DEVICES_ZORDER_SQL = "SELECT * FROM device_readings"
DEVICE_SAMPLES_PLUS_ONE_SQL = """
SELECT device_id, batch_no, samples, list_transform(samples, lambda x: x + 1) AS samples_plus_one FROM device_readings
"""
DEVICE_SAMPLES_RELATIVE_SQL = """
SELECT device_id, batch_no, list_transform(samples, lambda x: x - humidity) AS relative,
       list_transform(samples, lambda x, i: x * (i - 1)) AS weighted
FROM device_readings
"""
DEVICE_BURST_TOTALS_SQL = """
SELECT device_id, batch_no,
       list_transform(sample_groups, lambda g: CASE WHEN g IS NULL THEN NULL
                                               ELSE CAST(coalesce(list_sum(g), 0) AS BIGINT) END) AS burst_totals,
       CAST(len(sample_groups) AS INTEGER) AS burst_count
FROM device_readings
"""


def _merge_chain_sql(batches: tuple[int, ...] = (1, 2, 3, 4)) -> str:
    current = _T
    for b in batches:
        cols = ", ".join(
            f"CASE WHEN t.device_id IS NOT NULL AND s.device_id IS NOT NULL AND t.device_name IS NOT NULL "
            f"THEN s.{c} WHEN t.device_id IS NOT NULL THEN t.{c} ELSE s.{c} END AS {c}" for c in _COLS)
        current = (f"(SELECT {cols} FROM {current} t FULL OUTER JOIN "
                   f"(SELECT * FROM device_readings WHERE batch_no = {b}) s ON t.device_id = s.device_id)")
    return f"SELECT * FROM {current}"


DEVICES_MERGE_ALL_BATCHES_SQL = _merge_chain_sql()

DEVICE_READING_SERIES_SQL = """
WITH grid AS (
  SELECT device_id, batch_no FROM (SELECT DISTINCT device_id FROM device_readings), (SELECT DISTINCT batch_no FROM device_readings)
)
SELECT g.device_id, list(r.value ORDER BY g.batch_no) AS "values",
       list(CASE WHEN r.device_id IS NOT NULL THEN [CAST(r.humidity AS DOUBLE), r.value] END ORDER BY g.batch_no) AS nested_values
FROM grid g LEFT JOIN device_readings r ON r.device_id = g.device_id AND r.batch_no = g.batch_no
GROUP BY g.device_id
"""

DEVICES_VACUUM_SQL = """
WITH published AS (
  SELECT batch_no, CAST(row_number() OVER (ORDER BY batch_no) - 1 AS INTEGER) AS version, max(reading_time) AS published_at
  FROM device_readings GROUP BY batch_no),
spans AS (SELECT *, lead(published_at) OVER (ORDER BY version) AS replaced_at FROM published),
kept AS (SELECT *, coalesce(replaced_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 168 HOUR, true) AS readable FROM spans)
SELECT version, published_at, replaced_at, readable,
       CASE WHEN readable THEN (SELECT count(DISTINCT device_id) FROM device_readings d WHERE d.batch_no <= k.batch_no) END AS rows
FROM kept k
"""
