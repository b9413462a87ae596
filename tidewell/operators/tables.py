"""Publishing tables: replace a table in one step, create one only once.

Plain Parquet has no transaction log, so a replacement is written to a new
folder and the catalog table is then pointed at it (``ALTER TABLE ... SET
LOCATION``). Readers see the old rows or the new rows, never a mix, and a
job that dies mid-write leaves the published table as it was. A version
token names the folder, so rerunning the same step finds its finished
output and publishes it again without rewriting anything.

Limits: one writer per table; old version folders are left in place for
readers still using them (remove them with a retention job of your own).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewell.sources.files import path_exists


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name.split('.')[-1]}/{version}"


def _commit_marker(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name.split('.')[-1]}/_commits/{version}"


def is_committed(spark: SparkSession, root: str, name: str, version: str) -> bool:
    """Whether version ``version`` of table ``name`` was published to the end."""
    return path_exists(spark, _commit_marker(root, name, version))


def _mark_committed(spark: SparkSession, root: str, name: str, version: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(_commit_marker(root, name, version))
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def point_table(spark: SparkSession, name: str, path: str, schema) -> None:
    """Make catalog table ``name`` read the Parquet folder ``path``."""
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    spark.catalog.refreshTable(name)


def publish(df: DataFrame, name: str, root: str, version: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch the table to it.

    Returns the published table. With a ``version`` token the step is
    idempotent: a version published to the end is never applied again (a
    rerun returns the table as it is, so later versions are not undone), and
    a version written but not yet switched to is switched to without being
    rewritten.
    """
    spark = df.sparkSession
    token = version or f"v-{uuid.uuid4().hex[:12]}"
    if version and is_committed(spark, root, name, token) and spark.catalog.tableExists(name):
        return spark.table(name)
    path = version_path(root, name, token)
    if not (version and path_exists(spark, f"{path}/_SUCCESS")):
        df.write.mode("overwrite").parquet(path)
    schema = spark.read.schema(df.schema).parquet(path).schema
    point_table(spark, name, path, schema)
    if version:
        _mark_committed(spark, root, name, token)
    return spark.table(name)


def create_once(df: DataFrame, name: str, root: str) -> DataFrame:
    """``CREATE TABLE IF NOT EXISTS name AS <df>``: later calls change nothing."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        path = version_path(root, name, "created")
        df.write.mode("errorifexists").parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


def _partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return [s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def publish_partitions(df: DataFrame, name: str, root: str, column: str, version: str,
                       touched: list[int]) -> DataFrame:
    """Replace only the partitions ``touched`` of table ``name`` (partitioned by an int ``column``).

    ``df`` holds the new rows of exactly those partitions. They are written
    under a new version folder, and each touched partition is pointed at its
    new folder (or dropped when it has no rows any more); every other
    partition keeps its files. Each partition switches in one step; a job
    that dies part-way leaves every partition either old or new, and a rerun
    with the same ``version`` finishes the switch without rewriting. A
    version published to the end is never applied again.
    """
    spark = df.sparkSession
    if is_committed(spark, root, name, version) and spark.catalog.tableExists(name):
        return spark.table(name)
    path = version_path(root, name, version)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").partitionBy(column).parquet(path)
    written = {int(v) for v in _partition_values(spark, path, column)}
    if not spark.catalog.tableExists(name):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != column)
        spark.sql(f"CREATE TABLE {name} ({fields}, `{column}` INT) USING parquet PARTITIONED BY (`{column}`) "
                  f"LOCATION '{path}'")
    existing = {int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for value in sorted(set(touched) | written):
        spec = f"PARTITION (`{column}` = {value})"
        if value in written:
            location = f"{path}/{column}={value}"
            if value in existing:
                spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{location}'")
            else:
                spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION '{location}'")
        elif value in existing:
            spark.sql(f"ALTER TABLE {name} DROP {spec}")
    spark.catalog.refreshTable(name)
    _mark_committed(spark, root, name, version)
    return spark.table(name)
