"""Table maintenance: profile, compaction and Z-order clustering.

Each job rewrites a table into a new folder and publishes it in one step
(see :mod:`tidewell.operators.tables`), so readers never see a mix of old
and new files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tidewell.operators.tables import publish, version_path


def file_stats(df: DataFrame) -> DataFrame:
    """``files`` and ``bytes`` of the data files behind a file-based DataFrame."""
    per_file = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("size")).distinct()
    return per_file.agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def files_read(table: DataFrame, column: Column, value: Column) -> DataFrame:
    """How many files a filter ``column = value`` must read, by the smallest and greatest value in each file.

    One row: ``rows`` that match, ``files`` of the table and ``files_read``.
    """
    per_file = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(column).alias("least"), F.max(column).alias("most"), F.count_if(column == value).alias("matches"))
    return per_file.agg(F.coalesce(F.sum("matches"), F.lit(0)).alias("rows"), F.count("*").alias("files"),
                        F.count_if(value.between(F.col("least"), F.col("most"))).alias("files_read"))


def table_profile(table: DataFrame) -> DataFrame:
    """One row per column: name, position (from 1), SQL type, rows, NULLs, files and bytes.

    Row and NULL counts come from one aggregate over the table; the file
    totals from the scan's file metadata. The per-column rows are built by
    ``stack`` inside Spark, so nothing passes through the driver.
    """
    fields = table.schema.fields
    stats = table.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    files = file_stats(table)
    parts = ", ".join(
        f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields))
    per_column = stats.selectExpr(
        f"stack({len(fields)}, {parts}) AS (column_name, position, data_type, nulls)", "_rows AS rows")
    return (per_column.withColumn("files", files.select("files").scalar())
            .withColumn("bytes", files.select("bytes").scalar())
            .select("column_name", F.col("position").cast("int"), "data_type", "rows", "nulls", "files", "bytes"))


def write_compacted(table: DataFrame, path: str, target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Write the rows of a file-based table to ``path`` in files near ``target_file_bytes``.

    Spark's file reader already packs small files into read partitions up to
    ``spark.sql.files.maxPartitionBytes``; reading with that limit set to the
    target size and writing one file per read partition compacts the table
    with no shuffle. Rows are unchanged, as a bag.
    """
    spark = table.sparkSession
    settings = {
        "spark.sql.files.maxPartitionBytes": str(target_file_bytes),
        "spark.sql.files.openCostInBytes": "0",
        # Otherwise Spark caps a read split at the table size divided by the cores.
        "spark.sql.files.minPartitionNum": "1",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        table.write.parquet(path)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def compact(spark: SparkSession, table: str, root: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite table ``table`` into files near ``target_file_bytes`` and publish it.

    The new files are published in one step, so readers see either the old or
    the new files.
    """
    token = f"compact-{uuid.uuid4().hex[:12]}"
    path = version_path(root, table, token)
    write_compacted(spark.table(table), path, target_file_bytes)
    return publish(spark.read.parquet(path), table, root, version=token)


def _as_number(col: Column, data_type) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(data_type, DateType):
        return F.unix_date(col)
    return col.cast("double")


def with_quantile_bucket(df: DataFrame, column: str, out: str, bits: int, accuracy: int = 10000) -> DataFrame:
    """Add ``out``: the rank bucket (0 to 2**bits - 1) of ``column`` by approximate quantiles.

    The boundaries come from one ``percentile_approx`` aggregate, attached
    once as a scalar subquery column; the bucket is then found by a binary
    search of ``bits`` steps, one narrow projection per step, so every
    comparison stays a plain expression in generated code.
    """
    n = 1 << bits
    value = _as_number(F.col(column), df.schema[column].dataType)
    probes = [i / n for i in range(1, n)]
    bounds = df.agg(F.percentile_approx(value, probes, accuracy)).scalar()
    staged = df.withColumn("_zv", value).withColumn("_zb", bounds).withColumn(out, F.lit(0))
    for level in reversed(range(bits)):
        candidate = F.col(out) + (1 << level)
        staged = staged.withColumn(
            out, F.when(F.col("_zv") >= F.element_at(F.col("_zb"), candidate), candidate).otherwise(F.col(out)))
    return staged.withColumn(out, F.when(F.col("_zv").isNull(), F.lit(0)).otherwise(F.col(out))).drop("_zv", "_zb")


def interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Morton (Z-order) value: the bits of each bucket interleaved, most significant first."""
    z = F.lit(0).cast("long")
    width = len(buckets)
    for b in range(bits):
        for j, bucket in enumerate(buckets):
            bit = F.shiftright(bucket, b).bitwiseAND(F.lit(1)).cast("long")
            z = z.bitwiseOR(F.shiftleft(bit, b * width + (width - 1 - j)))
    return z


def zorder_frame(df: DataFrame, columns: Sequence[str], num_files: int, bits: int = 8) -> DataFrame:
    """Rows ordered for clustering on ``columns``: each output partition covers a narrow Z range."""
    staged = df
    names = []
    for i, c in enumerate(columns):
        staged = with_quantile_bucket(staged, c, f"_q{i}", bits)
        names.append(f"_q{i}")
    staged = staged.withColumn("_z", interleave([F.col(n) for n in names], bits)).drop(*names)
    return (staged.repartitionByRange(num_files, "_z", *columns)
            .sortWithinPartitions("_z", *columns).drop("_z"))


def zorder_cluster(df: DataFrame, table: str, root: str, columns: Sequence[str], num_files: int | None = None,
                   bits: int = 8, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite rows clustered by Z-order on ``columns`` and publish them as ``table``.

    Both columns are bucketed by quantiles and their bits interleaved, so
    neither dominates; files then hold narrow ranges of each column and a
    range filter on either one skips most files through Parquet statistics.
    Without ``num_files`` the count follows the input size and the target.
    """
    if num_files is None:
        size = file_stats(df).select("bytes").first()[0] or 0
        num_files = max(1, math.ceil(size / target_file_bytes))
    return publish(zorder_frame(df, columns, num_files, bits), table, root)
