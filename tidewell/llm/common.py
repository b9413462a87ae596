"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.session import workspace

#: A word: a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Tables of identifiers up to this many rows (16 MB) are broadcast, larger ones shuffled.
BROADCAST_ROWS = 1_000_000


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads files that outlive any executor.
    """
    spark = df.sparkSession
    path = workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_small(ids: DataFrame) -> DataFrame:
    """Ask for a broadcast if the table's rows, counted here, are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def number_rows(df: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... within each value of ``group``, in ``order``.

    Rows are dealt out by ranges of (group, order), so a group of any size
    spreads over many tasks. Each task numbers its own rows; a table with one
    row per task and group holds where each task's numbers begin.
    """
    parts = settle(df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), label)
    counts = parts.groupBy("_part", group).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.col(group).alias("_group"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part", group).orderBy(*order)
    numbered = parts.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(starts, (numbered["_part"] == starts["_part"]) & numbered[group].eqNullSafe(starts["_group"]))
            .withColumn("position", F.col("_start") + F.col("_row"))
            .select(*df.columns, "position"))
