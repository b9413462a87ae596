"""Files as relations: any format by path, the landing-zone inventory, raw
lines and whole files.

Paths are read through Spark's data sources, so listing and reading run on
the cluster's file system (local, HDFS or an object store) alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark ships the Avro reader and writer as a module without a short name
# registered on every classpath; the class name always resolves.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_FORMATS = {"avro": AVRO}


def format_name(fmt: str) -> str:
    """Spark data source name for a file format (``avro`` maps to its class)."""
    return _FORMATS.get(fmt.lower(), fmt.lower())


def read_files(spark: SparkSession, path: str | Sequence[str], fmt: str,
               schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Read files of one format by path, like ``SELECT * FROM json.`path```.

    With no ``schema`` the reader infers one (JSON and CSV with
    ``inferSchema``); give a schema for production streams, since inference
    reads the data an extra time.
    """
    reader = spark.read.format(format_name(fmt)).options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root`` that a job wrote to the end (they have its success marker)."""
    if not path_exists(spark, root):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if path_exists(spark, f"{root.rstrip('/')}/{n}/_SUCCESS"))


def source_path(encoded: Column | None = None) -> Column:
    """Path of the file a row was read from, as listings spell it (the metadata column encodes spaces and the like)."""
    path = F.col("_metadata.file_path") if encoded is None else encoded
    return F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)  # decoding every row is slow


def file_inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``root``: path (relative to ``root``), size, time, format.

    Uses the binary file source without its ``content`` column, which Spark
    prunes, so no file body is read. ``format`` is the lower-case extension.
    """
    base = qualify(spark, root).rstrip("/") + "/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    rel = F.when(F.col("path").startswith(base), F.expr(f"substring(path, {len(base) + 1})")).otherwise(F.col("path"))
    return files.select(
        rel.alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
        F.lower(F.regexp_extract(F.col("path"), r"\.([^./]+)$", 1)).alias("format"),
    )


def text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file under ``root``: ``source_file`` (relative) and ``value``.

    Empty lines are rows; the newline that ends a file adds none.
    """
    base = qualify(spark, root).rstrip("/") + "/"
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.load(root)
    path = source_path()
    rel = F.when(path.startswith(base), F.substr(path, F.lit(len(base) + 1))).otherwise(path)
    return lines.select(rel.alias("source_file"), F.col("value"))


def binary_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file with its whole content: ``path`` (relative), ``length``, ``content``."""
    base = qualify(spark, root).rstrip("/") + "/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    rel = F.when(F.col("path").startswith(base), F.expr(f"substring(path, {len(base) + 1})")).otherwise(F.col("path"))
    return files.select(rel.alias("path"), F.col("length"), F.col("content"))
