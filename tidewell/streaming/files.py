"""File streams: pick up new files in a landing folder, under a pinned schema.

Inference is a batch read of the files present at the first run. The
inferred schema is saved beside the checkpoint and reused by every later
run, so a stream's column types never change behind its checkpoint and no
later run pays for inference again. Columns that first appear in later files are
added between runs: :func:`follow_schema` looks for them in the new files,
:func:`widen_schema` adds them.
"""

from __future__ import annotations

import json
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tidewell.sources.files import file_inventory, format_name, path_exists


def save_schema(spark: SparkSession, schema: StructType, location: str) -> None:
    """Store a schema as one line of JSON text in ``location`` (replacing it)."""
    spark.createDataFrame([(schema.json(),)], "schema STRING").coalesce(1).write.mode("overwrite").text(location)


def load_schema(spark: SparkSession, location: str) -> StructType | None:
    if not path_exists(spark, f"{location}/_SUCCESS"):
        return None
    return StructType.fromJson(json.loads(spark.read.text(location).first()[0]))


def as_text(schema: DataType) -> DataType:
    """The same shape with every primitive leaf as STRING (names only, no type inference)."""
    if isinstance(schema, StructType):
        return StructType([StructField(f.name, as_text(f.dataType), True) for f in schema.fields])
    if isinstance(schema, ArrayType):
        return ArrayType(as_text(schema.elementType), True)
    return StringType()


def infer_schema(spark: SparkSession, path: str, fmt: str, typed: bool = True, **options: str) -> StructType:
    """Infer a schema from the files under ``path`` with a batch read.

    ``typed=False`` keeps the column names and nesting and makes every leaf a
    STRING, so values are loaded as the text written in the files.
    """
    reader = spark.read.format(format_name(fmt)).options(**options)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", str(typed).lower())
    schema = reader.load(path).schema
    return schema if typed else as_text(schema)


def pinned_schema(spark: SparkSession, path: str, fmt: str, schema_location: str, typed: bool = True,
                  **options: str) -> StructType:
    """The saved schema, or one inferred now from the files present and saved for later runs."""
    saved = load_schema(spark, schema_location)
    if saved is not None:
        return saved
    schema = infer_schema(spark, path, fmt, typed, **options)
    save_schema(spark, schema, schema_location)
    return schema


def widen_schema(spark: SparkSession, schema_location: str, new: StructType) -> StructType:
    """Add columns of ``new`` missing from the saved schema; a changed type is an error.

    Run between two runs of a stream: the next run, from the same
    checkpoint, reads the wider schema, and rows already written keep NULL
    in the new columns.
    """
    old = load_schema(spark, schema_location) or StructType([])
    names = {f.name: f for f in old.fields}
    fields = list(old.fields)
    for f in new.fields:
        if f.name in names:
            if names[f.name].dataType != f.dataType:
                raise TypeError(
                    f"column {f.name} changes type from {names[f.name].dataType.simpleString()} "
                    f"to {f.dataType.simpleString()}")
        else:
            fields.append(f)
    widened = StructType(fields)
    if widened != old:
        save_schema(spark, widened, schema_location)
    return widened


def follow_schema(spark: SparkSession, path: str, fmt: str, schema_location: str, typed: bool = True,
                  **options: str) -> StructType:
    """The saved schema, widened by the columns that files new under ``path`` bring.

    Only files that no earlier call has seen are read. Known columns keep
    their type. A column without any value yet is left out until a file fills
    it, so that its type is not guessed from nothing.
    """
    seen_location = schema_location + "_files"
    files = file_inventory(spark, path).select("path")
    if path_exists(spark, f"{seen_location}/_SUCCESS"):
        files = files.join(spark.read.schema("path STRING").parquet(seen_location), "path", "left_anti")
    new = [r.path for r in files.collect()]  # names of files, like the listing Spark itself does on the driver
    saved = load_schema(spark, schema_location)
    if not new:
        return saved or StructType([])
    found = spark.read.format(format_name(fmt)).options(dropFieldIfAllNull="true", **options).load([f"{path.rstrip('/')}/{f}" for f in new]).schema
    known = set(saved.names) if saved else set()
    added = [f for f in (found if typed else as_text(found)).fields if f.name not in known]
    widened = widen_schema(spark, schema_location, StructType(added)) if added or saved is None else saved
    spark.createDataFrame([(f,) for f in new], "path STRING").coalesce(1).write.mode("append").parquet(seen_location)
    return widened


def stream_files(spark: SparkSession, path: str, fmt: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None, glob: str | None = None,
                 **options: str) -> DataFrame:
    """A stream of the rows of files arriving under ``path``, oldest file first.

    The source remembers in its checkpoint which files it has read, by path,
    so a restarted query never reads a file twice.
    """
    reader = spark.readStream.format(format_name(fmt)).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.options(**options).load(path)


def with_source_file(df: DataFrame, column: str = "_source_file") -> DataFrame:
    """Add the path of the file each row came from."""
    return df.withColumn(column, F.col("_metadata.file_path"))
