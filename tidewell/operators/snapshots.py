"""Tables kept as numbered versions, each a list of Parquet files.

A merge rewrites only the files that hold an updated row; the next version
lists the new files beside all others as they are. The list of a version is
written last and counts from its success marker on, so readers see the whole
merge or nothing of it. Past versions stay readable by number until a purge
removes them, with the files that no other version uses.

One job writes a table at a time. File lists pass through the driver, as those
of Spark's own readers do; rows never do.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.operators.merge import merge
from tidewell.sources.files import finished_folders, qualify, source_path

_LIST = "file STRING, rows BIGINT, published_at TIMESTAMP"


class VersionGoneError(LookupError):
    """Raised when a version is read that a purge has removed, or that never was."""


class VersionedTable:
    """A table under ``root``, a folder for this table alone. The first :meth:`publish` makes version 0."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify(spark, root).rstrip("/")
        self._written: set[str] = set()

    # ------------------------------------------------------------ versions

    def _numbers(self, kind: str) -> list[int]:
        """Numbers of the finished folders ``<kind>/version=<n>``."""
        return sorted(int(n.split("=")[1]) for n in finished_folders(self.spark, f"{self.root}/{kind}"))

    def readable(self) -> list[int]:
        """Numbers of the versions that can be read."""
        return sorted({*self._numbers("versions")} - {*self._numbers("purged")})

    def _lists(self, numbers: Sequence[int]) -> DataFrame:
        return (self.spark.read.schema(f"{_LIST}, version INT").option("basePath", f"{self.root}/versions")
                .parquet(*[f"{self.root}/versions/version={n}" for n in numbers]))

    def history(self) -> DataFrame:
        """Every version ever published: ``version``, ``published_at``, ``replaced_at`` (NULL for the newest)."""
        versions = self._lists(self._numbers("versions")).filter("file IS NULL")
        following = F.lead("published_at").over(Window.orderBy("version"))  # one row per version
        return versions.select("version", "published_at", following.alias("replaced_at"))

    def files(self, version: int | None = None) -> list[str]:
        """The data files of a version, the newest if none is given."""
        readable = self.readable()
        number = readable[-1] if version is None and readable else version
        if number not in readable:
            raise VersionGoneError(f"version {number} of {self.root} cannot be read; readable are {readable}")
        return [r.file for r in self._lists([number]).filter("file IS NOT NULL").select("file").collect()]

    def read(self, version: int | None = None) -> DataFrame:
        return self._read_files(self.files(version))

    def _read_files(self, files: Sequence[str]) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.root}/schema").schema
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def _publish_list(self, kept: Sequence[str], added: DataFrame | None, published_at: Column | None) -> int:
        """Write the next version's list: the files ``kept`` and those of the new rows ``added``."""
        past = self._numbers("versions")
        number = past[-1] + 1 if past else 0
        lists = self.spark.createDataFrame([(None, 0)], "file STRING, rows BIGINT")
        if past:
            before = self._lists(past[-1:]).select("file", "rows")
            lists = lists.unionByName(before.join(self.spark.createDataFrame([(f,) for f in kept], "file STRING"), "file", "left_semi"))
        if added is not None:
            folder = f"{self.root}/data/{uuid.uuid4().hex}"
            added.write.parquet(folder)
            self._written.add(folder)
            stored = self.spark.read.schema(added.schema).parquet(folder)
            lists = lists.unionByName(stored.groupBy(source_path().alias("file")).agg(F.count("*").alias("rows")))
        stamp = F.current_timestamp() if published_at is None else published_at
        lists.withColumn("published_at", stamp).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/version={number}")
        return number

    # ------------------------------------------------------------ changes

    def publish(self, rows: DataFrame, published_at: Column | None = None) -> int:
        """Make ``rows`` the whole next version; its files are the partitions of ``rows``. Returns its number."""
        rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/schema")
        return self._publish_list([], rows, published_at)

    def merge(self, source: DataFrame, on: str | Sequence[str], matched_if: str = "true", published_at: Column | None = None) -> dict:
        """Upsert ``source`` by the rules of :mod:`tidewell.operators.merge` as the next version.

        Returns the stored rows ``updated`` and ``held``, the source rows
        ``inserted``, the ``files`` before and how many were ``rewritten``.
        The key and guard columns of the stored rows are read once to find the
        files to rewrite; only those are read whole.
        """
        keys = [on] if isinstance(on, str) else list(on)
        files = self.files()
        stored = self._read_files(files)
        stored = stored.select("*", source_path().alias("_file")) if files else stored.withColumn("_file", F.lit(""))
        same = F.lit(True)
        for k in keys:
            same = same & (F.col(f"t.{k}") == F.col(f"s.{k}"))
        found = (stored.alias("t").join(source.alias("s"), same)
                 .select(*[f"t.{k}" for k in keys], "t._file", F.coalesce(F.expr(matched_if), F.lit(False)).alias("_hit"))
                 .groupBy(*keys).agg(F.count_if("_hit").alias("_updated"), F.count_if(~F.col("_hit")).alias("_held"),
                                     F.collect_set(F.when(F.col("_hit"), F.col("_file"))).alias("_files")))
        changes = f"{self.root}/changes/{uuid.uuid4().hex}"
        source.join(found, keys, "left").write.parquet(changes)
        told = self.spark.read.parquet(changes)
        counts = told.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_updated", "_held")],
                          F.count_if(F.col("_updated").isNull()).alias("_inserted")).first()
        touched = {r[0] for r in told.select(F.explode("_files")).distinct().collect()}
        # Rows that update nothing and are held by every stored match change no file.
        effective = told.filter("_updated IS NULL OR _updated > 0").select(*source.columns)
        added = None
        if counts._updated or counts._inserted:
            added = merge(self._read_files(sorted(touched)), effective, keys, matched_if=matched_if)
        self._publish_list([f for f in files if f not in touched], added, published_at)
        return {"updated": counts._updated, "held": counts._held, "inserted": counts._inserted,
                "files": len(files), "rewritten": len(touched)}

    def purge(self, replaced_before: Column) -> int:
        """Remove the versions replaced before a time; returns the number of files deleted.

        The newest version always stays. Versions are first marked as removed,
        so a reader gets a clear error, never half a table. Only files that
        this object wrote are deleted; those of earlier runs are left for the
        storage's own expiry rules.
        """
        old = [r.version for r in self.history().filter(F.col("replaced_at") < replaced_before).select("version").collect()]
        for n in sorted({*old} - {*self._numbers("purged")}):
            self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/purged/version={n}")
        purged = self._numbers("purged")
        if not purged:
            return 0
        used = self._lists(self.readable()).filter("file IS NOT NULL").select("file")
        unused = self._lists(purged).filter("file IS NOT NULL").select("file").distinct().join(used, "file", "left_anti")
        deleted = 0
        for (file,) in unused.collect():
            if file.rsplit("/", 1)[0] in self._written:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
                fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
                deleted += bool(fs.delete(path, False))
        return deleted
