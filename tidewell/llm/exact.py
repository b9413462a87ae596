"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition first reduces its rows to its distinct text digests. The
partitions are dealt to a few runs; a run is a table sorted by digest and
bucketed by it, with one file per bucket. In binomial rounds pairs of runs are
merged bucket by bucket: both files are read in order, so a round needs no
shuffle, and each level keeps the verified identifier to keep and the number
of copies. A digest has one entry per run, however often its text occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import read_documents, settle
from tidewell.session import run_database, workspace

RUNS = 4
#: Spark reads bucket files in their stored order only with this setting.
IN_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each text followed by its length: entries merge only if both agree."""
    for batch in batches:
        texts = [t.lower() for t in batch.column("text").to_pylist()]  # bytes.lower changes A-Z only
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([hashlib.sha256(t).digest() + len(t).to_bytes(8) for t in texts], pa.binary())],
            ["doc_id", "digest"])


def merge_runs(entries: DataFrame, keep: str, runs: int = RUNS) -> DataFrame:
    """One row per digest of ``entries`` (part, digest, keep_id, size): the identifier to keep and all copies."""
    spark = entries.sparkSession
    best, best_of_two = {"smallest": (F.min, F.least), "largest": (F.max, F.greatest)}[keep]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = workspace(spark, "runs")
    database = run_database(spark, root, "runs")

    def store(run: DataFrame, name: str) -> DataFrame:
        (run.write.bucketBy(buckets, "digest").sortBy("digest").option("path", f"{root}/{name}")
         .saveAsTable(f"{database}.{name}"))
        return spark.table(f"{database}.{name}")

    before = spark.conf.get(IN_ORDER)
    spark.conf.set(IN_ORDER, "true")
    try:
        level = [store(entries.filter(F.col("part") % runs == r).repartition(buckets, "digest").groupBy("digest")
                       .agg(best("keep_id").alias("keep_id"), F.sum("size").alias("size")), f"run_0_{r}") for r in range(runs)]
        turn = 0
        while len(level) > 1:
            turn += 1
            merged = []
            for i, (a, b) in enumerate(zip(level[::2], level[1::2])):
                both = a.hint("merge").join(b.withColumnsRenamed({"keep_id": "other_id", "size": "others"}), "digest", "full")
                merged.append(store(both.select(
                    "digest", best_of_two("keep_id", "other_id").alias("keep_id"),
                    (F.coalesce("size", F.lit(0)) + F.coalesce("others", F.lit(0))).alias("size")), f"run_{turn}_{i}"))
            level = merged + level[len(merged) * 2:]
    finally:
        spark.conf.set(IN_ORDER, before)
    return level[0]


def exact_copies(docs: DataFrame, keep: str = "smallest", runs: int = RUNS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which document stands for its text.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. ``keep`` says whether the ``smallest`` or ``largest`` doc_id of
    equal texts stays. Rows that repeat both id and text are counted in
    ``group_size`` and share one verdict. Returns doc_id, keep_id, group_size,
    kept, text_sha256.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = settle(texts.mapInArrow(_digests, "doc_id long, digest binary").withColumn("part", F.spark_partition_id()), "digests")
    entries = settle(rows.groupBy("part", "digest").agg(best("doc_id").alias("keep_id"), F.count("*").alias("size")), "entries")
    repeated = merge_runs(entries, keep, runs).filter("size > 1").select("digest", "keep_id", F.col("size").alias("group_size"))
    verdicts = entries.select("part", "digest").join(repeated, "digest")
    return (rows.join(verdicts, ["part", "digest"], "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256")))


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each text.

    Where rows share an id, each is judged by its own text. Rows without an
    id all stay.
    """
    verdicts = settle(exact_copies(docs, keep).select("doc_id", "kept", F.col("text_sha256").alias("_sha256")), "verdicts")
    shared = settle(verdicts.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 AND doc_id IS NOT NULL").select("doc_id"), "shared_ids")
    dropped = verdicts.filter("NOT kept").select("doc_id")
    if shared.isEmpty():
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    alone = docs.join(dropped.union(shared), "doc_id", "left_anti")
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = docs.join(shared, "doc_id", "left_semi").withColumn("_sha256", F.sha2(text, 256)).dropDuplicates(["doc_id", "_sha256"])
    kept = rows.join(verdicts.filter("kept"), ["doc_id", "_sha256"], "left_semi")
    return alone.select(*docs.columns).union(kept.select(*docs.columns))


def documents_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text of the corpus; the newest (largest id) stays."""
    return exact_copies(read_documents(spark, data_dir, "doc_id", "text"), keep="largest")
