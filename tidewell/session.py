"""Session and workspace helpers.

Every job that writes tables or checkpoints takes a root folder. When a
caller does not give one, the job asks :func:`workspace` for a fresh folder
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
that intermediate tables survive the loss of any executor. A machine-local
temporary folder is used only when Spark runs in local mode and no
checkpoint folder has been configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_FALLBACK = "tidewell.localCheckpointRoot"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidewell",
                  **conf: str) -> SparkSession:
    """A session with the settings the library's jobs assume.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, and no web UI. ``conf`` adds or overrides
    settings; a double underscore in a keyword stands for a dot, so
    ``spark__checkpoint__dir="/shared/ck"`` sets ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.schemaInference", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up many given files in a few tasks per core.

    By default each file gets a task of its own, which takes far longer to
    start than to look up its file. Streams look files up while they run, so wait
    for them inside.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode without that setting, a temporary folder is created once
    per application and used from then on. On a cluster the setting is
    required, because executors on other machines cannot see a local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    remembered = spark.conf.get(_LOCAL_FALLBACK, None)
    if remembered:
        return remembered
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs keep their tables and checkpoints there")
    root = tempfile.mkdtemp(prefix="tidewell-")
    spark.conf.set(_LOCAL_FALLBACK, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job (tables and checkpoints)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, root: str, label: str) -> str:
    """Create a catalog database located under ``root`` for one run's tables.

    Table names of a job stay plain (``devices``, ``books_silver``) while two
    runs in one session never see each other's tables.
    """
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/_db'")
    return name
