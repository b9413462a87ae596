"""Apply a change feed as a stream, one micro-batch at a time.

Each micro-batch is folded into the stored state with
:func:`tidewell.operators.cdc.merge_state` (winning event per key, deletes
kept as tombstones with their sequence value) and both the state and the
current rows are published as new table versions named by the batch id.
The fold is a maximum, so the result does not depend on the order or the
grouping of the batches, and a replayed batch (``foreachBatch`` is
at-least-once) finds its versions already written and changes nothing.
Optionally the state is stored by hash bucket of the key, and a batch then
rewrites only the buckets its keys fall in. No
watermark is used: a watermark would drop exactly the late events that CDC
must honour.

A truncate event clears everything at or below its sequence value; the
greatest truncate point seen is kept as a one-row table beside the state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.operators import cdc
from tidewell.operators.tables import publish, publish_partitions
from tidewell.sources.files import path_exists
from tidewell.streaming.sinks import batch_version


BUCKET = "_bucket"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Hash bucket of a key, the unit in which state is read and rewritten."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def touched_buckets(batch: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    """The buckets a batch's keys fall in: at most ``buckets`` values, whatever the batch size."""
    return sorted(r[0] for r in batch.select(key_bucket(keys, buckets)).distinct().collect() if r[0] is not None)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, *, keys: Sequence[str], sequence_by: str,
                state_table: str, current_table: str, root: str, delete_when: Column | None = None,
                truncate_when: Column | None = None, except_columns: Sequence[str] = (),
                buckets: int | None = None) -> None:
    """Fold one batch of change events into the state and republish the current rows.

    Without ``buckets`` the state and the current rows are rewritten whole
    each batch. With ``buckets`` they are stored by hash bucket of the key
    and a batch reads (by partition pruning) and rewrites only the buckets
    its keys fall in; that pays when a batch touches far fewer keys than
    there are buckets, as with frequent small triggers over a large state. A
    new truncate point touches every bucket.
    """
    keys = list(keys)
    token = batch_version(spark, batch_id)
    has_state = spark.catalog.tableExists(state_table)
    point_table = f"{state_table}_truncate"
    before = after = None
    if truncate_when is not None:
        is_truncate = F.coalesce(truncate_when, F.lit(False))
        before = spark.table(point_table).first()[0] if spark.catalog.tableExists(point_table) else None
        newest = batch.filter(is_truncate).agg(F.max(sequence_by)).first()[0]
        after = max(v for v in (before, newest) if v is not None) if (before, newest) != (None, None) else None
        batch = batch.filter(~is_truncate)
    point = F.lit(after) if after is not None else None
    if not buckets:
        state = spark.table(state_table) if has_state else None
        new_state = cdc.merge_state(state, batch, keys, sequence_by, delete_when=delete_when,
                                    except_columns=except_columns, truncate_point=point)
        stored_state = publish(new_state, state_table, root, version=token)
        publish(stored_state.filter(~F.col("_is_delete")).drop("_seq", "_is_delete"), current_table, root,
                version=token)
        _publish_point(spark, batch, sequence_by, after, point_table, root, token, truncate_when)
        return
    touched = touched_buckets(batch, keys, buckets)
    if after is not None and after != before and has_state:
        # A new truncate point clears rows in every bucket.
        stored = [int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {state_table}").collect()]
        touched = sorted(set(touched) | set(stored))
    state = None
    if has_state:
        state = spark.table(state_table).filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
    new_state = cdc.merge_state(state, batch, keys, sequence_by, delete_when=delete_when,
                                except_columns=except_columns, truncate_point=point)
    new_state = new_state.withColumn(BUCKET, key_bucket(keys, buckets))
    stored_state = publish_partitions(new_state, state_table, root, BUCKET, token, touched)
    current = (stored_state.filter(F.col(BUCKET).isin(touched)).filter(~F.col("_is_delete"))
               .drop("_seq", "_is_delete"))
    publish_partitions(current, current_table, root, BUCKET, token, touched)
    _publish_point(spark, batch, sequence_by, after, point_table, root, token, truncate_when)


def _publish_point(spark: SparkSession, batch: DataFrame, sequence_by: str, after, point_table: str, root: str,
                   token: str, truncate_when: Column | None) -> None:
    """Publish the truncate point last: a batch replayed after a failure still sees the old
    point and clears the state again."""
    if truncate_when is None:
        return
    kept_type = dict(batch.dtypes)[sequence_by]
    publish(spark.createDataFrame([(after,)], f"point {kept_type}"), point_table, root, version=token)


def apply_changes_stream(changes: DataFrame, *, keys: Sequence[str], sequence_by: str, state_table: str,
                         current_table: str, root: str, checkpoint: str, delete_when: Column | None = None,
                         truncate_when: Column | None = None, except_columns: Sequence[str] = (),
                         available_now: bool = True, buckets: int | None = None,
                         query_name: str | None = None) -> StreamingQuery:
    """Start the streaming application of a change feed (see the module notes)."""
    spark = changes.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, keys=keys, sequence_by=sequence_by, state_table=state_table,
                    current_table=current_table, root=root, delete_when=delete_when,
                    truncate_when=truncate_when, except_columns=except_columns, buckets=buckets)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def apply_history_batch(spark: SparkSession, batch: DataFrame, batch_id: int, *, keys: Sequence[str],
                        sequence_by: str, events_table: str, history_table: str, root: str,
                        delete_when: Column | None = None, except_columns: Sequence[str] = (),
                        buckets: int = 16) -> None:
    """Fold one batch into the kept events and rebuild the history of the buckets it touches.

    The kept events are one row per (key, sequence value), reduced as in
    :func:`tidewell.operators.cdc.scd2_history`, stored by hash bucket of the
    key like the history itself. Only the buckets holding a key of the batch
    are read, rebuilt and republished; the history of every other key keeps
    its files, so a late event rewrites the history of its own bucket only.
    """
    token = batch_version(spark, batch_id)
    keys = list(keys)
    payload = [c for c in batch.columns if c not in set(keys) | {sequence_by} | set(except_columns)]
    touched = touched_buckets(batch, keys, buckets)
    flagged = batch.withColumn(
        "_is_delete", F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False))
    events = flagged.select(*keys, F.col(sequence_by).alias(cdc.START_AT), "_is_delete", *payload)
    if spark.catalog.tableExists(events_table):
        events = spark.table(events_table).filter(F.col(BUCKET).isin(touched)).drop(BUCKET).unionByName(events)
    winner = F.max(F.struct(F.col("_is_delete"), *[F.col(c) for c in payload]))
    kept = (events.groupBy(*keys, cdc.START_AT).agg(winner.alias("_w"))
            .select(*keys, cdc.START_AT, "_w._is_delete", *[F.col(f"_w.{c}").alias(c) for c in payload])
            .withColumn(BUCKET, key_bucket(keys, buckets)))
    stored = publish_partitions(kept, events_table, root, BUCKET, token, touched)
    part = stored.filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
    rebuilt = (cdc.next_in_sequence(part, keys, cdc.START_AT, cdc.END_AT)
               .filter(~F.col("_is_delete")).select(*keys, *payload, cdc.START_AT, cdc.END_AT)
               .withColumn(BUCKET, key_bucket(keys, buckets)))
    publish_partitions(rebuilt, history_table, root, BUCKET, token, touched)


def history_stream(changes: DataFrame, *, keys: Sequence[str], sequence_by: str, events_table: str,
                   history_table: str, root: str, checkpoint: str, delete_when: Column | None = None,
                   except_columns: Sequence[str] = (), available_now: bool = True,
                   buckets: int = 16) -> StreamingQuery:
    """Keep the type 2 history of a change feed with a stream, batch by batch."""
    spark = changes.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        apply_history_batch(spark, batch, batch_id, keys=keys, sequence_by=sequence_by, events_table=events_table,
                            history_table=history_table, root=root, delete_when=delete_when,
                            except_columns=except_columns, buckets=buckets)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- merge on read


def append_batch_winners(spark: SparkSession, batch: DataFrame, batch_id: int, *, keys: Sequence[str],
                         sequence_by: str, log_root: str, delete_when: Column | None = None,
                         truncate_when: Column | None = None, except_columns: Sequence[str] = ()) -> None:
    """Merge-on-read write: store only this batch's winning event per key, in the batch's own folder.

    The micro-batch reads no state at all, so its cost follows the batch,
    however large the state. A replayed batch overwrites its own folder with
    the same rows. Truncate points go to a folder of their own.
    """
    if truncate_when is not None:
        is_truncate = F.coalesce(truncate_when, F.lit(False))
        (batch.filter(is_truncate).agg(F.max(sequence_by).alias("point")).filter("point IS NOT NULL")
         .write.mode("overwrite").parquet(f"{log_root}/truncates/_batch={batch_id}"))
        batch = batch.filter(~is_truncate)
    winners = cdc.latest_events(batch, keys, sequence_by, delete_when=delete_when, except_columns=except_columns)
    winners.write.mode("overwrite").parquet(f"{log_root}/winners/_batch={batch_id}")


def _latest_base(spark: SparkSession, log_root: str) -> str | None:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{log_root}/base")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    done = [s.getPath().getName() for s in fs.listStatus(base)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(done, key=int) if done else None


def log_state(spark: SparkSession, log_root: str, keys: Sequence[str]) -> DataFrame:
    """State folded from the latest compacted base and the batch winners after it.

    Winners at or before the base's batch are skipped by partition pruning;
    reading them again would not change the result, because the fold is a
    maximum.
    """
    keys = list(keys)
    parts = []
    base = _latest_base(spark, log_root)
    winners = spark.read.parquet(f"{log_root}/winners")
    if base is not None:
        parts.append(spark.read.parquet(f"{log_root}/base/{base}"))
        winners = winners.filter(F.col("_batch") > int(base))
    parts.append(winners.drop("_batch"))
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    payload = [c for c in combined.columns if c not in set(keys) | {"_seq", "_is_delete"}]
    folded = (combined.groupBy(*keys).agg(F.max(F.struct("_seq", "_is_delete", *payload)).alias("_w"))
              .select(*keys, "_w._seq", "_w._is_delete", *[F.col(f"_w.{c}").alias(c) for c in payload]))
    if path_exists(spark, f"{log_root}/truncates"):
        point = spark.read.parquet(f"{log_root}/truncates").agg(F.max("point")).scalar()
        folded = folded.filter(point.isNull() | (F.col("_seq") > point))
    return folded


def log_current(spark: SparkSession, log_root: str, keys: Sequence[str]) -> DataFrame:
    """Current rows (type 1) of a merge-on-read change log."""
    return log_state(spark, log_root, keys).filter(~F.col("_is_delete")).drop("_seq", "_is_delete")


def compact_log(spark: SparkSession, log_root: str, keys: Sequence[str]) -> str:
    """Fold the log into a new base named by the last batch it covers; later reads start there."""
    batches = spark.read.parquet(f"{log_root}/winners").agg(F.max("_batch")).first()[0]
    target = f"{log_root}/base/{int(batches)}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        log_state(spark, log_root, keys).write.mode("overwrite").parquet(target)
    return target


def fold_log(spark: SparkSession, log_root: str, keys: Sequence[str]) -> DataFrame:
    """Compact the log and show what readers saw before and see now.

    One row per key found in either read: the row read after the fold and
    ``unchanged``, whether the read before it gave an equal one.
    """
    before_path = f"{log_root}/reads/{uuid.uuid4().hex[:12]}"
    log_current(spark, log_root, keys).write.parquet(before_path)
    compact_log(spark, log_root, keys)
    before, after = spark.read.parquet(before_path), log_current(spark, log_root, keys)
    payload = [c for c in after.columns if c not in set(keys)]
    side = lambda rows, name: rows.select(*keys, F.struct(*payload).alias(name))
    both = side(before, "before").join(side(after, "after"), list(keys), "full")
    return both.select(*keys, "after.*", F.col("before").eqNullSafe(F.col("after")).alias("unchanged"))


def apply_changes_log_stream(changes: DataFrame, *, keys: Sequence[str], sequence_by: str, log_root: str,
                             checkpoint: str, delete_when: Column | None = None,
                             truncate_when: Column | None = None, except_columns: Sequence[str] = (),
                             available_now: bool = True) -> StreamingQuery:
    """Start a merge-on-read change stream (see :func:`append_batch_winners`)."""
    spark = changes.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        append_batch_winners(spark, batch, batch_id, keys=keys, sequence_by=sequence_by, log_root=log_root,
                             delete_when=delete_when, truncate_when=truncate_when, except_columns=except_columns)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
