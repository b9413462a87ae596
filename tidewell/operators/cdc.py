"""Change data capture: apply a keyed change feed to a table.

A change feed carries, per event, the key columns, a sequence value and an
operation. The state of a key is decided by its event with the greatest
sequence value, never by arrival order, so late and repeated events are
harmless and a deleted key stays deleted until an event with a greater
sequence value inserts it again.

The reduction is written as an aggregate (``max`` over a struct whose first
field is the sequence value) instead of a ``row_number`` window. An aggregate
combines rows on the map side before the shuffle, so a key that holds a large
share of all events never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_AT = "__START_AT"
END_AT = "__END_AT"

#: Width of the slices a key's events are linked in: 30 days in seconds.
SLICE = 30 * 86400.0


def _as_list(value: str | Sequence[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def _payload_columns(changes: DataFrame, keys: list[str], sequence_by: str,
                     except_columns: Sequence[str]) -> list[str]:
    skip = set(keys) | {sequence_by} | set(except_columns)
    return [c for c in changes.columns if c not in skip]


def _prepare(changes: DataFrame, keys: list[str], sequence_by: str, delete_when: Column | None,
             truncate_when: Column | None) -> DataFrame:
    """Flag deletes, drop events at or below the last truncate, check keys."""
    flagged = changes.withColumn(
        "_is_delete", F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False))
    if truncate_when is not None:
        flagged = flagged.withColumn("_is_truncate", F.coalesce(truncate_when, F.lit(False)))
        truncates = flagged.filter("_is_truncate")
        # The truncate point is one value for the whole feed: a scalar subquery,
        # so no join is needed to compare every event against it.
        point = truncates.agg(F.max(sequence_by)).scalar()
        flagged = flagged.filter(~F.col("_is_truncate")).filter(
            point.isNull() | (F.col(sequence_by) > point)).drop("_is_truncate")
    bad_key = F.lit(False)
    for k in keys:
        bad_key = bad_key | F.col(k).isNull()
    bad = bad_key | F.col(sequence_by).isNull()
    return flagged.filter(
        F.when(bad, F.raise_error(F.lit("change event with a NULL key or sequence value")))
        .otherwise(F.lit(True)))


def latest_events(changes: DataFrame, keys: str | Sequence[str], sequence_by: str, *,
                  delete_when: Column | None = None, truncate_when: Column | None = None,
                  except_columns: Sequence[str] = ()) -> DataFrame:
    """The winning event per key, deletes included, as ``keys + _seq + _is_delete + payload``.

    On a sequence tie a delete wins; among tied upserts the greatest payload
    (compared column by column, NULL lowest) wins, so the result does not
    depend on arrival order. This is the state a streaming job keeps between
    micro-batches: tombstones and sequence values stay so that late events
    cannot revive a deleted key.
    """
    keys = _as_list(keys)
    payload = _payload_columns(changes, keys, sequence_by, except_columns)
    prepared = _prepare(changes, keys, sequence_by, delete_when, truncate_when)
    winner = F.max(F.struct(
        F.col(sequence_by).alias("_seq"), F.col("_is_delete"), *[F.col(c) for c in payload]))
    return (prepared.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, "_w._seq", "_w._is_delete", *[F.col(f"_w.{c}").alias(c) for c in payload]))


def apply_changes(changes: DataFrame, keys: str | Sequence[str], sequence_by: str, *,
                  delete_when: Column | None = None, truncate_when: Column | None = None,
                  except_columns: Sequence[str] = ()) -> DataFrame:
    """Current state (slowly changing dimension type 1) of a change feed.

    One row per key whose latest event is not a delete, with the key and the
    payload columns of that event. ``except_columns`` are dropped from the
    payload, as the operation column usually is. Inserts and updates both
    replace the whole row.
    """
    state = latest_events(changes, keys, sequence_by, delete_when=delete_when,
                          truncate_when=truncate_when, except_columns=except_columns)
    return state.filter(~F.col("_is_delete")).drop("_seq", "_is_delete")


def merge_state(state: DataFrame | None, changes: DataFrame, keys: str | Sequence[str], sequence_by: str, *,
                delete_when: Column | None = None, except_columns: Sequence[str] = (),
                truncate_point: Column | None = None) -> DataFrame:
    """Fold a batch of change events into state kept by :func:`latest_events`.

    ``state`` has columns ``keys + _seq + _is_delete + payload``. The result
    has the same shape, so a stream can apply it batch after batch; because
    the fold is a maximum it is associative and idempotent, and replaying or
    reordering batches gives the same state. With ``truncate_point`` (the
    greatest truncate sequence seen so far), state and events at or below it
    are discarded.
    """
    keys = _as_list(keys)
    batch = latest_events(changes, keys, sequence_by, delete_when=delete_when,
                          except_columns=except_columns)
    combined = batch if state is None else state.unionByName(batch)
    if truncate_point is not None:
        combined = combined.filter(truncate_point.isNull() | (F.col("_seq") > truncate_point))
    payload = [c for c in combined.columns if c not in set(keys) | {"_seq", "_is_delete"}]
    winner = F.max(F.struct("_seq", "_is_delete", *payload))
    return (combined.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, "_w._seq", "_w._is_delete", *[F.col(f"_w.{c}").alias(c) for c in payload]))


def next_in_sequence(df: DataFrame, keys: Sequence[str], order_col: str, out_col: str,
                     width: float = SLICE) -> DataFrame:
    """Add ``out_col``: the next ``order_col`` value of the same key, or NULL.

    This is ``lead(order_col)`` over ``keys``, planned so that a key with a
    very large number of rows is spread over many tasks. Each key is cut into
    slices ``width`` wide (seconds for timestamps). ``lead`` runs inside each
    slice, and the last row of a slice takes its successor from the first row
    of the key's next slice, looked up in a table with one row per key and
    slice. Slices depend on the values alone, so a recomputed task agrees
    with every other one. That table grows with the input, so it is merged
    where it lies and never sent through the driver as a broadcast.
    """
    keys = list(keys)
    sliced = df.withColumn("_slice", F.floor(F.col(order_col).cast("double") / width))
    local = sliced.withColumn(out_col, F.lead(order_col).over(Window.partitionBy(*keys, "_slice").orderBy(order_col)))
    firsts = sliced.groupBy(*keys, "_slice").agg(F.min(order_col).alias("_first"))
    following = firsts.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_slice").alias("_at"),
                              F.lead("_first").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_next"))
    same = F.col("_slice").eqNullSafe(F.col("_at"))
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{i}"))
    return (local.join(following.hint("merge"), same, "left").withColumn(out_col, F.coalesce(out_col, "_next"))
            .select(*df.columns, out_col))


def scd2_history(changes: DataFrame, keys: str | Sequence[str], sequence_by: str, *,
                 delete_when: Column | None = None, except_columns: Sequence[str] = ()) -> DataFrame:
    """Every version of every key (slowly changing dimension type 2).

    Events are reduced to one per (key, sequence value): a delete replaces the
    others, otherwise the greatest payload wins. Each kept insert or update
    opens a version; ``__START_AT`` is its sequence value and ``__END_AT`` the
    sequence value of the key's next kept event of any kind, or NULL for the
    current version. A delete closes the open version and opens none.
    Ranges are half-open and never overlap; the open versions equal
    :func:`apply_changes`.
    """
    keys = _as_list(keys)
    payload = _payload_columns(changes, keys, sequence_by, except_columns)
    prepared = _prepare(changes, keys, sequence_by, delete_when, None)
    winner = F.max(F.struct(F.col("_is_delete"), *[F.col(c) for c in payload]))
    kept = (prepared.groupBy(*keys, sequence_by).agg(winner.alias("_w"))
            .select(*keys, F.col(sequence_by).alias(START_AT), "_w._is_delete",
                    *[F.col(f"_w.{c}").alias(c) for c in payload]))
    linked = next_in_sequence(kept, keys, START_AT, END_AT)
    return linked.filter(~F.col("_is_delete")).select(*keys, *payload, START_AT, END_AT)


def as_of(history: DataFrame, point: Column | str) -> DataFrame:
    """The versions current at ``point``: ``__START_AT <= point < __END_AT``.

    The result equals :func:`apply_changes` over the events with a sequence
    value at or below ``point``. Plain range predicates, so a history table
    stored sorted or clustered on ``__START_AT`` skips files.
    """
    p = F.lit(point) if isinstance(point, str) else point
    cond = (F.col(START_AT) <= p) & (F.col(END_AT).isNull() | (p < F.col(END_AT)))
    return history.filter(cond).drop(START_AT, END_AT)


def retention_purge(history: DataFrame, now: Column | str, retention_hours: int = 168) -> DataFrame:
    """Drop versions that stopped being current before ``now - retention``.

    Current versions (``__END_AT`` NULL) are always kept. After a purge,
    :func:`as_of` is valid only from the cutoff onward.
    """
    n = F.lit(now).cast("timestamp") if isinstance(now, str) else now
    cutoff = n - F.make_interval(hours=F.lit(retention_hours))
    return history.filter(F.col(END_AT).isNull() | (F.col(END_AT) >= cutoff))
