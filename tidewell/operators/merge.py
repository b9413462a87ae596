"""Guarded upsert of a source into a target table (``MERGE INTO``) on plain Parquet.

Semantics, per key:

============  ============  ==============  ==================================
Target row    Source row    Guard           Result
============  ============  ==============  ==================================
yes           yes           TRUE            updated from the source
yes           yes           FALSE or NULL   target row unchanged ("held"); the
                                            source row is not inserted
no            yes           n/a             inserted
yes           no            n/a             unchanged ("untouched")
============  ============  ==============  ==================================

The guard and assignment expressions refer to the two sides as ``t.<col>``
and ``s.<col>``. NULL keys never match. Two source rows matching one target
row is an error, as in SQL ``MERGE``.

The plan is one full outer join on the key, so both sides are shuffled
once on the key and every output column is a ``CASE`` over presence markers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ["updated", "held", "inserted", "untouched"]


class AmbiguousMergeError(ValueError):
    """Raised when several source rows match the same target row."""


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def check_single_match(target: DataFrame, source: DataFrame, on: str | Sequence[str]) -> None:
    """Fail when a target row would be matched by more than one source row.

    The source is checked first; the target's keys are read only when the
    source repeats a key, which a well-formed update file never does.
    """
    keys = _keys(on)
    repeated = source.groupBy(*keys).count().filter("count > 1").drop("count")
    if not repeated.limit(1).collect():
        return
    clash = repeated.join(target.select(*keys), keys, "left_semi").limit(1).collect()
    if clash:
        raise AmbiguousMergeError(f"several source rows match the target row with key {clash[0].asDict()}")


def merge_outcomes(target: DataFrame, source: DataFrame, on: str | Sequence[str], *,
                   matched_if: Column | str | None = None,
                   update: Mapping[str, Column | str] | None = None,
                   insert: Mapping[str, Column | str] | None = None,
                   check: bool = True) -> DataFrame:
    """The merged table plus ``_outcome`` (one of :data:`OUTCOMES`) per row.

    ``update`` maps target columns to new values for matched rows that pass
    the guard (all columns from the source when omitted); ``insert`` gives
    the values of inserted rows (the whole source row when omitted, else
    NULL for unlisted columns).
    """
    keys = _keys(on)
    if check:
        check_single_match(target, source, keys)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")

    def expr(e: Column | str) -> Column:
        return F.expr(e) if isinstance(e, str) else e

    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    matched = in_t & in_s
    guard = F.coalesce(expr(matched_if), F.lit(False)) if matched_if is not None else F.lit(True)
    source_cols = set(source.columns)
    out = []
    for c in target.columns:
        field_type = target.schema[c].dataType
        if update is None:
            new = F.col(f"s.{c}") if c in source_cols else F.col(f"t.{c}")
        else:
            new = expr(update[c]) if c in update else F.col(f"t.{c}")
        if insert is None:
            ins = F.col(f"s.{c}") if c in source_cols else F.lit(None)
        else:
            ins = expr(insert[c]) if c in insert else F.lit(None)
        value = (F.when(matched & guard, new.cast(field_type))
                 .when(in_t, F.col(f"t.{c}"))
                 .otherwise(ins.cast(field_type)))
        out.append(value.alias(c))
    outcome = (F.when(matched & guard, "updated").when(matched, "held")
               .when(in_t, "untouched").otherwise("inserted"))
    return joined.select(*out, outcome.alias("_outcome"))


def merge(target: DataFrame, source: DataFrame, on: str | Sequence[str], **kw) -> DataFrame:
    """The target after the merge (see :func:`merge_outcomes`)."""
    return merge_outcomes(target, source, on, **kw).drop("_outcome")


def outcome_counts(merged: DataFrame) -> DataFrame:
    """Exactly one row per outcome with its number of rows (0 if none), from one aggregate."""
    counts = merged.agg(*[F.count_if(F.col("_outcome") == o).alias(o) for o in OUTCOMES])
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {pairs}) AS (outcome, devices)")
