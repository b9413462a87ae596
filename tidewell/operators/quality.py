"""Data-quality expectations and key checks.

An expectation is a named row predicate with a policy for rows that break
it: ``warn`` keeps them, ``drop`` removes them, ``fail`` stops the update.
Only TRUE passes; NULL is a violation. Violations of every rule are counted
on the input, before any row is dropped, as metrics of the same job that
writes the output (``DataFrame.observe``), so counting costs no extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

POLICIES = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Expectation:
    """``CONSTRAINT name EXPECT (condition) [ON VIOLATION DROP ROW | FAIL UPDATE]``."""

    name: str
    condition: Column | str
    on_violation: str = "warn"

    def __post_init__(self):
        if self.on_violation not in POLICIES:
            raise ValueError(f"on_violation must be one of {POLICIES}")

    def passes(self) -> Column:
        cond = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(cond, F.lit(False))


def violation_metrics(rules: Sequence[Expectation]) -> list[Column]:
    """Aggregate columns: ``rows`` and one violation count per rule name."""
    return [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(~r.passes()).alias(r.name) for r in rules]


def expect(df: DataFrame, rules: Sequence[Expectation], name: str = "expectations"
           ) -> tuple[DataFrame, Observation]:
    """Apply expectations; returns the output rows and the metrics handle.

    The metrics (``rows`` and a count per rule) are filled once an action
    runs on the returned DataFrame. A ``fail`` rule raises an error naming
    the rule from inside the job, so a failing write publishes nothing; it is
    a filter, not a projection, so the optimizer cannot prune it away.
    """
    observation = Observation(name)
    out = df.observe(observation, *violation_metrics(rules))
    for r in rules:
        if r.on_violation == "drop":
            out = out.filter(r.passes())
        elif r.on_violation == "fail":
            out = out.filter(F.when(r.passes(), F.lit(True)).otherwise(
                F.raise_error(F.lit(f"expectation {r.name} failed: {r.condition}"))))
    return out, observation


def violation_counts(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """One row per rule: ``rule``, ``violations``, ``rows``, from one aggregate pass."""
    counts = df.agg(*violation_metrics(rules))
    pairs = ", ".join(f"'{r.name}', `{r.name}`" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)", "rows")


def report(observation: Observation, rules: Sequence[Expectation]) -> list[tuple[str, int, int]]:
    """``(rule, violations, rows)`` from filled metrics."""
    m = observation.get
    return [(r.name, int(m[r.name]), int(m["rows"])) for r in rules]


def check_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Key values that break a primary key: repeated values, and NULL if any.

    One row per offending value with ``rows``, the number of rows holding
    it. A grouped count, combined map-side, so a value held by a large share
    of rows costs no more than any other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter((F.col("rows") > 1) | any_null)
