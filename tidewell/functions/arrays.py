"""Array lambdas over device samples, evaluated inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plus_one(samples: Column) -> Column:
    """Each element plus one; NULL elements stay NULL, shape kept."""
    return F.transform(samples, lambda x: x + 1)


def relative_to(samples: Column, base: Column) -> Column:
    """Each element minus an outer column of the same row."""
    return F.transform(samples, lambda x: x - base)


def weighted_by_position(samples: Column) -> Column:
    """Each element times its zero-based position."""
    return F.transform(samples, lambda x, i: x * i)


def burst_totals(groups: Column) -> Column:
    """Sum of every inner array: NULL elements ignored, 0 when empty, NULL for a NULL inner array."""
    return F.transform(groups, lambda g: F.aggregate(g, F.lit(0).cast("bigint"),
                                                     lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("bigint")))
