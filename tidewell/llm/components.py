"""Connected components of an edge table, without gathering edges anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import settle


def _to_roots(parents: DataFrame) -> DataFrame:
    """Pointer doubling: (node, parent) until every parent is a root."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        doubled = settle(parents.join(above, "parent").select("node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")), "parents")
        parents = doubled.drop("moved")
        if doubled.filter("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round every node points at its smallest neighbour, pointers are
    followed to their roots, and the edges between roots make the next round.
    """
    found = None
    edges = edges.select("a", "b")
    while True:
        both = edges.union(edges.select("b", "a"))
        roots = _to_roots(settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("parent")), "parents"))
        at = roots.select(F.col("node").alias("component"), "parent")
        found = roots.withColumnRenamed("parent", "component") if found is None else settle(
            found.join(at, "component", "left").select("node", F.coalesce("parent", "component").alias("component")), "found")
        a, b = (roots.select(F.col("node").alias(c), F.col("parent").alias(f"root_{c}")) for c in "ab")
        edges = settle(edges.join(a, "a").join(b, "b").filter("root_a <> root_b")
                       .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return found
