"""Sharding by a k-d tree over document metadata.

A node is split at the weighted median (by bytes) of its widest dimension
until it is one shard. Medians are found on the cluster, by counting bytes per
value of a few leading bits at a time; the driver sees one row per node.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import number_rows, read_documents, settle

#: A split may miss its goal by this share of its node before a group of equal texts at the cut is moved as a whole.
TOLERANCE = 0.002
#: Groups that are moved to one side of a cut before the next one simply goes where most of it lies.
MOST_MOVES = 3
DIMENSIONS = ("length_at", "source_at", "lang_at")
BITS = 16


def points(docs: DataFrame) -> DataFrame:
    """Sizes (UTF-8 bytes plus 1) and coordinates from 0 to 2^31 of documents with text, source and lang.

    Length counts by its logarithm; names are placed by their hash. Nulls have
    places of their own. Equal texts share one place, that of their copy with
    the smallest coordinates, whatever their sources and languages are.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(1 << 31))
    rows = settle(docs.select(
        "doc_id", size.alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.floor(F.log(size.cast("double")) * 9.9e7).alias("length_at"),
        F.struct(place("source").alias("source_at"), place("lang").alias("lang_at")).alias("names_at")), "places")
    shared = (rows.groupBy("text_hash", "size").agg(F.count("*").alias("copies"), F.min("names_at").alias("shared_at"))
              .filter("copies > 1").drop("copies"))
    return (rows.join(shared, ["text_hash", "size"], "left").withColumn("at", F.coalesce("shared_at", "names_at"))
            .select("doc_id", "size", "text_crc32", "length_at", "at.source_at", "at.lang_at"))


def per_node(values: dict[int, object]) -> Column:
    """The value for the row's node."""
    chain = reduce(lambda c, kv: c.when(F.col("node") == kv[0], kv[1]), values.items(), F)
    return chain if values else F.lit(None)


class Cut(NamedTuple):
    """Where a node's ``key`` splits it: keys below ``key`` go left, as does the ``part`` of its rows at ``key``.

    Keys in ``left`` and ``right`` go there whatever their order.
    """

    key: int
    part: float
    left: list[int]
    right: list[int]


def _reach(rows: DataFrame, goal: dict[int, float]) -> dict[int, tuple[int, int, int, int]]:
    """Per node the key at which its bytes, in order of key, reach the goal: (key, bytes before it, bytes at it, rows at it)."""
    prefix, below, weight, n_rows = dict.fromkeys(goal, 0), dict.fromkeys(goal, 0), {}, {}
    for shift in range(64 - BITS, -1, -BITS):
        digit = F.shiftright("key", shift)
        inside = rows if shift == 64 - BITS else rows.filter(F.shiftright("key", shift + BITS) == per_node(prefix))
        order = Window.partitionBy("node").orderBy("digit")
        found = (inside.withColumn("digit", digit).groupBy("node", "digit").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                 .withColumn("through", F.sum("bytes").over(order)).withColumn("last", F.lead("digit").over(order).isNull())
                 .filter((F.col("through") >= per_node({n: goal[n] - below[n] for n in goal})) | F.col("last"))
                 .groupBy("node").agg(F.min(F.struct("digit", "through", "bytes", "rows")).alias("cut")).collect())
        for r in found:
            prefix[r.node], weight[r.node], n_rows[r.node] = r.cut.digit, r.cut.bytes, r.cut.rows
            below[r.node] += r.cut.through - r.cut.bytes
    return {n: (prefix[n], below[n], weight[n], n_rows[n]) for n in weight}


def _among(keys: dict[int, list[int]]) -> Column:
    """Whether the row's key is listed for its node."""
    listed = [(F.col("node") == n) & F.col("key").isin(k) for n, k in keys.items() if k]
    return reduce(lambda a, b: a | b, listed, F.lit(False))


def medians(rows: DataFrame, shares: dict[int, float]) -> dict[int, Cut]:
    """The cut of each node that leaves its share of the node's bytes on the left.

    A group of equal texts that lies across the cut goes to one side whole, and
    the cut moves to make up for it. Only a group too large for either side is dealt apart.
    """
    total = {r.node: r.bytes for r in rows.groupBy("node").agg(F.sum("size").alias("bytes")).collect()}
    goal = {n: total[n] * s for n, s in shares.items() if n in total}
    room = {n: total[n] - goal[n] for n in goal}
    left, right = {n: [] for n in goal}, {n: [] for n in goal}
    cuts: dict[int, Cut] = {}
    while goal:
        moved = {n: left[n] + right[n] for n in goal}
        found = _reach(rows.filter(F.col("node").isin(list(goal)) & ~_among(moved)), goal)
        for n in list(goal):
            if n not in found:  # every key has its side by now
                cuts[n] = Cut(-1, 0.0, left[n], right[n])
                del goal[n]
                continue
            key, below, weight, n_rows = found[n]
            part = min(max((goal[n] - below) / weight, 0.0), 1.0)
            miss = min(part, 1 - part) * weight
            near = miss <= TOLERANCE * total[n] or n_rows == 1
            too_large = weight > max(goal[n], room[n])
            if near or too_large or len(moved[n]) == MOST_MOVES:
                cuts[n] = Cut(key, part if too_large and not near else float(round(part)), left[n], right[n])
                del goal[n]
            elif weight <= goal[n]:
                left[n].append(key)
                goal[n] -= weight
            else:
                right[n].append(key)
                room[n] -= weight
    return cuts


def kd_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to a table of :func:`points`, with near equal bytes in each.

    Equal texts go to one shard. Only where they are more than a shard can hold
    are their rows dealt to several, by doc_id.
    """
    rows = rows.withColumn("node", F.lit(0))
    size = {0: shards}  # node -> shards below it; a node is named by its first shard
    while any(n > 1 for n in size.values()):
        split = {n: k for n, k in size.items() if k > 1}
        spans = (rows.filter(F.col("node").isin(list(split))).groupBy("node")
                 .agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect())
        if not spans:
            break
        widest = {r.node: F.col(max(DIMENSIONS, key=lambda d: r[d])) for r in spans}
        keyed = rows.withColumn("key", F.shiftleft(per_node(widest), 32).bitwiseOR(F.col("text_crc32")))
        cuts = medians(keyed.filter(F.col("node").isin(list(widest))), {n: (split[n] // 2) / split[n] for n in widest})
        dealt = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
        at, part = (per_node({n: F.lit(c[i]) for n, c in cuts.items()}) for i in (0, 1))
        right = (_among({n: c.right for n, c in cuts.items()})
                 | (~_among({n: c.left for n, c in cuts.items()}) & ((F.col("key") > at) | ((F.col("key") == at) & (dealt >= part)))))
        first = per_node({n: F.lit(n + split[n] // 2) for n in cuts})
        rows = keyed.withColumn("node", F.when(right, first).otherwise(F.col("node"))).drop("key")
        size = {m: k for n, s in size.items() for m, k in ([(n, s)] if s == 1 else [(n, s // 2), (n + s // 2, s - s // 2)])}
    return rows.withColumnRenamed("node", "shard")


def shards_for(rows: DataFrame, target_bytes: int) -> int:
    """How many shards hold the rows at ``target_bytes`` each."""
    return max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))


def documents_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near equal bytes."""
    rows = settle(points(read_documents(spark, data_dir, "doc_id", "text", "source", "lang")), "points")
    placed = number_rows(kd_shards(rows, 8), "shard", ["text_crc32", "doc_id"], "shards")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
