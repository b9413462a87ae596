"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Bands of its MinHash minima bring
likely copies into common buckets; the lowest bits of all minima, packed, then
estimate a pair's similarity by counting bits, and pairs that may be similar
enough are confirmed on their full sets.

Buckets of any size are handled without listing their pairs. Documents with
equal sets are one. In a few turns, each document is compared with one member of
each of its buckets that it is not yet connected with, which joins nearly all of
any group of copies. Then the documents of one bucket that are still apart are
compared, all of them, in blocks; only pairs that are similar leave a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidewell.llm.common import if_small, read_documents, settle
from tidewell.llm.components import components

ROWS = 5
BANDS = 38
MINIMA = 192
#: Bits kept of each minimum; 32 minima fill one 64-bit word of the signature.
BITS = 2
SIGNATURE_WORDS = MINIMA * BITS // 64
#: Pairs whose estimated similarity falls short by more are not confirmed: over five standard errors.
MARGIN = 0.2
#: Turns in which documents are compared with one member of each bucket, before all that are still apart are.
TURNS = 3
#: Documents of one bucket are compared in blocks of about this many.
BLOCK = 1024
BYTES_AT_ONCE = 1 << 20

_draw = np.random.Generator(np.random.PCG64(7))
BYTE_VALUES = _draw.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
PLACES = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
MULTIPLIERS = _draw.integers(1, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
ADDENDS = _draw.integers(0, 1 << 63, MINIMA, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles (A-Z lower-cased).

    A text with fewer words than a shingle is one shingle; without words, none.
    """
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    space = BYTE_VALUES[data] == 0
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    letters = BYTE_VALUES[data] * PLACES[place & 0xFFFF] * (2 * (place >> 16) + 1).astype(np.uint64)
    hashed = _mix(np.add.reduceat(letters, starts))
    last = np.searchsorted(starts, ends).tolist()
    rolled = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for i in range(words):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashed[i:i + len(rolled)]
    rolled, out = _mix(rolled), []
    for a, b in zip([0, *last], last):
        if b - a >= words:
            out.append(np.unique(rolled[a:b - words + 1]))
        else:
            out.append(np.frombuffer(hashlib.blake2b(hashed[a:b].tobytes(), digest_size=8).digest(), np.uint64)[:b - a])
    return out


def in_slices(texts: pd.Series) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about BYTES_AT_ONCE bytes."""
    some, size = [], 0
    for text in texts:
        some.append(bytes(text))
        size += len(text)
        if size >= BYTES_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def sketch(shingles: np.ndarray) -> tuple[bytes | None, list[int], list[int]]:
    """Digest of a set, its band keys, and its packed b-bit signature."""
    if not len(shingles):
        return None, [], []
    minima = np.full(MINIMA, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        some = shingles[i:i + 4096]
        minima = np.minimum(minima, (some * MULTIPLIERS[:, None] + ADDENDS[:, None]).min(axis=1))
    minima = _mix(minima)
    keys = np.zeros(BANDS, np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minima[:ROWS * BANDS].reshape(BANDS, ROWS).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    low = (minima & np.uint64((1 << BITS) - 1)).reshape(SIGNATURE_WORDS, -1)
    packed = np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=1)
    return hashlib.md5(shingles.tobytes()).digest(), keys.view(np.int64).tolist(), packed.view(np.int64).tolist()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id, band keys and signature of every document."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), *sketch(s)) for texts in in_slices(batch["text"]) for s in shingle_sets(texts, words)]
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys", "signature"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return settle(_texts(docs).mapInPandas(
        sketched, "doc_id long, n_shingles long, set_id binary, keys array<long>, signature array<long>"), "sketches")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the packed shingle hashes of every document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in in_slices(batch["text"]):
                yield pd.DataFrame({"doc_id": batch["doc_id"].array[done:done + len(texts)],
                                    "shingles": [s.tobytes() for s in shingle_sets(texts, words)]})
                done += len(texts)

    return _texts(docs).mapInPandas(hashed, "doc_id long, shingles binary")


def similarity(a: Column, b: Column) -> Column:
    """Estimated similarity of two signatures, corrected for low bits that agree by chance."""
    differ = F.lit(0)
    for i in range(SIGNATURE_WORDS):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - differ / MINIMA / (1 - 0.5 ** BITS)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share ``percent`` or more of their union."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            out.append(100 * both >= percent * ((len(x) + len(y)) // 8 - both))
        return pd.Series(out)

    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    return settle(side("a").join(if_small(pairs), "a").join(side("b"), "b").filter(similar("set_a", "set_b")).select("a", "b"), "links")


def likely_links(buckets: DataFrame, signed: DataFrame, percent: int, turn: int) -> DataFrame:
    """For each document at most one pair (a, b) with the centre of one of its buckets, in another component.

    The first turn's centres are the smallest doc_ids, later ones are drawn
    anew each turn. Of centres that are surely similar enough the smallest
    doc_id is taken, so that a group gathers around few of its members.
    """
    draw = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", "key", F.lit(turn))
    centres = settle(buckets.groupBy("key").agg(F.min_by(F.struct("doc_id", "component"), draw).alias("centre")), "centres")
    side = lambda c: signed.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"s_{c}"))
    sure = F.col("estimate") >= percent / 100 + MARGIN / 4
    return (buckets.join(centres, "key").filter("component <> centre.component")
            .select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b")).distinct()
            .join(side("a"), "a").join(side("b"), "b")
            .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .withColumn("estimate", similarity(F.col("s_a"), F.col("s_b"))).filter(F.col("estimate") >= percent / 100 - MARGIN)
            .groupBy("a").agg(F.max_by("b", F.struct(sure, F.when(sure, -F.col("b")), "estimate", "b")).alias("b")))


def still_apart(buckets: DataFrame, parts: DataFrame) -> DataFrame:
    """The buckets that hold documents of more than one component."""
    placed = settle(buckets.select("key", "n", "doc_id").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")), "placed")
    apart = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least <> most")
    return settle(placed.join(settle(apart.select("key"), "apart"), "key"), "placed")


@F.pandas_udf(BinaryType())
def shortened(shingles: pd.Series) -> pd.Series:
    """The lower halves of packed shingle hashes, in order."""
    return shingles.map(lambda s: np.sort(np.frombuffer(s, np.uint64).astype(np.uint32)).tobytes())


def pairs_apart(buckets: DataFrame, percent: int) -> DataFrame:
    """All pairs of one bucket in different components whose shortened sets are similar enough.

    ``buckets`` has key, n (rows of the key), doc_id, component, n_shingles,
    signature, keys and shortened shingles. Each row goes to one task per pair
    of blocks it is part of. A pair with several common buckets is compared in
    the first of them. Shortened hashes can only add to what two sets share,
    so no similar pair is missed.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (buckets.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"p": F.least("own", "other"), "q": F.greatest("own", "other")}))
    order = ["key", "p", "q"]
    least = percent / 100 - MARGIN

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, part, sizes = (group[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
        signs, keys = (np.stack(group[c].to_numpy()) for c in ("signature", "keys"))
        signs, band = signs.view(np.uint64), int(np.argmax(keys[0] == group["key"].iloc[0]))
        sets = [np.frombuffer(s, np.uint32) for s in group["shingles"]]
        found = []
        for i in range(len(ids) - 1):
            rest = np.flatnonzero((part[i + 1:] != part[i]) & (100 * np.minimum(sizes[i + 1:], sizes[i])
                                                              >= percent * np.maximum(sizes[i + 1:], sizes[i]))) + i + 1
            x = signs[rest] ^ signs[i]
            differ = np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=1)
            near = rest[1 - differ / MINIMA / (1 - 0.5 ** BITS) >= least]
            near = near[~(keys[near, :band] == keys[i, :band]).any(axis=1)]
            for j in near.tolist():
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def in_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[order].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts[:-1]], cuts):
                yield compare(held.iloc[a:b])
            held = held.iloc[cuts[-1] if len(cuts) else 0:]
        if held is not None:
            yield compare(held)

    return (dealt.select(*order, "doc_id", "component", "n_shingles", "signature", "keys", "shingles").repartition(*order)
            .sortWithinPartitions(*order).mapInPandas(in_runs, "a long, b long").distinct())


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its group of near copies.

    Two documents are linked if their sets of ``words``-word shingles share
    ``percent`` of their union; a group is all that links reach. Texts without
    words are linked with nothing. Returns doc_id, n_shingles, component_id
    (the group's smallest doc_id) and kept (whether the row is that document).
    """
    rows = sketches(docs, words)
    same = settle(rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "sets")
    repeated = settle(same.filter("copies > 1").drop("copies"), "repeated")
    copies = rows.select("doc_id", "set_id").join(repeated, "set_id").filter("doc_id <> first").select("doc_id")
    distinct = rows.filter("n_shingles > 0").join(if_small(settle(copies, "copies")), "doc_id", "left_anti")

    bands = distinct.select("doc_id", F.explode("keys").alias("key"))
    shared = settle(bands.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "shared")
    buckets = settle(bands.join(shared, "key"), "buckets")
    involved = settle(buckets.select("doc_id").distinct(), "involved")
    signed = settle(distinct.select("doc_id", "n_shingles", "signature", "keys").join(if_small(involved), "doc_id"), "signed")
    sets = settle(full_sets(docs.join(if_small(involved), "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]), "full_sets")

    links = None
    placed = buckets.withColumn("component", F.col("doc_id"))
    for turn in range(TURNS):
        new = confirmed(settle(likely_links(placed, signed, percent, turn), "likely"), sets, percent)
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        placed = still_apart(buckets, components(links))
    short = sets.select("doc_id", shortened("shingles").alias("shingles"))
    rest = placed.join(signed, "doc_id").join(short, "doc_id")
    more = confirmed(settle(pairs_apart(rest, percent), "apart_pairs"), sets, percent)
    parts = components(more if links is None else links.union(more))

    return (rows.select("doc_id", "n_shingles", "set_id").join(repeated, "set_id", "left")
            .withColumn("node", F.coalesce("first", "doc_id")).join(parts, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are near copies of one with a smaller doc_id."""
    dropped = near_copies(docs, words, percent).filter("NOT kept").select("doc_id")
    return docs.join(if_small(settle(dropped, "dropped")), "doc_id", "left_anti").select(*docs.columns)


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_copies(read_documents(spark, data_dir, "doc_id", "text"), words=2, percent=80)
