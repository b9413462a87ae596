"""Removing passages that occur more than once, by sorting text suffixes.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else in the corpus. Sorting every suffix of a corpus would move each
byte hundreds of times, so windows (strings of ``length`` bytes) are dealt out
first: a window belongs to the smallest hash of the 32-byte strings inside it,
which equal windows share. A run of neighbouring windows around one such string
is a segment, and segments travel as a whole.

Equal segments are found by digest and never compared again. What is left, a
segment whose hash occurs elsewhere in another setting, is suffix-sorted in
tasks: multikey quicksort orders the suffixes by their first bytes, and blind
tries, which look only at the places where suffixes part, order the groups with
long common prefixes. A hash with very many settings is sorted in slices, which
then exchange one digest per distinct window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import read_documents, settle

LENGTH = 200
ANCHOR = 32
#: Bytes by which multikey quicksort orders suffixes before blind tries take over.
SHALLOW = 32
#: Segments of one hash that are sorted together.
SLICE = 4096
BYTES_AT_ONCE = 1 << 21
WINDOWS_AT_ONCE = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits that hold a place in the text while the smallest hash is sought.
PLACE = np.uint64((1 << 20) - 1)


def words_at(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from every position on as one number (a view, nothing is copied)."""
    return np.ndarray((max(len(data) - 7, 0),), f"{order}u8", data, strides=(1,))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two, by multiplication and shifts."""
    out = a * MIX
    out ^= out >> np.uint64(29)
    out += b
    out *= MIX
    out ^= out >> np.uint64(32)
    return out


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: a mark and hash of its anchor, and a hash of the whole window.

    The anchor is the 32-byte string of smallest hash in the window, the first
    of several; its mark differs from that of any other place nearby.
    """
    spans = {8: _join(words_at(data).astype(np.uint64), np.uint64(1))}
    while (size := max(spans)) * 2 <= length:
        spans[size * 2] = _join(spans[size][:-size], spans[size][size:])
        if size != ANCHOR:
            del spans[size]
    n = len(data) - length + 1
    size = max(spans)
    whole = _join(spans[size][:n], spans[size][length - size:length - size + n])
    places = np.arange(len(spans[ANCHOR]), dtype=np.uint64) & PLACE
    marks = _sliding_least((spans[ANCHOR] & ~PLACE) | places, length - ANCHOR + 1)
    return marks, spans[ANCHOR], whole


def _segments(length: int):
    """Cuts texts into segments: (doc_id, twin, begin, n, anchor, digest), ``n`` windows each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(t.as_buffer()) for t in batch.column("text")], np.int64)
            first = 0
            while first < len(sizes):
                last = max(first + 1, first + int(np.searchsorted(np.cumsum(sizes[first:]), BYTES_AT_ONCE)))
                some = batch.slice(first, last - first)
                lengths, first = sizes[first:last], last
                data = np.frombuffer(b"".join(t.as_buffer() for t in some.column("text")), np.uint8)
                if len(data) < length:
                    continue
                mark, hashes, whole = window_hashes(data, length)
                ends = np.cumsum(lengths)
                owner = np.repeat(np.arange(len(lengths)), lengths)[:len(mark)]
                begin = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1])))
                after = np.append(begin[1:], len(mark))
                n = np.minimum(after, ends[owner[begin]] - length + 1) - begin
                begin, n = begin[n > 0], n[n > 0]
                ahead = (mark[begin] - begin.astype(np.uint64)) & PLACE
                anchor = hashes[begin + ahead.astype(np.int64)]
                digest = _join(_join(whole[begin], whole[begin + n - 1]), n.astype(np.uint64))
                rows = owner[begin]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(rows)), some.column("twin").take(pa.array(rows)),
                     pa.array(begin - (ends - lengths)[rows]), pa.array(n.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64))],
                    ["doc_id", "twin", "begin", "n", "anchor", "digest"])
    return cut


def _regroup(group: np.ndarray, key: np.ndarray, *carried: np.ndarray) -> list[np.ndarray]:
    """Sort each group by ``key``; equal keys make the new groups, and groups of one are left out."""
    if not len(key):
        return [group, *carried]
    order = np.argsort(key, kind="stable")
    order = order[np.argsort(group[order], kind="stable")]
    group, key = group[order], key[order]
    new = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))
    alone = new & np.append(new[1:], True)
    return [(np.cumsum(new) - 1)[~alone], *(c[order][~alone] for c in carried)]


def equal_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``at`` within their groups to a depth of ``length`` bytes.

    Returns the positions whose suffix equals another of its group so far, and
    a class number for each: equal suffixes have equal numbers.
    """
    words, in_order = words_at(data), words_at(data, ">")  # big-endian numbers sort like their bytes
    depths = [*range(0, length - 7, 8)] + ([length - 8] if length % 8 else [])
    for depth in range(0, min(SHALLOW, length - 7), 8):
        group, at = _regroup(group, in_order[at + depth].astype(np.uint64), at)
    found, classes, n_classes = [], [], 0
    while len(at):
        # One level of a blind trie per group: where does any member first part from the first one?
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(np.append(starts, len(at)))
        model = np.repeat(at[starts], sizes)
        parts = np.full(len(starts), len(depths))
        for i in range(len(depths) - 1, -1, -1):
            differs = np.logical_or.reduceat(words[at + depths[i]] != words[model + depths[i]], starts)
            parts[differs] = i
        leaf = parts == len(depths)
        equal = np.repeat(leaf, sizes)
        found.append(at[equal])
        classes.append(np.repeat(np.cumsum(leaf) - 1 + n_classes, sizes)[equal])
        n_classes += int(leaf.sum())
        at, group, parts = at[~equal], group[~equal], np.repeat(parts, sizes)[~equal]
        if len(at):
            group, at = _regroup(group, in_order[at + np.array(depths)[parts]].astype(np.uint64), at)
    empty = [np.empty(0, np.int64)]
    return np.concatenate(found or empty), np.concatenate(classes or empty)


def _sorted_segments(length: int):
    """Suffix-sorts segments that arrive in order of (anchor, slice).

    Gives the windows found twice as ranges (begin to stop), and for hashes
    sorted in slices one (digest, begin) per distinct window.
    """
    names = ["doc_id", "twin", "begin", "stop", "window"]

    def sort(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        n = rows.column("n").to_numpy().astype(np.int64)
        key = np.stack([rows.column(c).to_numpy() for c in ("anchor", "slice")])
        group = np.cumsum(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
        texts = rows.column("segment").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        offset = np.cumsum(n + length - 1) - (n + length - 1)
        owner = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        at = offset[owner] + inside
        same, classes = equal_suffixes(data, at, group[owner], length)
        twice = np.zeros(len(data) + 1, bool)
        twice[same] = True
        place = rows.column("begin").to_numpy()

        def located(segment, begin, stop, window):
            take = pa.array(segment)
            return pa.RecordBatch.from_arrays(
                [rows.column("doc_id").combine_chunks().take(take), rows.column("twin").combine_chunks().take(take),
                 pa.array(begin), pa.array(stop), window], names)

        hit = twice[at]
        edge = np.append(True, owner[1:] != owner[:-1])
        begins = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
        ends = np.flatnonzero(hit & (np.append(edge[1:], True) | ~np.append(hit[1:], False))) + 1
        segment = owner[begins]
        yield located(segment, place[segment] + inside[begins], place[segment] + inside[ends - 1] + 1,
                      pa.nulls(len(begins), pa.binary()))
        sliced = rows.column("slices").to_numpy()[owner] > 1
        if sliced.any():
            repeated = np.zeros(len(data) + 1, bool)
            order = np.argsort(classes, kind="stable")
            repeated[same[order][np.flatnonzero(np.diff(classes[order], prepend=-1) == 0)]] = True
            pick = np.flatnonzero(sliced & ~repeated[at])
            raw = data.tobytes()
            for i in range(0, len(pick), WINDOWS_AT_ONCE):
                some = pick[i:i + WINDOWS_AT_ONCE]
                begin = place[owner[some]] + inside[some]
                yield located(owner[some], begin, begin + 1, pa.array(
                    [hashlib.blake2b(raw[p:p + length], digest_size=16).digest() for p in at[some].tolist()], pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < BYTES_AT_ONCE:
                continue
            rows = pa.Table.from_batches(waiting)
            key = np.stack([rows.column(c).to_numpy() for c in ("anchor", "slice")])
            changes = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0))
            if len(changes):  # the last group may go on in the next batch
                whole = int(changes[-1]) + 1
                yield from sort(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
                size = sum(b.nbytes for b in waiting) if len(waiting) else 0
        if waiting:
            yield from sort(pa.Table.from_batches(waiting))
    return run


def _cut_out(length: int):
    """The bytes of the wanted segments of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            flat = wanted.flatten()
            row = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            begin, n = flat.field("begin"), flat.field("n")
            texts = [t.as_buffer() for t in batch.column("text")]
            step = 1 << 14
            for i in range(0, len(row), step):
                cut = [memoryview(texts[r])[b:b + k + length - 1].tobytes() for r, b, k in zip(
                    row[i:i + step].tolist(), begin[i:i + step].to_pylist(), n[i:i + step].to_pylist())]
                take = pa.array(row[i:i + step])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(take), batch.column("twin").take(take), begin[i:i + step], n[i:i + step],
                     *(flat.field(c)[i:i + step] for c in ("anchor", "slice", "slices")), pa.array(cut, pa.binary())],
                    ["doc_id", "twin", "begin", "n", "anchor", "slice", "slices", "segment"])
    return cut


def _without(length: int):
    """Texts without the bytes that their repeated windows cover."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                text = text.as_py()
                parts, gone, runs, end = [], 0, 0, 0
                if ranges.is_valid:
                    begins, stops = (ranges.values.field(c).to_numpy() for c in ("begin", "stop"))
                    reach = np.maximum.accumulate(stops + length - 1)
                    new = np.flatnonzero(np.append(True, begins[1:] > reach[:-1]))
                    last = np.append(new[1:], len(begins)) - 1
                    for b, e in zip(begins[new].tolist(), reach[last].tolist()):
                        parts.append(text[end:b])
                        gone, runs, end = gone + e - b, runs + 1, e
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(gone)
                spans.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def repeated_windows(docs: DataFrame, length: int = LENGTH, slice_size: int = SLICE) -> DataFrame:
    """Where windows start that occur more than once: (doc_id, twin, begin, stop), ``stop`` excluded.

    ``docs`` has doc_id, twin (a hash that tells rows with one id apart) and text as bytes. Ranges may overlap.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"passages must be at least {2 * ANCHOR} bytes long")
    segments = settle(docs.mapInArrow(
        _segments(length), "doc_id long, twin long, begin long, n int, anchor long, digest long"), "segments")
    distinct = settle(segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "twin", "begin", "n")).alias("first")), "settings")
    copied = (segments.join(distinct.filter("copies > 1").select("anchor", "digest"), ["anchor", "digest"])
              .select("doc_id", "twin", "begin", (F.col("begin") + F.col("n")).alias("stop")))

    settings = distinct.groupBy("anchor").agg(F.count("*").alias("settings")).filter("settings > 1")
    slices = F.ceil(F.col("settings") / slice_size).cast("int")
    wanted = (distinct.join(settings, "anchor").withColumn("slices", slices)
              .withColumn("slice", F.pmod("digest", "slices").cast("int"))
              .select("first.*", "anchor", "slice", "slices")
              .groupBy("doc_id", "twin").agg(F.collect_list(F.struct("begin", "n", "anchor", "slice", "slices")).alias("wanted")))
    cut = docs.join(wanted, ["doc_id", "twin"]).select("doc_id", "twin", "text", "wanted").mapInArrow(
        _cut_out(length), "doc_id long, twin long, begin long, n int, anchor long, slice int, slices int, segment binary")
    found = settle(cut.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice").mapInArrow(
        _sorted_segments(length), "doc_id long, twin long, begin long, stop long, window binary"), "sorted")
    exchanged = (found.filter("window IS NOT NULL").groupBy("window")
                 .agg(F.collect_list(F.struct("doc_id", "twin", "begin", "stop")).alias("places"))
                 .filter(F.size("places") > 1).select(F.inline("places")))
    return copied.union(found.filter("window IS NULL").drop("window")).union(exchanged)


def without_repeats(docs: DataFrame, length: int = LENGTH, slice_size: int = SLICE) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without the passages that occur more than once.

    A byte is removed when a string of ``length`` bytes that covers it also
    starts anywhere else, in the same text or another; overlaps count, and
    matches never run from one document into the next. All strings are judged
    on the texts as given. Null counts as empty; texts shorter than ``length``
    stay whole. Rows that repeat id and text are copies like any others.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the
    remaining bytes); other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    texts = texts.select("_id", F.coalesce("_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("twin"), "text")
    ranges = (repeated_windows(texts.drop("_id").filter(F.length("text") >= length), length, slice_size)
              .groupBy("doc_id", "twin").agg(F.array_sort(F.collect_list(F.struct("begin", "stop"))).alias("ranges")))
    return (texts.join(ranges, ["doc_id", "twin"], "left").select(F.col("_id").alias("doc_id"), "text", "ranges")
            .mapInArrow(_without(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats passages of 200 bytes, and a digest of what remains."""
    return without_repeats(read_documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
