"""Passage removal, ranked search and conversation repair against brute force, on rows made up for the tests."""

import hashlib
import heapq
import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewell.llm import conversations, extraction, passages, search, sharding

DRAW = random.Random(11)
PROSE = lambda words: " ".join(DRAW.choices(["tide", "well", "Über", "漢字", "salt", "reef", "a", "x9"], k=words))


def documents(spark, texts):
    rows = [(None if i == 3 else i, t, "k", 1, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, anchor string, begin int, terms string")


@pytest.mark.parametrize("slice_size", [4096, 2])
def test_repeated_passages_match_a_count_of_all_windows(spark, slice_size):
    shared = [PROSE(60) for _ in range(4)]
    texts = [None, "", "short", "x" * 199, PROSE(9000), "ab" * 300, "periodic text " * 40, shared[0], shared[0], shared[0].upper()]
    texts += [PROSE(DRAW.randrange(40)) + " " + DRAW.choice(shared)[DRAW.randrange(60):] + PROSE(DRAW.randrange(40)) for _ in range(60)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + 200] for d in data for p in range(len(d) - 199))
    expected = []
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", gone))
        expected.append((None if i == 3 else i, len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g)))
    got = [(*r[:4], bytes(r.kept)) for r in passages.without_repeats(documents(spark, texts).repartition(5), slice_size=slice_size).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert passages.without_repeats(documents(spark, texts).limit(0)).count() == 0


def test_search_ranks_like_the_formula(spark, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 300)
    monkeypatch.setattr(search, "PAIRS_AT_ONCE", 4)
    texts = [None, "", "!?", "x", PROSE(3000), "Tide TIDE tide"] + [PROSE(DRAW.randrange(1, 90)) + f" rare{i % 40}" for i in range(300)]
    texts[3] = "tide"
    questions = [(1, "tide rare1 rare7"), (2, None), (3, "unknown"), (4, "ÜBER Über a; rare2 rare2"), (5, "x9-salt"), (5, "rare3")]
    bag = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    bags = {None if i == 3 else i: bag(t) for i, t in enumerate(texts)}
    n_docs, n_terms, df = sum(map(bool, bags.values())), sum(b.total() for b in bags.values()), Counter(t for b in bags.values() for t in b)
    expected = []
    for item in (1, 4, 5):
        terms = {t for i, q in questions if i == item for t in bag(q)}
        scores = [(-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * b[t] // (1000 * b[t] + 20 * (50 + 50 * b.total() * n_docs // n_terms))) for t in terms & b.keys()),
                   -1 if i is None else i) for i, b in bags.items()]
        expected += [(item, r + 1, None if i == -1 else i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:20])]
    found = search.StratifiedIndex(documents(spark, texts)).search(spark.createDataFrame(questions, "item_id long, text string"), best=20)
    assert sorted(map(tuple, found.collect())) == expected
    empty = search.StratifiedIndex(documents(spark, texts).limit(0)).search(spark.createDataFrame(questions, "item_id long, text string"))
    assert empty.count() == 0


def cheapest(turns):
    """The least (cost, edits) by trying edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles[-1:], cost, audit) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:], cost, audit))
        steps = [(5, "I", at, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append((2, "D", at + 1, ""))
            if fault in (conversations.TRUNCATED, conversations.SOUND):
                extra = 5 * (fault == conversations.TRUNCATED)
                steps += [(extra, "K", at + 1, role or "?"), *((extra + 1, "R", at + 1, r) for r in "ua")]
        for more, letter, to, role in steps:
            heapq.heappush(heap, (cost + more, audit + letter, to, roles + role))


def test_edits_are_the_cheapest_and_do_not_depend_on_the_table_size():
    for _ in range(150):
        turns = [(DRAW.choice(["s", "u", "a", "u", "a", ""]), DRAW.choice([0, 1, 2, 3, 3, 3])) for _ in range(DRAW.randrange(6))]
        assert {conversations.cheapest_edits(turns, table) for table in (1, 2, 512)} == {cheapest(turns)}
    turns = [(DRAW.choice("suaua"), DRAW.choice([0, 1, 2, 3, 3, 3])) for _ in range(2000)]
    assert len({conversations.cheapest_edits(turns, table) for table in (3, 50, 5000)}) == 1


def test_conversations_are_repaired(spark):
    rows = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 4, "user", "Bye."), (1, 5, "user", "So long.  "),
            (2, None, None, "What?"), (2, 7, "assistant", None), (3, 1, "system", "Be kind."), (None, 1, "user", "Lost.")]
    repair = conversations.Repair(spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string"))
    reports = {r.conv_id: tuple(r)[1:] for r in repair.reports.collect()}
    assert reports[1] == (5, 1, 0, 1, 0, 2, 3, "KKDKR")
    assert reports[2] == (2, 0, 1, 0, 0, 1, 4, "DD")
    assert reports[3] == (1, 0, 0, 0, 0, 0, 2, "D")
    turns = [(r.role, r.text) for r in repair.repaired().orderBy("conv_id", "place").collect()]
    assert turns == [("user", "Hi."), ("assistant", "Hello!"), ("user", "Bye."), ("assistant", "So long.  ")]
    lines = "\n".join(f"{r}:{t}" for r, t in turns)
    assert [tuple(r) for r in repair.digests().collect()] == [(1, hashlib.sha256(lines.encode()).hexdigest())]
    empty = conversations.Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.reports.count() == empty.repaired().count() == empty.digests().count() == 0


def test_best_runs_are_the_maximal_ones():
    for _ in range(300):
        scores = [DRAW.choice([-3, -2, -1, 1, 2, 4]) for _ in range(DRAW.randrange(1, 14))]
        runs = extraction.best_runs(iter(enumerate(scores)))
        spans = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert all(sum(scores[a:b]) == s > 0 for s, a, b in runs)
        assert max([r[0] for r in runs], default=0) == max(0, max(s for s, *_ in spans))
        assert {i for _, a, b in runs for i in range(a, b)} >= {i for i, s in enumerate(scores) if s > 0}


def test_equal_texts_share_a_shard_whatever_their_sources(spark):
    rows = [(i, "copy " * 10 if i % 4 == 0 else f"pair {i % 200} " * (i % 25) if i % 2 else None if i % 50 == 2 else PROSE(12), ["en", "de", None][i % 3],
             f"s{i % 7}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = sharding.kd_shards(sharding.points(docs), 4).join(docs.select("doc_id", "text"), "doc_id")
    assert placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").isEmpty()
    sizes = [r[1] for r in placed.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 4


def test_counting_terms_holds_those_of_one_text_at_a_time():
    texts = [" ".join(f"{i}t{k}" for k in range(300)).encode() for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    (counted,) = search._counted("doc_id", True)([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted.column("n").to_pylist() == [300] * len(texts)
    assert peak < 3 * sum(map(len, texts))
