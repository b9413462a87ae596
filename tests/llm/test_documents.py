"""Operators over documents, against brute force on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.llm import bpe, common, exact, licenses, mixing, near, quality_classifier, quality_rules, sharding, textstats
from tidewell.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, component long, run int, size string"
VOCABULARY = [f"w{i}" for i in range(400)]


def made(spark, texts, repeat=()):
    """Documents with these texts, and columns whose names the operators use inside."""
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None, "k", 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[i] for i in repeat], SCHEMA)


def prose(words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def texts():
    base = prose(60, 1)
    near_copy = base.replace(base.split()[30], "changed", 1)
    return [base, base.upper(), None, "", " \t\n ", "one", "One", "É", "é", near_copy, near_copy + " more", prose(60, 2),
            prose(5000, 3), "x" * 20000, "a b c d e f g h " * 12, "line one\nline one\n\n\nline two"]


def test_exact_copies_match_grouping(spark, texts):
    docs = made(spark, texts, repeat=[0]).repartition(20)
    ascii_lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = Counter(map(ascii_lower, texts + [texts[0]]))
    for keep, best in (("largest", max), ("smallest", min)):
        for r in exact.exact_copies(docs, keep, runs=3).collect():
            same = [i for i, t in enumerate(texts) if ascii_lower(t) == ascii_lower(texts[r.doc_id])]
            assert (r.keep_id, r.group_size) == (best(same), groups[ascii_lower(texts[r.doc_id])])
            assert r.kept == (r.doc_id == r.keep_id)
            assert r.text_sha256 == hashlib.sha256(ascii_lower(texts[r.doc_id]).encode()).hexdigest()


def sets_of(texts, words):
    found = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", w)
        found.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    return found


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_match_all_pairs(spark, texts, words):
    chain = [prose(300, 9).split()]
    for i in range(12):  # each differs from the last in a few words, so ends of the chain are far apart
        chain.append(chain[-1][:i * 20] + ["new%d" % i] * 6 + chain[-1][i * 20 + 6:])
    texts = texts + [" ".join(c) for c in chain]
    sets = sets_of(texts, words)
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    got = near.near_copies(made(spark, texts), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 100), (100, 99)], "a long, b long")
    got = dict(tuple(r) for r in components(edges).collect())
    assert got == {**dict.fromkeys(range(10, 61), 10), 5: 5, 100: 5, 99: 5}


def test_counts_match_a_plain_count(spark, texts):
    for r in textstats.with_counts(made(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    good = [prose(80 + i % 50, i) for i in range(400)]
    bad = [" ".join(w + "###" for w in prose(80, 1000 + i).split()) for i in range(60)]
    rows = [(i, t, "en", "s") for i, t in enumerate(good + bad)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(400))


def test_outliers_are_rejected_in_small_sources_and_languages(spark):
    shout = lambda i: " ".join(w + "###" for w in prose(80, 1000 + i).split())
    groups = [("en", "large")] * 400 + [("en", "small")] * 20 + [("fr", "large")] * 20 + [(None, None)]
    rows = [(i, prose(80 + i % 50, i), *group) for i, group in enumerate(groups)]
    rows += [(1000 + i, shout(i), *group) for i, group in enumerate([("en", "small"), ("fr", "large"), ("de", "only"), (None, None)])]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows) and {r.doc_id for r in judged if r.kept} == set(range(len(groups)))


def test_classifier_learns_only_from_given_rows(spark):
    rows = [(i, prose(60, i) if i % 3 else " ".join(["SPAM!!"] * 60)) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0) if i < 100 else 1 - int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    got = quality_classifier.classify(docs, labels, F.col("doc_id") >= 100).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in got if r.doc_id < 200)
    assert len(got) == 202 and all(0 <= r.score <= 1 for r in got)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(20 + i % 30, i), None, ["a", "b", "c", None][(i > 500) + (i > 700) + (i > 780)]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = mixing.draw(docs).collect()
    assert drawn and {(r.doc_id, r.copies) for r in drawn} == {(r.doc_id, r.copies) for r in mixing.draw(docs.repartition(7)).collect()}
    assert abs(sum({r.source: r.target for r in drawn}.values()) - sum(r.size for r in drawn)) < 1e-3
    for source in {r.source for r in drawn}:
        own = [r for r in drawn if r.source == source]
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 49
    assert mixing.mix(docs).count() == sum(r.copies for r in drawn)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_have_near_equal_bytes(spark, shards):
    rows = [(i, prose(10 + i % 90, i) if i % 3 else "the same text", "en" if i % 2 else None, f"s{i % 4}") for i in range(3000)]
    placed = sharding.kd_shards(sharding.points(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), shards)
    sizes = [r[1] for r in placed.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == shards and max(sizes) <= 1.05 * min(sizes)
    numbered = common.number_rows(placed, "shard", ["doc_id"], "test").collect()
    assert all(sorted(r.position for r in numbered if r.shard == s) == list(range(sum(r.shard == s for r in numbered))) for s in range(shards))


def test_licenses_are_found_whatever_their_spelling(spark):
    texts = ["Copyright (c) 2020 Somebody\n\n" + licenses.MIT.upper().replace(" ", "  "), "Some text.\nReleased under the MIT Licence!\nMore.",
             licenses.MIT + " And more.", None, "", "MIT"]
    found = licenses.scan(made(spark, texts), licenses.known_digests(spark)).select("doc_id", "license_id", "scope").collect()
    assert {tuple(r) for r in found} == {(0, "MIT", "document"), (1, "MIT", "line")}


def test_entire_license_texts_are_found(spark):
    texts = {file.stem: file.read_text() for file in (Path(licenses.__file__).parent / "license_texts").iterdir()}
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause_regents", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only",
             "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    docs = [" ".join(texts[name].split(" ")).replace("\n", "\r\n") for name in names]
    docs += ["BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n" + texts["BSD-3-Clause"].replace("1. ", "* ")
             .replace("2. ", "* ").replace("3. ", "* "), texts["Apache-2.0"].split("END OF TERMS")[0]]
    found = licenses.scan(made(spark, docs), licenses.known_digests(spark)).filter("scope = 'document'").select("doc_id", "license_id")
    assert {tuple(r) for r in found.collect()} == set(enumerate([n.split("_")[0] for n in names] + ["BSD-3-Clause", "Apache-2.0"]))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.default_tokenizer(spark)


def test_tokens_equal_the_tokenizer_library(spark, texts, tokenizer):
    import base64

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    texts = texts + ["".join(draw.choices("''strevmlld  \n\t\r!19aé漢 \x1c\U0001F600", k=draw.randrange(30))) for _ in range(2000)]
    for r in tokenizer.decode(tokenizer.encode(made(spark, texts))).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_empty_tables_give_empty_results(spark, tokenizer):
    docs = made(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact.exact_copies(docs), near.near_copies(docs), quality_rules.judge(docs), mixing.draw(docs), mixing.mix(docs),
                   sharding.kd_shards(sharding.points(docs), 8), licenses.scan(docs, licenses.known_digests(spark)),
                   quality_classifier.classify(docs, labels, F.lit(False)), tokenizer.encode(docs)):
        assert result.count() == 0


def test_filters_keep_columns_and_unmatched_rows(spark, texts):
    docs = made(spark, texts)
    for kept in (exact.drop_copies(docs), near.drop_near_copies(docs), quality_rules.sound_documents(docs), mixing.mix(docs)):
        assert kept.columns == docs.columns and kept.count() > 0


def test_one_row_of_each_text_stays_where_ids_repeat(spark):
    rows = [(1, "a"), (1, "a"), (1, "A"), (1, "b"), (2, "b"), (2, "c"), (3, "a"), (4, None), (5, ""), (6, "d"), (None, "e"), (None, "e")]
    kept = exact.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, (r.text or "").lower()) for r in kept), key=str) == [
        (1, "a"), (1, "b"), (2, "c"), (4, ""), (6, "d"), (None, "e"), (None, "e")]
