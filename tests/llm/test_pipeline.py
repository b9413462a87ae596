"""The corpus pipeline and the corpus queries over whole small tables made up for the tests."""

import random

import pytest

import corpus_pipeline
from tidewell.llm import bpe, exact, extraction, licenses, mixing, near, passages, quality_classifier, quality_rules, search, sharding, warc

QUERIES = [bpe.documents_encoded, exact.documents_exact_copies, mixing.documents_mixed, near.documents_near_copies, passages.documents_without_repeats,
           quality_classifier.documents_scored, quality_rules.documents_judged, sharding.documents_sharded]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with every table the queries read, and how many documents it has."""
    draw = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    texts = [None, "", " \n", "one"] + [" ".join(draw.choices(words, k=draw.randrange(25, 120))) for _ in range(60)]
    texts += [texts[5], texts[5], texts[6] + " changed", "copied " * 400]
    docs = [(i, t, None if i % 9 == 1 else "en", f"s{i % 3}" if i % 10 else None, None) for i, t in enumerate(texts)]
    pages = [(i, f"http://x.example/{i}", None if i == 1 else f"<main><p>{texts[5]}</p></main>") for i in range(4)]
    root = str(tmp_path_factory.mktemp("corpus"))
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, i % 2, 0) for i in range(0, len(docs), 2)], "doc_id long, quality int, toxic int"),
            ("pages", pages, "page_id long, url string, html string"), ("benchmark", [(0, texts[7]), (1, None)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root, len(docs)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_queries_return_one_row_per_document(spark, tables, query):
    root, n = tables
    rows = query(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == list(range(n))


def test_page_license_and_search_queries(spark, tables):
    root, _ = tables
    assert warc.pages_archived(spark, root).count() == extraction.pages_extracted(spark, root).count() == 4
    assert licenses.documents_licensed(spark, root).count() == 0
    assert {r.item_id for r in search.benchmark_searched(spark, root).collect()} == {0}


def test_pipeline_keeps_one_document_of_each_text(spark, tables):
    root, n = tables
    tokens = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in tokens}
    assert kept <= set(range(4, n)) and len(kept & {5, 64, 65}) <= 1 and len(kept & {6, 66}) <= 1 and 67 not in kept
    # The mix draws less from light sources and repeats heavy ones, so not every document is in it, but every source is.
    assert {r.source for r in tokens} == {"s0", "s1", "s2", None} and all(r.n_tokens == len(r.ids) / 4 > 0 for r in tokens)
