"""Operators over web pages; all pages and records are made up for the tests."""

import hashlib

import pytest

from tidewell.llm import extraction, warc


def record(page_id, payload):
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n{payload}"
    return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"


@pytest.mark.parametrize("split_bytes", ["97", "700", "134217728"])
def test_archive_round_trip_with_records_inside_payloads(spark, tmp_path, split_bytes):
    inner = record(999, "an archived page " * 20)
    payloads = ["plain" * 50, "WARC/1.", inner, inner + "tail", None, "", "see WARC/1.0 and\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabc",
                "plain" * 50, "WARC/1.1\r\nContent-Length: 99999\r\n\r\n" + "z" * 3000 + inner * 5, "é" * 300, "last WARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        warc.write_archive(pages.coalesce(1), f"{tmp_path}/archive")
        read = {r.page_id: r for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert set(read) == set(range(len(payloads)))
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        assert (read[i].payload_bytes, read[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (read[i].record_type, read[i].refers_to) == (("revisit", 0) if i == 7 else ("response", None))


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    assert warc.read_archive(spark, f"{tmp_path}/archive").count() == 0


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = """<html><head><title>T</title><script>if (a < b) { "<p>no</p>" }</script></head><body>
        <header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-notice"><p>We use cookies</p></div>
        <main><h1>Title &amp; more</h1><div class="ad">Buy   now</div><p>First <b>par</b>agraph\n with&nbsp;words.<p>Unclosed one.
        <blockquote>Quote</blockquote><form><input name=q>Search</form><p>End.</p></main>
        <aside>Related stories here</aside><section id="comments"><p>Great article, thanks a lot for it!</p></section><footer>Imprint</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>only a menu</nav>"), (5, "just text"), (6, "<" * 5000),
                                   (7, "<p>a</p>" * 20000)], "page_id long, html string")
    got = {r.page_id: r.text for r in extraction.main_text(pages, extraction.learn_weights(pages)).collect()}
    assert got[1] == "Title & more\nFirst paragraph with words.\nUnclosed one.\nQuote\nEnd."
    assert (got[2], got[3], got[4], got[5]) == ("", "", "", "just text")
    assert got[7].count("a") == 20000


MENU = "<nav><ul>" + "<li><a href=/>Menu</a></li>" * 30 + "</ul></nav>"
WEIGHTS = {"word": 1.0, "furniture word": -1.0, "tag": -0.1, "li": -2.0, "ul": -2.0, "a": -2.0}


@pytest.mark.parametrize("order", ["LPQ", "PQL", "PLQ"])
def test_short_lists_and_links_stay_in_the_article(order):
    parts = {"L": "<ul>" + "".join(f"<li><a href=/>item{i}</a></li>" for i in range(40)) + "</ul>", "P": "<p>Some words first.</p>", "Q": "<p>And a few more.</p>"}
    text = {"L": "\n".join(f"item{i}" for i in range(40)), "P": "Some words first.", "Q": "And a few more."}
    page = f"<body>{MENU}<article>{''.join(parts[o] for o in order)}</article>{MENU}</body>"
    assert extraction.extract(page, WEIGHTS) == "\n".join(text[o] for o in order)


@pytest.mark.parametrize("mark", ["article", "main"])
def test_sections_named_like_furniture_stay_in_the_article(mark):
    page = f"""{MENU}<{mark}><p>Start.</p><section id="discussion"><p>We discuss <a href=/>it</a> here.</p></section><section id=related-work>Others did it.</section>
        <div id="search"><p>How to search.</p></div><div class="relatedPosts">Read this too</div><div id="share"><a href=/>Send it</a> <a href=/>Print it</a></div>
        <div class="ad">Buy now</div><p>End.</p></{mark}>{MENU}"""
    assert extraction.extract(page, WEIGHTS) == "Start.\nWe discuss it here.\nOthers did it.\nHow to search.\nEnd."


LONG, SHORT = "<p>" + "long part " * 60 + "</p>", "<p>" + "short part " * 20 + "</p>"
BETWEEN = {
    "aside": ("<aside>" + "something else " * 45 + "</aside>", ""),
    "links": ("<ul>" + "<li><a href=/>item</a></li>" * 20 + "</ul>", "\n".join(["item"] * 20) + "\n"),
}


@pytest.mark.parametrize("between", BETWEEN)
@pytest.mark.parametrize("order", [(LONG, SHORT), (SHORT, LONG)])
@pytest.mark.parametrize("wrap", ["{}{}{}", "<div>{}{}{}</div>", "<div><section>{}</section>{}<section>{}</section></div>"])
def test_text_without_an_article_element_keeps_both_parts(between, order, wrap):
    html, kept = BETWEEN[between]
    page = f"<body>{MENU}{wrap.format(order[0], html, order[1])}<div><a href=/>Imprint</a></div>{MENU}</body>"
    first, last = (o[3:-4].strip() for o in order)
    assert extraction.extract(page, WEIGHTS) == f"{first}\n{kept}{last}"


def test_all_articles_of_a_page_are_kept():
    page = f"{MENU}<article>{SHORT}</article><ul><li><a href=/>A link</a><li>Another</ul><article>{LONG}</article>{MENU}"
    assert extraction.extract(page, WEIGHTS) == ("short part " * 20).strip() + "\n" + ("long part " * 60).strip()


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert extraction.main_text(pages, extraction.learn_weights(pages)).count() == 0


def test_self_closed_elements_hide_nothing():
    page = """<p>One<svg/> two <svg width="1" /> three <svg class='x'/>four <svg a=b/>hidden</svg><svg><path d="M0"/>hidden</svg> five</p>"""
    assert extraction.extract(page, WEIGHTS) == "One two three four five"


@pytest.mark.parametrize("split_bytes", ["97", "134217728"])
def test_archive_with_the_magic_in_urls(spark, tmp_path, split_bytes):
    urls = ["http://x.example/a", "http://x.example/WARC/1.1", "http://x.example/WARC/1.0/WARC/1.x?q", "http://x.example/b"]
    made = "".join(record(i, f"payload {i}").replace("Content-Length", f"WARC-Target-URI: {url}\r\nContent-Length", 1) for i, url in enumerate(urls))
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "part.txt").write_bytes(made.encode())
    pages = spark.createDataFrame([(i, url, f"payload {i}") for i, url in enumerate(urls)], "page_id long, url string, html string")
    warc.write_archive(pages.coalesce(1), f"{tmp_path}/own")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        for archive in ("own", "other"):
            read = warc.read_archive(spark, f"{tmp_path}/{archive}").collect()
            assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in read} == {
                (i, 9, hashlib.sha256(f"payload {i}".encode()).hexdigest()) for i in range(len(urls))}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
