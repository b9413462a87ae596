"""Main-text extraction from HTML by the maximum-scoring contiguous region.

A page is read as a sequence of blocks. Words score positive and tags
negative, by weights learnt from pages that mark their own article, and words
inside menus, footers, notices and the like count against a region. One linear
scan finds the best region; its own furniture is then left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|select|button|title)(?![^\s/>])"
    r"(?:(?:/|(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=[\s\"']/))>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

#: Elements that begin and end a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements whose text is never part of an article.
FURNITURE = frozenset("nav aside footer form menu dialog head".split())
#: Elements that mark an article.
ARTICLE = frozenset(("article", "main"))
#: Containers with one of these words in class, id or role are furniture too.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer discussion disqus footer form login masthead menu modal nav
    navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion recommended
    related replies reviews search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Inside an article, where an id may name a topic, only these whole names are sure: any name, and a class or role.
SURE_NAMES = frozenset("""ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-section
    cookie-banner cookie-consent cookie-notice newsletter-signup related-articles related-content related-links related-posts
    related-stories share-bar share-buttons share-links social-buttons social-links social-share sponsored-content""".split())
SURE_ROLES = SURE_NAMES | frozenset("""ad ads advert advertisement adverts breadcrumb breadcrumbs comments contentinfo nav navigation
    search share sharing sidebar social sponsored toolbar""".split())
CONTAINERS = BLOCKS - {"body", "html", "p", "h1", "h2", "h3", "h4", "h5", "h6", "hr"}
VOID = frozenset(("hr", "br", "img", "input", "link", "meta", "wbr", "area", "base", "col", "embed", "source", "track"))

#: At most about this many pages are read to learn the weights.
TRAINING_PAGES = 1000
#: Weights until pages are learnt from: a word in running text, a word in furniture, any tag.
DEFAULT_WEIGHTS = {"word": 1.0, "furniture word": -1.0, "tag": -0.1}


class Block:
    """Text between two block boundaries, with the tags read since the last one.

    ``furniture``: inside a menu, notice or the like; ``marked``: inside an article element;
    ``linked``: characters inside links.
    """

    __slots__ = ("text", "furniture", "marked", "tags", "linked")

    def __init__(self, text: str, furniture: bool, marked: bool, tags: list[str], linked: int):
        self.text, self.furniture, self.marked, self.tags, self.linked = text, furniture, marked, tags, linked


def _sure(names: list[tuple[str, str]]) -> bool:
    """Whether one of the (attribute, value) pairs names furniture as a whole."""
    return any("-".join(WORDS.findall(name)).lower() in (SURE_ROLES if attribute.lower() in ("class", "role") else SURE_NAMES)
               for attribute, value in names for name in value.split())


def _judge_links(part: list[Block]) -> None:
    """Make a container's blocks furniture if most of their text is links."""
    if 2 * sum(b.linked for b in part) > sum(len(b.text) for b in part):
        for b in part:
            b.furniture = True


def blocks(html: str) -> list[Block]:
    """The page's blocks in order."""
    return read_page(html)[0]


def read_page(html: str) -> tuple[list[Block], list[tuple[int, int]]]:
    """The page's blocks in order, and the range of blocks in each container outside articles.

    Unclosed and stray tags are tolerated.

    One word in a container's names makes it furniture outside articles.
    Inside one it takes a whole name, or mostly links. Where a page has article
    elements, a main element may hold more than the article.
    """
    page: list[Block] = []
    ranges: list[tuple[int, int]] = []
    begins: list[int] = []
    # Containers: name, furniture inside, marked inside, article inside, first block if its links decide.
    open_tags: list[tuple[str, bool, bool, bool, int | None]] = []
    parts: list[str] = []
    tags: list[str] = []
    furniture = marked = article = in_link = False
    linked = at = 0
    surest = "article" if re.search(r"<article\b", html, re.I) else "main"

    def flush() -> None:
        nonlocal linked
        page.append(Block(" ".join(unescape("".join(parts)).split()), furniture, marked, tags.copy(), linked))
        parts.clear()
        tags.clear()
        linked = 0

    def close(depth: int) -> None:
        for (_, _, marked_inside, _, first), begin in zip(open_tags[depth:], begins[depth:]):
            if first is not None:
                _judge_links(page[first:])
            if not marked_inside:
                ranges.append((begin, len(page)))
        del open_tags[depth:], begins[depth:]

    for token in TOKEN.finditer(html):
        parts.append(html[at:token.start()])
        if in_link:
            linked += len(parts[-1].strip())
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            parts.append("\n")
        elif tag == "a":
            in_link = not token["end"]
        if tag in BLOCKS:
            flush()
        tags.append(tag)
        if tag not in CONTAINERS:
            continue
        if token["end"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif not token["attributes"].endswith("/"):
            names = [(attribute, value.strip("\"'")) for attribute, value in NAMES.findall(token["attributes"])]
            named = (tag not in ARTICLE or marked) and any(w.lower() in FURNITURE_NAMES for _, value in names for w in WORDS.findall(value))
            own = tag in FURNITURE or (tag == "header" and not marked) or named and (not article or _sure(names))
            open_tags.append((tag, furniture or own, marked or (tag in ARTICLE and not own), article or (tag == surest and not own),
                              len(page) if named and not own else None))
            begins.append(len(page))
        furniture, marked, article = open_tags[-1][1:4] if open_tags else (False, False, False)
    parts.append(html[at:])
    flush()
    close(0)
    return page, ranges


def _with_other_parts(page: list[Block], ranges: list[tuple[int, int]], runs: list[tuple[float, int, int]]) -> list[Block]:
    """The blocks of the best run and of the text it is a part of.

    That text lies in the smallest container that holds more than the run. Its
    parts are the article elements there and the runs that score at least a
    tenth of the best; what stands between two parts belongs to the text,
    except between articles.
    """
    best, start, stop = max(runs, key=lambda r: r[0])
    so_far = [0, *accumulate(bool(b.text) and not b.furniture for b in page)]
    own = so_far[stop] - so_far[start]
    low, high = min(((a, b) for a, b in ranges if a <= start and stop <= b and so_far[b] - so_far[a] > own),
                    key=lambda r: r[1] - r[0], default=(0, len(page)))
    marked = any(b.marked for b in page[start:stop])
    parts = [(a, b) for score, a, b in runs if low <= a and b <= high
             and (any(x.marked for x in page[a:b]) if marked else 10 * score >= best)]
    text = page[parts[0][0]:parts[-1][1]]
    if marked:
        inside = [i for i, b in enumerate(text) if b.marked]
        return [b for i, b in enumerate(text) if b.marked or not inside[0] < i < inside[-1]]
    return text


def best_runs(scores: Iterator[tuple[int, float]]) -> list[tuple[float, int, int]]:
    """Every maximum-scoring run of (place, score) pairs: its score, first place and the place after its last.

    One pass finds them all. A run that could be bettered by joining the one
    before it is joined; what is left between runs scores below zero.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, after, sum before, sum with it, nearest run of lower sum before
    total = 0.0
    for place, score in scores:
        before, total = total, total + score
        if score <= 0:
            continue
        first, near = place, len(runs) - 1
        while True:
            while near >= 0 and runs[near][2] >= before:
                near = runs[near][4]
            if near < 0 or runs[near][3] >= total:
                runs.append((first, place + 1, before, total, near))
                break
            first, _, before, _, earlier = runs[near]
            del runs[near:]
            near = earlier
    return [(after - before, first, stop) for first, stop, before, after, _ in runs]


def extract(html: str, weights: dict[str, float]) -> str:
    """The text of the best-scoring run of blocks, one line per block, without furniture.

    Tags inside a marked article cost nothing, so its lists and links never cut it.
    """
    page, ranges = read_page(html)
    tag_weight = weights["tag"]

    def scores() -> Iterator[tuple[int, float]]:
        for i, block in enumerate(page):
            if block.furniture and block.marked:  # an advert inside an article does not end it
                continue
            if not block.marked:
                yield i, sum(weights.get(t, tag_weight) for t in block.tags)
            yield i, weights["furniture word" if block.furniture else "word"] * (block.text.count(" ") + 1 if block.text else 0)

    runs = best_runs(scores())
    if not runs:
        return ""
    return "\n".join(b.text for b in _with_other_parts(page, ranges, runs) if b.text and not b.furniture)


def learn_weights(pages: DataFrame, most_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """Word and tag weights from pages that mark their article, a sample of about ``most_pages`` of them.

    A word in running text weighs 1. A tag weighs the more against a region
    the more often it stands outside articles, and never more than two words.
    """
    step = max(1, pages.count() // most_pages)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch["html"]:
                page = blocks(html)
                if any(b.marked for b in page):
                    for b in page:
                        (inside if b.marked and not b.furniture else outside).update(t for t in b.tags if t in BLOCKS or t in ("a", "b", "i", "em", "span"))
        yield pd.DataFrame([(t, inside[t], outside[t]) for t in inside | outside], columns=["tag", "inside", "outside"])

    sample = pages.filter((F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0) & F.col("html").isNotNull()).select("html")
    counts = (sample.mapInPandas(tally, "tag string, inside long, outside long")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    learnt = {r.tag: -0.01 - 2.0 * (r.outside / (r.inside + r.outside + 1)) ** 2 for r in counts}
    return {**DEFAULT_WEIGHTS, **learnt}


def main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``text``, the main text of ``html`` (null: empty). Pages without any content get an empty text."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(lambda page: extract(page, weights))

    return pages.withColumn("text", extracted(F.coalesce("html", F.lit(""))))


def pages_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages, learn_weights(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
