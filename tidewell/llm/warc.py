"""WARC archives written and read as plain Spark text files.

Reading splits files at the record magic, wherever it stands, so large files
are read by many tasks. A piece that starts with a record header is only a
candidate: its payload may itself hold archived records. Each candidate points
at its successor (its offset plus its declared length); records are those
that pointers reach from the start of their file, found by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import settle
from tidewell.session import workspace

MAGIC = "WARC/1."
#: The magic inside a URL; an encoded dot means the same there.
MAGIC_ENCODED = "WARC/1%2E"
END = "\r\n\r\n"
#: Payloads below this size are always stored whole.
LEAST_REVISIT = 100
#: Records that hold the magic are matched with their pieces by stretches of this many bytes.
STRETCH = 1 << 16
#: Pieces that start like a record but end inside its header.
TORN_HEADER = "candidate AND NOT closed"


def _revisits(pages: DataFrame) -> DataFrame:
    """page_id, payload digest and refers_to of pages whose payload an earlier page_id already has."""
    payload = F.coalesce("html", F.lit(""))
    digests = settle(pages.filter(F.octet_length(payload) >= LEAST_REVISIT)
                     .select("page_id", F.sha2(payload, 256).alias("digest")), "payloads")
    first = settle(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "repeated")
    return settle(digests.join(first, "digest").filter("page_id <> refers_to").distinct(), "revisits")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    Of pages with equal payloads of LEAST_REVISIT bytes or more, the one with
    the smallest page_id is a response and the others are revisits, which keep
    digest and length but not the payload. A null html is an empty payload.
    """
    seen = _revisits(pages).select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to")
    html = F.coalesce("html", F.lit(""))
    # The digest keeps rows apart that share a page_id but not a payload.
    rows = (pages.withColumns({"html": html, "digest": F.sha2(html, 256)})
            .join(seen, (F.col("page_id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left"))
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.octet_length("html").cast("string"), F.lit(END), F.when(again, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit(MAGIC + "1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"), F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name("refers_to"))).otherwise(""),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.replace(
            F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""), F.lit(MAGIC), F.lit(MAGIC_ENCODED)),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "))
    record = F.concat(header, F.octet_length("block").cast("string"), F.lit(END), F.col("block"))
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)\r\n{name}: *([^\r\n]*)", 1)


def _header() -> dict[str, Column]:
    """Fields of the record header in ``head``, and the bytes from its magic to the next record's."""
    return {"declared": len(MAGIC) + F.octet_length("head") + 2 * len(END) + _field("Content-Length").try_cast("long"),
            "type": _field("WARC-Type"), "page_id": F.regexp_extract(_field("WARC-Record-ID"), r"(-?\d+)>", 1),
            "refers_to": F.regexp_extract(_field("WARC-Refers-To"), r"(-?\d+)>", 1),
            "digest": F.regexp_extract(_field("WARC-Payload-Digest"), "sha256:(.*)", 1)}


def _http_length(http: Column | str) -> Column:
    return F.regexp_extract(http, r"Content-Length: *(\d+)", 1).try_cast("long")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """The pieces between magics, in file order by ``seq`` within a split."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"), F.octet_length("value").cast("long").alias("size"), "value")


def _mended(spark: SparkSession, path: str, pieces: DataFrame) -> DataFrame:
    """The pieces with the fields of torn headers read from all pieces up to the header's end.

    Pieces belong to one header if equally many ends stand before them in the file.
    """
    place, ends = ["file", "split", "seq"], F.col("closed").cast("long")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy("file", "split").agg(F.sum(ends).alias("ends"))
              .select("file", "split", F.coalesce(F.sum("ends").over(earlier(Window.partitionBy("file").orderBy("split"))), F.lit(0)).alias("before")))
    within = F.coalesce(F.sum(ends).over(earlier(Window.partitionBy("file", "split").orderBy("seq"))), F.lit(0))
    headers = pieces.join(before, ["file", "split"]).select(
        *place, "size", (F.col("before") + within).alias("header"), F.expr(TORN_HEADER).alias("torn"))
    needed = settle(headers.join(headers.filter("torn").select("file", "header").distinct(), ["file", "header"]), "headers")
    parts = F.array_sort(F.collect_list(F.struct("split", "seq", "torn", F.substring_index("value", END, 1).alias("text"))))
    from_part = F.slice("parts", F.col("at") + 1, F.size("parts"))
    heads = (_scan(spark, path).join(needed, [*place, "size"]).groupBy("file", "header").agg(parts.alias("parts"))
             .select("file", "parts", F.posexplode("parts").alias("at", "part")).filter("part.torn")
             .select("file", "part.split", "part.seq", F.array_join(F.transform(from_part, lambda p: p["text"]), MAGIC).alias("head")))
    fields = settle(heads.select(*place, *[c.alias(name) for name, c in _header().items()]), "mended")
    torn = pieces.filter(TORN_HEADER).drop(*_header()).withColumn("whole", F.lit(False)).join(fields, place)
    return settle(pieces.filter(f"NOT ({TORN_HEADER})").unionByName(torn), "pieces")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every piece with its offset and, for candidates, header fields and the successor's offset."""
    head = F.substring_index("value", END, 1)
    http = F.substring_index(F.substring_index("value", END, 2), END, -1)
    body_at = (F.octet_length("head") + F.octet_length("http") + 2 * len(END)).cast("long")
    scanned = (_scan(spark, path).withColumn("candidate", F.col("value").rlike(r"\A[01]\r\n"))
               .withColumns({"head": F.when(F.col("candidate"), head), "http": F.when(F.col("candidate"), http)})
               .withColumns(_header()).withColumn("closed", F.contains("value", F.lit(END)))
               .withColumns({"whole": F.col("declared") == F.col("size") + len(MAGIC), "length": _http_length("http")}))
    stored = F.substring(F.col("value").cast("binary"), body_at.cast("int") + 1,
                         (F.col("size") - body_at - len(END)).cast("int"))
    slim = settle(scanned.withColumn("read_digest", F.when(F.col("whole") & (F.col("type") == "response"), F.sha2(stored, 256)))
                  .drop("value", "head", "http"), "pieces")
    if not slim.filter(TORN_HEADER).isEmpty():
        slim = _mended(spark, path, slim)
    step = F.col("size") + len(MAGIC)
    in_split = Window.partitionBy("file", "split").orderBy("seq")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    base = (slim.groupBy("file", "split").agg(F.sum(step).alias("bytes"))
            .select("file", "split", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base")))
    return (slim.join(base, ["file", "split"])
            .withColumn("offset", F.col("base") + F.sum(step).over(in_split) - step - len(MAGIC))
            .withColumn("successor", F.col("offset") + F.col("declared")).drop("base", "declared", "closed"))


def _reachable(pieces: DataFrame) -> DataFrame:
    """The candidates that a chain of successors reaches from offset 0 of their file.

    Neighbours that follow one another are first joined to runs, which no
    pointer enters but at the head, so jumping works on a few rows per split.
    """
    in_split = Window.partitionBy("file", "split").orderBy("seq")
    chain = pieces.filter("successor IS NOT NULL").withColumn("next", F.lead("offset").over(in_split))
    entered = (chain.filter("next IS NULL OR next <> successor").select("file", F.col("successor").alias("offset"))
               .distinct().withColumn("entered", F.lit(True)))
    heads = F.col("entered").isNotNull() | ~F.lag("successor").over(in_split).eqNullSafe(F.col("offset"))
    runs = settle(chain.join(entered, ["file", "offset"], "left")
                  .withColumn("run", F.sum(heads.cast("int")).over(in_split)).drop("entered", "next"), "runs")
    pointers = settle(runs.groupBy("file", "split", "run")
                      .agg(F.min("offset").alias("head"), F.max("successor").alias("to")), "pointers")
    reached, n = pointers.filter("head = 0").select("file", "head"), -1
    jump = pointers.select("file", "head", "to")
    while (now := reached.count()) != n:
        n = now
        further = jump.join(reached, ["file", "head"]).select("file", F.col("to").alias("head"))
        reached = settle(reached.union(further).distinct(), "reached")
        jump = settle(jump.join(jump.select("file", F.col("head").alias("to"), F.col("to").alias("after")), ["file", "to"])
                      .select("file", "head", F.col("after").alias("to")), "jumps")
    entries = pointers.join(reached, ["file", "head"]).select("file", "split", "run")
    return runs.join(entries, ["file", "split", "run"]).drop("run")


def _rejoined(spark: SparkSession, path: str, pieces: DataFrame, torn: DataFrame) -> DataFrame:
    """Payload digests and lengths of records that were cut at a magic inside them."""
    stretch = lambda at: F.floor(at / STRETCH)
    spans = torn.select("file", F.col("offset").alias("record"), "successor", F.explode(
        F.sequence(stretch(F.col("offset")), stretch(F.col("successor")))).alias("stretch"))
    parts = pieces.select("file", "split", "seq", "size", "offset", stretch(F.col("offset")).alias("stretch"))
    needed = settle(parts.join(spans, ["file", "stretch"])
                    .filter("offset >= record AND offset < successor").drop("stretch"), "needed")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "value")))
    whole = F.array_join(F.transform(ordered, lambda p: p["value"]), MAGIC)
    read = (_scan(spark, path).join(needed.drop("successor"), ["file", "split", "seq", "size"])
            .groupBy("file", "record").agg(whole.alias("text"), F.sum("size").alias("bytes")))
    skipped = F.octet_length(F.substring_index("text", END, 2)) + len(END)
    http = F.substring_index(F.substring_index("text", END, 2), END, -1)
    return read.join(needed.select("file", "record", "successor").distinct(), ["file", "record"]).select(
        "file", F.col("record").alias("offset"), _http_length(http).alias("joined_length"), F.sha2(F.substring(
            F.col("text").cast("binary"), skipped + 1,
            (F.col("successor") - F.col("record") - len(MAGIC) - skipped - len(END)).cast("int")), 256).alias("joined_digest"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    Returns page_id, payload_bytes, payload_digest (SHA-256 of the stored
    payload; for revisits the one their header names), record_type,
    refers_to, file and offset. Bytes that no chain reaches are no records.
    """
    pieces = settle(_pieces(spark, path), "offsets")
    records = settle(_reachable(pieces), "records")
    torn = records.filter("NOT whole")
    if not torn.isEmpty():
        records = records.join(_rejoined(spark, path, pieces, torn), ["file", "offset"], "left").withColumns({
            "read_digest": F.coalesce("read_digest", F.when(F.col("type") == "response", F.col("joined_digest"))),
            "length": F.coalesce("joined_length", "length")})
    return records.select(
        F.col("page_id").try_cast("long").alias("page_id"), F.col("length").alias("payload_bytes"),
        F.coalesce("read_digest", "digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").try_cast("long").alias("refers_to"), "file", "offset")


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records found in the archives."""
    path = workspace(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"), path)
    return read_archive(spark, path)
