"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents are laid on a line
in order of size, each as long as its expected number of copies, and the line
is cut at one random offset plus every whole number: a document is taken once
per cut that it holds. Neighbours on the line have like sizes, so the words
taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import number_rows, read_documents, settle, word_count

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its own size.
MOST_REPEATS = 3
SEED = 17
#: One random offset per source, turned through this many even steps; the step that comes nearest the target counts.
OFFSETS = 16


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source (one row each; null is a source, in last place): size and target in words.

    The targets share the size of all sources by weight. A target stops at
    ``most`` times its source's size and the excess is shared again by weight.
    """
    ranked = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(ranked, F.lit(len(weights))) + 1).cast("int"))
    sources = settle(sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                     .withColumn("weight", weight.cast("double")), "sources")
    most_words = F.col("source_size") * float(most)
    per_weight, n_full = 0.0, -1
    while True:
        full = F.col("weight") * per_weight > most_words
        total, given, open_weight, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most_words).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if now_full == n_full or not open_weight:
            break
        per_weight, n_full = (total - given) / open_weight, now_full
    return sources.select("source", "source_size", F.least(F.col("weight") * per_weight, most_words).alias("target"))


def draw(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: ``copies``, beside size, source_size and target.

    ``docs`` has doc_id, text and source. Null texts have no words; documents
    without words are drawn like others and add nothing. The draw depends on
    the documents and the seed alone, so a rerun takes the same ones.
    """
    sized = settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("text").alias("text_hash")), "sizes")
    placed = number_rows(sized, "source", ["size", "doc_id", "text_hash"], "line")
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    tries = [F.pmod(start + k / OFFSETS, F.lit(1.0)) for k in range(OFFSETS)]
    copies = lambda offset: (F.floor((F.col("position") + 1) * F.col("expected") + offset)
                             - F.floor(F.col("position") * F.col("expected") + offset))
    line = (placed.join(targets, placed["source"].eqNullSafe(targets["_source"]))
            .withColumn("expected", expected))
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(o)) - F.first("target")).alias("miss"), F.first(o).alias("offset"))
              for o in tries]
    offsets = line.groupBy("source").agg(F.least(*misses).getField("offset").alias("offset")).withColumnRenamed("source", "_name")
    return (line.join(offsets, line["source"].eqNullSafe(offsets["_name"]))
            .withColumn("copies", copies(F.col("offset")).cast("int"))
            .select("doc_id", "source", "text_hash", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as it was drawn. Rows that repeat id and text are drawn alike."""
    drawn = (draw(docs, weights, most, seed).filter("copies > 0")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.max("copies").alias("_copies")))
    return (docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    drawn = draw(read_documents(spark, data_dir, "doc_id", "text", "source"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
