"""Statistics of whole texts, in built-in column functions, and their transformed vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import SPACE, WORD

WINDOW = 8
#: Vectors are computed as if every text had so many more ordinary words, which keeps short texts near the middle.
PADDING = 20
ORDINARY_LENGTH = 5
#: Vectors are whole numbers of thousandths, so sums over any number of rows are exact in any order.
GRID = 1000
VECTOR = ("word_length", "symbol_rate", "variety", "capitals")


def without(text: Column, pattern: str) -> Column:
    """Code points left when all matches are removed."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def repeated_words(windows: Column, order: Column) -> Column:
    """Words inside the windows whose hash occurs twice or more.

    ``order`` holds (hash, place) of all windows, sorted, so repeats are neighbours.
    """
    twice = F.transform(order, lambda w, i: F.when(
        (w["hash"] == F.get(order, i - 1)["hash"]) | (w["hash"] == F.get(order, i + 1)["hash"]), w["place"]))
    places = F.array_sort(F.filter(twice, lambda p: p.isNotNull()))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        lambda seen, p: F.struct((seen["words"] + p + WINDOW - F.greatest(seen["end"], p)).alias("words"),
                                 (p + WINDOW).alias("end")),
        lambda seen: seen["words"])
    return F.when(F.size(windows) == F.size(F.array_distinct(windows)), F.lit(0).cast("long")).otherwise(covered)


def with_counts(docs: DataFrame, repeats: bool = True) -> DataFrame:
    """Replace ``text`` by counts: n_words, word_chars, n_symbols, n_distinct, n_capitals and,
    with ``repeats``, n_dup_lines and n_repeat_words. A null text counts as empty."""
    text = F.col("text")
    counted = (docs.withColumn("text", F.coalesce(text, F.lit("")))
               .withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != ""))
               .withColumns({"n_words": F.size("_words").cast("long"), "word_chars": without(text, SPACE),
                             "n_symbols": without(text, r"[^#*$%&|<>]+"),
                             "n_capitals": without(text, r"[^\p{Lu}]+"),
                             "n_distinct": F.size(F.array_distinct("_words")).cast("long")}))
    if repeats:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        hashes = F.transform("_words", lambda w: F.xxhash64(w))
        windows = F.when(F.size("_hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))
        ).otherwise(F.array().cast("array<bigint>"))
        order = F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), F.array_sort(F.transform(
            "_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))))
        counted = (counted.withColumn("_lines", lines)
                   .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
                   .withColumn("_hashes", hashes).withColumn("_windows", windows).withColumn("_order", order)
                   .withColumn("n_repeat_words", repeated_words(F.col("_windows"), F.col("_order"))))
    return counted.drop("text", "_words", "_lines", "_hashes", "_windows", "_order")


def with_vector(counted: DataFrame) -> DataFrame:
    """Add the transformed statistics named in VECTOR, in thousandths.

    Logarithm of the mean word length and of the symbols per word, share of
    distinct words on a logarithmic scale, and share of capital letters.
    """
    words = F.col("n_words") + PADDING
    on_grid = lambda x: F.round(x * GRID).cast("long")
    return counted.withColumns({
        "word_length": on_grid(F.log((F.col("word_chars") + PADDING * ORDINARY_LENGTH) / words)),
        "symbol_rate": on_grid(F.log1p(F.col("n_symbols") / words)),
        "variety": on_grid(F.log(F.col("n_distinct") + PADDING) / F.log(words)),
        "capitals": on_grid(F.col("n_capitals") / (F.col("word_chars") + PADDING * ORDINARY_LENGTH))})


def squared_distance(x: list[Column], mean: list[Column], factor: list[list[Column]]) -> Column:
    """Squared Mahalanobis distance by forward substitution in a lower Cholesky factor."""
    solved: list[Column] = []
    for i, row in enumerate(factor):
        rest = reduce(lambda a, jz: a - row[jz[0]] * jz[1], enumerate(solved), x[i] - mean[i])
        solved.append(rest / row[i])
    return reduce(lambda a, b: a + b, [z * z for z in solved])
