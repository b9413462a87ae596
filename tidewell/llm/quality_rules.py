"""Quality rules: fixed limits, then robust multivariate outliers.

The centre and spread of the transformed statistics are estimated for every
language and source by the minimum covariance determinant: the half of the
documents that lies closest together decides, found by repeated concentration
steps, so junk cannot widen the region that judges it. A document outside it
(by Mahalanobis distance) is rejected. A region leans on the one around it: a
source's on its language's, a language's on the corpus's, the more so the
fewer documents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import if_small, read_documents, settle
from tidewell.llm.textstats import GRID, VECTOR, squared_distance, with_counts, with_vector

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A region counts as if it held this many documents of the wider region beside its own.
BORROWED = 200
#: The cell that all documents belong to.
CORPUS = 0
STEPS = 4
#: Smallest standard deviation taken for any statistic, in its own unit.
LEAST_SPREAD = 0.05
#: Documents farther than this many standard deviations are outliers.
MOST_DISTANCE = 4.0
#: Median of the chi-squared distribution with one degree of freedom per statistic.
CHI2_MEDIAN = 3.357


def _spread(rows: DataFrame) -> DataFrame:
    """Per cell: means ``m_i`` and the lower Cholesky factor ``l_i_j`` of the covariance."""
    k = range(len(VECTOR))
    sums = [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"s_{i}_{j}") for i in k for j in range(i + 1)]
    out = (rows.groupBy("cell").agg(F.count("*").cast("double").alias("n"), *[F.avg(VECTOR[i]).alias(f"m_{i}") for i in k], *sums)
           .withColumns({f"s_{i}_{j}": F.col(f"s_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}")
                         for i in k for j in range(i + 1)}))
    return _factored(out)


def _factored(out: DataFrame) -> DataFrame:
    """Replace the covariances ``s_i_j`` by their Cholesky factor."""
    k = range(len(VECTOR))
    for i in k:
        for j in range(i + 1):
            rest = F.col(f"s_{i}_{j}")
            for h in range(j):
                rest = rest - F.col(f"l_{i}_{h}") * F.col(f"l_{j}_{h}")
            floor = (LEAST_SPREAD * GRID) ** 2
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.select("cell", *[f"m_{i}" for i in k], *[f"l_{i}_{j}" for i in k for j in range(i + 1)])


def _distance() -> Column:
    k = range(len(VECTOR))
    return squared_distance([F.col(v) for v in VECTOR], [F.col(f"m_{i}") for i in k],
                            [[F.col(f"l_{i}_{j}") for j in range(i + 1)] for i in k])


def _percentile(of: Column) -> Column:
    """Exact median of a positive number on a logarithmic grid, which bounds its distinct values."""
    return F.percentile(F.round(F.log1p(of) * 100), F.lit(0.5))


def robust_regions(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each cell, scaled so that half its rows lie within the median distance."""
    centres = [F.percentile(v, F.lit(0.5)).alias(f"m_{i}") for i, v in enumerate(VECTOR)]
    start = rows.groupBy("cell").agg(*centres)
    k = range(len(VECTOR))
    region = start.withColumns({f"l_{i}_{j}": F.lit(LEAST_SPREAD * GRID if i == j else 0.0) for i in k for j in range(i + 1)})
    for _ in range(STEPS):
        region = settle(region, "regions")
        near = rows.join(if_small(region), "cell").withColumn("near", F.round(F.log1p(_distance()) * 100)).select("cell", "near", *VECTOR)
        half = settle(near.groupBy("cell").agg(F.percentile("near", F.lit(0.5)).alias("half")), "halves")
        region = _spread(near.join(if_small(half), "cell").filter("near <= half"))
    region = settle(region, "regions")
    scale = rows.join(if_small(region), "cell").groupBy("cell").agg(
        F.greatest(F.lit(1.0), F.expm1(_percentile(_distance()) / 100) / CHI2_MEDIAN).alias("scale"))
    return settle(region.join(scale, "cell"), "regions")


def _leaning(groups: DataFrame, moments: DataFrame, wider: DataFrame) -> DataFrame:
    """Means and covariances of each of ``groups`` (cell, wide, n) with BORROWED documents of the region ``wide`` added.

    They are those of the mixture, so a group far from its wider region gets a
    wider one, not a shifted one. A group without sound documents takes the
    wider region as it is.
    """
    k = range(len(VECTOR))
    stats = [c for c in moments.columns if c != "cell"]
    both = (groups.join(moments, "cell", "left")
            .join(wider.withColumnsRenamed({"cell": "wide"} | {c: f"w_{c}" for c in stats}), "wide"))
    own, part = {c: F.coalesce(c, f"w_{c}") for c in stats}, BORROWED / (F.col("n") + BORROWED)
    gap = [own[f"m_{i}"] - F.col(f"w_m_{i}") for i in k]
    mixed = {c: own[c] + part * (F.col(f"w_{c}") - own[c]) for c in stats}
    return both.select("cell", *[mixed[f"m_{i}"].alias(f"m_{i}") for i in k],
                       *[(mixed[f"s_{i}_{j}"] + part * (1 - part) * gap[i] * gap[j]).alias(f"s_{i}_{j}") for i in k for j in range(i + 1)])


def judging_regions(sources: DataFrame, regions: DataFrame) -> DataFrame:
    """The region that judges each of ``sources`` (own, language, n), from the estimates of all cells."""
    k = range(len(VECTOR))
    products = {(i, j): sum((F.col(f"l_{i}_{h}") * F.col(f"l_{j}_{h}") for h in range(j + 1)), F.lit(0.0)) for i in k for j in range(i + 1)}
    moments = regions.select("cell", *[f"m_{i}" for i in k], *[(F.col("scale") * p).alias(f"s_{i}_{j}") for (i, j), p in products.items()])
    languages = sources.groupBy(F.col("language").alias("cell")).agg(F.sum("n").alias("n")).withColumn("wide", F.lit(CORPUS).cast("long"))
    by_language = settle(_leaning(languages, moments, moments.filter(F.col("cell") == CORPUS)), "languages")
    by_source = sources.select(F.col("own").alias("cell"), F.col("language").alias("wide"), "n")
    return settle(_factored(_leaning(by_source, moments, by_language)), "sources").withColumnRenamed("cell", "own")


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` for documents with doc_id, text, lang and source.

    A null text counts as empty and fails the word limit; null languages and
    sources are groups of their own. The regions are estimated from documents
    that pass the fixed limits; every document is judged by that of its source.
    """
    counted = settle(with_vector(with_counts(docs.select("doc_id", "text", "lang", "source"))).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) |
        (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumns({"own": F.xxhash64("lang", F.isnull("lang"), "source", F.isnull("source")), "language": F.xxhash64("lang")})
        .drop("lang", "source"), "counts")
    sources = settle(counted.groupBy("own", "language").agg(F.count_if(~F.col("base_failed")).alias("n")), "groups")
    cells = F.explode(F.array("own", "language", F.lit(CORPUS).cast("long"))).alias("cell")
    regions = robust_regions(settle(counted.filter("NOT base_failed").select(cells, *VECTOR), "vectors"))
    return (counted.join(if_small(judging_regions(sources, regions)), "own", "left").withColumn("distance", F.sqrt(_distance()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"))


def sound_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass; where rows share a doc_id, one failing row rejects them all."""
    failed = judge(docs).filter("NOT kept").select("doc_id")
    return docs.join(failed, "doc_id", "left_anti").select(*docs.columns)


def documents_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return judge(read_documents(spark, data_dir, "doc_id", "text", "lang", "source"))
