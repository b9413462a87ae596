"""Quality classifier: a regularised quadratic discriminant over text statistics.

Good and bad documents each get a mean and a covariance, shrunk towards the
pooled one. A score is the probability that follows from the difference of
the two log densities, computed from Mahalanobis distances with the Cholesky
factors of the fit. Fitting needs one pass of sums; only those reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import read_documents, settle
from tidewell.llm.textstats import GRID, VECTOR, squared_distance, with_counts, with_vector

SHRINKAGE = 0.1
#: Added to every variance, in squared units of the statistics.
LEAST_VARIANCE = 0.02 ** 2
THRESHOLD = 0.3
MOST_LOG_ODDS = 30.0


@dataclass
class Discriminant:
    """Prior odds, and per class (0 and 1) the mean and lower Cholesky factor."""

    log_odds: float
    means: np.ndarray
    factors: np.ndarray

    def score(self) -> Column:
        """Probability of class 1 for a row with the columns of VECTOR."""
        x = [F.col(v) / GRID for v in VECTOR]
        density = [-0.5 * squared_distance(x, [F.lit(float(m)) for m in mean], [[F.lit(float(v)) for v in row] for row in factor])
                   - float(np.log(np.diag(factor)).sum()) for mean, factor in zip(self.means, self.factors)]
        odds = density[1] - density[0] + self.log_odds
        return 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(MOST_LOG_ODDS)), F.lit(-MOST_LOG_ODDS))))


def fit(labelled: DataFrame, label: str = "quality", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on rows with VECTOR and a 0/1 label; rows without a label are left out.

    A class without rows takes the mean and covariance of the other; without
    any rows every score is one half.
    """
    k = len(VECTOR)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    sums = labelled.filter(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*"), *[F.sum(v) for v in VECTOR], *[F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])) for i, j in pairs]).collect()
    n, total, square = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for c, count, *values in sums:
        n[c], total[c] = count, values[:k]
        for (i, j), v in zip(pairs, values[k:]):
            square[c, i, j] = square[c, j, i] = v
    total, square = total / GRID, square / GRID ** 2
    everyone = max(n.sum(), 1)
    means = np.array([total[c] / n[c] if n[c] else total.sum(0) / everyone for c in (0, 1)])
    within = [square[c] / max(n[c], 1) - np.outer(means[c], means[c]) if n[c] else np.zeros((k, k)) for c in (0, 1)]
    pooled = (n[0] * within[0] + n[1] * within[1]) / everyone
    factors = np.array([np.linalg.cholesky((1 - shrinkage) * (within[c] if n[c] else pooled) + shrinkage * pooled
                                           + LEAST_VARIANCE * np.eye(k)) for c in (0, 1)])
    return Discriminant(float(np.log((n[1] + 1) / (n[0] + 1))), means, factors)


def classify(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score documents (doc_id, text) by labels (doc_id, quality), none of them from ``held_out`` rows.

    Every document gets a score; a null or empty text scores as one without
    words. Returns doc_id, held_out, score and predicted (score of THRESHOLD or more).
    """
    rows = settle(with_vector(with_counts(docs.select("doc_id", "text"), repeats=False)).select("doc_id", *VECTOR), "vectors")
    model = fit(rows.filter(~held_out).join(labels.select("doc_id", "quality"), "doc_id"))
    return (rows.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def documents_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; one in five labels, by checksum of the id, is never learnt from."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return classify(read_documents(spark, data_dir, "doc_id", "text"), labels, held_out)
