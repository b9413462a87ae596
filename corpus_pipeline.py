"""From raw documents to a tokenised training mix.

Each stage takes the documents that the one before kept and is written as
Parquet before the next reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.bpe import default_tokenizer
from tidewell.llm.common import settle
from tidewell.llm.exact import drop_copies
from tidewell.llm.mixing import mix
from tidewell.llm.near import drop_near_copies
from tidewell.llm.quality_rules import sound_documents


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the fixed limits and inside the robust region of their language and source."""
    return sound_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80 % shared)."""
    return drop_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix, packed as little-endian unsigned 32-bit integers."""
    return default_tokenizer(spark).encode(docs).select(
        "doc_id", "lang", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", mixing),
    ("tokenisation", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents under ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
