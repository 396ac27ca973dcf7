"""Turns raw documents into shards of a training corpus, stage by stage.

Each stage takes the documents that the one before kept. All but the last return the columns of
`documents`; the last one adds each document's shard and its slot there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import benchmark, language, mixing, near, sharding
from keyloom.llm.storage import stored


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: those whose text is null or has no letter."""
    network = language.train(docs)
    if network is None:  # no document to learn from
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = language.identify_languages(docs, network, docs.columns, names=("_language", "_score"))
    return judged.filter("_language != 'und'").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    copies = near.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(stored(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold items of the table `benchmark`."""
    leaks = benchmark.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def repeat_small_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources, up to twice, and keeps every document once at least."""
    return mixing.mix_sources(docs).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds shard and slot; every shard holds the sources in the corpus's proportions."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", repeat_small_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` and returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
