"""Ready-made document jobs over a data folder: each takes ``(spark, data_dir)``.

The folder holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `pages`
(page_id, url, html), `benchmark` (item_id, text) and `labels` (doc_id, quality). Every job works on
all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import benchmark, exact, language, licences, mixing, near, pages, quality, repeats, sharding, tokens


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.exact_duplicates(documents(spark, data_dir))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture that repeats small sources up to twice."""
    return mixing.mix_sources(documents(spark, data_dir)).select(
        "doc_id", "source", F.col("_weight").alias("weight"), F.col("_pass").alias("pass")
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document; row counts of shards differ by one at most."""
    shards = sharding.assign_shards(documents(spark, data_dir)).drop("source")
    return shards.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document for the byte-level BPE vocabulary of TOKENIZER_DIR."""
    return tokens.count_tokens(documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of the documents."""
    docs = documents(spark, data_dir)
    marked = docs.select("doc_id", language.held_out().alias("held_out"), "text")
    return language.identify_languages(marked, language.train(docs), ["doc_id", "held_out"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by shingles of four words."""
    return near.near_duplicates(documents(spark, data_dir), words=4)


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return pages.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold items of the table `benchmark`."""
    return benchmark.contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(documents(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by rules learned from three quarters of the table `labels`."""
    docs = documents(spark, data_dir)
    rules = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score_quality(docs, rules).select(
        "doc_id", quality.held_out().alias("held_out"), "score", F.col("good").cast("int").alias("predicted")
    )
