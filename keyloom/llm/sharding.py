"""Shards of equal row counts that each hold the sources in the corpus's proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.storage import stored, with_place

SHARDS = 40
ROW_OVERHEAD = 16  # bytes that a stored row takes besides its text


def interleaved(rows: DataFrame, seed: int = 42) -> DataFrame:
    """The rows (doc_id, source, text_crc32, ...) with `place`, which mixes the sources evenly.

    Rows are shuffled by a seeded hash within their source and numbered; row i of a source of n
    rows stands at the fraction (i + 1/2) / n, and sorting by that fraction spreads every source
    over the whole order. Sources are numbered through one sort of all rows, so a source of any
    size is split over many tasks.
    """
    keyed = rows.withColumn("_stratum", F.coalesce("source", F.lit(""))).withColumn(
        "_key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")
    )
    ranked = with_place(keyed, "_stratum", "_key", "doc_id")
    strata = stored(ranked.groupBy("_stratum").agg(F.min("place").alias("_first"), F.count("*").alias("_rows")))
    fraction = (F.col("place") - F.col("_first") + 0.5) / F.col("_rows")
    spread = ranked.join(strata, "_stratum").withColumn("_fraction", fraction).drop("place", "_first", "_rows")
    return with_place(spread, "_fraction", "_key", "doc_id").drop("_stratum", "_key", "_fraction")


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 42) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source) with its size, checksum, shard and slot.

    Shard sizes differ by one row at most, and each source's rows by about one in every shard.
    Slots count from 0 without gaps. A null text counts as empty, a null source as the source
    named by the empty string; repeated rows are placed one by one. With fewer rows than shards
    some shards stay empty. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return cut(interleaved(rows, seed), shards)


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 42) -> DataFrame:
    """The rows of `docs` with `shard` and `slot`, placed as by assign_shards().

    The places are found without the texts, which then move once. Columns of these two names are
    replaced.
    """
    numbered = stored(docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()))
    text_crc32 = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    placed = cut(interleaved(numbered.select("_row", "doc_id", "source", text_crc32), seed), shards)
    return numbered.join(placed.select("_row", "shard", "slot"), "_row").drop("_row")


def cut(placed: DataFrame, shards: int) -> DataFrame:
    """Replaces `place` by `shard` and `slot`: shard s starts at row ceil(s * rows / shards)."""
    total = placed.sparkSession.createDataFrame([(placed.count(),)], "_total long")
    shard = F.expr(f"(place * {shards}) div _total")
    start = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (
        placed.join(F.broadcast(total))
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("place") - start)
        .drop("place", "_total")
    )
