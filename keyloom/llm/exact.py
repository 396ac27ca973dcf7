"""Exact deduplication that takes frequent texts out of the shuffle.

Two texts are equal when they match after every run of ASCII white space becomes one space.
A Misra-Gries pass finds the digests that may be frequent; their groups are counted exactly and
their winners are broadcast, so copies of a boilerplate page never meet in one task. All other
digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.storage import stored

#: At most this many digests are broadcast. A digest held by more than one row in
#: HEAVY_DIGESTS + 1 is always among them.
HEAVY_DIGESTS = 512


def normalised_text(text: str = "text"):
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_counters(counters: pd.Series, more: pd.Series, capacity: int) -> pd.Series:
    """Joins two Misra-Gries summaries: adds the counts, then takes the largest one that has no
    room from all of them, which keeps `capacity` counters at most."""
    total = counters.add(more, fill_value=0)
    if len(total) <= capacity:
        return total
    total = total.sort_values(ascending=False)
    total = total - total.iloc[capacity]
    return total[total > 0]


def frequent_digests(digests: DataFrame, capacity: int = HEAVY_DIGESTS) -> DataFrame:
    """Candidates for frequent values of the column `digest`, at most `capacity` rows.

    Every partition keeps a summary of `capacity` counters. A value held by more than a share of
    1 / (capacity + 1) of all rows exceeds that share in some partition, so its summary has it.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counters = merge_counters(counters, batch["digest"].value_counts(), capacity)
        yield pd.DataFrame({"digest": counters.index.astype(object), "least": counters.to_numpy("int64")})

    return (
        digests.select("digest")
        .mapInPandas(summarise, "digest string, least long")
        .groupBy("digest")
        .agg(F.sum("least").alias("least"))
        .filter("least > 1")
        .orderBy(F.desc("least"), "digest")
        .limit(capacity)
        .select("digest")
    )


def exact_duplicates(docs: DataFrame, capacity: int = HEAVY_DIGESTS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    The smallest doc_id of equal texts stays. Null, empty and missing texts are equal to each
    other; a text of white space only equals one space. Rows that repeat a doc_id with the same
    text share one verdict. A null doc_id stays only if its whole group has none. Other columns
    are ignored; an empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", F.sha2(normalised_text(), 256).alias("digest")))
    heavy = stored(frequent_digests(digests, capacity))
    group = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = digests.join(F.broadcast(heavy), "digest").groupBy("digest").agg(*group)
    winners = stored(winners)
    removed = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(heavy), "digest", "left_anti")
    grouped = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return removed.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
