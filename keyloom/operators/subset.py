"""A smaller copy of related tables: some rows of a root table with all that belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.draws import uniform
from keyloom.sources.tables import stored


def drawn_share(df: DataFrame, key: str, share: float, draw: str) -> DataFrame:
    """Rows drawn independently with probability ``share``, by their key and the name of the draw, so
    that neither row order nor cluster size matters."""
    return df.where(uniform(draw, F.xxhash64(key)) < F.lit(share))


def with_referred(df: DataFrame, drawn: DataFrame, key: str, reference: str, folder: str) -> DataFrame:
    """Keys of the drawn rows and of all rows they refer to through ``reference``, directly or not.

    ``drawn`` holds keys. Each round looks up only the rows found in the round before, so a reference
    to itself, or a circle, ends the search. The result has the columns ``key`` and ``drawn``.
    """
    links = df.select(F.col(key).alias("_from"), F.col(reference).alias(key)).where(F.col(key).isNotNull())
    fresh = stored(drawn.select(key), f"{folder}/found_0")
    kept = fresh.withColumn("drawn", F.lit(True))
    number = 0
    while not fresh.isEmpty():
        number += 1
        named = links.join(fresh.withColumnRenamed(key, "_from"), "_from", "left_semi").select(key).distinct()
        new = df.select(key).join(named, key, "left_semi").join(kept, key, "left_anti").distinct()
        fresh = stored(new, f"{folder}/found_{number}")
        kept = kept.union(fresh.withColumn("drawn", F.lit(False)))
    return kept
