"""Rows that differ between two versions of a table, and bringing the older one up to date.

Keys are cut into buckets, and each version sums its row digests per bucket. Buckets with equal sums
hold equal rows; only the rows of the others are joined and compared column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_BUCKETS = 1 << 16
#: Neighbouring integer keys share a bucket, so that rows added together touch few.
BUCKET_KEYS = 1 << 12
OLD, NEW = "old", "new"


def bucket_of(df: DataFrame, key: str) -> Column:
    if isinstance(df.schema[key].dataType, T.IntegralType):
        return F.floor(F.col(key) / BUCKET_KEYS)
    return F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS))


def digests(df: DataFrame, key: str) -> DataFrame:
    """Per bucket the rows and two independent sums over all values. NULLs have their own mark, as a
    hash passes over them."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *df.columns).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return df.groupBy(bucket_of(df, key).alias("_bucket")).agg(F.count(F.lit(1)).alias("rows"), *sums)


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: the key, ``change`` (added, removed or changed), ``changed_columns``
    and both whole rows as ``old`` and ``new``.

    Both versions have the same columns and hold each key once. Values compare exactly, and NULL equals
    NULL. changed_columns names what differs in table order, joined by commas; it is NULL for added and
    removed rows.
    """
    columns = old.columns
    a, b = digests(old, key), digests(new, key)
    same = reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in a.columns))
    differing = a.join(b, same, "left_anti").select("_bucket").union(b.join(a, same, "left_anti").select("_bucket")).distinct()

    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumn("_bucket", bucket_of(df, key)).join(differing, "_bucket", "left_semi")
        return rows.select(key, F.struct(*columns).alias(name))

    both = side(old, OLD).join(side(new, NEW), key, "full")
    unequal = F.array_compact(F.array(*[F.when(~F.col(OLD)[c].eqNullSafe(F.col(NEW)[c]), F.lit(c)) for c in columns]))
    change = F.when(F.col(OLD).isNull(), "added").when(F.col(NEW).isNull(), "removed").otherwise("changed")
    return both.withColumn("change", change).withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.array_join(unequal, ","))
    ).where("change != 'changed' or changed_columns != ''").select(key, "change", "changed_columns", OLD, NEW)


def applied(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The older version with the changes of :func:`changed_rows` applied to it."""
    kept = old.join(changes.where("change != 'added'").select(key), key, "left_anti").select(old.columns)
    return kept.unionByName(changes.where("change != 'removed'").select("new.*"))
