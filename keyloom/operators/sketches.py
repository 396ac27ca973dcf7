"""Distinct counts per group from stored sketches.

A sketch of each group and version is computed once and stored. Later questions merge sketches, so a
new version costs one pass over its own rows and older ones are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Logarithm of a sketch's size: counts are off by 0.8 % as a rule, and small ones are exact.
SKETCH_SIZE = 14


def add_sketches(rows: DataFrame, group: str, version: str, value: str, store: str) -> int:
    """Sketch the values of each group and version that ``store`` does not hold yet; returns how many
    were added. A version must be complete when it is first added."""
    spark = rows.sparkSession
    schema = f"{group} string, {version} timestamp_ntz, sketch binary"
    spark.createDataFrame([], schema).write.mode("append").parquet(store)
    known = spark.read.schema(schema).parquet(store).select(group, version)
    fresh = rows.select(group, F.col(version).cast("timestamp_ntz").alias(version), value)
    fresh = fresh.join(fresh.select(group, version).distinct().join(known, [group, version], "left_anti"), [group, version], "left_semi")
    before = known.count()
    fresh.groupBy(group, version).agg(F.hll_sketch_agg(value, SKETCH_SIZE).alias("sketch")).write.mode("append").parquet(store)
    return spark.read.schema(schema).parquet(store).count() - before


def latest_counts(spark: SparkSession, store: str, group: str, version: str) -> DataFrame:
    """Estimated distinct values of each group's latest version."""
    latest = spark.read.parquet(store).groupBy(group).agg(F.max_by("sketch", version).alias("sketch"))
    return latest.select(group, F.hll_sketch_estimate("sketch").alias("approx_distinct"))


def counts_over_versions(spark: SparkSession, store: str, group: str) -> DataFrame:
    """Estimated distinct values of each group over all its versions together."""
    merged = spark.read.parquet(store).groupBy(group).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(group, F.hll_sketch_estimate("sketch").alias("approx_distinct"))
