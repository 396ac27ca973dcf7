"""A table with one current row per key, kept up to date by a stream.

The table is cut into ranges of keys. A batch rewrites only the ranges it has rows for, into a new
folder, and then commits a list that says which folder holds each range now. Files never change once
written: readers see the table of the last commit, and a batch that is replayed after a stop starts
from the commit before it and so changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Integer keys in one range. Keys that follow each other in time keep a batch to few ranges.
RANGE_KEYS = 1 << 20
RANGE = "_range"
COMMIT = "batch long, attempt string, _range long, folder string"


def newest(rows: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the latest ``version`` of each key, whole. Of different rows with the same version
    the greatest stays, compared column by column with NULL lowest."""
    others = [c for c in rows.columns if c not in (key, version)]
    latest = rows.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_latest"))
    return latest.select(*[F.col(key) if c == key else F.col("_latest")[c].alias(c) for c in rows.columns])


class UpsertTable:
    """The table in ``folder``; ``key`` is an integer column, ``version`` decides which row is newer."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str, version: str):
        self.spark, self.folder, self.schema, self.key, self.version = spark, folder, schema, key, version
        spark.createDataFrame([], COMMIT).write.mode("append").parquet(f"{folder}/commits")

    def ranges(self, before: int | None = None) -> dict[int, str]:
        """The folder of every range after the last commit, or after the last one before a batch."""
        commits = self.spark.read.schema(COMMIT).parquet(f"{self.folder}/commits")
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        last = commits.groupBy(RANGE).agg(F.max(F.struct("batch", "attempt", "folder")).alias("_"))
        return {r[RANGE]: r["folder"] for r in last.select(RANGE, "_.folder").collect()}

    def read(self, ranges: dict[int, str] | None = None) -> DataFrame:
        """The current rows, or those of the given ranges."""
        ranges = self.ranges() if ranges is None else ranges
        if not ranges:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{folder}/{RANGE}={r}" for r, folder in sorted(ranges.items())])

    def range_of(self) -> Column:
        return F.floor(F.col(self.key) / RANGE_KEYS)

    def merge(self, batch: DataFrame, number: int) -> None:
        """Take in batch ``number`` of a stream. Rows without a key are refused."""
        touched = [r[0] for r in batch.select(self.range_of().alias(RANGE)).distinct().collect()]
        if None in touched:
            raise ValueError(f"a row of batch {number} has no {self.key}")
        held = {r: folder for r, folder in self.ranges(before=number).items() if r in touched}
        merged = newest(batch.unionByName(self.read(held)), self.key, self.version)
        attempt = uuid.uuid4().hex
        target = f"{self.folder}/rows/{number}-{attempt}"
        merged.withColumn(RANGE, self.range_of()).repartition(RANGE).write.partitionBy(RANGE).parquet(target)
        commit = [(number, attempt, r, target) for r in touched]
        self.spark.createDataFrame(commit, COMMIT).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")

    def follow(self, feed: DataFrame, checkpoint: str) -> None:
        """Merge everything that the feed holds now."""
        query = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.merge).trigger(availableNow=True).start()
        query.awaitTermination()
