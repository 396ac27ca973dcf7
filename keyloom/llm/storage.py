"""Intermediate tables in the shared folder, and places of rows in a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.config import run_dir

ROW_BITS = 33  # of monotonically_increasing_id, which holds the partition above them


def stored(rows: DataFrame) -> DataFrame:
    """Writes the rows to a new table in the shared folder and returns that table.

    Later steps then read one fixed result, also after an executor is lost, and Spark knows the
    table's size when it chooses between a broadcast and a shuffle.
    """
    path = run_dir(rows.sparkSession, "documents")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_place(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with `place`, their number from 0 in the order of the given columns.

    Spark sorts ranges of the order in parallel; only one row count per range is added up in one
    task. Ties get different places.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", ROW_BITS)
    counts = ranges.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        ranges.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")  # a row per range of the sort
        .withColumn("place", F.col("_start") + F.col("_id").bitwiseAND((1 << ROW_BITS) - 1))
        .drop("_part", "_start", "_id")
    )
