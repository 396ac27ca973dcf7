"""Opening the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BANK_TABLES = ("bank_customer", "bank_account", "stmt_entry")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_bank(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three bank extracts: customers, accounts and statement entries."""
    return {name: load(spark, data_dir, name) for name in BANK_TABLES}


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return that table.

    Later steps read one fixed result, also after an executor is lost, and Spark knows its size
    when it chooses how to join.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, name: str = "_pos") -> DataFrame:
    """The rows of a stored table with their number from 0 in stored order: by file, then by place in
    the file. Only one row count per file is added up in one task."""
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    placed = placed.join(F.broadcast(starts), "_file")  # a row per file: the table itself is never moved
    return placed.withColumn(name, F.col("_start") + F.col("_index")).drop("_file", "_index", "_start")
