"""Writing tables with a per-table audit: rows written, bytes and size rank."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

TOP = 10


def folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def write_with_audit(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, audit_table: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` and append the audit report to ``audit_table``."""
    rows = []
    for name, df in tables.items():
        obs = Observation(f"audit_{name}")
        target = f"{out_dir}/{name}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
        rows.append((name, int(obs.get["rows"]), folder_bytes(spark, target)))
    per_table = spark.createDataFrame(rows, "table_name string, rows_written bigint, bytes bigint")
    ranked = per_table.select(
        "*", F.row_number().over(_rank_window()).cast("int").alias("size_rank")
    )
    total = per_table.agg(
        F.lit("TOTAL").alias("table_name"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.lit(None).cast("int").alias("size_rank"),
    )
    report = ranked.unionByName(total).select(
        "table_name", "rows_written", "bytes", "size_rank", F.coalesce(F.col("size_rank") <= TOP, F.lit(False)).alias("top_ten")
    )
    run_id = uuid.uuid4().hex
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    report.select("*", F.lit(run_id).alias("run_id"), F.lit(stamp).cast("timestamp_ntz").alias("run_at")).write.mode(
        "append"
    ).parquet(audit_table)
    return report


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("rows_written"), F.asc("table_name"))
