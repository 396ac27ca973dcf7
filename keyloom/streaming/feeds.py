"""Structured Streaming jobs: a generated feed, and live checks of an arriving feed.

Every job writes through a checkpoint folder, so a stopped query restarts
where it left off: sources resume after the last committed offset, and
stateful aggregates restore their running counts from the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.generate import ROW_ID, Generator


def generated_feed(spark: SparkSession, generator: Generator, table: str, batch_rows: int) -> DataFrame:
    """Rows of ``table`` in batches of ``batch_rows`` ids; ids carry on across batches and restarts.

    The rate source numbers its rows 0, 1, 2, ... and records the offset in
    the checkpoint, so id ``value + 1`` never repeats or skips after a restart.
    """
    t = generator.spec.tables[table]
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", batch_rows)
        .option("numPartitions", max(1, spark.sparkContext.defaultParallelism))
        .load()
    )
    rid = (F.col("value") + F.lit(1)).alias(ROW_ID)
    return ticks.select(rid).select(*[generator.cell(t, c, F.col(ROW_ID)).alias(c.name) for c in t.columns])


def run_generated_feed(
    spark: SparkSession, generator: Generator, table: str, batch_rows: int, batches: int, out_dir: str, checkpoint: str
) -> None:
    """Emit ``batches`` more batches of the feed into a Parquet folder sink."""
    feed = generated_feed(spark, generator, table, batch_rows)
    for _ in range(batches):
        q = feed.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir)
        q.awaitTermination()


def file_feed(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``source_dir``, read as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def null_profile_stream(feed: DataFrame) -> DataFrame:
    """Running rows and NULL cells per column of a feed, kept as streaming state."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().cast("long").alias("is_null")) for c in feed.columns])
    return feed.select(F.explode(arr).alias("_p")).groupBy(F.col("_p.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_p.is_null").alias("null_cells")
    )


def orphan_stream(feed: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """Running counts of feed rows whose key has no stored parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    counts = feed.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    # After counting, a busy key is one row. Sorting both sides keeps the keys off the Spark driver,
    # which would broadcast them anew for every batch.
    return counts.join(keys.hint("merge"), column, "left_anti")


def run_to_table(stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now into a Parquet table, committing each batch once."""
    if mode == "append":
        q = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start(out_dir)
    else:

        def replace(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(out_dir)

        q = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace).trigger(
            availableNow=True
        ).start()
    q.awaitTermination()
