"""Changes between each schema's two latest catalog exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.sources.catalog import COLUMN_COPY_KEY, KEY_COPY_KEY, snapshots


def catalog_drift(catalog_columns: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    cols = snapshots(catalog_columns, COLUMN_COPY_KEY)
    keys = snapshots(catalog_keys, KEY_COPY_KEY)
    exports = cols.select("table_schema", "captured_at").distinct()
    ranked = exports.withColumn("_r", F.row_number().over(Window.partitionBy("table_schema").orderBy(F.desc("captured_at"))))
    latest_two = ranked.where(F.col("_r") <= 2).withColumn("snap", F.when(F.col("_r") == 1, "new").otherwise("old")).drop("_r")
    n_exports = exports.groupBy("table_schema").agg(F.count(F.lit(1)).alias("_exports"))
    col_counts = cols.join(latest_two, ["table_schema", "captured_at"]).groupBy("table_schema", "table_name", "snap").agg(
        F.count(F.lit(1)).alias("columns")
    )
    key_counts = keys.join(latest_two, ["table_schema", "captured_at"]).groupBy("table_schema", "table_name", "snap").agg(
        F.count_if(F.col("constraint_type") == "FOREIGN KEY").alias("fks"),
        F.count_if(F.col("constraint_type") == "PRIMARY KEY").alias("pks"),
    )
    counts = col_counts.join(key_counts, ["table_schema", "table_name", "snap"], "left").select(
        "table_schema", "table_name", "snap", "columns", F.coalesce("fks", F.lit(0)).alias("fks"), F.coalesce("pks", F.lit(0)).alias("pks")
    )
    wide = counts.groupBy("table_schema", "table_name").agg(
        *[F.max(F.when(F.col("snap") == s, F.col(m))).alias(f"{s}_{m}") for s in ("old", "new") for m in ("columns", "fks", "pks")]
    ).join(n_exports, "table_schema")
    two = wide.where(F.col("_exports") >= 2)
    null_long = F.lit(None).cast("bigint")
    new_tables = two.where(F.col("old_columns").isNull()).select("table_schema", F.lit("NEW TABLE").alias("change"), "table_name", null_long.alias("old_count"), null_long.alias("new_count"))
    dropped = two.where(F.col("new_columns").isNull()).select("table_schema", F.lit("DROPPED TABLE").alias("change"), "table_name", null_long.alias("old_count"), null_long.alias("new_count"))
    both = two.where(F.col("old_columns").isNotNull() & F.col("new_columns").isNotNull())
    changes = [new_tables, dropped]
    for label, m in (("COLUMN CHANGE", "columns"), ("FK CHANGE", "fks"), ("PK CHANGE", "pks")):
        changes.append(
            both.where(F.col(f"old_{m}") != F.col(f"new_{m}")).select(
                "table_schema", F.lit(label).alias("change"), "table_name",
                F.col(f"old_{m}").cast("bigint").alias("old_count"), F.col(f"new_{m}").cast("bigint").alias("new_count"),
            )
        )
    detail = changes[0]
    for c in changes[1:]:
        detail = detail.unionByName(c)
    tables_now = wide.groupBy("table_schema", "_exports").agg(F.count_if(F.col("new_columns").isNotNull()).alias("n_tables"))
    changed = detail.select("table_schema").distinct().withColumn("_changed", F.lit(True))
    summary = tables_now.join(changed, "table_schema", "left").where(
        (F.col("_exports") == 1) | F.col("_changed").isNull()
    ).select(
        "table_schema",
        F.when(F.col("_exports") == 1, F.lit("FIRST RUN")).otherwise(F.lit("NO CHANGE")).alias("change"),
        F.lit(None).cast("string").alias("table_name"),
        null_long.alias("old_count"),
        F.col("n_tables").cast("bigint").alias("new_count"),
    )
    return detail.unionByName(summary)
