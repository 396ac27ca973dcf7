"""Catalog exports: latest snapshots, engine types and declared keys.

The catalog tables hold one or more exports per schema.  Every job works on a
schema's latest export, with repeated export rows counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMN_COPY_KEY = ["table_schema", "table_name", "column_name", "captured_at"]
KEY_COPY_KEY = ["table_schema", "table_name", "constraint_name", "column_name", "captured_at"]


def snapshots(frame: DataFrame, copy_key: list[str]) -> DataFrame:
    """Rows of every export with repeated export rows removed."""
    return frame.dropDuplicates(copy_key)


def latest(frame: DataFrame, copy_key: list[str]) -> DataFrame:
    """Rows of each schema's latest export, repeats removed. Rows without an export time are one
    export already."""
    if "captured_at" not in frame.columns:
        return frame
    newest = frame.groupBy("table_schema").agg(F.max("captured_at").alias("_latest"))
    return (
        frame.join(newest, "table_schema")
        .where(F.col("captured_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates(copy_key)
    )


def latest_columns(catalog_columns: DataFrame) -> DataFrame:
    return latest(catalog_columns, COLUMN_COPY_KEY)


def latest_keys(catalog_keys: DataFrame) -> DataFrame:
    return latest(catalog_keys, KEY_COPY_KEY)


def _scalar_type(udt: Column, precision: Column, scale: Column) -> Column:
    return (
        F.when(udt == "int2", F.lit("smallint"))
        .when(udt == "int4", F.lit("int"))
        .when(udt == "int8", F.lit("bigint"))
        .when(udt == "float4", F.lit("float"))
        .when(udt == "float8", F.lit("double"))
        .when(
            udt == "numeric",
            F.when(precision.isNull(), F.lit("decimal(38,18)")).otherwise(
                F.format_string(
                    "decimal(%d,%d)", F.least(precision, F.lit(38)), F.coalesce(scale, F.lit(0))
                )
            ),
        )
        .when(udt == "bool", F.lit("boolean"))
        .when(udt == "date", F.lit("date"))
        .when(udt == "timestamp", F.lit("timestamp_ntz"))
        .when(udt == "timestamptz", F.lit("timestamp"))
        .when(udt == "bytea", F.lit("binary"))
        .when(udt == "interval", F.lit("interval day to second"))
        .otherwise(F.lit("string"))
    )


def spark_type(udt_name: Column, precision: Column, scale: Column) -> Column:
    """Engine type text for a catalog ``udt_name``; ``_x`` names are arrays of ``x``."""
    udt = F.lower(udt_name)
    element = F.substring(udt, 2, 1000)
    return F.when(
        udt.startswith("_"),
        F.concat(F.lit("array<"), _scalar_type(element, F.lit(None), F.lit(None)), F.lit(">")),
    ).otherwise(_scalar_type(udt, precision, scale))


def one_schema(exports: DataFrame, schema: str) -> DataFrame:
    """The catalog export rows of one schema, held in the plan itself.

    They describe tables and keys, never data rows, so they are few.  Later steps
    read no files for them, and as they lie in one partition, group and join them
    without a shuffle.
    """
    return exports.sparkSession.createDataFrame(exports.where(F.col("table_schema") == schema).toArrow()).coalesce(1)


def latest_of_schema(exports: DataFrame, schema: str, copy_key: list[str]) -> DataFrame:
    """One schema's latest export without repeats, held in the plan as by :func:`one_schema`, so that
    later steps need not look for it again."""
    return one_schema(latest(exports.where(F.col("table_schema") == schema), copy_key).drop("captured_at"), schema)


def read_catalog_schema(catalog_columns: DataFrame) -> DataFrame:
    """Table schemas of each schema's latest export, one row per column."""
    cols = latest_columns(catalog_columns)
    return cols.select(
        "table_schema",
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("ordinal_position"),
        spark_type(F.col("udt_name"), F.col("numeric_precision"), F.col("numeric_scale")).alias(
            "spark_type"
        ),
        (F.col("is_nullable") == "YES").alias("nullable"),
        F.col("character_maximum_length").cast("int").alias("max_length"),
        F.col("numeric_precision").cast("int").alias("numeric_precision"),
        F.col("numeric_scale").cast("int").alias("numeric_scale"),
    )


def catalog_key_constraints(catalog_keys: DataFrame) -> DataFrame:
    """Declared keys of each schema's latest export as ordered column lists.

    Each export row of a foreign key names the referenced column paired with
    that key column (by ``position_in_unique_constraint``), so ordering the
    rows by ``ordinal_position`` lines both lists up without crossing pairs.
    """
    keys = latest_keys(catalog_keys)
    paired = keys.withColumn("_ref_col", F.col("ref_column_name"))
    grouped = paired.groupBy("table_schema", "table_name", "constraint_name").agg(
        F.first("constraint_type").alias("constraint_type"),
        F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name", "_ref_col"))).alias("_cols"),
        F.max("ref_table_name").alias("_ref_table"),
    )
    is_fk = F.col("constraint_type") == "FOREIGN KEY"
    return grouped.select(
        "table_schema",
        "table_name",
        "constraint_name",
        "constraint_type",
        F.transform("_cols", lambda c: c["column_name"]).alias("key_columns"),
        F.when(is_fk, F.col("_ref_table")).alias("ref_table"),
        F.when(is_fk, F.transform("_cols", lambda c: c["_ref_col"])).alias("ref_columns"),
    )
