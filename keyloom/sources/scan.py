"""Reading stored tables with the column types the catalog declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lossless(stored: Column, stored_type: T.DataType, declared_type: str) -> tuple[Column, Column]:
    """The value converted to ``declared_type`` and whether it failed or lost information."""
    converted = stored.try_cast(declared_type)
    if declared_type.startswith("array"):
        converted = F.lit(None).cast(declared_type)
        return converted, stored.isNotNull()
    back = converted.try_cast(stored_type)
    failed = stored.isNotNull() & (converted.isNull() | back.isNull() | (back != stored))
    return F.when(~failed, converted), failed


def read_declared(df: DataFrame, declared: list[tuple[str, str]]) -> tuple[DataFrame, list[Column]]:
    """``df`` with exactly the declared (name, type) columns in order.

    Columns missing from the files read as NULL, undeclared ones are dropped,
    and values that do not convert without loss read as NULL.  Also returns,
    per declared column, a flag expression for such failed values.
    """
    cols, flags = [], []
    present = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in declared:
        if name in present:
            value, failed = lossless(F.col(name), present[name], dtype)
        else:
            value, failed = F.lit(None).cast(dtype), F.lit(False)
        cols.append(value.alias(name))
        flags.append(failed)
    return df.select(*cols), flags


def scan_report(table: str, df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Rows read and values the declared types cannot hold, per declared column, in one pass."""
    present = set(df.columns)
    _, flags = read_declared(df, declared)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("declared_type"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(flag).cast("bigint").alias("unreadable"),
            F.lit(name in present).alias("present"),
        )
        for (name, dtype), flag in zip(declared, flags)
    ]
    return df.agg(F.array(*structs).alias("_s")).select(F.lit(table).alias("table_name"), F.explode("_s").alias("_r")).select(
        "table_name", "_r.*"
    )
