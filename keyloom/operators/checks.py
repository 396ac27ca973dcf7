"""Checks of stored tables against their declared keys and column limits.

Foreign-key checks count child rows per key value first (partial aggregation
collapses hot keys such as a suspense account to one row per task) and only
then anti-join the distinct values with the parent keys.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.sources.catalog import catalog_key_constraints, latest_columns

TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def declared_keys(catalog_keys: DataFrame, schema: str) -> list:
    """Constraints of one schema's latest export (metadata, collected)."""
    return catalog_key_constraints(catalog_keys.where(F.col("table_schema") == schema)).collect()


def declared_columns(catalog_columns: DataFrame, schema: str) -> DataFrame:
    return latest_columns(catalog_columns.where(F.col("table_schema") == schema))


def key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_primary_keys(tables: dict[str, DataFrame], constraints: list) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    pks = {c["table_name"]: list(c["key_columns"]) for c in constraints if c["constraint_type"] == "PRIMARY KEY"}
    empty = "table_name string, issue string, key_value string, rows bigint"
    for t, df in tables.items():
        cols = pks.get(t)
        if not cols:
            parts.append(spark.createDataFrame([(t, "no_key", None, None)], empty))
            continue
        missing = [c for c in cols if c not in df.columns]
        if missing:
            parts.append(spark.createDataFrame([(t, "no_key", None, None)], empty))
            continue
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        keyed = df.select(*cols, any_null.alias("_null"))
        dups = (
            keyed.where(~F.col("_null"))
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(t).alias("table_name"), F.lit("duplicate").alias("issue"), key_text(cols).alias("key_value"), "rows")
        )
        nulls = (
            keyed.where(F.col("_null"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 0)
            .select(F.lit(t).alias("table_name"), F.lit("null").alias("issue"), F.lit(None).cast("string").alias("key_value"), "rows")
        )
        parts.append(dups.unionByName(nulls))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(tables: dict[str, DataFrame], constraints: list) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    empty = "table_name string, constraint_name string, fk_value string, rows bigint"
    parts = [spark.createDataFrame([], empty)]
    for c in constraints:
        if c["constraint_type"] != "FOREIGN KEY" or c["table_name"] not in tables:
            continue
        t, name, ref = c["table_name"], c["constraint_name"], c["ref_table"]
        cols, refs = list(c["key_columns"]), list(c["ref_columns"] or [])
        if ref not in tables or any(r not in tables[ref].columns for r in refs):
            parts.append(spark.createDataFrame([(t, name, None, None)], empty))
            continue
        child = tables[t].select(*cols).dropna(how="any")
        per_value = child.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        parent = tables[ref].select(*[F.col(r).alias(k) for k, r in zip(cols, refs)]).dropna(how="any").distinct()
        orphans = per_value.join(parent, cols, "left_anti")
        parts.append(
            orphans.select(F.lit(t).alias("table_name"), F.lit(name).alias("constraint_name"), key_text(cols).alias("fk_value"), "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _precision_violation(col: Column, data_type: T.DataType, precision: int, scale: int) -> Column:
    """Numeric values with more integer digits than p - s, or more decimals than s."""
    if isinstance(data_type, T.DecimalType):
        v = col
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        v = col.cast("decimal(38,0)")
    else:
        v = col.try_cast("decimal(38,18)")
    limit = F.lit(Decimal(10) ** max(0, min(precision - scale, 37))).cast("decimal(38,0)")
    too_big = F.abs(v) >= limit
    too_fine = v != F.round(v, scale)
    return col.isNotNull() & (v.isNull() | too_big | too_fine)


def broken_limits(df: DataFrame, declared) -> tuple[Column, Column, Column]:
    """Whether a cell of the declared column breaks NOT NULL, its length or its precision."""
    name = declared["column_name"]
    col, never = F.col(name), F.lit(False)
    not_null = col.isNull() if declared["is_nullable"] == "NO" else never
    most = declared["character_maximum_length"]
    length = never if most is None else F.char_length(col.cast("string")) > int(most)
    digits = declared["numeric_precision"]
    if digits is None or (declared["udt_name"] or "").lower() not in ("numeric", "int2", "int4", "int8", "decimal"):
        return not_null, length, never
    return not_null, length, _precision_violation(col, df.schema[name].dataType, int(digits), int(declared["numeric_scale"] or 0))


def check_column_constraints(tables: dict[str, DataFrame], declared: DataFrame) -> DataFrame:
    """NOT NULL, length and precision violations per declared column, in one pass per table."""
    spark = next(iter(tables.values())).sparkSession
    decl = declared.collect()
    schema = "table_name string, column_name string, not_null_violations bigint, length_violations bigint, precision_violations bigint, missing boolean"
    parts = []
    by_table: dict[str, list] = {}
    for r in decl:
        by_table.setdefault(r["table_name"], []).append(r)
    for t, rows in by_table.items():
        df = tables.get(t)
        structs = []
        for r in sorted(rows, key=lambda r: r["ordinal_position"]):
            name = r["column_name"]
            if df is None or name not in df.columns:
                structs.append(
                    F.struct(F.lit(name).alias("column_name"), F.lit(0).cast("bigint").alias("not_null_violations"),
                             F.lit(0).cast("bigint").alias("length_violations"), F.lit(0).cast("bigint").alias("precision_violations"),
                             F.lit(True).alias("missing"))
                )
                continue
            not_null, length, precision = (F.count_if(broken) for broken in broken_limits(df, r))
            structs.append(
                F.struct(F.lit(name).alias("column_name"), not_null.cast("bigint").alias("not_null_violations"),
                         length.cast("bigint").alias("length_violations"), precision.cast("bigint").alias("precision_violations"),
                         F.lit(False).alias("missing"))
            )
        source = df if df is not None else spark.range(0)
        parts.append(source.agg(F.array(*structs).alias("_s")).select(F.lit(t).alias("table_name"), F.explode("_s").alias("_r")).select("table_name", "_r.*"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
