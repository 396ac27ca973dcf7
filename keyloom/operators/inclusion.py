"""Finding likely foreign keys from values alone.

All values of all columns are grouped once. For every value this gives the set of columns that hold
it and how often, and from these sets follow the matches of every pair of columns, so no two columns
are ever joined. A value that fills millions of rows is counted per column before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.sources.tables import stored

KINDS = ((T.IntegralType, "integer"), (T.StringType, "text"))
#: Longer texts are compared by their SHA-256 digest, so that no message is shuffled whole.
LONG_TEXT = 64


def value_counts(table: str, df: DataFrame) -> DataFrame | None:
    """column (table and column name), value and rows, for all integer and text columns."""
    cells = []
    for f in df.schema.fields:
        for of_type, kind in KINDS:
            if isinstance(f.dataType, of_type):
                text = F.col(f.name).cast("string")
                digest = F.when(F.char_length(text) > LONG_TEXT, F.sha2(text, 256))
                value = F.struct(F.lit(kind).alias("kind"), digest.alias("digest"), F.when(digest.isNull(), text).alias("text"))
                held = F.when(text.isNotNull(), value)
                cells.append(F.struct(F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("name")).alias("column"), held.alias("value")))
    if not cells:
        return None
    return df.select(F.inline(F.array(*cells))).where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def discover_foreign_keys(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """One row per child and parent column that share a value.

    A parent column holds integers or text, has at least one row, no NULL and no value twice. A child
    is any other column of the same kind; integers of all widths are one kind. Values compare exactly.
    child_rows are rows with a value, matched_rows those whose value the parent has, used_parents the
    parent values that occur in the child, and max_children the most child rows of one of them.
    """
    spark = next(iter(tables.values())).sparkSession
    result = (
        "child_table string, child_column string, parent_table string, parent_column string, "
        "child_rows bigint, matched_rows bigint, parent_rows bigint, used_parents bigint, max_children bigint"
    )
    parts = [counts for t, df in tables.items() if (counts := value_counts(t, df)) is not None]
    if not parts:
        return spark.createDataFrame([], result)
    counts = stored(reduce(DataFrame.union, parts), f"{folder}/value_counts")
    sizes = {t: df.count() for t, df in tables.items()}
    columns = counts.groupBy("column").agg(F.sum("rows").alias("filled"), F.max("rows").alias("most")).collect()
    unique = [(r["column"], r["filled"]) for r in columns if r["most"] == 1 and r["filled"] == sizes[r["column"]["table"]]]
    filled = spark.createDataFrame([(r["column"], r["filled"]) for r in columns], "child struct<table: string, name: string>, child_rows bigint")
    parents = spark.createDataFrame(unique, "parent struct<table: string, name: string>, parent_rows bigint")
    holders = counts.groupBy("value").agg(F.collect_list(F.struct("column", "rows")).alias("held"))  # a column each
    keys = counts.join(F.broadcast(parents), F.col("column") == F.col("parent")).select("value", "parent", "parent_rows")
    pairs = keys.join(holders, "value").select("parent", "parent_rows", F.inline("held"))
    return (
        pairs.where(F.col("column") != F.col("parent"))
        .groupBy(F.col("column").alias("child"), "parent", "parent_rows")
        .agg(F.sum("rows").alias("matched_rows"), F.count(F.lit(1)).alias("used_parents"), F.max("rows").alias("max_children"))
        .join(F.broadcast(filled), "child")  # a row per column of the schema
        .select(
            F.col("child.table").alias("child_table"), F.col("child.name").alias("child_column"),
            F.col("parent.table").alias("parent_table"), F.col("parent.name").alias("parent_column"),
            "child_rows", "matched_rows", "parent_rows", "used_parents", "max_children",
        )
    )
