"""Value profiles that can be handed out because no value in them points to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.sources.tables import stored

COLUMN = ["table_name", "column_name"]


def shared_values(tables: dict[str, tuple[DataFrame, str]], people: int, folder: str) -> DataFrame:
    """Values of all text columns that rows of at least ``people`` different owners hold.

    ``tables`` gives each table with the name of the column that says whom a row belongs to, NULL for
    nobody. For each column one more row, with value NULL, stands for all its other values together.
    ``rows`` and ``customers`` count the rows with the value or values and their different owners.
    """
    cells, columns = [], []
    for name, (df, owner) in tables.items():
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and not f.name.startswith("_")]
        columns += [(name, c) for c in texts]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])
        cells.append(df.select(F.lit(name).alias("table_name"), F.col(owner).alias("owner"), F.inline(pairs)))
    counted = reduce(DataFrame.unionByName, cells).where("value is not null").groupBy(*COLUMN, "value", "owner").agg(F.count(F.lit(1)).alias("rows"))
    counted = stored(counted, f"{folder}/rows_per_owner")  # a value of millions of rows is a row per owner from here on
    totals = F.sum("rows").alias("rows"), F.count("owner").alias("customers")
    shared = stored(counted.groupBy(*COLUMN, "value").agg(*totals).where(F.col("customers") >= people), f"{folder}/shared")
    others = counted.join(shared.select(*COLUMN, "value"), [*COLUMN, "value"], "left_anti")
    others = others.groupBy(*COLUMN, "owner").agg(F.sum("rows").alias("rows")).groupBy(*COLUMN).agg(*totals)
    every = df.sparkSession.createDataFrame(columns, "table_name string, column_name string").join(others, COLUMN, "left")
    none = F.lit(0).cast("bigint")
    rest = every.select(*COLUMN, F.lit(None).cast("string").alias("value"), F.coalesce("rows", none).alias("rows"), F.coalesce("customers", none).alias("customers"))
    return shared.unionByName(rest)
