"""How many rows a table's primary key can tell apart, for every table of every schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.plans.graph import deferred_fk_columns, fk_edges
from keyloom.sources.catalog import catalog_key_constraints, latest_columns

#: Capacities are held below the largest 64-bit integer, which no planned size exceeds.
MOST = (1 << 63) - 1
LONGEST_COUNTER = 18  # digits


def column_limit() -> Column:
    """Most values that a key column of its declared type numbers; NULL without a limit."""
    udt, length = F.lower("udt_name"), F.col("character_maximum_length")
    digits = F.when(length <= LONGEST_COUNTER, F.pow(F.lit(10).cast("decimal(2,0)"), length).cast("decimal(20,0)") - 1)
    return (
        F.when(udt == "int2", F.lit(32767))
        .when(udt == "int4", F.lit(2147483647))
        .when(udt.isin("varchar", "bpchar", "text"), digits)
        .cast("decimal(20,0)")
    )


def product(values: Column) -> Column:
    """The product of an array of sizes. It stops growing at MOST, so that it cannot overflow."""
    return F.aggregate(
        values, F.lit(1).cast("decimal(38,0)"),
        lambda total, n: F.least(total * n.cast("decimal(19,0)"), F.lit(MOST).cast("decimal(38,0)")).cast("decimal(38,0)"),
    )


def plan_capacity_check(plan: DataFrame, catalog_columns: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Each planned table with the capacity of its primary key and whether its planned rows fit.

    Key columns that are no foreign key number the rows, as far as their types reach. A key made of
    foreign keys only tells apart as many rows as its parents' planned rows form combinations.
    Deferred foreign keys, and those to tables outside the schema, do not count as foreign keys.
    """
    table = ["table_schema", "table_name"]
    keys = catalog_key_constraints(catalog_keys).where("constraint_type = 'PRIMARY KEY'")
    keys = keys.select(*table, F.explode("key_columns").alias("column_name"))
    deferred = deferred_fk_columns(catalog_columns, catalog_keys).select(*table, "constraint_name")
    parents = fk_edges(catalog_columns, catalog_keys).where("ref_known").join(deferred, [*table, "constraint_name"], "left_anti")
    sizes = plan.select("table_schema", F.col("table_name").alias("ref_table"), F.col("planned_rows").alias("parent_rows"))
    factor = F.struct("constraint_name", "parent_rows")
    factors = parents.join(sizes, ["table_schema", "ref_table"]).select(*table, factor.alias("factor"), F.explode("fk_columns").alias("column_name"))
    limits = latest_columns(catalog_columns).select(*table, "column_name", column_limit().alias("limit"))
    per_column = (
        keys.join(limits, [*table, "column_name"], "left")
        .join(factors, [*table, "column_name"], "left")
        .groupBy(*table, "column_name")
        .agg(F.first("limit").alias("limit"), F.collect_set("factor").alias("factors"))
    )
    own = F.size("factors") == 0
    capacity = per_column.groupBy(*table).agg(
        F.bool_or(own).alias("numbered"),
        F.min(F.when(own, F.col("limit"))).alias("limit"),
        F.array_distinct(F.flatten(F.collect_list("factors"))).alias("factors"),
    )
    most = F.when(F.col("numbered"), F.col("limit")).otherwise(product(F.col("factors.parent_rows"))).cast("bigint")
    capacity = capacity.select(*table, most.alias("capacity"))
    return plan.join(capacity, table, "left").select(
        *table, "planned_rows", "capacity", F.coalesce(F.col("planned_rows") <= F.col("capacity"), F.lit(True)).alias("fits")
    )
