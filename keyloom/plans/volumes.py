"""Row counts of every table of a schema before generation.

Sizes flow from parents to children, so each schema is planned in level
order.  Spark gathers every input per table (graph position, volume rule,
live estimate) and one ``applyInPandas`` call per schema walks its tables.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Child-to-parent row ratios chosen by the first substring found in the
# lower-cased table name, in this order; 5 when none is found.
NAME_RATIOS = [
    ("_details", 1), ("_detail", 1), ("_history", 3), ("_audit", 2), ("_log", 5),
    ("stmt_entry", 20), ("transaction", 15), ("atm_txn", 10), ("activity", 8), ("entry", 10),
    ("arrangement", 3), ("account", 3), ("collateral", 1), ("contract", 2), ("charge", 4),
    ("payment", 5), ("order_entry", 3), ("customer", 50), ("client", 50), ("currency", 10),
    ("country", 20), ("sector", 8), ("industry", 10), ("category", 6), ("product", 8),
    ("status", 5), ("messagetype", 5), ("transaction_code", 8),
]
DEFAULT_NAME_RATIO = 5
DEFAULT_ROOT_ROWS = 50
DEFAULT_CHILD_FACTOR = 3
DEFAULT_RULE_RATIO = 5.0


def name_ratio(table: str) -> int:
    low = table.lower()
    for pattern, ratio in NAME_RATIOS:
        if pattern in low:
            return ratio
    return DEFAULT_NAME_RATIO


PLAN_SCHEMA = (
    "table_schema string, table_name string, planned_rows bigint, volume_source string, "
    "auto_sized boolean, name_ratio int"
)


def _num(v):
    if v is None:
        return None
    try:
        if isinstance(v, float) and math.isnan(v):
            return None
    except TypeError:
        return None
    if v is pd.NA:
        return None
    return v


def _plan(mode: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        schema = pdf["table_schema"].iloc[0]
        tables = pdf[pdf["_is_table"]].sort_values(["level", "table_name"])
        rules = pdf[~pdf["_is_table"]]
        anchors = [a for a in (_num(x) for x in rules["anchor_rows"]) if a is not None]
        fallback = int(min(anchors)) if anchors else DEFAULT_ROOT_ROWS
        rule_of: dict[str, tuple] = {}
        for r in rules.itertuples(index=False):
            rule_of.setdefault(r.table_name, (_num(r.anchor_rows), r.parent_table if isinstance(r.parent_table, str) else None, _num(r.ratio)))
        level_of = dict(zip(tables["table_name"], tables["level"]))
        live_of = {t: int(_num(v) or 0) for t, v in zip(tables["table_name"], tables["live"])}
        planned: dict[str, int] = {}
        out = []
        for r in tables.itertuples(index=False):
            t = r.table_name
            rule = rule_of.get(t)
            fp = r.first_parent if isinstance(r.first_parent, str) else None
            ratio_by_name = None
            if mode == "name":
                if r.level == 0:
                    rows, source = DEFAULT_ROOT_ROWS, "default"
                else:
                    ratio_by_name = name_ratio(t)
                    rows, source = max(1, math.floor(planned.get(fp, 0) * ratio_by_name)), "name_ratio"
            elif r.level == 0:
                if rule is not None and rule[0] is not None:
                    rows, source = int(rule[0]), "anchor"
                elif mode == "live" and live_of.get(t, 0) > 0:
                    rows, source = live_of[t], "live"
                else:
                    rows, source = (fallback, "fallback") if mode == "ratio" else (DEFAULT_ROOT_ROWS, "default")
            elif rule is not None and rule[1] is not None:
                parent = rule[1]
                base = planned.get(parent, 0) if level_of.get(parent, r.level) < r.level else 0
                ratio = rule[2] if rule[2] is not None else DEFAULT_RULE_RATIO
                rows, source = max(1, math.floor(base * ratio)), "config_ratio"
            elif mode == "live" and live_of.get(t, 0) > 0 and live_of.get(fp, 0) > 0:
                rows = max(1, planned.get(fp, 0) * max(1, live_of[t] // live_of[fp]))
                source = "live_ratio"
            elif mode == "live":
                ratio_by_name = name_ratio(t)
                rows, source = max(1, math.floor(planned.get(fp, 0) * ratio_by_name)), "name_ratio"
            else:
                rows, source = max(1, math.floor(planned.get(fp, 0) * DEFAULT_CHILD_FACTOR)), "parent_factor"
            planned[t] = int(rows)
            out.append((schema, t, int(rows), source, rule is None, ratio_by_name))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PLAN_SCHEMA.split(", ")])

    return run


def _plan_frame(graph: DataFrame, volume_rules: DataFrame, live_counts: DataFrame | None, mode: str) -> DataFrame:
    tables = graph.select("table_schema", "table_name", "level", "first_parent")
    if live_counts is not None:
        live = live_counts.groupBy("table_schema", "table_name").agg(F.max("n_live_tup").alias("live"))
        tables = tables.join(live, ["table_schema", "table_name"], "left")
    else:
        tables = tables.withColumn("live", F.lit(None).cast("bigint"))
    tables = tables.select(
        "*",
        F.lit(True).alias("_is_table"),
        F.lit(None).cast("bigint").alias("anchor_rows"),
        F.lit(None).cast("string").alias("parent_table"),
        F.lit(None).cast("double").alias("ratio"),
    )
    rules = volume_rules.join(graph.select("table_schema").distinct(), "table_schema", "left_semi").select(
        "table_schema",
        "table_name",
        F.lit(None).cast("int").alias("level"),
        F.lit(None).cast("string").alias("first_parent"),
        F.lit(None).cast("bigint").alias("live"),
        F.lit(False).alias("_is_table"),
        F.col("anchor_rows").cast("bigint"),
        "parent_table",
        F.col("ratio").cast("double"),
    )
    return tables.unionByName(rules).groupBy("table_schema").applyInPandas(_plan(mode), PLAN_SCHEMA)


def plan_by_ratio(graph: DataFrame, volume_rules: DataFrame) -> DataFrame:
    """Sizes from configured anchors and parent ratios."""
    return _plan_frame(graph, volume_rules, None, "ratio").select("table_schema", "table_name", "planned_rows")


def plan_by_live_counts(graph: DataFrame, volume_rules: DataFrame, live_counts: DataFrame) -> DataFrame:
    """Sizes that keep the proportions of the live tables."""
    return _plan_frame(graph, volume_rules, live_counts, "live").select(
        "table_schema", "table_name", "planned_rows", "volume_source", "auto_sized"
    )


def plan_by_name_ratio(graph: DataFrame) -> DataFrame:
    """Sizes from name-based ratios alone."""
    spark = graph.sparkSession
    empty = spark.createDataFrame(
        [], "table_schema string, table_name string, anchor_rows bigint, parent_table string, ratio double"
    )
    return _plan_frame(graph, empty, None, "name").select("table_schema", "table_name", "name_ratio", "planned_rows")
