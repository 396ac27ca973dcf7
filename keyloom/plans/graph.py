"""Generation order of each schema: deferred foreign keys, levels and seeds.

The catalog scan, de-duplication and joins run on Spark over all schemas at
once.  The ordering itself needs a walk over each schema's table graph, so
the rows of one schema (its tables and foreign keys, never data rows) go to
one ``applyInPandas`` call.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.plans.tablegraph import Edge, break_cycles, levels, strong_groups
from keyloom.sources.catalog import catalog_key_constraints, latest_columns, latest_keys

GRAPH_SCHEMA = (
    "table_schema string, table_name string, level int, parents array<string>, "
    "first_parent string, generation_index int, cycle_group string, deferred array<string>"
)


def schema_tables(catalog_columns: DataFrame) -> DataFrame:
    """Tables of each schema's latest export: those that have columns."""
    return latest_columns(catalog_columns).select("table_schema", "table_name").distinct()


def fk_edges(catalog_columns: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Foreign-key constraints with column nullability and whether the parent exists."""
    cons = catalog_key_constraints(catalog_keys).where(F.col("constraint_type") == "FOREIGN KEY")
    cols = latest_columns(catalog_columns).select(
        "table_schema", "table_name", "column_name", (F.col("is_nullable") == "YES").alias("_nullable")
    )
    exploded = cons.select("table_schema", "table_name", "constraint_name", F.explode("key_columns").alias("column_name"))
    nullability = (
        exploded.join(cols, ["table_schema", "table_name", "column_name"], "left")
        .groupBy("table_schema", "table_name", "constraint_name")
        .agg(F.min(F.coalesce(F.col("_nullable"), F.lit(False))).alias("nullable"))
    )
    tables = schema_tables(catalog_columns)
    known = tables.select("table_schema", F.col("table_name").alias("ref_table"), F.lit(True).alias("ref_known"))
    return (
        cons.join(nullability, ["table_schema", "table_name", "constraint_name"], "left")
        .join(known, ["table_schema", "ref_table"], "left")
        .select(
            "table_schema",
            "table_name",
            "constraint_name",
            F.col("key_columns").alias("fk_columns"),
            "ref_table",
            "ref_columns",
            F.coalesce("nullable", F.lit(False)).alias("nullable"),
            F.coalesce("ref_known", F.lit(False)).alias("ref_known"),
        )
    )


def analyse_schema(pdf: pd.DataFrame) -> pd.DataFrame:
    """Graph position of each table of one schema, from the rows of ``graph_rows``."""
    schema = pdf["table_schema"].iloc[0]
    nodes = sorted(set(pdf["table_name"]), key=lambda t: t.encode("utf-8"))
    rows = pdf[pdf["constraint_name"].notna() & pdf["ref_known"].eq(True)]
    edges = [
        Edge(r.table_name, r.ref_table, r.constraint_name, bool(r.nullable))
        for r in rows.itertuples(index=False)
    ]
    deferred = break_cycles(nodes, edges)
    deferred_ids = {(e.child, e.name) for e in deferred}
    active = [e for e in edges if (e.child, e.name) not in deferred_ids]
    lvl = levels(nodes, active)
    groups = strong_groups(nodes, edges)
    order = sorted(nodes, key=lambda t: (lvl[t], t.encode("utf-8")))
    position = {t: i for i, t in enumerate(order)}
    out = []
    for t in nodes:
        own = [e for e in active if e.child == t and e.parent != t]
        parents = sorted({e.parent for e in own}, key=lambda p: p.encode("utf-8"))
        first = min(own, key=lambda e: e.name.encode("utf-8")).parent if own else None
        out.append(
            {
                "table_schema": schema,
                "table_name": t,
                "level": lvl[t],
                "parents": parents,
                "first_parent": first,
                "generation_index": position[t],
                "cycle_group": ",".join(groups[t]) if t in groups else None,
                "deferred": sorted((e.name for e in deferred if e.child == t), key=lambda n: n.encode("utf-8")),
            }
        )
    return pd.DataFrame(out, columns=[c.split()[0] for c in GRAPH_SCHEMA.split(", ")])


def graph_rows(catalog_columns: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """One row per table and one per foreign key between tables of the catalog."""
    nodes = schema_tables(catalog_columns).select(
        "table_schema",
        "table_name",
        F.lit(None).cast("string").alias("constraint_name"),
        F.lit(None).cast("string").alias("ref_table"),
        F.lit(None).cast("boolean").alias("nullable"),
        F.lit(None).cast("boolean").alias("ref_known"),
    )
    edges = fk_edges(catalog_columns, catalog_keys).where("ref_known").join(
        schema_tables(catalog_columns), ["table_schema", "table_name"], "left_semi"
    ).select("table_schema", "table_name", "constraint_name", "ref_table", "nullable", "ref_known")
    return nodes.unionByName(edges)


def schema_graph(catalog_columns: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """One row per table: level, non-deferred parents, first parent, order and cycles."""
    return graph_rows(catalog_columns, catalog_keys).groupBy("table_schema").applyInPandas(analyse_schema, GRAPH_SCHEMA)


def deferred_fk_columns(catalog_columns: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Foreign keys left NULL during generation so that no schema has a cycle."""
    graph = schema_graph(catalog_columns, catalog_keys).select(
        "table_schema", "table_name", F.explode("deferred").alias("constraint_name")
    )
    edges = fk_edges(catalog_columns, catalog_keys)
    return graph.join(edges, ["table_schema", "table_name", "constraint_name"]).select(
        "table_schema", "table_name", "constraint_name", "fk_columns", "ref_table", "nullable"
    )


def generation_levels(catalog_columns: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Level of each table: all of its non-deferred parents sit on lower levels."""
    return schema_graph(catalog_columns, catalog_keys).select("table_schema", "table_name", "level", "parents")


def table_seed(global_seed: int, index: int, table: str, parent_seed: int | None) -> int:
    """First 8 hex digits of SHA-256 of ``G:index:table[:parent_seed]``, modulo 2^31."""
    text = f"{global_seed}:{index}:{table}"
    if parent_seed is not None:
        text += f":{parent_seed}"
    return int(hashlib.sha256(text.encode("utf-8")).hexdigest()[:8], 16) % (1 << 31)


def derive_table_seeds(graph: DataFrame, schema: str, global_seed: int) -> DataFrame:
    """Reproducible seed of every table of ``schema`` from the global seed."""

    def seeds(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("generation_index")
        got: dict[str, int] = {}
        out = []
        for r in pdf.itertuples(index=False):
            parent = r.first_parent if isinstance(r.first_parent, str) else None
            s = table_seed(global_seed, int(r.generation_index), r.table_name, got.get(parent) if parent else None)
            got[r.table_name] = s
            out.append((r.table_name, int(r.generation_index), parent, s))
        return pd.DataFrame(out, columns=["table_name", "generation_index", "first_parent", "table_seed"])

    return (
        graph.where(F.col("table_schema") == schema)
        .select("table_schema", "table_name", "generation_index", "first_parent")
        .groupBy("table_schema")
        .applyInPandas(seeds, "table_name string, generation_index int, first_parent string, table_seed bigint")
    )


def _chain_roots(pdf: pd.DataFrame) -> pd.DataFrame:
    schema = pdf["table_schema"].iloc[0]
    tables = set(pdf["table_name"])
    pk: dict[str, set[str]] = {}
    step: dict[tuple[str, str], tuple[str, str]] = {}
    fks = pdf[pdf["constraint_type"] == "FOREIGN KEY"].sort_values(
        "constraint_name", key=lambda s: s.map(lambda v: v.encode("utf-8"))
    )
    for r in pdf[pdf["constraint_type"] == "PRIMARY KEY"].itertuples(index=False):
        pk.setdefault(r.table_name, set()).update(list(r.key_columns))
    for r in fks.itertuples(index=False):
        refs = list(r.ref_columns) if r.ref_columns is not None else []
        for i, c in enumerate(list(r.key_columns)):
            if c in pk.get(r.table_name, set()) and (r.table_name, c) not in step and i < len(refs):
                step[(r.table_name, c)] = (r.ref_table, refs[i])
    out = []
    for start in sorted(step):
        seen = {start}
        node = start
        hops = 0
        root: tuple[str, str] | None = None
        while True:
            nxt = step[node]
            hops += 1
            if nxt[0] not in tables or nxt in seen:
                root = None
                break
            if nxt in step:
                seen.add(nxt)
                node = nxt
                continue
            root = nxt
            break
        out.append(
            (schema, start[0], start[1], root[0] if root else None, root[1] if root else None, hops if root else None)
        )
    return pd.DataFrame(
        out, columns=["table_schema", "table_name", "column_name", "root_table", "root_column", "hops"]
    )


def key_chain_roots(catalog_keys: DataFrame) -> DataFrame:
    """Where the values of primary-key columns that are also foreign keys come from."""
    cons = catalog_key_constraints(catalog_keys).where(F.col("constraint_type").isin("PRIMARY KEY", "FOREIGN KEY"))
    return cons.groupBy("table_schema").applyInPandas(
        _chain_roots,
        "table_schema string, table_name string, column_name string, root_table string, root_column string, hops int",
    )


def preflight_report(catalog_columns: DataFrame, catalog_keys: DataFrame, volume_rules: DataFrame) -> DataFrame:
    """Catalog problems per schema and table before a run."""
    tables = schema_tables(catalog_columns)
    cons = catalog_key_constraints(catalog_keys)
    has_pk = cons.where(F.col("constraint_type") == "PRIMARY KEY").select("table_schema", "table_name").distinct()
    no_pk = tables.join(has_pk, ["table_schema", "table_name"], "left_anti").select(
        "table_schema", "table_name", F.lit("no_primary_key").alias("issue"), F.lit(None).cast("string").alias("detail")
    )
    edges = fk_edges(catalog_columns, catalog_keys).join(tables, ["table_schema", "table_name"], "left_semi")
    unknown = edges.where(~F.col("ref_known")).select(
        "table_schema", "table_name", F.lit("unknown_fk_target").alias("issue"), F.col("ref_table").alias("detail")
    ).distinct()
    cycles = schema_graph(catalog_columns, catalog_keys).where(F.col("cycle_group").isNotNull()).select(
        "table_schema", "table_name", F.lit("fk_cycle").alias("issue"), F.col("cycle_group").alias("detail")
    )
    configured = volume_rules.where(F.col("anchor_rows").isNotNull() | F.col("parent_table").isNotNull()).select(
        "table_schema", "table_name"
    ).distinct()
    unconfigured = tables.join(configured, ["table_schema", "table_name"], "left_anti").select(
        "table_schema", "table_name", F.lit("unconfigured").alias("issue"), F.lit(None).cast("string").alias("detail")
    )
    return no_pk.unionByName(unknown).unionByName(cycles).unionByName(unconfigured)
