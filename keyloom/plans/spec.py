"""Immutable description of a schema to generate, collected from the catalog.

Only metadata of the one schema being generated reaches the driver: its
columns with their decided rules, its keys, and its generation order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.plans.graph import analyse_schema, fk_edges, graph_rows
from keyloom.plans.rules import name_and_type_rule, resolve_value_rules
from keyloom.sources.catalog import COLUMN_COPY_KEY, KEY_COPY_KEY, catalog_key_constraints, latest_of_schema

KEY_RULES = ("pk", "fk", "deferred_fk")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    udt: str
    spark_type: str
    nullable: bool
    max_length: int | None
    precision: int | None
    scale: int | None
    rule: str
    value_rule: str
    domain_values: tuple[str, ...] | None = None


@dataclass(frozen=True)
class ForeignKeySpec:
    name: str
    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...]
    known: bool
    deferred: bool
    nullable: bool


@dataclass(frozen=True)
class TableSpec:
    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKeySpec, ...]
    level: int = 0
    first_parent: str | None = None
    generation_index: int = 0

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name}.{name}")

    def fk_for(self, column: str, include_deferred: bool = False) -> ForeignKeySpec | None:
        for fk in sorted(self.foreign_keys, key=lambda f: f.name.encode("utf-8")):
            if column in fk.columns and fk.known and (include_deferred or not fk.deferred):
                return fk
        return None

    def with_columns(self, columns: tuple[ColumnSpec, ...]) -> "TableSpec":
        return TableSpec(
            self.schema, self.name, columns, self.primary_key, self.foreign_keys,
            self.level, self.first_parent, self.generation_index,
        )


@dataclass(frozen=True)
class SchemaSpec:
    name: str
    tables: dict[str, TableSpec] = field(default_factory=dict)

    def order(self) -> list[TableSpec]:
        return sorted(self.tables.values(), key=lambda t: t.generation_index)

    def referenced_columns(self, table: str) -> set[str]:
        out: set[str] = set()
        for t in self.tables.values():
            for fk in t.foreign_keys:
                if fk.ref_table == table and fk.known:
                    out.update(fk.ref_columns)
        return out


def _opt(v):
    return None if v is None else int(v)


def load_schema_spec(
    catalog_columns: DataFrame,
    catalog_keys: DataFrame,
    domain_rules: DataFrame,
    schema: str,
    profile: str,
    value_overrides: dict[tuple[str, str], list[str]] | None = None,
) -> SchemaSpec:
    """Collect the generation spec of one schema (metadata only)."""
    cc = latest_of_schema(catalog_columns, schema, COLUMN_COPY_KEY)
    ck = latest_of_schema(catalog_keys, schema, KEY_COPY_KEY)
    spark = cc.sparkSession
    rows = graph_rows(cc, ck).toPandas()
    graph = {r["table_name"]: r for r in analyse_schema(rows).to_dict("records")} if len(rows) else {}
    edges = {(r["table_name"], r["constraint_name"]): r for r in fk_edges(cc, ck).collect()}
    deferred_rows = [
        (schema, t, name, list(edges[(t, name)]["fk_columns"]), edges[(t, name)]["ref_table"], bool(edges[(t, name)]["nullable"]))
        for t, g in graph.items()
        for name in (g["deferred"] or [])
        if (t, name) in edges
    ]
    deferred = spark.createDataFrame(
        deferred_rows,
        "table_schema string, table_name string, constraint_name string, fk_columns array<string>, ref_table string, nullable boolean",
    )
    cols = resolve_value_rules(cc, ck, domain_rules, deferred, profile).withColumn(
        "value_rule",
        F.when(F.col("domain_values").isNotNull(), F.lit("domain")).otherwise(
            name_and_type_rule(
                F.col("column_name"), F.col("udt"), F.col("max_length"), F.col("numeric_precision"), F.col("numeric_scale")
            )
        ),
    ).collect()
    cons = catalog_key_constraints(ck).collect()
    overrides = {(t.lower(), c.lower()): v for (t, c), v in (value_overrides or {}).items()}
    by_table: dict[str, list[ColumnSpec]] = {}
    for r in cols:
        domain = r["domain_values"]
        rule, value_rule = r["rule"], r["value_rule"]
        forced = overrides.get((r["table_name"].lower(), r["column_name"].lower()))
        if forced:
            domain = forced
            value_rule = "domain"
            if rule not in KEY_RULES:
                rule = "domain"
        by_table.setdefault(r["table_name"], []).append(
            ColumnSpec(
                name=r["column_name"],
                position=int(r["ordinal_position"]),
                udt=r["udt"],
                spark_type=r["spark_type"],
                nullable=bool(r["nullable"]),
                max_length=_opt(r["max_length"]),
                precision=_opt(r["numeric_precision"]),
                scale=_opt(r["numeric_scale"]),
                rule=rule,
                value_rule=value_rule,
                domain_values=tuple(domain) if domain else None,
            )
        )
    tables: dict[str, TableSpec] = {}
    for name, columns in by_table.items():
        g = graph.get(name)
        deferred_names = set(g["deferred"] or []) if g else set()
        pk: tuple[str, ...] = ()
        fks: list[ForeignKeySpec] = []
        for c in cons:
            if c["table_name"] != name:
                continue
            if c["constraint_type"] == "PRIMARY KEY":
                pk = tuple(c["key_columns"])
            elif c["constraint_type"] == "FOREIGN KEY":
                e = edges.get((name, c["constraint_name"]))
                fks.append(
                    ForeignKeySpec(
                        name=c["constraint_name"],
                        columns=tuple(c["key_columns"]),
                        ref_table=c["ref_table"],
                        ref_columns=tuple(c["ref_columns"] or []),
                        known=bool(e["ref_known"]) if e else False,
                        deferred=c["constraint_name"] in deferred_names,
                        nullable=bool(e["nullable"]) if e else False,
                    )
                )
        tables[name] = TableSpec(
            schema=schema,
            name=name,
            columns=tuple(sorted(columns, key=lambda c: c.position)),
            primary_key=pk,
            foreign_keys=tuple(fks),
            level=int(g["level"]) if g else 0,
            first_parent=g["first_parent"] if g else None,
            generation_index=int(g["generation_index"]) if g else 0,
        )
    return SchemaSpec(schema, tables)
