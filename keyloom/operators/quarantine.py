"""Splitting tables into the rows a constrained database accepts and those it refuses.

A refused parent row makes its children orphans, which may be parents themselves, so refusals are
spread along the foreign keys until nothing changes. The first round compares all foreign keys with
all parent keys; every later round joins only the rows refused in the round before.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.checks import broken_limits
from keyloom.plans.tablegraph import Edge, break_cycles, levels
from keyloom.sources.tables import stored

ROW, COPIES, REASON = "_row", "_copies", "_reason"


def any_null(columns: list[str]) -> Column:
    return reduce(Column.__or__, (F.col(c).isNull() for c in columns), F.lit(False))


def judged(df: DataFrame, limits: list, primary_key: list[str]) -> DataFrame:
    """Every different row once, with its number of copies and whether it breaks a column limit
    (``constraint``) or shares its key with another row (``key_conflict``)."""
    broken = [b for declared in limits if declared["column_name"] in df.columns for b in broken_limits(df, declared)]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))
    rows = rows.withColumn(REASON, F.when(reduce(Column.__or__, broken, F.lit(False)), F.lit("constraint")))
    if primary_key:
        keys = rows.where(~any_null(primary_key)).groupBy(*primary_key).agg(F.count(F.lit(1)).alias("_rows"))
        rows = rows.join(keys.where("_rows > 1"), primary_key, "left").withColumn(
            REASON, F.coalesce(REASON, F.when(F.col("_rows").isNotNull(), F.lit("key_conflict")))
        )
    return rows.select(F.monotonically_increasing_id().alias(ROW), COPIES, REASON, *df.columns)


def enforced(constraints: list, tables: Collection[str]) -> Iterator[tuple[str, list[str], str, list[str]]]:
    """Foreign keys between the given tables: child, its columns, parent, the referenced columns."""
    for c in constraints:
        if c["constraint_type"] == "FOREIGN KEY" and c["table_name"] in tables and c["ref_table"] in tables:
            yield c["table_name"], list(c["key_columns"]), c["ref_table"], list(c["ref_columns"])


def parents_first(tables: list[str], constraints: list) -> list[str]:
    """The tables in an order in which each follows those it refers to, as far as cycles allow."""
    edges = [Edge(child, parent, "|".join(columns), True) for child, columns, parent, _ in enforced(constraints, tables) if child != parent]
    level = levels(tables, [e for e in edges if e not in break_cycles(tables, edges)])
    return sorted(tables, key=lambda t: (level[t], t))


def orphans(rows: dict[str, DataFrame], foreign_keys: list[tuple], primary_keys: dict[str, list[str]], folder: str) -> dict[str, DataFrame]:
    """Row numbers of each table that have no parent among the rows that remain in the end.

    ``rows`` come from :func:`judged`; those with a reason are no parents. What remains is the
    largest set in which every foreign key finds its parent.
    """
    good = {t: df.where(F.col(REASON).isNull()) for t, df in rows.items()}
    gone = {t: df.select(ROW).limit(0) for t, df in rows.items()}

    def remaining(table: str) -> DataFrame:
        return good[table].join(gone[table], ROW, "left_anti")

    def unmatched(child: str, columns: list[str], parent: str, refs: list[str]) -> DataFrame:
        """Foreign-key values without a parent row. A busy value is compared once."""
        values = good[child].select(*columns).dropna().distinct()
        keys = good[parent].select(*[F.col(r).alias(c) for r, c in zip(refs, columns)])
        return values.join(keys, columns, "left_anti")

    def lost(columns: list[str], parent: str, refs: list[str], fresh: DataFrame) -> DataFrame:
        """Key values that went with the rows ``fresh`` of the parent."""
        named = [F.col(r).alias(c) for r, c in zip(refs, columns)]
        values = good[parent].join(fresh, ROW, "left_semi").select(*named).dropna().distinct()
        if set(refs) == set(primary_keys.get(parent, [])):
            return values  # no other row has them
        return values.join(remaining(parent).select(*named), columns, "left_anti")

    fresh: dict[str, DataFrame] | None = None
    round_number = 0
    while fresh is None or fresh:
        found: dict[str, list[DataFrame]] = {}
        for number, (child, columns, parent, refs) in enumerate(foreign_keys):
            if fresh is not None and parent not in fresh:
                continue
            values = unmatched(child, columns, parent, refs) if fresh is None else lost(columns, parent, refs, fresh[parent])
            values = stored(values, f"{folder}/values_{round_number}_{number}")
            found.setdefault(child, []).append(remaining(child).join(values, columns, "left_semi").select(ROW))
        fresh = {}
        for table, parts in found.items():
            new = stored(reduce(DataFrame.union, parts).distinct(), f"{folder}/orphans_{round_number}_{table}")
            if not new.isEmpty():
                fresh[table] = new
        for table, new in fresh.items():
            gone[table] = gone[table].union(new)
        round_number += 1
    return gone


def split_tables(tables: dict[str, DataFrame], constraints: list, limits: list, folder: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table the rows a database with these constraints accepts, and the refused rows.

    ``limits`` are catalog rows of the declared columns. Refused rows carry ``_reason``, the first
    that holds of: ``constraint`` (a cell breaks NOT NULL, length or precision), ``key_conflict`` (a
    different row has the same primary key), ``orphan`` (a foreign key without an accepted parent
    row) and ``repeat`` (a further copy of an accepted row), and ``_copies``, how many such rows there
    are. Accepted and refused rows add up to the input. A row may be its own parent. A NULL in a
    foreign key needs no parent, and foreign keys to tables that are not given are not enforced.
    """
    primary_keys = {c["table_name"]: list(c["key_columns"]) for c in constraints if c["constraint_type"] == "PRIMARY KEY"}
    rows = {
        t: stored(judged(df, [r for r in limits if r["table_name"] == t], primary_keys.get(t, [])), f"{folder}/judged/{t}")
        for t, df in tables.items()
    }
    gone = orphans(rows, list(enforced(constraints, tables)), primary_keys, f"{folder}/rounds")
    out = {}
    for t, df in tables.items():
        without_parent = gone[t].withColumn("_orphan", F.lit("orphan"))
        all_rows = rows[t].join(without_parent, ROW, "left").withColumn(REASON, F.coalesce(REASON, "_orphan")).drop("_orphan", ROW)
        accepted = all_rows.where(F.col(REASON).isNull())
        repeats = accepted.where(F.col(COPIES) > 1).withColumns({REASON: F.lit("repeat"), COPIES: F.col(COPIES) - 1})
        refused = all_rows.where(F.col(REASON).isNotNull()).unionByName(repeats)
        out[t] = accepted.select(*df.columns), refused.select(*df.columns, REASON, COPIES)
    return out


def refusal_report(refused: dict[str, DataFrame], constraints: list) -> DataFrame:
    """Refused rows per table, primary key (as text) and reason."""
    primary_keys = {c["table_name"]: list(c["key_columns"]) for c in constraints if c["constraint_type"] == "PRIMARY KEY"}
    parts = []
    for t, df in refused.items():
        key = primary_keys.get(t, [])
        text = F.when(~any_null(key), F.concat_ws("|", *[F.col(c).cast("string") for c in key])) if key else F.lit(None).cast("string")
        parts.append(
            df.groupBy(F.lit(t).alias("table_name"), text.alias("key_value"), F.col(REASON).alias("reason")).agg(F.sum(COPIES).alias("rows"))
        )
    return reduce(DataFrame.unionByName, parts)
