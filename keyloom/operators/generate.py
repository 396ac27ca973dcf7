"""Generating tables, slices and whole datasets from a schema spec.

A table is ``spark.range(lo, hi)`` followed by one ``select`` of column
expressions.  A foreign key evaluates the parent's key expression at a drawn
parent row number, so children never join or collect their parents, and the
plan has no shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.draws import draw_key, rand_int, uniform
from keyloom.functions.keys import KeyOverflow, check_int_fits, prefixed_key, uuid_key
from keyloom.functions.values import as_text, rule_value
from keyloom.plans.spec import ColumnSpec, ForeignKeySpec, SchemaSpec, TableSpec

ROWS_PER_PARTITION = 2_000_000
SMALL_TABLE_ROWS = 100_000
TEXT_TYPES = ("varchar", "bpchar", "text")
ROW_ID = "_rid"


class GenerationError(ValueError):
    pass


@dataclass(frozen=True)
class Settings:
    """What makes a generated dataset reproducible."""

    seed: int = 42
    as_of: dt.date = dt.date(2026, 12, 31)
    null_probability: float = 0.05
    window: tuple[dt.date, dt.date] | None = None
    table_seeds: dict[str, int] = field(default_factory=dict)
    fill_deferred: frozenset[str] = frozenset()
    fill_all_deferred: bool = False


def partitions_for(spark: SparkSession, rows: int) -> int:
    if rows <= SMALL_TABLE_ROWS:
        return 1
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_PARTITION))


class Generator:
    """Column expressions of every table of one schema for fixed sizes and settings."""

    def __init__(self, spark: SparkSession, spec: SchemaSpec, sizes: dict[str, int], settings: Settings):
        self.spark = spark
        self.spec = spec
        self.sizes = dict(sizes)
        self.settings = settings
        if too_large := self.oversized():
            raise GenerationError("; ".join(f"{t!r} is planned with {n} rows but its key can tell {m} apart" for t, n, m in too_large))

    def oversized(self) -> list[tuple[str, int, int]]:
        """Tables planned larger than their primary key allows: name, planned rows, most rows.

        A key numbers no more rows than its type or length holds, a key that is wholly a foreign key
        no more than the parent has, and the key of a link table no more than its parents form pairs.
        """
        found = []
        for t in self.spec.order():
            n = self.sizes.get(t.name)
            limits = [self.key_capacity(t), self.pairs(t)]
            for fk in t.foreign_keys:
                if fk.known and not fk.deferred and self.is_one_to_one(t, fk) and fk.ref_table in self.spec.tables:
                    limits.append(self.sizes.get(fk.ref_table))
            most = min((m for m in limits if m is not None), default=None)
            if n is not None and most is not None and n > most:
                found.append((t.name, n, most))
        return found

    def key_capacity(self, t: TableSpec) -> int | None:
        """Most rows the table's own single-column key can number, or None when unbounded."""
        if len(t.primary_key) != 1 or t.fk_for(t.primary_key[0]) is not None:
            return None
        c = t.column(t.primary_key[0])
        if c.udt in TEXT_TYPES:
            return 10 ** (c.max_length or 20) - 1
        if c.udt == "int2":
            return 32767
        if c.udt == "int4":
            return 2147483647
        return None

    def linked(self, t: TableSpec) -> list[ForeignKeySpec]:
        """The foreign keys that make up a link table's primary key, most parent rows first; for other
        tables none."""
        found = dict.fromkeys(t.fk_for(c) for c in t.primary_key)
        if len(found) < 2 or any(fk is None or fk.ref_table not in self.spec.tables for fk in found):
            return []
        return sorted(found, key=lambda fk: (-self.sizes.get(fk.ref_table, 0), fk.name))

    def pairs(self, t: TableSpec) -> int | None:
        """How many different keys a link table's parents form, or None for other or unsized tables."""
        parents = [self.sizes.get(fk.ref_table) for fk in self.linked(t)]
        return math.prod(parents) if parents and None not in parents else None

    def linked_row(self, t: TableSpec, fk: ForeignKeySpec, rid: Column) -> Column:
        """The parent row of a link table's row, such that no combination of parents repeats.

        Row numbers are written as digits, one for each parent in the base of its rows. Each digit is
        turned by a draw that depends on the digits before it only, so different rows stay different.
        """
        rest, earlier = rid - 1, F.lit(0)
        for parent in self.linked(t):
            m = self.size_of(parent.ref_table)
            if m <= 0:
                raise GenerationError(f"parent {parent.ref_table!r} of {t.name!r} has no rows")
            digit = rest % m
            if parent == fk:
                break
            earlier, rest = F.xxhash64(earlier, digit), F.floor(rest / m) if m > 1 else rest
        turn = rand_int(draw_key(self.seed_of(t.name), t.name, fk.name, "turn"), earlier, 0, m - 1)
        return (digit + turn) % m + 1

    def seed_of(self, table: str) -> int:
        return self.settings.table_seeds.get(table, self.settings.seed)

    def size_of(self, table: str) -> int:
        n = self.sizes.get(table)
        if n is None:
            raise GenerationError(f"table {table!r} has no planned size")
        return n

    def _is_own_key(self, t: TableSpec, c: ColumnSpec) -> bool:
        return c.name in t.primary_key or c.name in self.spec.referenced_columns(t.name)

    def own_key(self, t: TableSpec, c: ColumnSpec, rid: Column) -> Column:
        """Key value of row ``rid`` for a key column that is no foreign key."""
        n = self.size_of(t.name)
        udt = c.udt
        if udt in ("int2", "int4", "int8"):
            check_int_fits(udt, n, t.name)
            return rid.cast(c.spark_type)
        if udt == "numeric":
            if c.precision is not None and len(str(n)) > c.precision - (c.scale or 0):
                raise KeyOverflow(f"{n} rows do not fit the key {t.name}.{c.name}")
            return rid.cast(c.spark_type)
        if udt in ("float4", "float8"):
            return rid.cast(c.spark_type)
        if udt == "uuid":
            return uuid_key(self.seed_of(t.name), t.name, c.name, rid)
        if udt in TEXT_TYPES:
            return prefixed_key(t.name, c.max_length, n, rid)
        if udt == "date":
            return F.date_add(F.lit(dt.date(2000, 1, 1)), (rid - 1).cast("int"))
        if udt in ("timestamp", "timestamptz"):
            return F.timestamp_add("SECOND", rid, F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz")).cast(c.spark_type)
        return rid.cast("string")

    def parent_row(self, t: TableSpec, fk_name: str, ref_table: str, rid: Column) -> Column:
        m = self.size_of(ref_table)
        if m <= 0:
            raise GenerationError(f"parent {ref_table!r} of {t.name!r} has no rows")
        return rand_int(draw_key(self.seed_of(t.name), t.name, fk_name, "row"), rid, 1, m)

    def is_one_to_one(self, t: TableSpec, fk) -> bool:
        return bool(t.primary_key) and set(fk.columns) == set(t.primary_key)

    def key_value(self, table: str, column: str, rid: Column, depth: int = 0) -> Column:
        """Value of a key column at row ``rid``, following foreign keys to their source."""
        if depth > 32:
            raise GenerationError(f"key chain through {table}.{column} does not end")
        t = self.spec.tables.get(table)
        if t is None:
            raise GenerationError(f"unknown table {table!r}")
        c = t.column(column)
        fk = t.fk_for(column)
        if fk is not None and fk.ref_table in self.spec.tables:
            if self.is_one_to_one(t, fk):
                row = rid
            elif fk in self.linked(t):
                row = self.linked_row(t, fk, rid)
            else:
                row = self.parent_row(t, fk.name, fk.ref_table, rid)
            ref_col = fk.ref_columns[fk.columns.index(column)]
            return self.key_value(fk.ref_table, ref_col, row, depth + 1).cast(c.spark_type)
        return self.own_key(t, c, rid)

    def _deferred_fk(self, t: TableSpec, c: ColumnSpec):
        fk = t.fk_for(c.name, include_deferred=True)
        return fk if fk is not None and fk.deferred else None

    def fills(self, t: TableSpec, fk) -> bool:
        if self.settings.fill_all_deferred or fk.name in self.settings.fill_deferred:
            return True
        return any(not t.column(col).nullable for col in fk.columns)

    def value_cell(self, t: TableSpec, c: ColumnSpec, rid: Column) -> Column:
        rule = c.value_rule
        if rule == "array_refused":
            if not c.nullable:
                raise GenerationError(f"cannot generate array column {t.name}.{c.name}")
            return F.lit(None).cast(c.spark_type)
        key = draw_key(self.seed_of(t.name), t.name, c.name, "value")
        v = rule_value(
            rule, key, rid,
            udt=c.udt, max_length=c.max_length, precision=c.precision, scale=c.scale,
            column_name=c.name, as_of=self.settings.as_of, window=self.settings.window,
            seed=self.seed_of(t.name), table=t.name, domain_values=c.domain_values,
        ).cast(c.spark_type)
        if c.udt in TEXT_TYPES and c.max_length:
            v = F.substring(v, 1, c.max_length)
        if c.nullable:
            u = uniform(draw_key(self.seed_of(t.name), t.name, c.name, "null"), rid)
            v = F.when(u >= F.lit(self.settings.null_probability), v)
        return v

    def cell(self, t: TableSpec, c: ColumnSpec, rid: Column) -> Column:
        deferred = self._deferred_fk(t, c)
        if deferred is not None and t.fk_for(c.name) is None:
            if deferred.ref_table in self.spec.tables and self.fills(t, deferred) and self.sizes.get(deferred.ref_table, 0) > 0:
                row = self.parent_row(t, deferred.name, deferred.ref_table, rid)
                ref_col = deferred.ref_columns[deferred.columns.index(c.name)]
                return self.key_value(deferred.ref_table, ref_col, row).cast(c.spark_type)
            return F.lit(None).cast(c.spark_type)
        fk = t.fk_for(c.name)
        if (fk is not None and fk.ref_table in self.spec.tables) or self._is_own_key(t, c):
            return self.key_value(t.name, c.name, rid)
        return self.value_cell(t, c, rid)

    def frame(self, table: str, lo: int = 1, hi: int | None = None, slices: int | None = None) -> DataFrame:
        """Rows ``lo <= id < hi`` of a table (all rows by default), each of ``slices`` in its own task."""
        t = self.spec.tables[table]
        n = self.size_of(table)
        hi = n + 1 if hi is None else hi
        for fk in t.foreign_keys:
            if fk.known and not fk.deferred and self.is_one_to_one(t, fk) and fk.ref_table in self.spec.tables:
                if n > self.size_of(fk.ref_table):
                    raise GenerationError(
                        f"{table!r} needs one parent per row but {fk.ref_table!r} has {self.size_of(fk.ref_table)}"
                    )
        rows = max(hi - lo, 0)
        base = self.spark.range(lo, max(hi, lo), 1, slices or partitions_for(self.spark, rows)).withColumnRenamed("id", ROW_ID)
        rid = F.col(ROW_ID)
        return base.select(*[self.cell(t, c, rid).alias(c.name) for c in t.columns])


def generate_tables(generator: Generator) -> dict[str, DataFrame]:
    """Every table with planned rows, in generation order."""
    out = {}
    for t in generator.spec.order():
        if generator.sizes.get(t.name, 0) > 0:
            out[t.name] = generator.frame(t.name)
    return out


def _metric(df: DataFrame, table: str, name: str, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("metric"), "value"
    )


def dataset_report(generator: Generator, frames: dict[str, DataFrame]) -> DataFrame:
    """Rows, duplicate keys, orphan rows and deferred-NULL rows of generated tables."""
    spark = generator.spark
    parts: list[DataFrame] = []
    for name, df in frames.items():
        t = generator.spec.tables[name]
        deferred_cols = sorted({col for fk in t.foreign_keys if fk.deferred and fk.known for col in fk.columns})
        null_any = F.lit(False)
        for col in deferred_cols:
            null_any = null_any | F.col(col).isNull()
        parts.append(_metric(df, name, "rows", F.count(F.lit(1))))
        parts.append(
            _metric(df, name, "deferred_null_rows", F.sum(F.when(null_any, 1).otherwise(0)) if deferred_cols else F.lit(0))
        )
        if t.primary_key:
            dup = df.groupBy(*t.primary_key).count().where(F.col("count") > 1)
            parts.append(_metric(dup, name, "duplicate_keys", F.count(F.lit(1))))
        for fk in t.foreign_keys:
            if fk.deferred or not fk.known or fk.ref_table not in frames:
                continue
            parent = frames[fk.ref_table].select(*[F.col(r).alias(c) for c, r in zip(fk.columns, fk.ref_columns)])
            child = df.select(*fk.columns).dropna()
            orphans = child.join(parent, list(fk.columns), "left_anti")
            parts.append(_metric(orphans, name, "orphan_rows", F.count(F.lit(1))))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint, duplicate_keys bigint, orphan_rows bigint, deferred_null_rows bigint")
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)

    def pick(metric: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("metric") == metric, F.col("value"))), F.lit(0)).cast("bigint").alias(metric)

    return long.groupBy("table_name").agg(
        pick("rows"), pick("duplicate_keys"), pick("orphan_rows"), pick("deferred_null_rows")
    )


def rule_values_frame(
    generator: Generator, rules: tuple[str, ...], n: int, on_refused=None
) -> DataFrame:
    """Values of every column whose decided rule is in ``rules``, for row ids 1..n, as text."""
    spark = generator.spark
    frames = []
    rid = F.col(ROW_ID)
    for t in generator.spec.order():
        for c in t.columns:
            if c.rule not in rules:
                continue
            if c.rule == "array_refused":
                if on_refused is not None:
                    on_refused(t.name, c.name)
                continue
            key = draw_key(generator.seed_of(t.name), t.name, c.name, "value")
            v = rule_value(
                c.rule, key, rid,
                udt=c.udt, max_length=c.max_length, precision=c.precision, scale=c.scale,
                column_name=c.name, as_of=generator.settings.as_of, window=generator.settings.window,
                seed=generator.seed_of(t.name), table=t.name, domain_values=c.domain_values,
            ).cast(c.spark_type)
            if c.udt in TEXT_TYPES and c.max_length:
                v = F.substring(v, 1, c.max_length)
            frames.append(
                spark.range(1, n + 1, 1, partitions_for(spark, n)).withColumnRenamed("id", ROW_ID).select(
                    F.lit(t.name).alias("table_name"),
                    F.lit(c.name).alias("column_name"),
                    rid.alias("row_id"),
                    F.lit(c.rule).alias("rule"),
                    as_text(v, c.spark_type).alias("value"),
                )
            )
    if not frames:
        return spark.createDataFrame([], "table_name string, column_name string, row_id bigint, rule string, value string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_frame(generator: Generator, tables: list[str], n: int) -> DataFrame:
    """Key values of the given single-column-key tables for row ids 1..n."""
    spark = generator.spark
    frames = []
    rid = F.col(ROW_ID)
    for name in tables:
        t = generator.spec.tables[name]
        frames.append(
            spark.range(1, n + 1, 1, partitions_for(spark, n)).withColumnRenamed("id", ROW_ID).select(
                F.lit(name).alias("table_name"),
                rid.alias("row_id"),
                generator.key_value(name, t.primary_key[0], rid).alias("key_value"),
            )
        )
    return frames


def row_hash_sum(df: DataFrame) -> Column:
    """Order-free fingerprint of a table: the sum of 64-bit hashes of all its rows."""
    return F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)"))


KEY_BUCKETS = 4096


def number_keys(keys: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL keys numbered 1..K, independent of row order and layout.

    Keys are spread over a fixed number of hash buckets, numbered within each
    bucket by value, and shifted by the running count of earlier buckets, so
    no task ever numbers all keys.
    """
    distinct = keys.select(F.col(column).alias("key")).where(F.col("key").isNotNull()).distinct()
    bucketed = distinct.withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(KEY_BUCKETS)))
    from pyspark.sql import Window

    within = bucketed.withColumn("_i", F.row_number().over(Window.partitionBy("_b").orderBy("key")))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    total = sizes.agg(F.sum("_n")).collect()[0][0] or 0
    numbered = within.join(F.broadcast(offsets.select("_b", F.coalesce("_off", F.lit(0)).alias("_off"))), "_b").select(
        (F.col("_off") + F.col("_i")).alias("idx"), "key"
    )
    return numbered, int(total)


def attach_keys(spark: SparkSession, numbered: DataFrame, total: int, n: int, key: str) -> DataFrame:
    """Child rows 1..n, each joined to a uniformly drawn member of the numbered keys."""
    if total <= 0:
        raise GenerationError("the parent holds no keys")
    rid = F.col(ROW_ID)
    child = spark.range(1, n + 1, 1, partitions_for(spark, n)).withColumnRenamed("id", ROW_ID).select(
        rid.alias("row_id"), rand_int(key, rid, 1, total).alias("idx")
    )
    return child.join(numbered, "idx").select("row_id", F.col("key"))


def link_keys(spark: SparkSession, left: DataFrame, right: DataFrame, n: int, key: str) -> DataFrame:
    """Rows 1..n of a link table: row_id and a pair of the keys named by ``left`` and ``right``.

    Both frames have one column of stored keys.  No pair repeats: each pass over the right keys
    moves every one of them on to its next left key, from a drawn first one.  Raises
    GenerationError when there are fewer than n pairs.
    """
    left_name, right_name = left.columns[0], right.columns[0]
    left_keys, lefts = number_keys(left, left_name)
    right_keys, rights = number_keys(right, right_name)
    if n > lefts * rights:
        raise GenerationError(f"{n} link rows need as many pairs but {lefts} and {rights} keys form {lefts * rights}")
    rights = max(rights, 1)  # without keys n is 0
    before = F.col(ROW_ID) - 1
    place, turn = before % rights, F.expr(f"({ROW_ID} - 1) div {rights}")
    first_right = rand_int(f"{key}:first", F.lit(0), 0, rights - 1)
    rows = spark.range(1, n + 1, 1, partitions_for(spark, n)).withColumnRenamed("id", ROW_ID).select(
        F.col(ROW_ID).alias("row_id"),
        ((rand_int(key, place, 0, lefts - 1) + turn) % lefts + 1).alias("_left"),
        ((place + first_right) % rights + 1).alias("_right"),
    )
    return (
        rows.join(left_keys.select(F.col("idx").alias("_left"), F.col("key").alias(left_name)), "_left")
        .join(right_keys.select(F.col("idx").alias("_right"), F.col("key").alias(right_name)), "_right")
        .select("row_id", left_name, right_name)
    )


def inject_nulls(df: DataFrame, columns: list[str], probability: float, key: str, row_key: Column) -> DataFrame:
    """Blank each cell of ``columns`` with ``probability``, keyed by row identity and column."""
    out = []
    for name in df.columns:
        if name in columns:
            u = uniform(f"{key}:{name}", row_key)
            out.append(F.when(u >= F.lit(probability), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
