"""Profiling real tables: counts, NULL shares, numeric, boolean, date and text statistics.

Each statistic is one aggregation pass per table (all columns together), with
partial aggregation before every shuffle, so a hot value never lands in one
task.  Text value counts are grouped by (column, value) with map-side
combining; top values use a ranked window whose limit Spark pushes below the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.draws import uniform

CATEGORICAL_LIMIT = 50
TOP_VALUES = 50
QUARTILE_ACCURACY = 10_000
QUARTILE_BAND = 5.0 / QUARTILE_ACCURACY
APPROX_QUARTILE_ACCURACY = 10_000
#: Logarithm of a sketch's size; counts are off by 0.8 % as a rule.
DISTINCT_SKETCH = 14
EXACT_DISTINCT_BELOW = 200
SAMPLE_TARGET = 5000
MIN_SAMPLE_PERCENT = 0.1

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def columns_of(df: DataFrame, kinds: tuple) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def kind_of(data_type: T.DataType) -> str:
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    if isinstance(data_type, DATE_TYPES):
        return "date"
    return "text"


def ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, exactly, as a double."""
    q = num.cast("decimal(20,0)") / den.cast("decimal(20,0)")  # keeps 18 decimals, so only round() rounds
    return F.round(q, places).cast("double")


def _stack(df: DataFrame, table: str, cols: list[str], fields) -> DataFrame:
    """One aggregation pass over ``df``, returning one row per column.

    ``fields(c)`` gives the named aggregate expressions of column ``c``.
    """
    if not cols:
        return None
    structs = [F.struct(F.lit(c).alias("column_name"), *fields(c)) for c in cols]
    return df.agg(F.array(*structs).alias("_s")).select(
        F.lit(table).alias("table_name"), F.explode("_s").alias("_r")
    ).select("table_name", "_r.*")


def _union(frames: list[DataFrame | None], empty_schema: str, spark) -> DataFrame:
    frames = [f for f in frames if f is not None]
    if not frames:
        return spark.createDataFrame([], empty_schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(tables: dict[str, DataFrame], live_counts: DataFrame, schema: str) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    counts = _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()],
        "table_name string, row_count bigint",
        spark,
    )
    live = live_counts.where(F.col("table_schema") == schema).groupBy("table_name").agg(
        F.max("n_live_tup").alias("live_estimate")
    )
    return counts.join(live, "table_name", "left")


def column_null_rates(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, df in tables.items():
        s = _stack(df, t, df.columns, lambda c: [F.count(F.lit(1)).alias("rows"), F.count(F.col(c)).alias("non_null")])
        parts.append(s)
    raw = _union(parts, "table_name string, column_name string, rows bigint, non_null bigint", spark)
    nulls = F.col("rows") - F.col("non_null")
    return raw.select(
        "table_name",
        "column_name",
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(ratio(nulls, F.col("rows"), 4)).alias("null_rate"),
        ((F.col("rows") > 0) & (F.col("non_null") == 0)).alias("null_only"),
    )


def distances(df: DataFrame) -> dict[str, Column]:
    """For every numeric column its distance from one of its values, as double.

    Deviations are computed from these: the squares of account numbers are so large that rounding
    them hides how little the numbers differ. The value comes from the first rows, and any will do.
    """
    names = columns_of(df, NUMERIC_TYPES)
    if not names:
        return {}
    some = df.select(names).limit(1000).agg(*[F.first(c, ignorenulls=True).alias(c) for c in names]).first()

    def exact(name: str) -> Column:
        whole = isinstance(df.schema[name].dataType, T.IntegralType)
        return F.col(name).cast("decimal(20,0)") if whole else F.col(name)

    return {c: (exact(c) - F.lit(some[c] or 0)).cast("double") for c in names}


def numeric_profile(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, df in tables.items():
        distance = distances(df)
        parts.append(
            _stack(
                df,
                t,
                columns_of(df, NUMERIC_TYPES),
                lambda c, distance=distance: [
                    F.round(F.min(c).cast("double"), 6).alias("min_value"),
                    F.round(F.max(c).cast("double"), 6).alias("max_value"),
                    F.round(F.avg(F.col(c).cast("double")), 6).alias("mean"),
                    F.round(F.stddev_pop(distance[c]), 6).alias("stddev"),
                ],
            )
        )
    return _union(
        parts, "table_name string, column_name string, min_value double, max_value double, mean double, stddev double", spark
    )


def _long_values(tables: dict[str, DataFrame], kinds: tuple, cast: str | None = None) -> DataFrame | None:
    """(table_name, column_name, v) for every non-NULL value of the chosen columns."""
    frames = []
    for t, df in tables.items():
        cols = columns_of(df, kinds)
        if not cols:
            continue
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c).cast(cast) if cast else F.col(c)).alias("v")) for c in cols])
        frames.append(
            df.select(F.explode(arr).alias("_p")).select(F.lit(t).alias("table_name"), "_p.column_name", "_p.v").where(
                F.col("v").isNotNull()
            )
        )
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def numeric_quartiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact quartiles at zero-based positions floor(n/4) and floor(3n/4).

    A first pass finds, per column, its count and an approximate band around
    each target rank (rank error at most n/accuracy).  A second pass counts the
    values below the band and ranks only the distinct values inside it, so
    no task ever orders a whole column.
    """
    spark = next(iter(tables.values())).sparkSession
    long = _long_values(tables, NUMERIC_TYPES, "double")
    all_cols = _union(
        [
            spark.createDataFrame([(t, c) for c in columns_of(df, NUMERIC_TYPES)], "table_name string, column_name string")
            for t, df in tables.items()
            if columns_of(df, NUMERIC_TYPES)
        ],
        "table_name string, column_name string",
        spark,
    )
    if long is None:
        return spark.createDataFrame([], "table_name string, column_name string, p25 double, p75 double")
    probs = [max(0.0, 0.25 - QUARTILE_BAND), min(1.0, 0.25 + QUARTILE_BAND), max(0.0, 0.75 - QUARTILE_BAND), min(1.0, 0.75 + QUARTILE_BAND)]
    bands = long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", probs, QUARTILE_ACCURACY).alias("_b")
    )
    targets = bands.select(
        "table_name",
        "column_name",
        F.explode(
            F.array(
                F.struct(F.lit(25).alias("q"), F.floor(F.col("n") / 4).alias("k"), F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi")),
                F.struct(F.lit(75).alias("q"), F.floor(F.col("n") * 3 / 4).alias("k"), F.col("_b")[2].alias("lo"), F.col("_b")[3].alias("hi")),
            )
        ).alias("_t"),
    ).select("table_name", "column_name", "_t.*")
    # Two rows per profiled column: broadcasting them keeps the values where they are.
    tagged = long.join(F.broadcast(targets), ["table_name", "column_name"]).where(F.col("v") <= F.col("hi")).select(
        "table_name", "column_name", "q", "k", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("bv")
    )
    counted = tagged.groupBy("table_name", "column_name", "q", "k", "bv").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("table_name", "column_name", "q").orderBy(F.col("bv").asc_nulls_first())
    ranked = counted.withColumn("_cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    chosen = ranked.where((F.col("_cum") > F.col("k")) & F.col("bv").isNotNull()).groupBy("table_name", "column_name", "q").agg(
        F.min_by("bv", "_cum").alias("value")
    )
    pivot = chosen.groupBy("table_name", "column_name").agg(
        F.max(F.when(F.col("q") == 25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 75, F.col("value"))).alias("p75"),
    )
    return all_cols.join(pivot, ["table_name", "column_name"], "left")


def approx_quartiles(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, df in tables.items():
        parts.append(
            _stack(
                df,
                t,
                columns_of(df, NUMERIC_TYPES),
                lambda c: [
                    F.count(F.col(c)).alias("n"),
                    F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], APPROX_QUARTILE_ACCURACY).alias("_q"),
                ],
            )
        )
    raw = _union(parts, "table_name string, column_name string, n bigint, _q array<double>", spark)
    return raw.select("table_name", "column_name", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p75"))


def boolean_share(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, df in tables.items():
        parts.append(
            _stack(
                df,
                t,
                columns_of(df, (T.BooleanType,)),
                lambda c: [F.count_if(F.col(c)).alias("_t"), F.count(F.col(c)).alias("_n")],
            )
        )
    raw = _union(parts, "table_name string, column_name string, _t bigint, _n bigint", spark)
    return raw.select(
        "table_name", "column_name", F.when(F.col("_n") > 0, ratio(F.col("_t"), F.col("_n"), 4)).alias("true_share")
    )


def date_range_profile(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, df in tables.items():
        parts.append(
            _stack(
                df,
                t,
                columns_of(df, DATE_TYPES),
                lambda c: [F.min(F.to_date(F.col(c))).alias("earliest_day"), F.max(F.to_date(F.col(c))).alias("latest_day")],
            )
        )
    return _union(parts, "table_name string, column_name string, earliest_day date, latest_day date", spark)


def text_value_counts(tables: dict[str, DataFrame]) -> DataFrame | None:
    """(table_name, column_name, value, value_count) of every text column."""
    long = _long_values(tables, (T.StringType,))
    if long is None:
        return None
    return long.groupBy("table_name", "column_name", F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("value_count"))


def _with_column_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("cardinality"),
        F.sum("value_count").alias("_non_null"),
        F.sum(F.col("value_count") * F.char_length("value")).alias("_chars"),
    )
    return counts.join(F.broadcast(totals), ["table_name", "column_name"])  # a row per column


def categorical_profile(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    counts = text_value_counts(tables)
    if counts is None:
        return spark.createDataFrame(
            [], "table_name string, column_name string, value string, value_count bigint, share double, value_rank int, cardinality bigint"
        )
    small = _with_column_totals(counts).where(F.col("cardinality") <= CATEGORICAL_LIMIT)
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("value_count"), F.asc("value"))
    return small.select(
        "table_name",
        "column_name",
        "value",
        "value_count",
        ratio(F.col("value_count"), F.col("_non_null"), 6).alias("share"),
        F.row_number().over(w).cast("int").alias("value_rank"),
        "cardinality",
    )


def high_cardinality_profile(tables: dict[str, DataFrame], declared: DataFrame) -> DataFrame:
    """Top values of text columns with more than 50 distinct values.

    ``declared`` has (table_name, column_name, max_length) from the catalog.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = text_value_counts(tables)
    if counts is None:
        return spark.createDataFrame(
            [],
            "table_name string, column_name string, value_rank int, value string, value_count bigint, cardinality bigint, mean_length double, declared_max_length int",
        )
    big = _with_column_totals(counts).where(F.col("cardinality") > CATEGORICAL_LIMIT)
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("value_count"), F.asc("value"))
    top = big.withColumn("value_rank", F.row_number().over(w).cast("int")).where(F.col("value_rank") <= TOP_VALUES)
    decl = declared.select("table_name", "column_name", F.col("max_length").cast("int").alias("declared_max_length"))
    return top.join(decl, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        "value_rank",
        "value",
        "value_count",
        "cardinality",
        F.round(F.col("_chars").cast("decimal(38,0)") / F.col("_non_null").cast("decimal(38,0)"), 1).cast("double").alias("mean_length"),
        "declared_max_length",
    )


def key_counts(tables: dict[str, DataFrame], key_columns: list[tuple[str, str, str]]) -> DataFrame:
    """Non-NULL and distinct values of declared key columns, given as (table, column, role)."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, df in tables.items():
        cols = sorted({c for (tt, c, _) in key_columns if tt == t and c in df.columns})
        s = _stack(df, t, cols, lambda c: [F.count(F.col(c)).alias("non_null_values"), F.count_distinct(F.col(c)).alias("distinct_values")])
        parts.append(s)
    stats = _union(parts, "table_name string, column_name string, non_null_values bigint, distinct_values bigint", spark)
    roles = spark.createDataFrame(key_columns, "table_name string, column_name string, key_role string")
    return roles.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "key_role",
        F.coalesce("non_null_values", F.lit(0)).cast("bigint").alias("non_null_values"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def approx_distinct_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values per column: a sketch, made exact where it is small.

    One aggregation per table holds a HyperLogLog sketch of every column.  A second one collects the
    values of the columns whose estimate is small, which are few, so neither shuffles rows.
    """
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, column_name string, approx_distinct bigint"

    def counted(chosen: dict[str, list[str]], count: Callable[[str], Column]) -> list:
        parts = [_stack(tables[t], t, columns, lambda c: [count(c).cast("bigint").alias("approx_distinct")]) for t, columns in chosen.items()]
        return [tuple(r) for r in _union(parts, schema, spark).collect()]

    def sketched(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), DISTINCT_SKETCH))

    estimates = counted({t: df.columns for t, df in tables.items()}, sketched)
    small: dict[str, list[str]] = {}
    for t, column, n in estimates:
        if n <= EXACT_DISTINCT_BELOW:
            small.setdefault(t, []).append(column)
    exact = {(t, column): n for t, column, n in counted(small, lambda c: F.size(F.collect_set(c)))}
    return spark.createDataFrame([(t, column, exact.get((t, column), n)) for t, column, n in estimates], schema)


def stored_row_key(df: DataFrame) -> Column:
    """Identity of a stored row that does not depend on partitioning: file and position."""
    return F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"))


def sample_percent(rows: int, target: int = SAMPLE_TARGET) -> float | None:
    """Percent of rows to keep, or None to keep all."""
    if rows <= 2 * target:
        return None
    return max(MIN_SAMPLE_PERCENT, round(float(Decimal(100 * target) / Decimal(rows)), 2))


def profile_sample(df: DataFrame, seed: int, table: str, target: int = SAMPLE_TARGET, row_key: Column | None = None) -> tuple[DataFrame, float | None]:
    """Rows kept independently with the sampling rule's probability, keyed by row identity."""
    rows = df.count()
    pct = sample_percent(rows, target)
    if pct is None:
        return df, None
    key = stored_row_key(df) if row_key is None else row_key
    kept = df.where(uniform(f"{seed}:{table}:sample", key) < F.lit(pct / 100.0))
    return kept, pct
