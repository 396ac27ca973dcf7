"""Learning column profiles from real tables and generating look-alike values.

A profile holds one row per column: its kind, NULL share, numeric, boolean
and date statistics, and up to 50 values with their counts.  It is computed
by Spark aggregations and stored as a table; generation collects the profile
rows of one table (bounded by its column count and 50 values per column) and
builds keyed-draw expressions from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.draws import normal, pick, rand_int, uniform
from keyloom.operators.profile import CATEGORICAL_LIMIT, TOP_VALUES, distances, kind_of, ratio

NORMAL_TRIES = 10
ROUND_PLACES = 4


def column_profiles(df: DataFrame, table: str, by_column: bool = False) -> DataFrame:
    """Profile of every column of ``df``: two aggregation passes, no per-column jobs.

    ``by_column`` suits large stored tables: a task then counts the values of one column only, so it
    holds far fewer of them at once. ``df`` is evaluated once per column, of which Parquet reads no other.
    """
    fields = df.schema.fields
    distance = distances(df)
    stats_structs = []
    for f in fields:
        c = F.col(f.name)
        kind = kind_of(f.dataType)
        num = c.cast("double") if kind == "numeric" else F.lit(None).cast("double")
        day = F.to_date(c) if kind == "date" else F.lit(None).cast("date")
        boolean = c if kind == "boolean" else F.lit(None).cast("boolean")
        stats_structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(kind).alias("_family"),
                F.count(F.lit(1)).alias("sampled_rows"),
                F.count(c).alias("non_null"),
                F.min(num).alias("min_value"),
                F.max(num).alias("max_value"),
                F.avg(num).alias("mean"),
                F.stddev_pop(distance.get(f.name, num)).alias("stddev"),
                F.count_if(boolean).alias("_true"),
                F.count(boolean).alias("_bool_n"),
                F.min(day).alias("earliest_day"),
                F.max(day).alias("latest_day"),
                F.avg(F.datediff(day, F.lit("1970-01-01").cast("date")).cast("double")).alias("mean_day"),
            )
        )
    stats = df.agg(F.array(*stats_structs).alias("_s")).select(F.explode("_s").alias("_r")).select("_r.*")
    cells = [(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v")) for f in fields]
    if by_column:
        values = reduce(DataFrame.union, [df.select(*cell) for cell in cells])
    else:
        values = df.select(F.explode(F.array(*[F.struct(*cell) for cell in cells])).alias("_p")).select("_p.*")
    counts = values.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("value_count"))
    totals = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.col("value_count") * F.char_length("v")).alias("_chars"),
        F.sum("value_count").alias("_n"),
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("value_count"), F.asc("v"))
    top = (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= TOP_VALUES)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", F.col("v").alias("value"), "value_count"))).alias("_top"))
    )
    joined = stats.join(totals, "column_name", "left").join(top, "column_name", "left")
    distinct = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    kind = (
        F.when((F.col("sampled_rows") > 0) & (F.col("non_null") == 0), F.lit("null_only"))
        .when(F.col("_family") != "text", F.col("_family"))
        .when(distinct <= CATEGORICAL_LIMIT, F.lit("categorical"))
        .otherwise(F.lit("high_cardinality"))
    )
    return joined.select(
        F.lit(table).alias("table_name"),
        "column_name",
        "data_type",
        kind.alias("kind"),
        "sampled_rows",
        "non_null",
        F.when(F.col("sampled_rows") == 0, F.lit(0.0))
        .otherwise(ratio(F.col("sampled_rows") - F.col("non_null"), F.col("sampled_rows"), 4))
        .alias("null_rate"),
        distinct.alias("distinct_values"),
        F.round("min_value", 6).alias("min_value"),
        F.round("max_value", 6).alias("max_value"),
        F.round("mean", 6).alias("mean"),
        F.round("stddev", 6).alias("stddev"),
        F.when(F.col("_bool_n") > 0, ratio(F.col("_true"), F.col("_bool_n"), 4)).alias("true_share"),
        "earliest_day",
        "latest_day",
        "mean_day",
        F.when(F.col("_n") > 0, F.round(F.col("_chars").cast("decimal(38,0)") / F.col("_n").cast("decimal(38,0)"), 1))
        .cast("double")
        .alias("mean_length"),
        F.transform(
            F.coalesce(F.col("_top"), F.array().cast("array<struct<_rank:int,value:string,value_count:bigint>>")),
            lambda s: F.struct(s["value"].alias("value"), s["value_count"].alias("value_count")),
        ).alias("top_values"),
    )


def _null_gate(key: str, rid: Column, null_rate: float, value: Column) -> Column:
    if null_rate <= 0:
        return value
    return F.when(uniform(key + ":null", rid) >= F.lit(float(null_rate)), value)


def categorical_values(key: str, rid: Column, values: list[tuple[str, int]]) -> Column:
    """Weighted choice: value i with probability count_i / total (inverse CDF on exact counts)."""
    total = sum(c for _, c in values)
    cum, acc = [], 0
    for _, c in values:
        acc += c
        cum.append(acc)
    target = F.floor(uniform(key, rid) * F.lit(float(total)))
    idx = F.size(F.filter(F.array(*[F.lit(x) for x in cum]), lambda x: x <= target)) + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v, _ in values]), idx.cast("int"))


def numeric_values(key: str, rid: Column, mean: float, sd: float, lo: float, hi: float) -> Column:
    """Normal(mean, sd) redrawn up to ten times into [lo, hi], else uniform; 4 decimals."""
    sd = 1.0 if not sd else sd
    tries = []
    for i in range(NORMAL_TRIES):
        x = F.lit(mean) + F.lit(sd) * normal(f"{key}:t{i}", rid)
        tries.append(F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), x))
    fallback = F.lit(lo) + uniform(key + ":u", rid) * F.lit(hi - lo)
    return F.round(F.coalesce(*tries, fallback), ROUND_PLACES)


def boolean_values(key: str, rid: Column, share: float) -> Column:
    return uniform(key, rid) < F.lit(float(share))


def date_values(key: str, rid: Column, earliest, latest) -> Column:
    span = (latest - earliest).days
    return F.date_add(F.lit(earliest), rand_int(key, rid, 0, span).cast("int"))


def value_for(profile_row, key: str, rid: Column, force_not_null: bool = False) -> Column:
    """A synthesized cell for one profiled column, before the cast to its type."""
    kind = profile_row["kind"]
    null_rate = 0.0 if force_not_null else float(profile_row["null_rate"] or 0.0)
    top = [(v["value"], int(v["value_count"])) for v in (profile_row["top_values"] or [])]
    if kind == "null_only":
        return F.lit(None)
    if kind == "categorical" and top:
        v = categorical_values(key, rid, top)
    elif kind == "high_cardinality" and top:
        v = pick(key, rid, [x for x, _ in top])
    elif kind == "numeric" and profile_row["min_value"] is not None:
        v = numeric_values(key, rid, profile_row["mean"], profile_row["stddev"], profile_row["min_value"], profile_row["max_value"])
    elif kind == "boolean" and profile_row["true_share"] is not None:
        v = boolean_values(key, rid, profile_row["true_share"])
    elif kind == "date" and profile_row["earliest_day"] is not None:
        v = date_values(key, rid, profile_row["earliest_day"], profile_row["latest_day"])
    else:
        return F.lit(None)
    return _null_gate(key, rid, null_rate, v)


def cast_to(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.round(value).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return F.round(value, data_type.scale).cast(data_type)
    return value.cast(data_type)
