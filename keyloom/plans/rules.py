"""Which rule fills each catalog column: keys, domain lists, name rules, type rules.

The decision is a set of column expressions over the catalog, evaluated by
Spark for every column of every schema.  Generation collects the decided rules
of the one table it builds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.sources.catalog import catalog_key_constraints, latest_columns, spark_type

INT_RANGES = {"int2": (-32768, 32767), "int4": (-2147483648, 2147483647), "int8": (-(1 << 63), (1 << 63) - 1)}

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
IPV4_PATTERN = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?$"
INTERVAL_PATTERN = r"^\s*[0-9]+\s+days?\s*$"


def fits(value: Column, udt_name: Column, max_length: Column, precision: Column, scale: Column) -> Column:
    """Whether a text value can be stored in a column of the given declaration."""
    udt = F.lower(udt_name)
    dec = value.try_cast("decimal(38,18)")
    as_long = value.try_cast("long")
    int_ok = F.lit(False)
    for name, (lo, hi) in INT_RANGES.items():
        int_ok = F.when(udt == name, as_long.isNotNull() & as_long.between(lo, hi)).otherwise(int_ok)
    digits_ok = F.when(precision.isNull(), F.lit(True)).otherwise(
        F.abs(dec) < F.pow(F.lit(10.0), precision - F.coalesce(scale, F.lit(0)))
    )
    typed = (
        F.when(udt.isin(*INT_RANGES), int_ok)
        .when(udt == "numeric", dec.isNotNull() & digits_ok)
        .when(udt.isin("float4", "float8"), value.try_cast("double").isNotNull())
        .when(udt == "bool", value.try_cast("boolean").isNotNull())
        .when(udt == "date", value.try_cast("date").isNotNull())
        .when(udt.isin("timestamp", "timestamptz"), value.try_cast("timestamp").isNotNull())
        .when(udt == "uuid", value.rlike(UUID_PATTERN))
        .when(udt.isin("json", "jsonb"), F.try_parse_json(value).isNotNull())
        .when(udt == "inet", value.rlike(IPV4_PATTERN))
        .when(udt.isin("time", "timetz"), value.rlike(TIME_PATTERN))
        .when(udt == "interval", value.rlike(INTERVAL_PATTERN))
        .when(udt == "bytea", F.lit(True))
        .when(udt.startswith("_"), F.lit(False))
        .otherwise(F.lit(True))
    )
    length_ok = max_length.isNull() | (F.char_length(value) <= max_length)
    return value.isNotNull() & length_ok & F.coalesce(typed, F.lit(False))


def fitting_values(values: Column, udt: Column, max_length: Column, precision: Column, scale: Column) -> Column:
    """The values of a list that fit the column, in list order; NULL when none fit."""
    kept = F.filter(values, lambda v: fits(v, udt, max_length, precision, scale))
    return F.when(F.size(kept) > 0, kept)


def catalog_columns_typed(catalog_columns: DataFrame) -> DataFrame:
    """Latest catalog columns with their engine type."""
    return latest_columns(catalog_columns).select(
        "table_schema",
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("ordinal_position"),
        F.lower("udt_name").alias("udt"),
        spark_type(F.col("udt_name"), F.col("numeric_precision"), F.col("numeric_scale")).alias("spark_type"),
        (F.col("is_nullable") == "YES").alias("nullable"),
        F.col("character_maximum_length").cast("int").alias("max_length"),
        F.col("numeric_precision").cast("int").alias("numeric_precision"),
        F.col("numeric_scale").cast("int").alias("numeric_scale"),
    )


def name_parts(names: DataFrame) -> DataFrame:
    """Every substring of each column name ``_col`` as ``_pat``, and where it lies in the name."""
    size = F.length("_col")
    starts = names.select("_col", F.explode(F.sequence(F.lit(1), size + 1)).alias("_start"))
    parts = starts.select("_col", "_start", F.explode(F.sequence(F.lit(0), size + 1 - F.col("_start"))).alias("_size"))
    at_end = F.col("_start") + F.col("_size") == size + 1
    return parts.select(
        "_col",
        F.col("_col").substr(F.col("_start"), F.col("_size")).alias("_pat"),
        at_end.alias("_at_end"),
        (at_end & (F.col("_start") == 1)).alias("_whole"),
    )


def resolve_domain_rules(catalog_columns: DataFrame, domain_rules: DataFrame, profile: str) -> DataFrame:
    """For every catalog column, the first matching domain rule of ``profile`` and its fitting values.

    Patterns are looked up among the substrings of the distinct column names, so the match is a
    join on equal text however many rules and columns there are.
    """
    cols = catalog_columns_typed(catalog_columns).withColumn("_col", F.lower("column_name")).withColumn(
        "_tab", F.lower("table_name")
    )
    rules = domain_rules.where(F.col("profile") == profile).select(
        F.lower("table_name").alias("_tab"),
        F.lower("pattern").alias("_pat"),
        F.struct("rule_id", "tier", "value_list").alias("_rule"),
    )
    tier = F.col("_rule.tier")
    rank = F.when(tier == "column", 2).when(tier == "suffix", 3).when(tier == "substring", 4)
    applies = F.when(tier == "column", F.col("_whole")).when(tier == "suffix", F.col("_at_end")).otherwise(tier == "substring")
    by_name = (
        name_parts(cols.select("_col").distinct())
        .join(rules, "_pat")
        .where(applies)
        .groupBy("_col")
        .agg(F.min(F.struct(rank.alias("rank"), "_rule")).getField("_rule").alias("_by_name"))
    )
    by_table = (
        rules.where(tier == "table_column").groupBy("_tab", F.col("_pat").alias("_col")).agg(F.min("_rule").alias("_by_table"))
    )
    resolved = cols.join(by_table, ["_tab", "_col"], "left").join(by_name, "_col", "left")
    return resolved.withColumn("_best", F.coalesce("_by_table", "_by_name")).select(
        "table_schema",
        "table_name",
        "column_name",
        F.col("_best.rule_id").alias("rule_id"),
        F.col("_best.tier").alias("tier"),
        fitting_values(
            F.col("_best.value_list"), F.col("udt"), F.col("max_length"), F.col("numeric_precision"), F.col("numeric_scale")
        ).alias("domain_values"),
    )


def _has(name: Column, *parts: str) -> Column:
    cond = F.lit(False)
    for p in parts:
        cond = cond | F.contains(name, F.lit(p))
    return cond


def name_and_type_rule(name: Column, udt: Column, max_length: Column, precision: Column, scale: Column) -> Column:
    """Rule for a column that is neither key nor domain-filled: name rules, then the type."""
    n = F.lower(name)
    is_int = udt.isin("int2", "int4", "int8")
    is_num = udt == "numeric"
    is_float = udt.isin("float4", "float8")
    is_text = udt.isin("varchar", "bpchar", "text")
    is_ts = udt.isin("timestamp", "timestamptz")
    holds_date = (udt == "date") | (is_text & (max_length.isNull() | (max_length >= 10)))
    int_digits = F.when(precision.isNull(), F.lit(38)).otherwise(precision - F.coalesce(scale, F.lit(0)))

    def num_holds(digits: int) -> Column:
        return is_float | is_int | (is_num & (int_digits >= digits))

    has_date = F.contains(n, F.lit("date"))
    rule = (
        F.when(has_date & _has(n, "birth", "dob") & holds_date & ~is_ts, F.lit("birth_date"))
        .when(has_date & _has(n, "expir", "maturity", "end_date") & holds_date & ~is_ts, F.lit("future_date"))
        .when(has_date & holds_date & ~is_ts, F.lit("date"))
        .when(is_ts, F.lit("timestamp"))
        .when(_has(n, "amount", "balance", "bal", "_amt", "price", "value") & (is_num | is_float) & num_holds(3), F.lit("amount"))
        .when(_has(n, "rate", "spread", "percentage", "percent") & (is_num | is_float) & num_holds(1), F.lit("rate"))
        .when(_has(n, "count", "num_", "number_of", "qty", "quantity") & (is_num | is_int) & num_holds(1), F.lit("quantity"))
        .when(_has(n, "period", "tenor", "term", "duration") & (is_num | is_int) & num_holds(1), F.lit("tenor"))
        .when(is_text & (max_length == 1), F.lit("flag"))
        .when(n.isin("m", "s") & (is_num | is_int | is_float) & num_holds(2), F.lit("version_no"))
        .when((n == "curr_no") & (is_num | is_int | is_float) & num_holds(3), F.lit("version_no"))
        .when(udt == "uuid", F.lit("uuid"))
        .when(is_int, F.lit("int"))
        .when(is_num | is_float, F.lit("decimal"))
        .when(udt == "bool", F.lit("bool"))
        .when(udt == "date", F.lit("date"))
        .when(udt.isin("time", "timetz"), F.lit("time"))
        .when(udt.isin("json", "jsonb"), F.lit("json"))
        .when(udt == "text", F.lit("text"))
        .when(udt.isin("varchar", "bpchar"), F.lit("varchar"))
        .when(udt == "bytea", F.lit("bytes"))
        .when(udt == "inet", F.lit("ipv4"))
        .when(udt == "interval", F.lit("interval"))
        .when(udt.startswith("_"), F.lit("array_refused"))
        .otherwise(F.lit("fallback"))
    )
    return rule


NAME_RULES = ("birth_date", "future_date", "date", "timestamp", "amount", "rate", "quantity", "tenor", "flag", "version_no")
TYPE_RULES = ("uuid", "int", "decimal", "bool", "time", "json", "text", "varchar", "bytes", "ipv4", "interval", "array_refused", "fallback")


def key_roles(catalog_keys: DataFrame, deferred: DataFrame) -> DataFrame:
    """Per key column: whether it is in a primary key, a foreign key, a deferred foreign key."""
    cons = catalog_key_constraints(catalog_keys).where(F.col("constraint_type").isin("PRIMARY KEY", "FOREIGN KEY"))
    flagged = cons.join(
        deferred.select("table_schema", "table_name", "constraint_name", F.lit(True).alias("_deferred")),
        ["table_schema", "table_name", "constraint_name"],
        "left",
    )
    exploded = flagged.select(
        "table_schema",
        "table_name",
        F.explode("key_columns").alias("column_name"),
        "constraint_type",
        F.coalesce("_deferred", F.lit(False)).alias("_deferred"),
    )
    return exploded.groupBy("table_schema", "table_name", "column_name").agg(
        F.max(F.col("constraint_type") == "PRIMARY KEY").alias("is_pk"),
        F.max((F.col("constraint_type") == "FOREIGN KEY") & ~F.col("_deferred")).alias("is_fk"),
        F.max((F.col("constraint_type") == "FOREIGN KEY") & F.col("_deferred")).alias("is_deferred_fk"),
    )


def resolve_value_rules(
    catalog_columns: DataFrame, catalog_keys: DataFrame, domain_rules: DataFrame, deferred: DataFrame, profile: str
) -> DataFrame:
    """Every catalog column with the rule that fills it and, for domain columns, the values."""
    cols = catalog_columns_typed(catalog_columns)
    key = ["table_schema", "table_name", "column_name"]
    domain = resolve_domain_rules(catalog_columns, domain_rules, profile).select(*key, "domain_values")
    roles = key_roles(catalog_keys, deferred)
    joined = cols.join(roles, key, "left").join(domain, key, "left")
    rule = (
        F.when(F.coalesce("is_deferred_fk", F.lit(False)), F.lit("deferred_fk"))
        .when(F.coalesce("is_fk", F.lit(False)), F.lit("fk"))
        .when(F.coalesce("is_pk", F.lit(False)), F.lit("pk"))
        .when(F.col("domain_values").isNotNull(), F.lit("domain"))
        .otherwise(
            name_and_type_rule(
                F.col("column_name"), F.col("udt"), F.col("max_length"), F.col("numeric_precision"), F.col("numeric_scale")
            )
        )
    )
    return joined.select(
        *key,
        "ordinal_position",
        "udt",
        "spark_type",
        "nullable",
        "max_length",
        "numeric_precision",
        "numeric_scale",
        rule.alias("rule"),
        "domain_values",
    )


def scenario_value_lists(
    scenario_rules: DataFrame, catalog_columns: DataFrame, scenario: str, schema: str
) -> DataFrame:
    """Value lists a scenario imposes on the columns of ``schema``."""
    from keyloom.plans.scenarios import scenario_rules_of

    rules = scenario_rules_of(scenario_rules, scenario).where(F.col("kind") == "values")
    cols = catalog_columns_typed(catalog_columns).where(F.col("table_schema") == schema)
    joined = rules.select(
        F.lower("table_name").alias("_t"), F.lower("column_name").alias("_c"), F.col("domain").alias("profile"), "value_list"
    ).join(cols, (F.col("_t") == F.lower(cols.table_name)) & (F.col("_c") == F.lower(cols.column_name)))
    return joined.select(
        cols.table_name,
        cols.column_name,
        "profile",
        fitting_values(
            F.col("value_list"), F.col("udt"), F.col("max_length"), F.col("numeric_precision"), F.col("numeric_scale")
        ).alias("domain_values"),
    )
