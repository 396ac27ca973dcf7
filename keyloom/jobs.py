"""Ready-made jobs over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name: the catalog exports
(``catalog_columns``, ``catalog_keys``), the sizing and value rules
(``volume_rules``, ``live_counts``, ``domain_rules``, ``scenario_rules``) and the
bank extracts (``bank_customer``, ``bank_account``, ``stmt_entry``).  Job
parameters default to the values below; sizes of generated tables follow the
stored tables so that the work grows with the data.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from keyloom.functions.draws import pick
from keyloom.operators import checks, profile
from keyloom.operators import generate as gen
from keyloom.plans import drift, graph, rules, scenarios, volumes
from keyloom.plans.spec import load_schema_spec
from keyloom.config import run_dir
from keyloom.operators import audit, runs, synthesize
from keyloom.sources import catalog, csv, jdbc, scan
from keyloom.sources.tables import load, with_position
from keyloom.streaming import feeds

log = logging.getLogger(__name__)

SEED = 42
AS_OF = dt.date(2026, 12, 31)
PROFILE = "retail_banking"
TENANT_SCHEMA = "tenant_000000"
BANK_SCHEMA = "core_ledger"
SCENARIO = "quarter_end_peak"
NULL_PROBABILITY = 0.05


def _cat(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "catalog_columns"), load(spark, data_dir, "catalog_keys")


def _latest_of(spark: SparkSession, data_dir: str, schema: str) -> tuple[DataFrame, DataFrame]:
    cc, ck = _cat(spark, data_dir)
    return (
        catalog.latest_of_schema(cc, schema, catalog.COLUMN_COPY_KEY),
        catalog.latest_of_schema(ck, schema, catalog.KEY_COPY_KEY),
    )


def read_catalog_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.read_catalog_schema(load(spark, data_dir, "catalog_columns"))


def catalog_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_key_constraints(load(spark, data_dir, "catalog_keys"))


def deferred_fk_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.deferred_fk_columns(*_cat(spark, data_dir))


def generation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.generation_levels(*_cat(spark, data_dir))


def key_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.key_chain_roots(load(spark, data_dir, "catalog_keys"))


def derive_table_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.derive_table_seeds(graph.schema_graph(*_cat(spark, data_dir)), TENANT_SCHEMA, SEED)


def preflight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cc, ck = _cat(spark, data_dir)
    return graph.preflight_report(cc, ck, load(spark, data_dir, "volume_rules"))


def resolve_domain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.resolve_domain_rules(load(spark, data_dir, "catalog_columns"), load(spark, data_dir, "domain_rules"), PROFILE)


def domain_values(
    spark: SparkSession, data_dir: str, domain_profile: str = PROFILE, n: int | None = None, seed: int = SEED
) -> DataFrame:
    """Account states drawn from the list that the domain rules give for them, each entry equally likely."""
    n = _count(spark, data_dir, "bank_account") if n is None else n
    exports = catalog.one_schema(load(spark, data_dir, "catalog_columns"), BANK_SCHEMA)
    resolved = rules.resolve_domain_rules(exports, load(spark, data_dir, "domain_rules"), domain_profile)
    found = resolved.where("table_name = 'bank_account' and column_name = 'account_status'").first()
    values = found["domain_values"] if found else None
    if not values:
        return spark.createDataFrame([], "row_id bigint, value string")
    ids = spark.range(1, n + 1, 1, gen.partitions_for(spark, n)).withColumnRenamed("id", "row_id")
    return ids.select("row_id", pick(f"{seed}:bank_account:account_status:domain", F.col("row_id"), values).alias("value"))


def resolve_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    cc, ck = _cat(spark, data_dir)
    deferred = graph.deferred_fk_columns(cc, ck)
    return rules.resolve_value_rules(cc, ck, load(spark, data_dir, "domain_rules"), deferred, PROFILE).select(
        "table_schema", "table_name", "column_name", "rule"
    )


def plan_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return volumes.plan_by_ratio(graph.schema_graph(*_cat(spark, data_dir)), load(spark, data_dir, "volume_rules"))


def plan_by_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return volumes.plan_by_live_counts(
        graph.schema_graph(*_cat(spark, data_dir)), load(spark, data_dir, "volume_rules"), load(spark, data_dir, "live_counts")
    )


def plan_by_name_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return volumes.plan_by_name_ratio(graph.schema_graph(*_cat(spark, data_dir)))


def scenario_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = plan_by_ratio(spark, data_dir).where(F.col("table_schema") == TENANT_SCHEMA)
    return scenarios.scenario_volumes(plan, load(spark, data_dir, "scenario_rules"), SCENARIO)


def scenario_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.scenario_value_lists(
        load(spark, data_dir, "scenario_rules"), load(spark, data_dir, "catalog_columns"), SCENARIO, TENANT_SCHEMA
    )


def scenario_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.scenario_date_window(load(spark, data_dir, "scenario_rules"), AS_OF)


def _count(spark: SparkSession, data_dir: str, name: str) -> int:
    return load(spark, data_dir, name).count()


def bank_generator(spark: SparkSession, data_dir: str, n: int, m: int, seed: int = SEED) -> gen.Generator:
    """Generator of ``core_ledger`` with ``n`` accounts and ``m`` customers."""
    cc, ck = _cat(spark, data_dir)
    spec = load_schema_spec(cc, ck, load(spark, data_dir, "domain_rules"), BANK_SCHEMA, PROFILE)
    sizes = {"bank_account": n, "bank_customer": m, "stmt_entry": n}
    return gen.Generator(spark, spec, sizes, gen.Settings(seed=seed, as_of=AS_OF, null_probability=NULL_PROBABILITY))


def generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _count(spark, data_dir, "bank_account")
    m = _count(spark, data_dir, "bank_customer")
    return bank_generator(spark, data_dir, n, m).frame("bank_account")


def generate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _count(spark, data_dir, "bank_account")
    m = _count(spark, data_dir, "bank_customer")
    lo, hi = n // 4 + 1, (3 * n) // 4 + 1
    return bank_generator(spark, data_dir, n, m).frame("bank_account", lo, hi)


def tenant_generator(spark: SparkSession, data_dir: str, schema: str = TENANT_SCHEMA) -> gen.Generator:
    """Generator for single columns of a schema, whose tables have no planned sizes."""
    cc, ck = _cat(spark, data_dir)
    spec = load_schema_spec(cc, ck, load(spark, data_dir, "domain_rules"), schema, PROFILE)
    return gen.Generator(spark, spec, {}, gen.Settings(seed=SEED, as_of=AS_OF, null_probability=NULL_PROBABILITY))


def name_rule_values(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _count(spark, data_dir, "bank_account")
    return gen.rule_values_frame(tenant_generator(spark, data_dir), rules.NAME_RULES, n)


def type_rule_values(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _count(spark, data_dir, "bank_account")

    def refused(table: str, column: str) -> None:
        log.warning("array column %s.%s is not generated", table, column)

    return gen.rule_values_frame(tenant_generator(spark, data_dir), rules.TYPE_RULES, n, refused)


def _bank(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from keyloom.sources.tables import load_bank

    return load_bank(spark, data_dir)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_row_counts(_bank(spark, data_dir), load(spark, data_dir, "live_counts"), BANK_SCHEMA)


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_null_rates(_bank(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_profile(_bank(spark, data_dir))


def numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_quartiles(_bank(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quartiles(_bank(spark, data_dir))


def boolean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _bank(spark, data_dir)
    return profile.boolean_share({t: tables[t] for t in ("bank_customer", "bank_account")})


def date_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_range_profile(_bank(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.categorical_profile(_bank(spark, data_dir))


def declared_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.declared_columns(load(spark, data_dir, "catalog_columns"), BANK_SCHEMA).select(
        "table_name", "column_name", F.col("character_maximum_length").alias("max_length")
    )


def high_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.high_cardinality_profile(_bank(spark, data_dir), declared_lengths(spark, data_dir))


def _key_columns(spark: SparkSession, data_dir: str) -> list[tuple[str, str, str]]:
    out = []
    for c in checks.declared_keys(load(spark, data_dir, "catalog_keys"), BANK_SCHEMA):
        role = {"PRIMARY KEY": "primary", "FOREIGN KEY": "foreign"}.get(c["constraint_type"])
        if role:
            out.extend((c["table_name"], col, role) for col in c["key_columns"])
    return sorted(set(out))


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.key_counts(_bank(spark, data_dir), _key_columns(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(_bank(spark, data_dir))


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    sample, _ = profile.profile_sample(load(spark, data_dir, "stmt_entry"), SEED, "stmt_entry")
    return sample


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_keys(_bank(spark, data_dir), checks.declared_keys(load(spark, data_dir, "catalog_keys"), BANK_SCHEMA))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_bank(spark, data_dir), checks.declared_keys(load(spark, data_dir, "catalog_keys"), BANK_SCHEMA))


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_column_constraints(
        _bank(spark, data_dir), checks.declared_columns(load(spark, data_dir, "catalog_columns"), BANK_SCHEMA)
    )


def csv_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.csv_encode(load(spark, data_dir, "bank_account"))


def export_bank_csv(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, tuple[str, int]]:
    """Write each bank table as one headed CSV file under ``out_dir``; returns file paths and data rows."""
    paths = {}
    for name, df in _bank(spark, data_dir).items():
        target = f"{out_dir}/{name}.csv"
        paths[name] = target, csv.export_table(df, f"{out_dir}/_parts/{name}", target)
    csv.remove_own(spark, f"{out_dir}/_parts")
    return paths


def csv_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = run_dir(spark, "csv")
    paths = export_bank_csv(spark, data_dir, out_dir)
    rows = []
    for name, (path, data_rows) in paths.items():
        head, _ = csv.header_of(spark, path)
        rows.append((name, data_rows, head))
    return spark.createDataFrame(rows, "table_name string, data_rows bigint, header string")


def compact_csv_chunks(spark: SparkSession, data_dir: str, chunks: int = 4) -> DataFrame:
    """Write stmt_entry as ``chunks`` headed chunk files of contiguous rows, then merge them."""
    out_dir = run_dir(spark, "chunks")
    df = with_position(load(spark, data_dir, "stmt_entry"))
    total = df.count()
    per = -(-total // chunks)
    paths = []
    for i in range(chunks):
        part = df.where((F.col("_pos") >= i * per) & (F.col("_pos") < (i + 1) * per)).orderBy("_pos").drop("_pos")
        target = f"{out_dir}/chunk_{i:05d}.csv"
        csv.export_table(part, f"{out_dir}/_parts/{i}", target)
        paths.append(target)
    merged = f"{out_dir}/stmt_entry.csv"
    data_rows = csv.merge_chunk_files(spark, paths, f"{out_dir}/_parts/merged", merged)
    head, header_lines = csv.header_of(spark, merged)
    return spark.createDataFrame(
        [("stmt_entry", data_rows, chunks, header_lines)], "table_name string, data_rows bigint, chunks int, header_lines int"
    )


def dataset_audit(spark: SparkSession, data_dir: str, audit_table: str | None = None) -> DataFrame:
    """Write the bank tables to a new folder and append what was written to ``audit_table``, which
    collects the reports of all runs that name it."""
    out_dir = run_dir(spark, "audit")
    return audit.write_with_audit(spark, _bank(spark, data_dir), out_dir, audit_table or f"{out_dir}/_audit")


def _declared_types(spark: SparkSession, data_dir: str) -> dict[str, list[tuple[str, str]]]:
    rows = (
        catalog.read_catalog_schema(load(spark, data_dir, "catalog_columns"))
        .where(F.col("table_schema") == BANK_SCHEMA)
        .orderBy("table_name", "ordinal_position")
        .collect()
    )
    out: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        out.setdefault(r["table_name"], []).append((r["column_name"], r["spark_type"]))
    return out


def scan_with_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    declared = _declared_types(spark, data_dir)
    tables = _bank(spark, data_dir)
    parts = [scan.scan_report(t, tables[t], cols) for t, cols in declared.items() if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _synth_column(spark: SparkSession, data_dir: str, table: str, column: str, seed: int = SEED) -> DataFrame:
    """Values for one column drawn from the profile of the stored column, as many as it has rows."""
    source = load(spark, data_dir, table).select(column)
    prof = synthesize.column_profiles(source, table).collect()[0]
    n = prof["sampled_rows"]
    rid = F.col("row_id")
    value = synthesize.value_for(prof, f"{seed}:{table}:{column}:synth", rid)
    dtype = source.schema[column].dataType
    if prof["kind"] in ("categorical", "high_cardinality"):
        value = value.cast("string")
    elif prof["kind"] == "numeric":
        value = value.cast("double")
    else:
        value = value.cast(dtype if prof["kind"] != "date" else T.DateType())
    return spark.range(1, n + 1, 1, gen.partitions_for(spark, n)).withColumnRenamed("id", "row_id").select("row_id", value.alias("value"))


def synth_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synth_column(spark, data_dir, "stmt_entry", "txn_code")


def synth_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synth_column(spark, data_dir, "stmt_entry", "narrative")


def synth_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synth_column(spark, data_dir, "bank_account", "interest_rate")


def synth_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synth_column(spark, data_dir, "bank_account", "is_joint")


def synth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synth_column(spark, data_dir, "bank_account", "open_date")


def learn_profiles(
    spark: SparkSession, tables: dict[str, DataFrame], store: str, seed: int = SEED, sampled: bool = True,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Profile the columns of each table, or of its sample by the size rule, and store the profiles.

    ``lengths`` (table_name, column_name, max_length) adds the declared length of each column.

    Each table's profile is written on its own, so a table that cannot be read is logged and
    skipped while the others are kept.
    """
    written = []
    for name, df in tables.items():
        try:
            rows = profile.profile_sample(df, seed, name)[0] if sampled else df
            found = synthesize.column_profiles(rows, name, by_column=not sampled).where(F.col("sampled_rows") > 0)
            if lengths is not None:
                found = found.join(lengths, ["table_name", "column_name"], "left")
            found.write.parquet(f"{store}/{name}")
            written.append(f"{store}/{name}")
        except Exception:
            log.exception("profiling %s failed; skipped", name)
    if not written:
        raise RuntimeError(f"none of the tables {sorted(tables)} could be profiled")
    return spark.read.parquet(*written)


def learn_distributions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Profiles of all bank columns from samples, kept with their values as a table in ``store``."""
    store = run_dir(spark, "profile") if store is None else store
    stored = learn_profiles(spark, _bank(spark, data_dir), store, lengths=declared_lengths(spark, data_dir))
    return stored.select("table_name", "column_name", "kind", "sampled_rows", "null_rate", "distinct_values")


def _not_null_columns(spark: SparkSession, data_dir: str, table: str) -> set[str]:
    rows = checks.declared_columns(load(spark, data_dir, "catalog_columns"), BANK_SCHEMA).where(
        (F.col("table_name") == table) & (F.col("is_nullable") == "NO")
    ).select("column_name").collect()
    return {r[0] for r in rows}


def synthesize_accounts(spark: SparkSession, data_dir: str, n: int, seed: int = SEED) -> DataFrame:
    """Accounts like the stored ones: profile, store the profile, generate from the stored profile."""
    accounts = load(spark, data_dir, "bank_account")
    store = run_dir(spark, "synth-profile")
    stored = learn_profiles(spark, {"bank_account": accounts}, store, seed, sampled=False)
    prof = {r["column_name"]: r for r in stored.collect()}
    not_null = _not_null_columns(spark, data_dir, "bank_account")
    numbered, total = gen.number_keys(load(spark, data_dir, "bank_customer"), "customer_id")
    owners = gen.attach_keys(spark, numbered, total, n, f"{seed}:bank_account:customer_id:attach").withColumnRenamed(
        "key", "customer_id"
    )
    rid = F.col("row_id")
    cols = []
    for f in accounts.schema.fields:
        if f.name == "account_id":
            cols.append(rid.cast(f.dataType).alias(f.name))
        elif f.name == "customer_id":
            cols.append(F.col("customer_id"))
        else:
            v = synthesize.value_for(prof[f.name], f"{seed}:bank_account:{f.name}:synth", rid, f.name in not_null)
            cols.append(synthesize.cast_to(v, f.dataType).alias(f.name))
    return owners.select(*cols)


def synthesize_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthesize_accounts(spark, data_dir, _count(spark, data_dir, "bank_account"))


def _shares(top: Column, total: Column) -> Column:
    return F.map_from_entries(
        F.transform(top, lambda x: F.struct(x["value"], x["value_count"].cast("double") / total.cast("double")))
    )


def profile_roundtrip_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    source = load(spark, data_dir, "bank_account")
    copy = synthesize_accounts(spark, data_dir, source.count())
    src = synthesize.column_profiles(source, "bank_account").alias("s")
    cpy = synthesize.column_profiles(copy, "bank_account").alias("c")
    joined = src.join(cpy, "column_name").where(~F.col("column_name").isin("account_id", "customer_id"))
    s_map = _shares(F.col("s.top_values"), F.col("s.non_null"))
    c_map = _shares(F.col("c.top_values"), F.col("c.non_null"))
    values = F.array_union(F.map_keys(s_map), F.map_keys(c_map))
    categorical = F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, v: acc + F.abs(F.coalesce(F.element_at(s_map, v), F.lit(0.0)) - F.coalesce(F.element_at(c_map, v), F.lit(0.0))),
    ) / F.lit(2.0)
    span = F.col("s.max_value") - F.col("s.min_value")
    numeric = F.when(span > 0, F.abs(F.col("s.mean") - F.col("c.mean")) / span).otherwise(F.lit(0.0))
    boolean = F.abs(F.col("s.true_share") - F.col("c.true_share"))
    days = F.datediff(F.col("s.latest_day"), F.col("s.earliest_day"))
    date = F.when(days > 0, F.abs(F.col("s.mean_day") - F.col("c.mean_day")) / days).otherwise(F.lit(0.0))
    kind = F.col("s.kind")
    distance = (
        F.when(kind.isin("categorical", "high_cardinality"), categorical)
        .when(kind == "numeric", numeric)
        .when(kind == "boolean", boolean)
        .when(kind == "date", date)
        .otherwise(F.lit(0.0))
    )
    return joined.select(
        "column_name",
        kind.alias("kind"),
        F.col("s.null_rate").alias("source_null_rate"),
        F.col("c.null_rate").alias("copy_null_rate"),
        F.round(distance, 6).alias("distance"),
    )


def _tenant_spec(spark: SparkSession, data_dir: str, schema: str = TENANT_SCHEMA):
    cc, ck = _cat(spark, data_dir)
    return load_schema_spec(cc, ck, load(spark, data_dir, "domain_rules"), schema, PROFILE)


def _single_key_tables(spec, predicate) -> list[str]:
    out = []
    for t in spec.order():
        if len(t.primary_key) == 1:
            c = t.column(t.primary_key[0])
            if predicate(t, c):
                out.append(t.name)
    return out


def _keys_query(spark: SparkSession, data_dir: str, predicate, schema: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Keys of qualifying tables for row ids 1..n, by default as many as the stored accounts.

    Fails before anything is generated if a table's key cannot tell n rows apart.
    """
    n = _count(spark, data_dir, "bank_account") if n is None else n
    spec = _tenant_spec(spark, data_dir, schema)
    tables = _single_key_tables(spec, predicate)
    g = gen.Generator(spark, spec, {t: n for t in tables}, gen.Settings(seed=seed, as_of=AS_OF))
    frames = gen.key_frame(g, tables, n)
    if not frames:
        return spark.createDataFrame([], "table_name string, row_id bigint, key_value string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _no_fk(t, c) -> bool:
    return t.fk_for(c.name, include_deferred=True) is None and not any(c.name in fk.columns for fk in t.foreign_keys)


def pk_sequence_keys(spark: SparkSession, data_dir: str, schema: str = BANK_SCHEMA, n: int | None = None) -> DataFrame:
    return _keys_query(spark, data_dir, lambda t, c: c.udt in ("int2", "int4", "int8") and _no_fk(t, c), schema, n).select(
        "table_name", "row_id", F.col("key_value").cast("bigint")
    )


def pk_prefixed_keys(spark: SparkSession, data_dir: str, schema: str = BANK_SCHEMA, n: int | None = None) -> DataFrame:
    return _keys_query(spark, data_dir, lambda t, c: c.udt in ("varchar", "bpchar", "text") and _no_fk(t, c), schema, n)


def pk_uuid_keys(spark: SparkSession, data_dir: str, schema: str = TENANT_SCHEMA, n: int | None = None) -> DataFrame:
    return _keys_query(spark, data_dir, lambda t, c: c.udt == "uuid", schema, n)


def one_to_one_child_keys(spark: SparkSession, data_dir: str, n: int | None = None, m: int | None = None) -> DataFrame:
    """n children keyed wholly by a foreign key to m integer-keyed parents take parent i for row i."""
    m = _count(spark, data_dir, "bank_account") if m is None else m
    n = m if n is None else n
    spec = _tenant_spec(spark, data_dir)

    def qualifies(t, c) -> bool:
        fk = t.fk_for(c.name)
        if fk is None or fk.ref_table not in spec.tables:
            return False
        parent = spec.tables[fk.ref_table]
        return len(parent.primary_key) == 1 and parent.column(parent.primary_key[0]).udt in ("int2", "int4", "int8") and _no_fk(
            parent, parent.column(parent.primary_key[0])
        )

    tables = _single_key_tables(spec, qualifies)
    if n > m:
        raise gen.GenerationError(f"{n} children need {n} parents but there are {m}")
    parents = {fk.ref_table for t in tables for fk in spec.tables[t].foreign_keys if fk.ref_table in spec.tables}
    sizes = {t: m for t in parents} | {t: n for t in tables}
    g = gen.Generator(spark, spec, sizes, gen.Settings(seed=SEED, as_of=AS_OF))
    frames = gen.key_frame(g, tables, n)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "row_id", F.col("key_value").cast("bigint"))


def fk_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement entries drawing their account among m generated accounts, without a join."""
    m = _count(spark, data_dir, "bank_account")
    n = _count(spark, data_dir, "stmt_entry")
    g = bank_generator(spark, data_dir, m, _count(spark, data_dir, "bank_customer"))
    g.sizes["stmt_entry"] = n
    t = g.spec.tables["stmt_entry"]
    rid = F.col(gen.ROW_ID)
    return spark.range(1, n + 1, 1, gen.partitions_for(spark, n)).withColumnRenamed("id", gen.ROW_ID).select(
        rid.alias("row_id"), g.cell(t, t.column("account_id"), rid).alias("account_id")
    )


def fk_attach(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Child rows, as many as stored entries, drawing keys of the stored accounts."""
    n = _count(spark, data_dir, "stmt_entry")
    numbered, total = gen.number_keys(load(spark, data_dir, "bank_account"), "account_id")
    return gen.attach_keys(spark, numbered, total, n, f"{seed}:stmt_entry:account_id:attach").select(
        "row_id", F.col("key").alias("account_id")
    )


def link_table_keys(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Keys of a table that says who may use which account: n different pairs of stored keys."""
    customers = load(spark, data_dir, "bank_customer").select("customer_id")
    accounts = load(spark, data_dir, "bank_account").select("account_id")
    n = accounts.count() if n is None else n
    return gen.link_keys(spark, customers, accounts, n, f"{seed}:account_user")


def inject_nulls(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    entries = load(spark, data_dir, "stmt_entry")
    decl = checks.declared_columns(load(spark, data_dir, "catalog_columns"), BANK_SCHEMA).where(
        (F.col("table_name") == "stmt_entry") & (F.col("is_nullable") == "YES")
    ).select("column_name").collect()
    keys = {c for k in checks.declared_keys(load(spark, data_dir, "catalog_keys"), BANK_SCHEMA)
            if k["table_name"] == "stmt_entry" for c in k["key_columns"]}
    cols = [r[0] for r in decl if r[0] not in keys and r[0] in entries.columns]
    return gen.inject_nulls(entries, cols, NULL_PROBABILITY, f"{seed}:stmt_entry:inject", profile.stored_row_key(entries))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.catalog_drift(*_cat(spark, data_dir))


def _planned_sizes(spark: SparkSession, data_dir: str, schema: str) -> dict[str, int]:
    cc, ck = _latest_of(spark, data_dir, schema)
    plan = volumes.plan_by_ratio(graph.schema_graph(cc, ck), load(spark, data_dir, "volume_rules")).collect()
    return {r["table_name"]: int(r["planned_rows"]) for r in plan}


def dataset_generator(spark: SparkSession, data_dir: str, schema: str = BANK_SCHEMA, **settings) -> gen.Generator:
    spec = _tenant_spec(spark, data_dir, schema)
    sizes = _planned_sizes(spark, data_dir, schema)
    return gen.Generator(spark, spec, sizes, gen.Settings(seed=SEED, as_of=AS_OF, null_probability=NULL_PROBABILITY, **settings))


def generate_dataset(spark: SparkSession, data_dir: str, schema: str = BANK_SCHEMA) -> DataFrame:
    g = dataset_generator(spark, data_dir, schema)
    return gen.dataset_report(g, gen.generate_tables(g))


def fill_deferred_fks(
    spark: SparkSession, data_dir: str, fill_all: bool = False, schema: str = BANK_SCHEMA
) -> DataFrame:
    g = dataset_generator(spark, data_dir, schema, fill_all_deferred=fill_all)
    return runs.deferred_report(g, gen.generate_tables(g))


def reproduce_seeded_run(spark: SparkSession, data_dir: str, global_seed: int = SEED, schema: str = BANK_SCHEMA) -> DataFrame:
    """Run a schema from derived table seeds, save the seed profile, regenerate from it and compare."""
    cc, ck = _latest_of(spark, data_dir, schema)
    seeds = {r["table_name"]: int(r["table_seed"]) for r in graph.derive_table_seeds(graph.schema_graph(cc, ck), schema, global_seed).collect()}
    counts = _planned_sizes(spark, data_dir, schema)
    spec = _tenant_spec(spark, data_dir, schema)
    first = gen.Generator(spark, spec, counts, gen.Settings(seed=global_seed, as_of=AS_OF, table_seeds=seeds))
    earlier = runs.table_fingerprints(gen.generate_tables(first))
    profile_path = f"{run_dir(spark, 'seeds')}/profile"
    runs.save_seed_profile(spark, profile_path, global_seed, seeds, counts)
    saved = runs.load_seed_profile(spark, profile_path)
    again = gen.Generator(
        spark, spec, {k: int(v) for k, v in saved["row_counts"].items()},
        gen.Settings(seed=int(saved["global_seed"]), as_of=AS_OF, table_seeds={k: int(v) for k, v in saved["table_seeds"].items()}),
    )
    now = runs.table_fingerprints(gen.generate_tables(again))
    rows = [
        (t, seeds.get(t), counts[t], now.get(t, (0, 0))[1], now.get(t) == earlier.get(t) and now.get(t, (0, 0))[0] == counts[t])
        for t in sorted(counts)
        if counts[t] > 0
    ]
    return spark.createDataFrame(rows, "table_name string, table_seed bigint, row_count bigint, row_hash_sum bigint, matches boolean")


def generate_and_load_dataset(
    spark: SparkSession, data_dir: str, dry_run: bool = False, schema: str = BANK_SCHEMA
) -> DataFrame:
    g = dataset_generator(spark, data_dir, schema)
    database = None if dry_run else jdbc.new_database(spark, "loaded")
    rows, failed = runs.generate_write_load(g, run_dir(spark, "dataset"), database, dry_run)
    if failed is not None:
        raise RuntimeError(f"loading {failed} failed")
    return spark.createDataFrame(
        [(r.table_name, r.load_order, r.planned_rows, r.rows_written, r.rows_loaded, r.deferred_fks) for r in rows],
        "table_name string, load_order int, planned_rows bigint, rows_written bigint, rows_loaded bigint, deferred_fks int",
    )


def scenario_run(
    spark: SparkSession, data_dir: str, scenario: str = SCENARIO, schema: str = BANK_SCHEMA, out_dir: str | None = None
) -> DataFrame:
    """One named scenario over a schema, from catalog drift to a loaded dataset and a manifest.

    Everything is written to ``out_dir``, a new folder. A plan that a table's key cannot hold is an
    error before any row is generated, and the manifest names the table.
    """
    started = time.time()
    out_dir = run_dir(spark, "scenario") if out_dir is None else out_dir
    cc, ck = (catalog.one_schema(exports, schema) for exports in _cat(spark, data_dir))
    rules_df = load(spark, data_dir, "scenario_rules")
    scenarios.scenario_rules_of(rules_df, scenario)
    drift.catalog_drift(cc, ck).write.mode("overwrite").parquet(f"{out_dir}/catalog_changes")
    g_all = graph.schema_graph(cc, ck)
    live = volumes.plan_by_live_counts(g_all, load(spark, data_dir, "volume_rules"), load(spark, data_dir, "live_counts"))
    sized = scenarios.scenario_volumes(live.select("table_schema", "table_name", "planned_rows"), rules_df, scenario)
    plan = live.select("table_name", "volume_source").join(sized, "table_name").select(
        "table_name", "planned_rows", F.when(F.col("changed"), F.lit("scenario")).otherwise(F.col("volume_source")).alias("volume_source")
    ).collect()
    lists = rules.scenario_value_lists(rules_df, cc, scenario, schema).collect()
    profile_name = lists[0]["profile"] if lists else rules_df.where(F.col("scenario") == scenario).first()["domain"]
    overrides = {(r["table_name"], r["column_name"]): list(r["domain_values"]) for r in lists if r["domain_values"]}
    spec = load_schema_spec(cc, ck, load(spark, data_dir, "domain_rules"), schema, profile_name, overrides)
    window = scenarios.date_window(rules_df, scenario, AS_OF)
    sizes = {r["table_name"]: int(r["planned_rows"]) for r in plan}
    source = {r["table_name"]: r["volume_source"] for r in plan}
    settings = gen.Settings(seed=SEED, as_of=AS_OF, null_probability=NULL_PROBABILITY, window=window)
    try:
        g = gen.Generator(spark, spec, sizes, settings)
    except gen.GenerationError as error:
        runs.write_manifest(spark, f"{out_dir}/manifest", started, [], source, str(error))
        raise
    rows, failed = runs.generate_write_load(g, f"{out_dir}/files", jdbc.new_database(spark, "loaded"))
    runs.write_manifest(spark, f"{out_dir}/manifest", started, rows, source, failed and f"loading {failed} failed")
    status = "SUCCESS" if failed is None else "FAILED"
    return spark.createDataFrame(
        [(r.table_name, r.planned_rows, r.rows_loaded, source.get(r.table_name), status) for r in rows],
        "table_name string, planned_rows bigint, rows_written bigint, volume_source string, status string",
    )


def parallel_generate_csv(spark: SparkSession, data_dir: str, slice_rows: int = 10_000, table: str = "stmt_entry") -> DataFrame:
    """Generate a table in slices of about ``slice_rows`` ids, one task per slice, merged into one CSV."""
    n = _count(spark, data_dir, table)
    g = bank_generator(spark, data_dir, _count(spark, data_dir, "bank_account"), _count(spark, data_dir, "bank_customer"))
    g.sizes[table] = n
    out_dir = run_dir(spark, "slices")
    slices = -(-n // slice_rows)
    target = f"{out_dir}/{table}.csv"
    csv.export_table(g.frame(table, slices=slices), f"{out_dir}/_parts", target)
    spec_table = g.spec.tables[table]
    written = csv.read_declared_csv(spark, f"{out_dir}/_parts/rows", [(c.name, c.spark_type) for c in spec_table.columns])
    key_pool, pool_size = gen.number_keys(written, spec_table.primary_key[0])
    key_pool.write.mode("overwrite").parquet(f"{out_dir}/{table}_keys")
    head, _ = csv.header_of(spark, target)
    return spark.createDataFrame(
        [(table, written.count(), slices, head)], "table_name string, rows_written bigint, chunks bigint, header string"
    )


def validate_before_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check keys, foreign keys and column limits, then load only clean tables, parents first."""
    tables = _bank(spark, data_dir)
    cons = checks.declared_keys(load(spark, data_dir, "catalog_keys"), BANK_SCHEMA)
    pk = {r["table_name"]: r["v"] for r in checks.check_primary_keys(tables, cons).groupBy("table_name").agg(F.sum("rows").alias("v")).collect()}
    fk = {r["table_name"]: r["v"] for r in checks.check_foreign_keys(tables, cons).groupBy("table_name").agg(F.sum("rows").alias("v")).collect()}
    col = {
        r["table_name"]: r["v"]
        for r in checks.check_column_constraints(tables, checks.declared_columns(load(spark, data_dir, "catalog_columns"), BANK_SCHEMA))
        .groupBy("table_name")
        .agg(F.sum(F.col("not_null_violations") + F.col("length_violations") + F.col("precision_violations")).alias("v"))
        .collect()
    }
    spec = load_schema_spec(*_cat(spark, data_dir), load(spark, data_dir, "domain_rules"), BANK_SCHEMA, PROFILE)
    database = jdbc.new_database(spark, "validated")
    loaded: dict[str, bool] = {}
    rows = []
    for t in spec.order():
        if t.name not in tables:
            continue
        parents = {f.ref_table for f in t.foreign_keys if f.known and f.ref_table != t.name}
        clean = not (pk.get(t.name) or fk.get(t.name) or col.get(t.name))
        ok = clean and all(loaded.get(p, False) for p in parents)
        if ok:
            runs.create_tables(spark, database, spec, [t.name])
            jdbc.append_table(tables[t.name], database, t.name)
        loaded[t.name] = ok
        rows.append((t.name, int(pk.get(t.name) or 0), int(fk.get(t.name) or 0), int(col.get(t.name) or 0), ok))
    return spark.createDataFrame(
        rows, "table_name string, key_violations bigint, orphan_rows bigint, column_violations bigint, loaded boolean"
    )


def load_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bank tables as CSV files, then load the folder into a database parents first."""
    out_dir = run_dir(spark, "csvload")
    paths = export_bank_csv(spark, data_dir, out_dir)
    spec = load_schema_spec(*_cat(spark, data_dir), load(spark, data_dir, "domain_rules"), BANK_SCHEMA, PROFILE)
    order = runs.load_order(spec, list(paths))
    url = runs.derby_url("csvload")
    runs.create_tables(spark, url, spec, order)
    frames = {}
    for name in order:
        declared = [(c.name, c.spark_type) for c in spec.tables[name].columns]
        frames[name] = csv.read_declared_csv(spark, paths[name][0], declared)
    loaded, failed = jdbc.load_in_order(frames, order, url)
    if failed is not None:
        raise RuntimeError(f"the load stopped at {failed}; rows loaded before: {loaded}")
    return spark.createDataFrame([(t, loaded.get(t, 0)) for t in order], "table_name string, rows_loaded bigint")


def arriving_entries(spark: SparkSession, data_dir: str, follow: Callable[[DataFrame, str], None], files: int = 4) -> None:
    """Lay stmt_entry out file by file in stored order, as a feed that arrives while jobs run.

    ``follow`` gets the feed and a checkpoint folder. It is called when half of the files are there
    and again, as after a stop and restart, when all are.
    """
    base = run_dir(spark, "feed")
    entries = with_position(load(spark, data_dir, "stmt_entry"))
    per_file = max(1, -(-entries.count() // files))
    schema = load(spark, data_dir, "stmt_entry").schema
    for i in range(files):
        rows = entries.where(F.col("_pos").between(i * per_file, (i + 1) * per_file - 1)).drop("_pos")
        rows.write.parquet(f"{base}/source/batch_{i:04d}")
        if i in (files // 2 - 1, files - 1):
            follow(feeds.file_feed(spark, f"{base}/source/batch_*", schema), f"{base}/checkpoint")


def _feed_in_two_runs(spark: SparkSession, data_dir: str, build, mode: str) -> DataFrame:
    """The table that a stream over stmt_entry writes in two runs."""
    out = f"{run_dir(spark, 'stream')}/out"
    arriving_entries(spark, data_dir, lambda feed, checkpoint: feeds.run_to_table(build(feed), out, checkpoint, mode))
    return spark.read.parquet(out)


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _feed_in_two_runs(spark, data_dir, feeds.null_profile_stream, "complete")
    return counts.select(
        "column_name", "rows", F.col("null_cells").cast("bigint"), profile.ratio(F.col("null_cells"), F.col("rows"), 4).alias("null_rate")
    )


def stream_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = load(spark, data_dir, "bank_account")
    return _feed_in_two_runs(spark, data_dir, lambda f: feeds.orphan_stream(f, accounts, "account_id", "account_id"), "complete")


def stream_append_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_in_two_runs(spark, data_dir, lambda f: f, "append")


def generate_stream(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Accounts emitted in ``batches`` batches across two runs of one checkpointed query."""
    n = _count(spark, data_dir, "bank_account")
    batch_rows = max(1, -(-n // batches))
    g = bank_generator(spark, data_dir, batches * batch_rows, _count(spark, data_dir, "bank_customer"))
    base = run_dir(spark, "genfeed")
    first = batches // 2
    feeds.run_generated_feed(spark, g, "bank_account", batch_rows, first, f"{base}/out", f"{base}/checkpoint")
    feeds.run_generated_feed(spark, g, "bank_account", batch_rows, batches - first, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")
