"""Profiling and checks of the stored bank tables against DuckDB restatements."""

import math

import duckdb
import pytest
from keyloom.operators import profile, synthesize
from pyspark.sql import functions as F

from keyloom import jobs, sql_restatements

VIEWS = ["bank_customer", "bank_account", "stmt_entry", "live_counts", "scenario_rules", "catalog_keys", "catalog_columns"]


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{data_dir}/{v}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(x, 6) if isinstance(x, float) else (str(x) if x is not None else None) for x in r))
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))


@pytest.mark.parametrize("name", sorted(sql_restatements.ORACLES))
def test_matches_sql_restatement(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = _duck(sf001, sql_restatements.ORACLES[name])
    assert _norm([tuple(r) for r in got]) == _norm(want)


def test_categorical_shares_sum_to_one(spark, sf001):
    prof = jobs.categorical_profile(spark, sf001)
    sums = prof.groupBy("table_name", "column_name").agg(F.sum("share").alias("s"), F.max("value_rank").alias("r"), F.max("cardinality").alias("c")).collect()
    assert sums
    for r in sums:
        assert abs(r["s"] - 1.0) < 1e-4
        assert r["r"] == r["c"] <= 50


def test_null_rates_on_odd_rows(spark, odd):
    rates = {(r["table_name"], r["column_name"]): r for r in jobs.column_null_rates(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/bank_account.parquet")
    n = raw.count()
    nulls = raw.where(F.col("balance").isNull()).count()
    assert rates[("bank_account", "balance")]["null_rate"] == round(nulls / n, 4)


def test_approx_distinct_is_exact_when_small(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"] for r in jobs.approx_distinct_counts(spark, sf001).collect()}
    acc = spark.read.parquet(f"{sf001}/bank_account.parquet")
    for col in ("currency", "account_status", "product_code"):
        exact = acc.where(F.col(col).isNotNull()).select(col).distinct().count()
        assert got[("bank_account", col)] == exact
    exact_ids = spark.read.parquet(f"{sf001}/stmt_entry.parquet").select("entry_id").distinct().count()
    assert math.isclose(got[("stmt_entry", "entry_id")], exact_ids, rel_tol=0.05)


def test_primary_key_duplicates_counted(spark, sf001):
    dups = jobs.check_primary_keys(spark, sf001).where("issue = 'duplicate'")
    entries = spark.read.parquet(f"{sf001}/stmt_entry.parquet")
    want = entries.groupBy("entry_id").count().where("count > 1").count()
    assert dups.where("table_name = 'stmt_entry'").count() == want


def test_shares_are_rounded_once(spark):
    row = spark.range(1).select(profile.ratio(F.lit(1_234_497), F.lit(10_000_000), 4).alias("r")).first()
    assert row["r"] == 0.1234


def test_columns_counted_apart_give_the_same_profiles(spark, odd):
    entries = spark.read.parquet(f"{odd}/stmt_entry.parquet")
    together = synthesize.column_profiles(entries, "stmt_entry")
    apart = synthesize.column_profiles(entries, "stmt_entry", by_column=True)
    assert sorted(map(str, apart.collect())) == sorted(map(str, together.collect()))


def test_unreadable_tables_are_skipped(spark, tmp_path):
    good = spark.range(10).withColumn("name", F.lit("a"))
    bad = spark.range(10).withColumn("name", F.raise_error(F.lit("unreadable")).cast("string"))
    stored = jobs.learn_profiles(spark, {"bad": bad, "good": good}, str(tmp_path / "profiles"), sampled=False)
    assert {r["table_name"] for r in stored.collect()} == {"good"}
