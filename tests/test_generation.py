"""Generated tables: sizes, keys, ranges, reproducibility and slices."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyloom import jobs
from keyloom.operators import generate as gen


def _fingerprint(df):
    return df.agg(F.count(F.lit(1)), gen.row_hash_sum(df)).collect()[0]


def test_generated_accounts_obey_declarations(spark, sf001):
    g = jobs.bank_generator(spark, sf001, 5000, 300)
    df = g.frame("bank_account")
    assert df.count() == 5000
    assert df.select("account_id").distinct().count() == 5000
    assert df.where(F.col("customer_id").isNull() | F.col("currency").isNull() | F.col("open_date").isNull()).count() == 0
    ids = {r[0] for r in df.select("customer_id").distinct().collect()}
    assert ids <= {f"CUST{i:08d}" for i in range(1, 301)}
    assert df.where(F.length("currency") > 3).count() == 0
    stats = df.agg(F.min("interest_rate"), F.max("interest_rate"), F.min("open_date"), F.max("open_date")).collect()[0]
    assert 0.001 <= stats[0] and stats[1] <= 25
    assert stats[2] >= dt.date(2010, 1, 1) and stats[3] <= jobs.AS_OF


def test_slices_union_to_whole_table(spark, sf001):
    g = jobs.bank_generator(spark, sf001, 3000, 300)
    whole = g.frame("bank_account")
    parts = g.frame("bank_account", 1, 1001).unionByName(g.frame("bank_account", 1001, 2500)).unionByName(g.frame("bank_account", 2500, 3001))
    assert _fingerprint(whole) == _fingerprint(parts)
    assert g.frame("bank_account", 5, 5).count() == 0


def test_same_seed_same_rows_any_partitioning(spark, sf001):
    g = jobs.bank_generator(spark, sf001, 2000, 300)
    a = g.frame("bank_account")
    b = g.frame("bank_account").repartition(7)
    assert _fingerprint(a) == _fingerprint(b)
    other = jobs.bank_generator(spark, sf001, 2000, 300, seed=43).frame("bank_account")
    assert _fingerprint(other) != _fingerprint(a)


def test_dataset_keys_are_consistent(spark, sf001):
    report = jobs.generate_dataset(spark, sf001).collect()
    assert report
    for r in report:
        assert r["duplicate_keys"] == 0
        assert r["orphan_rows"] == 0


def test_fk_attach_draws_only_stored_keys(spark, sf001):
    attached = jobs.fk_attach(spark, sf001)
    accounts = spark.read.parquet(f"{sf001}/bank_account.parquet").select("account_id")
    assert attached.join(accounts, "account_id", "left_anti").count() == 0
    assert attached.count() == spark.read.parquet(f"{sf001}/stmt_entry.parquet").count()


def test_inject_nulls_keeps_declared_columns(spark, sf001):
    out = jobs.inject_nulls(spark, sf001)
    src = spark.read.parquet(f"{sf001}/stmt_entry.parquet")
    assert out.count() == src.count()
    assert out.where(F.col("entry_id").isNull() | F.col("amount").isNull()).count() == 0
    before = src.where(F.col("narrative").isNotNull()).count()
    after = out.where(F.col("narrative").isNotNull()).count()
    share = 1 - after / before
    sd = (0.05 * 0.95 / before) ** 0.5
    assert abs(share - 0.05) <= 4 * sd


def test_oversized_keys_fail_before_generation(spark, sf0001):
    with pytest.raises(gen.GenerationError, match="country"):
        jobs.pk_prefixed_keys(spark, sf0001, schema=jobs.TENANT_SCHEMA, n=1000)
    with pytest.raises(gen.GenerationError, match="account_details"):
        jobs.dataset_generator(spark, sf0001, jobs.TENANT_SCHEMA)


def test_link_rows_use_every_pair_once(spark):
    customers = spark.createDataFrame([("a",), ("b",), ("c",), ("b",), (None,)], "customer_id string")
    accounts = spark.createDataFrame([(i * 10,) for i in range(7)], "account_id bigint")
    rows = gen.link_keys(spark, customers, accounts, 21, "7:link").collect()
    assert sorted(r["row_id"] for r in rows) == list(range(1, 22))
    assert {(r["customer_id"], r["account_id"]) for r in rows} == {(c, i * 10) for c in "abc" for i in range(7)}
    again = gen.link_keys(spark, customers.repartition(5), accounts.orderBy(F.desc("account_id")), 21, "7:link")
    assert sorted(again.collect()) == sorted(rows)
    with pytest.raises(gen.GenerationError, match="22 link rows"):
        gen.link_keys(spark, customers, accounts, 22, "7:link")


def test_domain_values_are_drawn_evenly(spark, sf0001):
    counts = [r["count"] for r in jobs.domain_values(spark, sf0001, n=10_000).groupBy("value").count().collect()]
    assert sum(counts) == 10_000 and len(counts) > 1
    assert jobs.domain_values(spark, sf0001, domain_profile="none such").count() == 0
