"""Columns drawn from the profiles of stored columns, generated keys, and plain profiles."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from keyloom import jobs
from keyloom.functions.keys import KeyOverflow
from keyloom.operators.generate import GenerationError


def stored_column(data_dir: str, table: str, column: str) -> pd.Series:
    return pd.read_parquet(f"{data_dir}/{table}.parquet", columns=[column])[column]


def drawn(job, spark, data_dir: str) -> list:
    rows = job(spark, data_dir).collect()
    assert sorted(r["row_id"] for r in rows) == list(range(1, len(rows) + 1))
    return [r["value"] for r in rows]


def near_share(count: int, n: int, share: float) -> bool:
    """Within five binomial standard deviations, and one for rounded shares."""
    return abs(count - n * share) <= 5 * (n * share * (1 - share)) ** 0.5 + 1


def test_text_values_keep_their_shares(spark, sf001):
    real = stored_column(sf001, "stmt_entry", "txn_code")
    values = drawn(jobs.synth_categorical, spark, sf001)
    counts = Counter(values)
    shares = real.value_counts(normalize=True)
    assert set(counts) - {None} <= set(shares.index)
    assert near_share(counts[None], len(values), real.isna().mean())
    assert all(near_share(counts[v], len(values), s * real.notna().mean()) for v, s in shares.items())


def test_top_values_are_equally_likely(spark, sf001):
    real = stored_column(sf001, "stmt_entry", "narrative")
    values = drawn(jobs.synth_top_values, spark, sf001)
    counts = Counter(v for v in values if v is not None)
    assert len(counts) == 50 and set(counts) <= set(real.dropna())
    assert all(near_share(c, sum(counts.values()), 1 / 50) for c in counts.values())
    assert near_share(values.count(None), len(values), real.isna().mean())


def test_numbers_stay_in_the_observed_range(spark, sf001):
    real = stored_column(sf001, "bank_account", "interest_rate")
    values = np.array([v for v in drawn(jobs.synth_numeric, spark, sf001) if v is not None])
    assert real.min() - 1e-4 <= values.min() and values.max() <= real.max() + 1e-4
    assert np.array_equal(values, values.round(4))
    assert len(set(values)) > len(values) / 20


def test_booleans_keep_their_share(spark, sf001):
    real = stored_column(sf001, "bank_account", "is_joint")
    values = drawn(jobs.synth_boolean, spark, sf001)
    assert near_share(values.count(True), len(values), (real == True).mean())  # nulls are neither
    assert near_share(values.count(None), len(values), real.isna().mean())


def test_days_fill_the_observed_range(spark, sf001):
    real = stored_column(sf001, "bank_account", "open_date").dropna()
    first, last = min(real), max(real)
    values = [v for v in drawn(jobs.synth_date, spark, sf001) if v is not None]
    assert first <= min(values) and max(values) <= last
    middle = first + (last - first) / 2
    assert near_share(sum(v <= middle for v in values), len(values), 0.5)


def test_numeric_profile_equals_numpy(spark, sf001):
    found = {(r["table_name"], r["column_name"]): r for r in jobs.numeric_profile(spark, sf001).collect()}
    assert len(found) == 9
    for (table, column), row in found.items():
        real = stored_column(sf001, table, column).dropna().astype(float)
        want = [real.min(), real.max(), real.mean(), real.std(ddof=0)]
        assert [row[c] for c in ("min_value", "max_value", "mean", "stddev")] == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_key_counts_equal_pandas(spark, odd):
    rows = jobs.key_counts(spark, odd).collect()
    assert {r["key_role"] for r in rows} == {"primary", "foreign"}
    for r in rows:
        real = stored_column(odd, r["table_name"], r["column_name"])
        assert (r["non_null_values"], r["distinct_values"]) == (real.count(), real.nunique())


def test_sequence_keys_number_the_rows(spark, sf0001):
    rows = jobs.pk_sequence_keys(spark, sf0001, n=50).collect()
    tables = {r["table_name"] for r in rows}
    assert tables and len(rows) == 50 * len(tables)
    assert all(r["key_value"] == r["row_id"] for r in rows)
    with pytest.raises((KeyOverflow, GenerationError)):
        jobs.pk_sequence_keys(spark, sf0001, schema=jobs.TENANT_SCHEMA, n=2**31)


def test_uuid_keys_are_distinct_and_versioned(spark, sf0001):
    rows = jobs.pk_uuid_keys(spark, sf0001, n=300).collect()
    form = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")
    assert rows and all(form.fullmatch(r["key_value"]) for r in rows)
    assert len({(r["table_name"], r["key_value"]) for r in rows}) == len(rows)


def test_one_child_for_each_parent(spark, sf0001):
    rows = jobs.one_to_one_child_keys(spark, sf0001, n=9, m=12).collect()
    assert rows and all(r["key_value"] == r["row_id"] <= 9 for r in rows)
    with pytest.raises(GenerationError):
        jobs.one_to_one_child_keys(spark, sf0001, n=13, m=12)


def test_scenario_changes_only_its_own_tables(spark, sf0001):
    base = {r["table_name"]: r["planned_rows"] for r in jobs.plan_by_ratio(spark, sf0001).collect() if r["table_schema"] == jobs.TENANT_SCHEMA}
    rules = pd.read_parquet(f"{sf0001}/scenario_rules.parquet")
    rules = rules[(rules.scenario == jobs.SCENARIO) & rules.kind.isin(["anchor", "skew"])]
    want = dict(base)
    for r in rules[rules.kind == "anchor"].itertuples():
        if r.table_name in want:
            want[r.table_name] = int(r.target_rows)
    for r in rules[rules.kind == "skew"].itertuples():
        if r.table_name in want:
            want[r.table_name] = max(1, int(want[r.table_name] * r.factor))
    rows = jobs.scenario_volumes(spark, sf0001).collect()
    assert {r["table_name"]: r["planned_rows"] for r in rows} == want
    assert all(r["changed"] == (want[r["table_name"]] != base[r["table_name"]]) for r in rows)
