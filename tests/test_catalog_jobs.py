"""Catalog, profile and check jobs against plain Python over the same exports and rows."""

from collections import Counter, defaultdict

import pytest

from keyloom import jobs
from keyloom.sources.tables import load, load_bank


@pytest.fixture(scope="module")
def exports(spark, odd):
    """Per schema its export times, and the different rows of columns and keys per export."""
    columns = {(r.table_schema, r.captured_at, r.table_name, r.column_name): r for r in load(spark, odd, "catalog_columns").collect()}
    keys = {(r.table_schema, r.captured_at, r.table_name, r.constraint_name, r.column_name): r for r in load(spark, odd, "catalog_keys").collect()}
    times = defaultdict(set)
    for schema, at, *_ in columns:
        times[schema].add(at)
    return {s: sorted(t, reverse=True) for s, t in times.items()}, list(columns.values()), list(keys.values())


def test_schemas_of_the_latest_export(spark, odd, exports):
    times, columns, _ = exports
    latest = {(r.table_schema, r.table_name, r.column_name): r for r in columns if r.captured_at == times[r.table_schema][0]}
    found = jobs.read_catalog_schema(spark, odd).collect()
    assert len(found) == len(latest)
    types = {"int2": "smallint", "int4": "int", "int8": "bigint", "varchar": "string", "bool": "boolean", "date": "date", "_text": "array<string>"}
    for r in found:
        declared = latest[r.table_schema, r.table_name, r.column_name]
        assert (r.nullable, r.max_length) == (declared.is_nullable == "YES", declared.character_maximum_length)
        assert r.spark_type == types.get(declared.udt_name, r.spark_type)


def latest_constraints(exports):
    times, _, keys = exports
    grouped = defaultdict(list)
    for r in keys:
        if r.captured_at == max(k.captured_at for k in keys if k.table_schema == r.table_schema):
            grouped[r.table_schema, r.table_name, r.constraint_name].append(r)
    return {name: sorted(rows, key=lambda r: r.ordinal_position) for name, rows in grouped.items()}


def test_constraints_pair_their_columns(spark, odd, exports):
    expected = {
        name: ([r.column_name for r in rows], [r.ref_column_name for r in rows] if rows[0].constraint_type == "FOREIGN KEY" else None)
        for name, rows in latest_constraints(exports).items()
    }
    found = jobs.catalog_key_constraints(spark, odd).collect()
    assert {(r.table_schema, r.table_name, r.constraint_name): (r.key_columns, r.ref_columns) for r in found} == expected


def test_drift_between_the_last_two_exports(spark, odd, exports):
    times, columns, keys = exports
    expected = Counter()
    for schema, (new, *older) in times.items():
        now = Counter(r.table_name for r in columns if (r.table_schema, r.captured_at) == (schema, new))
        if not older:
            expected[schema, "FIRST RUN", None, None, len(now)] += 1
            continue
        old = Counter(r.table_name for r in columns if (r.table_schema, r.captured_at) == (schema, older[0]))
        changes = [(schema, "NEW TABLE", t, None, None) for t in now.keys() - old.keys()]
        changes += [(schema, "DROPPED TABLE", t, None, None) for t in old.keys() - now.keys()]
        counts = [("COLUMN CHANGE", old, now)]
        for label, kind in (("FK CHANGE", "FOREIGN KEY"), ("PK CHANGE", "PRIMARY KEY")):
            at = lambda day: Counter(r.table_name for r in keys if (r.table_schema, r.captured_at, r.constraint_type) == (schema, day, kind))
            counts.append((label, at(older[0]), at(new)))
        for label, before, after in counts:
            changes += [(schema, label, t, before[t], after[t]) for t in now.keys() & old.keys() if before[t] != after[t]]
        expected.update(changes or [(schema, "NO CHANGE", None, None, len(now))])
    assert Counter(map(tuple, jobs.catalog_drift(spark, odd).collect())) == expected


def test_preflight_names_tables_without_key_or_parent(spark, odd, exports):
    times, columns, _ = exports
    tables = {(r.table_schema, r.table_name) for r in columns if r.captured_at == times[r.table_schema][0]}
    constraints = latest_constraints(exports)
    keyed = {(s, t) for (s, t, _), rows in constraints.items() if rows[0].constraint_type == "PRIMARY KEY"}
    unknown = {
        (s, t, rows[0].ref_table_name) for (s, t, _), rows in constraints.items()
        if rows[0].constraint_type == "FOREIGN KEY" and (s, rows[0].ref_table_name) not in tables and (s, t) in tables
    }
    found = jobs.preflight_report(spark, odd).collect()
    assert {(r.table_schema, r.table_name) for r in found if r.issue == "no_primary_key"} == tables - keyed
    assert {(r.table_schema, r.table_name, r.detail) for r in found if r.issue == "unknown_fk_target"} == unknown


def test_profile_of_columns_with_many_values(spark, odd):
    tables = {t: df.collect() for t, df in load_bank(spark, odd).items()}
    found = defaultdict(list)
    for r in jobs.high_cardinality_profile(spark, odd).collect():
        found[r.table_name, r.column_name].append(r)
    for (t, c), rows in found.items():
        counts = Counter(r[c] for r in tables[t] if r[c] is not None)
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:50]
        assert [(r.value, r.value_count) for r in sorted(rows, key=lambda r: r.value_rank)] == top
        assert {r.cardinality for r in rows} == {len(counts)} and len(counts) > 50
        assert abs(rows[0].mean_length - sum(len(v) * n for v, n in counts.items()) / sum(counts.values())) <= 0.05 + 1e-9
    assert found["stmt_entry", "narrative"][0].declared_max_length == 140


def test_approximate_quartiles_lie_close(spark, sf001):
    tables = load_bank(spark, sf001)
    for r in jobs.approx_quartiles(spark, sf001).collect():
        values = sorted(float(v[0]) for v in tables[r.table_name].select(r.column_name).dropna().collect())
        assert r.n == len(values)
        for found, share in ((r.p25, 0.25), (r.p75, 0.75)):
            rank = int(len(values) * share)
            slack = int(0.01 * len(values)) + 1
            assert values[max(0, rank - slack)] <= found <= values[min(len(values) - 1, rank + slack)] and found in values


def test_sample_is_bounded_and_repeatable(spark, sf001):
    entries = load(spark, sf001, "stmt_entry")
    sample = jobs.profile_sample(spark, sf001)
    n, expected = entries.count(), 5000
    assert n > 2 * expected and abs(sample.count() - expected) < 5 * expected**0.5
    assert sample.exceptAll(entries).count() == 0 == sample.exceptAll(jobs.profile_sample(spark, sf001)).count()


def test_only_clean_tables_are_loaded(spark, odd, sf0001, monkeypatch):
    assert not any(r.loaded for r in jobs.validate_before_load(spark, odd).collect())
    clean = load_bank(spark, sf0001)
    clean["bank_customer"] = clean["bank_customer"].selectExpr(
        *[f"cast(null as string) as {c}" if c == "referrer_id" else f"left({c}, 1) as {c}" if t == "string" and c != "customer_id" else c
          for c, t in clean["bank_customer"].dtypes]
    )
    monkeypatch.setattr(jobs, "_bank", lambda *_: clean)
    found = {r.table_name: r for r in jobs.validate_before_load(spark, sf0001).collect()}
    assert found["bank_customer"].loaded and not found["stmt_entry"].loaded
    assert found["stmt_entry"].key_violations > 0


@pytest.fixture
def few_rows(monkeypatch):
    """Whole-schema runs with at most 40 rows a table."""
    planned = jobs._planned_sizes
    monkeypatch.setattr(jobs, "_planned_sizes", lambda *a: {t: min(n, 40) for t, n in planned(*a).items()})


def test_seeded_run_repeats_itself(spark, sf0001, few_rows):
    first = {r.table_name: r for r in jobs.reproduce_seeded_run(spark, sf0001).collect()}
    assert first and all(r.matches and r.row_count == 40 for r in first.values())
    other = {r.table_name: r for r in jobs.reproduce_seeded_run(spark, sf0001, global_seed=7).collect()}
    assert all(other[t].row_hash_sum != r.row_hash_sum for t, r in first.items())


def test_generated_dataset_is_written_and_loaded(spark, sf0001, few_rows):
    found = {r.table_name: r for r in jobs.generate_and_load_dataset(spark, sf0001).collect()}
    assert all(r.planned_rows == r.rows_written == r.rows_loaded == 40 for r in found.values())
    assert found["bank_customer"].load_order < found["bank_account"].load_order < found["stmt_entry"].load_order


def test_deferred_keys_are_filled_with_parents(spark, sf0001, few_rows):
    found = jobs.fill_deferred_fks(spark, sf0001, fill_all=True).collect()
    assert found and all(r.filled and r.null_rows == 0 and r.orphan_rows == 0 for r in found)
