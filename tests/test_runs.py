"""Whole runs: files, loads, manifests, audits and streams over the bank tables."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom import jobs
from keyloom.operators import generate as gen
from keyloom.sources.tables import load, with_position


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_exported_and_merged_entries_read_back(spark, odd):
    entries = load(spark, odd, "stmt_entry")
    report = {r.table_name: r for r in jobs.csv_export_tables(spark, odd).collect()}
    assert report["stmt_entry"].data_rows == entries.count() and report["stmt_entry"].header == ",".join(entries.columns)
    merged = jobs.compact_csv_chunks(spark, odd, chunks=3).first()
    assert tuple(merged) == ("stmt_entry", entries.count(), 3, 1)


def test_positions_follow_files_and_rows(spark, tmp_path):
    rows = spark.range(1000).withColumn("part", F.col("id") % 3)
    rows.repartitionByRange(4, "id").sortWithinPartitions("id").write.parquet(str(tmp_path / "t"))
    placed = with_position(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert all(r._pos == r.id for r in placed) and len(placed) == 1000


def test_sliced_file_holds_the_generated_table(spark, sf0001):
    report = jobs.parallel_generate_csv(spark, sf0001, slice_rows=400).first()
    n = load(spark, sf0001, "stmt_entry").count()
    assert (report.rows_written, report.chunks) == (n, -(-n // 400))
    assert report.header == ",".join(load(spark, sf0001, "stmt_entry").columns)


def test_generated_tables_are_loaded_where_every_executor_can_write(spark, sf0001, monkeypatch):
    sizes = {"bank_customer": 20, "bank_account": 50, "stmt_entry": 90}
    monkeypatch.setattr(jobs, "_planned_sizes", lambda *_: sizes)
    before = {d.name for d in spark.catalog.listDatabases()}
    report = {r.table_name: (r.rows_written, r.rows_loaded) for r in jobs.generate_and_load_dataset(spark, sf0001).collect()}
    assert report == {t: (n, n) for t, n in sizes.items()}
    (database,) = {d.name for d in spark.catalog.listDatabases()} - before
    generator = jobs.dataset_generator(spark, sf0001)
    for t in sizes:
        assert rows_of(spark.table(f"{database}.{t}")) == rows_of(generator.frame(t))


def manifest(spark, folder):
    return json.loads(spark.read.text(f"{folder}/manifest").first()[0])


def test_refused_scenario_leaves_a_manifest(spark, sf0001, tmp_path):
    with pytest.raises(gen.GenerationError):
        jobs.scenario_run(spark, sf0001, schema=jobs.TENANT_SCHEMA, out_dir=str(tmp_path))
    found = manifest(spark, tmp_path)
    assert found["status"] == "FAILED" and "'account_details'" in found["problem"] and found["total_rows"] == 0


def test_scenario_manifest_names_rows_time_and_source(spark, sf0001, tmp_path, monkeypatch):
    small = jobs.volumes.plan_by_live_counts
    monkeypatch.setattr(jobs.volumes, "plan_by_live_counts", lambda *a: small(*a).withColumn("planned_rows", F.least("planned_rows", F.lit(40))))
    monkeypatch.setattr(jobs.scenarios, "scenario_volumes", lambda sizes, *_: sizes.withColumn("changed", F.lit(False)))
    rows = jobs.scenario_run(spark, sf0001, out_dir=str(tmp_path)).collect()
    found = manifest(spark, tmp_path)
    assert found["status"] == "SUCCESS" and found["problem"] is None
    assert {t: m["rows"] for t, m in found["tables"].items()} == {r.table_name: r.rows_written for r in rows}
    assert all(m["seconds"] > 0 and m["count_source"] for m in found["tables"].values())
    assert all(r.rows_written == r.planned_rows and r.status == "SUCCESS" for r in rows)


def test_audits_of_several_runs_collect(spark, odd, tmp_path):
    table = str(tmp_path / "audits")
    for _ in range(2):
        report = {r.table_name: r for r in jobs.dataset_audit(spark, odd, table).collect()}
    sizes = {t: load(spark, odd, t).count() for t in ("bank_customer", "bank_account", "stmt_entry")}
    assert {t: r.rows_written for t, r in report.items()} == {**sizes, "TOTAL": sum(sizes.values())}
    assert report["TOTAL"].bytes == sum(r.bytes for t, r in report.items() if t != "TOTAL")
    assert report["stmt_entry"].size_rank == 1 and report["TOTAL"].size_rank is None
    assert spark.read.parquet(table).select("run_id").distinct().count() == 2


def test_stored_profile_has_declared_lengths(spark, odd, tmp_path):
    jobs.learn_distributions(spark, odd, str(tmp_path))
    found = {(r.table_name, r.column_name): r for r in spark.read.parquet(f"{tmp_path}/*").collect()}
    assert found["stmt_entry", "narrative"].max_length == 140 and found["stmt_entry", "amount"].max_length is None
    assert found["bank_account", "currency"].top_values


def test_streams_over_the_feed(spark, odd):
    entries = load(spark, odd, "stmt_entry")
    assert rows_of(jobs.stream_append_entries(spark, odd)) == rows_of(entries)
    rows = entries.collect()
    nulls = {r.column_name: (r.rows, r.null_cells) for r in jobs.stream_null_profile(spark, odd).collect()}
    assert nulls == {c: (len(rows), sum(r[c] is None for r in rows)) for c in entries.columns}
    accounts = {r.account_id for r in load(spark, odd, "bank_account").collect()}
    lost = Counter(r.account_id for r in rows if r.account_id is not None and r.account_id not in accounts)
    assert {r[0]: r[1] for r in jobs.stream_fk_check(spark, odd).collect()} == lost


def test_generated_feed_equals_the_generated_table(spark, odd):
    feed = jobs.generate_stream(spark, odd, batches=3)
    n = load(spark, odd, "bank_account").count()
    assert feed.count() == 3 * -(-n // 3) == feed.select("account_id").distinct().count()


def test_decimals_fit_types_without_whole_digits(spark):
    from keyloom.functions.values import rule_value

    for precision, scale in ((4, 4), (1, 1), (5, 2), (3, 0), (38, 18)):
        value = rule_value(
            "decimal", "k", F.col("id"), udt="numeric", max_length=None, precision=precision, scale=scale,
            column_name="c", as_of=jobs.AS_OF, window=None, seed=1, table="t", domain_values=None,
        )
        kept = spark.range(500).select(value.alias("v"), value.try_cast(f"decimal({precision},{scale})").alias("k"))
        assert kept.where("k is null or k != v").count() == 0
