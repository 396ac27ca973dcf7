"""Differences between table versions, stored sketches and the capacity of planned keys."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from keyloom.operators import changes, sketches
from keyloom.operators import generate as gen
from keyloom.plans.spec import ColumnSpec, ForeignKeySpec, SchemaSpec, TableSpec
from keyloom.sources.tables import load


def test_changes_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(changes, "BUCKET_KEYS", 5)
    schema = "id long, a string, b string, c int"
    old = [(i, "x", None, i % 3) for i in range(-10, 60)] + [(70, None, "n", 1), (71, "n", None, 1)]
    new = [(i, "x", None, i % 3) for i in range(-10, 55) if i != 12] + [(70, "n", None, 1), (71, "n", None, None), (99, "y", "z", 0)]
    new[3] = (*new[3][:1], "X", "", new[3][3])
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    found = {r.id: (r.change, r.changed_columns) for r in changes.changed_rows(a, b, "id").collect()}
    before, after = {r[0]: r for r in old}, {r[0]: r for r in new}
    expected = {}
    for i in before.keys() | after.keys():
        if i not in before or i not in after:
            expected[i] = ("added" if i in after else "removed", None)
        elif before[i] != after[i]:
            expected[i] = ("changed", ",".join(n for n, x, y in zip(["id", "a", "b", "c"], before[i], after[i]) if x != y))
    assert found == expected and found[70] == ("changed", "a,b")
    updated = changes.applied(a, changes.changed_rows(a, b, "id"), "id")
    assert sorted(map(repr, updated.collect())) == sorted(map(repr, b.collect()))
    assert changes.changed_rows(a, a, "id").count() == 0
    assert changes.changed_rows(a.limit(0), b, "id").where("change = 'added'").count() == len(new)


def test_known_versions_are_not_sketched_again(spark, tmp_path):
    store = str(tmp_path / "store")
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [("a", day[0], f"c{i}") for i in range(40)] + [("a", day[1], f"c{i}") for i in range(30, 45)] + [("b", day[0], None)]
    exports = spark.createDataFrame(rows, "s string, at timestamp_ntz, name string")
    assert sketches.add_sketches(exports.where(F.col("at") == day[0]), "s", "at", "name", store) == 2
    assert sketches.add_sketches(exports, "s", "at", "name", store) == 1
    assert sketches.add_sketches(exports, "s", "at", "name", store) == 0
    assert {tuple(r) for r in sketches.latest_counts(spark, store, "s", "at").collect()} == {("a", 15), ("b", 0)}
    assert {tuple(r) for r in sketches.counts_over_versions(spark, store, "s").collect()} == {("a", 45), ("b", 0)}


def test_capacities_do_not_overflow(spark):
    from keyloom.plans.capacity import MOST, product

    rows = spark.createDataFrame([([2**62, 2**62, 2**62, 5],), ([7, 6],), ([0, 2**62],)], "n array<long>")
    assert [int(r[0]) for r in rows.select(product(F.col("n"))).collect()] == [MOST, 42, 0]


def link_schema():
    """Two parents, a third one, and a table whose key is made of references to all of them."""
    def column(name, position, udt="int4", kind="int"):
        return ColumnSpec(name, position, udt, kind, False, None, None, None, "pk", "int")

    parents = {t: TableSpec("s", t, (column("id", 1),), ("id",), (), generation_index=i) for i, t in enumerate(("a", "b", "c"))}
    keys = tuple(ForeignKeySpec(f"fk_{t}", (f"{t}_id",), t, ("id",), True, False, False) for t in "abc")
    link = TableSpec("s", "link", tuple(column(f"{t}_id", i) for i, t in enumerate("abc")), ("a_id", "b_id", "c_id"), keys, generation_index=3)
    return SchemaSpec("s", parents | {"link": link})


@pytest.mark.parametrize("sizes", [(4, 7, 3), (1, 9, 1), (50, 40, 30)])
def test_link_tables_repeat_no_key(spark, sizes):
    n = min(math.prod(sizes), 5000)
    generator = gen.Generator(spark, link_schema(), {**dict(zip("abc", sizes)), "link": n}, gen.Settings())
    report = {r.table_name: r for r in gen.dataset_report(generator, gen.generate_tables(generator)).collect()}
    assert (report["link"].rows, report["link"].duplicate_keys, report["link"].orphan_rows) == (n, 0, 0)
    used = generator.frame("link").agg(*[F.count_distinct(c) for c in ("a_id", "b_id", "c_id")]).first()
    assert tuple(used) == sizes


def test_too_few_pairs_fail_before_generation(spark):
    with pytest.raises(gen.GenerationError, match="'link' is planned with 25 rows but its key can tell 24 apart"):
        gen.Generator(spark, link_schema(), {"a": 4, "b": 3, "c": 2, "link": 25}, gen.Settings())
