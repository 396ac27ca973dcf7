"""Jobs on the bank tables against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest
from keyloom.operators import inclusion
from keyloom.sources.tables import load
from keyloom.streaming.upserts import UpsertTable

FOLDERS = ["odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def rank(row, columns):
    """Orders rows column by column, NULL lowest and text by its bytes."""
    values = [row[c] for c in columns]
    return [(v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0) for v in values]


def test_a_replayed_batch_changes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("keyloom.streaming.upserts.RANGE_KEYS", 10)
    schema = "id long, at int, note string"
    first = spark.createDataFrame([(i, 1, "a") for i in range(40)], schema)
    second = spark.createDataFrame([(3, 2, "b"), (3, 2, None), (7, 0, "old"), (45, 1, "new")], schema)
    third = spark.createDataFrame([(3, 3, None), (-12, 5, "low")], schema)
    table = UpsertTable(spark, str(tmp_path), first.schema, "id", "at")
    assert table.read().count() == 0
    table.merge(first, 0)
    table.merge(second, 1)
    once = sorted(map(tuple, table.read().collect()))
    table.merge(second, 1)
    assert sorted(map(tuple, table.read().collect())) == once
    assert {r for r in once if r[2] != "a"} == {(3, 2, "b"), (45, 1, "new")} and len(once) == 41
    before = table.ranges()
    table.merge(third, 2)
    assert {r for r in before if before[r] == table.ranges().get(r)} == {1, 2, 3, 4}  # untouched ranges keep their files
    assert (3, 3, None) in set(map(tuple, table.read().collect()))
    with pytest.raises(ValueError):
        table.merge(spark.createDataFrame([(None, 1, "x")], schema), 3)


def inclusions(tables):
    """By comparing every two columns."""
    columns = {}
    for t, df in tables.items():
        rows = df.collect()
        for f in df.schema.fields:
            kind = f.dataType.typeName()
            if kind in ("string", "long", "integer", "short", "byte"):
                columns[t, f.name] = kind == "string", [r[f.name] for r in rows]
    out = set()
    for parent, (text, keys) in columns.items():
        if not keys or None in keys or len(set(keys)) < len(keys):
            continue
        held = set(keys)
        for child, (also_text, values) in columns.items():
            used = Counter(v for v in values if v in held)
            if child != parent and text == also_text and used:
                filled = sum(v is not None for v in values)
                out.add((*child, *parent, filled, sum(used.values()), len(keys), len(used), max(used.values())))
    return out


def test_discovery_compares_long_texts_and_widths_exactly(spark, tmp_path):
    long = "x" * 500
    a = spark.createDataFrame([(1, long, "1"), (2, long + "y", "é"), (3, "z", "")], "id int, name string, code string")
    b = spark.createDataFrame([(1, long, " 1", True), (1, "Z", "1", None), (9, None, "e", None)], "ref long, name string, code string, flag boolean")
    tables = {"a": a, "b": b, "none": a.limit(0), "flags": b.select("flag")}
    found = {tuple(r) for r in inclusion.discover_foreign_keys(tables, str(tmp_path)).collect()}
    assert found == inclusions(tables) and ("b", "name", "a", "name", 2, 1, 3, 1, 1) in found
