"""Splitting tables into accepted and refused rows, against a plain fixpoint over Python rows."""

from collections import Counter

import pytest
from pyspark.sql import Row
from keyloom.operators import quarantine
from keyloom.sources.tables import load


def key(table, columns):
    return Row("table_name", "constraint_type", "key_columns", "ref_table", "ref_columns")(table, "PRIMARY KEY", columns, None, None)


def foreign(table, columns, parent, refs):
    return Row("table_name", "constraint_type", "key_columns", "ref_table", "ref_columns")(table, "FOREIGN KEY", columns, parent, refs)


def plain(tables, constraints, broken):
    """Refused rows as {(table, key, reason): rows}; ``tables`` hold dicts, ``broken`` says which break a limit."""
    pk = {c.table_name: c.key_columns for c in constraints if c.constraint_type == "PRIMARY KEY"}
    fks = [c for c in constraints if c.constraint_type == "FOREIGN KEY" and c.ref_table in tables]
    copies = {t: Counter(tuple(r.items()) for r in rows) for t, rows in tables.items()}
    reason, good = {}, {t: set() for t in tables}
    for t, counted in copies.items():
        keys = Counter(tuple(dict(r)[c] for c in pk[t]) for r in counted)
        for r in counted:
            if broken(t, dict(r)):
                reason[t, r] = "constraint"
            elif keys[tuple(dict(r)[c] for c in pk[t])] > 1:
                reason[t, r] = "key_conflict"
            else:
                good[t].add(r)
    changed = True
    while changed:
        changed = False
        for c in fks:
            held = {tuple(dict(r)[x] for x in c.ref_columns) for r in good[c.ref_table]}
            for r in list(good[c.table_name]):
                value = tuple(dict(r)[x] for x in c.key_columns)
                if None not in value and value not in held:
                    good[c.table_name].remove(r)
                    reason[c.table_name, r] = "orphan"
                    changed = True
    out = Counter()
    for t, counted in copies.items():
        for r, n in counted.items():
            values = [dict(r)[c] for c in pk[t]]
            text = None if None in values else "|".join(map(str, values))
            if (t, r) in reason:
                out[t, text, reason[t, r]] += n
            elif n > 1:
                out[t, text, "repeat"] += n - 1
    return dict(out)


def refusals(split, constraints):
    report = quarantine.refusal_report({t: refused for t, (_, refused) in split.items()}, constraints)
    return {(r.table_name, r.key_value, r.reason): r.rows for r in report.collect()}


def test_refusals_spread_through_chains_and_cycles(spark, tmp_path):
    people = [dict(id=i, boss=i + 1, site=1) for i in range(1, 8)]  # ends at 8, who does not exist
    people += [dict(id=20, boss=21, site=2), dict(id=21, boss=20, site=2), dict(id=30, boss=30, site=None), dict(id=40, boss=None, site=3)]
    people += [dict(id=30, boss=30, site=None)] * 2 + [dict(id=50, boss=None, site=1), dict(id=50, boss=None, site=2), dict(id=51, boss=50, site=None)]
    sites = [dict(id=1, head=30), dict(id=2, head=21), dict(id=3, head=7), dict(id=4, head=99)]
    tables = {"people": people, "sites": sites}
    constraints = [
        key("people", ["id"]), key("sites", ["id"]), foreign("people", ["boss"], "people", ["id"]),
        foreign("people", ["site"], "sites", ["id"]), foreign("sites", ["head"], "people", ["id"]), foreign("sites", ["head"], "absent", ["id"]),
    ]
    frames = {"people": spark.createDataFrame(people, "id int, boss int, site int"), "sites": spark.createDataFrame(sites, "id int, head int")}
    split = quarantine.split_tables(frames, constraints, [], str(tmp_path))
    expected = plain(tables, constraints, lambda t, r: False)
    assert refusals(split, constraints) == expected
    assert ("people", "1", "orphan") in expected and ("people", "40", "orphan") in expected
    assert {r.id for r in split["people"][0].collect()} == {20, 21, 30}
    assert quarantine.parents_first(["people", "sites"], constraints[:4]) == ["sites", "people"]


def test_keys_of_several_columns_and_references_that_are_no_key(spark, tmp_path):
    codes = [dict(a=1, b="x", c=5), dict(a=1, b="y", c=5), dict(a=2, b="x", c=6), dict(a=2, b="y", c=None)]
    uses = [dict(id=i, a=a, b=b, c=c) for i, (a, b, c) in enumerate([(1, "x", 5), (1, "z", 5), (2, None, 6), (2, "x", 7), (None, "q", 6), (2, "y", None)])]
    constraints = [
        key("codes", ["a", "b"]), key("uses", ["id"]), foreign("uses", ["a", "b"], "codes", ["a", "b"]),
        foreign("uses", ["c"], "codes", ["c"]), foreign("codes", ["c"], "uses", ["c"]),
    ]
    frames = {"codes": spark.createDataFrame(codes, "a int, b string, c int"), "uses": spark.createDataFrame(uses, "id int, a int, b string, c int")}
    split = quarantine.split_tables(frames, constraints, [], str(tmp_path))
    assert refusals(split, constraints) == plain({"codes": codes, "uses": uses}, constraints, lambda t, r: False)
