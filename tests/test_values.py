"""Ranges and formats of generated values, one row of rules at a time."""

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyloom.functions.values import TENORS, WORDS, as_text, rule_value

ROWS = 2000
AS_OF = dt.date(2026, 12, 31)
DAY = dt.timedelta(days=1)

#: Rule, engine type, declared length, precision, scale and column name of every generated column.
COLUMNS = {
    "birth": ("birth_date", "date", None, None, None, "birth_date"),
    "maturity": ("future_date", "date", None, None, None, "maturity_date"),
    "opened": ("date", "date", None, None, None, "open_date"),
    "booked": ("timestamp", "timestamp", None, None, None, "booked_at"),
    "amount": ("amount", "numeric", None, 18, 2, "amount"),
    "small_amount": ("amount", "numeric", None, 5, 2, "amount"),
    "rate": ("rate", "numeric", None, 9, 6, "rate"),
    "quantity": ("quantity", "int4", None, None, None, "quantity"),
    "tenor": ("tenor", "int4", None, None, None, "tenor"),
    "flag": ("flag", "bpchar", 1, None, None, "is_open"),
    "version": ("version_no", "int4", None, None, None, "m"),
    "current": ("version_no", "int4", None, None, None, "curr_no"),
    "key": ("uuid", "uuid", None, None, None, "id"),
    "small_int": ("int", "int2", None, None, None, "n"),
    "any_int": ("int", "int8", None, None, None, "n"),
    "decimal": ("decimal", "numeric", None, 4, 4, "d"),
    "bool": ("bool", "bool", None, None, None, "b"),
    "time": ("time", "time", None, None, None, "t"),
    "json": ("json", "jsonb", None, None, None, "j"),
    "text": ("text", "text", None, None, None, "x"),
    "code": ("varchar", "varchar", 4, None, None, "c"),
    "letter": ("varchar", "varchar", 1, None, None, "c"),
    "word": ("varchar", "varchar", 20, None, None, "c"),
    "phrase": ("varchar", "varchar", 60, None, None, "c"),
    "bytes": ("bytes", "bytea", None, None, None, "y"),
    "address": ("ipv4", "inet", None, None, None, "a"),
    "interval": ("interval", "interval", None, None, None, "i"),
    "unknown": ("fallback", "mood", None, None, None, "u"),
    "listed": ("domain", "varchar", 10, None, None, "state"),
}


def generated(spark, window=None, columns=COLUMNS, partitions=None):
    def value(name):
        rule, udt, length, precision, scale, column = columns[name]
        cell = rule_value(
            rule, f"42:t:{name}", F.col("id"), udt=udt, max_length=length, precision=precision, scale=scale,
            column_name=column, as_of=AS_OF, window=window, seed=42, table="t", domain_values=("OPEN", "SHUT", "HELD"),
        )
        return cell.alias(name)

    return spark.range(1, ROWS + 1, 1, partitions).select(*map(value, columns))


@pytest.fixture(scope="module")
def values(spark) -> dict[str, list]:
    table = generated(spark)
    table = table.withColumn("interval", as_text(F.col("interval"), "interval day"))
    rows = table.collect()
    return {name: [r[name] for r in rows] for name in COLUMNS}


@pytest.mark.parametrize(
    "name, low, high",
    [
        ("birth", AS_OF - 29_200 * DAY, AS_OF - 6_570 * DAY),
        ("maturity", AS_OF, AS_OF + 3_650 * DAY),
        ("opened", dt.date(2010, 1, 1), AS_OF),
        ("booked", dt.datetime(2010, 1, 1), dt.datetime(2026, 12, 31, 23, 59, 59)),
        ("amount", Decimal("100.00"), Decimal("5000000.00")),
        ("small_amount", Decimal("100.00"), Decimal("999.99")),
        ("rate", Decimal("0.001"), Decimal(25)),
        ("quantity", 1, 999),
        ("current", 1, 999),
        ("small_int", 1, 32_767),
        ("any_int", 1, 2_147_483_647),
    ],
)
def test_values_fill_their_range_evenly(values, name, low, high):
    found = values[name]
    assert low <= min(found) and max(found) <= high
    tenth = (high - low) / 10
    allowed = 4 * (ROWS * 0.1 * 0.9) ** 0.5
    assert abs(sum(v < low + tenth for v in found) - ROWS / 10) <= allowed
    assert abs(sum(v > high - tenth for v in found) - ROWS / 10) <= allowed


@pytest.mark.parametrize(
    "name, allowed",
    [
        ("tenor", set(TENORS)),
        ("flag", {"Y", "N"}),
        ("letter", {"Y", "N"}),
        ("version", set(range(1, 11))),
        ("bool", {True, False}),
        ("listed", {"OPEN", "SHUT", "HELD"}),
        ("word", {w[:20] for w in WORDS}),
    ],
)
def test_lists_are_used_whole_and_evenly(values, name, allowed):
    assert set(values[name]) == allowed
    share = 1 / len(allowed)
    spread = 5 * (ROWS * share * (1 - share)) ** 0.5
    assert all(abs(values[name].count(v) - ROWS * share) <= spread for v in allowed)


@pytest.mark.parametrize(
    "name, pattern",
    [
        ("key", r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"),
        ("time", r"([01]\d|2[0-3]):[0-5]\d:00"),
        ("text", r"[A-Z]\S*( \S+){2,7}\."),
        ("code", r"[A-Z]{4}"),
        ("phrase", r"\S+( \S+)+ ?"),
        ("address", r"\d{1,3}(\.\d{1,3}){3}"),
        ("interval", r"([1-9]|[1-9]\d|[12]\d\d|3[0-5]\d|36[0-5]) days"),
        ("unknown", r"[a-z]{6}"),
    ],
)
def test_text_formats(values, name, pattern):
    assert [v for v in values[name] if not re.fullmatch(pattern, v)] == []


def test_structured_values(values):
    assert len(set(values["key"])) == ROWS
    assert {len(v) for v in values["bytes"]} == {16}
    assert max(map(len, values["phrase"])) <= 60
    assert all(0 <= int(part) <= 255 for v in values["address"] for part in v.split("."))
    for text in values["json"]:
        key, number = json.loads(text).values()
        assert isinstance(key, str) and 1 <= number <= 999
    assert all(0 <= v <= 9 and -v.as_tuple().exponent == 3 for v in values["decimal"])


def test_a_scenario_window_replaces_the_range_of_days(spark):
    window = (dt.date(2024, 2, 28), dt.date(2024, 3, 1))
    days = {name: COLUMNS[name] for name in ("birth", "maturity", "opened")}
    rows = generated(spark, window, days).collect()
    expected = {window[0] + i * DAY for i in range(3)}
    assert all({r[name] for r in rows} == expected for name in days)


def test_values_do_not_depend_on_partitions(spark):
    one, seven = (generated(spark, partitions=n).drop("interval").collect() for n in (1, 7))
    assert one == seven
