"""Column values chosen by name rules and type rules, as Spark expressions.

Each function returns a typed Column computed from keyed draws on the row id,
with every range first cut to what the declared column type can hold.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.draws import pick, rand_int, uniform
from keyloom.functions.keys import uuid_key

# Plain words used for sentences, single-word codes and JSON keys.
WORDS = [
    "account", "amount", "annual", "asset", "audit", "balance", "bank", "branch", "budget", "capital",
    "card", "cash", "charge", "client", "closing", "credit", "current", "daily", "debit", "deposit",
    "due", "entry", "exchange", "fee", "fixed", "fund", "general", "grant", "holding", "income",
    "interest", "invoice", "issue", "ledger", "limit", "loan", "margin", "monthly", "net", "notice",
    "offer", "open", "order", "payment", "period", "policy", "premium", "rate", "receipt", "record",
    "refund", "reserve", "review", "risk", "saving", "service", "settle", "share", "statement", "term",
    "total", "transfer", "value", "yield",
]

TENORS = [1, 3, 6, 12, 24, 36, 60, 120]
DATE_START = dt.date(2010, 1, 1)
BIRTH_MIN_DAYS, BIRTH_MAX_DAYS = 6570, 29200
FUTURE_MAX_DAYS = 3650
SENTENCE_WORDS = (3, 8)
DEFAULT_VARCHAR_LENGTH = 50
LONG_VARCHAR_WORDS = 5

INT_TOP = {"int2": 32767, "int4": 2147483647, "int8": (1 << 63) - 1}


def numeric_max(precision: int | None, scale: int | None) -> Decimal | None:
    """Largest value a numeric(p, s) column holds, or None when unbounded."""
    if precision is None:
        return None
    s = scale or 0
    return Decimal(10) ** (precision - s) - Decimal(1).scaleb(-s)


def type_top(udt: str, precision: int | None, scale: int | None) -> Decimal | None:
    if udt in INT_TOP:
        return Decimal(INT_TOP[udt])
    if udt == "numeric":
        return numeric_max(precision, scale)
    return None


def scaled_decimal(units: Column, decimals: int) -> Column:
    """``units / 10^decimals`` as an exact decimal."""
    if decimals == 0:
        return units.cast("decimal(38,0)")
    return units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-decimals))


def bounded_number(key: str, rid: Column, lo: Decimal, hi: Decimal, decimals: int, udt: str) -> Column:
    """Uniform number on the grid of ``decimals`` places within [lo, hi]."""
    step = Decimal(10) ** decimals
    lo_u = int((lo * step).to_integral_value(rounding="ROUND_CEILING"))
    hi_u = int((hi * step).to_integral_value(rounding="ROUND_FLOOR"))
    units = rand_int(key, rid, lo_u, hi_u)
    if udt in ("float4", "float8"):
        return units.cast("double") / F.lit(float(step))
    if udt in INT_TOP:
        return units
    return scaled_decimal(units, decimals)


def day_between(key: str, rid: Column, start: dt.date, end: dt.date) -> Column:
    """Uniform day in [start, end]."""
    span = max((end - start).days, 0)
    return F.date_add(F.lit(start), rand_int(key, rid, 0, span).cast("int"))


def second_between(key: str, rid: Column, start: dt.date, end: dt.date) -> Column:
    """Uniform whole-second timestamp from ``start`` 00:00:00 to ``end`` 23:59:59."""
    span = max((end - start).days, 0) * 86400 + 86399
    offset = rand_int(key, rid, 0, span)
    base = F.lit(dt.datetime(start.year, start.month, start.day)).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", offset, base)


def letters(key: str, rid: Column, count: int, base: int = 65) -> Column:
    return F.concat(*[F.char(rand_int(f"{key}:l{i}", rid, base, base + 25)) for i in range(count)])


def words(key: str, rid: Column, count: Column) -> Column:
    """``count`` words drawn independently, joined by spaces."""
    arr = F.array(*[F.lit(w) for w in WORDS])
    n = len(WORDS)
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), count.cast("int")),
            lambda i: F.element_at(
                arr,
                (F.floor(F.shiftrightunsigned(F.xxhash64(F.lit(key), rid.cast("long"), i), 11).cast("double")
                         / F.lit(float(1 << 53)) * F.lit(float(n))) + F.lit(1)).cast("int"),
            ),
        ),
        " ",
    )


def sentence(key: str, rid: Column) -> Column:
    body = words(key + ":w", rid, rand_int(key + ":k", rid, *SENTENCE_WORDS))
    return F.concat(F.upper(F.substring(body, 1, 1)), F.substring(body, 2, 1 << 20), F.lit("."))


def varchar_value(key: str, rid: Column, length: int | None) -> Column:
    n = length or DEFAULT_VARCHAR_LENGTH
    if n == 1:
        v = pick(key, rid, ["Y", "N"])
    elif n <= 10:
        v = letters(key, rid, min(n, 6))
    elif n <= 50:
        v = pick(key, rid, WORDS)
    else:
        v = words(key + ":w", rid, F.lit(LONG_VARCHAR_WORDS))
    return F.substring(v, 1, n)


def ipv4(key: str, rid: Column) -> Column:
    return F.concat_ws(
        ".",
        rand_int(key + ":a", rid, 1, 254).cast("string"),
        rand_int(key + ":b", rid, 0, 255).cast("string"),
        rand_int(key + ":c", rid, 0, 255).cast("string"),
        rand_int(key + ":d", rid, 1, 254).cast("string"),
    )


def json_object(key: str, rid: Column) -> Column:
    return F.to_json(F.struct(pick(key + ":k", rid, WORDS).alias("key"), rand_int(key + ":v", rid, 1, 999).alias("value")))


def rule_value(
    rule: str,
    key: str,
    rid: Column,
    *,
    udt: str,
    max_length: int | None,
    precision: int | None,
    scale: int | None,
    column_name: str,
    as_of: dt.date,
    window: tuple[dt.date, dt.date] | None = None,
    seed: int = 0,
    table: str = "",
    domain_values: tuple[str, ...] | None = None,
) -> Column:
    """Value of one cell under ``rule``; the result is cast by the caller."""
    top = type_top(udt, precision, scale)
    if rule == "domain":
        return pick(key, rid, list(domain_values or ()))
    if rule in ("birth_date", "future_date", "date"):
        if window is not None:
            return day_between(key, rid, window[0], window[1])
        if rule == "birth_date":
            return F.date_sub(F.lit(as_of), rand_int(key, rid, BIRTH_MIN_DAYS, BIRTH_MAX_DAYS).cast("int"))
        if rule == "future_date":
            return F.date_add(F.lit(as_of), rand_int(key, rid, 0, FUTURE_MAX_DAYS).cast("int"))
        return day_between(key, rid, DATE_START, as_of)
    if rule == "timestamp":
        start, end = window if window is not None else (DATE_START, as_of)
        return second_between(key, rid, start, end)
    if rule == "amount":
        decimals = 2 if udt != "numeric" else min(2, scale or 0)
        hi = Decimal("5000000.00") if top is None else min(Decimal("5000000.00"), top)
        return bounded_number(key, rid, Decimal("100.00"), hi, decimals, udt)
    if rule == "rate":
        decimals = 6 if udt != "numeric" else min(6, scale or 0)
        lo = max(Decimal("0.001"), Decimal(1).scaleb(-decimals))
        hi = Decimal(25) if top is None else min(Decimal(25), top)
        return bounded_number(key, rid, lo, hi, decimals, udt)
    if rule == "quantity":
        hi = 999 if top is None else int(min(Decimal(999), top))
        return rand_int(key, rid, 1, hi)
    if rule == "tenor":
        allowed = [t for t in TENORS if top is None or t <= top]
        return pick(key, rid, allowed)
    if rule == "flag":
        return pick(key, rid, ["Y", "N"])
    if rule == "version_no":
        return rand_int(key, rid, 1, 999 if column_name.lower() == "curr_no" else 10)
    if rule == "uuid":
        return uuid_key(seed, table, column_name, rid)
    if rule == "int":
        hi = min(2147483647, INT_TOP.get(udt, 2147483647))
        return rand_int(key, rid, 1, hi)
    if rule == "decimal":
        p = 10 if precision is None or precision > 20 else precision
        s = min(2 if scale is None else scale, p - 1)
        m = Decimal(min(10 ** max(p - s, 1) - 1, 9_999_999))
        return bounded_number(key, rid, Decimal(0), m if top is None else min(m, top), s, udt)
    if rule == "bool":
        return uniform(key, rid) < F.lit(0.5)
    if rule == "time":
        return F.format_string("%02d:%02d:00", rand_int(key + ":h", rid, 0, 23), rand_int(key + ":m", rid, 0, 59))
    if rule == "json":
        return json_object(key, rid)
    if rule == "text":
        return sentence(key, rid)
    if rule == "varchar":
        return varchar_value(key, rid, max_length)
    if rule == "bytes":
        return F.unhex(F.md5(F.concat(F.lit(key + ":"), rid.cast("string"))))
    if rule == "ipv4":
        return ipv4(key, rid)
    if rule == "interval":
        return F.make_dt_interval(rand_int(key, rid, 1, 365).cast("int"))
    if rule == "fallback":
        return letters(key, rid, 6, base=97)
    raise ValueError(f"no value rule {rule!r} for column {column_name!r}")


def as_text(value: Column, spark_type: str) -> Column:
    """Render a generated value as text for reports."""
    if spark_type.startswith("interval"):
        return F.concat(F.extract(F.lit("DAY"), value).cast("string"), F.lit(" days"))
    if spark_type == "binary":
        return F.lower(F.hex(value))
    if spark_type == "boolean":
        return F.when(value, F.lit("true")).when(~value, F.lit("false"))
    return value.cast("string")
