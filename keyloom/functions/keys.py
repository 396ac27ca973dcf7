"""Primary-key values as functions of the row id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Table-name keywords and the key prefix each one gives, tried in this order.
PREFIX_KEYWORDS = [
    ("customer", "CUST"), ("account", "ACCT"), ("arrangement", "ARRG"), ("transaction", "TXN"),
    ("collateral", "COLL"), ("company", "COMP"), ("product", "PROD"), ("currency", "CCY"),
    ("country", "CTRY"), ("stmt", "STMT"), ("payment", "PMT"),
]
DEFAULT_KEY_LENGTH = 20
MAX_COUNTER_DIGITS = 8

INT_MAX = {"int2": 32767, "int4": 2147483647, "int8": (1 << 63) - 1}


class KeyOverflow(ValueError):
    pass


def key_prefix(table: str) -> str:
    low = table.lower()
    for word, prefix in PREFIX_KEYWORDS:
        if word in low:
            return prefix
    return table[:4].upper().replace("_", "")


def prefixed_layout(table: str, max_length: int | None, n: int) -> tuple[str, int]:
    """Prefix (already cut) and counter width for ``n`` keys of a text key column."""
    length = max_length or DEFAULT_KEY_LENGTH
    digits = len(str(max(n, 1)))
    if digits > length:
        raise KeyOverflow(f"{n} keys do not fit a text key of length {length} in {table!r}")
    prefix = key_prefix(table)
    width = min(MAX_COUNTER_DIGITS, max(length - len(prefix), digits))
    return prefix[: max(length - width, 0)], width


def prefixed_key(table: str, max_length: int | None, n: int, row_id: Column) -> Column:
    prefix, width = prefixed_layout(table, max_length, n)
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", row_id.cast("long")))


def check_int_fits(udt: str, n: int, table: str) -> None:
    top = INT_MAX.get(udt)
    if top is not None and n > top:
        raise KeyOverflow(f"{n} rows do not fit the {udt} key of {table!r} (maximum {top})")


def uuid_key(seed: int, table: str, column: str, row_id: Column) -> Column:
    """Version-4 layout over a keyed MD5: 8-4-4-4-12 hex, version 4, variant 8 to b."""
    h = F.md5(F.concat(F.lit(f"{seed}:{table}:{column}:uuid:"), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
