"""Replacements that hide a value but keep what is equal equal and what differs different.

Without the secret nobody can tell which value a replacement stands for. Values of one ``domain``
share their replacements, so keys still join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A SHA-256 digest in letters, digits, - and _ has so many characters of 6 bits each.
TOKEN_LENGTH = 43
#: Shorter texts could give two of some billion values the same replacement.
SHORTEST_TOKEN = 12
HALF = 31  # bits


def token(secret: str, domain: str, value: Column, length: int = TOKEN_LENGTH) -> Column:
    """Text of at most ``length`` characters for a text; NULL stays NULL."""
    if length < SHORTEST_TOKEN:
        raise ValueError(f"{length} characters are too few to keep the values of {domain!r} apart")
    digest = F.unhex(F.sha2(F.concat(F.lit(f"{secret}:{domain}:"), value), 256))
    return F.substring(F.translate(F.base64(digest), "+/=", "-_"), 1, min(length, TOKEN_LENGTH))


def number(secret: str, domain: str, value: Column) -> Column:
    """An integer for an integer, different for each one from -2^62 to below 2^62.

    The halves of the number are mixed into each other in turn, which can be undone and so never
    gives two numbers the same result. The sign stays.
    """
    mask = (1 << HALF) - 1
    size = F.when(value < 0, -1 - value).otherwise(value).cast("bigint")
    left, right = F.shiftright(size, HALF), size.bitwiseAND(mask)
    for turn in range(4):
        mixed = F.xxhash64(F.lit(f"{secret}:{domain}:{turn}"), right).bitwiseAND(F.lit(mask))
        left, right = right, left.bitwiseXOR(mixed)
    mixed = F.shiftleft(left, HALF).bitwiseOR(right)
    return F.when(value < 0, -1 - mixed).otherwise(mixed)
