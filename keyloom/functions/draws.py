"""Keyed pseudo-random draws built from Spark column expressions.

A draw is ``xxhash64(key_text, row_id)`` where ``key_text`` names the seed,
table, column and purpose of the draw.  The result depends only on those
values, never on partitioning, so regenerated rows are identical on any
cluster size.  ``rand(seed)`` is not used because it depends on the partition
layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def draw_key(seed: int, *parts: object) -> str:
    """Text that names one stream of draws."""
    return ":".join([str(seed), *(str(p) for p in parts)])


def uniform(key: str, row_id: Column) -> Column:
    """Uniform double in [0, 1) keyed by ``key`` and the row id."""
    h = F.xxhash64(F.lit(key), row_id.cast("long"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def rand_int(key: str, row_id: Column, lo: int | Column, hi: int | Column) -> Column:
    """Integer in [lo, hi], inclusive, as a long."""
    lo_c = lo if isinstance(lo, Column) else F.lit(int(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(int(hi))
    span = (hi_c - lo_c + F.lit(1)).cast("double")
    return (lo_c + F.floor(uniform(key, row_id) * span)).cast("long")


def pick(key: str, row_id: Column, values: Sequence[object]) -> Column:
    """Uniform choice among ``values``; each list position is equally likely."""
    if not values:
        raise ValueError("pick needs at least one value")
    arr = F.array(*[F.lit(v) for v in values])
    idx = rand_int(key, row_id, 1, len(values)).cast("int")
    return F.element_at(arr, idx)


def pick_from(key: str, row_id: Column, arr: Column) -> Column:
    """Uniform choice among the elements of an array column."""
    idx = (F.floor(uniform(key, row_id) * F.size(arr).cast("double")) + F.lit(1)).cast("int")
    return F.element_at(arr, idx)


def normal(key: str, row_id: Column) -> Column:
    """Standard normal draw by the Box-Muller transform on two keyed uniforms."""
    u1 = F.lit(1.0) - uniform(key + ":n1", row_id)
    u2 = uniform(key + ":n2", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
