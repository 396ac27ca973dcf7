"""Masked copies and profiles that name nobody."""

import json

import pytest
from pyspark.sql import functions as F
from keyloom.functions import masks
from keyloom.sources.tables import load


def test_masked_numbers_stay_different(spark):
    values = spark.range(-3000, 3000).union(spark.range(2**62 - 1000, 2**62)).union(spark.range(99999999000, 99999999999))
    masked = [r[0] for r in values.select(masks.number("s", "a", F.col("id"))).collect()]
    assert len(set(masked)) == len(masked) and all(-(2**62) <= v < 2**62 for v in masked)
    with pytest.raises(ValueError):
        masks.token("s", "a", F.col("id"), 5)
