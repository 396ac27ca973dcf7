"""Runs Python code over a column of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_ROWS = 500


def as_arrow(values: Iterable) -> pa.Array:
    """Values as an Arrow array; a list of numpy arrays becomes one array of lists."""
    if isinstance(values, pa.Array):
        return values
    if isinstance(values, list) and values and isinstance(values[0], np.ndarray):
        offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(values))
    return pa.array(values)


def computed(
    rows: DataFrame, column: str, kept: list[str], fields: str, prepare: Callable[[], Callable[[list], Iterable]]
) -> DataFrame:
    """The columns `kept` of `rows`, unchanged, and the new `fields` (as in SQL's CREATE TABLE).

    `prepare` is called once in each task. What it returns gets the values of `column`, some
    hundred at a time, and gives the values of each new field.
    """
    new = StructType.fromDDL(fields)
    schema = StructType([*[rows.schema[c] for c in kept], *new.fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                added = compute(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *map(as_arrow, added)], names=names)

    return rows.select(list(dict.fromkeys([*kept, column]))).mapInArrow(run, schema)
