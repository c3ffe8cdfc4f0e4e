"""Apply a Python generator to each row, for file processing that Spark has no built-in for."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 8 * 2**20
# Estimated size of a row, excluding its string and binary values.
ROW_BYTES = 1024


def flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Return the rows that `func` yields for each row of `df`. Omitted columns are null.

    Output is streamed back to Spark in Arrow batches, so one input row may yield any number of rows.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            out for batch in batches for row in batch.to_pylist() for out in func(row)
        )
        for chunk in batched_by_size(rows, _estimate_row_size, BATCH_BYTES):
            yield from pa.Table.from_pylist(chunk, arrow_schema).to_batches()

    return df.mapInArrow(map_batches, spark_schema)


def batched_by_size(
    items: Iterable, size_of: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield batches of consecutive items, flushing once a batch's size reaches or exceeds `limit`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_of(item)) >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _estimate_row_size(row: dict) -> int:
    size = ROW_BYTES
    for value in row.values():
        for element in value if type(value) is list else (value,):
            if type(element) is str or type(element) is bytes:
                size += len(element)
    return size
