"""Process Spark rows with NumPy in Arrow chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# NumPy uses tens of bytes per byte of text and is fastest when the working set fits in CPU cache.
CHUNK_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def to_utf8_bytes(text_col: str, keep_null: bool = False) -> Column:
    """Cast a text column to UTF-8 bytes. Nulls become empty unless `keep_null` is set."""
    text = col(text_col).cast("string")
    return (text if keep_null else coalesce(text, lit(""))).cast("binary")


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each chunk of `input_col`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in _split_by_size(
                values, _estimate_byte_sizes(values), chunk_bytes
            ):
                yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark may evaluate it once per reference to its result.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    return flatten_struct(
        df.select("*", udf(input_col).alias(result_col)), result_col, spark_schema.names
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func`, which yields columnar output, to each chunk of `df`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield from func(chunk)

    return map_partitions(df, process_batches, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func`, which yields columnar output, to each partition's record batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_chunks`, but pass `func` batches of complete `key` groups and their offsets.

    Many small groups are processed per call. The caller must ensure that no group is large.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(rows[key].to_numpy())[:-1]
            if len(offsets) > 1:
                yield from func(rows[: offsets[-1]], offsets)
            pending = [rows[offsets[-1] :]]
        for rows in pending:
            yield from func(rows, np.array([0, len(rows)]))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_batches, schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks, each ending at the row that reaches a `chunk_bytes` boundary."""
    for batch in batches:
        yield from _split_by_size(
            batch, sum(map(_estimate_byte_sizes, batch.columns)), chunk_bytes
        )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal `values`, plus the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, plus the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid4().hex[:12]}"


def flatten_struct(
    df: DataFrame, struct_col: str, field_names: Iterable[str]
) -> DataFrame:
    """Promote the given fields of `struct_col` to top-level columns and drop the struct."""
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _split_by_size(rows, sizes: np.ndarray, chunk_bytes: int) -> Iterator:
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    ):
        yield rows[start:end]


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    dtype = values.type
    if pa.types.is_struct(dtype):
        return sum(map(_estimate_byte_sizes, values.flatten()))
    if pa.types.is_list(dtype):
        return (
            8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            + 8
        )
    if pa.types.is_primitive(dtype):
        return np.full(len(values), 8)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 8
