"""Conversion between Arrow batches and Python rows, for the few row-at-a-time steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

_BATCH_CHARS, _BATCH_ROWS = 2**22, 4096


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of row tuples, producing rows with ``schema``."""
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def apply_row_udf(
    func: Callable, result_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row's values of ``columns``, transferring them in Arrow batches."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(array.to_pylist() for array in arrays)), result_type
        )

    return arrow_udf(process_batch, from_arrow_type(result_type))(*columns)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer ``rows`` into record batches, flushing at the row or character count threshold."""
    row_type = pa.struct(list(schema))
    buffer = []
    n_chars = 0
    for row in rows:
        buffer.append(row)
        n_chars += sum(len(value) for value in row if isinstance(value, str))
        if n_chars > _BATCH_CHARS or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, n_chars = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
