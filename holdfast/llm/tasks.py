"""Helpers for passing texts and sorted groups to Python workers in bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.runtime import input_bytes

SMALL_INPUT_BYTES = 24 * 1024 * 1024
MIN_TASK_BYTES = 512 * 1024
CHUNK_ROWS = 500_000


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input across the available cores if it is too small for the scan to split."""
    size_bytes = input_bytes(df)
    if not MIN_TASK_BYTES < size_bytes <= SMALL_INPUT_BYTES:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(parallelism, math.ceil(size_bytes / MIN_TASK_BYTES)))


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that converts rows to Python objects one at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(apply, return_type)


def to_list_array(parts: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow array with one list per NumPy array. Record arrays become lists of structs."""
    values = np.concatenate(parts)
    offsets = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
    if field_names := values.dtype.names:
        values = pa.StructArray.from_arrays(
            [values[name] for name in field_names], field_names
        )
    return pa.ListArray.from_arrays(offsets, values)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield chunks of NumPy columns without splitting a group across chunks.

    The batches must be sorted by their first column, the grouping key.
    """
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        if len(buffer) >= CHUNK_ROWS:
            keys = buffer.column(0).to_numpy()
            if last_group_start := np.searchsorted(keys, keys[-1]):
                yield [
                    column.to_numpy()
                    for column in buffer.slice(0, last_group_start).columns
                ]
                buffer = buffer.slice(last_group_start)
    if buffer:
        yield [column.to_numpy() for column in buffer.columns]


def expand_ranges(
    first: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges, given by start and length, into parallel arrays of (range index, value)."""
    range_idx = np.repeat(np.arange(len(first)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first - np.cumsum(counts) + counts)[range_idx],
    )
