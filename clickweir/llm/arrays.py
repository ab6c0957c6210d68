"""Run vectorized Python on size-limited slices of a column, with supporting Arrow and NumPy helpers."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickweir.operators.projection import with_computed_once


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(col_name: str) -> Column:
    """Return a string column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name)), lit(""))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], pa.StructArray | list],
    schema_ddl: str,
    slice_size: int = 2**20,
) -> DataFrame:
    """Apply ``compute`` to slices of a column and add its results (struct array or tuples) as ``schema_ddl`` columns.

    Only ``source`` is serialized to Python, and worker memory scales with ``slice_size`` rather than
    partition size. Other columns pass through unless replaced by an output field of the same name.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(compute, iter_slices(batch, slice_size)):
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )

    result_col = temp_column_name()
    computed_df = with_computed_once(
        df, **{result_col: arrow_udf(compute_slices, schema)(source)}
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` bytes, list elements or structs, without splitting a value.

    Unused Arrow memory is released to the OS after each slice, so long-lived workers do not stay at peak usage.
    """
    if pa.types.is_struct(values.type):
        lengths = np.ones(len(values), np.int64)
    else:
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_fn(values).fill_null(0).to_numpy() + 1
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // slice_size).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
        pa.default_memory_pool().release_unused()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order; sorting is faster than ``np.unique``'s hash table."""
    values = np.sort(values)
    return values[find_run_starts(values)]
