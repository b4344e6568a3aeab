"""Add columns computed by Arrow UDFs, processing text in size-bounded slices.

Only the required column is serialized to Python. Worker memory scales with the slice size, or the
longest single text if that is larger, rather than with the partition size.
"""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from abasto.functions.sqltext import quoted
from abasto.llm.arrays import list_lengths, lengths_to_offsets, to_python_strings

SLICE_SIZE = 1 << 22
SLICE_ROWS = 10_000


def sanitize_utf8(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return expr(f"make_valid_utf8(string({quoted(column)}))")


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"work_{uuid.uuid4().hex}"


def iter_slices(
    values: pa.Array, max_size: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` bytes or list items; a larger row gets its own."""
    if pa.types.is_list(values.type):
        sizes = list_lengths(values)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(values):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release freed memory to the OS when the task finishes.

    Spark keeps more Python workers than an executor has cores. Without this, idle workers'
    allocators would retain the peak memory of their largest slice, about 100 MB each.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def add_batch_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``input_col``."""
    limits = slice_size, slice_rows
    return add_batch_columns_chunked(
        df, input_col, lambda batch: [compute(batch)], schema, *limits
    )


def add_batch_columns_chunked(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    schema: str,
    slice_size: int = SLICE_SIZE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Like :func:`add_batch_columns`, but ``compute`` yields large results in chunks of rows."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @releasing_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size, slice_rows):
                for columns in compute(batch[row_slice]):
                    column_fields = zip(columns, fields, strict=True)
                    arrays = [
                        pa.array(column, field.type) for column, field in column_fields
                    ]
                    yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic, or pushing down a filter on a result column would duplicate the UDF.
    udf = arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = temp_column_name()
    output_cols = {name: col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )


def add_columns_from_text(
    df: DataFrame, column: str, compute: Callable[[str], tuple], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each text; null counts as empty."""
    return add_batch_columns(
        df,
        sanitize_utf8(column),
        lambda texts: list(zip(*map(compute, to_python_strings(texts)))),
        schema,
    )
