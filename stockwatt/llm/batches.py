"""Run vectorized kernels on slices of Spark's Arrow batches to bound worker memory.

Slices are sized by the bytes in a kernel's string and binary arguments. Rows are never split, so
an oversized row gets its own slice.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwatt.llm.kernels.arrays import chunk_by_size

SLICE_BYTES = 2 * 1024**2
# Fixed per-row overhead, so that slices of empty strings are also bounded.
ROW_BYTES = 256
VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_rows(
    kernel: Callable[..., Sequence],
    schema: str,
    *input_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct for every row; ``kernel`` returns one array per field of ``schema``."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = (
            _to_record_batch(kernel(*chunk), arrow_schema)
            for chunk in _iter_slices(columns, slice_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # The UDF is deterministic, but marking it otherwise stops a field filter from running it twice.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(*input_cols)


def flat_map_slices(
    kernel: Callable[..., Iterable[Sequence]],
    schema: str,
    df: DataFrame,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows; ``kernel`` yields arrays for ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_slices(batch.columns, slice_bytes):
                yield from (
                    _to_record_batch(result, arrow_schema) for result in kernel(*chunk)
                )

    return df.mapInArrow(apply_kernel, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def _iter_slices(
    columns: Sequence[pa.Array], max_bytes: int
) -> Iterator[list[pa.Array]]:
    row_sizes = np.full(len(columns[0]), ROW_BYTES)
    for column in columns:
        if column.type in VARIABLE_WIDTH_TYPES:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for chunk in chunk_by_size(row_sizes, max_bytes):
        yield [column[chunk] for column in columns]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
