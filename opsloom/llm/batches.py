"""Python UDFs over size-bounded Arrow batches, and indexing helpers for flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 * 1024 * 1024
_ROWS_PER_BATCH = 10_000


def apply_arrow_udf(
    function: Callable[..., pa.Array], result_type: str, *inputs: Column
) -> Column:
    """Apply `function` as a vectorized UDF that receives one Arrow array per input column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(*batch.flatten()) for batch in _iter_with_memory_release(batches)
        )

    configure_workers()
    input_struct = F.struct(
        *[column.alias(f"_{index}") for index, column in enumerate(inputs)]
    )
    return F.arrow_udf(apply, result_type)(input_struct)


def apply_scalar_udf(
    function: Callable[..., object], result_type: str, *inputs: Column
) -> Column:
    """Apply a scalar `function` row by row using `apply_arrow_udf`."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in iter_rows(arrays)], arrow_type)

    return apply_arrow_udf(apply, result_type, *inputs)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each partition's batches. It must yield lists of column values."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in function(_iter_with_memory_release(batches)):
            yield pa.record_batch(arrays, schema=arrow_schema)

    configure_workers()
    return df.mapInArrow(apply, schema)


def flat_map(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `function` to each row's values using `map_batches`, producing zero or more rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        input_rows = (row for batch in batches for row in iter_rows(batch.columns))
        output_rows = (result for row in input_rows for result in function(*row))
        return (
            list(zip(*results)) for results in batched(output_rows, _ROWS_PER_BATCH)
        )

    return map_batches(df, apply, schema)


def configure_workers() -> None:
    """Limit the session's Arrow batch size to `BATCH_BYTES` to bound worker memory.

    In local mode, also default the workers' `PYTHONPATH` so they can import this package.
    """
    spark = SparkSession.active()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if spark.sparkContext.master.startswith("local"):
        root = str(Path(__file__).resolve().parents[2])
        spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def _iter_with_memory_release[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield batches, releasing unused Arrow memory after each one.

    Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def iter_rows(arrays: Iterable[pa.Array]) -> Iterator[tuple]:
    """Iterate over equal-length arrays as row tuples."""
    return zip(*[array.to_pylist() for array in arrays])


def flatten_binary_array(
    array: pa.BinaryArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and element offsets of a binary array with no nulls."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one; the first is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
