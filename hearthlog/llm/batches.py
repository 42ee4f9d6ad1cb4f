"""Helpers for applying Python functions to Spark columns and groups in bounded-size batches."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_SIZE = 1 << 20
_ROWS_PER_RESULT_BATCH = 500
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = "4m"


def text_or_empty(text: Column | str) -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to slices of a string or array column, producing one result per row."""

    @arrow_udf(return_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(SparkSession.active())
    return process_slices(values)


def iter_slices(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield slices of up to ``max_size`` bytes or elements. A larger value gets its own slice."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:end]
        start = end


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offsets of a string, binary or list array, including the end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large else np.int32, count
    )
    return offsets[values.offset :].astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes and their offsets into it."""
    offsets = get_offsets(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes named tuples and yields plain tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_cls = namedtuple("Record", column_names)
        records = (
            row
            for batch in batches
            for row in map(record_cls, *map(_to_python_values, batch.columns))
        )
        results = iter(func(records))
        while chunk := list(islice(results, _ROWS_PER_RESULT_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator over its rows, sorted by ``order_by``.

    Unlike ``applyInArrow``, this never loads a whole group into memory, and per-group overhead is
    low.
    """
    key_indices = [df.columns.index(key) for key in keys]

    def process_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(
            records, lambda record: tuple(record[i] for i in key_indices)
        ):
            yield from func(key, group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and idle workers retain their peak memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)


def _to_python_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
