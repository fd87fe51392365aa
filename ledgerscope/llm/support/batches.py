"""Utilities for passing Arrow data to vectorised task code in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgerscope.llm.support.arrays import segment_offsets, is_run_start
from ledgerscope.session import overriding

SLICE_SIZE = 4 << 20


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at about one slice, which also keeps Spark's buffers small."""
    return overriding(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_SIZE * 7 // 8)}
    )


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices at row boundaries.

    Each slice holds at most roughly `size` bytes or list elements of `column`.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = segment_offsets(value_lengths(batch[column]) + 1)
        num_slices = -(-offsets[-1] // size)
        starts = np.flatnonzero(
            is_run_start(offsets[:-1] * num_slices // offsets[-1])
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over one string or list column, with memory use bounded by `size`."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"values": array}) for array in arrays)
        for batch_slice in slice_batches(batches, "values", size):
            yield function(batch_slice["values"])

    return arrow_udf(apply, return_type)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from a partition sorted by non-null integer `keys`."""
    pending, pending_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(is_run_start(*key_columns)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False):
            key = [column[start] for column in key_columns]
            if pending and key != pending_key:
                yield _concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = key
    if pending:
        yield _concat_batches(pending)


def string_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from consecutive segments of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), values
    )


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of consecutive segments of `values`."""
    offsets = (segment_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
