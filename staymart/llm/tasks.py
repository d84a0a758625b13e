"""Utilities for running Python code in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_SIZE = 2**21


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `max_size`. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the length of each list. Structs are sized by their first field."""
    if pa.types.is_struct(values.type):
        return get_value_sizes(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the total size of `column` in each batch."""
    for batch in batches:
        for row_slice in iter_bounded_slices(get_value_sizes(batch[column]), max_size):
            yield batch[row_slice]


def make_batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `batch_fn` on one size-bounded slice of values at a time.

    Nested calls to these UDFs run in the same Python worker.
    """

    @F.arrow_udf(return_type)
    def batched_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_bounded_slices(get_value_sizes(values), SLICE_SIZE):
                yield batch_fn(values[row_slice])

    # Mark as nondeterministic so the optimizer does not evaluate the UDF twice when filtering on its result.
    return batched_udf.asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Broadcast `factory` with its closure and return a getter for its result.

    Each Python worker calls `factory` once and caches the result across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "result" not in state:
            state["result"] = pickle.loads(state["recipe"])()
        return state["result"]

    return get_or_create


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split flat `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
