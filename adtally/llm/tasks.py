"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Keep slices small: intermediate arrays are a few dozen times the size of the input text.
SLICE_BYTES = 2 << 20

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object built lazily, once per Python worker, from a broadcast argument of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], argument: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"argument": argument})

    def get(self) -> T:
        """Return this worker's instance, caching it for later tasks of the same job."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["argument"])
        return cache["built"]


def map_values(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a string or binary column in slices of about ``SLICE_BYTES``.

    Values are never split, so an oversized value produces a larger slice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch))

    # Marked nondeterministic only to stop the planner from re-evaluating the UDF per reference.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1),
        len(values),
    ]
    return (values[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and row offsets of an array column."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
