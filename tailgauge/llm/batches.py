"""Utilities for processing Arrow batches with NumPy in small chunks to bound memory usage per task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets: each text's start, then the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than `np.unique` on many small arrays."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def weighted_slices(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Group consecutive items into slices of roughly `target_weight` each. No item is split or dropped."""
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // target_weight)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Group non-null texts into slices whose working arrays fit in the CPU cache. No text is split."""
    return weighted_slices(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES)


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a non-null text column as an Arrow UDF, one slice at a time."""

    @F.arrow_udf(return_type)
    def map_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch[chunk]) for chunk in text_slices(batch)])

    return map_slices(texts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that all rows with the same key are in one batch."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_run_start = int(np.searchsorted(keys, keys[-1]))
        if last_run_start:
            yield combined[:last_run_start]
        pending = combined[last_run_start:]
    if pending is not None:
        yield pending
