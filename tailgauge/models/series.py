"""Convert return series from Arrow batches to NumPy arrays within a task, one block of pairs at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class SeriesBlock(NamedTuple):
    """A block of `return_series` rows as matrices with one row per pair, right-padded with zeros."""

    pairs: pa.Array
    days: np.ndarray
    returns: np.ndarray
    is_filled: np.ndarray


def iter_series_blocks(
    batches: Iterable[pa.RecordBatch], pairs_per_block: int
) -> Iterator[SeriesBlock]:
    """Split a task's input into blocks, keeping memory use independent of the number of pairs in the partition."""
    for batch in batches:
        for offset in range(0, batch.num_rows, pairs_per_block):
            chunk = batch.slice(offset, pairs_per_block)
            lengths = chunk["returns"].value_lengths().to_numpy()
            is_filled = np.arange(lengths.max()) < lengths[:, None]
            days = np.zeros(is_filled.shape, dtype=np.int32)
            returns = np.zeros(is_filled.shape)
            days[is_filled] = chunk["days"].flatten().to_numpy()
            returns[is_filled] = chunk["returns"].flatten().to_numpy()
            yield SeriesBlock(chunk["currency_pair"], days, returns, is_filled)
