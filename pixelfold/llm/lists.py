"""Ragged arrays stored as flat values plus offsets, for vectorised NumPy operations over a whole batch."""

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(len(indices))
    return indices


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence], dtype) -> Self:
        offsets = sizes_to_offsets([len(row) for row in rows])
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype=np.uint8) -> Self:
        """Convert an Arrow list column, or a string or binary column of packed ``dtype`` values. Null rows are empty."""
        if pa.types.is_list(column.type):
            sizes = pc.list_value_length(column).fill_null(0).to_numpy()
            return cls(
                column.flatten().fill_null(-1).to_numpy().astype(dtype, copy=False),
                sizes_to_offsets(sizes),
            )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_array(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per row. Its last axis must have one entry per value."""
        if weights.dtype == bool:
            return np.diff(np.searchsorted(np.flatnonzero(weights), self.bounds))
        totals = np.zeros((*weights.shape[:-1], self.n_rows), weights.dtype)
        non_empty_rows = np.flatnonzero(self.sizes)
        totals[..., non_empty_rows] = np.add.reduceat(
            weights, self.bounds[non_empty_rows], axis=-1
        )
        return totals

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return self._make((self.values[indices], np.searchsorted(indices, self.bounds)))

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        return self._make(
            (
                self.values.take(concat_ranges(starts, sizes), axis=0),
                sizes_to_offsets(sizes),
            )
        )

    def merged(self, group_offsets: np.ndarray) -> Self:
        """Concatenate adjacent rows into one row per group, as delimited by ``group_offsets``."""
        return self._make((self.values, self.bounds[group_offsets]))

    def extended(self, other: Self) -> Self:
        offsets = np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]])
        return self._make((np.concatenate([self.values, other.values]), offsets))

    def distinct(self) -> Self:
        """Deduplicate the values within each row and sort them in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return self._make((values, self.bounds)).keep(is_first[:-1])
