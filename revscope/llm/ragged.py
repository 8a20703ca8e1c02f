"""Variable-length lists stored as flat value and offset arrays for vectorised NumPy operations."""

from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from revscope.llm.blocks import to_arrow_array


class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Build one row of consecutive integers for each start and size."""
        offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
        return cls(
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), offsets
        )

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Self:
        """Convert from a numeric Arrow list array. Null lists become empty rows."""
        return cls.of_sizes(
            list_array.flatten().to_numpy(),
            list_array.value_lengths().fill_null(0).to_numpy(),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), to_arrow_array(self.values)
        )

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat indices to row indices and positions within those rows."""
        row_indices = np.searchsorted(self.offsets, indices, side="right") - 1
        return row_indices, indices - self.offsets[row_indices]

    def slices(self, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Copy slices of the flat values into a new array with one row per slice."""
        indices = self.ranges(starts, sizes)
        return type(self)(self.values[indices.values], indices.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted_sets(self) -> Self:
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = flag_run_starts(values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return type(self)(values, self.offsets).where(is_run_start)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce an array aligned with ``self.values`` to one value per row. Empty rows reduce to 0."""
        result = np.zeros(len(self.sizes), values.dtype)
        is_nonempty = self.sizes > 0
        result[is_nonempty] = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        return result


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal elements."""
    starts = np.flatnonzero(flag_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def isin_sorted(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Test each value for membership in ``sorted_set`` using binary search."""
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set[np.searchsorted(sorted_set[:-1], values)] == values
