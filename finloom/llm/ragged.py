"""Ragged arrays backed by flat values and offsets, used by tasks to store texts, words and token ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Create a view of an Arrow binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0]).view(dtype)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def view(self, dtype: DTypeLike) -> "Ragged":
        """Reinterpret the underlying bytes as ``dtype``."""
        return Ragged(
            self.values.view(dtype),
            self.offsets * self.values.itemsize // np.dtype(dtype).itemsize,
        )

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def rows(self, start: int, stop: int) -> "Ragged":
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray, lengths: np.ndarray | None = None) -> "Ragged":
        """Select rows by index, optionally truncating them to ``lengths``."""
        lengths = self.lengths[indices] if lengths is None else lengths
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def append(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def distinct(self) -> "Ragged":
        """Return a copy with the values of each row sorted and deduplicated."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def sums(self, dtype: DTypeLike = np.float64) -> np.ndarray:
        """Sum each row independently, so neighboring rows cannot affect the result."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column holding the raw bytes of each row."""
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (
                    self.offsets * self.values.itemsize,
                    np.ascontiguousarray(self.values),
                ),
            ),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)
