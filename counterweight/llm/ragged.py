"""Ragged arrays: variable-length rows stored in one flat NumPy array, for vectorised processing of blocks of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the index ranges that begin at ``starts[i]`` and have ``counts[i]`` elements, ``step`` apart."""
    bounds = lengths_to_bounds(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def iter_row_slices(
    bounds: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    """Yield consecutive row slices limited by ``max_size`` and ``max_rows``. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop_by_size = (
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Create a zero-copy view of the bytes in a string or binary array."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> Self:
        utf32_bytes = str(cls.of_bytes(texts).values.data, "utf-8").encode("utf-32-le")
        return cls(
            np.frombuffer(utf32_bytes, np.int32),
            lengths_to_bounds(pc.utf8_length(texts).to_numpy()),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, field: str | None = None) -> Self:
        """Convert an Arrow list array, optionally selecting one struct field. Null lists become empty rows."""
        elements = lists.flatten().field(field) if field else lists.flatten()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(elements.to_numpy(zero_copy_only=False), lengths_to_bounds(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same row bounds and the given values."""
        return type(self)(values, self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return a ragged array whose row ``i`` is ``values[starts[i]:ends[i]]``."""
        return type(self)(
            self.values[expand_ranges(starts, ends - starts)],
            lengths_to_bounds(ends - starts),
        )

    def take(self, rows: np.ndarray) -> Self:
        return self.spans(self.bounds[rows], self.bounds[rows + 1])

    def sums(self, dtype: type | None = None) -> np.ndarray:
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), dtype or self.values.dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        bounds = self.bounds.tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            values[start:end].sort()
        is_first = np.append(mark_run_starts(values), True)
        is_first[self.bounds] = True
        return self.holding(values).where(is_first[:-1])

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` values fits within its row."""
        is_valid_start = np.ones(len(self.values), bool)
        tail_lengths = np.minimum(self.lengths, width - 1)
        is_valid_start[expand_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        return is_valid_start

    def runs(self) -> tuple[Self, np.ndarray]:
        """Return the start offsets, grouped by row, and the end offsets of all maximal runs of equal nonzero values."""
        is_boundary = np.append(mark_run_starts(self.values), True)
        is_boundary[self.bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(self.values[run_bounds[:-1]] != 0)
        starts = run_bounds[nonzero_runs]
        return (
            type(self)(starts, np.searchsorted(starts, self.bounds)),
            run_bounds[nonzero_runs + 1],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
