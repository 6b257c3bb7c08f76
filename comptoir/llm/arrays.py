"""Numpy building blocks for the work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIR_BATCH_SIZE = 2**17


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges that weigh less than ``limit`` without their last row."""
    cuts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return pairwise([*cuts.tolist(), len(weights)])


def range_pairs(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row number beside each integer of its range, a bounded number of pairs at a time."""
    lengths = np.maximum(ends - starts, 0)
    for low, high in split_by_weight(lengths, PAIR_BATCH_SIZE):
        rows = np.repeat(np.arange(low, high), lengths[low:high])
        yield rows, concat_ranges(starts[low:high], lengths[low:high])


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a record batch or of a table, in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View each value of a string or binary column as an array. Null is empty."""
        column = to_contiguous_array(column).cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array, field: str | None = None) -> "Ragged":
        """A column of lists of numbers, or one field of lists of structs. Null is empty."""
        values = column.flatten().field(field) if field else column.flatten()
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(values.to_numpy(zero_copy_only=False), lengths_to_offsets(lengths))

    def to_bytes(self) -> pa.Array:
        """A binary column with the bytes of each row."""
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """A list column with the values of each row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The rows in which some positions of ``values`` lie."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many values of each row a mask selects."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> "Ragged":
        """The same rows, with only the values that a mask selects."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in the given order."""
        return Ragged.from_bytes(self.to_bytes().take(rows), self.values.dtype)


def gather_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """One row for each range of an array. Ranges may overlap."""
    return Ragged(
        values[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
