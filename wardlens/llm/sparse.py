"""Hashed feature vectors in compressed sparse row (CSR) format."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlens.llm.chunks import Columns, expand_ranges

SPARSE_COLUMNS = "slots array<int>, weights array<float>"


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``slots`` (indices) and ``weights``."""

    bounds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def count(cls, entries: np.ndarray, slot_bits: int, n_rows: int) -> "SparseRows":
        """Build a count matrix from entries encoded as ``(row << slot_bits) + slot``."""
        distinct, counts = np.unique(entries, return_counts=True)
        offsets = np.searchsorted(
            distinct >> slot_bits, np.arange(n_rows + 1, dtype=distinct.dtype)
        )
        return cls(
            offsets,
            (distinct & ((1 << slot_bits) - 1)).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        """Build sparse rows from an Arrow table containing ``SPARSE_COLUMNS``."""
        slots = table["slots"].combine_chunks()
        weights = table["weights"].combine_chunks()
        offsets = np.append(
            0, np.cumsum(slots.value_lengths().to_numpy(), dtype=np.int64)
        )
        return cls(offsets, slots.flatten().to_numpy(), weights.flatten().to_numpy())

    def to_arrow(self) -> Columns:
        """Convert to Arrow arrays matching the ``SPARSE_COLUMNS`` schema."""
        offsets = pa.array(self.bounds, pa.int32())
        return {
            name: pa.ListArray.from_arrays(offsets, getattr(self, name))
            for name in ("slots", "weights")
        }

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        starts = self.bounds[row_indices]
        ends = self.bounds[row_indices + 1]
        _, entries = expand_ranges(starts, ends)
        return SparseRows(
            np.append(0, np.cumsum(ends - starts)),
            self.slots[entries],
            self.weights[entries],
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds), axis=0)

    def sum(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row. Values may be scalars or vectors."""
        is_nonempty = np.diff(self.bounds) > 0
        sums = np.zeros((len(is_nonempty), *entry_values.shape[1:]), entry_values.dtype)
        sums[is_nonempty] = np.add.reduceat(entry_values, self.bounds[:-1][is_nonempty])
        return sums

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per slot."""
        return self.sum(matrix.take(self.slots, axis=0) * self.weights[:, None])
