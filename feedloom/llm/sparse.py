"""Sparse matrix operations and training utilities shared by the text classifiers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from feedloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format. Duplicate column entries within a row are summed."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        offsets = lengths_to_offsets(
            np.concatenate([matrix.lengths for matrix in matrices])
        )
        return cls(
            offsets,
            np.concatenate([m.columns for m in matrices]),
            np.concatenate([m.values for m in matrices]),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return replace(self, values=values.astype(np.float32))

    def scale_rows(self, factors: np.ndarray) -> "SparseRows":
        return self.with_values(self.values * np.repeat(factors, self.lengths))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def without_zeros(self) -> "SparseRows":
        nonzero = np.flatnonzero(self.values)
        return SparseRows(
            np.searchsorted(nonzero, self.bounds),
            self.columns[nonzero],
            self.values[nonzero],
        )

    def append(self, columns: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Append the same number of entries to every row, given as matrices of column indices and values."""
        insert_positions = np.repeat(self.bounds[1:], values.shape[1])
        columns = np.insert(
            self.columns,
            insert_positions,
            np.broadcast_to(columns, values.shape).ravel(),
        )
        offsets = lengths_to_offsets(self.lengths + values.shape[1])
        return SparseRows(
            offsets, columns, np.insert(self.values, insert_positions, values.ravel())
        )

    def compose(self, other: "SparseRows") -> "SparseRows":
        """Multiply by another sparse matrix."""
        scaled_rows = other.take(self.columns).scale_rows(self.values)
        return replace(scaled_rows, bounds=scaled_rows.bounds[self.bounds])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix."""
        terms = dense.take(self.columns, axis=0) * self.values.reshape(
            -1, *[1] * (dense.ndim - 1)
        )
        sums = np.zeros((len(self.bounds) - 1, *dense.shape[1:]), terms.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(terms, self.bounds[:-1][non_empty])
        return sums

    def transposed_dot(self, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Multiply the transpose by a dense matrix. Return the column indices in use and their rows of the product."""
        encoded = pa.array(self.columns).dictionary_encode()
        column_codes = encoded.indices.to_numpy()
        rows = offsets_to_row_indices(self.bounds)
        sums = [
            np.bincount(
                column_codes, self.values * factors[rows], len(encoded.dictionary)
            )
            for factors in dense.T
        ]
        return encoded.dictionary.to_numpy(), np.stack(sums, axis=1)


class AdaGrad:
    """AdaGrad optimizer that updates a parameter array in place with per-parameter adaptive learning rates."""

    def __init__(self, parameters: np.ndarray, rate: float, damping: float = 1e-8):
        self._parameters, self._rate = parameters, rate
        self._squares = np.full_like(parameters, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._parameters[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])


def iter_mini_batches(
    num_rows: int, size: int, epochs: int, min_steps: int
) -> Iterator[np.ndarray]:
    """Yield batches of row indices, shuffled with a fixed seed. Runs extra full epochs to reach ``min_steps``."""
    rng = np.random.default_rng(0)
    steps_per_epoch = -(-num_rows // size)
    for _ in range(max(epochs, -(-min_steps // steps_per_epoch)) if num_rows else 0):
        yield from np.array_split(rng.permutation(num_rows), steps_per_epoch)


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))
