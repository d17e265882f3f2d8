"""A keyed, invertible permutation of an integer range that any task can evaluate without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8


class FeistelPermutation:
    """A pseudo-random bijection of ``0 .. size - 1``.

    A balanced Feistel network permutes the smallest domain with an even bit width that holds ``size`` values. The
    network is reapplied to out-of-range outputs until they are back in range (cycle-walking), which takes fewer
    than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, lambda x: self._network(x, self._keys))

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, lambda x: self._network(x, self._keys[::-1]))

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"a value is outside 0 .. {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in round_keys:
            left, right = right, left ^ (
                _splitmix64_finalize(right ^ key) & self._half_mask
            )
        # Swap the halves so that running the same network with reversed round keys gives the inverse.
        return right << self._half_bits | left


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to mix the bits of each value."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
