"""NumPy building blocks that let a task treat many documents in one vectorised step."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length in one flat array; row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Cut `values` into rows of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_arrow(cls, lists: pa.Array) -> "Ragged":
        """The rows of an Arrow list array without nulls."""
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in that order."""
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values marked in `keep`."""
        places = np.flatnonzero(keep)
        return Ragged(self.values[places], np.searchsorted(places, self.bounds))

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Add up per row a whole number or flag that is given for each value."""
        return np.diff(sizes_to_offsets(amounts)[self.bounds])

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Each row's distinct values in ascending order, and how often the row holds them."""
        ordered = Ragged(self.values.copy(), self.bounds)
        for row in ordered:
            row.sort()
        first = run_starts(ordered.values)
        first[self.bounds[:-1][self.sizes > 0]] = True
        return ordered.where(first), np.diff(np.flatnonzero(first), append=len(first))

    def distinct(self) -> "Ragged":
        """Each row's distinct values in ascending order."""
        return self.tally()[0]

    def to_arrow(self) -> pa.ListArray:
        """The rows as lists; unsigned hashes become the bigints with the same bits."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


def concat_rows(*parts: Ragged) -> Ragged:
    """Append the rows of the same number to each other."""
    sizes = sum(part.sizes for part in parts)
    joined = Ragged.of_sizes(np.empty(sizes.sum(), parts[0].values.dtype), sizes)
    filled = joined.bounds[:-1].copy()
    for part in parts:
        joined.values[concat_ranges(filled, part.sizes)] = part.values
        filled += part.sizes
    return joined


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Running totals that begin with 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ascending `keys` hold each wanted value, and the places of those they hold."""
    places = np.searchsorted(keys, wanted)
    found = places < len(keys)
    found[found] = keys[places[found]] == wanted[found]
    return found, places[found]


def mix64(numbers: np.ndarray | int) -> np.ndarray:
    """Map whole numbers one to one onto well-spread 64-bit hashes."""
    hashes = np.atleast_1d(numbers).astype(np.uint64)
    hashes += _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_combine(first: np.ndarray | int, *others: np.ndarray | int) -> np.ndarray:
    """Hash several whole numbers into one, element by element; their order matters."""
    hashes = mix64(first)
    for other in others:
        hashes = mix64(hashes + np.atleast_1d(other).astype(np.uint64, copy=False))
    return hashes


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Log odds as a probability, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
