"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share one.

Sets are grouped into size bands, within which the Jaccard threshold becomes a bound k on the
Hamming distance between two sets. The item domain is split into more than k / 2 partitions, so two
similar sets differ by at most one item in some partition. Each partition is split into cells, and
all leave-one-out subsets of those cells are enumerated. A set's items in such a subset form a
signature, and the subset that excludes the differing item gives both sets the same signature.

The scheme uses slightly more partitions than the proof requires. This slack lets each set drop its
sparsest signatures, which unrelated sets would share by chance. All sets rank signatures the same
way and keep one more than differences can invalidate, so the first shared one is never dropped.
"""

from fractions import Fraction

import numpy as np

from rentlens.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    hash_combine,
    concat_rows,
    concat_ranges,
)

_BAND_GROWTH = 1.5
_PARTS_HEADROOM = 1.25
# More cells give more signatures, each more selective. Small sets need this, and it costs little.
_CELLS_BELOW_DIFFERENCES = {32: 4, 96: 3}
_MAX_SET_SIZE = 2**31


class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least `threshold`."""

    def __init__(self, threshold: float):
        if not 0.01 <= threshold <= 1:
            raise ValueError(
                f"the threshold must lie between 0.01 and 1, not at {threshold}"
            )
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        limits = [1]
        while limits[-1] < self._largest_partner(_MAX_SET_SIZE):
            limits.append(
                max(
                    self._largest_partner(limits[-1] + 1),
                    int(limits[-1] * _BAND_GROWTH),
                )
            )
        self._band_tops = np.array(limits)

    def reaches(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold; accepts arrays and columns."""
        return intersection_size * self._of >= union_size * self._shared

    def largest_union(self, intersection_size):
        """Return the largest union size that still meets the threshold; accepts columns."""
        return intersection_size * self._of / self._shared

    def signatures(self, sets: Ragged) -> Ragged:
        """Compute signatures for sets of uniformly distributed 64-bit hashes; empty sets have none.

        Two sets are compared in the larger one's band, so a set near the upper limit of its band
        also emits signatures for the next band.
        """
        band = np.searchsorted(self._band_tops, sets.sizes)
        max_band = np.searchsorted(self._band_tops, self._largest_partner(sets.sizes))
        boundary_sets = sets.where(np.repeat(max_band > band, sets.sizes))
        return concat_rows(self._sign(sets, band), self._sign(boundary_sets, max_band))

    def _largest_partner(self, size):
        return size * self._of // self._shared

    def _most_differences(self, size, other_size):
        return (
            (size + other_size) * (self._of - self._shared) // (self._of + self._shared)
        )

    def _sign(self, sets: Ragged, band: np.ndarray) -> Ragged:
        sizes, limit = sets.sizes, self._band_tops[band]
        hamming_bound = self._most_differences(limit, limit)
        n_parts = np.ceil(_PARTS_HEADROOM * (hamming_bound + 1) / 2).astype(
            np.int64
        ) * (sizes > 0)
        below_cutoff = [hamming_bound < cutoff for cutoff in _CELLS_BELOW_DIFFERENCES]
        n_cells = np.select(below_cutoff, list(_CELLS_BELOW_DIFFERENCES.values()), 2)
        subsets, item_sums, item_counts = _enumerate_subsets(sets, n_parts, n_cells)

        max_diffs = self._most_differences(
            sizes, np.minimum(limit, self._largest_partner(sizes))
        )
        # A partition's first difference invalidates all subsets but one; a second invalidates that.
        max_invalidated = max_diffs + (n_cells - 2) * np.minimum(max_diffs, n_parts)
        prefix_len = np.minimum(max_invalidated + 1, subsets.sizes)
        by_count_desc = np.argsort(
            subsets.owners * _MAX_SET_SIZE - item_counts, kind="stable"
        )
        prefix = by_count_desc[concat_ranges(subsets.bounds[:-1], prefix_len)]
        hashes = hash_combine(
            np.repeat(band, prefix_len), subsets.values[prefix], item_sums[prefix]
        )
        return Ragged.of_sizes(hashes, prefix_len)


def _enumerate_subsets(
    sets: Ragged, n_parts: np.ndarray, n_cells: np.ndarray
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each set's subsets, indexed by excluded cell, with their item sums and counts."""
    subsets = Ragged.of_sizes(concat_ranges(0, n_parts * n_cells), n_parts * n_cells)
    set_indices = sets.owners
    high_bits = (sets.values >> np.uint64(32)).astype(np.int64)
    cell_indices = subsets.bounds[set_indices] + high_bits % subsets.sizes[set_indices]
    cell_sums = np.zeros(len(subsets.values), np.uint64)
    np.add.at(cell_sums, cell_indices, sets.values)
    cell_counts = np.bincount(cell_indices, minlength=len(cell_sums))
    cells_per_part = np.repeat(n_cells, n_parts)

    def sum_other_cells(cell_values: np.ndarray) -> np.ndarray:
        part_totals = np.add.reduceat(
            cell_values, sizes_to_offsets(cells_per_part)[:-1]
        )
        return np.repeat(part_totals, cells_per_part) - cell_values

    return subsets, sum_other_cells(cell_sums), sum_other_cells(cell_counts)
