"""A generalised additive model with pairwise interactions (GA2M; Lou et al., 2012 and 2013).

The log odds are a sum of table lookups, one per binned feature and one per selected feature pair.
The tables are learned by cyclic boosting: each in turn gets a small update from a shallow tree
restricted to that term's features, so no single feature dominates the attribution.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from rentlens.llm.arrays import sigmoid

BINS, PAIR_BINS = 256, 32
_TREE_DEPTH = 2
_LEAF_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted GA2M: bin `edges` per feature and a log-odds lookup table per feature or pair."""

    edges: np.ndarray
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 30,
        pairs: int = 8,
        learning_rate: float = 0.1,
    ) -> "AdditiveModel":
        """Fit the model to binary `labels` (0 or 1), with one row of `features` per label.

        Main effects are boosted first, then the top `pairs` interactions, ranked by how well one
        tree fits the residuals. With no training rows, every predicted probability is 0.5.
        """
        num_rows, num_features = features.shape
        if not num_rows:
            return cls(np.zeros((num_features, BINS - 1)), 0.0, {})
        edges = np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T
        intercept = float(np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1)))
        booster = _Booster(
            _bin_features(edges, features), labels, np.full(num_rows, intercept)
        )
        tables = booster.boost(
            [(feature,) for feature in range(num_features)], num_rounds, learning_rate
        )
        tables |= booster.boost(
            booster.strongest_pairs(pairs), num_rounds, learning_rate
        )
        return cls(edges, intercept, tables)

    def contributions(self, features: np.ndarray) -> dict[Term, np.ndarray]:
        """Return each term's contribution to the log odds of each row."""
        bins = _bin_features(self.edges, features)
        return {
            term: table.take(_cells(bins, term)) for term, table in self.tables.items()
        }

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        base_log_odds = np.full(len(features), self.intercept)
        return sigmoid(sum(self.contributions(features).values(), base_log_odds))


@dataclass
class _Booster:
    """Boosting state: the binned training rows, their labels and their current log odds."""

    bins: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def boost(
        self, terms: list[Term], num_rounds: int, learning_rate: float
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(_shape(term)) for term in terms}
        for _ in range(num_rounds):
            for term, table in tables.items():
                fit_fn = _fit_tree if len(term) == 1 else _fit_interaction_tree
                step = learning_rate * fit_fn(
                    *self._histograms(term, self._derivatives())
                )
                table += step
                self.log_odds += step.take(_cells(self.bins, term))
        return tables

    def strongest_pairs(self, num_pairs: int) -> list[Term]:
        derivatives = self._derivatives()

        def compute_gain(pair: Term) -> float:
            residual, curvature = self._histograms(pair, derivatives)
            return (residual * _fit_interaction_tree(residual, curvature)).sum()

        return sorted(
            combinations(range(len(self.bins)), 2), key=compute_gain, reverse=True
        )[:num_pairs]

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        probabilities = sigmoid(self.log_odds)
        return self.labels - probabilities, probabilities * (1 - probabilities)

    def _histograms(
        self, term: Term, derivatives: tuple[np.ndarray, ...]
    ) -> list[np.ndarray]:
        flat_indices = _cells(self.bins, term)
        shape = _shape(term)
        return [
            np.bincount(flat_indices, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.array(
        [np.searchsorted(*column) for column in zip(edges, features.T, strict=True)]
    )


def _shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)


def _cells(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    first_bins, second_bins = bins[list(term)] // (BINS // PAIR_BINS)
    return first_bins * PAIR_BINS + second_bins


def _fit_tree(
    residual: np.ndarray, curvature: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a greedy tree over one feature's bins and return the Newton step for each bin."""
    left_sums = np.cumsum([residual, curvature], axis=1)
    split = (
        _find_best_split(
            _leaf_gain(left_sums) + _leaf_gain(left_sums[:, -1:] - left_sums)
        )
        + 1
    )
    if not depth or split == len(residual):
        return np.full(len(residual), _leaf(residual, curvature))
    children = slice(split), slice(split, None)
    return np.concatenate(
        [_fit_tree(residual[child], curvature[child], depth - 1) for child in children]
    )


def _fit_interaction_tree(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit a tree that splits once on each feature of a pair and return the Newton step per cell.

    Both splits are chosen jointly, since a pure interaction gains nothing from either alone.
    """
    top_left = np.cumsum([residual, curvature], axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    quadrant_sums = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    splits = divmod(
        _find_best_split(sum(map(_leaf_gain, quadrant_sums)).ravel()), PAIR_BINS
    )
    step = np.empty_like(residual)
    for quadrant in product(
        *((slice(split + 1), slice(split + 1, None)) for split in splits)
    ):
        step[quadrant] = _leaf(residual[quadrant], curvature[quadrant])
    return step


def _leaf(residual: np.ndarray, curvature: np.ndarray) -> float:
    return residual.sum() / (curvature.sum() + _LEAF_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction for a leaf with the given residual and curvature sums."""
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _find_best_split(gains: np.ndarray) -> int:
    """Return the index of the split with the highest gain.

    Empty bins cause ties; the middle tied split leaves the widest margin on both sides.
    """
    best_indices = np.flatnonzero(gains == gains.max())
    return best_indices[len(best_indices) // 2]
