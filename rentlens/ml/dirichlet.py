"""Variational inference for LDA, vectorized over a task's current batch of documents.

Arrays have one row per topic. `weights` has one column per term, and `gamma` (the document-topic
Dirichlet parameters) has one column per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOLERANCE = 1e-3
# Blocks are large enough to amortize NumPy call overhead, and are padded to their longest document.
_BLOCK_WEIGHTS = 1 << 18
_BLOCK_PADDING = 1 << 14
_UNCONVERGED_FRACTION = 0.6


class TermBags:
    """Bag-of-words documents, stored as distinct term `indices` and their `counts`."""

    def __init__(self, table: pa.Table, weights: np.ndarray):
        self._sizes = pc.list_value_length(table["indices"]).to_numpy()
        self._offsets = np.cumsum(self._sizes) - self._sizes
        self._terms = pc.list_flatten(table["indices"]).to_numpy()
        self._counts = pc.list_flatten(table["counts"]).to_numpy()
        self._by_size = np.argsort(self._sizes, kind="stable")
        self._weights = weights

    def mixes(self, prior: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Infer each document's Dirichlet parameters, iterating from `start` until convergence."""
        gamma, pending = (
            np.repeat(start[:, None], len(self._sizes), axis=1),
            self._by_size,
        )
        while len(pending):
            unconverged = [
                self._refine(gamma, block, prior) for block in self._blocks(pending)
            ]
            pending = np.concatenate(unconverged)
        return gamma

    def term_counts(self, gamma: np.ndarray, sample_counts: np.ndarray) -> np.ndarray:
        """Compute the expected topic-term counts, weighting documents by `sample_counts`."""
        sums = np.zeros_like(self._weights)
        for block in self._blocks(self._by_size):
            terms, counts, weights = self._padded(block)
            topic_weights = exp_digamma(gamma.take(block, axis=1))
            ratios = (
                counts
                * sample_counts[block]
                / np.einsum("ktd,kd->td", weights, topic_weights)
            )
            for topic_sums, topic_weight in zip(sums, topic_weights, strict=True):
                np.add.at(topic_sums, terms.ravel(), (ratios * topic_weight).ravel())
        return sums * self._weights

    def _blocks(self, documents: np.ndarray) -> Iterator[np.ndarray]:
        """Split documents, sorted by ascending size, into blocks. Oversized ones get their own block."""
        num_topics = len(self._weights)
        while len(documents):
            max_documents = _BLOCK_WEIGHTS // (
                num_topics * max(1, self._sizes[documents[0]])
            )
            sizes = num_topics * self._sizes[documents[:max_documents]]
            padded_sizes = sizes * np.arange(1, len(sizes) + 1)
            fits = (padded_sizes <= _BLOCK_WEIGHTS) & (
                padded_sizes - np.cumsum(sizes) <= _BLOCK_PADDING
            )
            block, documents = np.split(documents, [max(1, np.count_nonzero(fits))])
            yield block

    def _padded(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's terms, counts and weights, one column per document. Padding has count 0."""
        sizes = self._sizes[block]
        positions = np.arange(sizes[-1])[:, None]
        flat_indices = self._offsets[block] + positions
        terms = self._terms.take(flat_indices, mode="clip").astype(np.intp)
        counts = np.where(
            positions < sizes, self._counts.take(flat_indices, mode="clip"), 0.0
        )
        return terms, counts, self._weights.take(terms, axis=1)

    def _refine(
        self, gamma: np.ndarray, block: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        """Update `gamma` in place until enough of the block's documents converge, and return the rest."""
        _, counts, weights = self._padded(block)
        block_gamma = gamma.take(block, axis=1)
        is_active = np.ones(len(block), bool)
        num_active = len(block)
        ratios = np.empty_like(counts)
        while num_active > _UNCONVERGED_FRACTION * len(block):
            topic_weights = exp_digamma(block_gamma)
            np.divide(
                counts,
                np.einsum("ktd,kd->td", weights, topic_weights, out=ratios),
                out=ratios,
            )
            delta = block_gamma
            block_gamma = np.einsum("ktd,td->kd", weights, ratios)
            block_gamma *= topic_weights
            block_gamma += prior[:, None]
            delta -= block_gamma
            exceeds_tolerance = np.abs(delta, out=delta).sum(axis=0) > _TOLERANCE * len(
                prior
            )
            (converged,) = (is_active & ~exceeds_tolerance).nonzero()
            if len(converged):
                gamma[:, block[converged]] = block_gamma.take(converged, axis=1)
                is_active[converged] = False
                num_active -= len(converged)
        gamma[:, block[is_active]] = block_gamma[:, is_active]
        return block[is_active]


def term_weights(counts: np.ndarray) -> np.ndarray:
    """Compute term weights from topic-term `counts`, adding an epsilon to avoid division by zero."""
    return np.exp(expected_logs(np.ascontiguousarray(counts), axis=1)) + 1e-100


def expected_logs(alpha: np.ndarray, axis: int = 0) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(`alpha`), with each distribution along `axis`."""
    return np.log(exp_digamma(alpha) / exp_digamma(alpha.sum(axis, keepdims=True)))


def prior_step(prior: np.ndarray, mean_logs: np.ndarray) -> np.ndarray:
    """Compute a Newton step towards the Dirichlet parameters whose `expected_logs` are `mean_logs`."""
    gradient = mean_logs - expected_logs(prior)
    curvature = trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` from the series at x + 6, subtracting six reciprocals in pairs."""
    result = x + 5.5
    inverse_square = 1.0 / np.square(result)
    exponent = inverse_square * (8191 / 98304)
    for coefficient in (
        -1414477 / 67092480,
        511 / 67584,
        -127 / 30720,
        31 / 8064,
        -7 / 960,
        1 / 24,
    ):
        exponent += coefficient
        exponent *= inverse_square
    pair_sum = x + 5.0
    pair_product = x * pair_sum
    pair_sum += x
    for step in (0.0, 4.0, 2.0):
        pair_product += step
        exponent -= pair_sum / pair_product
    # Spark's digamma underestimates by this amount (at most 3e-9). Subtract it to match Spark's `LDA`.
    shifted = np.maximum(x, x - np.floor(x) + 49.0)
    shifted *= shifted
    shifted *= shifted
    exponent -= (1 / 60) / shifted
    result *= np.exp(exponent, out=exponent)
    return result


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of the digamma function from its asymptotic series at x + 50."""
    z = x + 50
    series = 1 / z + 1 / (2 * z**2) + 1 / (6 * z**3) - 1 / (30 * z**5) + 1 / (42 * z**7)
    return series + sum(1 / (x + step) ** 2 for step in range(50))
