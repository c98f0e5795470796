"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed features.

The model labels segments rather than individual tokens, which allows segment-level features. The
score of a segmentation is the sum of each entity's feature weights for its kind, plus a transition
weight for each pair of adjacent entities. Tokens outside all entities score 0, as do transitions
to or from them: the entity weights absorb both. Entities have at most `MAX_SEGMENT_TOKENS` tokens,
which keeps training and decoding linear in the length of the text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

MAX_SEGMENT_TOKENS = 16
FEATURE_BITS = 17
# Clip scores during training so that products of their exponentials do not overflow a double.
_MAX_SCORE = 40.0


@dataclass(frozen=True)
class Segments:
    """Candidate entities as token ranges [`first`, `end`), each with one column of `features`."""

    first: np.ndarray
    end: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class TrainingBatch:
    """A mini-batch of short training sequences, each with token indices starting at 0.

    Each candidate has a `sequence` index and a ground-truth `kind`, which is -1 for non-entities.
    """

    candidates: Segments
    sequence: np.ndarray
    kind: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with `weights` indexed by feature and kind, and `transitions` between kinds."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[TrainingBatch],
        n_kinds: int,
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> "SemiCrf":
        """Maximize the conditional likelihood with AdaGrad, taking one step per batch."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, n_kinds), np.float32),
            np.zeros((n_kinds, n_kinds)),
        )
        weight_sum_sq = np.ones_like(model.weights)
        transition_sum_sq = np.ones((n_kinds, n_kinds))
        batch_features = [
            np.unique(batch.candidates.features, return_inverse=True)
            for batch in batches
        ]
        for _ in range(epochs):
            for batch, (features, inverse) in zip(batches, batch_features, strict=True):
                marginals, expected_transitions = model.expectations(
                    batch.candidates, batch.sequence
                )
                residuals = (batch.kind[:, None] == np.arange(n_kinds)) - marginals
                gradient = np.column_stack(
                    [
                        np.bincount(inverse.ravel(), np.tile(residual, len(inverse)))
                        for residual in residuals.T
                    ]
                )
                weight_sum_sq[features] += gradient**2
                model.weights[features] += (
                    learning_rate * gradient / np.sqrt(weight_sum_sq[features])
                )
                gradient = (
                    _count_true_transitions(batch, n_kinds) - expected_transitions
                )
                transition_sum_sq += gradient**2
                model.transitions[:] += (
                    learning_rate * gradient / np.sqrt(transition_sum_sq)
                )
        return model

    def scores(self, candidates: Segments) -> np.ndarray:
        """Return the score of each candidate for each kind."""
        return sum(
            self.weights.take(feature, axis=0) for feature in candidates.features
        )

    def expectations(
        self, candidates: Segments, sequence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return marginal probabilities by candidate and kind, and expected transition counts.

        Runs the forward-backward algorithm, vectorized over all sequences. Label 0 is "outside".
        """
        n_sequences = sequence.max(initial=0) + 1
        n_tokens = candidates.end.max(initial=1)
        exp_transitions = np.exp(np.pad(self.transitions, (1, 0)))
        index = (
            sequence,
            candidates.first,
            candidates.end - candidates.first - 1,
            slice(1, None),
        )
        potentials = np.zeros(
            (n_sequences, n_tokens, MAX_SEGMENT_TOKENS, len(exp_transitions))
        )
        potentials[:, :, 0, 0] = 1
        potentials[index] = np.exp(np.minimum(self.scores(candidates), _MAX_SCORE))

        # Total weight of all paths to (alpha) and from (beta) a position, by the label ending there.
        alpha, beta = np.zeros(
            (2, n_sequences, n_tokens + MAX_SEGMENT_TOKENS + 1, len(exp_transitions))
        )
        alpha[:, 0, 0] = beta[:, n_tokens] = 1
        for pos in range(n_tokens):
            incoming = alpha[:, pos] @ exp_transitions
            alpha[:, pos + 1 : pos + 1 + MAX_SEGMENT_TOKENS] += (
                incoming[:, None] * potentials[:, pos]
            )
        for pos in reversed(range(n_tokens)):
            potentials[:, pos] *= beta[:, pos + 1 : pos + 1 + MAX_SEGMENT_TOKENS]
            beta[:, pos] = potentials[:, pos].sum(axis=1) @ exp_transitions.T
        alpha = alpha[:, :n_tokens] / beta[:, :1, :1]
        marginals = (alpha @ exp_transitions)[
            sequence, candidates.first, 1:
        ] * potentials[index]
        transition_counts = (
            np.tensordot(alpha, potentials.sum(axis=2), ((0, 1), (0, 1)))
            * exp_transitions
        )
        return marginals, transition_counts[1:, 1:]

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return the entities (first, end, kind) of the best segmentation using Viterbi decoding.

        Candidates that cannot outscore "outside" even with the best transitions are safely pruned.
        Very few remain, so paths are only extended where a remaining candidate starts.
        """
        gains = np.maximum(self.transitions, 0)
        viable = []
        for batch in candidates:
            scores = self.scores(batch)
            rows, kinds = np.nonzero(scores + gains.max(axis=0) + gains.max(axis=1) > 0)
            columns = batch.first[rows], batch.end[rows], kinds, scores[rows, kinds]
            viable.extend(zip(*(column.tolist() for column in columns), strict=True))
        viable.sort()

        # A path is represented as (score, index of its last entity).
        best, path_heap, backpointers = (0.0, -1), [], []
        for index, (first, end, kind, score) in enumerate(viable):
            while path_heap and path_heap[0][0] < first:
                best = max(best, heappop(path_heap)[1])
            adjacent_paths = [
                (total + self.transitions[viable[last][2], kind], last)
                for path_end, (total, last) in path_heap
                if path_end == first
            ]
            total, last = max([best, *adjacent_paths])
            backpointers.append(last)
            heappush(path_heap, (end, (total + score, index)))
        entities, (_, last) = [], max([best, *(path for _, path in path_heap)])
        while last >= 0:
            entities.append(viable[last][:3])
            last = backpointers[last]
        return entities[::-1]


def _count_true_transitions(batch: TrainingBatch, n_kinds: int) -> np.ndarray:
    entity_indices = np.flatnonzero(batch.kind >= 0)
    sequence = batch.sequence[entity_indices]
    kind = batch.kind[entity_indices]
    is_adjacent = (
        batch.candidates.end[entity_indices][:, None]
        == batch.candidates.first[entity_indices]
    )
    left, right = np.nonzero(is_adjacent & (sequence[:, None] == sequence))
    return np.bincount(
        kind[left] * n_kinds + kind[right], minlength=n_kinds**2
    ).reshape(n_kinds, n_kinds)
