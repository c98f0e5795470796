"""Toxicity scoring of full texts with a sparse linear model over hashed n-grams and skip-grams.

Features are the hashes of word unigrams, bigrams, trigrams, and bigrams that skip one or two words.
Words are lowercased runs of letters and digits. Features are binary (present or absent), so a long
text does not dilute an insult. Hashes keep all 64 bits, so a long text does not pick up an insult's
weight through a hash collision either. Null texts and texts without words are scored on the bias alone.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, octet_length, pmod

from rentlens.llm.arrays import Ragged, find_sorted, concat_rows, run_starts, sigmoid
from rentlens.llm.corpus import sample_labelled_texts, apply_text_udf
from rentlens.llm.ftrl import Ftrl
from rentlens.llm.words import bare_words, chunk_slices, skipgrams
from rentlens.workspace import materialize_counted, short_lived_scratch

MAX_EXAMPLES = 50_000
MAX_FEATURES = 100_000
# Word offsets of each n-gram or skip-gram pattern, relative to its first word.
PATTERNS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

_SHARD_BYTES = 8 << 20
# Minimum G statistic for feature selection: first in at least one shard, then across all examples.
_SHARD_EVIDENCE, _EVIDENCE = 7.0, 10.0
_FILTER_BITS = 22


@dataclass(frozen=True)
class ToxicityClassifier:
    """Sparse linear model with sorted `features` hashes, their non-zero `weights`, and a `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
        optimizer: Ftrl = Ftrl(),
    ) -> "ToxicityClassifier":
        """Train on `labels` (`doc_id`, `label`), where 1 is toxic and 0 is non-toxic.

        At most `max_examples` labels are sampled. Null labels and labels of unknown documents are
        ignored, and duplicates count once. With no usable labels, every text scores 0.5.

        Nearly all features are too rare to be informative, so the executors select only those
        significantly associated with one label, keeping at most the top `max_features`. This
        bounds the size of both the collected examples and the broadcast model.
        """
        with short_lived_scratch():
            sample = sample_labelled_texts(docs, labels, max_examples)
            sample, total_bytes = materialize_counted(sample, octet_length("text"))
            candidates = _select_candidate_features(
                sample, math.ceil((total_bytes + 1) / _SHARD_BYTES), max_features
            )
            feature_indices = apply_text_udf(
                lambda texts: _lookup_feature_indices(candidates, texts).to_arrow(),
                "array<int>",
                "text",
            )
            table = sample.select(
                "doc_id", "label", feature_indices.alias("held")
            ).toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        examples = Ragged.of_arrow(table["held"].combine_chunks())
        targets = np.array(table["label"])

        toxic_mask = np.repeat(targets > 0, examples.sizes)
        total_counts = np.bincount(examples.values, minlength=len(candidates))
        toxic_counts = np.bincount(
            examples.values[toxic_mask], minlength=len(candidates)
        )
        is_selected = (
            _g_statistic(
                toxic_counts, total_counts, targets.sum() / max(len(targets), 1)
            )
            >= _EVIDENCE
        )
        bias_feature = Ragged.of_sizes(
            np.full(len(targets), len(candidates)), np.ones(len(targets), int)
        )
        examples = concat_rows(
            examples.where(is_selected[examples.values]), bias_feature
        )
        weights = optimizer.fit(examples, targets, len(candidates) + 1)
        nonzero_indices = np.flatnonzero(weights[:-1])
        return cls(
            candidates[nonzero_indices], weights[nonzero_indices], float(weights[-1])
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic."""
        features = self.features
        weights = self.weights
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            indices = _lookup_feature_indices(features, texts)
            log_odds = bias + np.bincount(
                indices.owners, weights[indices.values], len(indices)
            )
            return pa.array(sigmoid(log_odds))

        return apply_text_udf(predict_proba, "double", text)


def _hash_patterns(texts: pa.Array) -> list[Ragged]:
    """Return each text's feature hashes for each of the `PATTERNS`, including duplicates."""
    word_hashes = bare_words(texts).hashes()
    pattern_hashes = (skipgrams(word_hashes, offsets) for offsets in PATTERNS)
    return [
        Ragged(rows.values + np.uint64(pattern_id), rows.bounds)
        for pattern_id, rows in enumerate(pattern_hashes)
    ]


def _lookup_feature_indices(features: np.ndarray, texts: pa.Array) -> Ragged:
    """Return the features present in each text, as distinct indices into the sorted `features`."""
    shift = np.uint64(64 - _FILTER_BITS)
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[features >> shift] = True
    pattern_hashes = _hash_patterns(texts)
    candidates = concat_rows(
        *(rows.where(prefix_filter[rows.values >> shift]) for rows in pattern_hashes)
    )
    found, indices = find_sorted(features, candidates.values)
    return Ragged(indices.astype(np.int32), candidates.where(found).bounds).distinct()


def _select_candidate_features(
    sample: DataFrame, num_shards: int, limit: int
) -> np.ndarray:
    """Select the top features significant in at least one shard. Only these are counted globally."""
    sharded = sample.withColumn(
        "shard", pmod(F.hash("doc_id"), lit(num_shards))
    ).groupBy("shard")
    candidates = sharded.applyInArrow(
        _select_shard_features, "feature long, evidence long"
    )
    feature_scores = candidates.groupBy("feature").agg(
        F.sum("evidence").alias("evidence")
    )
    top_features = (
        feature_scores.orderBy(desc("evidence"), "feature").limit(limit).toArrow()
    )
    return np.sort(np.array(top_features["feature"], np.int64).view(np.uint64))


def _select_shard_features(shard: pa.Table) -> pa.Table:
    """Select a shard's significant features, counting one hash range at a time to limit memory."""
    texts = shard["text"].combine_chunks()
    is_toxic = np.array(shard["label"]) > 0
    nontoxic_hashes, toxic_hashes = (
        _sorted_feature_occurrences(texts.filter(mask))
        for mask in (~is_toxic, is_toxic)
    )
    toxic_rate = len(toxic_hashes) / max(len(toxic_hashes) + len(nontoxic_hashes), 1)
    range_bounds = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
    buckets = (
        np.split(hashes, np.searchsorted(hashes, range_bounds))
        for hashes in (nontoxic_hashes, toxic_hashes)
    )
    selected = []
    for nontoxic_bucket, toxic_bucket in zip(*buckets, strict=True):
        merged = np.sort(np.concatenate([nontoxic_bucket, toxic_bucket]), kind="stable")
        features, duplicate_counts = np.unique(
            merged[~run_starts(merged)], return_counts=True
        )
        toxic_counts = np.searchsorted(
            toxic_bucket, features, "right"
        ) - np.searchsorted(toxic_bucket, features)
        g_scores = _g_statistic(toxic_counts, duplicate_counts + 1, toxic_rate)
        candidates = {
            "feature": features.view(np.int64),
            "evidence": g_scores.astype(np.int64),
        }
        selected.append(pa.table(candidates).filter(g_scores >= _SHARD_EVIDENCE))
    return pa.concat_tables(selected)


def _sorted_feature_occurrences(texts: pa.Array) -> np.ndarray:
    """Return sorted feature hashes, each repeated once per text that contains it."""
    parts = [
        rows.distinct().values
        for chunk in chunk_slices(texts)
        for rows in _hash_patterns(texts[chunk])
    ]
    occurrences = np.concatenate([np.empty(0, np.uint64), *parts])
    occurrences.sort()
    return occurrences


def _g_statistic(
    toxic_counts: np.ndarray, total_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Compute the G-test statistic comparing each feature's toxic rate with the overall rate."""
    observed = np.array([toxic_counts, total_counts - toxic_counts])
    expected = np.outer([toxic_rate, 1 - toxic_rate], total_counts)
    ratio = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratio)).sum(axis=0)
