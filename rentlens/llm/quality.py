"""Classify text quality with an interpretable model over document-level statistics.

The features need no vocabulary, so they work for any language with space-delimited words. Null
text is scored as empty text, for which all features are 0.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rentlens.llm.additive_model import AdditiveModel
from rentlens.llm.arrays import Ragged, run_starts
from rentlens.llm.corpus import sample_labelled_texts, apply_text_udf
from rentlens.llm.words import skipgrams, spaced_words, utf8_bytes

MAX_EXAMPLES = 50_000

# Classes of UTF-8 bytes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "stutter",
    "top_word",
    "repeated_triples",
    "byte_entropy",
    *_BYTE_CLASSES,
)


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over `FEATURES`; it takes a few kilobytes regardless of training set size."""

    model: AdditiveModel

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityClassifier":
        """Train on `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low quality.

        At most `max_examples` labels are sampled, and texts are reduced to features during the scan.
        Null labels and labels of unknown documents are ignored, and duplicates count once. With no
        labels, every text scores 0.5.
        """
        features_col = apply_text_udf(_feature_lists, "array<double>", "text")
        sample = sample_labelled_texts(docs, labels, max_examples, features_col)
        examples = sample.withColumnRenamed("text", "features")
        table = examples.toArrow().sort_by(
            [("doc_id", "ascending"), ("label", "ascending")]
        )
        features = table["features"].combine_chunks().flatten().to_numpy()
        return cls(
            AdditiveModel.fit(
                features.reshape(-1, len(FEATURES)), np.array(table["label"])
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is high quality."""
        return apply_text_udf(
            lambda texts: pa.array(
                self.model.probability(extract_text_features(texts))
            ),
            "double",
            text,
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose `text` scores at least `threshold`, without a shuffle."""
        return docs.where(self.score() >= threshold)

    def explain(self, text: str) -> dict[str, float]:
        """Return each feature's or feature pair's log-odds contribution, most negative first."""
        terms = self.model.contributions(
            extract_text_features(pa.array([text], pa.string()))
        )
        by_name = {
            " & ".join(FEATURES[i] for i in term): float(terms[term][0])
            for term in terms
        }
        return dict(sorted(by_name.items(), key=lambda entry: entry[1]))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    features = _word_statistics(texts) | _byte_statistics(utf8_bytes(texts))
    return np.column_stack([features[name] for name in FEATURES])


def _feature_lists(texts: pa.Array) -> pa.Array:
    return Ragged.of_sizes(
        extract_text_features(texts).ravel(), [len(FEATURES)] * len(texts)
    ).to_arrow()


def _byte_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    counts = np.array([np.bincount(text, minlength=256) for text in texts])
    total = np.maximum(texts.sizes, 1)
    ratios = {
        name: counts[:, list(values)].sum(axis=1) / total
        for name, values in _BYTE_CLASSES.items()
    }
    surprisal = np.log2(total[:, None] / np.maximum(counts, 1))
    return ratios | {"byte_entropy": (counts * surprisal).sum(axis=1) / total}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    tokenized = spaced_words(texts)
    words = tokenized.hashes()
    distinct, counts = words.tally()
    max_repeats = np.zeros(len(words), np.int64)
    np.maximum.at(max_repeats, distinct.owners, counts - 1)
    trigrams = skipgrams(words, (0, 1, 2))
    totals = {
        "word_length": words.sums(tokenized.lengths),
        "short_words": words.sums(tokenized.lengths <= _SHORT_WORD_BYTES),
        "long_words": words.sums(tokenized.lengths >= _LONG_WORD_BYTES),
        "repeated_words": words.sizes - distinct.sizes,
        "stutter": words.sums(~run_starts(words.values) & ~run_starts(words.owners)),
        "top_word": max_repeats,
        "repeated_triples": trigrams.sizes - trigrams.distinct().sizes,
    }
    per_word = {
        name: total / np.maximum(words.sizes, 1) for name, total in totals.items()
    }
    return per_word | {"log_words": np.log1p(words.sizes)}
