"""Tests for training and applying the quality and toxicity classifiers."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import toxicity
from rentlens.llm.additive_model import AdditiveModel
from rentlens.llm.arrays import Ragged
from rentlens.llm.corpus import sample_labelled_texts
from rentlens.llm.ftrl import Ftrl
from rentlens.llm.quality import FEATURES, QualityClassifier, extract_text_features
from rentlens.llm.toxicity import ToxicityClassifier
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, evaluate, make_df

LABELS_SCHEMA = "doc_id long, label int"


def test_additive_model_learns_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = ((features[:, 1] > 0.25) ^ (features[:, 3] > -0.25)).astype(float)

    def held_out_accuracy(model: AdditiveModel) -> float:
        return ((model.probability(features[2000:]) > 0.5) == labels[2000:]).mean()

    pairwise_model = AdditiveModel.fit(features[:2000], labels[:2000], pairs=1)
    assert (1, 3) in pairwise_model.tables
    assert held_out_accuracy(pairwise_model) > 0.93
    assert (
        held_out_accuracy(AdditiveModel.fit(features[:2000], labels[:2000], pairs=0))
        < 0.8
    )


def test_text_features_match_hand_computed_values():
    null_features, _, text_features = extract_text_features(
        pa.array([None, "go", "Go go go go!\n12"])
    )
    actual = dict(zip(FEATURES, text_features, strict=True))
    expected = {
        "stutter": 2 / 5,
        "top_word": 2 / 5,
        "word_length": 11 / 5,
        "digits": 2 / 15,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not null_features.any()


def test_single_ftrl_update_matches_hand_computed_weights():
    learner = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    weights = learner.fit(
        Ragged.of_sizes(np.array([1]), [1]), np.array([1.0]), features=2
    )
    assert weights.tolist() == pytest.approx([0, (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25)])


def test_l1_regularization_zeroes_uninformative_features():
    feature_mask = np.random.default_rng(1).random((600, 200)) < 0.1
    feature_mask[:, 0] = True
    examples = Ragged.of_sizes(np.nonzero(feature_mask)[1], feature_mask.sum(axis=1))
    weights = Ftrl().fit(examples, feature_mask[:, 7].astype(float), features=200)
    assert weights.argmax() == 7
    assert np.count_nonzero(weights) < 20


def test_quality_filter_drops_spam_with_clean_prefix(spark):
    rng = Random(2)
    clean_texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(120)]
    # Deliberately corrupted for the test.
    spam_texts = [
        f"{generate_text(rng, 40)} {'BUY NOW!!! ' * rng.randint(20, 200)}"
        for _ in range(40)
    ]
    docs = documents(spark, enumerate([*clean_texts, *spam_texts]))
    labels = [(n, int(n < 120)) for n in range(160) if n % 4]
    classifier = QualityClassifier.train(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(classifier.keep_good(docs), docs.where("doc_id < 120"))
    assert all(
        0 <= score <= 1
        for score in evaluate(spark, "string", EDGE_CASE_TEXTS, classifier.score)
    )
    contributions = classifier.explain(spam_texts[0])
    assert sum(contributions.values()) + classifier.model.intercept < 0
    assert list(contributions.values()) == sorted(contributions.values())


def test_detects_toxic_words_and_skip_grams_at_end_of_long_texts(large, monkeypatch):
    monkeypatch.setattr(toxicity, "_SHARD_BYTES", 50_000)
    rng = Random(3)
    # Synthetic examples: the first two are insults; the rest use the same words harmlessly.
    suffixes = [
        "Grobnik!",
        "you {} turnip",
        "you {}",
        "{} turnip",
        "turnip {} you",
        "{}",
    ]

    def make_text(suffix_index: int, num_words: int) -> str:
        return f"{generate_text(rng, num_words)} {suffixes[suffix_index].format(generate_text(rng, 1))}"

    docs = documents(
        large, [(n, make_text(n % 6, 30)) for n in range(600)] + [(600, None)]
    )
    labels = make_df(
        large, LABELS_SCHEMA, [(n, int(n % 6 < 2)) for n in range(600)] + [(600, 0)]
    )
    classifier = ToxicityClassifier.train(docs, labels)
    test_texts = [
        *(make_text(suffix_index, 5000) for suffix_index in range(6)),
        *EDGE_CASE_TEXTS,
    ]
    flagged = [
        score >= 0.3
        for score in evaluate(large, "string", test_texts, classifier.score)
    ]
    assert flagged == [True, True] + [False] * (len(test_texts) - 2)
    assert len(classifier.features) < 20


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
    )
    assert_same_rows(
        sample_labelled_texts(docs, labels, 10), [(1, 1.0, "a"), (2, 0.0, None)]
    )
    assert sample_labelled_texts(docs, labels.where("doc_id < 5"), 1).count() == 1


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_training_handles_empty_and_single_class_labels(spark, kind):
    docs = documents(spark, enumerate(["some words"] * 30))
    no_labels_model = kind.train(docs, make_df(spark, LABELS_SCHEMA, []))
    assert set(evaluate(spark, "string", EDGE_CASE_TEXTS, no_labels_model.score)) == {
        0.5
    }
    single_class_model = kind.train(
        docs, make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(30)])
    )
    assert (
        min(evaluate(spark, "string", EDGE_CASE_TEXTS, single_class_model.score)) > 0.9
    )
