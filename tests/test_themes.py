"""Tests that the batched topic model matches Spark ML's LDA with less computation per review."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF

from rentlens.ml import dirichlet, lda
from rentlens.ml.themes import extract_review_terms, compute_theme_distributions
from rentlens.ml.training import ModelStore
from tests.support import make_df, count_shuffled_rows

NUM_TERMS = 256


def generate_texts(count: int) -> list[str]:
    """Generate synthetic texts from three overlapping topics; every 50th text is long."""
    rng = np.random.default_rng(3)
    doc_lengths = [rng.integers(1, 30) if n % 50 else 2000 for n in range(count)]
    documents = (
        rng.integers(0, 60, length) + 40 * (n % 3)
        for n, length in enumerate(doc_lengths)
    )
    return [" ".join(f"w{term_id}" for term_id in document) for document in documents]


# With a single text, most partitions are empty and some iterations sample no documents.
@pytest.mark.parametrize("count", [1, 300])
def test_batched_lda_matches_spark_model_and_topic_distributions(
    spark, monkeypatch, count
):
    monkeypatch.setattr(lda, "_CHUNK_BYTES", 4000)
    texts_df = make_df(
        spark, "id bigint, text string", enumerate(["", *generate_texts(count)])
    )
    terms_df = texts_df.selectExpr("id", "array_remove(split(text, ' '), '') AS terms")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_TERMS
    )
    documents_df = hashing_tf.transform(terms_df.repartition(3, "id").localCheckpoint())
    non_empty_df = documents_df.where("size(terms) > 0")
    spark_model = LDA(
        k=4, maxIter=6, subsamplingRate=1.0, learningOffset=1, seed=7
    ).fit(non_empty_df)
    batched_model = lda.fit_lda(
        lda.to_term_bags(non_empty_df), NUM_TERMS, topics=4, passes=6, seed=7
    )
    for method_name in ("topicsMatrix", "estimatedDocConcentration"):
        actual, expected = (
            getattr(model, method_name)().toArray()
            for model in (batched_model, spark_model)
        )
        assert actual == pytest.approx(expected, rel=1e-9)
    distributions = dict(
        lda.infer_topic_distributions(
            batched_model, lda.to_term_bags(documents_df, "id")
        ).collect()
    )
    for row in spark_model.transform(non_empty_df).collect():
        assert distributions.pop(row.id) == pytest.approx(
            list(row.topicDistribution), rel=1e-9
        )
    assert distributions == {0: None}


def test_inference_is_vectorized_across_documents(monkeypatch):
    monkeypatch.setattr(
        dirichlet, "exp_digamma", exp_digamma_spy := Mock(wraps=dirichlet.exp_digamma)
    )
    rng = np.random.default_rng(5)
    term_indices = [
        rng.permutation(NUM_TERMS)[:length] for length in rng.integers(1, 30, 10000)
    ]
    term_bags = pa.table(
        {"indices": term_indices, "counts": [[1] * len(bag) for bag in term_indices]}
    )
    weights = dirichlet.term_weights(rng.gamma(0.2, 50, (4, NUM_TERMS)) + 0.25)
    doc_topic_weights = dirichlet.TermBags(term_bags, weights).mixes(
        np.full(4, 0.25), np.ones(4)
    )
    assert doc_topic_weights.sum(axis=0) == pytest.approx(
        [1 + len(bag) for bag in term_indices]
    )
    assert exp_digamma_spy.call_count < len(term_indices) / 4


def test_theme_distributions_match_saved_model_and_shuffle_at_most_one_row_per_property(
    spark, tmp_path
):
    reviews_df = make_df(
        spark, "property bigint, content string", enumerate(generate_texts(120))
    )
    store = ModelStore(spark, str(tmp_path))
    distributions_df = compute_theme_distributions(reviews_df, store)
    assert count_shuffled_rows(spark, distributions_df.collect) <= 120
    predictions_df = store.load().transform(extract_review_terms(reviews_df))
    expected = dict(predictions_df.select("property", "topicDistribution").collect())
    actual = {
        (row.property, row.theme): row.share for row in distributions_df.collect()
    }
    assert actual == pytest.approx(
        {(n, k): expected[n][k] for n in expected for k in range(6)}
    )
