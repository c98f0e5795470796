"""Online latent Dirichlet allocation on Arrow batches.

Spark's `LDA` infers one document at a time, which is slow for millions of short documents. These
jobs use the same updates and random draws, so they produce the same model and topic distributions.
"""

import struct
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructType

from rentlens.ml.dirichlet import TermBags, expected_logs, prior_step, term_weights

_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
_GAMMA_SHAPE = 100.0
_CHUNK_BYTES = 32 << 20
# Reserved non-term indices for two document-level sums that are aggregated with the term counts.
_LOG_SHARES, _DOCUMENTS = -2, -1


def to_term_bags(documents: DataFrame, *others: str) -> DataFrame:
    """Unpack sparse term-count `features` into `indices` and `counts` arrays, keeping `others`."""
    vector = unwrap_udt("features")
    counts = vector["values"].cast("array<int>").alias("counts")
    return documents.select(*others, vector["indices"].alias("indices"), counts)


def fit_lda(
    bags: DataFrame, vocab_size: int, topics: int, passes: int, seed: int
) -> LocalLDAModel:
    """Fit non-empty `to_term_bags` rows, matching ``LDA(subsamplingRate=1, learningOffset=1)``.

    Each pass samples about as many documents as the corpus holds, with replacement. Only sums per
    term and topic are collected to the driver.
    """
    spark = bags.sparkSession
    rng = _new_java_object(spark, "java.util.Random", seed)
    seeds = [rng.nextLong() for _ in range(1 + 2 * passes)]
    counts = _random_initial_values(spark, seeds.pop(0), topics * vocab_size).reshape(
        topics, vocab_size
    )
    prior = np.full(topics, 1 / topics)
    num_updates = 0
    bags_with_id = bags.select(
        monotonically_increasing_id().alias("number"), "indices", "counts"
    )
    bags_with_id.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        partition_ids = range(bags_with_id.rdd.getNumPartitions())
        for _ in range(passes):
            sample = bags_with_id.sample(
                withReplacement=True, fraction=1.0, seed=seeds.pop(0)
            )
            initial_gammas = [
                _random_initial_values(spark, seeds[0] + partition_id, topics)
                for partition_id in partition_ids
            ]
            expected_counts, log_theta_sums, num_documents = _compute_sufficient_stats(
                sample, term_weights(counts), prior, initial_gammas
            )
            if not num_documents:
                continue
            seeds.pop(0)
            num_updates += 1
            learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
            counts = (1 - learning_rate) * counts + learning_rate * (
                expected_counts + 1 / topics
            )
            if (
                updated_prior := prior
                + learning_rate * prior_step(prior, log_theta_sums / num_documents)
            ).min() > 0:
                prior = updated_prior
    finally:
        bags_with_id.unpersist()
    settings = {
        "maxIter": passes,
        "subsamplingRate": 1.0,
        "learningOffset": _LEARNING_OFFSET,
    }
    return _to_spark_model(spark, counts, prior, k=topics, seed=seed, **settings)


def infer_topic_distributions(model: LocalLDAModel, bags: DataFrame) -> DataFrame:
    """Replace the `to_term_bags` arrays with the topic distribution `shares` (null for empty bags)."""
    weights = term_weights(model.topicsMatrix().toArray().T)
    prior = model.estimatedDocConcentration().toArray()
    initial_gamma = _random_initial_values(
        bags.sparkSession, model._java_obj.oldLocalModel().seed(), len(prior)
    )

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rechunk_batches(batches):
            gamma = TermBags(chunk, weights).mixes(prior, initial_gamma)
            offsets = np.arange(0, gamma.size + 1, len(gamma), dtype=np.int32)
            is_empty = pc.equal(
                pc.list_value_length(chunk["indices"]), 0
            ).combine_chunks()
            values = (gamma / gamma.sum(axis=0)).T.ravel()
            distributions = pa.ListArray.from_arrays(offsets, values, mask=is_empty)
            passthrough = chunk.drop_columns(["indices", "counts"])
            yield from passthrough.append_column(
                "shares", distributions
            ).combine_chunks().to_batches()

    schema = StructType(list(bags.drop("indices", "counts").schema))
    return bags.mapInArrow(infer, schema.add("shares", ArrayType(DoubleType())))


def _compute_sufficient_stats(
    sample: DataFrame,
    weights: np.ndarray,
    prior: np.ndarray,
    initial_gammas: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return expected topic-term counts, summed expected log topic proportions and the document count."""
    topic_cols = [f"topic_{topic}" for topic in range(len(prior))]
    schema = ", ".join(["term long", *(f"{name} double" for name in topic_cols)])
    state = sample.sparkSession.sparkContext.broadcast((weights, prior, initial_gammas))
    try:
        partition_stats = sample.mapInArrow(
            partial(_compute_partition_stats, state, topic_cols), schema
        )
        terms, *columns = (
            partition_stats.groupBy("term").sum(*topic_cols).toArrow().columns
        )
    finally:
        state.destroy()
    sums = np.zeros((len(prior), weights.shape[1] + 2))
    sums[:, terms.to_numpy()] = [column.to_numpy() for column in columns]
    return sums[:, :_LOG_SHARES], sums[:, _LOG_SHARES], sums[0, _DOCUMENTS]


def _compute_partition_stats(
    state: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights, prior, initial_gammas = state.value
    initial_gamma = initial_gammas[TaskContext.get().partitionId()]
    sums = np.zeros((len(prior), weights.shape[1] + 2))
    for chunk in _rechunk_batches(batches):
        # Deduplicate so that a document sampled several times is inferred only once.
        unique_docs = np.unique_all(chunk["number"].to_numpy())
        bags = TermBags(chunk.take(unique_docs.indices), weights)
        gamma = bags.mixes(prior, initial_gamma)
        sums[:, :_LOG_SHARES] += bags.term_counts(gamma, unique_docs.counts)
        sums[:, _LOG_SHARES] += (expected_logs(gamma) * unique_docs.counts).sum(axis=1)
        sums[:, _DOCUMENTS] += len(chunk)
    terms = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch([terms, *sums.take(terms, axis=1)], ["term", *names])


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split or combine record batches into tables of about `_CHUNK_BYTES`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _CHUNK_BYTES // max(1, batch.nbytes))
        for offset in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(offset, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _random_initial_values(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    """Sample gamma-distributed initial values with the same generator as Spark's `LDA`."""
    # Pass the seed as an array: a small scalar would select the 32-bit constructor and change the sequence.
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_array[0], seed_array[1] = struct.unpack(">2i", (seed % (1 << 64)).to_bytes(8))
    rng = _new_java_object(
        spark, "org.apache.commons.math3.random.MersenneTwister", seed_array
    )
    basis = _new_java_object(spark, "breeze.stats.distributions.RandBasis", rng)
    gamma_dist = _new_java_object(
        spark, "breeze.stats.distributions.Gamma", _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, basis
    )
    return np.array(gamma_dist.sample(size).mkString(" ").split(), float)


def _to_spark_model(
    spark: SparkSession, counts: np.ndarray, prior: np.ndarray, **settings: float
) -> LocalLDAModel:
    """Build a native `LocalLDAModel` that any Spark application can load and apply."""
    num_topics, vocab_size = counts.shape
    fitted_params = DenseMatrix(vocab_size, num_topics, counts.ravel()), DenseVector(
        prior
    )
    mllib_args = (
        *(_py2java(spark.sparkContext, param) for param in fitted_params),
        1 / num_topics,
        _GAMMA_SHAPE,
    )
    mllib_model = _new_java_object(
        spark, "org.apache.spark.mllib.clustering.LocalLDAModel", *mllib_args
    )
    ml_args = f"LDA_{uuid4().hex[:12]}", vocab_size, mllib_model, spark._jsparkSession
    model = LocalLDAModel(
        _new_java_object(
            spark, "org.apache.spark.ml.clustering.LocalLDAModel", *ml_args
        )
    )
    for name, value in settings.items():
        model.set(model.getParam(name), value)
    return model


def _new_java_object(spark: SparkSession, class_name: str, *arguments):
    return getattr(spark._jvm, class_name)(*arguments)
