"""Tests for Arrow batch size limits and sampling of labelled documents."""

from pyspark.sql.functions import length, lit, repeat

from rentlens.llm.corpus import (
    BATCH_BYTES,
    sample_labelled_texts,
    limit_arrow_batch_size,
)
from tests.llm.support import documents
from tests.support import assert_same_rows, make_df

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    text_length = BATCH_BYTES // 4
    texts = session.range(0, 40, 1, 1).select(
        repeat(lit("a"), text_length).alias("text")
    )

    def get_batch_sizes(batches):
        return (batch.text.str.len().agg(["sum"]).to_frame("size") for batch in batches)

    batch_sizes = [
        row.size for row in texts.mapInPandas(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) == 40 * text_length
    assert max(batch_sizes) <= BATCH_BYTES + text_length


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "123456")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "123456"


def test_sample_can_select_expression_instead_of_text(spark):
    docs = documents(spark, [(1, "b"), (1, "aaa"), (2, None), (3, "unlabelled")])
    labels = make_df(spark, "doc_id long, label int", [(1, 1), (2, 0)])
    sample = sample_labelled_texts(docs, labels, 10, length("text"))
    assert_same_rows(sample, [(1, 1.0, 3), (2, 0.0, None)])
