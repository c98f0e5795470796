"""Definitions of the eleven topics, and helpers to build and serialize their records.

A typed record has the columns `topic`, `property`, `text_value` and `num_value`. At most one
value is set; a record with neither is a tombstone for its key. The optional `origin` column holds
the id of the input row that produced the record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, stack, when

from rentlens.functions import wire

# Downstream consumers depend on these topic names.
SCORE_TOPICS = ("amenity", "expense", "reviewscore", "schoolscore")
PRICE_TOPICS = ("minprice", "maxprice")
DETAIL_TOPICS = ("name", "address", "zip", *PRICE_TOPICS)
ALL_TOPICS = (*DETAIL_TOPICS, *SCORE_TOPICS, "schoolname", "schoolrating")
TEXT_TOPICS = ("name", "address", "zip", "schoolname")
NUMERIC_TOPICS = tuple(topic for topic in ALL_TOPICS if topic not in TEXT_TOPICS)


def to_records(
    df: DataFrame, topic_values: Mapping[str, Column], *extra_cols: str
) -> DataFrame:
    """Build one typed record per row and topic in `topic_values`, passing `extra_cols` through."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    stack_args = []
    for topic, value in topic_values.items():
        if topic in TEXT_TOPICS:
            stack_args += [lit(topic), value.cast("string"), null_double]
        else:
            stack_args += [lit(topic), null_string, value.cast("double")]
    stacked = stack(lit(len(topic_values)), *stack_args).alias(
        "topic", "text_value", "num_value"
    )
    records = df.select("property", *extra_cols, stacked)
    return records.select("topic", "property", "text_value", "num_value", *extra_cols)


def build_score_records(scores: DataFrame, topic: str, score_col: str) -> DataFrame:
    """Build one typed record per non-null value in `score_col`."""
    return to_records(scores.where(isnotnull(score_col)), {topic: col(score_col)})


def encoded_value() -> Column:
    """Return a typed record's value serialized as bytes."""
    return coalesce(
        wire.encode_text(col("text_value")), wire.encode_double(col("num_value"))
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize typed records to `topic`, binary `key`, binary `value` and `origin`."""
    origin = col("origin") if "origin" in records.columns else lit(None)
    return records.select(
        "topic",
        wire.encode_key(col("property")).alias("key"),
        encoded_value().alias("value"),
        origin.cast("long").alias("origin"),
    )


def decode_records(encoded: DataFrame) -> DataFrame:
    """Deserialize the output of `encode_records` into typed records."""
    is_text = col("topic").isin(*TEXT_TOPICS)
    value = col("value")
    return encoded.withColumn(
        "_bits", when(~is_text, wire.bytes_to_long(value))
    ).select(
        "topic",
        wire.decode_key(col("key")).alias("property"),
        when(is_text, wire.decode_text(value)).alias("text_value"),
        wire.bits_to_double(col("_bits")).alias("num_value"),
        "origin",
    )
