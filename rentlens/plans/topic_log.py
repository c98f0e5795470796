"""Read the topic log: decode raw records and get the current value for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    is_valid_utf8,
    isnotnull,
    isnull,
    max_by,
    octet_length,
    when,
)

from rentlens.functions import wire
from rentlens.plans.topics import ALL_TOPICS, NUMERIC_TOPICS, SCORE_TOPICS, TEXT_TOPICS

_VALID_STATUSES = ("ok", "tombstone")


def decode_log(log: DataFrame) -> DataFrame:
    """Add `status`, plus `num_value` or `text_value` where the status is ``ok``.

    The status is the first match among unknown_topic, no_key, tombstone, undecodable, not_finite
    and ok. It is derived from the raw bytes, so filtering on it requires no decoding.
    """
    topic, payload = col("topic"), col("payload")
    text_status = when(is_valid_utf8(payload.cast("string")), "ok").otherwise(
        "undecodable"
    )
    status = (
        when(~topic.isin(*ALL_TOPICS), "unknown_topic")
        .when(isnull("property"), "no_key")
        .when(isnull(payload), "tombstone")
        .when(topic.isin(*TEXT_TOPICS), text_status)
        .when(octet_length(payload) != 8, "undecodable")
        .when(wire.is_not_finite(payload), "not_finite")
        .otherwise("ok")
    )
    return with_decoded_values(log.withColumn("status", status))


def with_decoded_values(log: DataFrame) -> DataFrame:
    """Decode each keyed record's payload into a finite `num_value` or a `text_value`, if valid."""
    topic = col("topic")
    payload = when(isnotnull("property"), col("payload"))
    bits = when(topic.isin(*NUMERIC_TOPICS), wire.bytes_to_long(payload))
    return log.withColumn("_bits", bits).select(
        *log.columns,
        wire.bits_to_finite_double(col("_bits")).alias("num_value"),
        when(topic.isin(*TEXT_TOPICS), wire.decode_text(payload)).alias("text_value"),
    )


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the valid records and tombstones from `decode_log`, dropping the raw payload."""
    return decoded.where(col("status").isin(*_VALID_STATUSES)).drop("payload")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the invalid records from `decode_log`, keeping the raw payload."""
    return decoded.where(~col("status").isin(*_VALID_STATUSES)).drop(
        "num_value", "text_value"
    )


def filter_keyed_records(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return the records in `topics` that have a non-null key."""
    return log.where(col("topic").isin(*topics) & isnotnull("property"))


def get_latest_fields(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return each topic's latest value and `<topic>_offset` per property, plus `updated_at`.

    The value is null if the latest record is a tombstone, undecodable or not finite; there is no
    fallback to older records. All topics share one aggregation, so this needs a single shuffle.
    """
    unknown = sorted(set(topics) - set(ALL_TOPICS))
    if unknown:
        raise ValueError(f"unknown topics: {', '.join(unknown)}")
    agg_exprs = []
    for topic in topics:
        value_col = "text_value" if topic in TEXT_TOPICS else "num_value"
        offset = f"if(topic = '{topic}', log_offset, NULL)"
        agg_exprs += [
            f"max_by({value_col}, {offset}) AS {topic}",
            f"max({offset}) AS {topic}_offset",
        ]
    per_property = with_decoded_values(filter_keyed_records(log, topics)).groupBy(
        "property"
    )
    return per_property.agg(*map(expr, agg_exprs), F.max("sent_at").alias("updated_at"))


def get_current_values(log: DataFrame, *topics: str) -> DataFrame:
    """Return the latest values, with one row per property in `topics` and one column per topic."""
    return get_latest_fields(log, topics).select("property", *topics)


def unpivot_values(
    df: DataFrame, topics: Sequence[str] = SCORE_TOPICS, value_col: str = "score"
) -> DataFrame:
    """Unpivot numeric topics of `get_current_values` to `topic` and `value_col`, dropping nulls."""
    id_cols = [column for column in df.columns if column not in topics]
    stack_args = ", ".join(f"'{topic}', {topic}" for topic in topics)
    stacked = df.selectExpr(
        *id_cols, f"stack({len(topics)}, {stack_args}) AS (topic, {value_col})"
    )
    return stacked.where(isnotnull(value_col))


def compact_log(log: DataFrame) -> DataFrame:
    """Return the latest record per topic and key, omitting it if it is a tombstone.

    `superseded` is the number of distinct older records it replaces.
    """
    latest = (
        log.where(isnotnull("property"))
        .distinct()
        .groupBy("topic", "property")
        .agg(
            F.max("log_offset").alias("log_offset"),
            max_by("sent_at", "log_offset").alias("sent_at"),
            max_by("payload", "log_offset").alias("payload"),
            (count("*") - 1).alias("superseded"),
        )
    )
    return latest.where(isnotnull("payload"))
