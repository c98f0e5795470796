"""Sinks that write typed topic records to Kafka or to a folder, using the same encoding."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from rentlens.operators.copies import repeated
from rentlens.operators.ordered import ordered as in_order
from rentlens.plans.topics import ALL_TOPICS, decode_records, encode_records
from rentlens.sinks.tables import Table

# Record timestamps come from executor clocks, which may lag behind the driver's.
_CLOCK_SKEW_TOLERANCE_MS = 15 * 60 * 1000


class TopicSink(Protocol):
    """A sink for typed records. Writes run on executors; nothing is collected to the driver."""

    def send(
        self,
        records: DataFrame,
        delivery_id: str,
        ordered: bool = False,
        first_tried_ms: int | None = None,
    ) -> None:
        """Write the records under a unique delivery ID.

        With `ordered`, each topic's records are sent in ascending property order. `first_tried_ms`
        is the epoch time in milliseconds of an earlier attempt at this delivery; when set, records
        that were already written are skipped.
        """


class FolderSink:
    """A Parquet sink partitioned by delivery and topic. Deliveries are atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=["topic"])

    def send(
        self,
        records: DataFrame,
        delivery_id: str,
        ordered: bool = False,
        first_tried_ms: int | None = None,
    ) -> None:
        """Commit the records unless the delivery already exists; record order follows file names."""
        if ordered:
            records = records.orderBy("topic", "property")
        self._table.append(encode_records(records), delivery_id)

    def read_encoded(self) -> DataFrame:
        """Return all delivered records as `topic`, `key`, `value` and `origin`."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Read and decode all delivered records."""
        return decode_records(self.read_encoded())


class KafkaSink:
    """A sink that writes to Kafka topics through Spark's Kafka connector.

    `options` are connector options, such as ``kafka.bootstrap.servers`` and
    ``kafka.sasl.jaas.config``. Each record carries its delivery ID in a header, so a restarted job
    can find what was already delivered. The connector is not transactional, so Spark task retries
    can still produce duplicates with the same key and value. `connector` is the Spark data source
    format name.
    """

    def __init__(self, options: Mapping[str, str], connector: str = "kafka"):
        if "kafka.bootstrap.servers" not in options:
            raise ValueError("the Kafka options must include kafka.bootstrap.servers")
        self._options = dict(options)
        self._connector = connector

    def send(
        self,
        records: DataFrame,
        delivery_id: str,
        ordered: bool = False,
        first_tried_ms: int | None = None,
    ) -> None:
        """Produce the records; with `ordered`, send ascending property ranges sequentially."""
        if first_tried_ms is not None:
            delivered_records = self._arrived(
                records.sparkSession, delivery_id, first_tried_ms
            )
            records = _get_undelivered_records(records, delivered_records)
        batches = (
            in_order(records, [], ["topic", "property"]).in_turn()
            if ordered
            else [records]
        )
        for batch in batches:
            self._produce(batch, delivery_id)

    def _produce(self, records: DataFrame, delivery_id: str) -> None:
        origin_header = when(isnotnull("origin"), _header("origin", col("origin")))
        headers = array_compact(
            array(_header("delivery", lit(delivery_id)), origin_header)
        )
        messages = encode_records(records).select(
            "topic", "key", "value", headers.alias("headers")
        )
        options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self._options,
        }
        messages.write.format(self._connector).options(**options).mode("append").save()

    def _arrived(
        self, spark: SparkSession, delivery_id: str, since_ms: int
    ) -> DataFrame:
        reader = spark.read.format(self._connector).options(
            **self._options,
            subscribePattern="|".join(ALL_TOPICS),
            startingTimestamp=since_ms - _CLOCK_SKEW_TOLERANCE_MS,
            startingOffsetsByTimestampStrategy="latest",
            includeHeaders=True,
        )
        messages = reader.load().where(_header_value("delivery") == delivery_id)
        return decode_records(
            messages.withColumn("origin", _header_value("origin").cast("long"))
        )


def _get_undelivered_records(
    records: DataFrame, delivered_records: DataFrame
) -> DataFrame:
    """Return the undelivered records as a multiset difference, accounting for duplicates.

    `num_value` is not compared: a delivery has one per topic, key and origin, and a recomputed
    score can differ slightly due to floating-point summation.
    """
    signed_records = records.withColumn("owed", lit(1)).unionByName(
        delivered_records.drop("num_value").withColumn("owed", lit(-1)),
        allowMissingColumns=True,
    )
    key_cols = ["topic", "property", "origin", "text_value"]
    net_counts = signed_records.groupBy(*key_cols).agg(
        F.max("num_value").alias("num_value"), F.sum("owed").alias("owed")
    )
    return repeated(net_counts.where("owed > 0"), key_cols, "owed")


def _header(name: str, value: Column) -> Column:
    return struct(
        lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
    )


def _header_value(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return get(matching_headers, 0)["value"].cast("string")
