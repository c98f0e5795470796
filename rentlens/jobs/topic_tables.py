"""Tables derived from the topics: the search index, typed records and the compacted log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from rentlens.parallel import run_in_parallel
from rentlens.plans.topic_log import (
    compact_log,
    dead_letters,
    decode_log,
    get_latest_fields,
    filter_valid_records,
)
from rentlens.plans.topics import ALL_TOPICS
from rentlens.sinks.tables import KeyedTable, Table
from rentlens.sources.schemas import conform_to_schema


class PropertyIndex:
    """Search index with one document per property and one field per topic.

    Each field is stored with its source offset, so loads may be replayed, overlap or arrive out
    of order.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        latest_aggs = [F.max("updated_at").alias("updated_at")]
        for topic in ALL_TOPICS:
            offset_column = f"{topic}_offset"
            latest_aggs += [
                max_by(topic, offset_column).alias(topic),
                F.max(offset_column).alias(offset_column),
            ]
        self._spark = spark
        self._documents = KeyedTable(
            spark, f"{base_path}/documents", ["property"], latest_aggs
        )
        self._dead_letters = Table(spark, f"{base_path}/dead_letters")

    def merge(self, records: DataFrame, load_id: str) -> None:
        """Upsert one load of `topic_log` rows, and copy invalid ones to the dead-letter table."""
        # Persist so that both writes share one read of the source.
        records = conform_to_schema(records, "topic_log").persist()
        try:
            run_in_parallel(
                self._spark,
                lambda: self._dead_letters.append(
                    dead_letters(decode_log(records)), load_id
                ),
                lambda: self._documents.upsert(
                    get_latest_fields(records, ALL_TOPICS), load_id
                ),
            )
        finally:
            records.unpersist()

    def compact(self) -> None:
        """Compact the document table to speed up reads after a series of loads."""
        self._documents.compact()

    def read(self) -> DataFrame:
        """Return the documents, with the latest record's timestamp as `updated_at`."""
        return self._documents.read().select("property", *ALL_TOPICS, "updated_at")

    def read_dead_letters(self) -> DataFrame:
        """Return the deduplicated invalid records, with their raw bytes and `status`."""
        return self._dead_letters.read().distinct()


def write_decoded_log(topic_log: DataFrame, base_path: str) -> DataFrame:
    """Split the deduplicated records into typed and dead-letter tables, and return their union."""
    spark = topic_log.sparkSession
    valid_records = filter_valid_records(decode_log(topic_log.distinct()))
    invalid_records = dead_letters(decode_log(topic_log)).distinct()
    typed_records, dead_letter_records = run_in_parallel(
        spark,
        lambda: Table(spark, f"{base_path}/typed").replace(valid_records),
        lambda: Table(spark, f"{base_path}/dead_letters").replace(invalid_records),
    )
    return typed_records.unionByName(dead_letter_records, allowMissingColumns=True)


def write_compacted_log(topic_log: DataFrame, path: str) -> DataFrame:
    """Write the latest record for each key, partitioned by topic."""
    compacted = Table(topic_log.sparkSession, path, ["topic"]).replace(
        compact_log(topic_log)
    )
    # Spark reads an empty partition value back as null. Topics are never null, so restore it.
    return compacted.fillna("", ["topic"])
