"""Streaming sources for the input tables: a landing folder, Kafka, or a stored table replay."""

import math
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from rentlens.files import Folder
from rentlens.functions.wire import decode_key
from rentlens.plans.topics import ALL_TOPICS
from rentlens.sources.schemas import get_schema
from rentlens.sources.tables import FolderSources

_PARTITION_BITS = 16
_MIN_ROWS_PER_FILE = 5000


def read_file_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, using the schema of `table`."""
    reader = spark.readStream.schema(get_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    sources: FolderSources, table: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in roughly `num_batches` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first split into more files,
    which are staged once under `folder`.
    """
    spark = sources.spark
    df = sources[table]
    path = sources.path_of(table)
    if Folder(spark, path).count("[^_.]*") < num_batches:
        path = _stage_replay_files(df, Folder(spark, folder), num_batches)
    num_files = Folder(spark, path).count("[^_.]*")
    return read_file_stream(spark, table, path, math.ceil(num_files / num_batches))


def read_kafka_topic_log(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Subscribe to all eleven Kafka topics and return a stream of `topic_log` rows."""
    kafka_options = {
        "subscribe": ",".join(ALL_TOPICS),
        "startingOffsets": "earliest",
        **options,
    }
    return as_topic_log(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def as_topic_log(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the `topic_log` schema.

    Kafka offsets are only unique within a partition. Packing the partition into the low bits makes
    them unique per topic and preserves per-key ordering, as a key's records share one partition.
    """
    return kafka_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("log_offset"),
        "topic",
        decode_key(col("key")).alias("property"),
        col("value").alias("payload"),
        col("timestamp").alias("sent_at"),
    )


def _stage_replay_files(df: DataFrame, folder: Folder, num_batches: int) -> str:
    """Stage a full copy of `df` once and return its path; a restart must read the same files."""
    if not folder.exists("replay-source"):
        path = f"{folder.path}/replay-{uuid4().hex}"
        batch_size = max(1, math.ceil(df.count() / num_batches))
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        files_per_batch = min(parallelism, math.ceil(batch_size / _MIN_ROWS_PER_FILE))
        df.write.option(
            "maxRecordsPerFile", math.ceil(batch_size / files_per_batch)
        ).parquet(path)
        folder.write_text("replay-source", path)
    return folder.read_text("replay-source")
