"""Shared streaming job logic: checkpointing, triggers and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentlens.session import enable_rocksdb_state_store
from rentlens.sinks.tables import Table
from rentlens.workspace import short_lived_scratch


class StreamJob(ABC):
    """Base class for jobs that maintain tables under `folder` from a stream of one input table.

    Scraped rows can arrive months late and must still be processed, so no job uses a watermark.
    Spark replays the last batch after a restart. Each batch has a load ID, and table and sink
    writes are idempotent per load ID, so nothing is lost or double-counted.
    """

    input_table: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, possibly stateful, that run before `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent for a given `load_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``30 seconds``, or `availableNow`."""
        enable_rocksdb_state_store(stream_df.sparkSession)
        writer = _checkpointed_writer(
            self.prepare(stream_df), self.folder, trigger_interval
        )
        return writer.foreachBatch(self._on_batch).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.process(batch_df, f"batch{batch_id}")


def archive_stream(
    stream_df: DataFrame, path: str, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each streamed row exactly once to a Parquet table, checkpointing under `folder`."""
    return (
        _checkpointed_writer(stream_df, folder, trigger_interval)
        .format("parquet")
        .start(path)
    )


def store_stateful_batch(table: Table, batch_df: DataFrame, load_id: str) -> DataFrame:
    """Append the output of a stateful operator to a table and return the stored rows.

    Spark commits state as the batch is evaluated, so an already stored batch gets a no-op write.
    """
    if not table.append(batch_df, load_id):
        batch_df.write.format("noop").mode("append").save()
    return table.read_load(load_id)


def _checkpointed_writer(
    df: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return df.writeStream.options(checkpointLocation=f"{folder}/checkpoint").trigger(
        **trigger
    )
