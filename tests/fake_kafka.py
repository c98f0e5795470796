"""A file-backed fake of Spark's Kafka connector."""

import json
import pickle
import time
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

RECORD_SCHEMA = "topic string, key binary, value binary, headers array<struct<key string, value binary>>"


def register_fake_kafka(spark: SparkSession) -> str:
    """Return the name of a format that takes ``kafka.bootstrap.servers`` as its folder.

    Record files sort by their time of arrival, and ``options.json`` shows the last writer's.
    """
    # Use a unique name: a session rejects one that is registered only in the active session.
    format_name = f"fake_kafka_{uuid4().hex}"

    class FakeBroker(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["kafka.bootstrap.servers"])

        def read(self, partition):
            for path in sorted(self.folder.glob("*.records")):
                yield from pickle.loads(path.read_bytes())

        def write(self, iterator):
            records = [(row.topic, row.key, row.value, row.headers) for row in iterator]
            filename = f"{time.time_ns()}-{uuid4().hex}.records"
            (self.folder / filename).write_bytes(pickle.dumps(records))
            return WriterCommitMessage()

    class FakeKafka(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return RECORD_SCHEMA

        def reader(self, schema):
            return FakeBroker(self.options)

        def writer(self, schema, overwrite):
            broker = FakeBroker(self.options)
            (broker.folder / "options.json").write_text(json.dumps(dict(self.options)))
            return broker

    # Spark resolves the name in the active session, which an earlier test may have switched.
    for session in (spark, SparkSession.active()):
        session.dataSource.register(FakeKafka)
    return format_name
