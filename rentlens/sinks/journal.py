"""A journal of started and finished deliveries that makes jobs safe to restart."""

import json
import logging
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rentlens.files import Folder
from rentlens.sinks.topics import TopicSink

_log = logging.getLogger(__name__)


class Journal:
    """Delivers each named job step to a sink idempotently across restarts."""

    def __init__(self, spark: SparkSession, folder: str, sink: TopicSink):
        self._folder = Folder(spark, folder)
        self._sink = sink

    def has_finished(self, step: str) -> bool:
        """Return whether all records of the step have been delivered."""
        return self._folder.exists(f"{step}.finished")

    def deliver(self, step: str, records: DataFrame, ordered: bool = False) -> None:
        """Send a step's records, skipping any that an earlier attempt already delivered."""
        if self.has_finished(step):
            _log.info("%s was delivered before, so nothing is sent", step)
            return
        start_marker = f"{step}.started"
        if self._folder.exists(start_marker):
            delivery_id, first_tried_ms = json.loads(
                self._folder.read_text(start_marker)
            )
        else:
            delivery_id = f"{step}.{uuid4().hex}"
            first_tried_ms = None
            self._folder.write_text(
                start_marker, json.dumps([delivery_id, time.time_ns() // 1_000_000])
            )
        self._sink.send(records, delivery_id, ordered, first_tried_ms)
        self._folder.write_text(f"{step}.finished", "")
        _log.info("delivered %s", delivery_id)
