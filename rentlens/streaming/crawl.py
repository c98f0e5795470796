"""Streaming jobs that consume crawled listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rentlens.functions.ranges import known_rent
from rentlens.jobs.crawl_tables import PropertyTable
from rentlens.jobs.events import EventChain
from rentlens.parallel import run_in_parallel
from rentlens.plans.crawl import VISIT_ORDER
from rentlens.plans.details import get_detail_rejects, build_visit_records
from rentlens.sinks.journal import Journal
from rentlens.sinks.tables import KeyedTable, Table
from rentlens.sinks.topics import TopicSink
from rentlens.streaming.job import StreamJob, store_stateful_batch


class PropertyTableStream(StreamJob):
    """Incrementally updates a `PropertyTable`, bootstrapped from the stored `properties`."""

    input_table = "property_crawl"

    def __init__(self, spark: SparkSession, folder: str, properties: DataFrame):
        super().__init__(spark, folder)
        self._properties = properties
        self._listings = PropertyTable(spark, f"{folder}/listings")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Bootstrap the table on the first run, then start the streaming query."""
        self._listings.start(self._properties)
        return super().start(stream_df, trigger_interval)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Merge a batch of visits into the listings as inserts, updates and deletes."""
        self._listings.merge(batch_df, load_id)

    def read(self) -> DataFrame:
        """Return the active listings."""
        return self._listings.read()


class DetailRecordStream(StreamJob):
    """Publishes each visit once to the five detail topics, even if it is late or duplicated."""

    input_table = "property_crawl"

    def __init__(self, spark: SparkSession, folder: str, sink: TopicSink):
        super().__init__(spark, folder)
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self._published = Table(spark, f"{folder}/published_visits")
        self._journal = Journal(spark, f"{folder}/journal", sink)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate on `crawl_id`; Spark's state store holds the IDs seen so far."""
        return stream_df.dropDuplicates(["crawl_id"])

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Publish records for new visits and quarantine their unparseable price ranges."""
        visits = store_stateful_batch(self._published, batch_df, load_id)
        rejects = get_detail_rejects(visits.where("NOT removed"), self.input_table)
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.append(rejects, load_id),
            lambda: self._journal.deliver(load_id, build_visit_records(visits)),
        )

    def read(self) -> DataFrame:
        """Return the published visits."""
        return self._published.read()


class PriceDropStream(StreamJob):
    """Raises an alert when rent drops by at least `min_drop_percent` from the previous visit."""

    input_table = "property_crawl"

    def __init__(self, spark: SparkSession, folder: str, min_drop_percent: int = 5):
        super().__init__(spark, folder)
        self._percent = min_drop_percent
        self._rents = EventChain(spark, f"{folder}/rents", VISIT_ORDER)
        self._alerts = KeyedTable(spark, f"{folder}/alerts", ["crawl_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to visits with a known rent."""
        rent = known_rent(col("price_range")).alias("rent")
        return (
            stream_df.where("NOT removed")
            .select("crawl_id", "property", "seen_at", rent)
            .dropna()
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert alerts for new visits and re-evaluate visits whose predecessor has changed."""
        visits = self._rents.add(batch_df, load_id).select(
            "property", "event.*", "previous", "is_new"
        )
        is_price_drop = col("rent") * 100 <= col("previous.rent") * (
            100 - self._percent
        )
        changes = visits.where(is_price_drop | ~col("is_new")).withColumn(
            "deleted", ~is_price_drop
        )
        alerts = changes.selectExpr(
            *batch_df.columns, "previous.rent AS previous_rent", "deleted"
        )
        self._alerts.upsert(alerts, load_id)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()
