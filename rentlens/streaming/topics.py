"""Streaming jobs that consume topic records."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
)

from rentlens.functions.utc import micros, period_number
from rentlens.functions.wire import bits_to_double, bytes_to_long
from rentlens.jobs.events import EVENT_LOADS_PER_COMPACTION, PropertyEvents
from rentlens.jobs.topic_tables import PropertyIndex
from rentlens.operators.joins import lookup_join, semi_join
from rentlens.operators.ordered import ordered
from rentlens.operators.sessions import aggregate_time_buckets, with_session_start
from rentlens.plans.topic_log import filter_keyed_records
from rentlens.plans.topics import PRICE_TOPICS
from rentlens.sinks.tables import KeyedTable, Table
from rentlens.streaming.job import StreamJob
from rentlens.workspace import materialize

_RUN_KEYS = ["topic", "started_at"]
_COUNTS = ("records", "properties", "keyless")


class PropertyIndexStream(StreamJob):
    """Incrementally updates a `PropertyIndex`."""

    input_table = "topic_log"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.index = PropertyIndex(spark, folder)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert a batch of records."""
        self.index.merge(batch_df, load_id)

    def read(self) -> DataFrame:
        """Return one document per property."""
        return self.index.read()


class PricePairStream(StreamJob):
    """Pairs each `minprice` record with the next `maxprice` record in event time.

    A stream-stream join needs a watermark to emit unmatched records, which would drop late
    matches. Instead, both topics share one event history per property, and a late record updates
    the pairs immediately preceding it.
    """

    input_table = "topic_log"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(seconds=60),
    ):
        super().__init__(spark, folder)
        self._within = max_delay
        self._prices = PropertyEvents(spark, f"{folder}/prices")
        self._pairs = KeyedTable(spark, f"{folder}/pairs", ["min_offset"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to keyed records from the two price topics with an 8-byte numeric payload."""
        prices = filter_keyed_records(stream_df, PRICE_TOPICS).where(
            octet_length("payload") == 8
        )
        decoded_cols = {
            "is_max": expr("topic = 'maxprice'"),
            "bits": bytes_to_long(col("payload")),
        }
        return prices.withColumns(decoded_cols).drop("topic", "payload")

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert the pairs in which either record is new."""
        self._prices.add(batch_df, load_id)
        nearby_events = self._prices.around(load_id, "sent_at", self._within)
        records = nearby_events.withColumn("price", bits_to_double(col("bits"))).drop(
            "bits"
        )
        ordered_records = ordered(
            records, ["property"], ["sent_at", "is_max", "log_offset"]
        )
        max_record = when(
            col("is_max"), struct("log_offset", "sent_at", "price", "is_new")
        )
        min_records = ordered_records.with_next(max_record, "high").rows.where(
            "NOT is_max"
        )
        delay = unix_micros("high.sent_at") - unix_micros("sent_at")
        paired = min_records.withColumn(
            "high", when(delay <= micros(self._within), col("high"))
        )
        updated_pairs = paired.where("is_new OR high.is_new").selectExpr(
            "log_offset AS min_offset",
            "property",
            "sent_at",
            "price AS minprice",
            "high.log_offset AS max_offset",
            "high.price AS maxprice",
        )
        self._pairs.upsert(updated_pairs, load_id)

    def read(self) -> DataFrame:
        """Return one row per `minprice` record, with its matching `maxprice` record, if any."""
        return self._pairs.read()


class PublishRunStream(StreamJob):
    """Sessionizes each topic's records into publish runs separated by an inactivity gap.

    A whole topic is a single key, far too large for a session window, so runs are detected on a
    small table of time buckets (`cell`). Each batch increments a run's counts only for offsets and
    keys new to that run. A run is fully recounted only when a late record merges several runs.
    """

    input_table = "topic_log"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=60)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        time_bounds = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ]
        self._records = Table(
            spark, f"{folder}/records", compact_after=EVENT_LOADS_PER_COMPACTION
        )
        self._cells = KeyedTable(
            spark, f"{folder}/cells", ["topic", "cell"], time_bounds
        )
        # Each run is keyed by its topic and first time bucket.
        self._runs = KeyedTable(spark, f"{folder}/runs", ["topic", "cell"])

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert the affected runs and delete those that were merged into another run."""
        if self._runs.holds(load_id):
            return
        bucket = period_number(col("sent_at"), self._gap).alias("cell")
        records = batch_df.drop("payload").select(
            "*", bucket, lit(load_id).alias("load")
        )
        self._records.append(records, load_id)
        new_records = self._records.read_load(load_id).drop("cell")
        self._cells.upsert(
            aggregate_time_buckets(new_records, ["topic"], "sent_at", self._gap),
            load_id,
        )
        buckets = materialize(self._cells_of_touched_runs(load_id))
        run_starts = buckets.where("opens").select(
            "topic", "cell", "started_at", "ended_at", "opens"
        )
        runs = run_starts.join(
            self._count_runs(buckets, load_id), _RUN_KEYS
        ).unionByName(
            buckets.where("NOT opens").select("topic", "cell", "opens"),
            allowMissingColumns=True,
        )
        self._runs.upsert(
            runs.selectExpr("* EXCEPT (opens)", "NOT opens AS deleted"), load_id
        )

    def read(self) -> DataFrame:
        """Return one row per run with its time range, counts and number of resent keys."""
        return self._runs.read().selectExpr(
            "topic",
            "started_at",
            "ended_at",
            "records",
            "properties",
            "keyless",
            "records - keyless - properties AS resent",
        )

    def _cells_of_touched_runs(self, load_id: str) -> DataFrame:
        """Return the affected runs' buckets; a stored run's first bucket carries its `_COUNTS`."""
        updated = self._cells.read_load(load_id).selectExpr(
            "topic", "cell", "true AS touched"
        )
        buckets = self._cells.read().join(updated, ["topic", "cell"], "left")
        if self._runs.exists():
            existing_counts = self._runs.read().select("topic", "cell", *_COUNTS)
            buckets = buckets.join(existing_counts, ["topic", "cell"], "left")
        else:
            buckets = buckets.withColumns(
                dict.fromkeys(_COUNTS, lit(None).cast("long"))
            )
        run_window = Window.partitionBy(*_RUN_KEYS)
        run_cols = {
            "touched": F.max("touched").over(run_window),
            "ended_at": F.max("last_at").over(run_window),
            "afresh": count("records").over(run_window) != 1,
            "opens": expr("first_at = started_at"),
        }
        return (
            with_session_start(buckets, ["topic"], self._gap)
            .withColumns(run_cols)
            .where("touched")
        )

    def _count_runs(self, buckets: DataFrame, load_id: str) -> DataFrame:
        # Filter on the affected runs' bucket range so the scan can skip files from other batches.
        min_bucket, max_bucket = (
            buckets.agg(F.min("cell"), F.max("cell")).fillna(0).first()
        )
        records_in_range = self._records.read().where(
            col("cell").between(min_bucket, max_bucket)
        )
        run_lookup = buckets.select("topic", "cell", "started_at", "afresh")
        run_records = lookup_join(records_in_range, run_lookup, ["topic", "cell"])
        should_count = col("afresh") | (col("load") == load_id)

        def get_uncounted_values(column: str) -> DataFrame:
            batch_keys = materialize(
                self._records.read_load(load_id).select("topic", column).distinct()
            )
            counted = semi_join(run_records.where(~should_count), batch_keys)
            values = (
                run_records.where(should_count)
                .unionByName(counted)
                .where(isnotnull(column))
            )
            flags = F.min(should_count).alias("unseen"), F.max(
                isnull("property")
            ).alias("no_key")
            return values.groupBy(*_RUN_KEYS, column).agg(*flags).where("unseen")

        partial_counts = (
            buckets.where("NOT afresh").select(*_RUN_KEYS, *_COUNTS),
            get_uncounted_values("log_offset").selectExpr(
                *_RUN_KEYS, "1", "0", "int(no_key)"
            ),
            get_uncounted_values("property").selectExpr(*_RUN_KEYS, "0", "1", "0"),
        )
        totals = (F.sum(count_col).alias(count_col) for count_col in _COUNTS)
        return reduce(DataFrame.union, partial_counts).groupBy(*_RUN_KEYS).agg(*totals)
