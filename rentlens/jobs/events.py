"""Per-property event history, retained because late arrivals affect adjacent events' results."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, unix_micros

from rentlens.functions.utc import in_periods, period_number
from rentlens.operators.joins import lookup_join, semi_join, bitmap_prefilter
from rentlens.operators.ordered import ordered
from rentlens.sinks.tables import KeyedTable, Table
from rentlens.workspace import materialize

# Events need no merging, so compaction only serves to limit the file count.
EVENT_LOADS_PER_COMPACTION = 256


class PropertyEvents:
    """Append-only event store, written one load at a time.

    Lookups return deduplicated events, with `is_new` set on those found only in the given load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, compact_after=EVENT_LOADS_PER_COMPACTION)

    def add(self, events: DataFrame, load_id: str) -> None:
        """Append a load unless it has already been written."""
        self._table.append(events.withColumn("_load", lit(load_id)), load_id)

    def of_touched_properties(self, load_id: str) -> DataFrame:
        """Return the full history of each property that has an event in the load."""
        affected_properties = materialize(
            self._table.read_load(load_id).select("property").distinct()
        )
        return _deduplicate_and_flag_new(
            semi_join(self._table.read(), affected_properties), load_id
        )

    def around(self, load_id: str, time_column: str, max_gap: timedelta) -> DataFrame:
        """Return all events within `max_gap` of an event for the same property in the load.

        The result may include additional events. Files outside the load's time range are skipped,
        so the cost does not grow with the age of the table.
        """
        bucket_width = max(max_gap, timedelta(seconds=1))
        bucket = period_number(col(time_column), bucket_width)
        nearby_buckets = explode(sequence(bucket - 1, bucket + 1)).alias("_cell")
        affected_keys = materialize(
            self._table.read_load(load_id).select("property", nearby_buckets).distinct()
        )
        min_bucket, max_bucket = (
            affected_keys.agg(F.min("_cell"), F.max("_cell")).fillna(0).first()
        )
        candidates = self._table.read().where(
            in_periods(col(time_column), bucket_width, min_bucket, max_bucket)
        )
        nearby_events = lookup_join(
            candidates.withColumn("_cell", bucket),
            affected_keys,
            affected_keys.columns,
            "left_semi",
        )
        return _deduplicate_and_flag_new(nearby_events.drop("_cell"), load_id)


class EventChain:
    """Ordered events per property, each stored with a link to its predecessor.

    An in-order event needs only its property's latest event. A late event gets both neighbours
    from the link that spans it, which has a later timestamp. Files older than the earliest late
    event are therefore skipped, and a load without late events reads no history at all.
    """

    def __init__(self, spark: SparkSession, base_path: str, order: Sequence[str]):
        """The `order` columns must start with the timestamp and uniquely identify an event."""
        self._order = order
        self._links = Table(
            spark, f"{base_path}/links", compact_after=EVENT_LOADS_PER_COMPACTION
        )
        self._newest = F.max("event").alias("event")
        self._latest = KeyedTable(
            spark, f"{base_path}/latest", ["property"], [self._newest]
        )

    def add(self, events: DataFrame, load_id: str) -> DataFrame:
        """Append a load unless it has already been written, and return the links it created.

        Each link has `event` and `previous` structs and an `is_new` flag for the event.
        """
        if not self._links.holds(load_id):
            self._links.append(self._link(events), load_id)
        links = self._links.read_load(load_id)
        self._latest.upsert(links.groupBy("property").agg(self._newest), load_id)
        return links

    def _micros(self, event_column: str) -> Column:
        return unix_micros(f"{event_column}.{self._order[0]}")

    def _link(self, events: DataFrame) -> DataFrame:
        event_struct = struct(
            *self._order, *events.drop("property", *self._order).columns
        )
        incoming_events = materialize(
            events.select("property", event_struct.alias("event"))
        )
        flagged = incoming_events.withColumn("is_new", lit(True))
        if self._latest.exists():
            flagged = flagged.unionByName(
                self._neighbours(incoming_events).withColumn("is_new", lit(False))
            )
        deduplicated = flagged.groupBy("property", "event").agg(
            F.min("is_new").alias("is_new")
        )
        ordered_events = ordered(deduplicated, ["property"], ["event"])
        links = ordered_events.with_previous(struct("event", "is_new"), "before").rows
        link_columns = col("before.event").alias("previous"), self._micros(
            "event"
        ).alias("micros")
        return links.where("is_new OR before.is_new").select(
            *deduplicated.columns, *link_columns
        )

    def _neighbours(self, incoming_events: DataFrame) -> DataFrame:
        """Return each property's stored events in the load's range and the nearest on each side."""
        range_aggs = F.min("event").alias("since"), F.max("event").alias("until")
        ranges = materialize(incoming_events.groupBy("property").agg(*range_aggs))
        matched = materialize(self._latest.look_up(ranges).join(ranges, "property"))
        latest_events = matched.select("property", "event")
        late_ranges = matched.where("since <= event")
        min_late_micros = late_ranges.agg(F.min(self._micros("since"))).first()[0]
        if min_late_micros is None:
            return latest_events
        recent_links = bitmap_prefilter(
            self._links.read().where(col("micros") >= min_late_micros),
            late_ranges,
            ["property"],
        )
        overlapping_links = lookup_join(
            recent_links, late_ranges.drop("event"), "property"
        ).where("event >= since AND (previous IS NULL OR previous <= until)")
        endpoints_expr = "explode(array_compact(array(previous, event))) AS event"
        return latest_events.unionByName(
            overlapping_links.selectExpr("property", endpoints_expr)
        )


def _deduplicate_and_flag_new(events: DataFrame, load_id: str) -> DataFrame:
    event_columns = events.drop("_load").columns
    return events.groupBy(*event_columns).agg(
        F.min(col("_load") == load_id).alias("is_new")
    )
