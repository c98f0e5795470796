"""Sessionization: group events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_micros, when

from rentlens.functions.utc import micros, period_number


def aggregate_time_buckets(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events by key and time bucket (`cell`), adding `first_at` and `last_at`.

    Each bucket is `gap` wide, so all of its events belong to one session. The number of buckets
    per key is bounded by the time range, regardless of event volume.
    """
    bucket = period_number(col(time_col), gap).alias("cell")
    time_bounds = F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")
    return events.groupBy(*keys, bucket).agg(*time_bounds, *aggregates)


def with_session_start(
    buckets: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add the session start time, `started_at`, to the output of `aggregate_time_buckets`.

    An idle time of exactly `gap` continues the session; anything longer starts a new one.
    """
    window = Window.partitionBy(*keys).orderBy("cell")
    idle_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    same_session = idle_micros <= micros(gap)
    df = buckets.withColumn(
        "started_at", when(same_session, None).otherwise(col("first_at"))
    )
    return df.withColumn("started_at", F.max("started_at").over(window))
