"""Topic history analytics: rank changes, daily score averages and incomplete publishes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, lit, max_by, when

from rentlens.analytics.dashboard import rank_by_two_columns
from rentlens.functions.utc import period_number
from rentlens.operators.range_tree import RangeTree
from rentlens.operators.sessions import aggregate_time_buckets, with_session_start
from rentlens.plans.topic_log import filter_keyed_records, with_decoded_values
from rentlens.plans.topics import DETAIL_TOPICS, SCORE_TOPICS
from rentlens.workspace import materialize


def compute_rank_changes(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare current ranks per score with those just before `cutoff`, for properties with both."""
    offset_before_cutoff = when(col("sent_at") < lit(cutoff), col("log_offset"))
    scores = (
        with_decoded_values(filter_keyed_records(log, SCORE_TOPICS))
        .groupBy("topic", "property")
        .agg(
            max_by("num_value", offset_before_cutoff).alias("old"),
            max_by("num_value", "log_offset").alias("new"),
        )
    )
    ranked = rank_by_two_columns(scores.dropna(), "topic", ("old", "new"), "above + 1")
    renamed = ranked.withColumnsRenamed({"old": "old_score", "new": "new_score"})
    return renamed.selectExpr("*", "old_rank - new_rank AS gain")


def compute_daily_scores(log: DataFrame) -> DataFrame:
    """Return updated and scored property counts and the mean score per topic and publish day.

    Each value has a validity interval, and each day sums the intervals that cover it. Unlike a
    running sum of deltas, this leaves no rounding error from a huge value that was later corrected.
    """
    intervals = materialize(_aggregate_validity_intervals(log))
    first_day, last_day = intervals.agg(F.min("day"), F.max("day")).fillna(0).first()
    tree = RangeTree(last_day - first_day)
    day_index = col("day") - first_day
    end_index = coalesce(col("next_day") - first_day - 1, lit(tree.last_leaf))
    agg_exprs = F.sum("valued").alias("valued"), F.sum("total").alias("total")
    node_totals = (
        tree.over_range(intervals, day_index, end_index)
        .groupBy("topic", "node")
        .agg(*agg_exprs)
    )
    daily_updates = intervals.groupBy("topic", "day").agg(
        F.sum("updated").alias("updated")
    )
    return (
        tree.at_point(daily_updates, day_index)
        .join(node_totals, ["topic", "node"])
        .groupBy("topic", "day", "updated")
        .agg(*agg_exprs)
        .selectExpr(
            "topic",
            "date_from_unix_date(int(day)) AS day",
            "updated",
            "valued AS properties",
            "try_divide(total, valued) AS avg_score",
        )
    )


def find_incomplete_publishes(
    log: DataFrame, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionize detail records by property and return sessions missing any of the five topics."""
    topics = sorted(DETAIL_TOPICS)
    records = filter_keyed_records(log, topics).drop("payload").distinct()
    topic_counts = [expr(f"count_if(topic = '{topic}') AS {topic}") for topic in topics]
    time_buckets = aggregate_time_buckets(
        records, ["property"], "sent_at", gap, *topic_counts
    )
    missing_topics_sql = ", ".join(
        f"if(sum({topic}) = 0, '{topic}', NULL)" for topic in topics
    )
    return (
        with_session_start(time_buckets, ["property"], gap)
        .groupBy("property", "started_at")
        .agg(
            expr(f"sum({' + '.join(topics)}) AS records"),
            expr(f"concat_ws(',', {missing_topics_sql}) AS missing"),
        )
        .where("missing != ''")
    )


def _aggregate_validity_intervals(log: DataFrame) -> DataFrame:
    """Count and sum score values by topic and validity interval [`day`, `next_day`)."""
    day = period_number(col("sent_at"), timedelta(days=1)).alias("day")
    daily_values = (
        with_decoded_values(filter_keyed_records(log, SCORE_TOPICS))
        .groupBy("topic", "property", day)
        .agg(
            F.max("log_offset").alias("offset"),
            max_by("num_value", "log_offset").alias("value"),
        )
    )
    # Aggregation leaves one row per key and day, so the day count bounds each window partition.
    window = Window.partitionBy("topic", "property").orderBy("day")
    latest_value = max_by("value", "offset").over(window)
    next_day = lead("day").over(window)
    intervals = daily_values.withColumns({"value": latest_value, "next_day": next_day})
    return intervals.groupBy("topic", "day", "next_day").agg(
        count("*").alias("updated"),
        count("value").alias("valued"),
        F.sum("value").alias("total"),
    )
