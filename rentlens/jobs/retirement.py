"""Archive listings that the crawl marked as removed, and delete them from the topics."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit, max_by

from rentlens.operators.joins import lookup_join, semi_join
from rentlens.parallel import run_in_parallel
from rentlens.plans.crawl import get_latest_visits
from rentlens.plans.topic_log import filter_keyed_records
from rentlens.plans.topics import ALL_TOPICS
from rentlens.sinks.journal import Journal
from rentlens.sinks.tables import Table
from rentlens.sinks.topics import TopicSink
from rentlens.sources.tables import Sources, open_tables

# Source tables with per-listing rows, mapped to their count columns in the report.
ARCHIVED_TABLES = {
    "rental_property": "listings",
    "property_amenity_map": "amenities",
    "expenses": "fees",
    "review": "reviews",
    "property_school": "school_links",
}


def retire_listings(sources: Sources, sink: TopicSink, base_path: str) -> DataFrame:
    """Retire properties removed as of their latest visit; return archive and tombstone counts.

    Each source is split into ``<base_path>/kept/<table>`` and ``<base_path>/archive/<table>``
    without being modified. Only then is the property deleted from each topic that holds a value
    for it. A restart with the same path reuses the original retired set and all completed tables.
    """
    spark = sources.spark
    tables = open_tables(sources, [*ARCHIVED_TABLES, "property_crawl", "topic_log"])

    def write_if_absent(name: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{base_path}/{name}")
        return table.read() if table.exists() else table.replace(df)

    removed_listings = get_latest_visits(tables["property_crawl"]).where("removed")
    retired = write_if_absent(
        "retired", removed_listings.selectExpr("property", "seen_at AS removed_at")
    )

    def split_table(table_name: str) -> DataFrame:
        join_key = "id" if table_name == "rental_property" else "property"
        df = tables[table_name]
        retired_keys = retired.select(col("property").alias(join_key))
        write_if_absent(
            f"kept/{table_name}",
            lookup_join(df, retired_keys, join_key, "left_anti").select(*df.columns),
        )
        archive = write_if_absent(
            f"archive/{table_name}", semi_join(df, retired_keys).select(*df.columns)
        )
        return archive.select(
            col(join_key).alias("property"),
            lit(ARCHIVED_TABLES[table_name]).alias("kind"),
        )

    archived_dfs = run_in_parallel(
        spark, *(partial(split_table, table_name) for table_name in ARCHIVED_TABLES)
    )
    tombstones = write_if_absent(
        "deletions", _build_tombstones(tables["topic_log"], retired)
    )
    Journal(spark, f"{base_path}/journal", sink).deliver("retirement", tombstones)

    removed_records = reduce(
        DataFrame.union,
        [*archived_dfs, tombstones.select("property", lit("deletions"))],
    )
    kinds = [*ARCHIVED_TABLES.values(), "deletions"]
    count_aggs = (count_if(col("kind") == kind).alias(kind) for kind in kinds)
    return retired.join(
        removed_records.groupBy("property").agg(*count_aggs), "property", "left"
    ).fillna(0, kinds)


def _build_tombstones(topic_log: DataFrame, retired: DataFrame) -> DataFrame:
    """Build a tombstone for each retired key whose latest record has a payload."""
    records = filter_keyed_records(topic_log, ALL_TOPICS).withColumn(
        "payload", isnotnull("payload")
    )
    records_by_key = semi_join(records, retired.select("property")).groupBy(
        "topic", "property"
    )
    live_keys = records_by_key.agg(max_by("payload", "log_offset").alias("live")).where(
        "live"
    )
    null_value_exprs = "string(NULL) AS text_value", "double(NULL) AS num_value"
    return live_keys.selectExpr("topic", "property", *null_value_exprs)
