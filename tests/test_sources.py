"""Test schema validation, load splitting, and the JDBC and Kafka sources."""

import json
import os
import struct
from uuid import uuid4

import pytest
from pyspark.sql.functions import expr, lit
from rentlens.sinks.topics import FolderSink
from rentlens.sources.loads import split_into_loads
from rentlens.sources.schemas import (
    SCRAPED_TABLES,
    SchemaMismatchError,
    conform_to_schema,
    get_schema,
)
from rentlens.sources.streams import as_topic_log
from rentlens.sources.tables import FolderSources
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows, sql_rows


@pytest.fixture(scope="module")
def url(spark, odd_folder):
    """Load the edge-case tables into Spark's bundled, in-process Derby and return the JDBC URL."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    for table in SCRAPED_TABLES:
        df = FolderSources(spark, odd_folder)[table]
        db_table = "listing_master" if table == "rental_property" else table
        df.toDF(*map(str.upper, df.columns)).write.jdbc(jdbc_url, db_table)
    return jdbc_url


def test_columns_are_resolved_by_name_and_upcast(spark):
    source_df = make_df(
        spark, "Note string, PROPERTY int, School smallint", [("", 1, 2)]
    )
    conformed_df = conform_to_schema(source_df, "property_school")
    assert conformed_df.schema == get_schema("property_school")
    assert collect_sorted_rows(conformed_df) == [(2, 1)]


def test_naive_timestamps_are_read_as_utc(spark):
    naive_ts = expr("timestamp_ntz'2024-09-01 00:00:00.000001'")
    source_df = make_df(spark, "topic_log", [(1, "zip", 1, None, None)]).withColumn(
        "sent_at", naive_ts
    )
    assert collect_sorted_rows(
        conform_to_schema(source_df, "topic_log").select("sent_at")
    ) == [(at(microseconds=1),)]


def test_all_schema_mismatches_are_reported_in_one_error(spark):
    with pytest.raises(
        SchemaMismatchError, match="school is string.*property is missing"
    ):
        conform_to_schema(make_df(spark, "school string", []), "property_school")


def test_loads_cover_each_row_once_with_non_overlapping_ranges(spark):
    df = make_df(spark, "position bigint", zip([-5, *[3] * 20, *range(10, 40), 2**40]))
    loads = [
        collect_sorted_rows(load)
        for load in split_into_loads(df, "position", 4).values()
    ]
    assert_same_rows(sum(loads, []), df)
    assert len(loads) > 2
    assert all(max(earlier) < min(later) for earlier, later in zip(loads, loads[1:]))


def test_job_reads_tables_from_jdbc_and_lexicon_from_folder(
    spark, url, odd_folder, rentlens, tmp_path
):
    (tmp_path / "database.json").write_text(json.dumps({"url": url}))
    jdbc_args = f"--jdbc-options {tmp_path}/database.json --relations rental_property=listing_master"
    output_args = f"--folder-sink {tmp_path}/topics --run-folder {tmp_path}/run"
    rentlens(f"review {jdbc_args} --source {odd_folder} --zips 75080 {output_args}")
    expected_sql = """SELECT property, review_score FROM {review_score} JOIN rental_property
                ON id = property WHERE zip = 75080 AND review_score IS NOT NULL"""
    published_df = (
        FolderSink(spark, tmp_path / "topics").read().select("property", "num_value")
    )
    assert_same_rows(published_df, sql_rows(odd_folder, expected_sql))


def test_kafka_offsets_stay_unique_and_in_order_across_partitions(spark):
    schema = "topic string, partition int, offset bigint, key binary, value binary"
    key = struct.pack(">i", -7)
    records = [
        ("zip", 0, 5, b"?", None),
        ("zip", 1, 5, key, b"old"),
        ("zip", 1, 6, key, b"new"),
    ]
    log_df = as_topic_log(
        make_df(spark, schema, records).withColumn("timestamp", lit(at()))
    )
    sorted_rows = conform_to_schema(log_df, "topic_log").orderBy("log_offset").collect()
    assert len({row.log_offset for row in sorted_rows}) == 3
    keyed_payloads = [(row.property, row.payload) for row in sorted_rows]
    assert keyed_payloads == [(None, None), (-7, b"old"), (-7, b"new")]
