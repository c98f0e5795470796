"""Test the publishing jobs: topic output, crash recovery and invalid input handling."""

import json
import math
import struct
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rentlens.jobs import publish
from rentlens.plans.changes import get_changed_records
from rentlens.plans.details import get_changed_detail_records, detail_records
from rentlens.plans.topics import encode_records, encoded_value, build_score_records
from rentlens.queries import HOME_ZIPS
from rentlens.sinks.journal import Journal
from rentlens.sinks.topics import FolderSink, KafkaSink
from rentlens.sources.schemas import SchemaMismatchError
from rentlens.sources.tables import FolderSources
from tests.fake_kafka import register_fake_kafka
from tests.odd_tables import EDGE_CASE_TABLES, LARGE_ID
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    sql_rows,
    write_tables,
)

SAMPLE_TABLES = {
    "rental_property": [
        (1, "Élan", None, 75080, "900-1200"),
        (LARGE_ID, "", "2 Oak St", 75080, "call us"),
        (3, "Elsewhere", None, 10001, "call us"),
    ],
    "property_amenity_map": [(5, 1), (None, 1), (None, 3)],
    "expenses": [("1.5-2", 1, None), ("1.5-2", 3, None)],
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingSink:
    """Sink that crashes after sending a job's records, before the delivery is journaled."""

    def __init__(self, sink, job):
        self._sink, self._job = sink, job

    def send(self, records, delivery, *options):
        self._sink.send(records, delivery, *options)
        if delivery.startswith(self._job):
            raise SimulatedCrash


class FailingSources(FolderSources):
    """Sources whose review table resolves but raises an error when evaluated."""

    def __getitem__(self, table):
        df = super().__getitem__(table)
        return df.where("raise_error(string(id)) IS NULL") if table == "review" else df


def make_publish_run(spark, data_dir, output_dir, **options):
    sink = FolderSink(spark, f"{output_dir}/topics")
    return publish.Run(
        FolderSources(spark, data_dir), HOME_ZIPS, sink, f"{output_dir}/run", **options
    )


@pytest.fixture
def few_rows(spark, tmp_path):
    return make_publish_run(
        spark, write_tables(tmp_path / "data", SAMPLE_TABLES), tmp_path
    )


def test_details_are_serialized_in_expected_wire_format(few_rows):
    publish.publish_details(few_rows)
    int32_key = struct.pack(">i", 1)
    int64_key = struct.pack(">q", LARGE_ID)
    expected = [
        ("name", int32_key, "Élan".encode()),
        ("address", int32_key, None),
        ("zip", int32_key, b"75080"),
        ("minprice", int32_key, struct.pack(">d", 900)),
        ("maxprice", int32_key, struct.pack(">d", 1200)),
        ("name", int64_key, b""),
        ("address", int64_key, b"2 Oak St"),
        ("zip", int64_key, b"75080"),
    ]
    assert_same_rows(few_rows.sink.read_encoded().drop("origin"), expected)


def test_invalid_rows_in_scope_are_quarantined(few_rows):
    publish.publish_all(few_rows, ["details", "amenity", "expense"])
    expected = [
        ("rental_property", LARGE_ID, "call us", "unreadable"),
        ("rental_property", LARGE_ID, "call us", "shape"),
        ("property_amenity_map", 1, None, "missing"),
        ("expenses", 1, "1.5-2", "number"),
    ]
    assert_same_rows(few_rows.quarantine().read(), expected)


@pytest.mark.parametrize("job", ["details", "amenity", "expense"])
def test_strict_mode_fails_before_publishing(few_rows, tmp_path, job):
    with pytest.raises(publish.InvalidRowsError, match=job):
        publish.JOBS[job].publish(replace(few_rows, strict=True))
    assert not (tmp_path / "topics").exists()


def test_schema_mismatch_aborts_all_jobs_before_writing(few_rows, tmp_path):
    pq.write_table(make_arrow_table("id string", []), tmp_path / "data/school.parquet")
    with pytest.raises(SchemaMismatchError, match="school"):
        publish.publish_all(few_rows)
    assert [path.name for path in tmp_path.iterdir()] == ["data"]


def test_run_folder_cannot_be_reused_with_different_zips(few_rows):
    publish.publish_details(few_rows)
    with pytest.raises(ValueError, match="other settings"):
        publish.publish_details(replace(few_rows, zips=[10001]))


@pytest.mark.parametrize("job", ["expense", "school"])
def test_ordered_publish_sorts_records_by_property(large, odd_folder, tmp_path, job):
    publish.JOBS[job].publish(
        make_publish_run(large, odd_folder, tmp_path, ordered=True)
    )
    for topic_dir in tmp_path.glob("topics/*/topic=*"):
        tables = [
            pq.ParquetFile(path).read() for path in sorted(topic_dir.glob("part-*"))
        ]
        keys = [
            int.from_bytes(key.as_py(), signed=True)
            for table in tables
            for key in table["key"]
        ]
        assert len(keys) > 9 and keys == sorted(keys)


def test_restart_resumes_pending_jobs_from_original_source_snapshot(
    spark, odd_folder, tmp_path
):
    run = make_publish_run(spark, odd_folder, tmp_path)
    with pytest.raises(SimulatedCrash):
        publish.publish_all(replace(run, sink=CrashingSink(run.sink, "expense")))
    changed_sources = FolderSources(
        spark, write_tables(tmp_path / "changed", SAMPLE_TABLES)
    )
    assert publish.publish_all(replace(run, sources=changed_sources)) == [
        "expense",
        "review",
        "school",
    ]
    assert publish.publish_all(run) == []
    expected_sql = """{property_topic_records} UNION ALL {score_topic_records}
                    UNION ALL {school_topic_records}"""
    assert_same_rows(run.sink.read().drop("origin"), sql_rows(odd_folder, expected_sql))


def test_diff_is_empty_after_changes_are_appended_to_log(spark, odd_folder, tmp_path):
    run = make_publish_run(spark, odd_folder, tmp_path)
    publish.publish_detail_changes(run)
    last_offset = max(record[0] for record in EDGE_CASE_TABLES["topic_log"])
    log_columns = {"log_offset": lit(last_offset + 1), "payload": encoded_value()}
    published_df = run.sink.read().withColumns(log_columns)
    log_df = run.sources["topic_log"].unionByName(
        published_df, allowMissingColumns=True
    )
    assert get_changed_detail_records(run.scope().listings, log_df).isEmpty()


def test_partial_kafka_delivery_resumes_without_resending_records(few_rows, tmp_path):
    spark = few_rows.sources.spark
    broker_dir = tmp_path / "broker"
    broker_dir.mkdir()
    options = {"kafka.bootstrap.servers": str(broker_dir)}
    connector = register_fake_kafka(spark)
    sink = KafkaSink(options, connector)
    records_df = detail_records(few_rows.scope().listings)
    duplicated_df = records_df.union(records_df)
    sink.send(records_df, "another_run")
    with pytest.raises(SimulatedCrash):
        Journal(spark, few_rows.folder, CrashingSink(sink, "job")).deliver(
            "job", duplicated_df.limit(11)
        )
    Journal(spark, few_rows.folder, sink).deliver("job", duplicated_df)
    published_df = (
        spark.read.format(connector).options(**options).load().drop("headers")
    )
    assert_same_rows(
        published_df, encode_records(duplicated_df.union(records_df)).drop("origin")
    )


def test_retry_does_not_resend_score_differing_by_floating_point_error(spark, tmp_path):
    options = {"kafka.bootstrap.servers": str(tmp_path)}
    connector = register_fake_kafka(spark)
    attempts = {None: [(1, 0.3)], 0: [(1, 0.1 + 0.2), (2, 5.0)]}
    for first_tried_ms, scores in attempts.items():
        records_df = build_score_records(
            make_df(spark, "property bigint, it double", scores), "amenity", "it"
        )
        KafkaSink(options, connector).send(
            records_df, "job", first_tried_ms=first_tried_ms
        )
    published_df = (
        spark.read.format(connector).options(**options).load().select("value")
    )
    assert_same_rows(published_df, [(struct.pack(">d", 0.3),), (struct.pack(">d", 5),)])


def test_change_detection_ignores_score_differences_within_tolerance(spark):
    previous = {1: 100, 2: 100, 3: math.inf, 4: math.nan, 5: math.nan, 6: 0, 7: 9, 8: 9}
    current = {
        1: 100.09,
        2: 100.2,
        3: math.inf,
        4: math.nan,
        5: 9,
        6: 0,
        7: math.inf,
        9: 9,
    }
    log_rows = [
        (key, "expense", key, struct.pack(">d", score), at())
        for key, score in previous.items()
    ]
    current_df = build_score_records(
        make_df(spark, "property bigint, it double", current.items()), "expense", "it"
    )
    changes_df = get_changed_records(
        current_df, make_df(spark, "topic_log", log_rows), ["expense"], 0.001
    )
    expected = {2: "update", 5: "update", 7: "update", 8: "delete", 9: "insert"}
    assert_same_rows(changes_df.select("property", "action"), expected.items())


def test_concurrent_jobs_match_sequential_output(spark, odd_folder, tmp_path):
    run = make_publish_run(spark, odd_folder, tmp_path)
    with pytest.raises(SimulatedCrash):
        publish.publish_all(
            replace(run, sink=CrashingSink(run.sink, "review")), at_once=5
        )
    assert publish.publish_all(run, at_once=5) == ["review"]
    totals_df = publish.compute_topic_totals(run.sink.read_encoded())
    assert_matches_sql(totals_df, odd_folder, "publish_all_topics")


def test_empty_delivery_is_readable(few_rows):
    publish.publish_details(replace(few_rows, zips=[99999]))
    assert few_rows.sink.read().isEmpty()


def test_gated_jobs_require_only_used_columns_and_block_on_null_scores(
    few_rows, tmp_path
):
    minimal_tables = {
        "review": ("property long, content string, rating int", [(1, "Fine.", None)]),
        "expenses": ("cost string, property long", [("1.5-2", 1)] * 2),
        "property_amenity_map": ("property_amenity_map", [(5, 1)]),
        "school": ("school", [(7, "Oak", None, 8)]),
        "property_school": ("property_school", [(7, 1)]),
    }
    for name, table in minimal_tables.items():
        pq.write_table(make_arrow_table(*table), tmp_path / f"data/{name}.parquet")
    expected = [
        ("expense_score", 1, "bad_fee", 2),
        ("expense_score", LARGE_ID, "bad_rent", 1),
        ("property_details", LARGE_ID, "bad_price", 1),
        ("review_score", 1, "null_score", 1),
        ("school_score", 1, "null_score", 1),
    ]
    assert_same_rows(publish.publish_gated(few_rows), expected)
    assert collect_sorted_rows(few_rows.sink.read().select("topic", "property")) == [
        ("amenity", 1)
    ]


def test_kafka_sink_forwards_credentials_and_orders_keys_across_ranges(large, tmp_path):
    # These are dummy credentials.
    kafka_options = {
        "kafka.bootstrap.servers": str(tmp_path),
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": 'example.Login required username="me" password="pretend";',
    }
    scores_df = large.range(400).selectExpr("id * 7 % 400 AS property", "1D AS it")
    sink = KafkaSink(kafka_options, register_fake_kafka(large))
    sink.send(build_score_records(scores_df, "expense", "it"), "job", ordered=True)
    received = (
        large.read.format(register_fake_kafka(large))
        .options(**kafka_options)
        .load()
        .collect()
    )
    assert [int.from_bytes(record.key) for record in received] == list(range(400))
    assert len(list(tmp_path.glob("*.records"))) > 2
    assert (
        kafka_options.items()
        <= json.loads((tmp_path / "options.json").read_text()).items()
    )


@pytest.mark.parametrize(
    ("purge", "deleted"), [(False, [(1,), (4,)]), (True, [(1,), (3,), (4,)])]
)
def test_out_of_scope_scores_are_deleted_only_with_purge(
    spark, tmp_path, concurrently, purge, deleted
):
    log_rows = [
        (key, "reviewscore", key, struct.pack(">d", 5), at()) for key in (1, 3, 4)
    ]
    data_dir = write_tables(tmp_path / "data", SAMPLE_TABLES | {"topic_log": log_rows})

    def check(purge, deleted):
        run = make_publish_run(spark, data_dir, tmp_path / str(purge))
        changes_df = publish.publish_score_changes(run, purge=purge)
        assert_same_rows(
            changes_df.where("action = 'delete'").select("property"), deleted
        )

    concurrently(check)
