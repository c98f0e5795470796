"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from rentlens.queries import HOME_ZIPS
from rentlens.sinks.tables import Table
from rentlens.sinks.topics import FolderSink
from rentlens.sources.tables import FolderSources
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, assert_same_rows, make_df, sql_rows

ZIPS = " ".join(map(str, HOME_ZIPS))


def test_single_job_publishes_to_folder_sink(spark, rentlens, odd_folder, tmp_path):
    sink_args = f"--folder-sink {tmp_path}/topics --run-folder {tmp_path}/run"
    for _ in range(2):
        rentlens(f"expense --source {odd_folder} --zips {ZIPS} {sink_args}")
    published_df = (
        FolderSink(spark, tmp_path / "topics")
        .read()
        .select("topic", "property", "num_value")
    )
    expected_sql = "SELECT 'expense', property, expense_score FROM {expense_score}"
    assert_same_rows(published_df, sql_rows(odd_folder, expected_sql))


def test_rank_accepts_snapshot_as_source(spark, rentlens, odd_folder, tmp_path):
    rentlens(f"snapshot --source {odd_folder} --zips {ZIPS} --output {tmp_path}/frozen")
    word_list_arg = f"--word-list {odd_folder}/sentiment_word.parquet"
    rentlens(
        f"rank --source {tmp_path}/frozen --zips {ZIPS} {word_list_arg} --output {tmp_path}/ranking"
    )
    assert_matches_sql(
        Table(spark, tmp_path / "ranking").read(), odd_folder, "property_ranking"
    )


def test_search_applies_filter_arguments(spark, rentlens, odd_folder, tmp_path):
    filter_args = "--zips 75080 --at-least amenity=5 --at-most minprice=1000"
    rentlens(f"search --source {odd_folder} {filter_args} --output {tmp_path}")
    expected_sql = """SELECT property FROM {property_index}
                WHERE zip = '75080' AND amenity >= 5 AND minprice <= 1000"""
    assert_same_rows(
        Table(spark, tmp_path).read().select("property"),
        sql_rows(odd_folder, expected_sql),
    )


def test_builtin_query_writes_result_table(spark, rentlens, odd_folder, tmp_path):
    rentlens(f"query malformed_ranges --source {odd_folder} --output {tmp_path}")
    assert_matches_sql(
        Table(spark, tmp_path / "result").read(), odd_folder, "malformed_ranges"
    )


def test_follow_streams_from_landing_folder(spark, rentlens, odd_folder, tmp_path):
    make_df(spark, "property_crawl", EDGE_CASE_TABLES["property_crawl"]).write.parquet(
        f"{tmp_path}/in"
    )
    sink_args = f"--folder-sink {tmp_path}/topics --run-folder {tmp_path}/run"
    rentlens(f"follow detail-records --landing {tmp_path}/in {sink_args}")
    [(expected_count,)] = sql_rows(
        odd_folder, "SELECT count(*) FROM {stream_detail_records}"
    )
    assert FolderSink(spark, tmp_path / "topics").read().count() == expected_count


def test_archive_output_is_readable_as_topic_log(spark, rentlens, tmp_path):
    records = EDGE_CASE_TABLES["topic_log"]
    for batch in (records[:100], records[100:]):
        make_df(spark, "topic_log", batch).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        rentlens(
            f"archive --landing {tmp_path}/in --output {tmp_path} --run-folder {tmp_path}/run"
        )
    assert_same_rows(FolderSources(spark, tmp_path)["topic_log"], records)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "details --source in --zips 1 --run-folder run",
            "needs --kafka-sink or --folder-sink",
        ),
        ("details --zips 1 --folder-sink out --run-folder run", "needs --source"),
        ("query best_school --source in --output out --zips 1", "takes no --zips"),
        (
            "follow price-drops --kafka-source broker.json --run-folder run",
            "needs --landing",
        ),
        (
            "rank --source in --zips 1 --output out --weights amenity_score",
            "NAME=VALUE",
        ),
    ],
)
def test_missing_or_invalid_options_exit_with_error_message(
    rentlens, capsys, line, complaint
):
    with pytest.raises(SystemExit):
        rentlens(line)
    assert complaint in capsys.readouterr().err
