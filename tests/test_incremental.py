"""Tests that incremental loads give the same tables however they are batched or replayed."""

from pyspark.sql.functions import col, timestamp_seconds

from rentlens.jobs.crawl_tables import PriceHistory, PropertyTable
from rentlens.jobs.events import EventChain
from rentlens.jobs.score_tables import ExpenseScoreTable, write_area_scores
from rentlens.jobs.topic_tables import PropertyIndex, write_compacted_log
from rentlens.queries import HOME_ZIPS
from rentlens.sources.tables import FolderSources
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    sql_rows,
    write_tables,
)


def run_out_of_order_loads(spark, table_name):
    """Return overlapping (DataFrame, load ID) pairs, newest rows first, replaying the first load last."""
    newest_first = sorted(EDGE_CASE_TABLES[table_name], key=lambda row: -row[0])
    batch_size = len(newest_first) // 3
    batches = (
        newest_first[: batch_size + 20],
        newest_first[2 * batch_size :],
        newest_first[batch_size : 2 * batch_size],
    )
    return [(make_df(spark, table_name, batches[i]), f"load{i}") for i in (0, 1, 2, 0)]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_late_visits_do_not_overwrite_or_restore_listings(spark, odd_folder, tmp_path):
    for visits_df, load_id in run_out_of_order_loads(spark, "property_crawl"):
        reopened_table = PropertyTable(spark, tmp_path)
        reopened_table.start(FolderSources(spark, odd_folder)["rental_property"])
        reopened_table.merge(visits_df, load_id)
        reopened_table.compact()
    assert_matches_sql(reopened_table.read(), odd_folder, "property_upsert")


def test_late_visits_correct_price_history(spark, odd_folder, tmp_path):
    for visits_df, load_id in run_out_of_order_loads(spark, "property_crawl"):
        PriceHistory(spark, tmp_path).merge(visits_df, load_id)
    assert_matches_sql(
        PriceHistory(spark, tmp_path).read(), odd_folder, "price_history"
    )


def test_late_events_relink_only_adjacent_events(spark, tmp_path):
    def add_events(load_id, days):
        events_df = make_df(
            spark, "property bigint, day int", [(1, day) for day in days]
        )
        timestamped_df = events_df.withColumn(
            "seen_at", timestamp_seconds(col("day") * 86_400)
        )
        links_df = EventChain(spark, tmp_path, ["seen_at"]).add(timestamped_df, load_id)
        return links_df.selectExpr("previous.day AS before", "event.day", "is_new")

    add_events("old", range(0, 900, 10))
    expected = [(10, 15, True), (15, 20, False), (20, 25, True), (25, 30, False)]
    assert_same_rows(add_events("late", [15, 15, 20, 25]), expected)
    assert_same_rows(add_events("later", [27]), [(25, 27, True), (27, 30, False)])
    assert_same_rows(add_events("in_order", [950]), [(890, 950, True)])


def test_index_scans_each_load_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    log_df = make_df(spark, "topic_log", EDGE_CASE_TABLES["topic_log"])
    PropertyIndex(spark, tmp_path).merge(
        log_df.mapInArrow(count_rows, log_df.schema), "only"
    )
    assert rows_read.value == len(EDGE_CASE_TABLES["topic_log"])


def test_index_retains_highest_offsets_and_dead_letters(spark, odd_folder, tmp_path):
    index = PropertyIndex(spark, tmp_path)
    for records_df, load_id in run_out_of_order_loads(spark, "topic_log"):
        index.merge(records_df, load_id)
    assert_matches_sql(index.read(), odd_folder, "property_index")
    invalid_sql = """SELECT topic, log_offset, status FROM {topic_decode}
                  WHERE status NOT IN ('ok', 'tombstone')"""
    dead_letters_df = index.read_dead_letters().select("topic", "log_offset", "status")
    assert_same_rows(dead_letters_df, sql_rows(odd_folder, invalid_sql))


def test_log_compaction_is_idempotent(spark, odd_folder, tmp_path):
    compacted_df = write_compacted_log(
        FolderSources(spark, odd_folder)["topic_log"], f"{tmp_path}/once"
    )
    recompacted_df = write_compacted_log(
        compacted_df.drop("superseded"), f"{tmp_path}/twice"
    )
    assert_same_rows(recompacted_df.drop("superseded"), compacted_df.drop("superseded"))
    assert list(tmp_path.glob("once/*/topic=amenity"))


def test_topic_names_round_trip_as_partition_values(spark, tmp_path):
    topic_names = ["", " ", "007", "a/b=c", "100%", "zip", "Zip"]
    log_df = make_df(
        spark, "topic_log", [(1, name, 1, b"", at()) for name in topic_names]
    )
    assert_same_rows(
        write_compacted_log(log_df, tmp_path).select("topic"), zip(topic_names)
    )


def test_expense_score_refresh_is_idempotent(spark, odd_folder, tmp_path):
    sources = FolderSources(spark, odd_folder)
    score_table = ExpenseScoreTable(spark, tmp_path, HOME_ZIPS)
    score_table.start(sources["rental_property"], sources["expenses"])
    changes_df = score_table.refresh(sources["property_crawl"], sources["expenses"])
    expected_df = changes_df.where("change != 'dropped'").select(
        "property", "new_score"
    )
    assert_same_rows(
        score_table.read().select("property", "expense_score"), expected_df
    )
    mtimes_before = get_file_mtimes(tmp_path)
    rerun_changes_df = score_table.refresh(
        sources["property_crawl"], sources["expenses"]
    )
    assert rerun_changes_df.where("change != 'kept'").isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rescoring_one_area_leaves_other_areas_unchanged(spark, odd_folder, tmp_path):
    table_path = tmp_path / "scores"
    before_df = write_area_scores(FolderSources(spark, odd_folder), table_path)
    mtimes_before = get_file_mtimes(table_path)
    no_expenses_folder = write_tables(
        tmp_path / "data", EDGE_CASE_TABLES | {"expenses": []}
    )
    after_df = write_area_scores(
        FolderSources(spark, no_expenses_folder), table_path, areas=[75]
    )
    assert mtimes_before.items() <= get_file_mtimes(table_path).items()
    assert_same_rows(after_df.where("area != 75"), before_df.where("area != 75"))
    expected = sql_rows(no_expenses_folder, "FROM {area_scores} WHERE area = 75")
    assert_same_rows(after_df.where("area = 75"), expected)
