"""Tests for tables with atomic commits and for scratch storage under the shared folder."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from rentlens.sinks.tables import KeyedTable, Table
from rentlens.workspace import materialize, get_shared_folder, short_lived_scratch
from tests.support import assert_same_rows, make_df

PAIR_SCHEMA = "key int, value int"


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).where("id < 8 OR raise_error('disk full') IS NULL")
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5


def test_ignores_files_without_commit_marker(spark, tmp_path):
    table = Table(spark, tmp_path)
    spark.range(7).write.parquet(f"{tmp_path}/commit=0000000001-added-first")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.append(spark.range(2), "first")
    assert table.read().count() == 2


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = Table(spark, tmp_path)
    append_results = [
        table.append(spark.range(2), load_id)
        for load_id in ("day-1", "1", "day-1", "1")
    ]
    assert append_results == [True, True, False, False]
    assert (table.read().count(), table.read_load("1").count()) == (4, 2)
    with pytest.raises(ValueError, match="cannot name a load"):
        table.append(spark.range(2), "../up")


def test_compaction_preserves_load_rows_and_idempotency(spark, tmp_path):
    table = Table(spark, tmp_path, compact_after=2)
    for load_id in "abca":
        table.append(spark.range(2), load_id)
    assert all("-whole-" in path for path in table.read().inputFiles())
    assert (table.read().count(), table.read_load("c").count()) == (6, 2)


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by=["key"])
    table.replace(make_df(spark, PAIR_SCHEMA, [(1, 10), (2, 20), (3, 30), (None, 40)]))
    result_df = table.replace(
        make_df(spark, PAIR_SCHEMA, [(1, 11)]), where="key IN (1, 2)"
    )
    assert_same_rows(result_df, [(1, 11), (3, 30), (None, 40)])


def test_upserts_and_deletions_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=2)
    loads = [[(1, 10), (2, 20), (3, 30)], [(1, None), (2, 21)], [(3, None)], [(1, 12)]]
    for load_index, rows in [*enumerate(loads), (0, loads[0])]:
        changes_df = make_df(spark, PAIR_SCHEMA, rows).withColumn(
            "deleted", isnull("value")
        )
        table.upsert(changes_df, f"load{load_index}")
    assert list(tmp_path.glob("commit=*-whole-*"))
    assert_same_rows(table.read(), [(1, 12), (2, 21)])


def test_upsert_merges_loads_with_custom_aggregation(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, ["key"], [F.sum("value").alias("value")], compact_after=2
    )
    for load_id in "abcab":
        table.upsert(make_df(spark, "key int, value bigint", [(1, 10)]), load_id)
    assert_same_rows(table.read(), [(1, 30)])


def make_large_pairs_df(spark):
    return spark.range(100_000).selectExpr("int(id) AS key", "int(id) AS value")


def test_small_loads_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=2)
    table.upsert(make_large_pairs_df(spark).withColumn("deleted", lit(False)), "base")
    base_files = set(table.read().inputFiles())
    loads = [[(1, None), (2, 21)], [(3, None)], [(3, 32), (-1, 5)], [(2, 22)]]
    for load_index, rows in [*enumerate(loads), (0, loads[0])]:
        changes_df = make_df(spark, PAIR_SCHEMA, rows).withColumn(
            "deleted", isnull("value")
        )
        table.upsert(changes_df, f"load{load_index}")
    current_files = set(table.read().inputFiles())
    assert base_files < current_files
    assert len({Path(path).parent for path in current_files}) == 2
    assert_same_rows(
        table.read().where("key < 5"), [(-1, 5), (0, 0), (2, 22), (3, 32), (4, 4)]
    )


def test_repeated_compaction_does_not_duplicate_rows(spark, tmp_path):
    table = Table(spark, tmp_path, compact_after=2)
    table.replace(make_large_pairs_df(spark))
    for load_id in "abcde":
        table.append(make_df(spark, PAIR_SCHEMA, [(-1, 1)]), load_id)
    assert table.read().count() == 100_005
    table.compact()
    assert table.read().count() == 100_005


def test_reads_all_concurrent_loads_with_same_commit_number(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path, compact_after=2)
    table.append(make_large_pairs_df(spark), "a")
    with monkeypatch.context() as stale_listing_patch:
        stale_listing_patch.setattr(table, "_listed", lambda pattern: [])
        table.append(make_df(spark, PAIR_SCHEMA, [(-1, 1)]), "b")
    assert table.read().count() == 100_001
    table.append(make_df(spark, PAIR_SCHEMA, [(-2, 2)]), "c")
    assert table.read().count() == 100_002


def test_compaction_does_not_restore_overwritten_rows(spark, tmp_path):
    table = Table(spark, tmp_path, compact_after=2)
    table.replace(make_large_pairs_df(spark))
    table.replace(make_df(spark, PAIR_SCHEMA, [(1, 11)]), where="key > 0")
    table.append(make_df(spark, PAIR_SCHEMA, [(2, 22)]), "a")
    assert_same_rows(table.read(), [(0, 0), (1, 11), (2, 22)])


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_shared_folder(spark) == str(shared_dir)
    existing_df = materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with short_lived_scratch():
        assert str(shared_dir) in materialize(spark.range(3)).inputFiles()[0]
    assert set(shared_dir.iterdir()) == paths_before
    assert existing_df.count() == 3
