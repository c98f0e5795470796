"""Shared test helpers for sample data, DuckDB queries and result comparison."""

import math
import os
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.queries import load_sql
from rentlens.sources.schemas import TABLES

START = datetime(2024, 9, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the samples in {scale}"
        )
    return str(Path(data_dir) / scale)


def make_arrow_table(ddl_or_table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, given a DDL schema or an input table name."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES.get(ddl_or_table, ddl_or_table)))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl_or_table: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows, given a DDL schema or an input table name."""
    return spark.createDataFrame(make_arrow_table(ddl_or_table, rows))


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(folder: str, sql: str) -> list[tuple]:
    """Run SQL and return sorted rows, expanding ``{name}`` to the library query of that name."""
    return collect_sorted_rows(
        run_sql(
            folder, re.sub(r"{(\w+)}", lambda match: f"({load_sql(match[1])})", sql)
        )
    )


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as tuples in canonical order, with timestamps converted to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = [tuple(map(_to_utc, row)) for row in result]
    return sorted(rows, key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results match, ignoring row order and floating-point rounding."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert (
            rows_match
        ), f"{got} instead of {wanted} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, query_name: str) -> None:
    """Assert that column names, types and rows match those of the named SQL query."""
    actual = df.toArrow()
    expected = run_sql(folder, load_sql(query_name))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def evaluate(
    spark: SparkSession, data_type: str, values: Iterable, column_fn: Callable
) -> list:
    """Apply a column function to values of one type and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    result_df = df.select("place", column_fn(col("value")).alias("result"))
    return result_df.toArrow().sort_by("place")["result"].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain` in formatted mode."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write records of its Spark jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write bytes of its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
