"""Helpers for partition sizing, repartitioning and salting."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, spark_partition_id, xxhash64
from pyspark.sql.types import IntegralType


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count for `total_size` at `max_per_task` each, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with fewer splits than cores to parallelize expensive per-row work.

    `partition_cols` should be nearly unique. Streaming DataFrames and scans that already have
    enough splits are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *partition_cols)


def salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in [0, `num_buckets`) that is deterministic across task retries.

    Hashes the partition ID, which spreads out duplicate rows, and the integer columns.
    Row order and floating-point sums can differ between attempts; a salt that depended on them
    would drop or duplicate rows after an executor failure.
    """
    int_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return pmod(xxhash64(spark_partition_id(), *int_cols), num_buckets)
