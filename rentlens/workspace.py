"""Storage shared by all executors, and helpers for materializing intermediate tables in it."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rentlens.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar(
    "short_lived_scratch"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return `output_folder` if given, otherwise a unique path under the shared folder."""
    return output_folder or f"{get_shared_folder(spark)}/output-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table in the shared folder and read it back.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it also allows
    downstream column pruning and gives the planner accurate size statistics. The table is kept
    until the application or the enclosing `short_lived_scratch` block ends.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark))
    _scoped_scratch_folders.get([]).append(folder)
    rows.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def materialize_counted(
    rows: DataFrame, sum_col: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows`, counting them or summing the integer `sum_col` during the write."""
    observation = Observation()
    total = F.sum(lit(1) if sum_col is None else sum_col).alias("total")
    return materialize(rows.observe(observation, total)), observation.get["total"] or 0


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with short_lived_scratch():
            result = materialize(build(*args, **kwargs))
            result_folder = _scoped_scratch_folders.get().pop()
        _scoped_scratch_folders.get([]).append(result_folder)
        return result

    return wrapper


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the tables materialized within the block on exit. Use it around each micro-batch."""
    folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files as soon as the query finishes.

    A chain of materialized steps then only needs enough local disk for its largest shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
