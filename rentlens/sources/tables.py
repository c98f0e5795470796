"""Access to input tables by name."""

from collections.abc import Iterable, Sequence
from functools import partial
from operator import getitem
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rentlens.parallel import run_in_parallel
from rentlens.sources.schemas import conform_to_schema


class Sources(Protocol):
    """Provides input tables by name, validated against their schemas.

    If `zips` is set, all rows of the scraped tables belong to existing listings in these ZIPs.
    """

    spark: SparkSession
    zips: Sequence[int] | None

    def __getitem__(self, table: str) -> DataFrame:
        """Return `table` with the columns declared in its schema."""


class FolderSources:
    """Tables stored as ``<folder>/<table>.parquet``, each a file or a folder of files."""

    zips = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path_of(self, table: str) -> str:
        """Return the storage path of `table`."""
        return f"{self._folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Return `table` with its declared columns, listing its files only on first access."""
        if table not in self._opened:
            self._opened[table] = conform_to_schema(
                self.spark.read.parquet(self.path_of(table)), table
            )
        return self._opened[table]


def open_tables(sources: Sources, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Open tables in parallel, so that schema mismatches surface before processing starts."""
    names = list(dict.fromkeys(tables))
    dfs = run_in_parallel(
        sources.spark, *(partial(getitem, sources, name) for name in names)
    )
    return dict(zip(names, dfs, strict=True))
