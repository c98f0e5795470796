"""Parquet tables with atomic commits, so that an interrupted job leaves them readable.

Every write goes to a new ``commit=<number>-<kind>-<load>`` folder and becomes visible once its
marker file exists. Nothing is overwritten or deleted, so in-flight readers keep working, and
partial output from a failed write is never read. Different loads may be appended to a `Table`
concurrently; all other writes must run sequentially.
"""

import json
import logging
import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, substring_index
from pyspark.sql.types import StructType

from rentlens.files import Folder
from rentlens.operators.joins import semi_join

_COMMIT = "commit"
_MARKER = "_COMMITTED"
_WHOLE = "whole"
_PART = "part"
_ADDED = "added"
_RECENT = "recent"
_UNNAMED = "unnamed"
# Compaction skips a commit that is at least this many times the size of all later commits combined.
_SIZE_RATIO = 4

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    number: str
    kind: str
    load: str

    @property
    def name(self) -> str:
        return "-".join(self)

    @property
    def folder(self) -> str:
        return f"{_COMMIT}={self.name}"


class Table:
    """An optionally partitioned table that supports overwrites and appends.

    When the number of live commits exceeds `compact_after`, the recent ones are compacted into one.
    A large commit is included only once the later commits approach its size, so small loads do not
    trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compact_after: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._live_commits())

    def holds(self, load_name: str) -> bool:
        """Return whether the named load has been committed."""
        return bool(self._commits_of(load_name))

    def replace(self, df: DataFrame, where: str | None = None) -> DataFrame:
        """Overwrite all rows, or those matching the SQL predicate, and return the updated table."""
        self._write(df, _PART if where else _WHOLE, _UNNAMED, replaces=where)
        return self.read()

    def append(self, df: DataFrame, load_name: str) -> bool:
        """Append `df` unless the load is already committed; return whether it was appended."""
        if self.holds(load_name):
            return False
        self._write(df, _ADDED, load_name)
        if (
            self._compact_after
            and len(commits := self._live_commits()) > self._compact_after
        ):
            self._compact_recent(commits)
        return True

    def compact(self) -> None:
        """Rewrite the table as a single commit, so that later reads have nothing to merge."""
        commits = self._live_commits()
        if len(commits) > 1:
            self._write(self._merged(commits), _WHOLE, _UNNAMED)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._merged(self._live_commits())

    def read_load(self, load_name: str) -> DataFrame:
        """Return the rows appended by the named load."""
        return self._scan(self._commits_of(load_name)).drop(_COMMIT)

    def _compact_recent(self, commits: list[_Commit]) -> None:
        sizes = [self._folder.size(commit.folder) for commit in commits]
        start = len(commits) - 2
        # Compaction supersedes all commits from a given number on, so it cannot split tied numbers.
        while start and (
            sizes[start - 1] < _SIZE_RATIO * sum(sizes[start:])
            or self._since(commits[start]) <= int(commits[start - 1].number)
        ):
            start -= 1
        recent = commits[start:]
        # A partial overwrite masks rows in older commits, so it cannot be compacted without them.
        if start == 0 or any(commit.kind == _PART for commit in recent):
            self.compact()
        else:
            self._write(
                self._as_one_load(recent),
                _RECENT,
                _UNNAMED,
                since=self._since(recent[0]),
            )

    def _since(self, commit: _Commit) -> int:
        """Return the number of the oldest commit that `commit` covers."""
        return (
            self._marker(commit)["since"]
            if commit.kind == _RECENT
            else int(commit.number)
        )

    def _as_one_load(self, commits: list[_Commit]) -> DataFrame:
        """Merge `commits` into a single load with the same effect on older commits."""
        return self._scan(commits).drop(_COMMIT)

    def _merged(self, commits: list[_Commit]) -> DataFrame:
        return self._as_one_load(commits)

    def _write(
        self, df: DataFrame, kind: str, load_name: str, **metadata: str | int | None
    ) -> None:
        attempts = self._listed(f"{_COMMIT}=*")
        commit = _Commit(
            f"{int(attempts[-1].number) + 1 if attempts else 1:010d}", kind, load_name
        )
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self._folder.path}/{commit.folder}"
        )
        marker = {"schema": df.schema.jsonValue(), **metadata}
        self._folder.write_text(f"{commit.folder}/{_MARKER}", json.dumps(marker))
        _log.info("committed %s/%s", self._folder.path, commit.folder)

    def _listed(self, pattern: str) -> list[_Commit]:
        names = (
            path.rpartition(f"/{_COMMIT}=")[2] for path in self._folder.glob(pattern)
        )
        return [_Commit(*name.partition("/")[0].split("-", 2)) for name in names]

    def _commits_of(self, load_name: str) -> list[_Commit]:
        commits = self._listed(
            f"{_COMMIT}=*-{_validate_load_name(load_name)}/{_MARKER}"
        )
        return [commit for commit in commits if commit.load == load_name]

    def _live_commits(self) -> list[_Commit]:
        """Return the commits not yet superseded, without reading the markers of superseded ones."""
        live_commits, compacted_since = [], math.inf
        for attempt in reversed(self._listed(f"{_COMMIT}=*")):
            is_compacted = int(attempt.number) >= compacted_since
            if is_compacted or not self._folder.exists(f"{attempt.folder}/{_MARKER}"):
                continue
            live_commits.append(attempt)
            if attempt.kind == _WHOLE:
                break
            # Concurrent appends can share a commit number, and neither supersedes the other.
            if attempt.kind == _RECENT:
                compacted_since = self._since(attempt)
        return live_commits[::-1]

    def _marker(self, commit: _Commit) -> dict:
        return json.loads(self._folder.read_text(f"{commit.folder}/{_MARKER}"))

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing is committed at {self._folder.path}")
        schema = StructType.fromJson(self._marker(commits[-1])["schema"]).add(
            _COMMIT, "string"
        )
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        df = reader.parquet(
            *(f"{self._folder.path}/{commit.folder}" for commit in commits)
        )
        for commit in commits:
            if commit.kind == _PART:
                predicate = self._marker(commit)["replaces"]
                df = df.where(
                    f"{_COMMIT} >= '{commit.name}' OR ({predicate}) IS NOT TRUE"
                )
        return df.select(*schema.names)


class KeyedTable(Table):
    """A merge-on-read table with one row per key; upsert cost scales with load size, not table size.

    Each load is written as is and merged with earlier loads at read time. By default the row from
    the latest load is kept; `merge_exprs` overrides this with one aggregate per column, each of
    which must be associative. A row whose `deleted` column is true is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_exprs: Sequence[Column] = (),
        compact_after: int = 16,
    ):
        super().__init__(spark, path, compact_after=compact_after)
        self._keys = keys
        self._combine = merge_exprs

    def upsert(self, df: DataFrame, load_name: str) -> bool:
        """Upsert one row per key unless the load is already committed; return whether it was new."""
        return self.append(df, load_name)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._live_commits()).drop("deleted")

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return current rows for materialized, distinct `keys`, merging only their versions."""
        return self._merged(self._live_commits(), keys.select(*self._keys)).drop(
            "deleted"
        )

    def _merged(
        self, commits: list[_Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._as_one_load(commits, keys)
        return df.where("NOT deleted") if "deleted" in df.columns else df

    def _as_one_load(
        self, commits: list[_Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(commits)
        columns = [name for name in df.columns if name != _COMMIT]
        if keys is not None:
            df = semi_join(df, keys)
        if len(commits) > 1:
            commit_number = substring_index(_COMMIT, "-", 1).cast("long")
            value_cols = (name for name in columns if name not in self._keys)
            merge_exprs = self._combine or [
                max_by(name, commit_number).alias(name) for name in value_cols
            ]
            df = df.groupBy(*self._keys).agg(*merge_exprs)
        return df.select(*columns)


def _validate_load_name(load_name: str) -> str:
    if load_name == _UNNAMED or not re.fullmatch(r"[A-Za-z0-9_.-]+", load_name):
        raise ValueError(
            f"{load_name!r} cannot name a load: use letters, digits, '_', '.' and '-'"
        )
    return load_name
