"""Window functions for groups that are too large for one task.

A standard window sends each group to a single task. Here the rows are range-partitioned by group
and sort keys into slices of about equal size, so a large group spans many slices. Windows run
within each slice, and small per-slice aggregates carry results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    when,
)

from rentlens.workspace import materialize

_SLICE, _ROW = "_slice", "_row"
# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`. Create instances with `ordered`.

    Per-slice aggregates read the materialized slices in `stored` without repartitioning. Windows
    read `placed`, which has one slice per task and includes the columns added so far. Inputs that
    fit in a single slice, such as a streaming micro-batch, skip the per-slice aggregates.
    """

    stored: DataFrame
    placed: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.placed.drop(_SLICE, _ROW)

    def in_turn(self) -> Iterator[DataFrame]:
        """Yield the materialized slices in order, each as a single sorted partition."""
        reader = self.stored.sparkSession.read.schema(self.stored.schema)
        files = self.stored.inputFiles()
        for path in sorted(
            files, key=lambda path: int(path.rpartition("/part-")[2].split("-")[0])
        ):
            yield reader.parquet(path).coalesce(1).sortWithinPartitions(_ROW).drop(
                _SLICE, _ROW
            )

    def with_position(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        df = self._with_outside(self.placed, self.keys, lit(1), "_group")
        position = row_number().over(self._local()) + col("_group.before")
        return replace(self, placed=df.withColumn(name, position).drop("_group"))

    def with_position_among(self, column: str, name: str) -> OrderedGroups:
        """Add a 1-based row number per group and value of `column`, reusing the existing slices.

        Each subgroup is spread across slices, so its offsets are joined rather than broadcast.
        Each join key matches at most one slice of rows, which bounds skew.
        """
        keys = [*self.keys, column]
        row_num = (
            row_number()
            .over(Window.partitionBy(_SLICE, *keys).orderBy(_ROW))
            .cast("long")
        )
        if self.slices == 1:
            return replace(self, placed=self.placed.withColumn(name, row_num))
        join_key = struct(_SLICE, *keys).alias("_part")
        running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(_SLICE))
        counts = self.stored.groupBy(_SLICE, *keys).count()
        offsets = counts.select(
            join_key, (running_count - col("count")).alias("_earlier")
        )
        df = self.placed.select("*", join_key, row_num.alias("_local")).join(
            offsets, "_part"
        )
        position = expr("_earlier + _local").alias(name)
        return replace(self, placed=df.select(*self.placed.columns, position))

    def with_sums(
        self, amount: Column, before: str, total: str | None = None
    ) -> OrderedGroups:
        """Add each group's exclusive running sum of integer `amount`, and optionally its total."""
        df = self._with_outside(self.placed, self.keys, amount, "_group")
        preceding_sum = F.sum(amount).over(_preceding_frame(self._local()))
        sums = {before: coalesce(preceding_sum, lit(0)) + col("_group.before")}
        if total:
            sums[total] = F.sum(amount).over(_unbounded_frame(self._local())) + col(
                "_group.outside"
            )
        return replace(self, placed=df.withColumns(sums).drop("_group"))

    def with_standing(self) -> OrderedGroups:
        """Add rank statistics within each group, based on the first sort column.

        Adds the counts `below` (strictly lower), `tied` (equal, including the row itself), `above`
        (strictly higher) and `peers` (group size).
        """
        sort_col, one = self.order[0], lit(1)
        df = self._with_outside(self.placed, self.keys, one, "_group")
        df = self._with_outside(df, [*self.keys, sort_col], one, "_tie")
        window = Window.partitionBy(_SLICE, *self.keys).orderBy(sort_col)
        tie_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        counts = {
            "below": rank().over(window) + expr("_group.before - _tie.before - 1"),
            "tied": F.count(one).over(tie_window) + col("_tie.outside"),
            "peers": F.count(one).over(_unbounded_frame(window))
            + col("_group.outside"),
        }
        df = df.withColumns(counts).withColumn("above", expr("peers - below - tied"))
        return replace(self, placed=df.drop("_group", "_tie"))

    def with_previous(self, value: Column, name: str) -> OrderedGroups:
        """Add the previous non-null `value` within the group."""
        return self._with_nearest(value, name, asc, max_by)

    def with_next(self, value: Column, name: str) -> OrderedGroups:
        """Add the next non-null `value` within the group."""
        return self._with_nearest(value, name, desc, min_by)

    def _local(self, direction: Callable = asc) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.keys).orderBy(direction(_ROW))

    def _to_summarise(self) -> DataFrame:
        """Return `stored`, or `placed` if it has added columns that an aggregate may need."""
        return (
            self.stored if self.placed.columns == self.stored.columns else self.placed
        )

    def _with_nearest(
        self, value: Column, name: str, direction: Callable, last_by: Callable
    ) -> OrderedGroups:
        in_slice = last(value, True).over(_preceding_frame(self._local(direction)))
        if self.slices == 1:
            return replace(self, placed=self.placed.withColumn(name, in_slice))
        group = struct(*self.keys)
        row_index = when(value.isNotNull(), col(_ROW))
        boundary = last_by(
            struct(group.alias("group"), value.alias("value")), row_index
        )
        prev_boundary = last("_edge", True).over(
            _preceding_frame(Window.orderBy(direction(_SLICE)))
        )
        boundaries = self._to_summarise().groupBy(_SLICE).agg(boundary.alias("_edge"))
        slice_lookup = boundaries.withColumn("_edge", prev_boundary)
        nearest = coalesce(
            in_slice, when(col("_edge.group") == group, col("_edge.value"))
        )
        df = self.placed.join(broadcast(slice_lookup), _SLICE)
        return replace(self, placed=df.withColumn(name, nearest).drop("_edge"))

    def _with_outside(
        self, df: DataFrame, keys: Sequence[str], amount: Column, name: str
    ) -> DataFrame:
        """Add the group's sum in earlier slices (`before`) and in all other slices (`outside`)."""
        zero_offsets = expr("named_struct('before', 0L, 'outside', 0L)")
        if self.slices == 1:
            return df.withColumn(name, zero_offsets)
        join_key = struct(_SLICE, *keys)
        window = Window.partitionBy(*keys).orderBy(_SLICE)
        sums = struct(
            coalesce(F.sum("_sum").over(_preceding_frame(window)), lit(0)).alias(
                "before"
            ),
            (F.sum("_sum").over(_unbounded_frame(window)) - col("_sum")).alias(
                "outside"
            ),
        )
        slice_offsets = (
            self._at_edges(keys)
            .groupBy(_SLICE, *keys)
            .agg(coalesce(F.sum(amount), lit(0)).alias("_sum"))
            .select(join_key.alias("_part"), sums.alias(name))
        )
        joined = df.join(broadcast(slice_offsets), join_key == col("_part"), "left")
        return joined.withColumn(name, coalesce(name, zero_offsets)).drop("_part")

    def _at_edges(self, keys: Sequence[str]) -> DataFrame:
        """Filter to groups that start a slice, since only these can span multiple slices.

        Each slice contains at most two such groups, so their aggregates are safe to broadcast.
        """
        if not keys:
            return self._to_summarise()
        group = struct(*keys)
        first_groups = broadcast(
            self.stored.where(f"{_ROW} = 0").select(group.alias("_opener"))
        )
        return self._to_summarise().join(
            first_groups, group == col("_opener"), "left_semi"
        )


def ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> OrderedGroups:
    """Range-partition `df` by `keys` and `order`, which together should uniquely identify a row.

    Range boundaries are sampled, so the slices are materialized to keep them consistent across
    reads. They are then repartitioned by slice ID, since hashing would put several in one task.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    row_index = f"monotonically_increasing_id() % {1 << _ROW_BITS} AS {_ROW}"
    stored = materialize(
        sorted_df.selectExpr("*", f"spark_partition_id() AS {_SLICE}", row_index)
    )
    slices = max(1, len(stored.inputFiles()))
    return OrderedGroups(
        stored, stored.repartitionById(slices, _SLICE), keys, order, slices
    )


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Compute each group's exact `median` from a histogram of distinct values and their counts."""
    groups = ordered(histogram.select(*keys, value, count), keys, [value])
    df = groups.with_sums(col(count), before="_before", total="_total").rows
    median_rows = df.where(f"_total BETWEEN 2 * _before AND 2 * (_before + {count})")
    return median_rows.groupBy(*keys).agg(avg(value).alias("median"))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
