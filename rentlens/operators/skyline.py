"""Skyline (Pareto frontier): the rows that are not dominated by any other row in their group."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from rentlens.operators.joins import lookup_join
from rentlens.workspace import materialize

POINTS_PER_BLOCK = 100_000
_COSTS = ["_x", "_y", "_z"]


def skyline(
    df: DataFrame,
    key: str,
    costs: Sequence[Column],
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return the non-dominated rows for each `key`.

    A row dominates another if it is lower in at least one cost and higher in none. `costs` must be
    three finite numeric columns, and neither they nor the key may be null.

    A few pivots per group first prune most points within the JVM. A local skyline is then computed
    for each batch of the rest. The remaining candidates are hashed into blocks of bounded size and
    the blocks are compared pairwise, so no task has to hold all of a large skyline.
    """
    cols = [key, *_COSTS]
    df = materialize(df.withColumns(dict(zip(_COSTS, costs, strict=True))))
    df = materialize(_prune_by_pivots(df, key))
    skyline_fn = _make_local_skyline_func(cols)
    points = df.select(*cols).distinct().sortWithinPartitions(key)
    candidates = materialize(
        points.mapInPandas(lambda pdfs: map(skyline_fn, pdfs), points.schema)
    )

    num_blocks = ceil(count("*") / points_per_block).alias("_blocks")
    joined = lookup_join(
        candidates, materialize(candidates.groupBy(key).agg(num_blocks)), key
    )
    block = pmod(xxhash64(*_COSTS), col("_blocks"))
    block_pairs = joined.withColumn(
        "_other", explode(expr("sequence(0, _blocks - 1)"))
    ).select(
        *cols,
        "_blocks",
        least(block, "_other").alias("_i"),
        greatest(block, "_other").alias("_j"),
    )
    skylines = block_pairs.groupBy(key, "_i", "_j").applyInPandas(
        skyline_fn, block_pairs.schema
    )
    frontier = (
        skylines.groupBy(*cols, "_blocks")
        .count()
        .where("count = _blocks")
        .select(*cols)
    )
    return lookup_join(df, materialize(frontier), cols, "left_semi").drop(*_COSTS)


def _prune_by_pivots(df: DataFrame, key: str) -> DataFrame:
    """Drop rows dominated by one of their group's pivots.

    Each pivot minimizes the sum of one subset of the costs on a log-like (asinh) scale.
    """
    subsets = [subset for size in (1, 2, 3) for subset in combinations(_COSTS, size)]
    totals = (" + ".join(f"asinh({cost})" for cost in subset) for subset in subsets)
    pivot_exprs = ", ".join(f"min_by(struct(_x, _y, _z), {total})" for total in totals)
    pivots = materialize(df.groupBy(key).agg(expr(f"array({pivot_exprs}) AS _pivots")))
    dominates = (
        "it._x <= _x AND it._y <= _y AND it._z <= _z AND it != struct(_x, _y, _z)"
    )
    pruned = lookup_join(df, pivots, key).where(
        f"NOT exists(_pivots, it -> {dominates})"
    )
    return pruned.select(*df.columns)


def _make_local_skyline_func(cols: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a pandas function that removes dominated points from a batch of distinct points."""

    def compute_local_skyline(points: pd.DataFrame) -> pd.DataFrame:
        # After sorting, only an earlier point can dominate a later one. The running (y, z) frontier
        # has increasing y and decreasing z; it is stored as y and -z to allow binary search.
        points = points.sort_values(cols)
        skyline_indices = []
        current_key = None
        ys = []
        neg_zs = []
        for index, (key, _, y, z) in enumerate(
            points[cols].itertuples(index=False, name=None)
        ):
            if key != current_key:
                current_key, ys, neg_zs = key, [], []
            pos = bisect_right(ys, y)
            if pos and neg_zs[pos - 1] >= -z:
                continue
            dominated = slice(bisect_left(ys, y), bisect_right(neg_zs, -z))
            ys[dominated], neg_zs[dominated] = [y], [-z]
            skyline_indices.append(index)
        return points.iloc[skyline_indices]

    return compute_local_skyline
