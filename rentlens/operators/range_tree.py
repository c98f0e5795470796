"""Range joins as equi-joins, without pairing every range with every point in it.

The non-negative integers are the leaves of an implicit segment tree. A point belongs to one node
per level, and a range is the disjoint union of at most two nodes per level. A point lies in a
range if and only if they share a node, and that node is unique. Either side can therefore be
pre-aggregated per node before the join on `node`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, greatest, least, lit, sequence


@dataclass(frozen=True)
class RangeTree:
    """An implicit segment tree over the integers from 0 to at least `highest`."""

    highest: int

    @property
    def last_leaf(self) -> int:
        """The largest value in the tree; ranges that end here need the fewest nodes."""
        return (1 << self.highest.bit_length()) - 1

    def at_point(self, df: DataFrame, point: Column) -> DataFrame:
        """Explode each row into one row per `node` that contains its point."""
        leaves = df.withColumn("_leaf", self._leaf(point))
        node = expr("shiftright(_leaf, _level)")
        return self._per_level(leaves).select(*df.columns, node.alias("node"))

    def over_range(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each inclusive range into one row per covering `node`, dropping empty ranges."""
        bounds = {
            "_from": self._leaf(greatest(start, lit(0))),
            "_until": self._leaf(least(end, lit(self.last_leaf))) + 1,
        }
        level_bounds = {
            "_from": expr("shiftright(_from - 1, _level) + 1"),
            "_until": expr("shiftright(_until, _level)"),
        }
        levels = self._per_level(df.withColumns(bounds)).withColumns(level_bounds)
        # Emit a boundary node only if its sibling is out of range; otherwise its parent covers it.
        ends = expr(
            "array(if(_from % 2 = 1, _from, NULL), if(_until % 2 = 1, _until - 1, NULL))"
        )
        nodes = levels.where("_from < _until").select(
            *df.columns, explode(ends).alias("node")
        )
        return nodes.where("node IS NOT NULL")

    def _leaf(self, value: Column) -> Column:
        return value.cast("long") + (self.last_leaf + 1)

    def _per_level(self, df: DataFrame) -> DataFrame:
        levels = sequence(lit(0), lit(self.highest.bit_length()))
        return df.withColumn("_level", explode(levels))
