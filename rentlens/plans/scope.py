"""Define which listings are scored and the markets they are compared within."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, isnotnull, struct

from rentlens.operators.joins import fits_broadcast, lookup_join
from rentlens.sources.tables import Sources
from rentlens.workspace import materialize

ZIPS_PER_AREA = 1000


@dataclass(frozen=True)
class Scope:
    """`rental_property` rows with `id` renamed to `property`, grouped by the `market` columns.

    Scores are relative: amenity rarity and rent levels are measured within a market. Without
    `market` columns, the whole scope is one market. `narrowed` means the scope is selective enough
    to apply before expensive work. `applied` means the source is already filtered to the scope,
    so no joins are needed.
    """

    listings: DataFrame
    market: tuple[str, ...] = ()
    narrowed: bool = False
    applied: bool = False

    @classmethod
    def everywhere(cls, properties: DataFrame) -> Scope:
        """Create a single-market scope of all listings."""
        return cls(properties.withColumnRenamed("id", "property"))

    @classmethod
    def of_zips(cls, properties: DataFrame, zips: Sequence[int]) -> Scope:
        """Create a single-market scope of the listings in the given ZIPs."""
        return cls.everywhere(properties).where(col("zip").isin(list(zips)))

    @classmethod
    def of_sources(cls, sources: Sources, zips: Sequence[int]) -> Scope:
        """Like `of_zips`, for filtering rows read from the same `sources` as the listings."""
        applied = sources.zips is not None and set(sources.zips) <= set(zips)
        return replace(cls.of_zips(sources["rental_property"], zips), applied=applied)

    @classmethod
    def by_area(cls, properties: DataFrame) -> Scope:
        """Group all listings with a ZIP into markets by `area`, the ZIP minus its last 3 digits."""
        listings = cls.everywhere(properties).where(isnotnull("zip")).listings
        area = floor(col("zip") / ZIPS_PER_AREA).cast("int")
        return cls(listings.withColumn("area", area), ("area",))

    def where(self, condition: Column) -> Scope:
        """Return a copy of this scope filtered to the listings that match `condition`."""
        return replace(
            self, listings=self.listings.where(condition), narrowed=True, applied=False
        )

    def stored(self) -> Scope:
        """Return a materialized copy, so a stream does not recompute it in every micro-batch."""
        return replace(self, listings=materialize(self.listings))

    def grouped(
        self, df: DataFrame, key: Column | str, *aggregates: Column
    ) -> DataFrame:
        """Aggregate the in-scope rows by property and `key`, and add the market columns.

        A small scope filters rows before the shuffle. A large one is joined after the
        aggregation has removed the skew.
        """
        if self._filters_in_place:
            return (
                self.keep_rows(df)
                .groupBy("property", key, *self.market)
                .agg(*aggregates)
            )
        return self.keep(df.groupBy("property", key).agg(*aggregates))

    def summarised(
        self, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like `grouped`, for any function that aggregates to one row per property."""
        if self._filters_in_place:
            return aggregate_fn(self.keep_rows(df))
        return self.keep(aggregate_fn(df))

    def keep(self, aggregated: DataFrame) -> DataFrame:
        """Filter rows already aggregated by property to this scope, and add the market columns."""
        if self.applied:
            return aggregated
        return aggregated.join(self._members(), "property", self._join_type())

    def keep_rows(self, df: DataFrame) -> DataFrame:
        """Like `keep`, for unaggregated rows that may be skewed on `property`."""
        if self.applied:
            return df
        if self._filters_in_place:
            return df.join(broadcast(self._members()), "property", self._join_type())
        return lookup_join(df, self._members(), "property", self._join_type())

    def sifted(
        self, df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply this scope and an expensive, selective `filter_fn`, running the cheaper first."""
        return (
            filter_fn(self.keep_rows(df))
            if self._filters_in_place
            else self.keep_rows(filter_fn(df))
        )

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Drop out-of-scope rows if no shuffle is needed, otherwise return `df` unchanged."""
        return self.keep_rows(df).select(*df.columns) if self._filters_in_place else df

    def with_market_figures(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-market aggregates to every row, materializing `df` so it is computed once."""
        df = materialize(df)
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        if self.market:
            per_market = materialize(df.groupBy(*self.market).agg(*agg_exprs))
            return lookup_join(df, per_market, self.market)
        with_aggregates = df.withColumn("_figures", df.agg(struct(*agg_exprs)).scalar())
        return with_aggregates.select(*df.columns, "_figures.*")

    @cached_property
    def _filters_in_place(self) -> bool:
        """Whether the scope is selective and small enough to broadcast.

        The size is measured because Spark's estimate ignores the filter and treats a few ZIPs
        as being as large as the whole table.
        """
        return self.narrowed and not self.applied and fits_broadcast(self._members())

    def _members(self) -> DataFrame:
        return self.listings.select("property", *self.market)

    def _join_type(self) -> str:
        return "inner" if self.market else "left_semi"
