"""Tables maintained incrementally from loads of crawled pages."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.jobs.events import PropertyEvents
from rentlens.plans.crawl import (
    PRICE_OBSERVATION_COLUMNS,
    get_latest_visits,
    latest_visit_aggregates,
    build_price_versions,
)
from rentlens.sinks.tables import KeyedTable

_DETAIL_COLUMNS = ("name", "address", "zip", "price_range")
_DEFAULT_CRAWL_EXPRS = (
    "timestamp(NULL) AS seen_at",
    "bigint(NULL) AS crawl_id",
    "false AS removed",
)


class PropertyTable:
    """Current state of each listing, updated from crawled pages.

    Each row tracks the visit that last updated it, and removed listings are soft-deleted. An
    older, late-arriving visit therefore cannot overwrite a newer one or restore a deleted listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["property"], latest_visit_aggregates())

    def start(self, properties: DataFrame) -> None:
        """Initialize the table from `rental_property` if it does not exist."""
        if not self._table.exists():
            self._table.replace(
                properties.selectExpr(
                    "id AS property", *_DEFAULT_CRAWL_EXPRS, *_DETAIL_COLUMNS
                )
            )

    def merge(self, visits: DataFrame, load_id: str) -> None:
        """Apply one load of visits as inserts, updates and deletes."""
        self._table.upsert(get_latest_visits(visits), load_id)

    def compact(self) -> None:
        """Compact the table to speed up reads after a series of loads."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the active listings, with the latest visit's timestamp as `seen_at`."""
        active_listings = self._table.read().where("NOT removed")
        return active_listings.selectExpr("property AS id", *_DETAIL_COLUMNS, "seen_at")


class PriceHistory:
    """Version history of each listing's advertised price, corrected as more visits arrive."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._visits = PropertyEvents(spark, f"{base_path}/visits")
        self._versions = KeyedTable(
            spark, f"{base_path}/versions", ["property", "version"]
        )

    def merge(self, visits: DataFrame, load_id: str) -> None:
        """Rebuild the history of the properties in one load of visits.

        A new visit can split a version but never merge two, so the upsert leaves no stale versions.
        """
        if not self._versions.holds(load_id):
            self._visits.add(visits.select(*PRICE_OBSERVATION_COLUMNS), load_id)
            self._versions.upsert(
                build_price_versions(self._visits.of_touched_properties(load_id)),
                load_id,
            )

    def read(self) -> DataFrame:
        """Return all price versions."""
        return self._versions.read()
