"""Listing queries across all ZIPs: data quality, change history, costs and schools."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analytics import market, quality, rents, schools
from rentlens.jobs.crawl_tables import PriceHistory, PropertyTable
from rentlens.plans.expense import refused_fees, get_rejected_rents
from rentlens.plans.school import get_best_schools, school_links, summarize_schools
from rentlens.plans.scope import Scope
from rentlens.sinks.tables import Table
from rentlens.sources.loads import split_into_loads
from rentlens.sources.tables import FolderSources
from rentlens.workspace import materialize, resolve_output_folder


def source_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count orphaned references, duplicates and invalid ranges and ratings, and save the report."""
    report = quality.audit_sources(FolderSources(spark, data_dir))
    return Table(spark, resolve_output_folder(spark, output)).replace(report)


def malformed_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every rent or fee string that the strict parser rejects, with the reason."""
    tables = FolderSources(spark, data_dir)
    listings = Scope.everywhere(tables["rental_property"]).listings
    rejected = get_rejected_rents(listings).unionByName(
        refused_fees(tables["expenses"])
    )
    return Table(spark, resolve_output_folder(spark, output)).replace(rejected)


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties per ZIP that are missing the inputs for each score."""
    return quality.compute_input_coverage(FolderSources(spark, data_dir))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of the same building, linked by a shared name or address."""
    return quality.group_duplicate_listings(
        FolderSources(spark, data_dir)["rental_property"]
    )


def property_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert crawl records into a copy of the listings table, one load at a time."""
    tables = FolderSources(spark, data_dir)
    target = PropertyTable(spark, resolve_output_folder(spark, output))
    target.start(tables["rental_property"])
    for load_id, crawl_records in split_into_loads(
        tables["property_crawl"], "crawl_id", loads
    ).items():
        target.merge(crawl_records, load_id)
    target.compact()
    return target.read()


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Build the versioned history of each listing's advertised price, one load at a time."""
    crawl = FolderSources(spark, data_dir)["property_crawl"]
    history = PriceHistory(spark, resolve_output_folder(spark, output))
    for load_id, crawl_records in split_into_loads(crawl, "crawl_id", loads).items():
        history.merge(crawl_records, load_id)
    return history.read()


def rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly repeat-rent index per ZIP from rent changes within the same listings."""
    return market.compute_repeat_rent_index(
        FolderSources(spark, data_dir)["property_crawl"]
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings per ZIP that are still on the market after each week."""
    return market.compute_listing_survival(
        FolderSources(spark, data_dir)["property_crawl"]
    )


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each property's monthly cost into rent and fees, and identify its largest fee."""
    tables = FolderSources(spark, data_dir)
    return rents.compute_cost_breakdown(
        tables["expenses"], Scope.everywhere(tables["rental_property"])
    )


def fee_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and typical amount of each fee type per ZIP."""
    tables = FolderSources(spark, data_dir)
    return rents.summarize_fees_by_zip(tables["expenses"], tables["rental_property"])


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rent outliers within each ZIP, such as annual or teaser prices."""
    return rents.find_rent_outliers(FolderSources(spark, data_dir)["rental_property"])


def rent_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the advertised rent as of the time it was posted."""
    tables = FolderSources(spark, data_dir)
    return rents.join_rents_as_of_review(tables["review"], tables["property_crawl"])


def best_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's top-rated schools, keeping ties and flagging one for display."""
    tables = FolderSources(spark, data_dir)
    scope = Scope.everywhere(tables["rental_property"])
    links = materialize(
        school_links(tables["property_school"], tables["school"], scope)
    )
    return get_best_schools(
        links, materialize(summarize_schools(links, scope)), tables["school"]
    )


def school_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the properties each school serves: their count, median rent and the cheapest."""
    tables = FolderSources(spark, data_dir)
    links = tables["property_school"]
    properties = tables["rental_property"]
    return schools.summarize_catchments(links, tables["school"], properties)


def school_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive local markets as connected components of properties linked by shared schools."""
    tables = FolderSources(spark, data_dir)
    scope = Scope.everywhere(tables["rental_property"])
    return schools.find_school_zones(tables["property_school"], tables["school"], scope)
