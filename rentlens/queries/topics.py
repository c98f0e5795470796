"""Queries that consume the topics: the search index, dashboards and saved searches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rentlens.analytics import dashboard, saved_searches, topic_history
from rentlens.analytics.backtest import backtest
from rentlens.analytics.keyword_search import search_listings
from rentlens.analytics.sketches import compute_approx_percentiles
from rentlens.jobs.topic_tables import (
    PropertyIndex,
    write_compacted_log,
    write_decoded_log,
)
from rentlens.sources.loads import split_into_loads
from rentlens.sources.tables import FolderSources
from rentlens.workspace import resolve_output_folder

# Mid-priced, well-reviewed homes near good schools.
FAMILY_FILTER = dashboard.PropertyFilter(
    zips=(75080, 75252, 75074),
    bounds={
        "minprice": (800, 1800),
        "maxprice": (None, 2500),
        "reviewscore": (5, None),
        "schoolrating": (7, None),
    },
)
COMPARISON_DATE = datetime(2024, 10, 1, tzinfo=UTC)
BACKTEST_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)


def property_index(
    spark: SparkSession, data_dir: str, output: str | None = None, num_loads: int = 3
) -> DataFrame:
    """Incrementally merge the eleven topics into a search index with one document per property."""
    index = PropertyIndex(spark, resolve_output_folder(spark, output))
    for load_name, records in split_into_loads(
        _read_topic_log(spark, data_dir), "log_offset", num_loads
    ).items():
        index.merge(records, load_name)
    index.compact()
    return index.read()


def topic_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the raw records into a typed table, and quarantine the invalid ones."""
    decoded = write_decoded_log(
        _read_topic_log(spark, data_dir), resolve_output_folder(spark, output)
    )
    return decoded.select(
        "topic", "log_offset", "property", "status", "num_value", "text_value"
    )


def latest_per_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the topics to the latest record per key."""
    return write_compacted_log(
        _read_topic_log(spark, data_dir), resolve_output_folder(spark, output)
    ).selectExpr(
        "topic",
        "property",
        "log_offset",
        "sent_at",
        "hex(payload) AS payload_hex",
        "superseded",
    )


def incomplete_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishes that delivered only some of a property's five detail records."""
    return topic_history.find_incomplete_publishes(_read_topic_log(spark, data_dir))


def top_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 properties by each published score."""
    return dashboard.get_top_properties(_read_topic_log(spark, data_dir))


def rank_in_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every property within its ZIP by each published score."""
    return dashboard.rank_within_zip(_read_topic_log(spark, data_dir))


def filter_properties(
    spark: SparkSession,
    data_dir: str,
    property_filter: dashboard.PropertyFilter = FAMILY_FILTER,
) -> DataFrame:
    """Apply a dashboard filter on ZIP, price bounds and minimum scores."""
    return dashboard.matching_properties(
        _read_topic_log(spark, data_dir), property_filter
    )


def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties and average their scores by ZIP and price band, with subtotals."""
    return dashboard.compute_facets(_read_topic_log(spark, data_dir))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value and rank correlations between the four published scores."""
    return dashboard.compute_score_correlations(_read_topic_log(spark, data_dir))


def price_quality_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal properties in each ZIP by price, reviews and schools."""
    return dashboard.find_pareto_optimal_properties(_read_topic_log(spark, data_dir))


def rank_movers(
    spark: SparkSession, data_dir: str, comparison_date: datetime = COMPARISON_DATE
) -> DataFrame:
    """For each score, compare every property's current rank with its rank at an earlier date."""
    return topic_history.compute_rank_changes(
        _read_topic_log(spark, data_dir), comparison_date
    )


def ranking_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest, per ZIP, how well each score as of the cutoff predicted subsequent ratings."""
    tables = FolderSources(spark, data_dir)
    return backtest(
        tables["topic_log"], tables["rental_property"], tables["review"], cutoff
    )


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's property count and mean as of the end of every publishing day."""
    return topic_history.compute_daily_scores(_read_topic_log(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of price and scores per ZIP, for sliders and colour scales."""
    return compute_approx_percentiles(_read_topic_log(spark, data_dir))


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching properties for each saved search."""
    tables = FolderSources(spark, data_dir)
    return saved_searches.get_top_matches(tables["topic_log"], tables["saved_search"])


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties matching each saved search's ZIPs and budget, with price statistics."""
    tables = FolderSources(spark, data_dir)
    return saved_searches.count_matches(tables["topic_log"], tables["saved_search"])


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved searches that match each published property's ZIP and price."""
    tables = FolderSources(spark, data_dir)
    return saved_searches.compute_demand(tables["topic_log"], tables["saved_search"])


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings per saved search by keyword relevance of name and address."""
    tables = FolderSources(spark, data_dir)
    return search_listings(tables["rental_property"], tables["saved_search"])


def _read_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderSources(spark, data_dir)["topic_log"]
