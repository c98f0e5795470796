"""Queries that combine multiple property scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentlens.analytics import rankings
from rentlens.analytics.quality import group_duplicate_listings
from rentlens.jobs import score_tables
from rentlens.parallel import run_in_parallel
from rentlens.plans.ranking import compute_all_scores, normalize_scores
from rentlens.plans.scope import Scope
from rentlens.queries import HOME_ZIPS
from rentlens.sources.tables import FolderSources
from rentlens.workspace import resolve_output_folder


def property_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Rank properties overall and within their ZIP, weighting the four scores equally."""
    sources = FolderSources(spark, data_dir)
    return score_tables.write_ranking(
        sources, zips, resolve_output_folder(spark, output)
    )


def building_ranking(
    spark: SparkSession, data_dir: str, zips: Sequence[int] = HOME_ZIPS
) -> DataFrame:
    """Rank buildings, keeping only the top-scoring listing for each."""
    tables = FolderSources(spark, data_dir)
    # Duplicates are only matched within a ZIP, so filtering first does not change the groups.
    listings = tables["rental_property"].where(col("zip").isin(list(zips)))
    normalized_scores, duplicate_groups = run_in_parallel(
        spark,
        lambda: _compute_normalized_scores(tables, zips),
        lambda: group_duplicate_listings(listings),
    )
    return rankings.rank_buildings(normalized_scores, duplicate_groups)


def ranking_sensitivity(
    spark: SparkSession, data_dir: str, zips: Sequence[int] = HOME_ZIPS
) -> DataFrame:
    """Return each property's best and worst rank as each of the four scores is weighted highest."""
    return rankings.compute_rank_sensitivity(
        _compute_normalized_scores(FolderSources(spark, data_dir), zips)
    )


def property_wide(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Build one row per property with its details, its four scores and its best school."""
    sources = FolderSources(spark, data_dir)
    return score_tables.write_wide_rows(
        sources, zips, resolve_output_folder(spark, output)
    )


def area_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the four scores for every property, relative to others in the same area."""
    sources = FolderSources(spark, data_dir)
    return score_tables.write_area_scores(sources, resolve_output_folder(spark, output))


def expense_score_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Initialize the expense score table, merge in crawl updates, and return the changes."""
    tables = FolderSources(spark, data_dir)
    score_table = score_tables.ExpenseScoreTable(
        spark, resolve_output_folder(spark, output), zips
    )
    score_table.start(tables["rental_property"], tables["expenses"])
    return score_table.refresh(tables["property_crawl"], tables["expenses"])


def _compute_normalized_scores(tables: FolderSources, zips: Sequence[int]) -> DataFrame:
    scope = Scope.of_zips(tables["rental_property"], zips)
    return normalize_scores(compute_all_scores(tables, scope), scope)
