"""Jobs that write score tables: the ranking, wide rows, per-area scores and expense refreshes."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, struct, when

from rentlens.functions.text import sentences
from rentlens.plans.crawl import get_latest_visits
from rentlens.plans.expense import compute_expense_scores, expense_totals
from rentlens.plans.ranking import (
    EQUAL_WEIGHTS,
    SCORES,
    compute_all_scores,
    validate_weights,
    ranking,
    to_wide_format,
)
from rentlens.plans.review import Splitter
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import Scorer
from rentlens.sinks.tables import KeyedTable, Table
from rentlens.sources.tables import Sources
from rentlens.workspace import materialize


def write_ranking(
    sources: Sources,
    zips: Sequence[int],
    path: str,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    scorer: Scorer | None = None,
    splitter: Splitter = sentences,
) -> DataFrame:
    """Rank the listings in `zips` and overwrite the table at `path` with the ranking."""
    validate_weights(weights)
    scope = Scope.of_sources(sources, zips)
    ranked = ranking(
        compute_all_scores(sources, scope, scorer, splitter), scope, weights
    )
    return Table(sources.spark, path).replace(ranked)


def write_wide_rows(sources: Sources, zips: Sequence[int], path: str) -> DataFrame:
    """Write the details, scores and best school of the listings in `zips`, partitioned by ZIP."""
    scope = Scope.of_sources(sources, zips)
    wide_rows = to_wide_format(compute_all_scores(sources, scope), sources["school"])
    return Table(sources.spark, path, ["zip"]).replace(
        _repartition_for_write(wide_rows, "zip")
    )


def write_area_scores(
    sources: Sources, path: str, areas: Sequence[int] = ()
) -> DataFrame:
    """Score each area as a separate market and write the scores, partitioned by area.

    If `areas` is given, only those partitions are scored and overwritten; the rest are untouched.
    """
    scope = Scope.by_area(sources["rental_property"])
    partition_filter = (
        f"area IN ({', '.join(str(int(area)) for area in areas)})" if areas else None
    )
    if partition_filter:
        scope = scope.where(expr(partition_filter))
    scores = compute_all_scores(sources, scope).select("property", "area", *SCORES)
    return Table(sources.spark, path, ["area"]).replace(
        _repartition_for_write(scores, "area"), partition_filter
    )


class ExpenseScoreTable:
    """Expense scores for the listings in `zips`, refreshed incrementally from crawls."""

    def __init__(self, spark: SparkSession, path: str, zips: Sequence[int]):
        self._table = KeyedTable(spark, path, ["property"])
        self._zips = zips

    def read(self) -> DataFrame:
        """Return each property's totals and score."""
        return self._table.read()

    def start(self, properties: DataFrame, expenses: DataFrame) -> None:
        """Initialize the table with scores for all listings if it does not exist."""
        if not self._table.exists():
            scope = Scope.of_zips(properties, self._zips)
            scores = compute_expense_scores(expense_totals(expenses, scope), scope)
            self._table.replace(scores.withColumn("deleted", lit(False)))

    def refresh(self, visits: DataFrame, expenses: DataFrame) -> DataFrame:
        """Merge all visits since `start`; return each property's `change` and old and new scores.

        Totals are recomputed only for visited properties, but a new most expensive property shifts
        every score. Unchanged rows are not written, so a repeated refresh writes nothing.
        """
        stored_scores = self.read()
        metrics = struct("min_total", "max_total", "expense_score")
        old_scores = stored_scores.select("property", metrics.alias("old"))
        new_scores = self._rescored(stored_scores, visits, expenses).select(
            "property", metrics.alias("new")
        )
        comparison = materialize(old_scores.join(new_scores, "property", "full"))
        changed_rows = comparison.where("old IS DISTINCT FROM new")
        if not changed_rows.isEmpty():
            updates = changed_rows.selectExpr(
                "property", "new.*", "new IS NULL AS deleted"
            )
            self._table.upsert(updates, uuid4().hex)
        change_type = (
            when(isnull("old"), "added")
            .when(isnull("new"), "dropped")
            .when(
                expr("old.min_total = new.min_total AND old.max_total = new.max_total"),
                "kept",
            )
            .otherwise("repriced")
        )
        return comparison.withColumn("change", change_type).selectExpr(
            "property",
            "change",
            "old.expense_score AS old_score",
            "new.expense_score AS new_score",
        )

    def _rescored(
        self, stored_scores: DataFrame, visits: DataFrame, expenses: DataFrame
    ) -> DataFrame:
        latest_visits = materialize(get_latest_visits(visits).drop("name", "address"))
        scope = Scope.of_zips(latest_visits.where("NOT removed"), self._zips)
        unvisited_totals = stored_scores.drop("expense_score").join(
            latest_visits, "property", "left_anti"
        )
        return compute_expense_scores(
            unvisited_totals.unionByName(expense_totals(expenses, scope)), scope
        )


def _repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition by range so one task writes a small table partition and many write a large one."""
    return df.repartitionByRange(partition_column, "property")
