"""Combine the four scores and rank listings by their weighted sum."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from rentlens.functions.arithmetic import finite_or_null
from rentlens.functions.text import sentences
from rentlens.operators.joins import lookup_join
from rentlens.operators.ordered import ordered
from rentlens.parallel import run_in_parallel
from rentlens.plans.amenity import amenity_counts, compute_amenity_scores
from rentlens.plans.details import with_prices
from rentlens.plans.expense import compute_expense_scores, expense_totals
from rentlens.plans.review import Splitter, score_reviews
from rentlens.plans.school import school_links, compute_school_scores
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import Scorer, lexicon_scorer
from rentlens.plans.topics import SCORE_TOPICS, to_records
from rentlens.sources.schemas import SCRAPED_TABLES
from rentlens.sources.tables import Sources, open_tables
from rentlens.workspace import materialize

SCORES = ("amenity_score", "expense_score", "review_score", "school_score")
EQUAL_WEIGHTS = dict.fromkeys(SCORES, 0.25)
# Round totals so that differences caused only by floating-point summation order count as ties.
_TOTAL_DECIMALS = 9


def compute_all_scores(
    sources: Sources,
    scope: Scope,
    scorer: Scorer | None = None,
    splitter: Splitter = sentences,
) -> DataFrame:
    """Return every in-scope listing with its four scores, `best_rating` and `first_school`.

    A value is null when the listing has no input data for it.
    """
    tables = open_tables(
        sources, SCRAPED_TABLES if scorer else (*SCRAPED_TABLES, "sentiment_word")
    )
    links = tables["property_school"]
    schools = tables["school"]

    def compute_review_scores() -> DataFrame:
        review_scorer = scorer or lexicon_scorer(tables["sentiment_word"])
        return materialize(
            score_reviews(tables["review"], scope, review_scorer, splitter)
        )

    score_dfs = run_in_parallel(
        sources.spark,
        lambda: compute_amenity_scores(
            amenity_counts(tables["property_amenity_map"], scope), scope
        ),
        lambda: compute_expense_scores(
            expense_totals(tables["expenses"], scope), scope
        ),
        compute_review_scores,
        lambda: compute_school_scores(school_links(links, schools, scope), scope),
    )
    output_cols = {"property", *SCORES, "best_rating", "first_school"}
    selected = (
        df.select([name for name in df.columns if name in output_cols])
        for df in score_dfs
    )
    return reduce(
        lambda acc, df: acc.join(df, "property", "left"), selected, scope.listings
    )


def build_all_score_records(scores: DataFrame) -> DataFrame:
    """Build one typed score topic record per non-null score from `compute_all_scores`."""
    values = dict(zip(SCORE_TOPICS, map(F.col, SCORES), strict=True))
    return to_records(scores, values).where(isnotnull("num_value"))


def to_wide_format(scores: DataFrame, schools: DataFrame) -> DataFrame:
    """Convert `compute_all_scores` output to the search index schema: one column per topic."""
    school_names = schools.selectExpr("id AS first_school", "name AS schoolname")
    return with_prices(
        lookup_join(scores, school_names, "first_school", "left")
    ).selectExpr(
        "property",
        "name",
        "address",
        "string(zip) AS zip",
        "minprice",
        "maxprice",
        "amenity_score AS amenity",
        "expense_score AS expense",
        "review_score AS reviewscore",
        "school_score AS schoolscore",
        "schoolname",
        "double(best_rating) AS schoolrating",
    )


def validate_weights(weights: Mapping[str, float]) -> None:
    """Raise ValueError unless `weights` maps a non-empty subset of `SCORES` to finite numbers."""
    if (
        not weights
        or set(weights) - set(SCORES)
        or not all(map(math.isfinite, weights.values()))
    ):
        raise ValueError(
            f"weights must map some of {', '.join(SCORES)} to finite numbers"
        )


def normalize_scores(scores: DataFrame, scope: Scope) -> DataFrame:
    """Normalize the scores from `compute_all_scores` and count the finite ones (`scores_used`).

    Each score is divided by its largest finite value in the market. Null and non-finite scores
    become 0.
    """
    finite_scores = [finite_or_null(F.col(score)).alias(score) for score in SCORES]
    with_market_max = scope.with_market_figures(
        scores.select("property", "name", "zip", *scope.market, *finite_scores),
        **{f"top_{score}": F.max(score) for score in SCORES},
    )
    count_expr = f"size(array_compact(array({', '.join(SCORES)}))) AS scores_used"
    ratios = (
        f"coalesce(if(top_{col} > 0, {col} / top_{col}, 0), 0) AS {col}"
        for col in SCORES
    )
    return with_market_max.selectExpr("property", "name", "zip", count_expr, *ratios)


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the score columns from `normalize_scores`."""
    validate_weights(weights)
    return sum(F.col(score) * weight for score, weight in weights.items())


def descending_score_key(total: Column) -> Column:
    """Return a sort key that orders rounded totals from highest to lowest."""
    return -F.round(total, _TOTAL_DECIMALS)


def ranking(scores: DataFrame, scope: Scope, weights: Mapping[str, float]) -> DataFrame:
    """Rank `compute_all_scores` output by weighted `total`, as `position` and `zip_position`."""
    totals = (
        normalize_scores(scores, scope)
        .withColumn("total", weighted_score(weights))
        .drop(*SCORES)
    )
    with_sort_key = totals.withColumn("_behind", descending_score_key(F.col("total")))
    ranked = ordered(with_sort_key, [], ["_behind", "property"]).with_position(
        "position"
    )
    return ranked.with_position_among("zip", "zip_position").rows.drop("_behind")
