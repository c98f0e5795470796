"""Dashboard queries over current topic values: top N, ranks, filters, facets and Pareto sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    posexplode,
    when,
)

from rentlens.functions.arithmetic import correlation
from rentlens.operators.ordered import ordered
from rentlens.operators.skyline import skyline
from rentlens.operators.top import top_per_group
from rentlens.plans.topic_log import get_current_values, unpivot_values
from rentlens.plans.topics import SCORE_TOPICS

PRICE_BAND_WIDTH, TOP_PRICE_BAND = 250, 20


@dataclass(frozen=True)
class PropertyFilter:
    """A dashboard filter with optional ZIPs and inclusive bounds per numeric topic.

    A bound of None is unbounded. Properties with no value for a bounded topic are excluded.
    """

    zips: Sequence[int] = ()
    bounds: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )


def matching_properties(log: DataFrame, property_filter: PropertyFilter) -> DataFrame:
    """Return properties matching the filter, with name, ZIP and the filtered topics' values."""
    df = get_current_values(log, "name", "zip", *property_filter.bounds)
    if property_filter.zips:
        df = df.where(
            col("zip").isin([str(zip_code) for zip_code in property_filter.zips])
        )
    for topic, (lower_bound, upper_bound) in property_filter.bounds.items():
        if lower_bound is not None:
            df = df.where(col(topic) >= lower_bound)
        if upper_bound is not None:
            df = df.where(col(topic) <= upper_bound)
    return df


def get_top_properties(log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` properties for each score, with name and ZIP."""
    scores = unpivot_values(get_current_values(log, "name", "zip", *SCORE_TOPICS))
    top_n = top_per_group(scores, ["topic"], [desc("score"), "property"], limit)
    return top_n.select("topic", "position", "property", "score", "name", "zip")


def rank_within_zip(log: DataFrame) -> DataFrame:
    """Rank properties within their ZIP by each score, with the fraction that score lower."""
    scores = unpivot_values(
        get_current_values(log, "zip", *SCORE_TOPICS).where("zip IS NOT NULL")
    )
    rank_counts = (
        ordered(scores, ["topic", "zip"], ["score", "property"]).with_standing().rows
    )
    rank_exprs = "above + 1 AS zip_rank", "peers", "below / peers AS beats"
    return rank_counts.selectExpr("topic", "property", "zip", "score", *rank_exprs)


def compute_facets(log: DataFrame) -> DataFrame:
    """Compute property counts and mean scores by ZIP and price band, with all subtotals."""
    price = least("minprice", lit(PRICE_BAND_WIDTH * TOP_PRICE_BAND))
    band = when(col("minprice") > 0, floor(price / PRICE_BAND_WIDTH).cast("string"))
    level = expr(
        "array('zip_band', 'zip', 'band', 'total')[int(grouping_id())] AS level"
    )
    means = {f"avg_{topic}": avg(topic) for topic in SCORE_TOPICS}
    return (
        get_current_values(log, "zip", "minprice", *SCORE_TOPICS)
        .where("zip IS NOT NULL")
        .withColumn("band", band.otherwise("unpriced"))
        .cube("zip", "band")
        .agg(
            level,
            count("*").alias("properties"),
            *(means[name].alias(name) for name in means),
        )
        .fillna("all", ["zip", "band"])
        .select("level", "zip", "band", "properties", *means)
    )


def find_pareto_optimal_properties(log: DataFrame) -> DataFrame:
    """Return each ZIP's Pareto frontier over price, review score and school score."""
    values = get_current_values(log, "zip", "minprice", "reviewscore", "schoolscore")
    costs = [col("minprice"), -col("reviewscore"), -col("schoolscore")]
    pareto_frontier = skyline(values.dropna().where("minprice > 0"), "zip", costs)
    return pareto_frontier.select(*values.columns)


def compute_score_correlations(log: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per score pair, over properties that have both."""
    pairs = list(combinations(sorted(SCORE_TOPICS), 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    paired = get_current_values(log, *SCORE_TOPICS).selectExpr(
        "property", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )
    ranked = rank_by_two_columns(
        paired.dropna(), "pair", ("a", "b"), "below + (tied + 1) / 2"
    )
    correlations = ranked.groupBy("pair").agg(
        count("*").alias("properties"),
        correlation(col("a"), col("b")).alias("pearson"),
        correlation(col("a_rank"), col("b_rank")).alias("spearman"),
    )
    values_sql = ", ".join(
        f"({index}, '{a}', '{b}')" for index, (a, b) in enumerate(pairs)
    )
    all_pairs = log.sparkSession.sql(
        f"VALUES {values_sql} AS pairs(pair, topic_a, topic_b)"
    )
    return (
        all_pairs.join(correlations, "pair", "left")
        .fillna(0, ["properties"])
        .drop("pair")
    )


def rank_by_two_columns(
    df: DataFrame, group_col: str, columns: tuple[str, str], rank_sql: str
) -> DataFrame:
    """Rank the properties of each group by two columns in one sort, adding `<column>_rank`.

    `rank_sql` is a SQL expression over the count columns from `OrderedGroups.with_standing`.
    """
    unpivoted = df.select(
        group_col, "property", posexplode(array(*columns)).alias("side", "value")
    )
    rank_counts = (
        ordered(unpivoted, [group_col, "side"], ["value", "property"])
        .with_standing()
        .rows
    )
    value_exprs = (
        f"max(if(side = {i}, value, NULL)) AS {name}" for i, name in enumerate(columns)
    )
    rank_exprs = (
        f"max(if(side = {i}, {rank_sql}, NULL)) AS {name}_rank"
        for i, name in enumerate(columns)
    )
    return rank_counts.groupBy(group_col, "property").agg(
        *map(expr, (*value_exprs, *rank_exprs))
    )
