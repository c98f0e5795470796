"""Backtest published scores against subsequent resident ratings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, expr, isnotnull, max_by

from rentlens.operators.joins import lookup_join
from rentlens.operators.ordered import ordered
from rentlens.plans.review import valid_rating
from rentlens.plans.topic_log import filter_keyed_records, with_decoded_values
from rentlens.plans.topics import SCORE_TOPICS
from rentlens.workspace import materialize, materialize_counted


def backtest(
    log: DataFrame, properties: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare the latest scores before `cutoff` with mean ratings since, per score topic and ZIP.

    `pairs` counts property pairs with different ratings. A pair is `concordant` if the
    higher-rated property had the higher score, and `tied` if the scores were equal. A
    `concordance` of 1 is a perfect prediction, and 0.5 is no better than chance.
    """
    published = with_decoded_values(
        filter_keyed_records(log, SCORE_TOPICS).where(col("sent_at") < cutoff)
    )
    latest_score = max_by("num_value", "log_offset").alias("score")
    scores = (
        published.groupBy("topic", "property")
        .agg(latest_score)
        .where(isnotnull("score"))
    )
    holdout_by_property = reviews.where(col("posted_at") >= cutoff).groupBy("property")
    mean_ratings = holdout_by_property.agg(avg(valid_rating()).alias("outcome"))
    zips = properties.selectExpr("id AS property", "zip")
    outcomes = materialize(mean_ratings.join(zips, "property").dropna())
    distinct_outcomes = ordered(outcomes.select("outcome").distinct(), [], ["outcome"])
    ranks, max_rank = materialize_counted(distinct_outcomes.with_position("rank").rows)
    ranked = scores.join(lookup_join(outcomes, ranks, "outcome"), "property")
    counts = _count_ranked_pairs(ranked, max(max_rank.bit_length(), 1))
    return counts.selectExpr(
        "*", "try_divide(concordant + tied / 2, pairs) AS concordance"
    )


def _count_ranked_pairs(ranked: DataFrame, num_bits: int) -> DataFrame:
    """Count comparable, concordant and tied pairs without a self-join.

    Two distinct ranks share a binary prefix, followed by a 1 in the higher and a 0 in the lower.
    For each bit and prefix, a running count of the lower ranks ordered by score therefore covers
    every pair that first differs at that bit.
    """
    exploded = ranked.selectExpr("*", f"explode(sequence(0, {num_bits - 1})) AS bit")
    keys = ["topic", "zip", "bit", "prefix"]
    is_higher = expr("getbit(rank, bit) = 1")
    grouped = exploded.withColumn("prefix", expr("shiftright(rank, bit + 1)")).groupBy(
        *keys, "score"
    )
    counts = grouped.agg(
        count_if(is_higher).alias("higher"), count_if(~is_higher).alias("lower")
    )
    cumulative = (
        ordered(counts, keys, ["score"])
        .with_sums(col("lower"), "below", "all_lower")
        .rows
    )
    agg_exprs = (
        "sum(if(bit = 0, higher + lower, 0)) AS properties",
        "sum(higher * all_lower) AS pairs",
        "sum(higher * below) AS concordant",
        "sum(higher * lower) AS tied",
    )
    return cumulative.groupBy("topic", "zip").agg(*map(expr, agg_exprs))
