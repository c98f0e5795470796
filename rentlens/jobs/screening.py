"""Filter out duplicate reviews and bursts of extreme ratings before scoring."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from rentlens.functions.utc import micros
from rentlens.operators.joins import lookup_join, bitmap_prefilter
from rentlens.operators.ordered import ordered
from rentlens.parallel import run_in_parallel
from rentlens.plans.review import HIGHEST_RATING, LOWEST_RATING
from rentlens.sinks.tables import Table
from rentlens.workspace import materialize

NEARBY = timedelta(days=14)
BACKGROUND = timedelta(days=90)
MIN_BURST_SIZE = 3


def screen_reviews(reviews: DataFrame, base_path: str) -> DataFrame:
    """Write valid reviews to `kept` and the rest, with verdicts, to `quarantine` under `base_path`.

    Return the result of `classify_reviews`. Valid reviews are written unchanged, so their table
    can replace `review` in any job.
    """
    spark = reviews.sparkSession
    classified = materialize(classify_reviews(reviews))
    rejects = materialize(
        classified.where("verdict != 'kept'").selectExpr("review_id AS id", "verdict")
    )
    valid_reviews = reviews.join(rejects, "id", "left_anti")
    reject_candidates = bitmap_prefilter(reviews, rejects, ["id"])
    run_in_parallel(
        spark,
        lambda: Table(spark, f"{base_path}/kept").replace(valid_reviews),
        lambda: Table(spark, f"{base_path}/quarantine").replace(
            reject_candidates.join(rejects, "id")
        ),
    )
    return classified


def classify_reviews(reviews: DataFrame) -> DataFrame:
    """Assign each review a `verdict`: ``copy``, ``burst`` or ``kept``.

    A copy duplicates its `original` (the lowest matching id) in all fields but id and ingestion
    time. For any other review with the lowest or highest rating, `nearby` and `background` count
    those with the same property and rating within 14 and 90 days respectively. The review is part
    of a burst if `nearby` is at least three and more than half of `background`.
    """
    flagged = _with_original_ids(reviews)
    extreme_reviews = flagged.where(
        isnull("original") & flagged.rating.isin(LOWEST_RATING, HIGHEST_RATING)
    )
    with_counts = flagged.join(
        _count_reviews_in_windows(extreme_reviews.drop("original").dropna()),
        "id",
        "left",
    )
    is_burst = expr(f"nearby >= {MIN_BURST_SIZE} AND 2 * nearby > background")
    verdict = (
        when(isnotnull("original"), "copy").when(is_burst, "burst").otherwise("kept")
    )
    return with_counts.withColumn("verdict", verdict).selectExpr(
        "id AS review_id", "property", "verdict", "original", "nearby", "background"
    )


def _with_original_ids(reviews: DataFrame) -> DataFrame:
    """Tag each duplicate review with the id of its original.

    Texts are compared by SHA-256 to avoid shuffling them. The struct key makes the join null-safe.
    """
    posted_micros = unix_micros("posted_at").alias("posted")
    content_hash = unhex(sha2("content", 256)).alias("text")
    dedup_key = struct(
        "property", "reviewer", posted_micros, "rating", content_hash
    ).alias("substance")
    keyed = materialize(reviews.select("id", dedup_key))
    groups = keyed.groupBy("substance").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    joined = lookup_join(
        keyed, materialize(groups.where("size > 1")), "substance", "left"
    )
    review_columns = "substance.property", "substance.rating", "substance.posted"
    return materialize(
        joined.selectExpr("id", *review_columns, "nullif(first, id) AS original")
    )


def _count_reviews_in_windows(reviews: DataFrame) -> DataFrame:
    """Count reviews per window as the difference of two running counts, avoiding a self-join.

    Each review emits a timeline row for itself (`side` 0) and for each bound of its two windows.
    """
    window_radii = {"nearby": micros(NEARBY), "background": micros(BACKGROUND)}
    bounds_sql = ", ".join(
        f"{side}, {radius}L" for radius in window_radii.values() for side in (-1, 1)
    )
    markers = reviews.selectExpr("*", f"stack(5, 0, 0L, {bounds_sql}) AS (side, reach)")
    shifted_markers = markers.withColumn(
        "posted", expr("decimal(0) + posted + side * reach")
    )
    timeline = ordered(
        shifted_markers, ["property", "rating"], ["posted", "side", "id"]
    )
    running_counts = timeline.with_sums((col("side") == 0).cast("long"), "passed").rows
    count_exprs = (
        f"sum(if(reach = {radius}, side * passed, 0)) AS {name}"
        for name, radius in window_radii.items()
    )
    return running_counts.groupBy("id").agg(*map(expr, count_exprs))
