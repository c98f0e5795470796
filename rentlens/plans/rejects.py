"""A common record format for rejected input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit


def build_rejects(
    df: DataFrame, source: str, raw_col: str, reason: Column
) -> DataFrame:
    """Return rows with a non-null `reason` as (`source`, `property`, `raw`, `reason`) records."""
    # Explode blocks predicate pushdown, which would run this expensive check before the cheap
    # join with the scope.
    with_reason = df.withColumn("reason", explode(array(reason)))
    return with_reason.where(isnotnull("reason")).select(
        lit(source).alias("source"),
        "property",
        col(raw_col).cast("string").alias("raw"),
        "reason",
    )


def get_null_score_rejects(scores: DataFrame, source: str, score_col: str) -> DataFrame:
    """Return reject records for properties whose rows in `source` produce a null score."""
    return build_rejects(
        scores.where(isnull(score_col)), source, score_col, lit("null_score")
    )
