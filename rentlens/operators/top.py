"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from rentlens.operators.partitions import salt, get_shuffle_partitions


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group by `order`, with a 1-based `position`.

    Avoids sending a whole group to one task. Spark applies small limits in each task before the
    shuffle; limits too large for that optimization are first applied to salted subgroups.
    """
    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn(
            "_salt", salt(df, lit(get_shuffle_partitions(df.sparkSession)))
        )
        df = _top_n_by_window(salted, [*keys, "_salt"], order, limit).drop(
            "position", "_salt"
        )
    return _top_n_by_window(df, keys, order, limit)


def _top_n_by_window(
    df: DataFrame, keys: Sequence, order: Sequence, limit: int
) -> DataFrame:
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= limit)
