"""Row replication driven by a count column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

COPIES_PER_RUN = 10_000


def repeated(
    df: DataFrame, keys: Sequence[str], count_col: str, chunk_size: int = COPIES_PER_RUN
) -> DataFrame:
    """Replicate each row `count_col` times. Counts must be positive and `keys` must be unique.

    Large counts are split into chunks of at most `chunk_size`, which are distributed across tasks.
    """
    chunks = df.withColumn(
        count_col, expr(f"explode(sequence({count_col}, 1, -{chunk_size}))")
    )
    copy_index = expr(f"explode(sequence(1, least({count_col}, {chunk_size})))")
    return (
        chunks.repartition(*keys, count_col)
        .withColumn(count_col, copy_index)
        .drop(count_col)
    )
