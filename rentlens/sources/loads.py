"""Split a stored log into loads to backfill a table that is normally loaded incrementally."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx


def split_into_loads(
    df: DataFrame, offset_col: str, num_loads: int
) -> dict[str, DataFrame]:
    """Split `df` into up to `num_loads` similarly sized loads by ascending, non-null `offset_col`.

    Each load name includes its offset range and the total row count, so that a restart can skip
    loads it has already applied and a log that has grown is not mistaken for the old one.
    """
    quantiles = [i / num_loads for i in range(1, num_loads + 1)]
    row_count, min_offset, max_offset, splits = df.agg(
        count("*"),
        F.min(offset_col),
        F.max(offset_col),
        percentile_approx(offset_col, quantiles),
    ).first()
    if not row_count:
        return {"empty": df}
    bounds = sorted(
        {
            min_offset - 1,
            max_offset,
            *(split for split in splits if min_offset <= split < max_offset),
        }
    )
    return {
        f"{prev_end + 1}..{end}_of_{row_count}": df.where(
            col(offset_col).between(prev_end + 1, end)
        )
        for prev_end, end in pairwise(bounds)
    }
