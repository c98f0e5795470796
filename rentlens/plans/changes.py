"""Change detection: the minimal set of records needed to sync topics to a target state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, when

from rentlens.functions.wire import bits_to_finite_double, bytes_to_long
from rentlens.plans.topic_log import filter_keyed_records
from rentlens.plans.topics import encoded_value


def get_changed_records(
    target: DataFrame, log: DataFrame, topics: Sequence[str], tolerance: float = 0
) -> DataFrame:
    """Return the typed change records, each with an `action`, that sync `topics` to `target`.

    `target` must have at most one record per topic and property. A published numeric value is left
    unchanged if its error relative to the target value is less than `tolerance`.
    """
    published = (
        filter_keyed_records(log, topics)
        .groupBy("topic", "property")
        .agg(max_by("payload", "log_offset").alias("published"))
    )
    changes = (
        target.withColumn("wanted", encoded_value())
        .join(published, ["topic", "property"], "full")
        .where("wanted IS DISTINCT FROM published")
    )
    if tolerance:
        error = F.abs(bits_to_finite_double(col("_bits")) - col("num_value"))
        is_close = (error < tolerance * F.abs("num_value")).eqNullSafe(True)
        changes = changes.withColumn("_bits", bytes_to_long(col("published"))).where(
            ~is_close
        )
    action = when(isnull("published"), "insert").when(isnull("wanted"), "delete")
    with_action = changes.withColumn("action", action.otherwise("update"))
    return with_action.select("topic", "property", "action", "text_value", "num_value")
