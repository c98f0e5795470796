"""Joins that tolerate key skew on the large side.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle and
the next step does not reuse its partitioning. These joins do not rely on it: they broadcast the
lookup table if its measured size is small enough, and otherwise salt the hot keys.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from rentlens.operators.partitions import salt, get_shuffle_partitions
from rentlens.workspace import materialize

_WORD_BYTES = 8
# Safety factor for rows being larger in memory than in compressed files.
_MAX_COMPRESSION_RATIO = 8
# Hot keys are salted so that no split exceeds a quarter of an average partition.
_SPLITS_PER_PARTITION = 4
# Keys are counted per hash bucket; use enough buckets that few cold keys collide with a hot key.
_BUCKETS_PER_SPLIT = 32
# Maximum size of a bitmap filter, in 64-bit words.
BITMAP_FILTER_WORDS = 1 << 21

_log = logging.getLogger(__name__)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within the broadcast threshold.

    Measuring the size triggers a scan, unless the files are so far below the threshold that
    Spark would broadcast them automatically.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimated_bytes)) * _MAX_COMPRESSION_RATIO <= threshold:
        return True
    row_bytes = _payload_bytes(struct(*df.columns), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


class LookupJoin:
    """A join of `facts` to similarly sized lookup tables, planned once and reusable.

    `lookup` may be scanned to measure its size, so it should be a source or a materialized table.
    """

    def __init__(self, facts: DataFrame, lookup: DataFrame, on: str | Sequence[str]):
        self._facts = facts
        self._on = [on] if isinstance(on, str) else list(on)
        self._shares = _SPLITS_PER_PARTITION * get_shuffle_partitions(
            facts.sparkSession
        )
        self._hot_buckets = None if fits_broadcast(lookup) else self._find_hot_buckets()

    def to(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to `lookup`; `how` is inner, left, left_semi or left_anti."""
        if self._hot_buckets is None:
            return self._facts.join(broadcast(lookup), self._on, how)
        num_salts = coalesce("_pieces", lit(1))
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted_facts = self._salted(self._facts, salt(self._facts, num_salts))
        return salted_facts.join(
            self._salted(lookup, all_salts), [*self._on, "_salt"], how
        ).drop("_salt")

    def _bucket(self) -> Column:
        """Hash the join key to a bucket that matches on both sides, even if type widths differ."""
        fact_types = dict(self._facts.dtypes)
        key_hash = xxhash64(
            *(col(name).try_cast(fact_types[name]) for name in self._on)
        )
        return pmod(key_hash, lit(_BUCKETS_PER_SPLIT * self._shares)).alias("_bucket")

    def _find_hot_buckets(self) -> DataFrame:
        """Find buckets holding over `1 / _shares` of the facts; there are fewer than `_shares`."""
        _log.info(
            "salting a join on %s: its table is too large to broadcast",
            ", ".join(self._on),
        )
        bucket_counts = self._facts.groupBy(self._bucket()).count()
        # This unpartitioned window is bounded by the number of buckets, not the data size.
        num_salts = ceil(
            col("count") * self._shares / F.sum("count").over(Window.partitionBy())
        )
        return materialize(
            bucket_counts.select("_bucket", num_salts.alias("_pieces")).where(
                "_pieces > 1"
            )
        )

    def _salted(self, df: DataFrame, salt_expr: Column) -> DataFrame:
        bucketed = df.select("*", self._bucket())
        with_salt_counts = bucketed.join(
            broadcast(self._hot_buckets), "_bucket", "left"
        )
        return with_salt_counts.select(*df.columns, salt_expr.alias("_salt"))


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts`, which may have hot keys, to a source or materialized `lookup` table."""
    return LookupJoin(facts, lookup, on).to(lookup, how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys_df`, shuffling few non-matching rows.

    Intended for selective joins. `keys_df` must be deduplicated and materialized.
    """
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return lookup_join(
        bitmap_prefilter(df, keys_df, keys_df.columns),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def bitmap_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    words: int = BITMAP_FILTER_WORDS,
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df`, so that a later join need not shuffle them.

    Key types must match on both sides. The keys are hashed into a bitmap that is broadcast as at
    most `words` (index, bits) rows. There are no false negatives; more keys only raise the false
    positive rate.
    """
    return split_by_bitmap_filter(df, keys_df, on, words)[0]


def split_by_bitmap_filter(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    words: int = BITMAP_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that pass `bitmap_prefilter` and rows that cannot match `keys_df`."""
    bit_index = pmod(xxhash64(*on), lit(64 * words))
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return tuple(
        df.join(broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti")
    )


def _payload_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes a value occupies in a row beyond its fixed-width slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            lit(_WORD_BYTES),
            lambda acc, element: acc
            + _WORD_BYTES
            + _payload_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        non_numeric_fields = [
            field for field in data_type if not isinstance(field.dataType, NumericType)
        ]
        size = sum(
            (
                _payload_bytes(value[field.name], field.dataType)
                for field in non_numeric_fields
            ),
            lit(_WORD_BYTES * (len(data_type) + 1)),
        )
    else:
        return lit(0)
    return coalesce(size, lit(0))
