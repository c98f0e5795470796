"""Set similarity join: MinHash LSH candidate generation followed by exact verification.

Sets are never collected into a single row. Signatures are computed by aggregation and
intersections by joins, so the same code path handles sets of any size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from rentlens.operators.cooccurrence import generate_item_pairs
from rentlens.operators.joins import lookup_join, semi_join
from rentlens.operators.partitions import repartition_small_scan, compute_num_tasks
from rentlens.parallel import run_in_parallel
from rentlens.workspace import (
    materialize,
    materialize_counted,
    short_lived_shuffles,
    stored_result,
)

# Use the widest band in which two sets at the threshold still collide with this probability.
_BAND_HIT_RATE = 0.15
# Bounds task memory: computing a signature keeps a few hundred running minima per set.
_SETS_PER_TASK = 50_000
# Identify equal sets by their size and two XORs of item hashes; collisions are negligible.
_FINGERPRINT_AGGREGATES = {
    "size": "count(*)",
    "high": "bit_xor(xxhash64(-1, item))",
    "low": "bit_xor(xxhash64(-2, item))",
}


def find_similar_sets(
    rows: DataFrame, threshold: Fraction, min_size: int = 1, recall: float = 0.99
) -> DataFrame:
    """Find pairs `a` < `b` with Jaccard `similarity` >= `threshold`, and their `shared` count.

    `rows` must be materialized, distinct (`id`, `item`) pairs. Sets smaller than `min_size` are
    ignored. There are no false positives. A pair exactly at the threshold is found with
    probability `recall`, and more similar pairs with higher probability. Identical sets are always
    found: they are deduplicated before the search to avoid bucket skew, and expanded afterwards.
    """
    fingerprint = (
        F.expr(expr).alias(name) for name, expr in _FINGERPRINT_AGGREGATES.items()
    )
    with short_lived_shuffles(rows.sparkSession):
        eligible_sets = (
            rows.groupBy("id").agg(*fingerprint).where(col("size") >= min_size)
        )
        sets, num_sets = materialize_counted(eligible_sets)
        shapes = materialize(
            sets.groupBy(*_FINGERPRINT_AGGREGATES).agg(
                F.min("id").alias("shape"), count("*").alias("copies")
            )
        )

        def find_near_duplicates() -> DataFrame:
            tasks = compute_num_tasks(rows.sparkSession, num_sets, _SETS_PER_TASK)
            pairs = _find_candidate_pairs(rows, shapes, threshold, recall, tasks)
            return materialize(_verify_candidate_pairs(pairs, rows, threshold))

        (duplicates, identical), similar = run_in_parallel(
            sets.sparkSession,
            lambda: _find_duplicate_sets(sets, shapes),
            find_near_duplicates,
        )
    for side in ("a", "b"):
        similar = lookup_join(
            similar, duplicates.selectExpr(f"shape AS {side}", "id"), side, "left"
        )
        similar = similar.withColumn(side, coalesce("id", side)).drop("id")
    pair_exprs = "least(a, b) AS a", "greatest(a, b) AS b"
    return identical.unionByName(
        similar.selectExpr(*pair_exprs, "shared", "similarity")
    )


def choose_lsh_params(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of bands and hashes per band needed to reach `recall` at `threshold`."""
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    band_size = max(1, math.floor(math.log(_BAND_HIT_RATE) / math.log(threshold)))
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - threshold**band_size)),
        band_size,
    )


def _find_duplicate_sets(
    sets: DataFrame, shapes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical ID (`shape`) of each duplicated set, and all pairs of identical sets."""
    matched = lookup_join(
        sets, shapes.where("copies > 1"), list(_FINGERPRINT_AGGREGATES)
    )
    duplicates = materialize(matched.selectExpr("shape", "size AS shared", "id"))
    pairs = generate_item_pairs(duplicates, ["shape", "shared"], "id")
    return duplicates, pairs.selectExpr("a", "b", "shared", "1D AS similarity")


@stored_result
def _find_candidate_pairs(
    rows: DataFrame, shapes: DataFrame, threshold: Fraction, recall: float, tasks: int
) -> DataFrame:
    """Find pairs of distinct sets that share an LSH bucket and pass a 64-bit bitmap filter.

    Each item sets one bit of the bitmap (`outline`), so the Hamming distance between two bitmaps
    is a lower bound on the size of the sets' symmetric difference. The filter has no false
    negatives and prunes most non-matching pairs before the shuffle.
    """
    bands, band_size = choose_lsh_params(float(threshold), recall)
    minhashes = [f"min(xxhash64({seed}, item))" for seed in range(bands * band_size)]
    keys = ", ".join(
        f"xxhash64({', '.join(minhashes[band::bands])})" for band in range(bands)
    )
    entry = "struct(shape, count(*) AS size, bit_or(shiftleft(1L, hash(item))) AS outline) AS entry"
    # Repartition by set first, or every task with one of its items would shuffle a full signature.
    items = (
        rows.repartition(tasks, "id").withColumnRenamed("id", "shape").groupBy("shape")
    )
    signatures = items.agg(F.expr(entry), F.expr(f"array({keys}) AS keys"))
    deduped = materialize(signatures.join(shapes, "shape", "left_semi"))
    buckets = repartition_small_scan(deduped, "entry").select(
        "entry", explode("keys").alias("bucket")
    )
    # Most buckets contain a single set, and counting them is much cheaper than collecting them.
    collisions = materialize(
        buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    entries = materialize(semi_join(buckets, collisions))
    max_ratio = (1 - threshold) / (1 + threshold)
    distance = F.expr("bit_count(a.outline ^ b.outline)")
    total_size = F.expr("a.size + b.size")
    pairs = generate_item_pairs(entries, ["bucket"], "entry")
    candidates = pairs.where(
        distance * max_ratio.denominator <= total_size * max_ratio.numerator
    )
    pair_exprs = "a.shape AS a", "b.shape AS b", "a.size + b.size AS sizes"
    return candidates.selectExpr(*pair_exprs).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, rows: DataFrame, threshold: Fraction
) -> DataFrame:
    left_items = lookup_join(rows.selectExpr("id AS a", "item"), pairs, "a")
    shared_items = left_items.join(
        rows.selectExpr("id AS b", "item"), ["b", "item"], "left_semi"
    )
    counts = shared_items.groupBy(*pairs.columns).agg(count("*").alias("shared"))
    overlap = col("shared")
    union_size = F.expr("sizes - shared")
    similar = counts.where(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return similar.select("a", "b", overlap, (overlap / union_size).alias("similarity"))
