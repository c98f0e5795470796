"""Item co-occurrence within groups, for jobs that output item pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from rentlens.operators.joins import lookup_join
from rentlens.operators.partitions import get_shuffle_partitions, repartition_small_scan
from rentlens.workspace import materialize

ITEMS_PER_BLOCK = 512
_MARK_BITS = 31


def generate_item_pairs(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the `keys` and every item pair `a` < `b` of each group.

    `df` must be deduplicated and is scanned twice. Callers should first filter out items that
    cannot appear in their result. Each group is hashed into blocks of bounded size, and no task
    handles more than two blocks at a time. Pairs are generated in the stage that consumes them,
    so a downstream aggregation combines them map-side before the shuffle.
    """
    num_blocks = ceil(count("*") / items_per_block).alias("_blocks")
    large_groups = materialize(df.groupBy(*keys).agg(num_blocks).where("_blocks > 1"))
    with_block_counts = lookup_join(
        df.select(*keys, item_col), large_groups, keys, "left"
    ).fillna({"_blocks": 1})
    block_id = pmod(xxhash64(item_col), col("_blocks")).alias("_block")
    blocks = materialize(
        with_block_counts.groupBy(*keys, "_blocks", block_id)
        .agg(sort_array(collect_list(item_col)).alias("_items"))
        .where("_blocks > 1 OR size(_items) > 1")
    )
    intra_block_pairs = _pairs_within_blocks(
        repartition_small_scan(blocks, *keys, "_block"), keys
    )
    return (
        intra_block_pairs
        if large_groups.isEmpty()
        else intra_block_pairs.unionByName(_pairs_across_blocks(blocks, keys))
    )


def find_frequent_pairs(
    df: DataFrame,
    group_col: str,
    item_col: str,
    min_groups: int,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find item pairs `a` < `b` whose co-occurrence count, `together`, is at least `min_groups`.

    `df` must be deduplicated and materialized; `groups_a` and `groups_b` count each item's groups.
    Pair generation skips up to `min_groups - 1` of the largest hot groups, since these alone cannot
    make a pair frequent. Membership in them is instead tracked in a per-item bitmask, one bit per
    group, and added to the counts of the pairs generated from the remaining groups.
    """
    large_groups = df.groupBy(group_col).count().where(col("count") > items_per_block)
    hot_groups = large_groups.orderBy(desc("count"), group_col).take(
        min(min_groups - 1, _MARK_BITS)
    )
    group_masks = (
        when(col(group_col) == row[group_col], 1 << bit)
        for bit, row in enumerate(hot_groups)
    )
    with_masks = df.withColumn("_mark", coalesce(*group_masks, lit(0)))
    item_stats = with_masks.groupBy(item_col).agg(
        count("*").alias("groups"), bit_or("_mark")
    )
    frequent_items = materialize(
        item_stats.where(col("groups") >= min_groups).toDF(item_col, "groups", "marks")
    )

    candidate_rows = lookup_join(
        with_masks.where("_mark = 0"),
        frequent_items.select(item_col),
        item_col,
        "left_semi",
    )
    pair_counts = (
        generate_item_pairs(candidate_rows, [group_col], item_col, items_per_block)
        .groupBy("a", "b")
        .count()
    )
    pairs = materialize(pair_counts.where(col("count") >= min_groups - len(hot_groups)))
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, frequent_items.toDF(side, f"groups_{side}", f"marks_{side}"), side
        )
    support_expr = "count + bit_count(marks_a & marks_b) AS together"
    with_support = pairs.selectExpr("a", "b", support_expr, "groups_a", "groups_b")
    return with_support.where(col("together") >= min_groups)


def _pairs_within_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    exploded = blocks.select(*keys, "_items", posexplode("_items").alias("_index", "a"))
    remaining_items = expr("slice(_items, _index + 2, size(_items))")
    return exploded.select(*keys, "a", explode(remaining_items).alias("b"))


def _pairs_across_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    other_block_id = explode(expr("sequence(0, _blocks - 1)"))
    replicated = blocks.where("_blocks > 1").withColumn("_other", other_block_id)
    join_keys = [*keys, "_i", "_j"]
    # A block pair is small but explodes into many rows, so its partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(blocks.sparkSession)

    def build_join_side(low_col: str, high_col: str, items_alias: str) -> DataFrame:
        side_df = replicated.where(f"{low_col} < {high_col}").select(
            *keys, low_col, high_col, "_items"
        )
        return side_df.toDF(*join_keys, items_alias).repartition(
            num_partitions, *join_keys
        )

    block_pairs = build_join_side("_block", "_other", "_left").join(
        build_join_side("_other", "_block", "_right"), join_keys
    )
    pairs = block_pairs.withColumn("_left", explode("_left")).withColumn(
        "_right", explode("_right")
    )
    return pairs.selectExpr(
        *keys, "least(_left, _right) AS a", "greatest(_left, _right) AS b"
    )
