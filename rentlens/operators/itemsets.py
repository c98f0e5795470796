"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so a few percent of baskets sharing thirty items would make it
enumerate a billion subsets. This module grows itemsets one item at a time and stops at the limit.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from rentlens.operators.joins import lookup_join
from rentlens.operators.partitions import repartition_small_scan
from rentlens.workspace import materialize


def find_frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the sorted `items` and `baskets` count of frequent itemsets of size 2 to `max_size`.

    `df` must be deduplicated and materialized. Each intermediate row is a basket projection: a
    frequent `prefix`, the suffix (`rest`) that may extend it, and the number of baskets (`weight`)
    sharing both. Baskets keep only frequent items, sorted by ascending support to keep the
    suffixes short.
    """
    item_counts = df.groupBy(item_col).agg(count("*").alias("baskets"))
    frequent_items = lookup_join(
        df, materialize(item_counts.where(col("baskets") >= min_baskets)), item_col
    )
    items_by_support = sort_array(collect_list(struct("baskets", item_col)))[item_col]
    baskets = frequent_items.groupBy(basket_col).agg(items_by_support.alias("rest"))
    projections = baskets.select(
        F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("weight")
    )

    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        projections = _extend_prefixes(projections)
        itemsets = materialize(
            projections.select("prefix", "weight", explode("rest").alias("last"))
            .groupBy("prefix", "last")
            .agg(F.sum("weight").alias("baskets"))
            .where(col("baskets") >= min_baskets)
        )
        itemsets_by_size.append(itemsets)
        if len(itemsets_by_size) == max_size - 1 or itemsets.isEmpty():
            break
        projections = _prune_infrequent_items(projections, itemsets)
    items = sort_array(array_append("prefix", col("last")))
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        items.alias("items"), "baskets"
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Merge duplicate projections, then extend each prefix with each non-final suffix item."""
    grouped = projections.where("size(rest) > 1").groupBy("prefix", "rest")
    merged = repartition_small_scan(
        materialize(grouped.agg(F.sum("weight").alias("weight"))), "prefix", "rest"
    )
    next_items = posexplode(expr("slice(rest, 1, size(rest) - 1)")).alias(
        "index", "head"
    )
    return merged.select("*", next_items).selectExpr(
        "array_append(prefix, head) AS prefix",
        "slice(rest, index + 2, size(rest)) AS rest",
        "weight",
    )


def _prune_infrequent_items(projections: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Drop suffix items that do not form a frequent itemset with their prefix."""
    extensions = itemsets.groupBy("prefix").agg(collect_list("last").alias("allowed"))
    joined = lookup_join(
        projections, materialize(extensions.where("size(allowed) > 1")), "prefix"
    )
    return joined.select(
        "prefix", array_intersect("rest", "allowed").alias("rest"), "weight"
    )
