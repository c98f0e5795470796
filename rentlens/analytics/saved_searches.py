"""Batch evaluation of saved searches by ZIP and price range.

A popular search matches a large share of all properties, so searches are never joined directly to
properties. Instead, both are mapped to a range tree over prices: properties are pre-aggregated by
ZIP and node, and each search looks up the few nodes that cover its price range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from rentlens.operators.joins import lookup_join
from rentlens.operators.partitions import repartition_small_scan
from rentlens.operators.range_tree import RangeTree
from rentlens.operators.top import top_per_group
from rentlens.plans.topic_log import get_current_values, unpivot_values
from rentlens.plans.topics import SCORE_TOPICS
from rentlens.workspace import materialize

# Sentinel `place` for searches with no ZIP filter. It is outside the 32-bit range of real ZIPs.
_ANY_ZIP = 1 << 32


def count_matches(log: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the count, minimum price and mean price of the properties matching each search."""
    tree = _build_price_tree(searches)
    price_index = _build_price_index(
        get_current_values(log, "zip", "minprice"), tree
    ).selectExpr(
        "place", "step", "1 AS matches", "minprice AS cheapest", "minprice AS total"
    )
    agg_exprs = [F.sum("matches").alias("matches"), F.sum("total").alias("total")]
    agg_exprs.append(F.min("cheapest").alias("cheapest"))
    bucket_stats = price_index.groupBy("place", "step").agg(*agg_exprs)
    node_stats = (
        tree.at_point(bucket_stats, col("step"))
        .groupBy("place", "node")
        .agg(*agg_exprs)
    )
    matched_nodes = lookup_join(
        _explode_budget_nodes(searches, tree),
        materialize(node_stats),
        ["place", "node"],
    )
    return searches.join(
        matched_nodes.groupBy("id").agg(*agg_exprs), "id", "left"
    ).selectExpr(
        "id AS search_id",
        "coalesce(matches, 0) AS matches",
        "cheapest",
        "total / matches AS avg_price",
    )


def get_top_matches(log: DataFrame, searches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` matching properties for each search, ranked by its `sort_by` score.

    `min_score` applies to the same score, so it can be checked after taking each node's top N.
    """
    searches = searches.withColumnRenamed("sort_by", "topic")
    searches = searches.where(col("topic").isin(*SCORE_TOPICS))
    tree = _build_price_tree(searches)
    sort_order = [desc("score"), "property"]
    price_index = _build_price_index(
        unpivot_values(get_current_values(log, "zip", "minprice", *SCORE_TOPICS)), tree
    )
    top_per_bucket = top_per_group(
        price_index, ["topic", "place", "step"], sort_order, limit
    )
    node_keys = ["topic", "place", "node"]
    match_cols = ["property", "score", "minprice"]
    budget_nodes = _explode_budget_nodes(
        repartition_small_scan(searches, "id"), tree, "topic", "min_score"
    )
    # Searches share a few common price ranges, so only a small fraction of the nodes is queried.
    queried_nodes = budget_nodes.select(*node_keys).distinct()
    node_matches = tree.at_point(top_per_bucket, col("step")).join(
        queried_nodes, node_keys, "left_semi"
    )
    top_per_node = (
        top_per_group(
            node_matches.select(*node_keys, *match_cols), node_keys, sort_order, limit
        )
        .groupBy(*node_keys)
        .agg(collect_list(struct(*match_cols)).alias("best"))
    )
    candidates = (
        lookup_join(budget_nodes, materialize(top_per_node), node_keys)
        .selectExpr("id AS search_id", "min_score", "inline(best)")
        .where("min_score IS NULL OR score >= min_score")
    )
    top_matches = top_per_group(candidates, ["search_id"], sort_order, limit)
    return top_matches.select("search_id", "position", *match_cols)


def compute_demand(log: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the searches that match each priced property, and how many of them specify its ZIP."""
    tree = _build_price_tree(searches)
    node_counts = materialize(
        _explode_budget_nodes(searches, tree).groupBy("place", "node").count()
    )
    price_index = materialize(
        _build_price_index(get_current_values(log, "zip", "minprice"), tree)
    )
    bucket_nodes = tree.at_point(
        price_index.select("place", "step").distinct(), col("step")
    )
    by_bucket = lookup_join(bucket_nodes, node_counts, ["place", "node"]).groupBy(
        "place", "step"
    )
    bucket_counts = materialize(by_bucket.agg(F.sum("count").alias("count")))
    return (
        lookup_join(price_index, bucket_counts, ["place", "step"], "left")
        .fillna(0, ["count"])
        .groupBy("property", "minprice")
        .agg(
            F.sum("count").alias("searches"),
            expr(f"sum(if(place = {_ANY_ZIP}, 0, count)) AS zip_searches"),
        )
    )


def _price_bucket(price: Column) -> Column:
    """Map integer prices (valid search bounds) to even buckets, and those between to odd ones."""
    return floor(price) + ceil(price)


def _build_price_tree(searches: DataFrame) -> RangeTree:
    """Build a range tree ending just past the largest search bound; higher prices share a leaf."""
    max_bound = searches.agg(F.max(greatest("min_price", "max_price", lit(0)))).first()[
        0
    ]
    return RangeTree(2 * (max_bound or 0) + 1)


def _build_price_index(properties: DataFrame, tree: RangeTree) -> DataFrame:
    """Index priced properties by price bucket (`step`), under both their ZIP and `_ANY_ZIP`."""
    parsed_zip = col("zip").try_cast("int")
    valid_zip = when(parsed_zip.cast("string") == col("zip"), parsed_zip)
    bucket = _price_bucket(least("minprice", lit(tree.last_leaf / 2)))
    priced = properties.where("minprice > 0").withColumn("step", bucket)
    exploded = priced.withColumn("place", explode(array(valid_zip, lit(_ANY_ZIP))))
    return exploded.where("place IS NOT NULL").drop("zip")


def _explode_budget_nodes(
    searches: DataFrame, tree: RangeTree, *extra_cols: str
) -> DataFrame:
    """Explode each search into one row per ZIP (`place`) and `node` covering its price range."""
    any_zip = array(lit(_ANY_ZIP))
    zips = when(size("zips") > 0, array_distinct("zips")).otherwise(any_zip)
    min_bucket = coalesce(_price_bucket(col("min_price")), lit(0))
    max_bucket = coalesce(_price_bucket(col("max_price")), lit(tree.last_leaf))
    nodes = tree.over_range(searches, min_bucket, max_bucket)
    return nodes.select("id", *extra_cols, "node", explode(zips).alias("place"))
