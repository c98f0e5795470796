"""Data quality checks on scraped sources: rule violations, missing inputs, duplicate listings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    unhex,
    when,
)

from rentlens.functions.ranges import NO_PRICE, is_priced, strict_range
from rentlens.functions.text import has_sentence, normalised
from rentlens.operators.components import connected_components, build_shared_key_edges
from rentlens.operators.joins import lookup_join
from rentlens.plans.review import valid_rating
from rentlens.sources.schemas import SCRAPED_TABLES
from rentlens.sources.tables import Sources, open_tables
from rentlens.workspace import materialize

SCHOOL_RATING_RANGE = (1, 10)


def audit_sources(sources: Sources) -> DataFrame:
    """Return the number of `checked` rows and `violations` for each table and rule."""
    tables = open_tables(sources, (*SCRAPED_TABLES, "amenity_catalog"))
    listings = tables["rental_property"]
    schools = tables["school"]
    mentions = tables["property_amenity_map"]
    school_links = tables["property_school"]
    rent = strict_range(col("price_range"))
    # Compare reviews by content hash to avoid shuffling the full text.
    digest = unhex(sha2("content", 256))
    reviews = tables["review"].drop("id", "scraped_at").withColumn("content", digest)
    checks = {
        "rental_property": [
            _count_violations(
                listings,
                null_zip=isnull("zip"),
                unpriced=col("price_range").startswith(NO_PRICE),
                bad_range=rent.isNull(),
                reversed_range=rent["low"] > rent["high"],
            )
        ],
        "property_amenity_map": [
            _count_orphans(
                mentions, "amenity", tables["amenity_catalog"], "unknown_amenity"
            ),
            *_check_child_table(mentions, listings),
        ],
        "expenses": [
            _count_violations(
                tables["expenses"], bad_range=strict_range(col("cost")).isNull()
            ),
            *_check_child_table(tables["expenses"], listings),
        ],
        "review": [
            _count_violations(reviews, bad_rating=valid_rating().isNull()),
            *_check_child_table(reviews, listings),
        ],
        "property_school": [
            _count_orphans(school_links, "school", schools, "unknown_school"),
            *_check_child_table(school_links, listings),
        ],
        "school": [
            _count_violations(
                schools,
                bad_rating=isnull("rating")
                | ~col("rating").between(*SCHOOL_RATING_RANGE),
            )
        ],
    }
    results = (
        check.select(lit(table).alias("table_name"), "*")
        for table, table_checks in checks.items()
        for check in table_checks
    )
    return reduce(DataFrame.unionByName, results).fillna(0)


def compute_input_coverage(sources: Sources) -> DataFrame:
    """Count the properties missing each scoring input, and those with all inputs, per ZIP."""
    tables = open_tables(sources, SCRAPED_TABLES)
    inputs = _get_valid_inputs(tables)
    tagged_dfs = (
        df.select("property", lit(flag).alias("fills")) for flag, df in inputs.items()
    )
    missing_flags = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(col("property").alias("id"))
        .agg(*(expr(f"bool_and(fills != '{flag}') AS {flag}") for flag in inputs))
    )
    price = col("price_range")
    listings = (
        tables["rental_property"]
        .where(isnotnull("zip"))
        .withColumn("no_price", ~is_priced(price) | strict_range(price).isNull())
        .join(missing_flags, "id", "left")
        .fillna(True, list(inputs))
    )
    flag_cols = ("no_amenities", "no_price", "no_fees", "no_reviews", "no_schools")
    return listings.groupBy("zip").agg(
        count("*").alias("properties"),
        *(count_if(flag_col).alias(flag_col) for flag_col in flag_cols),
        count_if(~greatest(*flag_cols)).alias("complete"),
    )


def group_duplicate_listings(properties: DataFrame) -> DataFrame:
    """Group listings into connected components by matching name or address within a ZIP."""
    texts = posexplode(array(normalised(col("name")), normalised(col("address"))))
    match_keys = properties.select("id", "zip", texts.alias("field", "text"))
    match_keys = materialize(match_keys.where("zip IS NOT NULL AND text != ''"))
    components = connected_components(
        build_shared_key_edges(match_keys, "id", ["zip", "field", "text"])
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    memberships = lookup_join(components, materialize(groups), "component")
    return properties.join(memberships, col("id") == col("node"), "left").selectExpr(
        "id AS property",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_valid_inputs(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the valid rows of each scoring input, keyed by its missing-input flag name."""
    schools = tables["school"].selectExpr("id AS school")
    rated_reviews = tables["review"].where(isnotnull("rating"))
    return {
        "no_amenities": tables["property_amenity_map"].where(isnotnull("amenity")),
        "no_fees": tables["expenses"].where(strict_range(col("cost")).isNotNull()),
        "no_reviews": rated_reviews.where(has_sentence(col("content"))),
        "no_schools": lookup_join(
            tables["property_school"].distinct(), schools, "school"
        ),
    }


def _count_violations(
    df: DataFrame, row_weight: Column | int = 1, **rules: Column
) -> DataFrame:
    """Count violations of each rule in one pass, counting each row `row_weight` times."""
    agg_exprs = [
        F.sum(when(condition, row_weight)).alias(rule)
        for rule, condition in rules.items()
    ]
    counts = df.agg(F.sum(lit(row_weight)).alias("checked"), *agg_exprs)
    return counts.unpivot("checked", list(rules), "rule", "violations").select(
        "rule", "checked", "violations"
    )


def _count_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, rule: str
) -> DataFrame:
    """Count rows with no matching parent. Pre-aggregating by key avoids a skewed join."""
    key_counts = df.groupBy(foreign_key).count()
    joined = key_counts.join(
        parent_df.select("id"), col(foreign_key) == col("id"), "left"
    )
    return _count_violations(joined, col("count"), **{rule: isnull("id")})


def _check_child_table(df: DataFrame, listings: DataFrame) -> list[DataFrame]:
    row_counts = df.groupBy(*df.columns).count()
    duplicate_check = row_counts.selectExpr(
        "'repeated' AS rule", "sum(count) AS checked", "sum(count - 1) AS violations"
    )
    return [_count_orphans(df, "property", listings, "orphan"), duplicate_check]
