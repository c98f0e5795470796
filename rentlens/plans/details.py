"""Records for the five listing detail topics: name, address, ZIP, and minimum and maximum price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, when

from rentlens.functions.ranges import loose_range
from rentlens.plans.changes import get_changed_records
from rentlens.plans.rejects import build_rejects
from rentlens.plans.topics import DETAIL_TOPICS, PRICE_TOPICS, to_records


def with_prices(listings: DataFrame) -> DataFrame:
    """Add `minprice` and `maxprice`, both null if the price range cannot be parsed."""
    bounds = inline(array(loose_range(col("price_range"))))
    return listings.select("*", bounds.alias(*PRICE_TOPICS))


def detail_records(listings: DataFrame) -> DataFrame:
    """Build three text records per listing, plus two price records if its range can be parsed."""
    records = to_records(
        with_prices(listings), {topic: col(topic) for topic in DETAIL_TOPICS}
    )
    return records.where(isnotnull("num_value") | ~col("topic").isin(*PRICE_TOPICS))


def build_visit_records(visits: DataFrame) -> DataFrame:
    """Build detail records from crawl visits, with the crawl ID as `origin`.

    A removed listing produces a tombstone for each of the five topics.
    """
    is_listed = ~col("removed")
    values = {topic: when(is_listed, col(topic)) for topic in DETAIL_TOPICS}
    df = with_prices(visits).withColumnRenamed("crawl_id", "origin")
    is_missing_price = (
        is_listed & isnull("num_value") & col("topic").isin(*PRICE_TOPICS)
    )
    return (
        to_records(df, values, "origin", "removed")
        .where(~is_missing_price)
        .drop("removed")
    )


def get_detail_rejects(
    listings: DataFrame, source: str = "rental_property"
) -> DataFrame:
    """Return reject records for listings whose price range is missing or fails lenient parsing."""
    prices = col("price_range")
    reason = when(prices.isNull(), "missing").when(
        loose_range(prices).isNull(), "unreadable"
    )
    return build_rejects(listings, source, "price_range", reason)


def get_changed_detail_records(listings: DataFrame, log: DataFrame) -> DataFrame:
    """Return change records, each with an `action`, that sync the detail topics to `listings`."""
    return get_changed_records(detail_records(listings), log, DETAIL_TOPICS)
