"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from rentlens.analytics.keyword_search import search_listings
from rentlens.operators.joins import fits_broadcast
from rentlens.operators.skyline import skyline
from rentlens.plans.amenity import amenity_counts
from rentlens.plans.expense import expense_rejects, expense_totals
from rentlens.plans.review import review_sentences, score_reviews
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import lexicon_scorer
from rentlens.queries import amenities, drill_down, listings, reviews, topics
from rentlens.sources.tables import FolderSources
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    sample_folder,
)


def test_zip_filter_and_projection_are_pushed_down(spark, odd_folder):
    plan = get_physical_plan(drill_down.mention_counts(spark, odd_folder))
    assert "In(zip, [75074,75080,75082,75093,75252])" in plan
    assert "ReadSchema: struct<id:bigint,zip:int>" in plan


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("property_amenity_map", amenity_counts),
        ("expenses", expense_totals),
        ("expenses", expense_rejects),
        ("review", review_sentences),
    ],
)
def test_small_scope_filters_large_table_first_with_broadcast_semi_join(
    spark, table, step
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    tables = FolderSources(session, sample_folder("sf0.01"))
    assert not fits_broadcast(tables["rental_property"].select("id"))
    scope = Scope.of_zips(tables["rental_property"], [75082])
    plan_tree = get_physical_plan(step(tables[table], scope)).partition("\n\n")[0]
    pre_join_plan = plan_tree.partition("BroadcastHashJoin LeftSemi")[2].partition(
        "Scan"
    )[0]
    assert pre_join_plan and not re.search("Exchange|Aggregate|Generate", pre_join_plan)


def test_dashboard_reads_only_required_topics_and_shuffles_once(spark, odd_folder):
    plan = get_physical_plan(topics.filter_properties(spark, odd_folder))
    assert "In(topic, [maxprice,minprice,name,reviewscore,schoolrating,zip])" in plan
    assert "sent_at" not in plan
    assert plan.count("hashpartitioning(") == 1


def test_review_scores_are_computed_in_the_jvm(spark, odd_folder):
    assert "Python" not in get_physical_plan(
        drill_down.review_averages(spark, odd_folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        amenities.amenity_rent_premium,
        drill_down.cheapness_ratios,
        listings.rent_at_review,
        topics.keyword_search,
        topics.saved_search_counts,
        topics.saved_search_results,
    ],
)
def test_range_lookups_and_market_aggregates_avoid_cross_joins(
    large, odd_folder, concurrently, query
):
    def check(query):
        plan = get_physical_plan(query(large, odd_folder))
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan

    concurrently(check)


def test_large_scope_join_does_not_shuffle_review_text(large, odd_folder):
    tables = FolderSources(large, odd_folder)
    scope = Scope.of_zips(tables["rental_property"], [75080])
    plan = get_physical_plan(
        score_reviews(tables["review"], scope, lexicon_scorer(tables["sentiment_word"]))
    )
    exchanges = [node for node in plan.split("\n\n") if "ENSURE_REQUIREMENTS" in node]
    assert exchanges and not any("content" in node for node in exchanges)


def test_sentence_sampling_scans_text_once_without_a_window(spark, odd_folder):
    plan = get_physical_plan(reviews.sampled_review_sentiment(spark, odd_folder))
    assert plan.count("content:string") == 1 and "Window" not in plan


def test_approx_amenity_scores_shuffle_only_one_row_per_property(spark, odd_folder):
    plan = get_physical_plan(amenities.approx_amenity_score(spark, odd_folder))
    assert "struct<amenity:bigint,property:bigint>" in plan
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == ["property"]


def test_skyline_prunes_dominated_points_before_shuffle(spark):
    cost_exprs = (
        f"double(abs(hash(id, {n}) % 1000)) AS {name}" for n, name in enumerate("xyz")
    )
    df = spark.range(20_000).selectExpr("'zip' AS key", *cost_exprs)
    shuffled_count = count_shuffled_rows(
        spark, lambda: collect_sorted_rows(skyline(df, "key", [df.x, df.y, df.z]))
    )
    assert shuffled_count < 4000


def test_search_prunes_listings_matching_only_a_common_term(large):
    # Every listing except id 0 contains "homes" and either an "a" term or a "b" term, never both.
    name_expr = (
        "if(id = 0, 'a0 b1', 'homes ' || if(id % 2 = 0, 'a', 'b') || id % 20) AS name"
    )
    properties_df = large.range(4000).selectExpr(
        "id", name_expr, "string(NULL) AS address"
    )
    keywords_expr = (
        "if(id = 100, 'homes', 'a' || id % 10 * 2 || ' b' || (id DIV 10 * 2 + 1))"
    )
    result_df = search_listings(
        properties_df, large.range(101).selectExpr("id", f"{keywords_expr} AS keywords")
    )
    results = []
    assert (
        count_shuffled_rows(
            large, lambda: results.extend(collect_sorted_rows(result_df))
        )
        < 5000
    )
    assert {row[:3] for row in results} == {
        (0, 1, 0),
        *((100, n, n) for n in range(1, 11)),
    }
