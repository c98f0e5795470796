"""Tests for market reports and ranking views, using cases small enough to verify by hand."""

from datetime import date

from rentlens.analytics.market import (
    compute_listing_survival,
    compute_repeat_rent_index,
)
from rentlens.analytics.rankings import rank_buildings, compute_rank_sensitivity
from rentlens.plans.ranking import SCORES
from tests.support import assert_same_rows, at, make_df

DELISTED = None


def make_crawl_visits(spark, rents_by_listing):
    """Build crawl visits in a single ZIP code from a ``{listing: {day: rent}}`` mapping."""
    visits = [
        (listing, *day_rent)
        for listing, rents in rents_by_listing.items()
        for day_rent in rents.items()
    ]
    rows = [
        (
            visit_id,
            listing,
            at(days=day),
            rent is DELISTED,
            None,
            None,
            75080,
            rent and f"{rent}-{rent}",
        )
        for visit_id, (listing, day, rent) in enumerate(visits)
    ]
    return make_df(spark, "property_crawl", rows)


def make_relative_scores(spark, scores_by_listing):
    schema = ", ".join(
        ["property bigint, name string, zip int", *map("{} double".format, SCORES)]
    )
    return make_df(
        spark,
        schema,
        [(listing, "", 1, *scores) for listing, scores in scores_by_listing.items()],
    )


def test_repeat_rent_index_is_unaffected_by_listing_mix(spark):
    rents = {
        1: {0: 1000, 61: 1210},
        2: {0: 500, 30: 550},
        3: {61: 9000},
        4: {0: 1000, 30: 12_000},
    }
    expected = [(date(2024, 10, 1), 3, 0.1, 110.0), (date(2024, 11, 1), 1, 0.1, 121.0)]
    assert_same_rows(
        compute_repeat_rent_index(make_crawl_visits(spark, rents)).drop("zip"), expected
    )


def test_survival_censors_listings_that_are_no_longer_crawled(spark):
    rents = {
        1: {0: 900, 7: DELISTED, 20: 900},
        2: {0: 900, 14: 900},
        3: {-5: DELISTED, 0: 900, 21: DELISTED},
        4: {0: 900, 70: 900},
        5: {0: DELISTED},
    }
    expected = [(0, 4, 0, 1.0), (1, 4, 1, 0.75), (2, 3, 0, 0.75), (3, 2, 1, 0.375)]
    expected += [(week, 1, 0, 0.375) for week in range(4, 11)]
    assert_same_rows(
        compute_listing_survival(make_crawl_visits(spark, rents)).drop("zip"), expected
    )


def test_repeat_rent_index_reflects_tripled_rents(spark):
    index_df = compute_repeat_rent_index(
        make_crawl_visits(spark, {1: {0: 1000, 30: 3000}})
    ).drop("zip")
    assert_same_rows(index_df, [(date(2024, 10, 1), 1, 2.0, 300.0)])


def test_delisting_tied_with_first_visit_counts_only_if_ordered_after_it(spark):
    visits = [
        (1, 1, False, 11),
        (2, 1, True, None),
        (3, 2, True, None),
        (4, 2, False, 22),
    ]
    rows = [
        (n, listing, at(), delisted, None, None, zip_code, None)
        for n, listing, delisted, zip_code in visits
    ]
    survival_df = compute_listing_survival(make_df(spark, "property_crawl", rows))
    assert_same_rows(survival_df, [(11, 0, 1, 1, 0.0), (22, 0, 1, 0, 1.0)])


def test_building_is_ranked_once_by_its_best_listing(spark):
    scores_df = make_relative_scores(spark, {1: [0.75] * 4, 2: [1] * 4, 3: [0.5] * 4})
    groups_df = make_df(
        spark, "property bigint, group_id bigint", [(1, 1), (2, 1), (3, 3)]
    )
    ranked_df = rank_buildings(scores_df, groups_df).select(
        "position", "property", "total", "listings"
    )
    assert_same_rows(ranked_df, [(1, 2, 1.0, 2), (2, 3, 0.5, 1)])


def test_listing_with_one_high_score_ranks_first_only_when_it_is_upweighted(spark):
    scores_df = make_relative_scores(spark, {1: [0.5] * 4, 2: [0, 1, 0, 0]})
    assert_same_rows(
        compute_rank_sensitivity(scores_df),
        [(1, 1, 1, 2, "even"), (2, 2, 1, 2, "expense_score")],
    )
