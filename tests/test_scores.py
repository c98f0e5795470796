"""Test the scoring formulas on small inputs with hand-computed results."""

from math import inf, log, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from rentlens.ml.pretrained import batch_scorer
from rentlens.plans.amenity import amenity_counts, compute_amenity_scores
from rentlens.plans.expense import compute_expense_scores, expense_totals
from rentlens.plans.ranking import SCORES, ranking
from rentlens.plans.review import compute_review_scores, review_sentences
from rentlens.plans.school import school_links, compute_school_scores
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import apply_scorer, lexicon_scorer
from tests.odd_tables import EDGE_CASE_TABLES, TEXTS
from tests.support import assert_same_rows, make_df


def make_property_scope(spark, *prices):
    """Build a scope of properties 1, 2, ... with the given price ranges; property 9 is excluded."""
    in_scope = [
        (property_id, None, None, 1, price)
        for property_id, price in enumerate(prices, 1)
    ]
    out_of_scope = (9, None, None, 2, "9-99")
    return Scope.of_zips(
        make_df(spark, "rental_property", [*in_scope, out_of_scope]), [1]
    )


def make_reviews(spark, *rows):
    padded_rows = [
        (review_id, *row, None, None, None) for review_id, row in enumerate(rows)
    ]
    return make_df(spark, "review", padded_rows)


def make_lexicon_scorer(spark, **options):
    return lexicon_scorer(
        make_df(spark, "sentiment_word", EDGE_CASE_TABLES["sentiment_word"]), **options
    )


def test_amenity_weights_count_mentions_and_floor_the_ratio(spark):
    scope = make_property_scope(spark, None, None, None)
    mentions = [
        (10, 1),
        (10, 2),
        (10, 3),
        (20, 1),
        (20, 1),
        (None, 2),
        (20, 9),
        (20, None),
    ]
    counts_df = amenity_counts(make_df(spark, "property_amenity_map", mentions), scope)
    # Five mentions are valid and in scope, so the common amenity has weight log(5 // 3) = 0.
    assert_same_rows(
        compute_amenity_scores(counts_df, scope),
        [(1, 3, 2 * log(5)), (2, 1, 0.0), (3, 1, 0.0)],
    )


def test_expense_scores_are_relative_to_max_totals(spark):
    scope = make_property_scope(spark, "100-200", "0-50", "0-05", "broken", "40-10")
    fees = [
        ("10-25", 1),
        ("10-25", 1),
        ("x", 1),
        (None, 2),
        ("999-999", 3),
        ("999-999", 4),
    ]
    totals_df = expense_totals(
        make_df(spark, "expenses", [(*fee, None) for fee in fees]), scope
    )
    expected = [(1, 120, 250, 2.0), (2, 0, 50, inf), (5, 40, 10, 28.0)]
    assert_same_rows(compute_expense_scores(totals_df, scope), expected)


def test_expense_score_is_nan_when_all_min_totals_are_zero(spark):
    scope = make_property_scope(spark, "0-7")
    totals_df = expense_totals(make_df(spark, "expenses", []), scope)
    assert_same_rows(compute_expense_scores(totals_df, scope), [(1, 0, 7, nan)])


def test_ratings_are_weighted_by_sentence_count(spark):
    reviews_df = make_reviews(
        spark,
        (1, "Great, great!", 5),
        (1, "Bad. " * 9, 1),
        (1, "?!", 3),
        (2, "Quiet", None),
    )
    scores_df = compute_review_scores(
        review_sentences(reviews_df), make_lexicon_scorer(spark)
    )
    assert_same_rows(scores_df, [(1, 10, 1.3, 1.4, 2.7), (2, 1, 3.0, None, None)])


def test_joined_and_inlined_lexicons_produce_same_scores(large):
    sentences_df = review_sentences(
        make_reviews(large, *((1, text, 3) for text in TEXTS))
    )
    joined_df = apply_scorer(
        sentences_df, make_lexicon_scorer(large, max_inline_words=2)
    )
    assert_same_rows(joined_df, apply_scorer(sentences_df, make_lexicon_scorer(large)))


def test_batch_scorer_supports_python_models(spark):
    scorer = batch_scorer(lambda: lambda sentences: [len(text) for text in sentences])
    sentences_df = review_sentences(make_reviews(spark, (1, "a. abcd. a", 3)))
    assert_same_rows(
        compute_review_scores(sentences_df, scorer), [(1, 3, 2.0, 3.0, 5.0)]
    )


@pytest.mark.parametrize("grade", [5, 1.5, None])
def test_invalid_sentiment_score_fails_the_job(spark, grade):
    sentences_df = review_sentences(make_reviews(spark, (1, "Fine", 3)))
    scored_df = apply_scorer(
        sentences_df, lambda df: df.withColumn("sentiment", lit(grade))
    )
    with pytest.raises(SparkRuntimeException, match="from 0 to 4"):
        scored_df.collect()


def test_school_averages_include_duplicate_links_and_preserve_ties(spark):
    scope = make_property_scope(spark, None, None, None)
    schools = [
        (1, "A", 100, 8),
        (2, "B", 400, 8),
        (3, "C", None, 2),
        (4, "D", 50, None),
    ]
    links = [(1, 1), (1, 1), (2, 1), (3, 1), (3, 2), (1, 2), (4, 3), (77, 3), (3, 9)]
    tables = make_df(spark, "property_school", links), make_df(spark, "school", schools)
    links_df = school_links(*tables, scope)
    scores_df = compute_school_scores(links_df, scope).select(
        "property", "school_score", "best_links", "tied"
    )
    expected = [
        (1, 200 / 50 + 6.5 / 5, 3, 2),
        (2, 100 / 50 + 5 / 5, 1, 1),
        (3, None, 0, None),
    ]
    assert_same_rows(scores_df, expected)


def test_ranking_uses_only_finite_weighted_scores(spark):
    schema = "property bigint, name string, zip int, " + ", ".join(
        f"{s} double" for s in SCORES
    )
    scores_df = make_df(
        spark,
        schema,
        [
            (1, "", 1, 5.0, inf, 9.0, None),
            (2, "", 2, 10.0, nan, 1.0, None),
            (3, "", 1, None, 4.0, 1.0, None),
            (4, "", 1, 5.0, None, None, None),
        ],
    )
    ranked_df = ranking(
        scores_df, Scope(scores_df), {"amenity_score": 3, "expense_score": 1}
    )
    expected = [
        (2, 2, 3.0, 1, 1),
        (1, 2, 1.5, 2, 1),
        (4, 1, 1.5, 3, 2),
        (3, 2, 1.0, 4, 3),
    ]
    assert_same_rows(ranked_df.drop("name", "zip"), expected)
    with pytest.raises(ValueError, match="weights"):
        ranking(scores_df, Scope(scores_df), {"view_score": 1})
