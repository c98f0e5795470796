"""Tests that approximate queries stay within their error bounds relative to exact results."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, lit, udf

from rentlens.analytics.reviews import estimate_mean_sentiment
from rentlens.analytics.sketches import (
    AmenitySummaries,
    AuthorSummaries,
    find_complaint_phrases,
)
from rentlens.plans.scope import Scope
from rentlens.queries import amenities, reviews, topics
from rentlens.sources.tables import FolderSources
from rentlens.workspace import materialize
from tests.support import assert_same_rows, collect_sorted_rows, sample_folder, sql_rows


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, large, odd_folder):
    """Return the (Spark session, data folder) arguments that the queries take."""
    return (
        (spark, sample_folder("sf0.01"))
        if request.param == "sample"
        else (large, odd_folder)
    )


def generate_reviews(spark, num_rows, **overrides):
    defaults = {
        "property": "1L",
        "rating": "1",
        "reviewer": "id",
        "posted_at": "timestamp_seconds(0)",
    }
    select_exprs = (
        f"{expr} AS {name}" for name, expr in (defaults | overrides).items()
    )
    return materialize(spark.range(num_rows).selectExpr("id", *select_exprs))


def test_approx_amenity_scores_are_within_error_bounds(tables):
    bounds_sql = """SELECT property, sum(tf)::BIGINT,
                       sum(tf * ln(n // least(n, floor(1.1 * df + 2))::BIGINT)),
                       sum(tf * ln(n // greatest(1, ceil(0.9 * df - 2))::BIGINT))
                FROM {all_mention_counts} GROUP BY property"""
    bounds = sql_rows(tables[1], bounds_sql)
    estimates = collect_sorted_rows(amenities.approx_amenity_score(*tables))
    assert [row[:2] for row in estimates] == [row[:2] for row in bounds]
    for (*_, score), (*_, lower, upper) in zip(estimates, bounds):
        assert lower - 1e-9 <= score <= upper + 1e-9


def test_amenity_summaries_merge_overlapping_loads(spark, tmp_path):
    def make_load(start, end):
        ids_df = spark.range(100 * start, 100 * end)
        mentions_df = materialize(
            ids_df.selectExpr("id DIV 100 AS property", "7L AS amenity")
        )
        return mentions_df, Scope.everywhere(spark.range(100_000))

    summaries = AmenitySummaries(spark, tmp_path)
    summaries.add(*make_load(0, 60_000), "first")
    summaries.add(*make_load(40_000, 110_000), "second")
    [(_, mention_count, score)] = collect_sorted_rows(
        summaries.scores(*make_load(0, 1))
    )
    assert score / mention_count == pytest.approx(
        math.log(12_000_000 // 100_000), abs=0.05
    )


def test_approx_reviewer_counts_per_zip_and_period(tables):
    reviewers_sql = """SELECT zip, reviewer,
                      unnest([year(make_timestamp(epoch_us(posted_at)))::VARCHAR, 'all']) AS period
               FROM review JOIN rental_property ON property = rental_property.id
               WHERE zip IS NOT NULL AND reviewer IS NOT NULL AND posted_at IS NOT NULL"""
    counts_sql = f"SELECT zip, period, count(*), count(DISTINCT reviewer) FROM ({reviewers_sql}) GROUP BY ALL"
    # The sketches are exact at cardinalities this low.
    assert_same_rows(
        reviews.approx_reviewer_counts(*tables), sql_rows(tables[1], counts_sql)
    )


def test_high_cardinality_author_count_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    listings_df = spark.range(1, 2).withColumn("zip", lit(75080))
    summaries = AuthorSummaries(spark, tmp_path)
    estimates = []
    for load_id in ("first", "again"):
        summaries.add(generate_reviews(spark, 200_000), listings_df, load_id)
        estimates.append(summaries.estimate().first().reviewers)
    assert estimates[0] == estimates[1] == pytest.approx(200_000, rel=0.05)


def test_approx_percentiles_are_observed_values_within_rank_error(tables):
    values_sql = """FROM (UNPIVOT (SELECT zip, minprice, amenity, expense, reviewscore, schoolscore
                               FROM {property_index} WHERE zip IS NOT NULL)
                      ON * EXCLUDE (zip))
                WHERE name != 'minprice' OR value > 0"""
    groups = defaultdict(list)
    for zip_code, topic, value in sql_rows(tables[1], values_sql):
        groups[zip_code, topic].append(value)
    estimates = collect_sorted_rows(topics.approx_score_percentiles(*tables))
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(groups, 6)
    for zip_code, topic, percentile, size, estimate in estimates:
        group = sorted(groups[zip_code, topic])
        min_rank = bisect_left(group, estimate) + 1
        max_rank = bisect_right(group, estimate)
        assert size == len(group) and min_rank <= max_rank
        assert (
            min_rank - 1 - 0.01 * size
            <= size * percentile / 100
            <= max_rank + 1 + 0.01 * size
        )


def test_complaint_phrases_include_all_frequent_trigrams(tables):
    counts = Counter()
    for (content,) in sql_rows(
        tables[1], "SELECT content FROM review WHERE rating IN (1, 2)"
    ):
        for sentence in re.split("[.!?]+", content or ""):
            words = [word.lower() for word in re.findall("[A-Za-z]+", sentence)]
            counts.update(map(" ".join, zip(words, words[1:], words[2:])))
    estimates = dict(collect_sorted_rows(reviews.approx_complaint_phrases(*tables)))
    max_error = counts.total() / 1000
    assert {
        phrase for phrase, count in counts.items() if count >= 2 * max_error
    } <= set(estimates)
    assert all(
        counts[phrase] >= max_error
        and abs(estimates[phrase] - counts[phrase]) <= max_error
        for phrase in estimates
    )


def test_finds_frequent_phrase_when_cardinality_exceeds_sketch_capacity(large):
    unique_phrase_expr = (
        "concat('a b ', translate(string(id), '0123456789', 'klmnopqrst'))"
    )
    content_expr = f"if(id % 400 = 0, 'no hot water', {unique_phrase_expr})"
    complaints_df = generate_reviews(large, 200_000, content=content_expr)
    [(phrase, count)] = collect_sorted_rows(find_complaint_phrases(complaints_df))
    assert phrase == "no hot water" and abs(count - 500) <= 200


def test_similar_properties_have_high_recall_and_no_false_positives(tables):
    amenities_sql = """SELECT property, list(amenity) FROM {all_mention_counts}
               GROUP BY property HAVING count(*) >= 8"""
    amenity_sets = sorted(
        (listing, set(items)) for listing, items in sql_rows(tables[1], amenities_sql)
    )
    exact_pairs = {
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(amenity_sets, 2)
        if 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    }
    approx_pairs = collect_sorted_rows(amenities.approx_similar_properties(*tables))
    assert len(approx_pairs) == len(set(approx_pairs)) >= 0.9 * len(exact_pairs)
    assert (
        {pair for pair in exact_pairs if pair[3] == 1}
        <= set(approx_pairs)
        <= exact_pairs
    )


def test_sampled_sentiment_is_exact_for_small_groups_and_close_for_large_groups(tables):
    means_sql = "SELECT property, sentences, avg_sentiment FROM {all_review_scores}"
    exact = sql_rows(tables[1], means_sql)
    estimates = collect_sorted_rows(reviews.sampled_review_sentiment(*tables))
    assert [row[:3] for row in estimates] == [
        (key, size, min(size, 200)) for key, size, _ in exact
    ]
    for (*_, estimate), (_, size, mean) in zip(estimates, exact):
        assert estimate == pytest.approx(mean, abs=0.4 if size > 200 else 1e-9)


def test_sentiment_estimate_scores_only_sampled_rows_and_ignores_row_order(
    spark, odd_folder
):
    scored_count = spark.sparkContext.accumulator(0)

    @udf("int", useArrow=False)
    def score_and_count(sentence):
        scored_count.add(1)
        return len(sentence) % 5

    def scorer(sentences):
        return sentences.withColumn("sentiment", score_and_count("sentence"))

    reviews_df = FolderSources(spark, odd_folder)["review"]
    estimates = collect_sorted_rows(
        estimate_mean_sentiment(reviews_df, scorer, sample_size=5)
    )
    assert scored_count.value == sum(
        sampled_count for _, _, sampled_count, _ in estimates
    )
    reordered_df = reviews_df.orderBy(desc("id")).repartition(7)
    assert_same_rows(
        estimate_mean_sentiment(reordered_df, scorer, sample_size=5), estimates
    )
