"""Model tests: held-out accuracy on sample data and brute-force comparisons on edge cases."""

from collections import Counter, defaultdict
from statistics import correlation, fmean, median

import numpy as np
import pytest

from rentlens.files import Folder
from rentlens.ml.pretrained import onnx_scorer
from rentlens.ml.rents import fit_least_squares
from rentlens.ml.sentiment import fit_sentiment_model, model_scorer
from rentlens.ml.training import ModelStore
from rentlens.plans.review import compute_review_scores, review_sentences
from rentlens.queries import models, publishing
from rentlens.sinks.tables import Table
from rentlens.sinks.topics import FolderSink
from rentlens.sources.tables import FolderSources
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sample_folder,
    sql_rows,
    write_tables,
)
from tests.tiny_network import write_network


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.01")


def test_sentence_sentiment_is_accurate_on_held_out_sentences(spark, sample, tmp_path):
    predictions = collect_sorted_rows(
        models.sentence_sentiment_model(spark, sample, str(tmp_path))
    )
    held_out_sql = """SELECT id, label FROM labelled_sentence
                  WHERE id % 5 = 0 AND sentence IS NOT NULL AND label BETWEEN 0 AND 4"""
    assert [row[:2] for row in predictions] == sql_rows(sample, held_out_sql)
    accuracy = fmean(label == predicted for _, label, predicted in predictions)
    assert accuracy >= 0.6
    store = ModelStore(spark, tmp_path)
    confusion_counts = Counter(row[1:] for row in predictions)
    assert_same_rows(store.report("accuracy").read(), [(len(predictions), accuracy)])
    assert_same_rows(
        store.report("confusion").read(),
        [(*cell, n) for cell, n in confusion_counts.items()],
    )


def test_held_out_labels_do_not_leak_into_sentiment_model(spark, tmp_path):
    labelled_rows = [
        (n, "Lovely", 0 if n % 5 == 0 else 4) for n in (1, 2, *range(5, 200, 5))
    ]
    folder = write_tables(tmp_path, {"labelled_sentence": labelled_rows})
    assert {
        row[2]
        for row in collect_sorted_rows(models.sentence_sentiment_model(spark, folder))
    } == {4}


def test_sentiment_model_learns_negation_and_ignores_case(spark):
    # Each unigram is equally frequent in both classes.
    train_rows = [("so good", 3), ("not good", 1), ("so bad", 1), ("not bad", 3)]
    scorer = model_scorer(
        fit_sentiment_model(make_df(spark, "sentence string, label int", train_rows))
    )
    test_rows = [(sentence.upper(), label) for sentence, label in train_rows]
    assert_same_rows(
        scorer(make_df(spark, "sentence string", (row[:1] for row in test_rows))),
        test_rows,
    )


def test_learned_sentiment_correlates_with_ratings_and_is_published(
    spark, sample, tmp_path
):
    scores_df = publishing.review_score_learned(spark, sample, str(tmp_path))
    expected = sql_rows(
        sample, "SELECT property, sentences, avg_rating FROM {review_score}"
    )
    assert_same_rows(scores_df.select("property", "sentences", "avg_rating"), expected)
    rated_df = scores_df.dropna()
    means = collect_sorted_rows(
        rated_df.where("sentences >= 10").select("avg_sentiment", "avg_rating")
    )
    assert correlation(*zip(*means)) >= 0.7
    published_df = (
        FolderSink(spark, tmp_path / "topics").read().where("topic = 'reviewscore'")
    )
    assert_same_rows(
        published_df.select("property", "num_value"),
        rated_df.select("property", "review_score"),
    )


def test_rating_from_text_beats_mean_baseline(spark, sample, tmp_path):
    predictions = collect_sorted_rows(
        models.rating_from_text(spark, sample, str(tmp_path))
    )
    text_reviews_sql = "FROM review WHERE regexp_matches(content, '[A-Za-z]')"
    train_filter = "coalesce(rating BETWEEN 1 AND 5 AND id % 5 != 0, false)"
    non_train_ids = sql_rows(
        sample, f"SELECT id {text_reviews_sql} AND NOT {train_filter}"
    )
    assert [row[:1] for row in predictions] == non_train_ids
    assert all(1 <= predicted <= 5 for *_, predicted in predictions)
    [(mean_rating,)] = sql_rows(
        sample, f"SELECT avg(rating) {text_reviews_sql} AND {train_filter}"
    )
    test_rows = [row[1:] for row in predictions if row[1]]
    mae = fmean(abs(rating - predicted) for rating, predicted in test_rows)
    baseline_mae = fmean(abs(rating - mean_rating) for rating, _ in test_rows)
    assert mae <= 0.7 * baseline_mae
    report_df = ModelStore(spark, tmp_path).report("error").read()
    assert_same_rows(report_df, [(len(test_rows), mae, baseline_mae)])


def test_rent_model_beats_median_baseline(spark, sample):
    predictions = collect_sorted_rows(models.rent_model(spark, sample))
    rents = sql_rows(sample, "SELECT property, rent FROM {known_rents}")
    assert [row[:2] for row in predictions] == [
        row for row in rents if not (row[1] and row[0] % 5)
    ]
    median_rent = median(rent for listing, rent in rents if rent and listing % 5)
    test_rows = [row[1:] for row in predictions if row[1]]
    median_abs_error = median(abs(rent - predicted) for rent, predicted in test_rows)
    assert median_abs_error <= 0.85 * median(
        abs(rent - median_rent) for rent, _ in test_rows
    )


@pytest.mark.parametrize(
    "name", ["rating_from_text", "rent_model", "sentence_sentiment_model"]
)
def test_models_return_valid_predictions_on_edge_cases(
    large, odd_folder, concurrently, name
):
    def check_predictions(name):
        predictions = [
            row[-1]
            for row in collect_sorted_rows(getattr(models, name)(large, odd_folder))
        ]
        assert predictions and all(0 <= value <= 2**31 for value in predictions)

    concurrently(check_predictions)


def test_adjusted_ratings_match_reference_implementation(large, odd_folder):
    ratings = [
        (listing, author, rating)
        for _, listing, _, rating, author, *_ in EDGE_CASE_TABLES["review"]
        if listing is not None and rating in range(1, 6)
    ]
    mean, author_bias, ratings_by_listing = (
        fmean(rating for *_, rating in ratings),
        {},
        defaultdict(list),
    )

    def compute_damped_means(residuals):
        groups = defaultdict(list)
        for key, residual in residuals:
            groups[key].append(residual)
        groups.pop(None, None)
        return {key: sum(group) / (len(group) + 5) for key, group in groups.items()}

    for _ in range(10):
        listing_bias = compute_damped_means(
            (listing, r - mean - author_bias.get(author, 0))
            for listing, author, r in ratings
        )
        author_bias = compute_damped_means(
            (author, r - mean - listing_bias[listing]) for listing, author, r in ratings
        )
    for listing, _, rating in ratings:
        ratings_by_listing[listing].append(rating)
    expected = [
        (listing, len(values), fmean(values), mean + listing_bias[listing])
        for listing, values in ratings_by_listing.items()
    ]
    assert_same_rows(models.reviewer_adjusted_ratings(large, odd_folder), expected)


def test_fair_prices_match_least_squares_fit(large, odd_folder, tmp_path):
    listings_sql = """SELECT property, minprice, amenity, reviewscore, schoolscore FROM {property_index}
                WHERE minprice > 0 AND amenity + reviewscore + schoolscore IS NOT NULL"""
    rows = sql_rows(odd_folder, listings_sql)
    features = np.array([(1, *row[2:]) for row in rows])
    weights = np.linalg.lstsq(features, np.log([row[1] for row in rows]))[0].tolist()
    fair_prices = np.exp(features @ weights).tolist()
    expected = [
        (*row[:2], price, price / row[1]) for row, price in zip(rows, fair_prices)
    ]
    assert_same_rows(models.value_for_money(large, odd_folder, str(tmp_path)), expected)
    terms = ["intercept", "amenity", "reviewscore", "schoolscore"]
    assert_same_rows(Table(large, tmp_path).read(), zip(terms, weights))


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(9).selectExpr(
        "id", "id * 1e6 AS copy", "0.1D AS flat", "3 + 2 * id AS y"
    )
    intercept, slopes = fit_least_squares(df, ["id", "copy", "flat"], "y")
    joint_slope = slopes["id"] + 1e6 * slopes["copy"]
    assert (intercept, joint_slope, slopes["flat"]) == pytest.approx((3, 2, 0))


def get_squared_centroid_distances(folder, get_segment):
    """Return each property's squared distance from its segment centroid."""
    amenity_lists = sql_rows(
        folder, "SELECT property, list(amenity) FROM {all_mention_counts} GROUP BY 1"
    )
    feature_index = {
        item: n
        for n, item in enumerate({item for _, items in amenity_lists for item in items})
    }
    vectors = np.zeros((len(amenity_lists), len(feature_index)))
    for vector, (_, items) in zip(vectors, amenity_lists):
        vector[[feature_index[item] for item in items]] = len(items) ** -0.5
    segments = np.array([get_segment(listing) for listing, _ in amenity_lists])
    for segment in set(segments):
        vectors[segments == segment] -= vectors[segments == segment].mean(axis=0)
    return (vectors**2).sum(axis=1).tolist()


def test_segments_have_lower_inertia_than_single_cluster(spark, sample):
    rows = collect_sorted_rows(models.property_segments(spark, sample))
    segments = {row[0]: row[2] for row in rows}
    distances = [row[3] for row in rows]
    assert set(segments.values()) == set(range(8))
    assert distances == pytest.approx(
        get_squared_centroid_distances(sample, segments.get)
    )
    assert sum(distances) <= 0.9 * sum(
        get_squared_centroid_distances(sample, lambda listing: 0)
    )


def test_segment_distances_are_exact_on_edge_cases(large, odd_folder, tmp_path):
    rows = collect_sorted_rows(
        models.property_segments(large, odd_folder, str(tmp_path))
    )
    segments = {row[0]: row[2] for row in rows}
    assert [row[3] for row in rows] == pytest.approx(
        get_squared_centroid_distances(odd_folder, segments.get)
    )
    sizes_df = Table(large, tmp_path).read().select("segment", "properties").distinct()
    assert_same_rows(sizes_df, Counter(segments.values()).items())


def test_segments_ignore_duplicates_and_row_order(spark, odd_folder, tmp_path):
    mentions = EDGE_CASE_TABLES["property_amenity_map"]
    reordered_folder = write_tables(
        tmp_path, EDGE_CASE_TABLES | {"property_amenity_map": mentions[::-1] * 2}
    )
    assert_same_rows(
        *(
            models.property_segments(spark, folder)
            for folder in (odd_folder, reordered_folder)
        )
    )


def test_themes_cover_every_word_and_every_reviewed_property(spark, tmp_path):
    # Synthetic reviews without articles: two properties with one theme each, plus very rare words.
    theme_words = {1: ["rent", "deposit", "fees"], 2: ["heater", "faucet", "roof"]}
    texts = [
        (listing, f"{words[n % 3]} and {words[(n + 1) % 3]} again. " * 40)
        for listing, words in theme_words.items()
        for n in range(40)
    ]
    texts += [(10 + n, " ".join(f"w{n}x{i}" for i in range(100))) for n in range(30)]
    texts += [(1, None), (3, "!"), (4, "It is."), (None, "The rent")]
    rows = [
        (review_id, *text, 3, None, None, None) for review_id, text in enumerate(texts)
    ]
    theme_rows = collect_sorted_rows(
        models.review_themes(spark, write_tables(tmp_path, {"review": rows}))
    )
    expected_counts = {1: 40, 2: 40, 3: 0, 4: 1} | dict.fromkeys(range(10, 40), 1)
    assert {row[0]: row[3] for row in theme_rows} == expected_counts
    for listing in expected_counts:
        theme_shares = [
            (share, label.split(" ")[0])
            for key, _, label, _, share in theme_rows
            if key == listing
        ]
        assert sum(share for share, _ in theme_shares) == pytest.approx(1)
        if listing in theme_words:
            assert (
                sum(
                    share
                    for share, top_word in theme_shares
                    if top_word in theme_words[listing]
                )
                > 0.85
            )


def test_rent_model_fits_expensive_zip_and_is_robust_to_annual_rent_outliers(
    spark, tmp_path
):
    base_rents = [1000, 1000, 1300, 1300, 1300, 6500]
    rents = {n: base_rents[n % 6] * (12 if n % 23 == 1 else 1) for n in range(600)}
    listings = [
        (n, None, None, base_rents[n % 6], f"{rent}-{rent}")
        for n, rent in rents.items()
    ]
    folder = write_tables(tmp_path, {"rental_property": listings})
    for listing, _, predicted in collect_sorted_rows(models.rent_model(spark, folder)):
        assert predicted == pytest.approx(base_rents[listing % 6], rel=0.06)


def test_onnx_scorer_matches_source_lexicon(spark, odd_folder, tmp_path):
    write_network(Folder(spark, tmp_path), dict(EDGE_CASE_TABLES["sentiment_word"]))
    reviews_df = FolderSources(spark, odd_folder)["review"].where(
        "property IS NOT NULL"
    )
    scorer = onnx_scorer(spark, str(tmp_path), batch_size=3)
    scores_df = compute_review_scores(review_sentences(reviews_df), scorer)
    assert_same_rows(scores_df, sql_rows(odd_folder, "FROM {all_review_scores}"))


def test_onnx_scorer_does_not_truncate_sentences_exceeding_max_tokens(spark, tmp_path):
    write_network(Folder(spark, tmp_path), {"awful": -2})
    # Synthetic sentence in which only the final, repeated word carries sentiment.
    sentence_df = spark.range(1).selectExpr(
        "repeat('so ', 5) || repeat('awful ', 3) AS sentence"
    )
    assert (
        onnx_scorer(spark, str(tmp_path), max_tokens=4)(sentence_df).first().sentiment
        < 2
    )
