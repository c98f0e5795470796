"""Market price models: rent from ZIP code and amenities, and fair price from scores."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    map_from_arrays,
    percentile_approx,
)

from rentlens.ml.training import (
    ModelStore,
    collect_amenity_terms,
    compute_holdout_error,
    is_held_out,
)
from rentlens.plans.expense import known_rents
from rentlens.plans.topic_log import get_current_values
from rentlens.sinks.tables import Table
from rentlens.workspace import materialize

DIMENSIONS = 1 << 16
# Log-rent residuals above this threshold have no more influence than one at the threshold.
HUBER_DELTA = 0.2
_IRLS_ITERATIONS = 2
PRICE_FEATURES = ("amenity", "reviewscore", "schoolscore")
# Directions whose relative variance is below this cutoff are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def build_rent_features(properties: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each listing's `rent`, if known, with its ZIP and distinct amenities as `terms`."""
    terms_expr = (
        "array_append(coalesce(terms, array()), concat_ws('=', 'zip', zip)) AS terms"
    )
    with_amenities = known_rents(properties).join(
        collect_amenity_terms(mentions), "property", "left"
    )
    return with_amenities.selectExpr("property", "rent", terms_expr)


def fit_rent_model(train_df: DataFrame) -> PipelineModel:
    """Fit a sparse regression on log rent, so that feature effects are multiplicative.

    Iteratively reweighted least squares (IRLS) approximates Huber loss. Outliers such as yearly
    and teaser prices are downweighted, while a consistently expensive ZIP keeps its full weight.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=DIMENSIONS, binary=True
    )
    regression = LinearRegression(
        maxIter=10, regParam=0.01, elasticNetParam=0.5, weightCol="weight"
    )
    vectors = hashing_tf.transform(train_df).withColumn("label", ln("rent"))
    model = regression.fit(vectors.withColumn("weight", lit(1.0)))
    weight = HUBER_DELTA / greatest(expr("abs(label - prediction)"), lit(HUBER_DELTA))
    for _ in range(_IRLS_ITERATIONS):
        model = regression.fit(
            model.transform(vectors).withColumn("weight", weight).drop("prediction")
        )
    return PipelineModel([hashing_tf, model])


def predict_rents(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the `predicted` rent per row of `build_rent_features`, clamped to the valid range."""
    predicted_expr = "least(greatest(exp(prediction), 1), pow(2, 31)) AS predicted"
    return model.transform(features).selectExpr("property", "rent", predicted_expr)


def estimate_rents(
    properties: DataFrame, mentions: DataFrame, store: ModelStore
) -> DataFrame:
    """Train and save a model with its `error` report, then score held-out and unpriced listings."""
    features = materialize(build_rent_features(properties, mentions))
    is_train = isnotnull("rent") & ~is_held_out("property")
    median_rent = features.where(is_train).agg(_median(col("rent"))).first()[0]
    if median_rent is None:
        raise ValueError("no listing with a known rent is left to train on")
    model = store.save(fit_rent_model(features.where(is_train)))
    predictions = materialize(predict_rents(model, features.where(~is_train)))
    store.report("error").replace(
        compute_holdout_error(predictions, "rent", lit(median_rent), _median)
    )
    return predictions


def estimate_fair_prices(topic_log: DataFrame, weights_table: Table) -> DataFrame:
    """Compare each published minimum price with the market price predicted from its scores.

    Log price is regressed on the scores, and the coefficients are written to `weights_table`.
    A `value_ratio` above 1 means the property is priced below market.
    """
    listings = (
        get_current_values(topic_log, "minprice", *PRICE_FEATURES)
        .dropna()
        .where("minprice > 0")
    )
    listings = materialize(listings).withColumn("log_price", ln("minprice"))
    intercept, slopes = fit_least_squares(listings, PRICE_FEATURES, "log_price")
    weights = {"intercept": intercept, **slopes}
    weights_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    weights_table.replace(
        topic_log.sparkSession.tvf.explode(weights_map).toDF("term", "weight")
    )
    fair_price = exp(
        sum((col(feature) * slope for feature, slope in slopes.items()), lit(intercept))
    )
    return listings.withColumn("fair_price", fair_price).selectExpr(
        "property", "minprice", "fair_price", "fair_price / minprice AS value_ratio"
    )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> tuple[float, dict[str, float]]:
    """Fit ordinary least squares in a single aggregation and return the intercept and slopes.

    Spark ML falls back to an approximate solver when features are constant or collinear. Solving
    the small covariance system by pseudo-inverse instead keeps the fitted values exact.
    """
    columns = [*feature_cols, target_col]
    means = array(*map(avg, columns))
    covariances = array(*(covar_pop(a, b) for a in feature_cols for b in columns))
    moments = df.agg(means, covariances).first()
    mean, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = covariance.reshape(len(feature_cols), len(columns))
    scale = np.sqrt(np.diag(covariance))
    scale[scale == 0] = 1
    correlation = covariance[:, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(
            correlation, covariance[:, -1] / scale, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / scale
    )
    return float(mean[-1] - slopes @ mean[:-1]), dict(
        zip(feature_cols, slopes.tolist(), strict=True)
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)
