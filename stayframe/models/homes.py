"""Predict a listing's price and probability of a strict cancellation policy from its attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    exp,
    lit,
    log,
    lower,
    signum,
    trim,
    when,
)

from stayframe.functions.numbers import is_finite
from stayframe.models.linear import TermClassifier, TermRegressor, is_held_out
from stayframe.plans.views import current_listings, is_strict, read_listings
from stayframe.registry import query
from stayframe.workspace import materialize, scratch_folder

ATTRIBUTES = (
    "smart_location",
    "property_type",
    "room_type",
    "bedrooms",
    "bathrooms",
    "accommodates",
    "minimum_nights_avg_ntm",
    "require_guest_phone_verification",
)
# Thermometer encoding: a numeric value emits one term per threshold it meets, so similar values share terms.
BUCKET_THRESHOLDS = {
    "bedrooms": (0, 1, 2, 3, 4, 5, 6, 8),
    "bathrooms": (0, 1, 2, 3, 4),
    "accommodates": (1, 2, 3, 4, 6, 8, 10, 12),
    "minimum_nights_avg_ntm": (1, 2, 7, 28),
    "price": (1, 40, 60, 90, 135, 200, 300, 450, 1000),
}
_NUM_FEATURES = 1 << 16
# Log prices are clamped to this magnitude so that exp() returns a finite, positive double.
_MAX_LOG_VALUE = 700.0


def _build_feature_terms(*attributes: str) -> Column:
    """Encode listing attributes as terms such as 'room_type=own room' and 'bedrooms>=3'."""

    def encode_attribute(name: str) -> list[Column]:
        if name not in BUCKET_THRESHOLDS:
            return [concat_ws("=", lit(name), lower(trim(col(name).cast("string"))))]
        finite_value = when(is_finite(name), col(name))
        return [
            when(finite_value >= threshold, f"{name}>={threshold}")
            for threshold in BUCKET_THRESHOLDS[name]
        ]

    return array_compact(
        array(*(term for name in attributes for term in encode_attribute(name)))
    ).alias("terms")


def _prepare_listings(listings: DataFrame) -> DataFrame:
    return materialize(
        current_listings(listings, *ATTRIBUTES, "price", "cancellation_policy")
    )


def predict_prices(listings: DataFrame, model_location: str) -> DataFrame:
    """Fit a log-price regression on the training split, save it, and predict every listing's price."""
    features_df = _prepare_listings(listings).select(
        "id",
        is_held_out(),
        "price",
        _build_feature_terms(*ATTRIBUTES, "cancellation_policy"),
    )
    model = TermRegressor(
        listings.sparkSession, model_location, penalty=1.0, n_features=_NUM_FEATURES
    )
    train_df = features_df.where(
        ~col("is_held_out") & (col("price") > 0) & is_finite("price")
    )
    model.train(train_df.withColumn("label", log("price")))
    log_price = when(
        F.abs("score") > _MAX_LOG_VALUE, signum("score") * _MAX_LOG_VALUE
    ).otherwise(col("score"))
    return model.score(features_df).select(
        "id", "is_held_out", exp(log_price).alias("predicted_price")
    )


def predict_strictness(listings: DataFrame, model_location: str) -> DataFrame:
    """Fit a strict-policy classifier on the training split, save it, and score every listing."""
    features_df = _prepare_listings(listings).select(
        "id",
        is_held_out(),
        is_strict().alias("label"),
        _build_feature_terms(*ATTRIBUTES, "price"),
    )
    model = TermClassifier(
        listings.sparkSession, model_location, penalty=20.0, n_features=_NUM_FEATURES
    )
    model.train(features_df.where(~col("is_held_out") & col("label").isNotNull()))
    return model.score(features_df).select("id", "is_held_out", "score")


@query
def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's nightly price, to identify underpriced listings and impute missing prices."""
    return predict_prices(
        read_listings(spark, data_dir), scratch_folder(spark, "price-model")
    )


@query
def strict_policy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's probability of a strict cancellation policy, even where the policy is missing."""
    return predict_strictness(
        read_listings(spark, data_dir), scratch_folder(spark, "policy-model")
    )
