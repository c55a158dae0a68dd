"""Sentiment classification of review comments, trained on reader-labelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from stayframe.models.linear import TermClassifier, is_held_out
from stayframe.operators.joins import prefilter_by_keys
from stayframe.plans.views import (
    current_listings,
    current_reviews,
    read_listings,
    read_reviews,
)
from stayframe.registry import query
from stayframe.sources.tables import read_table, ensure_parallelism
from stayframe.workspace import scratch_folder

_WORD_PATTERN = r"[\p{L}\p{N}']+|\p{So}"


def _with_terms(reviews: DataFrame) -> DataFrame:
    """Add the unigrams and bigrams of the full comment as `terms`. Bigrams capture negations like 'not clean'."""
    unigrams = col("words")
    bigrams = transform(
        unigrams, lambda word, i: concat_ws(" ", word, get(unigrams, i + 1))
    )
    tokenized_df = reviews.withColumn(
        "words",
        regexp_extract_all(lower(concat_ws("", "comments")), lit(_WORD_PATTERN), 0),
    )
    return tokenized_df.withColumn("terms", concat(unigrams, bigrams)).drop("words")


def majority_labels(annotations: DataFrame) -> DataFrame:
    """Return each annotated review's `id` and boolean `label` by majority vote. Ties are dropped."""
    margin = count_if("is_positive") - count_if(~col("is_positive"))
    margins = annotations.groupBy(col("review_id").alias("id")).agg(
        margin.alias("margin")
    )
    return margins.where(col("margin") != 0).select(
        "id", (col("margin") > 0).alias("label")
    )


def train_sentiment(
    reviews: DataFrame, annotations: DataFrame, location: str
) -> TermClassifier:
    """Train a classifier on the labelled reviews outside the holdout set, and save it."""
    labels = majority_labels(annotations).where(~is_held_out())
    comments_df = current_reviews(
        prefilter_by_keys(reviews, labels.select("id")), "comments"
    ).where(col("comments") != "")
    model = TermClassifier(
        reviews.sparkSession, location, penalty=8.0, n_features=1 << 18
    )
    model.train(_with_terms(comments_df.join(labels, "id")))
    return model


def score_reviews(reviews: DataFrame, model: TermClassifier) -> DataFrame:
    """Return the `id`, `listing_id` and `score` of each review with a comment.

    Rows are scored before deduplication so that the shuffle carries the score instead of the text.
    """
    scored_df = model.score(_with_terms(reviews)).withColumn(
        "has_text", col("comments") != ""
    )
    return (
        current_reviews(scored_df, "listing_id", "score", "has_text")
        .where("has_text")
        .drop("has_text")
    )


def mean_score_per_host(listings: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the review count and mean score across each host's current listings."""
    per_listing = scores.groupBy(col("listing_id").alias("id")).agg(
        count("*").alias("n"), F.sum("score").alias("sum")
    )
    per_host = per_listing.join(
        current_listings(listings, "host_id").dropna(), "id"
    ).groupBy("host_id")
    return per_host.agg(
        F.sum("n").alias("n_reviews"), (F.sum("sum") / F.sum("n")).alias("mean_score")
    )


def _compute_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_reviews(spark, data_dir)
    model = train_sentiment(
        reviews,
        read_table(spark, data_dir, "review_labels"),
        scratch_folder(spark, "sentiment"),
    )
    return score_reviews(ensure_parallelism(reviews), model)


@query
def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each review is positive, using only its comment."""
    return _compute_review_scores(spark, data_dir).select(
        col("id").alias("review_id"), is_held_out(), "score"
    )


@query
def host_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review sentiment for each host."""
    return mean_score_per_host(
        read_listings(spark, data_dir), _compute_review_scores(spark, data_dir)
    )
