"""Tests for model output invariants on every dataset and for prediction quality on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import islice, product
from statistics import fmean, median
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from stayframe.models import homes, markets, recommendations, sentiment, topics
from stayframe.plans.views import read_listings, read_reviews
from stayframe.sources.tables import read_table
from tests.helpers import (
    assert_rows_equal,
    current_listings,
    current_reviews,
    group_rows,
    read_rows,
)


def area_under_roc(scored):
    negatives = sorted(score for score, label in scored if not label)
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score, label in scored
        if label
    ]
    return fmean(doubled_ranks) / 2 / len(negatives)


def held_out_labels(data_dir):
    net_votes = Counter()
    for row in read_rows(data_dir, "review_labels"):
        net_votes[row["review_id"]] += {True: 1, False: -1, None: 0}[row["is_positive"]]
    return {
        id_: votes > 0 for id_, votes in net_votes.items() if votes and id_ % 5 == 0
    }


def reviews_with_comments(data_dir):
    return {
        id_: row for id_, row in current_reviews(data_dir).items() if row["comments"]
    }


def test_review_sentiment(spark, data_dir, sample_dir):
    reviews = reviews_with_comments(data_dir)
    rows = sentiment.review_sentiment(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(id_, id_ % 5 == 0) for id_ in reviews]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    for same_comment_rows in group_rows(
        rows, lambda row: reviews[row.review_id]["comments"]
    ).values():
        assert len({row.score for row in same_comment_rows}) == 1
    if data_dir == sample_dir:
        labels = held_out_labels(data_dir)
        assert (
            area_under_roc(
                [
                    (row.score, labels[row.review_id])
                    for row in rows
                    if row.review_id in labels
                ]
            )
            >= 0.78
        )


def test_host_sentiment(spark, data_dir, sample_dir):
    host_by_listing = {
        id_: row["host_id"]
        for id_, row in current_listings(data_dir).items()
        if row["host_id"] is not None
    }
    host_by_review = {
        id_: host_by_listing[row["listing_id"]]
        for id_, row in reviews_with_comments(data_dir).items()
        if row["listing_id"] in host_by_listing
    }
    rows = sentiment.host_sentiment(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], Counter(host_by_review.values()).items()
    )
    assert all(0 <= row.mean_score <= 1 for row in rows)
    if data_dir == sample_dir:
        means = {row.host_id: row.mean_score for row in rows}
        labels = held_out_labels(data_dir)
        assert (
            area_under_roc(
                [
                    (means[host], labels[id_])
                    for id_, host in host_by_review.items()
                    if id_ in labels
                ]
            )
            >= 0.62
        )


def test_sentiment_ignores_held_out_labels(spark, awkward_dir, tmp_path):
    is_training_row = col("review_id") % 5 != 0
    labels = read_table(spark, awkward_dir, "review_labels").withColumn(
        "is_positive", is_training_row
    )
    reviews = read_reviews(spark, awkward_dir)
    scores = sentiment.score_reviews(
        reviews, sentiment.train_sentiment(reviews, labels, str(tmp_path))
    )
    assert_rows_equal(scores.select("score").distinct(), [(0.5,)])


def test_price_model(spark, data_dir, sample_dir):
    listings = current_listings(data_dir)
    rows = homes.price_model(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(id_, id_ % 5 == 0) for id_ in listings]
    )
    assert all(0 < row.predicted_price < math.inf for row in rows)
    if data_dir == sample_dir:
        prices = {
            id_: listing["price"]
            for id_, listing in listings.items()
            if 0 < (listing["price"] or 0) < math.inf
        }
        baseline_price = median(price for id_, price in prices.items() if id_ % 5)
        held_out_rows = [row for row in rows if row.is_held_out and row.id in prices]
        error = fmean(
            abs(math.log(row.predicted_price / prices[row.id])) for row in held_out_rows
        )
        assert error <= 0.7 * fmean(
            abs(math.log(baseline_price / prices[row.id])) for row in held_out_rows
        )


def test_strict_policy_model(spark, data_dir, sample_dir):
    listings = current_listings(data_dir)
    rows = homes.strict_policy_model(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(id_, id_ % 5 == 0) for id_ in listings]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    if data_dir == sample_dir:
        policies = [
            (row.score, listings[row.id]["cancellation_policy"])
            for row in rows
            if row.is_held_out
        ]
        assert (
            area_under_roc(
                [
                    (score, "strict" in policy)
                    for score, policy in policies
                    if policy is not None
                ]
            )
            >= 0.62
        )


@pytest.mark.parametrize("training_price", [None, 80.0])
def test_price_model_ignores_held_out_prices(
    spark, awkward_dir, tmp_path, training_price
):
    price = when(col("id") % 5 == 0, col("price")).otherwise(training_price)
    predictions = homes.predict_prices(
        read_listings(spark, awkward_dir).withColumn("price", price), str(tmp_path)
    )
    assert_rows_equal(
        predictions.select("predicted_price").distinct(), [(training_price,)]
    )


def test_strict_policy_model_ignores_held_out_policies(spark, awkward_dir, tmp_path):
    policy = when(col("id") % 5 == 0, "strict").otherwise("flexible")
    listings = read_listings(spark, awkward_dir).withColumn(
        "cancellation_policy", policy
    )
    assert_rows_equal(
        homes.predict_strictness(listings, str(tmp_path)).select("score").distinct(),
        [(0.5,)],
    )


def test_listing_location_clusters(spark, data_dir):
    coordinates = {
        id_: (row["latitude"], row["longitude"])
        for id_, row in current_listings(data_dir).items()
    }
    valid_coordinates = {
        id_: point
        for id_, point in coordinates.items()
        if None not in point
        and abs(point[0]) <= 90
        and abs(point[1]) <= 180
        and any(point)
    }
    rows = markets.listing_location_clusters(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == sorted(valid_coordinates)
    assert sorted(
        markets.assign_markets(read_listings(spark, data_dir).repartition(5)).collect()
    ) == sorted(rows)
    if not rows:
        return
    centroids = {row.cluster: row[2:] for row in rows}
    assert set(centroids) <= set(range(20)) and all(
        centroids[row.cluster] == row[2:] for row in rows
    )
    points = np.array([valid_coordinates[row.id] for row in rows])
    labels = np.array([row.cluster for row in rows])
    costs = ((points - np.array([row[2:] for row in rows])) ** 2).sum(axis=1)
    assert np.allclose(
        costs,
        ((points[:, None] - np.array(list(centroids.values()))) ** 2)
        .sum(axis=2)
        .min(axis=1),
        atol=0,
    )
    recentred_cost = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in centroids
    )
    assert 0.95 * costs.sum() <= recentred_cost
    assert costs.sum() <= 0.1 * points.var(axis=0).sum() * len(points)


def test_distinct_points_become_centroids_when_fewer_than_k(spark, awkward_dir):
    listings = read_listings(spark, awkward_dir).withColumns(
        {"latitude": col("id") % 3 / 7, "longitude": lit(1.0)}
    )
    centroids = (
        markets.assign_markets(listings.where("id >= 0"))
        .select("cluster", "centre_latitude")
        .distinct()
    )
    assert_rows_equal(centroids, [(0, 0.0), (1, 1 / 7), (2, 2 / 7)])


def test_recommendations(spark, data_dir, sample_dir):
    reviews = [
        row
        for row in read_rows(data_dir, "reviews")
        if None not in (row["reviewer_id"], row["listing_id"], row["date"])
    ]
    history = {
        (row["reviewer_id"], row["listing_id"])
        for row in reviews
        if row["date"] < recommendations.HISTORY_CUTOFF_DATE
    }
    popularity = Counter(listing for _, listing in history)
    stay_counts = Counter(guest for guest, _ in history)
    rows = recommendations.recommend_listings(spark, data_dir).collect()
    recommended = {(row.reviewer_id, row.listing_id) for row in rows}
    ranks = [
        (guest, rank + 1)
        for guest, count in stay_counts.items()
        for rank in range(min(5, len(popularity) - count))
    ]
    assert_rows_equal([row[:2] for row in rows], ranks)
    assert len(recommended) == len(rows) and not recommended & history
    assert {listing for _, listing in recommended} <= set(popularity)
    if data_dir == sample_dir:
        held_out = {
            (row["reviewer_id"], row["listing_id"]) for row in reviews
        } - history
        top_listings = sorted(
            popularity, key=lambda listing: (-popularity[listing], listing)
        )
        popularity_baseline = {
            pair
            for guest in stay_counts
            for pair in [
                (guest, top) for top in top_listings if (guest, top) not in history
            ][:5]
        }
        assert len(dict(recommended & held_out)) >= 1.2 * len(
            dict(popularity_baseline & held_out)
        )


def test_recommends_all_unseen_listings_when_few_remain(spark):
    pairs = [(1, listing) for listing in range(7)] + [
        (2, listing) for listing in range(9)
    ]
    stays = spark.createDataFrame(pairs, "reviewer_id bigint, listing_id bigint")
    reviews = stays.withColumn("date", lit("2018-01-01").cast("date"))
    assert_rows_equal(
        recommendations.recommend(reviews, iterations=1), [(1, 1, 7), (1, 2, 8)]
    )


def test_topic_shares_sum_to_one_for_every_listing(spark, data_dir):
    review_counts = Counter(
        row["listing_id"]
        for row in reviews_with_comments(data_dir).values()
        if row["listing_id"] is not None
    )
    distributions = group_rows(
        topics.review_topics(spark, data_dir).collect(), lambda row: row.listing_id
    )
    assert set(distributions) == set(review_counts)
    for listing, distribution in distributions.items():
        assert sum(row.share for row in distribution) == pytest.approx(1)
        assert all(
            row.top_words and row.n_reviews == review_counts[listing]
            for row in distribution
        )


def test_topic_model_keeps_all_listings_with_large_vocabulary_or_short_words(spark):
    # Synthetic comments: 60,000 words that each occur once, plus three comments with almost no usable tokens.
    words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 60_000)
    ]
    comments = [*(" ".join(words[i::600]) for i in range(600)), "ok", "the", "🙂"]
    rows = [(i, i, i, text) for i, text in enumerate(comments)]
    reviews = spark.createDataFrame(
        rows, "row_id bigint, id bigint, listing_id bigint, comments string"
    )
    totals = (
        topics.compute_topic_distribution(reviews, k=2, iterations=2)
        .groupBy("listing_id")
        .sum("share")
    )
    assert_rows_equal(totals, [(i, 1.0) for i in range(603)])


def test_topic_model_recovers_synthetic_topics(spark):
    # Synthetic comments: each listing's reviews cover a single topic.
    topic_texts = [
        "kitchen stove fridge kettle",
        "street traffic sirens trams",
        "pillow mattress blanket duvet",
    ]
    rows = [(i, i, i % 6, topic_texts[i % 3] if i % 50 else None) for i in range(300)]
    reviews = spark.createDataFrame(
        rows, "row_id bigint, id bigint, listing_id bigint, comments string"
    )
    distributions = group_rows(
        topics.compute_topic_distribution(reviews, k=6).collect(),
        lambda row: row.listing_id,
    )
    assert len(distributions) == 6
    for listing, distribution in distributions.items():
        assert set(
            max(distribution, key=lambda row: row.share).top_words.split()[:4]
        ) == set(topic_texts[listing % 3].split())
