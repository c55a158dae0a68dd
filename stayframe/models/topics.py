"""Topic modelling of reviews with latent Dirichlet allocation (LDA).

The model is fitted by expectation-maximisation (EM): tasks compute each word's topic responsibilities,
and Spark sums them to update the topic-word distributions. MLlib's online optimizer sees only samples
of the reviews, and its EM optimizer needs many more iterations to separate the topics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    struct,
    transform,
)

from stayframe.plans.views import current_reviews, read_reviews
from stayframe.registry import query
from stayframe.sources.tables import ensure_parallelism
from stayframe.workspace import materialize

# Words that are common in reviews regardless of topic, removed along with the default English stop words.
DOMAIN_STOP_WORDS = (
    "absolutely",
    "also",
    "came",
    "definitely",
    "felt",
    "honestly",
    "quite",
    "rather",
    "really",
    "stayed",
)

_WORD_PATTERN = r"\p{L}+"
_NUM_TOP_WORDS = 8
_INFERENCE_ITERATIONS = 15
# Dirichlet priors (pseudocounts) for the document-topic and topic-word distributions.
_MIX_PRIOR, _WORD_PRIOR = 0.05, 0.001


def compute_topic_distribution(
    reviews: DataFrame, k: int = 8, *, n_features: int = 1 << 17, iterations: int = 12
) -> DataFrame:
    """Return the `top_words` and mean `share` of each of `k` topics, for each listing with review text.

    A listing's shares are averaged over its `n_reviews` and sum to 1. A review with no informative words
    gets a uniform distribution. Words are hashed into `n_features` buckets (the `slot` column), and every
    iteration uses all reviews. Each review is a separate document, so the reviews of a heavily reviewed
    listing are never collected into one task.
    """

    def hash_bucket(word: Column) -> Column:
        return pmod(F.hash(word), lit(n_features))

    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *DOMAIN_STOP_WORDS]
    words = F.filter(
        regexp_extract_all(lower("comments"), lit(_WORD_PATTERN), 0),
        lambda word: ~word.isin(stop_words),
    )
    comments_df = (
        current_reviews(reviews, "listing_id", "comments")
        .dropna()
        .where(col("comments") != "")
    )
    documents = ensure_parallelism(
        materialize(comments_df.select("listing_id", words.alias("words")))
    )
    hashed_df = documents.select(
        "listing_id", transform("words", hash_bucket).alias("slots")
    )

    topics = _fit_topics(hashed_df, k, n_features, iterations)
    top_buckets = np.argsort(-topics, kind="stable")[:, :_NUM_TOP_WORDS]
    occurrences = documents.select(explode("words").alias("word")).withColumn(
        "slot", hash_bucket(col("word"))
    )
    word_counts = (
        occurrences.where(col("slot").isin(top_buckets.ravel().tolist()))
        .groupBy("slot", "word")
        .count()
    )
    word_by_bucket = dict(
        word_counts.groupBy("slot")
        .agg(max_by("word", struct("count", "word")))
        .collect()
    )
    top_words = lit(
        [
            " ".join(filter(None, map(word_by_bucket.get, buckets)))
            for buckets in top_buckets.tolist()
        ]
    )

    shares = hashed_df.mapInArrow(
        partial(_compute_review_shares, topics),
        "listing_id bigint, topic int, share double",
    )
    return shares.groupBy("listing_id", "topic").agg(
        top_words[col("topic")].alias("top_words"),
        count("*").alias("n_reviews"),
        avg("share").alias("share"),
    )


def _fit_topics(
    hashed_df: DataFrame, k: int, n_features: int, iterations: int
) -> np.ndarray:
    """Run EM and return each topic's probability distribution over the hash buckets."""
    topics = np.random.default_rng(0).gamma(2, size=(k, n_features)).astype(np.float32)
    for _ in range(iterations):
        shares = hashed_df.mapInArrow(
            partial(_compute_slot_shares, topics), "slot int, topic int, share double"
        )
        buckets, topic_ids, totals = (
            column.to_numpy()
            for column in shares.groupBy("slot", "topic").sum("share").toArrow()
        )
        topics = np.full_like(topics, _WORD_PRIOR)
        topics[topic_ids, buckets] += totals
        topics /= topics.sum(axis=1, keepdims=True)
    return topics


def _infer_topic_shares(
    topics: np.ndarray, buckets: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Infer the topic distribution of each review and the topic responsibilities of each word (the E-step)."""
    review_indices = pc.list_parent_indices(buckets).to_numpy()
    likelihood = topics.take(buckets.flatten().to_numpy(), axis=1)
    review_weights = np.ones((len(topics), len(buckets)))
    for _ in range(_INFERENCE_ITERATIONS):
        responsibilities = likelihood * review_weights.take(review_indices, axis=1)
        responsibilities /= responsibilities.sum(axis=0)
        review_weights = _MIX_PRIOR + np.array(
            [
                np.bincount(review_indices, shares, len(buckets))
                for shares in responsibilities
            ]
        )
    return review_weights / review_weights.sum(axis=0), responsibilities


def _compute_slot_shares(
    topics: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, inverse_indices = np.unique(
            batch["slots"].flatten().to_numpy(), return_inverse=True
        )
        totals = (
            np.bincount(inverse_indices, shares).astype(float)
            for shares in _infer_topic_shares(topics, batch["slots"])[1]
        )
        yield from _emit_topic_batches("slot", buckets, totals)


def _compute_review_shares(
    topics: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _emit_topic_batches(
            "listing_id",
            batch["listing_id"].cast(pa.int64()),
            _infer_topic_shares(topics, batch["slots"])[0],
        )


def _emit_topic_batches(
    key_col: str, keys: pa.Array | np.ndarray, shares: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for topic, share in enumerate(shares):
        yield pa.record_batch(
            {
                key_col: keys,
                "topic": np.full(len(keys), topic, np.int32),
                "share": share,
            }
        )


@query
def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the reviews and return each listing's topic distribution."""
    return compute_topic_distribution(read_reviews(spark, data_dir))
