"""Recommend listings based on the stays of similar guests.

Label propagation groups listings that share guests into communities (the `circle` column). Each
guest is assigned to the dominant community among their stays, and is recommended the listings most
popular with that community's guests. Cost is linear in the size of the history: there is no
guest-by-listing cross join and no pairwise self-join of a guest's listings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    when,
)

from stayframe.operators.groups import latest_per_key, top_rows_per_key
from stayframe.operators.joins import salted_join, detect_hot_keys
from stayframe.operators.ordering import with_running_columns
from stayframe.plans.views import read_reviews
from stayframe.registry import query
from stayframe.workspace import materialize_as_table

HISTORY_CUTOFF_DATE = date(2019, 7, 1)

_GUEST, _LISTING = ["reviewer_id"], ["listing_id"]
# A guest has affinity for a community only if they stay there this many times as often as expected by chance.
_LIFT = 10
_RANKS_PER_ROW = 4_096


class ListingCommunities:
    """Detects listing communities from a history of distinct (`reviewer_id`, `listing_id`) pairs."""

    def __init__(self, pairs: DataFrame):
        pairs = materialize_as_table(pairs)
        self._total = max(1, pairs.count())
        self._hot_guests = detect_hot_keys(pairs, _GUEST)
        self._hot_listings = detect_hot_keys(pairs, _LISTING)
        self.history = materialize_as_table(
            self._by_guest(
                pairs, pairs.groupBy(*_GUEST).agg(count("*").alias("n_stays"))
            )
        )
        visit_counts = pairs.groupBy(*_LISTING).agg(count("*").alias("n_visits"))
        self.listings = visit_counts.withColumns(
            {"circle": col("listing_id"), "volume": col("n_visits")}
        )

    def propagate(self, *, only_to_larger: bool = False) -> None:
        """Reassign each listing to the community with the most support from its guests' other stays.

        In the first iteration, two listings that share a guest would simply swap labels;
        `only_to_larger` breaks that symmetry.
        """
        stays = materialize_as_table(self._stays().where(col("n_stays") > 1))
        stay_votes = self._by_guest(stays, self._favourites(stays)).withColumn(
            "vote", _leave_one_out_vote()
        )
        vote_totals = stay_votes.groupBy(
            *_LISTING, "n_visits", "vote.circle", "vote.volume"
        ).agg(
            F.sum((col("vote.n_others") / col("n_stays")).cast("decimal(18,12)")).alias(
                "support"
            )
        )
        excess_support = col("support") - col("volume") / self._total * col("n_visits")
        best_communities = vote_totals.where(excess_support > 0).groupBy(*_LISTING)
        best_communities = best_communities.agg(
            max_by(struct("volume", "circle"), struct(excess_support, "circle")).alias(
                "winner"
            )
        )

        should_reassign = (
            col("winner") > struct("volume", "circle")
            if only_to_larger
            else col("winner").isNotNull()
        )
        new_community = (
            when(should_reassign, col("winner.circle"))
            .otherwise(col("circle"))
            .alias("circle")
        )
        assignments = materialize_as_table(
            self.listings.join(best_communities, _LISTING, "left").select(
                *_LISTING, "n_visits", new_community
            )
        )
        self.listings = salted_join(
            assignments,
            assignments.groupBy("circle").agg(F.sum("n_visits").alias("volume")),
            ["circle"],
        )

    def guests(self) -> DataFrame:
        """Return each guest's `n_stays` and community. Stays at less popular listings are weighted higher."""
        weight = F.sum(F.pow("n_visits", -0.5).cast("decimal(18,12)")).alias("weight")
        community_weights = (
            self._stays().groupBy(*_GUEST, "n_stays", "circle").agg(weight)
        )
        return materialize_as_table(
            latest_per_key(community_weights, _GUEST, ["weight", "circle"]).drop(
                "weight"
            )
        )

    def charts(self, guests: DataFrame) -> DataFrame:
        """Rank listings by popularity (`place`) among each community's guests, and globally under a null `circle`."""
        community_counts = self._by_guest(
            self._stays().drop("circle"), guests.select(*_GUEST, "circle")
        )
        community_counts = community_counts.groupBy(
            "circle", *_LISTING, "n_visits"
        ).count()
        global_counts = self.listings.select(
            *_LISTING, "n_visits", col("n_visits").alias("count")
        )
        popularity_df = community_counts.unionByName(
            global_counts, allowMissingColumns=True
        ).select(
            "circle",
            *_LISTING,
            (-col("count")).alias("by_circle"),
            (-col("n_visits")).alias("by_all"),
        )
        order_by = ["by_circle", "by_all", *_LISTING]
        ranked_df = with_running_columns(
            materialize_as_table(popularity_df), ["circle"], order_by, number="place"
        )
        return ranked_df.select("circle", "place", *_LISTING)

    def _stays(self) -> DataFrame:
        return salted_join(
            self.history, self.listings, _LISTING, hot_left=self._hot_listings
        )

    def _by_guest(self, stays: DataFrame, guests: DataFrame) -> DataFrame:
        return salted_join(stays, guests, _GUEST, hot_left=self._hot_guests)

    def _favourites(self, stays: DataFrame) -> DataFrame:
        """Return each guest's top two communities by affinity. Leaving one stay out can only promote the second."""
        volume = col("volume")
        size_bonus = volume / (volume + _LIFT) / 2
        affinity = (
            col("count") + size_bonus - volume / self._total * col("n_stays") * _LIFT
        )
        affinity_df = (
            stays.groupBy(*_GUEST, "n_stays", "circle", "volume")
            .count()
            .withColumn("liking", affinity)
        )
        top_communities = top_rows_per_key(
            affinity_df, _GUEST, [desc("liking"), desc("circle")], 2
        )
        return top_communities.groupBy(*_GUEST).agg(
            collect_list(struct("liking", "circle", "volume", "count")).alias("best")
        )


def _leave_one_out_vote() -> Column:
    """Return the guest's highest-affinity community, excluding the current stay."""

    def exclude_current_stay(candidate: Column) -> Column:
        own_count = (candidate.circle == col("circle")).cast("int")
        n_others = candidate["count"] - own_count
        fields = [
            candidate.circle.alias("circle"),
            candidate.volume.alias("volume"),
            n_others.alias("n_others"),
        ]
        return when(
            n_others > 0,
            struct((candidate.liking - own_count).alias("liking"), *fields),
        )

    return array_max(transform("best", exclude_current_stay))


def _generate_candidate_ranks(guests: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to `n_stays + k` of the community and global rankings, enough to cover a guest's top `k` unvisited listings."""
    max_rank = col("n_stays") + k
    rank_chunks = guests.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence("first", least(col("first") + _RANKS_PER_ROW - 1, max_rank))
    return (
        rank_chunks.repartition(*_GUEST, "first")
        .withColumn("place", explode(ranks))
        .select(*_GUEST, "place", explode(array("circle", lit(None))).alias("circle"))
    )


def recommend(
    reviews: DataFrame,
    cutoff_date: date = HISTORY_CUTOFF_DATE,
    k: int = 5,
    iterations: int = 4,
) -> DataFrame:
    """Rank up to `k` listings per guest that they hadn't reviewed before `cutoff_date`, using only earlier reviews."""
    communities = ListingCommunities(
        reviews.where(col("date") < cutoff_date)
        .select(*_GUEST, *_LISTING)
        .dropna()
        .distinct()
    )
    for iteration in range(iterations):
        communities.propagate(only_to_larger=iteration == 0)
    guests = communities.guests()
    candidates = salted_join(
        _generate_candidate_ranks(guests, k),
        communities.charts(guests),
        ["circle", "place"],
        match_nulls=True,
    )
    priority = F.min(struct(col("circle").isNull(), "place")).alias("merit")
    unvisited_df = (
        candidates.groupBy(*_GUEST, *_LISTING)
        .agg(priority)
        .join(communities.history, _GUEST + _LISTING, "left_anti")
    )
    return top_rows_per_key(unvisited_df, _GUEST, ["merit"], k).select(
        *_GUEST, "rank", *_LISTING
    )


@query
def recommend_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unvisited listings to each guest, based on stays before July 2019."""
    return recommend(read_reviews(spark, data_dir))
