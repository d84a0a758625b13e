"""Recommend the hotel clusters most likely to be booked for each destination."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.measures import added_up
from staymart.operators.aggregates import summarize, top_n_per_group
from staymart.sources.scratch import materialize

BOOKING_WEIGHTS = (1, 2, 4, 8, 16)
_CELL_KEYS = ["destination_id", "hotel_cluster_id"]


def recommend_clusters(
    events: DataFrame,
    split_date: date,
    top_n: int = 5,
    booking_weights: Sequence[int] = BOOKING_WEIGHTS,
    tuning_days: int = 150,
) -> DataFrame:
    """Recommend `top_n` clusters per destination based on the events before `split_date`.

    A cluster scores 1 per click at the destination, plus a tuned weight per booking. The weight is selected from
    `booking_weights` by validating on the last `tuning_days` before `split_date`, after training on earlier events.
    `test_score` is the mean reciprocal rank (MRR) of the clusters booked on or after `split_date`.
    """
    event_date = F.col("event_date")
    period = (
        F.when(event_date < split_date - timedelta(tuning_days), "early")
        .when(event_date < split_date, "tuning")
        .otherwise("test")
    )
    valid_events = events.dropna(subset=_CELL_KEYS).withColumn("period", period)
    event_counts = materialize(
        summarize(valid_events, ["period", *_CELL_KEYS], "row_events", "bookings")
    )

    candidate_rankings = _rank_clusters(
        event_counts, event_counts.filter("period = 'early'"), booking_weights, top_n
    )
    mrr_by_weight = dict(
        _compute_mean_reciprocal_rank(
            candidate_rankings, event_counts.filter("period = 'tuning'")
        ).collect()
    )
    best_weight = max(
        booking_weights, key=lambda weight: round(mrr_by_weight.get(weight) or 0, 9)
    )

    rankings = materialize(
        _rank_clusters(
            event_counts, event_counts.filter("period <> 'test'"), [best_weight], top_n
        )
    )
    test_score = (
        _compute_mean_reciprocal_rank(rankings, event_counts.filter("period = 'test'"))
        .select("score")
        .scalar()
    )
    return rankings.select(
        "destination_id",
        "position",
        F.col("hotel_cluster_id").alias("hotel_cluster"),
        test_score.alias("test_score"),
    )


def _rank_clusters(
    event_counts: DataFrame,
    train_df: DataFrame,
    booking_weights: Sequence[int],
    top_n: int,
) -> DataFrame:
    """Return the `top_n` clusters for each booking weight and each destination in `event_counts`.

    The globally most popular clusters get a fractional pseudo-count at every destination, which breaks ties
    and provides a fallback for rare and cold-start destinations.
    """
    popularity = train_df.groupBy("hotel_cluster_id").agg(added_up("row_events"))
    popular_cluster_ids = [
        row[0]
        for row in popularity.orderBy(F.desc("row_events"), "hotel_cluster_id").take(
            top_n
        )
    ]
    fallbacks = (
        event_counts.select("destination_id")
        .distinct()
        .select("*", F.posexplode(F.lit(popular_cluster_ids).cast("array<bigint>")))
        .selectExpr(
            "destination_id",
            "col AS hotel_cluster_id",
            "1 / (pos + 2) AS row_events",
            "0L AS bookings",
        )
    )
    scored_df = (
        fallbacks.unionByName(train_df.drop("period"))
        .groupBy(*_CELL_KEYS)
        .agg(added_up("row_events"), added_up("bookings"))
        .withColumn("weight", F.explode(F.lit(list(booking_weights))))
        .selectExpr(
            "weight", *_CELL_KEYS, "row_events + (weight - 1) * bookings AS points"
        )
    )
    return top_n_per_group(
        scored_df,
        ["weight", "destination_id"],
        [F.desc("points"), "hotel_cluster_id"],
        top_n,
    )


def _compute_mean_reciprocal_rank(
    rankings: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute the mean of 1 / position over the held-out bookings, per weight. Unranked clusters score 0."""
    reciprocal_rank_sums = (
        rankings.join(holdout_df, _CELL_KEYS, "left")
        .groupBy("weight")
        .agg(F.expr("sum(bookings / position) AS hits"))
    )
    total_bookings = holdout_df.agg(F.sum("bookings")).scalar()
    return reciprocal_rank_sums.select(
        "weight",
        F.try_divide(F.expr("coalesce(hits, 0)"), total_bookings).alias("score"),
    )
