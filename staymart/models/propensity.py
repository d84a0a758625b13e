"""Booking propensity model using only features available at search time."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.sources.scratch import materialize

# Categorical features; day counts are bucketed by powers of two. `cnt` is excluded to avoid target leakage.
FACTORS = {
    "lead_from_days": "bigint(pow(2, floor(log2(lead_days + 1)))) - 1",
    "stay_from_nights": "if(stay_nights < 8, stay_nights, bigint(pow(2, floor(log2(stay_nights)))))",
    "adults": "if(adults_cnt > 5, 5, adults_cnt)",
    "children": "if(children_cnt > 3, 3, children_cnt)",
    "rooms": "if(room_cnt > 3, 3, room_cnt)",
    "is_mobile": "is_mobile",
    "is_package": "is_package",
    "channel": "channel",
}
# Categories are hashed modulo this prime, which bounds the model size regardless of cardinality.
_HASH_BUCKETS = 2039
# L2 regularization: a normal prior with a standard deviation of 0.2 on every weight.
_PRIOR_PRECISION = 25.0
_MAX_LOG_ODDS = 20
_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression with one weight per category of each feature.

    Null is its own category, and unseen categories have weight 0. There is no minimum category frequency,
    because the prior shrinks the weights of rare categories towards 0.
    """

    base_rate: float
    intercept: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, events: DataFrame) -> "PropensityModel":
        """Fit the model on events whose `is_booking` is 0 or 1.

        Events are pre-aggregated by features and label, so training iterates over weighted rows, not the full log.
        """
        feature_indices = (
            F.expr(_feature_index_sql(name)).alias(name) for name in FACTORS
        )
        event_counts = materialize(
            events.groupBy(*feature_indices, "is_booking").count()
        )
        num_events, num_bookings = event_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(sum(count * is_booking), 0)"
        ).first()
        base_rate = (num_bookings + 0.5) / (num_events + 1)
        if num_bookings in (0, num_events):
            return cls(base_rate, math.log(base_rate / (1 - base_rate)), {})
        # Deterministic partitioning and row order make the floating-point sums, and so the weights, reproducible.
        event_counts = event_counts.repartition(
            1 + event_counts.count() // _CELLS_PER_TASK, *FACTORS
        ).sortWithinPartitions(*event_counts.columns)
        one_hot_cols = [f"{name}_indicators" for name in FACTORS]
        encoder = OneHotEncoder(
            inputCols=list(FACTORS), outputCols=one_hot_cols, dropLast=False
        ).fit(event_counts)
        train_df = VectorAssembler(
            inputCols=one_hot_cols, outputCol="features"
        ).transform(encoder.transform(event_counts))
        train_df = train_df.withColumnRenamed("is_booking", "label")
        reg_param = _PRIOR_PRECISION / num_events
        model = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, maxIter=30
        ).fit(train_df)
        weights = np.split(
            model.coefficients.toArray(), np.cumsum(encoder.categorySizes)
        )
        return cls(
            base_rate,
            model.intercept,
            {
                name: feature_weights.tolist()
                for name, feature_weights in zip(FACTORS, weights)
            },
        )

    def probability(self) -> Column:
        """Return the booking probability, strictly between 0 and 1, as a native column expression."""
        weight_literals = {
            name: ", ".join(f"{weight!r}D" for weight in weights)
            for name, weights in self.weights.items()
        }
        terms = (
            f"coalesce(get(array({weights}), {_feature_index_sql(name)}), 0)"
            for name, weights in weight_literals.items()
        )
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return F.expr(
            f"1 / (1 + exp(-greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})))"
        )

    def calibration(self, events: DataFrame, num_bins: int = 50) -> DataFrame:
        """Compute the observed booking rate and log loss on `events` per equal-width bin of predicted probability.

        The model beats the baseline where its loss is below `base_log_loss`, the loss from always predicting
        the base rate.
        """

        def log_loss(predicted: Column) -> Column:
            return F.avg(
                -F.log(
                    F.when(F.col("is_booking") == 1, predicted).otherwise(1 - predicted)
                )
            )

        return (
            events.withColumn("predicted", self.probability())
            .groupBy(
                (F.floor(F.col("predicted") * num_bins) / num_bins).alias(
                    "probability_from"
                )
            )
            .agg(
                F.count("*").alias("row_events"),
                F.avg("predicted").alias("predicted_rate"),
                F.avg("is_booking").alias("observed_rate"),
                log_loss(F.col("predicted")).alias("log_loss"),
                log_loss(F.lit(self.base_rate)).alias("base_log_loss"),
            )
        )


def _feature_index_sql(feature_name: str) -> str:
    """Return SQL for the index of an event's category in the feature's weights.

    Indices start at 1 because the encoder requires at least two categories.
    """
    return f"int(coalesce(2 + pmod({FACTORS[feature_name]}, {_HASH_BUCKETS}), 1))"
