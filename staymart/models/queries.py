"""Queries that fit models on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.core.events import eligible_events, build_eligible_events_with_ids
from staymart.models.components import compute_principal_components
from staymart.models.neighbours import find_nearest_neighbours
from staymart.models.propensity import PropensityModel
from staymart.models.recommendations import recommend_clusters
from staymart.models.segments import assign_stable_segments
from staymart.models.vectors import build_feature_vectors
from staymart.operators.aggregates import summarize
from staymart.sources.raw import RawTables

# Models are trained on events before this date and evaluated on the rest, to avoid temporal leakage.
VALIDATION_START = date(2014, 7, 1)


def destination_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the latent destination features to three principal components and report the explained variance."""
    return compute_principal_components(
        build_feature_vectors(RawTables(spark, data_dir).destinations)
    )


def destination_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each destination."""
    return find_nearest_neighbours(
        build_feature_vectors(RawTables(spark, data_dir).destinations)
    )


def destination_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster destinations into eight segments and add each destination's event and booking counts."""
    raw = RawTables(spark, data_dir)
    demand = summarize(
        eligible_events(raw.train), ["destination_id"], "row_events", "bookings"
    )
    segments = assign_stable_segments(build_feature_vectors(raw.destinations))
    return segments.join(demand, "destination_id", "left").fillna(
        0, ["row_events", "bookings"]
    )


def recommend_hotel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five hotel clusters per destination and evaluate them on held-out bookings."""
    return recommend_clusters(
        eligible_events(RawTables(spark, data_dir).train), VALIDATION_START
    )


def _split_and_fit(events: DataFrame) -> tuple[PropensityModel, DataFrame]:
    """Split labelled events by date, fit on the training set, and return the model and the validation set."""
    events = events.filter("is_booking IN (0, 1)")
    is_validation = F.col("event_date") >= F.lit(VALIDATION_START)
    return PropensityModel.fit(events.filter(~is_validation)), events.filter(
        is_validation
    )


def booking_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the booking probability of each validation event with a model trained on earlier events."""
    model, validation_df = _split_and_fit(
        build_eligible_events_with_ids(RawTables(spark, data_dir).train)
    )
    probability = model.probability().alias("booking_probability")
    return validation_df.select(
        "source_row_id", "user_id", "event_ts", "is_booking", probability
    )


def booking_propensity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the propensity model by comparing predicted and observed booking rates on the validation set."""
    model, validation_df = _split_and_fit(
        eligible_events(RawTables(spark, data_dir).train)
    )
    return model.calibration(validation_df)
