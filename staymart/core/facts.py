"""Build the event and booking fact tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.core import distance
from staymart.core.dimensions import COMPOSITE_DIMENSIONS, build_dimension_members
from staymart.core.events import filter_eligible, with_labels
from staymart.runtime import run_concurrently
from staymart.sources.scratch import materialize

# Output columns of the two fact tables.
EVENT_COLUMNS = (
    "event_id",
    "source_row_id",
    "source_dataset",
    "event_ts",
    "event_date_key",
    "event_hour_key",
    "checkin_date_key",
    "checkout_date_key",
    "user_id",
    "user_location_id",
    "platform_id",
    "destination_id",
    "hotel_market_id",
    "hotel_cluster_id",
    "search_params_id",
    "channel",
    "is_mobile",
    "is_package",
    "is_booking",
    "cnt",
    "lead_days",
    "stay_nights",
    "party_size",
    "has_children",
    "booking_value_proxy",
    *distance.DISTANCE_COLUMNS,
    "valid_for_lead_time",
    "valid_for_stay_length",
    "valid_for_party_metrics",
    "quality_issue_count",
)
BOOKING_COLUMNS = (
    "event_id",
    "user_id",
    "user_location_id",
    "platform_id",
    "destination_id",
    "hotel_market_id",
    "hotel_cluster_id",
    "event_date_key",
    "checkin_date_key",
    "checkout_date_key",
    "is_package",
    "lead_days",
    "stay_nights",
    "distance_filled",
    "booking_value_proxy",
)


def build_composite_dimensions(
    events: DataFrame, names: Iterable[str] = tuple(COMPOSITE_DIMENSIONS)
) -> dict[str, DataFrame]:
    """Build the requested composite dimension tables, keyed by name."""
    names = list(names)
    return dict(
        zip(
            names,
            build_dimension_members(
                events, [COMPOSITE_DIMENSIONS[name] for name in names]
            ),
        )
    )


def with_dimension_keys(
    events: DataFrame, dimension_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the surrogate key of each given composite dimension without dropping or duplicating events."""
    for name, table in dimension_tables.items():
        events = COMPOSITE_DIMENSIONS[name].resolve(events, table)
    return events


@dataclass(frozen=True)
class Lookups:
    """Materialized lookup tables for enriching events with dimension keys and imputed distances."""

    members: Mapping[str, DataFrame]
    medians: DataFrame
    errors: DataFrame
    fills: DataFrame
    holdout: DataFrame | None = None

    @classmethod
    def of(
        cls,
        events: DataFrame,
        levels: Sequence[distance.ImputationLevel] = distance.LEVELS,
        dimensions: Iterable[str] = tuple(COMPOSITE_DIMENSIONS),
    ) -> "Lookups":
        """Build the lookups from events with IDs, computing medians at `levels`.

        `levels` must include the applied imputation levels. When all levels are requested, the `holdout`
        errors are also materialized so that validation can reuse them.
        """
        spark = events.sparkSession
        medians, dimension_tables = run_concurrently(
            spark,
            lambda: materialize(
                distance.compute_group_medians_with_holdout(events, levels)
            ),
            lambda: build_composite_dimensions(events, dimensions),
        )

        def compute_errors() -> tuple[DataFrame, DataFrame]:
            holdout_errors = distance.compute_holdout_errors(events, medians, levels)
            if levels == distance.LEVELS:
                holdout_errors = distance.materialize_errors(holdout_errors)
            return holdout_errors, materialize(
                distance.compute_mae_by_level(holdout_errors)
            )

        (holdout_errors, mae_by_level), imputation_lookup = run_concurrently(
            spark,
            compute_errors,
            lambda: materialize(distance.build_imputation_lookup(events, medians)),
        )
        return cls(
            dimension_tables, medians, mae_by_level, imputation_lookup, holdout_errors
        )

    def apply(self, events: DataFrame) -> DataFrame:
        """Add the imputed distance, its provenance and the dimension keys to each event."""
        imputed = distance.apply_imputation_lookup(events, self.fills)
        return with_dimension_keys(
            distance.with_expected_error(imputed, self.errors), self.members
        )


def build_event_fact(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per event, with surrogate keys in place of natural keys."""
    return lookups.apply(events).select(*EVENT_COLUMNS)


def build_booking_fact(keyed_events: DataFrame) -> DataFrame:
    """Return one row per booking event, including those with invalid dates or traveller counts."""
    return keyed_events.filter("is_booking = 1").selectExpr(
        "event_id AS booking_id", *BOOKING_COLUMNS
    )


def get_eligible_events_from_fact(
    event_fact: DataFrame, dimension_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return eligible, labelled events from a stored event fact, joining the dimensions to restore natural keys."""
    events = filter_eligible(event_fact).selectExpr("*", "date(event_ts) AS event_date")
    for name, table in dimension_tables.items():
        dimension = COMPOSITE_DIMENSIONS[name]
        missing_columns = [
            column for column in dimension.codes if column not in events.columns
        ]
        # Deduplicating on the join key lets Spark eliminate the join when none of the joined columns are used.
        # The rebalance hint gives a shuffle join its own exchange, without which skewed keys are not split.
        lookup = (
            table.select(dimension.key, *missing_columns)
            .dropDuplicates([dimension.key])
            .hint("rebalance")
        )
        events = events.join(lookup, dimension.key, "left")
    return with_labels(events)
