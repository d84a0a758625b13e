"""Build imputed events and distance medians directly from the raw logs.

No mart exposes event IDs, so runs that don't persist the core layer can skip the sort that assigns them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.core import distance
from staymart.core.dimensions import COMPOSITE_DIMENSIONS
from staymart.core.events import (
    ELIGIBILITY_PREDICATE,
    to_events,
    build_deduplicated_events,
    union_logs_with_core_names,
    with_labels,
)
from staymart.core.facts import build_composite_dimensions, with_dimension_keys
from staymart.core.staging import deduplicate_logs
from staymart.runtime import run_concurrently
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize

_OUTCOME_COLUMNS = ("cnt", "is_booking", "is_package", "booking_value_proxy")
_REQUIRED_COLUMNS = (
    "user_id",
    "date_key",
    "destination_id",
    "distance_raw",
    *_OUTCOME_COLUMNS,
)


def build_imputed_events(
    raw: RawTables, *columns: str, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Return eligible events with imputed distances, keys for `dimensions`, outcome columns and extra `columns`.

    Both logs are deduplicated once and materialized, because the median computation also reads them. Callers
    that reuse the result should `materialize` it so that the lookup joins run only once.
    """
    logs = raw.train, raw.test
    natural_keys = [
        column for name in dimensions for column in COMPOSITE_DIMENSIONS[name].codes
    ]
    input_columns = dict.fromkeys(
        [*_REQUIRED_COLUMNS, *distance.get_grouping_columns(), *natural_keys, *columns]
    )

    def materialize_events() -> DataFrame:
        labelled = with_labels(to_events(deduplicate_logs(*logs)))
        return materialize(
            labelled.selectExpr(
                f"{ELIGIBILITY_PREDICATE} AS is_eligible", *input_columns
            ),
            compact=True,
        )

    events, dimension_tables = run_concurrently(
        raw.spark,
        materialize_events,
        lambda: build_composite_dimensions(
            union_logs_with_core_names(*logs), dimensions
        ),
    )
    imputed = distance.impute_missing_distances(
        events.filter("is_eligible"), distance.compute_group_medians(events)
    )
    surrogate_keys = [COMPOSITE_DIMENSIONS[name].key for name in dimensions]
    output_columns = dict.fromkeys(
        [
            *_REQUIRED_COLUMNS,
            *columns,
            *surrogate_keys,
            "distance_filled",
            "distance_is_imputed",
        ]
    )
    return with_dimension_keys(imputed, dimension_tables).select(*output_columns)


def build_imputation_medians(raw: RawTables) -> DataFrame:
    """Compute and materialize the group medians used for distance imputation."""
    events_with_distance = build_deduplicated_events(raw.train, raw.test).filter(
        "distance_raw IS NOT NULL"
    )
    return materialize(
        distance.compute_group_medians(
            materialize(
                events_with_distance.select(
                    "distance_raw", *distance.get_grouping_columns()
                )
            )
        )
    )
