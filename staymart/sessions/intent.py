"""Session segmentation by changes in search intent."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.measures import added_up
from staymart.operators.numbering import add_running_totals
from staymart.operators.sessionize import attach_sessions, build_session_aggregates
from staymart.operators.skew import get_hot_group_threshold
from staymart.sessions.rule import GAP_SECONDS, VOLUME_MEASURES
from staymart.sources.scratch import materialize

# The three search facets and the columns that define each one.
SEARCH_FACETS = {
    "destination": ("destination_id",),
    "stay": ("checkin_date", "checkout_date"),
    "travellers": ("adults_cnt", "children_cnt", "room_cnt"),
}
_SEARCH_COLUMNS = [column for columns in SEARCH_FACETS.values() for column in columns]
_SESSION_KEYS = ["user_id", "session_start_ts"]


def split_by_intent(
    events: DataFrame, tolerated_changes: int = 0, date_tolerance_days: int = 3
) -> DataFrame:
    """Split sessions by search intent and return one row per segment.

    An event starts a new segment if more than `tolerated_changes` of the SEARCH_FACETS differ from their last
    non-null values in the session. Nulls and date shifts of at most `date_tolerance_days` do not count as changes.
    `opened_by` lists the changed facets; the search columns hold the segment's last non-null values.
    """
    searches = _number_searches(events)
    changed_facets = F.array_compact(
        F.array(
            *(
                F.when(_facet_changed(facet, date_tolerance_days), facet)
                for facet in SEARCH_FACETS
            )
        )
    )
    change_label = F.when(
        F.size(changed_facets) > tolerated_changes, F.array_join(changed_facets, "+")
    )
    labeled_searches = materialize(
        _with_previous_search(searches).select(
            *searches.columns, change_label.alias("change")
        )
    )
    flagged_searches = labeled_searches.selectExpr(
        "*", "int(change IS NOT NULL) AS changes"
    )
    return (
        add_running_totals(flagged_searches, _SESSION_KEYS, ["place"], ["changes"])
        .groupBy(*_SESSION_KEYS, F.expr("changes_so_far + 1 AS intent_no"))
        .agg(
            F.expr("coalesce(max(change), 'session_start') AS opened_by"),
            F.min("event_ts").alias("intent_start_ts"),
            F.max("event_ts").alias("intent_end_ts"),
            *map(_last_non_null, _SEARCH_COLUMNS),
            *map(added_up, VOLUME_MEASURES),
        )
    )


def _number_searches(events: DataFrame) -> DataFrame:
    """Return one row per user, timestamp and search, with its row number within the session as `place`."""
    order_by = ["event_ts", *_SEARCH_COLUMNS]
    searches = (
        events.groupBy("user_id", *order_by)
        .agg(*build_session_aggregates(VOLUME_MEASURES))
        .select("user_id", *order_by, *VOLUME_MEASURES)
    )
    session_searches = materialize(
        attach_sessions(searches, GAP_SECONDS, {}).select(
            *_SESSION_KEYS, *order_by, *VOLUME_MEASURES
        )
    )
    numbered_searches = add_running_totals(
        session_searches.withColumn("searches", F.lit(1)),
        _SESSION_KEYS,
        order_by,
        ["searches"],
    )
    return materialize(
        numbered_searches.selectExpr(
            *session_searches.columns, "searches_so_far AS place"
        )
    )


def _facet_changed(facet: str, date_tolerance_days: int) -> Column:
    def has_changed(column: str) -> Column:
        current = F.col(column)
        previous = F.col(f"previous_{column}")
        return (
            F.abs(F.datediff(current, previous)) > date_tolerance_days
            if facet == "stay"
            else current != previous
        )

    return reduce(or_, map(has_changed, SEARCH_FACETS[facet]))


def _last_non_null(column: str) -> Column:
    return F.expr(f"max_by({column}, if({column} IS NULL, NULL, place)) AS {column}")


def _with_previous_search(searches: DataFrame) -> DataFrame:
    """Add `previous_<column>`, the last non-null value in the session's preceding rows.

    Sessions can be arbitrarily long, so they are partitioned into blocks of bounded size. A window over one
    summary row per block forward-fills values from earlier blocks.
    """

    def get_previous_non_null(
        column: str, partition_by: list[str], order_by: str
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(preceding_window)

    block_keys = [*_SESSION_KEYS, "block"]
    searches = searches.selectExpr(
        "*", f"place div {get_hot_group_threshold(searches.sparkSession)} AS block"
    )
    prior_block_values = (
        searches.groupBy(*block_keys)
        .agg(*map(_last_non_null, _SEARCH_COLUMNS))
        .select(
            *block_keys,
            *(
                get_previous_non_null(column, _SESSION_KEYS, "block").alias(
                    f"carried_{column}"
                )
                for column in _SEARCH_COLUMNS
            ),
        )
        .filter("block > 0")
    )
    return searches.join(prior_block_values, block_keys, "left").withColumns(
        {
            f"previous_{column}": F.coalesce(
                get_previous_non_null(column, block_keys, "place"), f"carried_{column}"
            )
            for column in _SEARCH_COLUMNS
        }
    )
