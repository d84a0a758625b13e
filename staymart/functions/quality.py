"""Data quality rules for staged log rows. Rows are only flagged, never dropped or corrected."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymart.functions.dates import CALENDAR_START_DATE, CALENDAR_END_DATE

_DATE_COLUMNS_SQL = "event_date, checkin_date, checkout_date"

# Maps each published flag to its SQL predicate. A predicate that evaluates to null does not set the flag.
QUALITY_RULES = {
    "distance_is_missing": "orig_destination_distance IS NULL",
    "q_missing_checkin": "checkin_date IS NULL",
    "q_missing_checkout": "checkout_date IS NULL",
    "q_checkin_before_event": "checkin_date < event_date",
    "q_checkout_before_checkin": "checkout_date < checkin_date",
    "q_same_day_stay": "checkout_date = checkin_date",
    "q_zero_adults": "srch_adults_cnt = 0",
    "q_zero_rooms": "srch_rm_cnt = 0",
    "q_zero_travelers": "try_add(srch_adults_cnt, srch_children_cnt) = 0",
    "q_extreme_future_date": f"least({_DATE_COLUMNS_SQL}) < DATE '{CALENDAR_START_DATE}' OR greatest({_DATE_COLUMNS_SQL}) > DATE '{CALENDAR_END_DATE}'",
    "q_exact_duplicate": "duplicate_group_size > 1",
}


def quality_flag(name: str) -> Column:
    """Evaluate the named quality rule as a non-null boolean flag."""
    return F.expr(f"({QUALITY_RULES[name]}) IS TRUE")


def quality_issue_count() -> Column:
    """Count the quality flag columns that are true for the row."""
    return reduce(add, (F.expr(f"bigint({name})") for name in QUALITY_RULES))
