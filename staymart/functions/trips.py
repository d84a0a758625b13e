"""Buckets and segments that classify searches by trip type."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published bucket labels mapped to their inclusive lower bounds.
LEAD_TIME_BUCKETS = {
    "same_next_day": 0,
    "2_7": 2,
    "8_30": 8,
    "31_90": 31,
    "91_plus": 91,
}
STAY_LENGTH_BUCKETS = {"1": 1, "2_3": 2, "4_7": 4, "8_14": 8, "15_plus": 15}


def bucketize(column: str, lower_bounds: Mapping[str, int]) -> Column:
    """Return the value's bucket label; null if the value is null or below the first bucket."""
    branches = (
        f"WHEN {column} >= {bound} THEN '{label}'"
        for label, bound in reversed(lower_bounds.items())
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def party_segment() -> Column:
    """Classify the travel party; null if the traveller or room counts are invalid."""
    return F.expr("""
        CASE
            WHEN NOT valid_for_party_metrics THEN NULL
            WHEN party_size = 1 THEN 'solo'
            WHEN adults_cnt = 2 AND children_cnt = 0 THEN 'couple'
            WHEN has_children THEN 'family_with_children'
            ELSE 'group'
        END
        """)
