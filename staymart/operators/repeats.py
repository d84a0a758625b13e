"""Find duplicate candidates by fingerprint, so that only those rows are shuffled at full width.

Equal rows have equal fingerprints, so a row with a unique fingerprint has no duplicate. Hash collisions are possible,
so rows that share a fingerprint must still be compared by value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_FINGERPRINTS = 2_000_000


def find_duplicate_fingerprints(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the fingerprints of `key` that occur more than once. Only one hash per row is shuffled."""
    return (
        rows.groupBy(F.xxhash64(*key).alias("_fingerprint"))
        .count()
        .filter("count > 1")
        .drop("count")
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], fingerprints_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into known-unique rows and duplicate candidates, without a shuffle.

    `fingerprints_df` is the materialized output of `find_duplicate_fingerprints` for these rows. If it is too large
    to broadcast, every row is treated as a candidate.
    """
    if fingerprints_df.count() > MAX_BROADCAST_FINGERPRINTS:
        return rows.limit(0), rows
    join_condition = F.xxhash64(*key) == F.col("_fingerprint")
    fingerprints_df = F.broadcast(fingerprints_df)
    return rows.join(fingerprints_df, join_condition, "left_anti"), rows.join(
        fingerprints_df, join_condition, "left_semi"
    )
