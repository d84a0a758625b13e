"""Join strategy for lookup tables that are much smaller than the main table but grow with it."""

from pyspark.sql import DataFrame

from staymart.llm.documents import checkpoint_and_clean_shuffles


def materialize_lookup(lookup: DataFrame, max_broadcast_rows: int = 2**21) -> DataFrame:
    """Checkpoint a lookup table and hint a broadcast join if it is small enough, or a shuffle hash join otherwise.

    The row limit assumes narrow rows of a few numeric values each.
    """
    checkpointed = checkpoint_and_clean_shuffles(lookup)
    return checkpointed.hint(
        "broadcast" if checkpointed.count() <= max_broadcast_rows else "shuffle_hash"
    )
