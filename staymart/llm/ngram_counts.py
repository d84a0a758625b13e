"""Batched lookups of corpus-wide n-gram counts for blocks of documents.

A model of the whole corpus is too large to broadcast, and a join with one row per token is many times the size of the
corpus, so lookups are batched (Brants et al., 2007). Each block sends its distinct n-grams and local counts to the
shards that own them. Each shard sums the counts it receives to form its partition of the model, then returns the
totals to each block in request order.

The numbers of blocks and shards both grow with the corpus, so the number of requests would grow quadratically, and
every block would send a frequent word to the same shard. Beyond a fixed fan-out, requests therefore pass through levels
of relays. Each relay aggregates a subset of senders' requests for one hash range and forwards them to its subranges.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.documents import checkpoint_and_clean_shuffles, stored_briefly

REQUEST_SCHEMA = "sender bigint, order bigint, shard bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "sender bigint, order bigint, shard bigint, counts binary, distinct bigint"
)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, so that small values take little space."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0))).reshape(-1, 1)
    return bytes([downcast.itemsize]) + zstandard.compress(
        downcast.view(np.uint8).T.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return planes.T.copy().view(f"u{packed[0]}").ravel().astype(np.uint64)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return unpack(packed).cumsum()


def plan_shard_levels(num_shards: int, fan_out: int) -> list[int]:
    """Return the number of hash ranges at each level.

    Uses the fewest levels that reach `num_shards` with a branching factor of at most `fan_out`.
    """
    depth = next(depth for depth in count(1) if fan_out**depth >= num_shards)
    branching_factor = next(
        factor for factor in count(1) if factor**depth >= num_shards
    )
    return [branching_factor**level for level in range(1, depth + 1)]


def build_count_requests(
    sender: int, order: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build `REQUEST_SCHEMA` rows from a sender's sorted, distinct n-gram hashes and counts (one column per model)."""
    shard_ids = (keys >> 32) * num_shards >> 32
    shard_starts = np.flatnonzero(np.diff(shard_ids.view(np.int64), prepend=-1))
    return pa.record_batch(
        {
            "sender": np.full(len(shard_starts), sender),
            "order": np.full(len(shard_starts), order),
            "shard": shard_ids[shard_starts].view(np.int64),
            "keys": [
                pack_sorted(shard_keys)
                for shard_keys in np.split(keys, shard_starts[1:])
            ],
            "counts": [
                pack(shard_counts)
                for shard_counts in np.split(counts, shard_starts[1:])
            ],
        }
    )


def resolve_count_requests(requests: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Return a checkpointed DataFrame of the corpus-wide `counts` for each request.

    Requests must target the first of the `levels` from `plan_shard_levels`. The `distinct` column sums to the number
    of distinct n-grams.
    """

    def aggregate_counts(shard_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(shard_requests)
        return merged.answered(merged.counts, len(merged.keys))

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(relay_requests)
        return pa.table(
            build_count_requests(
                relay_requests["relay"][0].as_py(),
                merged.order,
                merged.keys,
                merged.counts,
                levels[1],
            )
        )

    def route_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        merged = _MergedRequests(relay_requests)
        counts = extract_global_counts(responses, merged.order).reshape(
            merged.counts.shape
        )
        return merged.answered(counts, sum(responses["distinct"].to_pylist()))

    if len(levels) == 1:
        return checkpoint_and_clean_shuffles(
            requests.groupBy("order", "shard").applyInArrow(
                aggregate_counts, _RESPONSE_SCHEMA
            )
        )
    # Each hash range has as many relays as shards, so a relay receives no more n-grams than a shard would.
    relay_id = F.pmod(F.xxhash64("sender"), F.lit(levels[-1] // levels[0]))
    with stored_briefly(requests.withColumn("relay", relay_id)) as routed_requests:
        relay_groups = routed_requests.groupBy("relay", "order", "shard")
        child_responses = resolve_count_requests(
            relay_groups.applyInArrow(forward_requests, REQUEST_SCHEMA), levels[1:]
        )
        child_responses = child_responses.withColumn(
            "parent", F.expr(f"shard DIV {levels[1] // levels[0]}")
        )
        return checkpoint_and_clean_shuffles(
            relay_groups.cogroup(
                child_responses.groupBy("sender", "order", "parent")
            ).applyInArrow(route_responses, _RESPONSE_SCHEMA)
        )


def extract_global_counts(responses: pa.Table, order: int) -> np.ndarray:
    """Extract the counts for one n-gram order from all responses to a sender, sorted and flattened as requested."""
    shard_responses = responses.filter(responses["order"].to_numpy() == order).sort_by(
        "shard"
    )
    return np.concatenate(list(_unpack_arrays(shard_responses["counts"])))


class _MergedRequests:
    """The requests received by one relay or shard, merged into sorted, distinct `keys` with summed `counts`."""

    def __init__(self, requests: pa.Table):
        self.received = requests
        self.order = requests["order"][0].as_py()
        request_keys = [
            unpack_sorted(packed) for packed in requests["keys"].to_pylist()
        ]
        self.keys, key_indices = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        counts = np.concatenate(list(_unpack_arrays(requests["counts"]))).reshape(
            len(key_indices), -1
        )
        self.counts = np.column_stack(
            [np.bincount(key_indices, column).astype(np.int64) for column in counts.T]
        )
        self.places = np.split(
            key_indices, np.cumsum(list(map(len, request_keys)))[:-1]
        )

    def answered(self, counts: np.ndarray, num_distinct: int) -> pa.Table:
        """Build one response per request from `counts`, which has one row for each of `keys`."""
        responses = self.received.select(["sender", "order", "shard"])
        responses = responses.append_column(
            "counts", [[pack(counts[indices]) for indices in self.places]]
        )
        return responses.append_column(
            "distinct", [[num_distinct] + [0] * (len(self.places) - 1)]
        )


def _unpack_arrays(packed_arrays: pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (unpack(packed).view(np.int64) for packed in packed_arrays.to_pylist())
