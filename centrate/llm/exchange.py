"""Batched lookups of 64-bit keys. Requests are routed to the owning shards, and responses preserve request order.

With an all-to-all shuffle, a large corpus would produce one key per message, and a shard would receive a hot key
from every sender. Fan-out is therefore limited to a few thousand peers per task. With more shards than that,
requests pass through intermediate *combiners*: each receives one key range from a group of senders, merges duplicate
keys, and forwards the merged requests.
"""

from collections.abc import Callable, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from centrate.llm.arrays import binary_slices, flatten_bytes, run_starts
from centrate.llm.staging import Stage

BLOCK = "block"
RESPONSE_SCHEMA = f"shard long, {BLOCK} long, payload binary"
REQUEST_SCHEMA = f"{RESPONSE_SCHEMA}, keys binary"

# Above this fan-out, the row overhead of a message would be about as large as its keys.
MAX_FAN_OUT = 8192


class KeyLookup(NamedTuple):
    """A lookup definition: the record dtype sent per key and the function a shard uses to compute a value per record.

    ``merge`` maps integer fields to the ufuncs that aggregate them across otherwise identical records. Sums saturate.
    """

    record: np.dtype
    merge: Mapping[str, np.ufunc]
    respond: Callable[[np.ndarray], np.ndarray]


class Route(NamedTuple):
    """A routing plan for ``n_shards`` shards, where each next-hop destination covers ``span`` shards."""

    n_shards: int
    fan_out: int
    span: int

    @classmethod
    def to(cls, n_shards: int, max_fan_out: int) -> "Route":
        """Build the route with the fewest hops, using the same fan-out at each hop."""
        if max_fan_out < 2:
            raise ValueError("a task has to reach at least two others")
        n_hops = next(hops for hops in count(1) if max_fan_out**hops >= n_shards)
        fan_out = next(width for width in count(1) if width**n_hops >= n_shards)
        return cls(n_shards, fan_out, fan_out ** (n_hops - 1))

    def onward(self) -> "Route":
        """Return the remaining route after the next hop."""
        return self._replace(span=self.span // self.fan_out)

    def ask(self, sender_id: int, keys: np.ndarray, records: np.ndarray) -> dict:
        """Build ``REQUEST_SCHEMA`` columns from ascending keys and their records. Keys are sent only to combiners."""
        shards = ((keys >> 32) * np.uint64(self.n_shards) >> 32).astype(
            np.int64
        ) // self.span
        starts = run_starts(shards)
        offsets = np.append(starts, len(keys))
        return {
            "shard": shards[starts],
            BLOCK: np.full(len(starts), sender_id),
            "payload": _pack(records, offsets),
            "keys": (
                _pack(keys.astype(np.uint64), offsets)
                if self.span > 1
                else pa.nulls(len(starts), pa.binary())
            ),
        }


def process_requests(
    requests_df: DataFrame, lookup: KeyLookup, route: Route, stage: Stage
) -> DataFrame:
    """Route requests to their shards and return one ``RESPONSE_SCHEMA`` row per request, with a value per key."""
    if route.span == 1:
        return requests_df.groupBy("shard").applyInArrow(
            lambda requests: _process_shard_requests(requests, lookup), RESPONSE_SCHEMA
        )
    grouped_requests = _group_by_combiner(
        stage(requests_df), "shard", f"{BLOCK} div {route.fan_out}"
    )
    forwarded_df = grouped_requests.applyInArrow(
        lambda requests: RequestCombiner(requests, lookup).forward(route),
        REQUEST_SCHEMA,
    )
    grouped_responses = _group_by_combiner(
        process_requests(forwarded_df, lookup, route.onward(), stage),
        f"shard div {route.fan_out}",
        BLOCK,
    )
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        lambda requests, responses: RequestCombiner(requests, lookup).hand_back(
            responses
        ),
        RESPONSE_SCHEMA,
    )


def unpack_responses(responses: pa.Table, dtype: type) -> np.ndarray:
    """Return a sender's response values in the order of its requested keys."""
    return np.frombuffer(
        b"".join(responses.sort_by("shard")["payload"].to_pylist()), dtype
    )


class RequestCombiner:
    """Merges requests for one key range from a group of senders. The result is independent of arrival order."""

    def __init__(self, requests: pa.Table, lookup: KeyLookup):
        self._asked = requests.sort_by(BLOCK)
        keys, _ = _unpack(self._asked["keys"], np.dtype(np.uint64))
        records, self._bounds = _unpack(self._asked["payload"], lookup.record)
        order = np.argsort(keys, kind="stable")
        keys, records = keys[order], records[order]
        group_fields = [
            name for name in lookup.record.names if name not in lookup.merge
        ]
        starts = np.union1d(run_starts(keys), run_starts(records[group_fields]))
        self._keys = keys[starts]
        self._records = records[starts]
        for name, merge_func in lookup.merge.items():
            merged = merge_func.reduceat(records[name], starts, dtype=np.int64)
            self._records[name] = merged.clip(max=np.iinfo(lookup.record[name]).max)
        self._merged_into = np.empty_like(order)
        self._merged_into[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )

    def forward(self, route: Route) -> pa.Table:
        """Build the merged requests for the next hop."""
        group_id = self._asked[BLOCK][0].as_py() // route.fan_out
        return pa.table(route.onward().ask(group_id, self._keys, self._records))

    def hand_back(self, responses: pa.Table) -> pa.Table:
        """Expand the merged responses into one response per sender, in that sender's key order."""
        values = unpack_responses(responses, np.uint8)
        values = values.view(f"V{len(values) // len(self._keys)}")
        return _build_responses(self._asked, values[self._merged_into], self._bounds)


def _group_by_combiner(
    messages_df: DataFrame, key_range_expr: str, sender_group_expr: str
) -> GroupedData:
    group_cols = {
        "key_range": F.expr(key_range_expr),
        "senders": F.expr(sender_group_expr),
    }
    return messages_df.withColumns(group_cols).groupBy(*group_cols)


def _process_shard_requests(requests: pa.Table, lookup: KeyLookup) -> pa.Table:
    records, offsets = _unpack(requests["payload"], lookup.record)
    return _build_responses(requests, lookup.respond(records), offsets)


def _build_responses(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["shard", BLOCK]).append_column(
        "payload", _pack(values, offsets)
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_slices(values, offsets).cast(pa.binary())


def _unpack(packed: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize
