"""Tests for direct and relayed key lookups, checked against locally computed counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from centrate.llm.exchange import (
    BLOCK,
    MAX_FAN_OUT,
    KeyLookup,
    RequestCombiner,
    Route,
    process_requests,
    unpack_responses,
)
from centrate.llm.staging import staging

COUNT_RECORD_DTYPE = np.dtype([("name", "<u8"), ("count", "u1")])
SUM_REDUCERS = {"count": np.add}


def build_request_table(
    route: Route, sender: int, keys, names=None, count: int = 1
) -> pa.Table:
    records = np.array(
        [(name, count) for name in (keys if names is None else names)],
        COUNT_RECORD_DTYPE,
    )
    return pa.table(route.ask(sender, np.array(keys, np.uint64), records))


@pytest.mark.parametrize("max_fan_out", [20, 3], ids=["direct", "two relays"])
def test_senders_receive_totals_and_hot_key_fan_in_is_bounded(spark, max_fan_out):
    def encode_totals_and_request_counts(records: np.ndarray) -> np.ndarray:
        group_ids = np.unique(records["name"], return_inverse=True)[1]
        return (
            100 * np.bincount(group_ids, records["count"]) + np.bincount(group_ids)
        ).astype(np.int32)[group_ids]

    rng = np.random.default_rng(0)
    hot_key, *other_keys = rng.integers(0, 2**64, 500, np.uint64)
    keys_by_sender = [
        sorted({hot_key, *rng.choice(other_keys, 3 * sender)}) for sender in range(39)
    ] + [[]]
    route = Route.to(20, max_fan_out)
    expected_totals = Counter(key for keys in keys_by_sender for key in keys)
    requests_df = spark.createDataFrame(
        pa.concat_tables(
            build_request_table(route, *request)
            for request in enumerate(keys_by_sender)
        )
    )
    with staging(spark, "test") as stage:
        responses = process_requests(
            requests_df,
            KeyLookup(
                COUNT_RECORD_DTYPE, SUM_REDUCERS, encode_totals_and_request_counts
            ),
            route,
            stage,
        ).toArrow()
    for sender, keys in enumerate(keys_by_sender):
        totals, request_counts = np.divmod(
            unpack_responses(responses.filter(pc.field(BLOCK) == sender), np.int32), 100
        )
        assert totals.tolist() == [expected_totals[key] for key in keys]
        assert request_counts.max(initial=0) <= 2 * max_fan_out


def test_combiner_saturates_sums_and_does_not_merge_key_collisions():
    route = Route.to(9, 3)
    requests = [
        build_request_table(route, sender, [5], [name], count=200)
        for sender, name in enumerate([1, 1, 2])
    ]
    for ordered_requests in (requests, requests[::-1]):
        (payload,) = RequestCombiner(
            pa.concat_tables(ordered_requests),
            KeyLookup(COUNT_RECORD_DTYPE, SUM_REDUCERS, len),
        ).forward(route)["payload"]
        assert np.frombuffer(payload.as_py(), COUNT_RECORD_DTYPE).tolist() == [
            (1, 255),
            (2, 200),
        ]


def test_single_relay_reaches_millions_of_shards_with_bounded_fan_out():
    route = Route.to(25_000_000, MAX_FAN_OUT)
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64))
    assert len(build_request_table(route, 0, keys)) <= route.fan_out == 5000
    assert (
        route.onward().span
        == Route.to(MAX_FAN_OUT, MAX_FAN_OUT).span
        == Route.to(1, 2).span
        == 1
    )
