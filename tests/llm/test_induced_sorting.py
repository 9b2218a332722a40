"""Tests for the external priority queue and suffix sorter, checked against in-memory sorting."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from centrate.llm.external_queue import ExternalPriorityQueue, MemoryBudget, sort_by_key
from centrate.llm.induced_sorting import descending_suffixes
from tests.llm.corpora import prose

SPILL_BUDGET = MemoryBudget(array_bytes=64, batch_items=7)


def assert_matches_naive_suffix_sort(
    text: bytes, max_prefix: int, budget: MemoryBudget
) -> None:
    batches = list(
        descending_suffixes(np.frombuffer(text, np.uint8), 256, max_prefix, budget)
    )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_prefix] for start in expected_order]
    assert [
        position for positions, _ in batches for position in positions
    ] == expected_order
    assert [lcp_length for _, lcp_lengths in batches for lcp_length in lcp_lengths] == [
        len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"c", b"aaaa", b"abab", b"cabca", b"\x00", b"\xff"]
        ),
        max_size=40,
    ),
    st.sampled_from([1, 4, 300]),
    st.sampled_from([SPILL_BUDGET, MemoryBudget()]),
)
def test_suffix_order_and_lcp_match_naive_sort_on_repetitive_texts(
    parts, max_prefix, budget
):
    assert_matches_naive_suffix_sort(b"".join(parts), max_prefix, budget)


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a" * 3000,
        b"ab" * 1500,
        bytes(range(256)) * 3,
        (prose(1, 200) * 3 + prose(2, 300)).encode(),
    ],
    ids=["empty", "one run", "periodic", "rising", "prose"],
)
def test_sorts_suffixes_of_text_exceeding_memory_budget(text):
    assert_matches_naive_suffix_sort(
        text, 100, MemoryBudget(array_bytes=256, batch_items=128)
    )


def test_array_exceeding_memory_budget_spills_to_disk():
    assert isinstance(SPILL_BUDGET.array(100, np.int64).base, np.memmap)
    assert SPILL_BUDGET.array(8, np.int64).base is None


def test_queue_drains_in_stable_key_order_with_bounded_batches():
    keys = np.random.default_rng(0).integers(-3, 4, 1000)
    queue = ExternalPriorityQueue(2, len(keys), np.int32, SPILL_BUDGET)
    for indices in np.array_split(np.arange(len(keys)), 9):
        queue.push(np.stack([keys[indices], indices]))
    batches = list(queue.drain(40))
    assert max(batch.shape[1] for batch in batches) <= 60
    assert np.hstack(batches)[1].tolist() == np.argsort(keys, kind="stable").tolist()


def test_sort_by_key_handles_large_keys():
    assert sort_by_key(np.array([[2**62, 5, 2**62, -1], [0, 1, 2, 3]]))[
        1
    ].tolist() == [3, 1, 0, 2]
