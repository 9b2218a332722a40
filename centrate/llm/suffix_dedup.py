"""Exact byte-level substring deduplication using suffix arrays over content-partitioned shards.

A *window* is ``min_length`` consecutive bytes of a document. Its *anchor* (minimizer) is its lowest-hashing substring
of a third of that length, so identical windows have identical anchors and adjacent windows usually share one. Each
anchor is assigned an *owner*, one of the documents containing it. Runs of windows are partitioned by owner as
*excerpts*, so all occurrences of a window land in the same suffix array and duplicated passages stay contiguous.
"""

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.llm.arrays import (
    covered_mask,
    doubling_steps,
    flatten_bytes,
    ranks_within_groups,
    run_starts,
    mix_hash64,
    true_runs,
    window_hashes,
)
from centrate.llm.blocks import Block, BlockedCorpus
from centrate.llm.corpus import ID, corpus_position
from centrate.llm.exchange import (
    BLOCK,
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    KeyLookup,
    process_requests,
    unpack_responses,
)
from centrate.llm.expressions import SPANS
from centrate.llm.external_queue import MemoryBudget, create_spill_file
from centrate.llm.groups import with_group_aggregates
from centrate.llm.induced_sorting import descending_suffixes
from centrate.llm.staging import Stage, keep, staging

_KEY_COUNT_RECORD = np.dtype([("key", "<u8"), ("owner", "<i4"), ("count", "<u2")])
_MAX_COUNT = 2**16 - 1

# Sentinels returned instead of an owner for unique keys and hot keys.
_UNIQUE, _CROWDED = -1, -2

_MAX_EXCERPT_WINDOWS = 4096
_WINDOWS_PER_HASH_BATCH = 1 << 14

_EXCERPT_SCHEMA = f"{ID} long, start int, owner int, digest binary, content binary"
_DUPLICATE_SPAN_SCHEMA = f"{ID} long, start long, end long"
_RESULT_SCHEMA = (
    f"{ID} long, kept binary, n_bytes long, n_removed long, removed_spans {SPANS}"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    crowd: int = 512,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 2 << 20,
    budget: MemoryBudget = MemoryBudget(),
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove bytes covered by any substring of ``min_length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same document (overlap is
    allowed). Substrings never span documents and are matched on the original input. Windows whose anchor is unique in
    the corpus cannot repeat and are not sharded. Anchors that occur more than ``crowd`` times are hot keys: their
    windows are partitioned by full content so that boilerplate does not skew the shards. Each shard is sorted within
    ``budget``, spilling to disk if needed. The sizing parameters do not affect the result.

    Returns ``doc_id``, ``kept`` (the remaining bytes; removal may split a multi-byte character), ``n_bytes`` (original
    size), ``n_removed`` and ``removed_spans`` (maximal byte ranges).

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with a null id are dropped; rows
    with the same id are deduplicated by keeping the greatest text. Other columns are ignored. Texts are never
    truncated, and empty input produces an empty result.
    """
    if min_length < 2 or not 0 < crowd < _MAX_COUNT:
        raise ValueError(
            f"min_length must be at least 2, and crowd between 1 and {_MAX_COUNT - 1}"
        )
    corpus = BlockedCorpus(docs, block_bytes, max_fan_out)
    with staging(docs.sparkSession, "excerpts") as stage:
        excerpts_df = _route_excerpts(corpus, min_length, crowd, stage)
        duplicate_spans_df = keep(
            _find_duplicate_spans(excerpts_df, min_length, shard_bytes, budget),
            "repeated-bytes",
        )
    return corpus.map_with(
        duplicate_spans_df.withColumn(BLOCK, corpus.block_of_document()),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _route_excerpts(
    corpus: BlockedCorpus, length: int, crowd: int, stage: Stage
) -> DataFrame:
    """Extract runs of candidate duplicate windows and assign each an owner to partition by."""

    def look_up_owners(requests_df: DataFrame, hot_key_threshold: float) -> DataFrame:
        lookup = KeyLookup(
            _KEY_COUNT_RECORD,
            {"owner": np.minimum, "count": np.add},
            lambda key_counts: _resolve_owners(key_counts, hot_key_threshold),
        )
        return process_requests(requests_df, lookup, corpus.route, stage)

    anchor_requests_df = corpus.map(
        lambda block: _Router(block, length).ask_about_anchors(), REQUEST_SCHEMA
    )
    anchor_owners_df = stage(look_up_owners(anchor_requests_df, crowd)).withColumn(
        "whole", F.lit(False)
    )
    window_requests_df = corpus.map_with(
        anchor_owners_df,
        lambda block, responses: _Router(block, length).ask_about_crowded(responses),
        REQUEST_SCHEMA,
    )
    window_owners_df = look_up_owners(window_requests_df, np.inf).withColumn(
        "whole", F.lit(True)
    )
    owners_df = anchor_owners_df.union(window_owners_df)
    return stage(
        corpus.map_with(
            owners_df,
            lambda block, responses: _Router(block, length).excerpts(responses),
            _EXCERPT_SCHEMA,
        )
    )


def _find_duplicate_spans(
    excerpts_df: DataFrame, length: int, shard_bytes: int, budget: MemoryBudget
) -> DataFrame:
    """Return the byte spans to remove. Exact copies of an earlier excerpt are removed in full and skip the sort."""
    n_bytes = excerpts_df.agg(F.sum(F.octet_length("content"))).first()[0] or 1
    position = corpus_position("start")
    with_first_position_df = with_group_aggregates(
        excerpts_df, ["digest"], [F.min(position).alias("first_place")], position
    )
    exact_duplicates_df = with_first_position_df.where(
        position > F.col("first_place")
    ).withColumn("end", F.col("start") + F.octet_length("content"))
    shards_df = (
        with_first_position_df.where(position == F.col("first_place"))
        .repartition(ceil(n_bytes / shard_bytes), "owner")
        .sortWithinPartitions(ID, "start")
        .select(ID, "start", "content")
    )
    shard_spans_df = shards_df.mapInArrow(
        lambda batches: _find_duplicates_in_shard(batches, length, budget),
        _DUPLICATE_SPAN_SCHEMA,
    )
    return shard_spans_df.unionByName(exact_duplicates_df.select(ID, "start", "end"))


def _resolve_owners(key_counts: np.ndarray, crowd: float) -> np.ndarray:
    """Return, for each record, its key's minimum owner across blocks, or a sentinel if the key is unique or hot."""
    _, group_ids = np.unique(key_counts["key"], return_inverse=True)
    counts = np.bincount(group_ids, key_counts["count"])
    owners = _min_by_group(key_counts["owner"], group_ids, len(counts))
    return np.select([counts == 1, counts > crowd], [_UNIQUE, _CROWDED], owners).astype(
        np.int32
    )[group_ids]


def _min_by_group(
    owners: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_owners = np.full(n_groups, np.iinfo(np.int32).max, np.int32)
    np.minimum.at(min_owners, group_ids, np.ascontiguousarray(owners))
    return min_owners


class _Runs(NamedTuple):
    """Ranges of window start offsets in a block, each with a hash key."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def where(self, mask: np.ndarray) -> "_Runs":
        return _Runs(*(column[mask] for column in self))


class _Router:
    """Groups a block's windows into runs that share an anchor occurrence and routes them to their owners."""

    def __init__(self, block: Block, length: int):
        self._block, self._length = block, length
        self._content = b"".join(block.texts)
        self._bytes = np.frombuffer(self._content, np.uint8)
        self._bounds = np.cumsum([0, *map(len, block.texts)])
        self._anchors = self._anchor_runs()

    def ask_about_anchors(self) -> dict:
        return self._tally(self._anchors.starts, self._anchors.keys)

    def ask_about_crowded(self, responses: pa.Table) -> dict:
        hot_windows, hashes = self._crowded_windows(
            _get_responses_for_keys(self._anchors.keys, responses)
        )
        return self._tally(hot_windows.starts, hashes)

    def excerpts(self, responses: pa.Table) -> dict:
        """Build the block's excerpts. Hot-key runs are split at each anchor change, so most yield identical excerpts."""
        anchor_owners = _get_responses_for_keys(
            self._anchors.keys, responses.filter(~pc.field("whole"))
        )
        hot_windows, hashes = self._crowded_windows(anchor_owners)
        regular_runs = _merge_adjacent_runs(
            self._anchors._replace(keys=anchor_owners), anchor_owners
        )
        hot_runs = _merge_adjacent_runs(
            hot_windows,
            _get_responses_for_keys(hashes, responses.filter(pc.field("whole"))),
        )
        starts, ends, owners = map(np.concatenate, zip(regular_runs, hot_runs))
        contents = [
            self._content[start : end + self._length - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        doc_indices = self._documents_at(starts)
        return {
            ID: self._block.ids[doc_indices],
            "start": starts - self._bounds[doc_indices],
            "owner": owners,
            "digest": list(map(xxhash.xxh3_128_digest, contents)),
            "content": contents,
        }

    def _anchor_runs(self) -> _Runs:
        """Split windows into runs by anchor. A run also ends where its anchor recurs, so it has no duplicate windows."""
        anchor_length = max(1, self._length // 3)
        n_candidates = self._length - anchor_length + 1
        n_windows = max(0, len(self._bytes) - self._length + 1)
        window_ends = np.maximum(self._bounds[1:] - self._length + 1, self._bounds[:-1])
        is_start = np.zeros(len(self._bytes) + 1, bool)
        is_start[self._bounds] = is_start[window_ends] = True
        keys = [np.empty(0, np.uint64)]
        for batch_start in range(0, n_windows, _WINDOWS_PER_HASH_BATCH):
            batch_end = min(batch_start + _WINDOWS_PER_HASH_BATCH, n_windows)
            min_hashes = hashes = window_hashes(
                self._bytes[batch_start : batch_end + self._length], anchor_length
            )
            for step in doubling_steps(n_candidates):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            is_start[batch_start + 1 : batch_start + len(min_hashes)] |= (
                min_hashes[1:] != min_hashes[:-1]
            ) | (min_hashes[1:] == hashes[n_candidates:])
            keys.append(
                min_hashes[: batch_end - batch_start][is_start[batch_start:batch_end]]
            )
        starts = np.flatnonzero(is_start[:n_windows])
        runs = _Runs(
            starts, np.append(starts, n_windows)[1:], mix_hash64(np.concatenate(keys))
        )
        return runs.where(starts < window_ends[self._documents_at(starts)])

    def _crowded_windows(self, anchor_owners: np.ndarray) -> tuple[_Runs, np.ndarray]:
        """Return a single-window run and a full-content hash for each window whose anchor is a hot key."""
        runs = self._anchors.where(anchor_owners == _CROWDED)
        run_lengths = runs.ends - runs.starts
        starts = np.repeat(runs.starts, run_lengths) + ranks_within_groups(run_lengths)
        is_covered = covered_mask(
            len(self._bytes), runs.starts, runs.ends + self._length - 1
        )
        hashes = window_hashes(self._bytes[is_covered], self._length)[
            np.flatnonzero(is_covered).searchsorted(starts)
        ]
        return _Runs(starts, starts + 1, np.repeat(runs.keys, run_lengths)), hashes

    def _tally(self, starts: np.ndarray, keys: np.ndarray) -> dict:
        """Build requests with each key's count and proposed owner, the minimum hashed id of the documents containing it."""
        distinct_keys, group_ids, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        owners = (mix_hash64(self._block.ids.astype(np.uint64)) >> 33).astype(np.int32)[
            self._documents_at(starts)
        ]
        key_counts = np.empty(len(distinct_keys), _KEY_COUNT_RECORD)
        key_counts["key"], key_counts["count"] = distinct_keys, counts.clip(
            max=_MAX_COUNT
        )
        key_counts["owner"] = _min_by_group(owners, group_ids, len(distinct_keys))
        return self._block.ask(distinct_keys, key_counts)

    def _documents_at(self, positions: np.ndarray) -> np.ndarray:
        return self._bounds.searchsorted(positions, "right") - 1


def _get_responses_for_keys(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    return unpack_responses(responses, np.int32)[
        np.unique(keys, return_inverse=True)[1]
    ]


def _merge_adjacent_runs(
    runs: _Runs, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts, ends and owners of owned runs, merging adjacent runs with the same owner and key up to a size cap."""
    (starts, ends, keys), owners = runs.where(owners >= 0), owners[owners >= 0]
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (
        (starts[1:] != ends[:-1])
        | (owners[1:] != owners[:-1])
        | (keys[1:] != keys[:-1])
    )
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    owners = owners[is_first]
    n_chunks = -((starts - ends) // _MAX_EXCERPT_WINDOWS)
    starts = (
        np.repeat(starts, n_chunks)
        + ranks_within_groups(n_chunks) * _MAX_EXCERPT_WINDOWS
    )
    return (
        starts,
        np.minimum(np.repeat(ends, n_chunks), starts + _MAX_EXCERPT_WINDOWS),
        np.repeat(owners, n_chunks),
    )


def _find_duplicates_in_shard(
    batches: Iterable[pa.RecordBatch], length: int, budget: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Concatenate a shard's excerpts, which must be in corpus order, and yield the spans of duplicate windows."""
    with create_spill_file() as contents, create_spill_file() as origins, create_spill_file() as offsets:
        for batch in batches:
            data, bounds = flatten_bytes(batch["content"])
            (bounds[:-1] + contents.tell()).tofile(offsets)
            np.column_stack([batch[ID].to_numpy(), batch["start"].to_numpy()]).tofile(
                origins
            )
            data.tofile(contents)
        if not contents.tell():
            return
        text = np.asarray(np.memmap(contents, np.uint8, "r"))
        origins, offsets = np.memmap(origins, np.int64, "r").reshape(-1, 2), np.memmap(
            offsets, np.int64, "r"
        )
    is_window = budget.array(len(text), np.bool_)
    is_window[: len(text) - length + 1] = True
    for chunk in budget.batches(len(offsets) - 1):
        for distance in range(1, length):
            is_window[offsets[1:][chunk] - distance] = False
    for first_positions in _first_occurrences(
        descending_suffixes(text, 256, length, budget), is_window, length
    ):
        is_window[first_positions] = False
    for chunk in budget.batches(len(text)):
        starts, ends = (true_runs(is_window[chunk]) + chunk.start).T
        excerpt_indices = offsets.searchsorted(starts, "right") - 1
        shifts = origins[excerpt_indices, 1] - offsets[excerpt_indices]
        yield pa.record_batch(
            {
                ID: origins[excerpt_indices, 0],
                "start": starts + shifts,
                "end": ends + shifts + length - 1,
            }
        )


def _first_occurrences(
    suffixes: Iterable[tuple], is_window: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield each distinct window's first offset. Equal windows are adjacent suffixes with a ``length``-byte common prefix."""
    pending_group, pending_start = np.empty((2, 0), np.int64)
    n_groups = 0
    for positions, lcp_lengths in suffixes:
        group_ids = n_groups + np.cumsum(lcp_lengths < length)
        n_groups = group_ids[-1]
        window_mask = is_window[positions]
        group_ids = np.append(pending_group, group_ids[window_mask])
        positions = np.append(pending_start, positions[window_mask])
        first_positions = np.minimum.reduceat(positions, run_starts(group_ids))
        pending_group = group_ids[-1:]
        pending_start = first_positions[-1:]
        yield first_positions[:-1]
    yield pending_start


def _remove_spans(block: Block, repeats: pa.Table) -> dict:
    bounds = np.cumsum([0, *map(len, block.texts)])
    doc_offsets = bounds[block.ids.searchsorted(repeats[ID].to_numpy())]
    removal_mask = covered_mask(
        bounds[-1],
        repeats["start"].to_numpy() + doc_offsets,
        repeats["end"].to_numpy() + doc_offsets,
    )
    masks = np.split(removal_mask, bounds[1:-1])
    return {
        ID: block.ids,
        "kept": [
            np.frombuffer(text, np.uint8)[~mask].tobytes()
            for text, mask in zip(block.texts, masks)
        ],
        "n_bytes": np.diff(bounds),
        "n_removed": [np.count_nonzero(mask) for mask in masks],
        "removed_spans": [
            list(map(tuple, true_runs(mask))) if mask.any() else [] for mask in masks
        ],
    }
