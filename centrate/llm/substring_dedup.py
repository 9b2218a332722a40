"""Substring deduplication on word windows, using a count-min sketch to prefilter duplicate candidates."""

import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.llm.arrays import (
    covered_mask,
    odd_multipliers,
    ranks_within_groups,
    true_runs,
    window_hashes,
    word_hashes,
)
from centrate.llm.blocks import Block, BlockedCorpus
from centrate.llm.corpus import ID, TEXT
from centrate.llm.exchange import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    KeyLookup,
    process_requests,
    unpack_responses,
)
from centrate.llm.expressions import SPANS
from centrate.llm.staging import keep, staging

# One entry of a block's sparse sketch: a hash code that selects one counter per row, and the increment for those counters.
SKETCH_ENTRY = np.dtype([("code", "<u4"), ("count", "u1")])

_DIGEST_RECORD = np.dtype([("digest", "S16"), (ID, "<i8")])
_RESULT_SCHEMA = (
    f"{ID} long, {TEXT} string, n_words long, n_removed long, removed_spans {SPANS}"
)


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 13,
    depth: int = 3,
    counters_per_entry: float = 4.0,
    block_bytes: int = 4 << 20,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove all words in any window of ``width`` words that also occurs in a document with a smaller id.

    The first pass builds a count-min sketch of the windows in each block of documents and merges the sketches. The
    merged sketch has ``depth`` rows and is sharded across the executors, so it scales with the corpus and never
    saturates. It can only overestimate, so every repeated window has an estimate of at least two. The second pass
    groups only those candidates, by a 128-bit digest of their words. The sizing parameters therefore affect
    performance but not the result.

    Returns ``doc_id``, ``text`` (without the removed words and their trailing whitespace), ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans`` (maximal runs of word indices). Duplicates are detected on the
    original text.

    Null text is treated as empty. Texts shorter than a window and repeats within a single document are left
    unchanged. Rows with a null id are dropped; rows sharing an id are deduplicated, keeping the greatest text. Other
    columns are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    corpus = BlockedCorpus(docs, block_bytes, max_fan_out)
    candidate_lookup = KeyLookup(
        SKETCH_ENTRY,
        {"count": np.add},
        lambda entries: estimate_counts(entries, depth, counters_per_entry) > 1,
    )
    min_doc_id_lookup = KeyLookup(
        _DIGEST_RECORD, {ID: np.minimum}, _min_doc_id_by_digest
    )

    def run_lookup(requests: DataFrame, lookup: KeyLookup, label: str) -> DataFrame:
        with staging(docs.sparkSession, "relayed") as stage:
            return keep(process_requests(requests, lookup, corpus.route, stage), label)

    sketches = corpus.map(
        lambda block: _BlockWindows(block, width).sketch(), REQUEST_SCHEMA
    )
    estimates = run_lookup(sketches, candidate_lookup, "window-estimates").withColumn(
        "exact", F.lit(False)
    )
    candidates = corpus.map_with(
        estimates,
        lambda block, responses: _BlockWindows(block, width).suspects(responses),
        REQUEST_SCHEMA,
    )
    min_doc_ids = run_lookup(candidates, min_doc_id_lookup, "first-windows").withColumn(
        "exact", F.lit(True)
    )
    return corpus.map_with(
        estimates.union(min_doc_ids),
        lambda block, responses: _BlockWindows(block, width).cut(responses),
        _RESULT_SCHEMA,
    )


def estimate_counts(
    entries: np.ndarray, depth: int, counters_per_entry: float
) -> np.ndarray:
    """Merge sparse sketches into one count-min sketch shard and return the minimum counter for each entry."""
    width = min(int(len(entries) * counters_per_entry) + 1, 2**32 - 1)
    codes = entries["code"].astype(np.uint64)
    counts = entries["count"].astype(np.uint32)
    estimates = np.full(len(entries), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in odd_multipliers(depth, family=2):
        buckets = ((codes * multiplier >> 32) * np.uint64(width) >> 32).astype(np.intp)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _min_doc_id_by_digest(seen: np.ndarray) -> np.ndarray:
    """For each record, return the minimum document id among records with the same digest."""
    digests = pa.array(
        np.ascontiguousarray(seen["digest"]), pa.binary(16)
    ).dictionary_encode()
    group_indices = digests.indices.to_numpy()
    min_doc_ids = np.full(len(digests.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_indices, np.ascontiguousarray(seen[ID]))
    return min_doc_ids[group_indices]


class _BlockWindows:
    """The word windows of one block, with a method for each deduplication pass."""

    def __init__(self, block: Block, width: int):
        words_by_document = [text.split() for text in block.texts]
        n_words = np.array([len(words) for words in words_by_document])
        n_windows = (n_words - width + 1).clip(min=0)
        self._block, self._width = block, width
        self._words = list(chain.from_iterable(words_by_document))
        self._bounds = np.append(0, np.cumsum(n_words))
        self._ids = np.repeat(block.ids, n_windows)
        self._starts = np.repeat(self._bounds[:-1], n_windows) + ranks_within_groups(
            n_windows
        )
        self._hashes = window_hashes(word_hashes(self._words), width)[self._starts]

    def sketch(self) -> dict:
        """Build the block's partial sketch. Counts are capped at two, which is enough to detect duplicates."""
        keys, counts = np.unique(self._hashes, return_counts=True)
        entries = np.empty(len(keys), SKETCH_ENTRY)
        entries["code"], entries["count"] = keys.astype(np.uint32), counts.clip(max=2)
        return self._block.ask(keys, entries)

    def suspects(self, responses: pa.Table) -> dict:
        """Build lookup requests for the distinct candidate windows, each with its first document id in the block."""
        windows, digests = self._estimated_repeated(responses)
        digests, first_indices = np.unique(digests, return_index=True)
        records = np.empty(len(digests), _DIGEST_RECORD)
        records["digest"], records[ID] = digests, self._ids[windows[first_indices]]
        return self._block.ask(digests.view(">u8")[::2], records)

    def cut(self, responses: pa.Table) -> dict:
        """Return the block's documents after removing windows that also occur in a document with a smaller id."""
        windows, digests = self._estimated_repeated(responses)
        min_doc_ids = unpack_responses(responses.filter(pc.field("exact")), np.int64)[
            np.unique(digests, return_inverse=True)[1]
        ]
        starts = self._starts[windows[min_doc_ids < self._ids[windows]]]
        masks = np.split(
            covered_mask(len(self._words), starts, starts + self._width),
            self._bounds[1:-1],
        )
        return {
            ID: self._block.ids,
            TEXT: [
                _remove_words(text, mask)
                for text, mask in zip(self._block.texts, masks)
            ],
            "n_words": np.diff(self._bounds),
            "n_removed": [np.count_nonzero(mask) for mask in masks],
            "removed_spans": [
                list(map(tuple, true_runs(mask))) if mask.any() else []
                for mask in masks
            ],
        }

    def _estimated_repeated(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = unpack_responses(responses.filter(~pc.field("exact")), np.bool_)
        windows = np.flatnonzero(
            is_candidate[np.unique(self._hashes, return_inverse=True)[1]]
        )
        texts = (
            b" ".join(self._words[start : start + self._width])
            for start in self._starts[windows].tolist()
        )
        return windows, np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, texts)), "S16"
        )


def _remove_words(text: bytes, removal_mask: np.ndarray) -> str:
    if removal_mask.any():
        leading_whitespace = text[: len(text) - len(text.lstrip())]
        text = leading_whitespace + b"".join(
            compress(re.findall(rb"\S+\s*", text), (~removal_mask).tolist())
        )
    return text.decode(errors="replace")
