"""NumPy and Arrow helpers that run on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from centrate.llm.corpus import TEXT

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(_GAMMA)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ (values >> 31)


def odd_multipliers(count: int, family: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers, identical across tasks and independent across families."""
    return mix_hash64(np.arange(count, dtype=np.uint64) + np.uint64(family << 32)) | 1


_WINDOW_MULTIPLIERS = odd_multipliers(64, family=1)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values, doubling the covered width at each step."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    multipliers = iter(_WINDOW_MULTIPLIERS)
    hashes = values.astype(np.uint64) * next(multipliers)
    for step in doubling_steps(width):
        hashes = hashes[:-step] * next(multipliers) + hashes[step:]
    return hashes


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` items by repeatedly merging it with a shifted window."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def ranks_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def covered_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions inside any span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the maximal runs of true values as ``(start, end)`` rows."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy binary slices of a contiguous array, one per pair of consecutive bounds."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has at most ``n_bytes`` of text, excluding its last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[TEXT])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            .clip(min=n_bytes // max_rows)
        )
        starts = run_starts((np.cumsum(sizes) - sizes) // n_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            # Python workers are reused, and Arrow would otherwise retain their peak memory indefinitely.
            pa.default_memory_pool().release_unused()
