"""An external-memory priority queue that spills to disk, so it can grow far beyond a task's memory."""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class MemoryBudget:
    """Limits on the size of an in-memory array and the number of items processed per batch."""

    array_bytes: int = 48 << 20
    batch_items: int = 1 << 16

    def array(self, shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
        """Allocate a zeroed array. If over budget, memory-map an anonymous temp file that is freed with the array."""
        if np.prod(shape) * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(shape, dtype)
        with create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def batches(self, n_items: int) -> Iterator[slice]:
        """Split ``n_items`` into consecutive slices of at most ``batch_items`` items."""
        return (
            slice(start, min(start + self.batch_items, n_items))
            for start in range(0, n_items, self.batch_items)
        )


def create_spill_file():
    """Create an anonymous temp file in Spark's spill directory. The file is private to the current task attempt."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def sort_by_key(tuples: np.ndarray) -> np.ndarray:
    """Stably sort the columns of a matrix by its first row, using a radix sort on 16-bit digits.

    NumPy sorts 16-bit integers in linear time, and the key range of a batch rarely exceeds 16 bits.
    """
    if not tuples.size:
        return tuples
    min_key = tuples[0].min()
    for shift in range(0, int(tuples[0].max() - min_key).bit_length(), 16):
        digits = (tuples[0] - min_key >> shift).astype(np.uint16)
        tuples = tuples.take(digits.argsort(kind="stable"), axis=1)
    return tuples


class ExternalPriorityQueue:
    """A priority queue of integer tuples, pushed and popped in batches as matrix columns with keys in the first row.

    The smallest keys are popped first, with ties in insertion order. Each push appends one sorted run to the buffer
    and each pop reads the heads of the runs, so runs spilled to disk are only ever read sequentially.
    """

    def __init__(self, n_fields: int, capacity: int, dtype: type, budget: MemoryBudget):
        self._free = budget.array((n_fields, capacity), dtype)
        self._runs: list[np.ndarray] = []

    def push(self, tuples: np.ndarray) -> None:
        """Add a batch of tuples. The total across all pushes must not exceed the capacity."""
        if n_tuples := tuples.shape[1]:
            run, self._free = self._free[:, :n_tuples], self._free[:, n_tuples:]
            run[:] = sort_by_key(tuples)
            self._runs.append(run)

    def drain(self, batch_size: int) -> Iterator[np.ndarray]:
        """Pop batches of about ``batch_size`` tuples until empty, including tuples pushed during iteration."""
        while self._runs:
            splits = list(zip(self._runs, self._head_sizes(batch_size)))
            self._runs = [run[:, size:] for run, size in splits if size < run.shape[1]]
            yield sort_by_key(
                np.hstack([run[:, :size] for run, size in splits if size])
            )

    def _head_sizes(self, batch_size: int) -> list[int]:
        """Return the number of tuples to pop per run. The cutoff key is found by sampling; ties go to older runs."""
        step = max(1, batch_size // (2 * len(self._runs)))
        sample = np.concatenate(
            [run[0, step - 1 : batch_size : step] for run in self._runs]
        )
        rank = batch_size // step - 1
        if len(sample) <= rank:
            return [run.shape[1] for run in self._runs]
        cutoff_key = np.partition(sample, rank)[rank]
        sizes = [run[0].searchsorted(cutoff_key) for run in self._runs]
        remaining = batch_size - sum(sizes)
        for i, run in enumerate(self._runs):
            if remaining <= 0:
                break
            n_ties = min(remaining, run[0].searchsorted(cutoff_key, "right") - sizes[i])
            sizes[i] += n_ties
            remaining -= n_ties
        return sizes
