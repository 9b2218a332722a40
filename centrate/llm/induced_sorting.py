"""Induced suffix sorting with longest common prefix (LCP) lengths, using external priority queues.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A leftmost
S-type (LMS) position, stored in ``valleys``, starts a run of equal symbols with larger symbols on both sides. Once
the LMS suffixes are sorted, one ascending and one descending scan induce the order of all other suffixes. The LMS
suffixes are sorted by naming each LMS substring with its rank and recursively suffix-sorting the reduced text.

All tuples pass through queues and stacks that spill to disk when they exceed the memory budget. Symbols are not
copied into the tuples but looked up in the text, which is memory-mapped in the same way.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from centrate.llm.arrays import ranks_within_groups
from centrate.llm.external_queue import ExternalPriorityQueue, MemoryBudget, sort_by_key

# Suffix positions and their associated values.
Suffixes = tuple[np.ndarray, np.ndarray]

# A negative LCP ``~k`` encodes a lower bound of ``k``. The exact value is computed when its tuple is popped.
_UNKNOWN = ~0

# Popping a small fraction of the queue at a time limits how many induced tuples fall within the same batch.
_MIN_POPS = 16
_MIN_BATCH = 2048


def descending_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, budget: MemoryBudget
) -> Iterator[Suffixes]:
    """Yield the suffixes of a text over ``0 .. alphabet_size - 1`` in batches, in descending order.

    Each position is paired with the LCP of its suffix and the previously yielded one, capped at ``max_lcp``.
    """
    if not len(text):
        return
    level = _RecursionLevel(text, alphabet_size, budget)
    lms_suffixes = level.descending_valleys(max_lcp)
    for _, positions, lcps in level.induce(
        level.reverse(lms_suffixes, with_prefixes=True), max_lcp
    ):
        yield positions, lcps


class _RecursionLevel:
    """The text and sorting state for one recursion level.

    A tuple is ``(key, position, value)``. The key's high bits hold the suffix's first symbol. Its low bits count the
    repeats of that symbol, so a whole run can be induced at once. Seeds have all low bits set, so they sort last.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, budget: MemoryBudget):
        self.text = text
        self.alphabet = alphabet_size
        self.budget = budget
        self.run_lengths, self.valleys = _find_runs_and_lms_positions(text, budget)
        self.shift = int(self.run_lengths.max()).bit_length()
        self.seed_mark = (1 << self.shift) - 1
        self.dtype = _integer_type(max(len(text), alphabet_size << self.shift))
        self.batch_items = min(
            budget.batch_items, max(_MIN_BATCH, len(text) // _MIN_POPS)
        )

    def descending_valleys(self, max_lcp: int) -> Iterator[Suffixes]:
        """Yield the LMS suffixes in descending order, with LCP lower bounds from the reduced text."""
        names, n_names = self._stretch_names()
        if n_names < len(names):
            reduced_suffixes = descending_suffixes(
                names, n_names, (max_lcp + 1) // 2, self.budget
            )
        else:
            reduced_suffixes = self._by_first_symbol(names)
        for lms_indices, reduced_lcps in reduced_suffixes:
            positions = self.valleys[lms_indices]
            yield positions, ~np.minimum(
                self.valleys[lms_indices + reduced_lcps] - positions, max_lcp
            )

    def induce(
        self, ascending_seeds: Iterable[Suffixes], max_lcp: int | None
    ) -> Iterator[np.ndarray]:
        """Induce the tuples of all suffixes from the seeds, in descending order.

        Values are LCP lengths. If ``max_lcp`` is None, each suffix inherits the value of its seed instead.
        """
        sentinel = np.array([[-1], [len(self.text)], [len(self.valleys) - 1]])
        ascending_scan = self._scan(
            ascending_seeds, sentinel, max_lcp, descending=False
        )
        induced = (
            batch[1:].compress(~self._is_seed(batch[0]), axis=1)
            for batch in ascending_scan
        )
        seeds = self.reverse(induced, with_prefixes=max_lcp is not None)
        return self._scan(seeds, sentinel[:, :0], max_lcp, descending=True)

    def reverse(
        self, suffixes: Iterable[Suffixes], with_prefixes: bool
    ) -> Iterator[Suffixes]:
        """Reverse the suffixes using a stack. If ``with_prefixes`` is set, shift LCPs by one to match the new order."""
        stack = self.budget.array((2, len(self.text) + 1), self.dtype)
        size = 0
        for positions, values in suffixes:
            stack[:, size : size + len(positions)] = positions, values
            size += len(positions)
        positions = stack[0, :size][::-1]
        values = stack[1, int(with_prefixes) :][:size][::-1]
        for chunk in self.budget.batches(size):
            yield positions[chunk], values[chunk]

    def _scan(
        self,
        seeds: Iterable[Suffixes],
        initial_tuples: np.ndarray,
        max_lcp: int | None,
        descending: bool,
    ) -> Iterator[np.ndarray]:
        """Pop suffixes in order, pushing those of their text predecessors that come later in the scan."""
        queue = ExternalPriorityQueue(3, len(self.text) + 1, self.dtype, self.budget)
        queue.push(initial_tuples)
        for positions, values in seeds:
            queue.push(
                np.stack(
                    [
                        self._symbol_keys(positions, descending) | self.seed_mark,
                        positions,
                        values,
                    ]
                )
            )
        prev_tuple = np.array([-2, len(self.text)])
        for popped in queue.drain(self.batch_items):
            last_key = popped[0, -1]
            batch = self._with_own_offspring(popped, max_lcp, descending)
            induced = self._predecessors(batch, descending)
            induced = induced.compress(induced[0] >= last_key, axis=1)
            if max_lcp is None:
                induced[2] = batch[2].take(induced[2])
            else:
                self._complete_prefixes(batch, prev_tuple, max_lcp)
                induced = self._with_prefixes(sort_by_key(induced), batch[2], max_lcp)
            queue.push(induced)
            prev_tuple = batch[:, -1]
            yield batch

    def _with_own_offspring(
        self, popped: np.ndarray, max_lcp: int | None, descending: bool
    ) -> np.ndarray:
        """Extend a batch with the transitively induced tuples that sort before its last key."""
        last_key = popped[0, -1]
        predecessor_keys = self._symbol_keys(popped[1] - 1, descending)
        sources = popped.compress(
            (predecessor_keys > popped[0]) & (predecessor_keys < last_key), axis=1
        )
        added = sources[:, :0]
        while True:
            combined = sort_by_key(np.hstack([sources, added]))
            induced = self._predecessors(combined, descending)
            induced = induced.compress(induced[0] < last_key, axis=1)
            if induced.shape == added.shape:
                return sort_by_key(np.hstack([popped, added])) if added.size else popped
            induced[2] = combined[2].take(induced[2]) if max_lcp is None else _UNKNOWN
            added = induced

    def _predecessors(self, batch: np.ndarray, descending: bool) -> np.ndarray:
        """Return the tuples induced by a batch, with source indices as values. Equal keys keep their order."""
        keys = self._symbol_keys(batch[1] - 1, descending)
        source_indices = np.flatnonzero((keys > batch[0]) & (batch[1] > 0))
        predecessors = np.stack(
            [
                keys.take(source_indices),
                batch[1].take(source_indices) - 1,
                source_indices,
            ],
            dtype=self.dtype,
        )
        n_repeats = self.run_lengths.take(predecessors[1]) - 1
        run_indices = np.flatnonzero(n_repeats)
        repeats = np.repeat(
            predecessors[:, run_indices], n_repeats[run_indices], axis=1
        )
        repeats[:2] += np.outer(
            [1, -1], 1 + ranks_within_groups(n_repeats[run_indices])
        )
        return np.hstack([predecessors, repeats])

    def _with_prefixes(
        self, induced: np.ndarray, source_lcps: np.ndarray, max_lcp: int
    ) -> np.ndarray:
        """Set the LCP of adjacent equal-key tuples: the leading run length plus the minimum LCP between sources."""
        keys, _, source_indices = induced
        tie_indices = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        min_lcps = _range_minima(
            source_lcps,
            source_indices[tie_indices - 1] + 1,
            source_indices[tie_indices] + 1,
        )
        induced[2] = _UNKNOWN
        induced[2, tie_indices] = np.minimum(
            (keys[tie_indices] & self.seed_mark) + 1 + min_lcps, max_lcp
        )
        return induced

    def _complete_prefixes(
        self, batch: np.ndarray, prev_tuple: np.ndarray, max_lcp: int
    ) -> None:
        keys, positions, lcps = batch
        lcps[keys != np.append(prev_tuple[0], keys[:-1])] = _UNKNOWN
        unresolved = np.flatnonzero(lcps < 0)
        prev_positions = np.append(prev_tuple[1], positions[:-1])[unresolved]
        lcps[unresolved] = self._common_prefixes(
            positions[unresolved], prev_positions, ~lcps[unresolved], max_lcp
        )

    def _common_prefixes(
        self,
        a: np.ndarray,
        b: np.ndarray,
        lower_bounds: np.ndarray,
        limit: np.ndarray | int,
    ) -> np.ndarray:
        """Extend LCP lower bounds by comparing symbols, widening the comparison as fewer pairs remain."""
        limit = np.minimum(limit, len(self.text) - np.maximum(a, b))
        lengths = lower_bounds.astype(np.int64)
        active, width = np.flatnonzero(lengths < limit), 2
        while len(active):
            offsets = lengths[active, None] + np.arange(width)
            left, right = (
                self.text.take(starts[active, None] + offsets, mode="clip")
                for starts in (a, b)
            )
            n_matched = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
            lengths[active] += n_matched
            active = active[(n_matched == width) & (lengths[active] < limit[active])]
            width = min(
                2 * width, 2 + 4 * self.budget.batch_items // max(1, len(active))
            )
        return np.minimum(lengths, limit)

    def _stretch_names(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (dense rank) of each LMS substring and the number of distinct names."""
        n_lms = len(self.valleys) - 1
        seeds = (
            (self.valleys[chunk], np.arange(chunk.start, chunk.stop))
            for chunk in self.budget.batches(n_lms)
        )
        rank_queue = ExternalPriorityQueue(2, n_lms, self.dtype, self.budget)
        n_names, last_start, last_length = 0, 0, 0
        for keys, positions, next_lms_indices in self.induce(seeds, None):
            prev_is_larger = self.text.take(
                positions - 1, mode="clip"
            ) > self.text.take(positions)
            is_lms = prev_is_larger & ~self._is_seed(keys)
            if not is_lms.any():
                continue
            starts = positions[is_lms]
            lms_indices = next_lms_indices[is_lms] - 1
            lengths = self.valleys[lms_indices + 1] + 1 - starts
            lcp_limits = np.where(
                lengths == np.append(last_length, lengths[:-1]), lengths, 0
            )
            lcps = self._common_prefixes(
                starts, np.append(last_start, starts[:-1]), 0 * starts, lcp_limits
            )
            descending_ranks = n_names + np.cumsum(lcps < lengths)
            rank_queue.push(np.stack([lms_indices, descending_ranks]))
            n_names = int(descending_ranks[-1])
            last_start = starts[-1]
            last_length = lengths[-1]
        names = self.budget.array(n_lms, self.dtype)
        for lms_indices, descending_ranks in rank_queue.drain(self.budget.batch_items):
            names[lms_indices] = n_names - descending_ranks
        return names, n_names

    def _by_first_symbol(self, names: np.ndarray) -> Iterator[Suffixes]:
        """Return the suffixes in descending order for a text whose symbols are all distinct."""
        queue = ExternalPriorityQueue(2, len(names), self.dtype, self.budget)
        for chunk in self.budget.batches(len(names)):
            queue.push(np.stack([-names[chunk], np.arange(chunk.start, chunk.stop)]))
        return (
            (positions, np.zeros_like(positions))
            for _, positions in queue.drain(self.budget.batch_items)
        )

    def _symbol_keys(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        symbols = self.text.take(positions).astype(self.dtype, copy=False)
        return (self.alphabet - 1 - symbols if descending else symbols) << self.shift

    def _is_seed(self, keys: np.ndarray) -> np.ndarray:
        return keys & self.seed_mark == self.seed_mark


def _find_runs_and_lms_positions(
    text: np.ndarray, budget: MemoryBudget
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the run ending at each position, and the LMS positions followed by ``len(text)``."""
    dtype = _integer_type(len(text))
    run_lengths = budget.array(len(text), dtype)
    lms_positions = budget.array(len(text) // 2 + 1, dtype)
    n_lms = 0
    last_starts = np.zeros(1, np.int64)
    for chunk in budget.batches(len(text)):
        positions = np.arange(chunk.start, chunk.stop)
        is_start = text[chunk] != text.take(positions - 1, mode="clip")
        run_lengths[chunk] = (
            positions
            + 1
            - np.maximum.accumulate(np.where(is_start, positions, last_starts[-1]))
        )
        starts = np.append(last_starts, positions[is_start])
        symbols = text[starts]
        chunk_lms = starts[1:-1][
            (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
        ]
        lms_positions[n_lms : n_lms + len(chunk_lms)] = chunk_lms
        n_lms = n_lms + len(chunk_lms)
        last_starts = starts[-2:]
    lms_positions[n_lms] = len(text)
    return run_lengths, lms_positions[: n_lms + 1]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Values must be non-negative."""
    levels = np.frexp(ends - starts)[1] - 1
    minima = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    minima[0] = values
    for level in range(1, len(minima)):
        half = 1 << (level - 1)
        size = len(values) + 1 - (1 << level)
        np.minimum(
            minima[level - 1, :size],
            minima[level - 1, half : half + size],
            out=minima[level, :size],
        )
    return np.minimum(minima[levels, starts], minima[levels, ends - (1 << levels)])


def _integer_type(max_value: int) -> type:
    return np.int32 if max_value < 2**31 - 1 else np.int64
