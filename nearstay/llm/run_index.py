"""Run-length index (r-index) over one shard of passages (Gagie, Navarro and Prezza, 2020).

The Burrows-Wheeler transform (BWT) is run-length encoded, and the suffix array is sampled only at the two
ends of each run. This is enough to stream matching statistics as in Bannai, Gagie and I (2020): a match
is extended to the left by one LF-mapping step, and on a mismatch the best suffix to resume from is at a
boundary of the nearest run of the required byte.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nearstay.llm.arrays import sizes_to_offsets, offsets_to_row_indices, run_offsets

# Byte b is encoded as symbol b + 1, and 0 terminates a passage. The group id is packed above these bits.
_SYMBOL_BITS = 9

# Number of symbols compared at once: narrow for the first comparison, then wide while they keep matching.
_NARROW, _WIDE = 4, 160


class PassageIndex:
    """Index over passages sorted by ascending group id. Each pattern is matched within a single group."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray):
        sizes = np.diff(offsets) + 1
        text = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        group_ids = np.repeat(groups, sizes)
        self._text = np.pad(text, (0, _WIDE))
        self._windows = {
            width: sliding_window_view(self._text, width) for width in (_NARROW, _WIDE)
        }
        suffixes = _build_suffix_array(
            self._text,
            group_ids,
            np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(text)),
        )
        bwt = group_ids << _SYMBOL_BITS | text[suffixes - 1]
        runs = run_offsets(bwt)
        self.run_starts = runs[:-1]
        self.run_ends = runs[1:]
        self.run_symbols = bwt[runs[:-1]]
        self.first_samples = suffixes[runs[:-1]]
        self.last_samples = suffixes[runs[1:] - 1]
        self._ordered_runs = np.sort(
            self.run_symbols * len(self) + np.arange(len(self))
        )
        by_symbol = self._ordered_runs % len(self)
        self._steps = np.empty(len(self), np.int64)
        self._steps[by_symbol] = (
            sizes_to_offsets(np.diff(runs)[by_symbol])[:-1] - self.run_starts[by_symbol]
        )
        # Most rows of a run LF-map to the same run as its first row, so caching that target usually avoids a search.
        self._landing_runs = offsets_to_row_indices(runs)[self.run_starts + self._steps]

    def __len__(self) -> int:
        """Return the number of runs."""
        return len(self.run_starts)

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each byte of the patterns.

        All patterns are processed in lockstep, from last byte to first. Each pattern's group
        must be present in the index.
        """
        lengths = np.zeros(len(data), np.int32)
        run = np.searchsorted(self.run_symbols >> _SYMBOL_BITS, groups)
        start = offsets[:-1]
        cursor = offsets[1:]
        base = (groups << _SYMBOL_BITS) + 1
        row = self.run_starts[run]
        position = self.first_samples[run]
        length = np.zeros(len(groups), np.int64)
        while (active := cursor > start).any():
            states = start, cursor - 1, base, run, row, position, length
            start, cursor, base, run, row, position, length = (
                states if active.all() else (values[active] for values in states)
            )
            symbol = base + data[cursor]
            mismatches = np.flatnonzero(self.run_symbols[run] != symbol)
            *targets, lcp = self._nearest_run_end(
                symbol[mismatches],
                run[mismatches],
                position[mismatches],
                length[mismatches],
            )
            for state, target in zip((run, row, position), targets):
                state[mismatches] = np.where(lcp >= 0, target, state[mismatches])
            length[mismatches] = lcp
            has_match = length >= 0
            row = row + self._steps[run] * has_match
            position = position - has_match
            length = length + 1
            run = np.where(has_match, self._landing_runs[run], run)
            past_run_end = np.flatnonzero(row >= self.run_ends[run])
            run[past_run_end] = np.searchsorted(
                self.run_ends, row[past_run_end], "right"
            )
            lengths[cursor] = length
        return lengths

    def _nearest_run_end(
        self,
        symbol: np.ndarray,
        run: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the run, row, position and match length (-1 if none) of the best suffix preceded by `symbol`."""
        slot = np.searchsorted(self._ordered_runs, symbol * len(self) + run)
        prev_run, next_run = (
            self._ordered_runs.take(slots, mode="clip") % len(self)
            for slots in (slot - 1, slot)
        )
        runs = np.concatenate([prev_run, next_run])
        rows = np.concatenate([self.run_ends[prev_run] - 1, self.run_starts[next_run]])
        positions = np.concatenate(
            [self.last_samples[prev_run], self.first_samples[next_run]]
        )
        symbol, position, length = (
            np.concatenate([values, values]) for values in (symbol, position, length)
        )
        exists = self.run_symbols[runs] == symbol
        lcp = np.where(exists, self._common(position, positions, length * exists), -1)
        best = np.arange(len(run)) + len(run) * (lcp[len(run) :] > lcp[: len(run)])
        return runs[best], rows[best], positions[best], lcp[best]

    def _common(
        self, left: np.ndarray, right: np.ndarray, max_length: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of text positions, capped at `max_length`."""
        lcp = (self._text[left] == self._text[right]).astype(np.int64)
        active = np.flatnonzero(lcp * max_length > 1)
        width = _NARROW
        while len(active):
            windows = self._windows[width]
            offset = lcp[active]
            mismatches = (
                windows[left[active] + offset] != windows[right[active] + offset]
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch & (offset + width < max_length[active])]
            width = _WIDE
        return np.minimum(lcp, max_length)


def _build_suffix_array(
    text: np.ndarray, group_ids: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Build a suffix array by prefix doubling, ordered by group, suffix (up to its passage's end), then position."""
    size, keys = len(group_ids), group_ids
    depth = (63 - int(group_ids[-1]).bit_length()) // _SYMBOL_BITS
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | text[offset : offset + size] * (
            suffix_lengths > offset
        )
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        runs = run_offsets(keys[order])
        sizes = np.diff(runs)
        ranks[suffixes[tied]] = np.repeat(tied[runs[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        starts = suffixes[tied]
        keys = ranks[starts] * size + np.where(
            suffix_lengths[starts] >= depth,
            ranks.take(starts + depth, mode="clip"),
            starts,
        )
        depth *= 2
    return suffixes
