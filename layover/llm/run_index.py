"""Run-length compressed Burrows-Wheeler transform (BWT) index for one shard of text.

Only the BWT runs are stored, with the suffix array sampled at both ends of each run
(Gagie, Navarro and Prezza, 2018). Matching statistics are streamed from those samples with
longest-common-extension (LCE) queries (Boucher et al., 2021).
"""

from __future__ import annotations

import numpy as np

from layover.llm.batches import sizes_to_offsets

SEPARATOR = 0
# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard may have {MAX_SYMBOLS} symbols, not {size}")
    position_bits = size.bit_length()
    codes = np.cumsum(np.bincount(symbols) > 0)
    code_bits = int(codes[-1]).bit_length()
    prefix_length = (63 - position_bits) // code_bits
    padded = np.concatenate([codes[symbols], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= code_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = starts = np.arange(size)
    while len(slots):
        packed = np.sort(keys << position_bits | starts)
        keys = packed >> position_bits
        starts = packed & ((1 << position_bits) - 1)
        suffix_array[slots] = starts
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        ranks[starts] = group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, starts = slots[tied], starts[tied]
        keys = (
            group_ranks[tied] << position_bits
            | ranks[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


class RunIndex:
    """A run-length BWT index over strings given as concatenated bytes and offsets.

    Strings flagged as ``repeated`` are indexed twice, which lengthens runs without adding new ones.
    Positions refer to the concatenated strings, with one separator after each.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray):
        self.sizes = np.diff(offsets)
        self.separators = offsets[1:] + np.arange(len(self.sizes))
        self.symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], SEPARATOR)
        suffix_array = build_suffix_array(self.symbols)
        positions = np.repeat(
            suffix_array, 1 + np.repeat(repeated, self.sizes + 1)[suffix_array]
        )
        bwt = self.symbols[positions - 1]

        self.run_starts = np.flatnonzero(np.concatenate([[True], bwt[1:] != bwt[:-1]]))
        self.run_ends = np.append(self.run_starts[1:], len(positions)) - 1
        self.run_symbols = bwt[self.run_starts]
        self.start_samples, self.end_samples = (
            positions[self.run_starts],
            positions[self.run_ends],
        )
        # Separators sort first. Each string is traversed backward from its separator's row.
        self.entry_rows = np.unique(
            positions[: len(self.sizes) + repeated.sum()], return_index=True
        )[1]

    def _common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length in bytes for each pair of positions, stopping at the end of a string."""
        lengths = np.zeros(len(left), np.int32)
        pairs = np.arange(len(left))
        while len(pairs):
            left_symbols = self.symbols[left]
            matching = np.flatnonzero(
                (left_symbols == self.symbols[right]) & (left_symbols != SEPARATOR)
            )
            pairs = pairs[matching]
            left = left[matching] + 1
            right = right[matching] + 1
            lengths[pairs] += 1
        return lengths

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest substring starting at each position that also occurs elsewhere.

        A suffix's longest match is in the row above or below its own. A backward (LF-mapping) step
        from inside a run keeps that neighbor and extends the match by one. At a run boundary, the
        new neighbor is the sampled end of the nearest other run of the same symbol.
        """
        runs_by_symbol = np.argsort(self.run_symbols, kind="stable")
        run_ranks = np.empty_like(runs_by_symbol)
        run_ranks[runs_by_symbol] = np.arange(len(run_ranks))
        lf_offsets = sizes_to_offsets(
            (self.run_ends - self.run_starts + 1)[runs_by_symbol]
        )
        upper = self.end_samples[runs_by_symbol[:-1]]
        lower = self.start_samples[runs_by_symbol[1:]]
        boundary_lce = np.pad(self._common_extension(upper - 1, lower - 1), 1)

        longest_first = np.argsort(-self.sizes)
        sizes = self.sizes[longest_first]
        separators = self.separators[longest_first]
        rows = self.entry_rows[longest_first]
        lce_above = lce_below = np.zeros(len(rows), np.int32)
        statistics = np.zeros(len(self.symbols), np.int32)
        for step in range(1, sizes[0] + 1):
            num_active = np.count_nonzero(sizes >= step)
            rows = rows[:num_active]
            runs = np.searchsorted(self.run_starts, rows, "right") - 1
            offsets_in_run = rows - self.run_starts[runs]
            ranks = run_ranks[runs]
            lce_above = np.where(
                offsets_in_run == 0, boundary_lce[ranks], lce_above[:num_active] + 1
            )
            lce_below = np.where(
                rows == self.run_ends[runs],
                boundary_lce[ranks + 1],
                lce_below[:num_active] + 1,
            )
            rows = lf_offsets[ranks] + offsets_in_run
            statistics[separators[:num_active] - step] = np.maximum(
                lce_above, lce_below
            )
        return statistics

    def long_matches(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and end of each span in which every window is repeated."""
        bounds = np.flatnonzero(
            np.diff(self.matching_statistics() >= window_size, prepend=False)
        )
        first, last = bounds[::2], bounds[1::2] - 1
        string_indices = np.searchsorted(self.separators, first)
        string_starts = (self.separators - self.sizes)[string_indices]
        return string_indices, first - string_starts, last + window_size - string_starts
