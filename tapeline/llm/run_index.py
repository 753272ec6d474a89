"""A run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics.

The index follows Gagie, Navarro and Prezza (2018): it stores the BWT runs and samples the suffix array only at the two
ends of each run. Matching statistics are streamed as in Boucher et al. (2021). One index holds many small text
collections, each with its own alphabet, so that NumPy operations are vectorized across all of them.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapeline.llm import arrays

# Sentinel symbols, which sort before all byte symbols.
_COLLECTION_END, _TEXT_END, _PATTERN_END, _FIRST_BYTE = range(4)
_SYMBOL_BITS = 9
# Patterns are split into lanes of at most this many positions, which traverse the index in lockstep.
_LANE = 160
# Sort suffixes in batches of about this many symbols so that the arrays fit in the CPU cache.
_SORT_BATCH_SIZE = 2**15


class TextCollections(NamedTuple):
    """Concatenated texts with the length and collection id of each. Collection ids are in ascending order."""

    data: np.ndarray
    lengths: np.ndarray
    collection: np.ndarray

    def spell(self, terminators: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts encoded as symbols, with a terminator after each text, and each symbol's collection id."""
        symbols = np.insert(
            self.data.astype(np.uint16) + _FIRST_BYTE,
            np.cumsum(self.lengths),
            terminators,
        )
        return symbols, np.repeat(self.collection.astype(np.int32), self.lengths + 1)


class _RankBitVector:
    """A bit vector with one bit per row and a prefix popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, -len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))

    def count_through(self, rows: np.ndarray) -> np.ndarray:
        """Count the set bits at or before each row."""
        word_idx = rows >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] << (~rows & 63).view(np.uint64)
        )


class RunIndex:
    """Index for finding the longest match in a collection at each pattern position, capped at ``horizon`` bytes."""

    def __init__(self, texts: TextCollections, horizon: int):
        is_collection_end = np.append(arrays.changes(texts.collection)[1:], True)
        symbols, collection_ids = texts.spell(
            np.where(is_collection_end, _COLLECTION_END, _TEXT_END)
        )
        suffix_array = build_suffix_array(symbols, collection_ids)
        bwt = (collection_ids << _SYMBOL_BITS | symbols)[suffix_array - 1]
        is_boundary = np.append(arrays.changes(bwt), True)
        boundaries = np.flatnonzero(is_boundary)
        run_chars = bwt[boundaries[:-1]]
        # Sorting the runs by character and row puts them in LF-mapping order (one step backward in the text).
        run_keys = np.sort(run_chars.astype(np.int64) << 32 | np.arange(len(run_chars)))
        order = run_keys & 2**32 - 1
        starts = boundaries[order]
        ends = boundaries[1:][order]
        # An empty sentinel run at each end gives every binary search a neighbour on both sides.
        self._heads = np.concatenate(
            [[-1], run_keys - order + starts, [np.iinfo(np.int64).max]]
        )
        self._targets = arrays.lengths_to_offsets(np.pad(ends - starts, 1)).astype(
            np.int32
        )
        self._first_samples = np.pad(suffix_array[starts], 1)
        self._last_samples = np.pad(suffix_array[ends - 1], 1)
        # The same runs in row order, with each run's start, character and LF-mapping offset.
        self._bounds = _RankBitVector(is_boundary)
        self._letters = np.pad(run_chars, 1, constant_values=-1)
        self._moves = np.zeros(len(self._letters), np.int32)
        self._moves[1:][order] = self._targets[1:-2] - starts
        self._text = sliding_window_view(np.pad(symbols, (0, horizon)), horizon)
        self._horizon = horizon

    @property
    def run_count(self) -> int:
        return len(self._heads) - 2

    def matching_statistics(self, patterns: TextCollections) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, within that pattern's collection."""
        symbols, collection_ids = patterns.spell(_PATTERN_END)
        # Each step has a fixed overhead regardless of the number of lanes, so use shorter lanes for small inputs.
        lane_size = min(_LANE, 1 + isqrt(len(symbols)) // 4)
        pad_width = (0, lane_size + 2 * self._horizon)
        padded = np.pad(symbols, pad_width, constant_values=_PATTERN_END)
        chars = np.pad(collection_ids, pad_width) << _SYMBOL_BITS | padded
        lookahead = sliding_window_view(padded[1:], self._horizon)
        num_lanes = -(-len(symbols) // lane_size)
        rows = np.zeros(num_lanes, np.int64)
        match_lengths = np.zeros(num_lanes, np.int32)
        statistics = np.zeros((lane_size + self._horizon, num_lanes), np.int32)
        # Each lane starts one horizon into the next lane, so its results are exact once it reaches its own positions.
        for step in reversed(range(len(statistics))):
            positions = slice(step, step + num_lanes * lane_size, lane_size)
            rows, match_lengths = self._step_back(
                rows,
                match_lengths,
                chars[positions].astype(np.int64),
                lookahead[positions],
            )
            statistics[step] = match_lengths
        return statistics[:lane_size].T.ravel()[: len(symbols)][symbols != _PATTERN_END]

    def _step_back(
        self, rows, match_lengths, chars, lookahead
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each match left by one character. On a mismatch, jump to the better of the two nearest run ends."""
        run = self._bounds.count_through(rows)
        next_rows = rows + self._moves[run]
        match_lengths = np.minimum(match_lengths + 1, self._horizon)
        mismatches = np.flatnonzero(self._letters[run] != chars)
        if len(mismatches):
            chars = chars[mismatches]
            lookahead = lookahead[mismatches]
            next_run = np.searchsorted(self._heads, chars << 32 | rows[mismatches])
            prev_lengths = self._match_through(
                next_run - 1, self._last_samples, chars, lookahead
            )
            next_lengths = self._match_through(
                next_run, self._first_samples, chars, lookahead
            )
            next_rows[mismatches] = self._targets[next_run] - (
                prev_lengths > next_lengths
            )
            match_lengths[mismatches] = np.maximum(prev_lengths, next_lengths)
        return next_rows, match_lengths

    def _match_through(self, run, samples, chars, lookahead) -> np.ndarray:
        """Return the match length at a run's suffix array sample, or 0 if the run has a different character."""
        is_mismatch = self._text[samples[run]] != lookahead
        is_mismatch[:, -1] = True
        return (is_mismatch.argmax(axis=1) + 1) * (self._heads[run] >> 32 == chars)


def build_suffix_array(symbols: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Return the suffix start positions, sorted by collection and then by suffix.

    Each collection must end with a terminator that occurs nowhere else in it.
    """
    sizes = arrays.runs(collection_ids)[1]
    offsets = arrays.lengths_to_offsets(sizes)
    order = np.empty(len(symbols), np.int32)
    for first, stop in arrays.row_slices(offsets, _SORT_BATCH_SIZE, len(sizes)):
        start, end = offsets[first], offsets[stop]
        order[start:end][
            _rank_suffixes(
                symbols[start:end], arrays.parent_row_indices(sizes[first:stop])
            )
        ] = np.arange(start, end)
    return order


def _rank_suffixes(symbols: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling on the remaining ties, or by tripling when the sort key has enough bits."""
    position_bits = (len(symbols) - 1).bit_length()
    prefix_length = max(
        1,
        (arrays.KEY_BITS - position_bits - int(collection_ids[-1]).bit_length())
        // _SYMBOL_BITS,
    )
    growth_factor = 3 if 4 * position_bits <= arrays.KEY_BITS else 2
    keys = collection_ids.astype(np.int64)
    padded = np.pad(symbols, (0, prefix_length))
    for shift in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + len(symbols)]
    suffixes = rows = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    while True:
        keys, suffixes = arrays.sort_with_indices(keys, suffixes)
        is_new_key = arrays.changes(keys)
        rank[suffixes] = keys = np.maximum.accumulate(rows * is_new_key)
        tied = np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))
        if not len(tied):
            return rank
        keys = keys[tied]
        suffixes = suffixes[tied]
        rows = rows[tied]
        for shift in range(prefix_length, growth_factor * prefix_length, prefix_length):
            keys <<= position_bits
            # A prefix that reaches its collection's terminator is unique, so reading past it cannot affect the order.
            keys |= rank.take(suffixes + shift, mode="clip")
        prefix_length *= growth_factor
