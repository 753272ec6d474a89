"""Detect duplicate windows: those that also occur in an earlier document of the same passage group.

The documents of a group are merged pairwise in rounds: adjacent blocks of documents are paired, the earlier block is
indexed, the later block is streamed against that index, and its unmatched windows are merged into the earlier block for
the next round. A window's first occurrence never matches, so every later copy is eventually detected. Duplicates are
dropped as soon as they are found, which keeps the total work near linear.

A window unique to one document of the group would never be dropped and would be re-indexed in every round, so windows
whose hash occurs in no other document are filtered out first. Hashes are only a prefilter: a collision adds a candidate
but never marks a window as a duplicate.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm import arrays
from tapeline.llm.run_index import TextCollections, RunIndex
from tapeline.llm.words import chunks, sliding_uint64

OUTCOME_SCHEMA = "doc_id long, text_hash long, start long, end long, text binary"
_BYTES_AT_ONCE = 2**20
# Approximate number of bytes hashed per batch, sized so that the intermediate arrays fit in the CPU cache.
_HASHED_AT_ONCE = 2**16


def compare_groups(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in passages sorted by ``group`` and ``doc_id``, yielding ``OUTCOME_SCHEMA`` batches.

    A row with null ``text`` is a duplicate span. Any other row is an unmatched part of a ``crowded`` passage, whose
    group contained only some of the documents that it must be compared with.
    """
    buffered_batches = []
    pending_bytes = 0
    flush_threshold = _BYTES_AT_ONCE
    for chunk in chunks(batches):
        buffered_batches.append(chunk)
        pending_bytes += chunk["text"].nbytes
        if pending_bytes >= flush_threshold:
            duplicates, unmatched = _split_by_earlier_match(
                pa.Table.from_batches(buffered_batches), window
            )
            in_last_group = pc.equal(unmatched["group"], chunk["group"][-1])
            yield from _build_result_batches(
                duplicates, unmatched.filter(pc.invert(in_last_group))
            )
            carryover = unmatched.filter(in_last_group).cast(chunk.schema)
            buffered_batches = carryover.to_batches()
            pending_bytes = 0
            flush_threshold = max(_BYTES_AT_ONCE, carryover["text"].nbytes)
    if buffered_batches:
        yield from _build_result_batches(
            *_split_by_earlier_match(pa.Table.from_batches(buffered_batches), window)
        )


def extract_excerpts(
    table: pa.Table, row: np.ndarray, relative_starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Slice excerpts from the given rows, setting ``start`` to each one's document offset and copying other columns."""
    data, offsets = arrays.binary_values(table["text"])
    text = arrays.binary_column(
        data[arrays.concat_ranges(offsets[row] + relative_starts, lengths)],
        arrays.lengths_to_offsets(lengths),
    )
    overrides = {
        "start": table["start"].to_numpy()[row] + relative_starts,
        "text": text,
    }
    return pa.table(
        {
            name: overrides[name] if name in overrides else table[name].take(row)
            for name in table.column_names
        }
    )


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte window at each offset. Offsets with fewer bytes left may or may not get a hash."""
    prefix_length = min(length, 8)
    return arrays.sliding_reduce(
        arrays.mix64(sliding_uint64(data) << 8 * (8 - prefix_length)),
        length,
        arrays.chain,
        prefix_length,
    )


def _build_result_batches(
    duplicates: pa.Table, unmatched: pa.Table
) -> Iterator[pa.RecordBatch]:
    unresolved = unmatched.filter(unmatched["crowded"])
    for table, text in (
        (duplicates, pa.nulls(duplicates.num_rows, pa.binary())),
        (unresolved, unresolved["text"]),
    ):
        spans = table.select(["doc_id", "text_hash", "start"])
        spans = spans.append_column(
            "end", pc.add(table["start"], pc.binary_length(table["text"]))
        )
        yield from spans.append_column("text", text).to_batches()


def _split_by_earlier_match(
    passages: pa.Table, window: int
) -> tuple[pa.Table, pa.Table]:
    """Return the excerpts whose windows all occur in earlier documents of the group, and those with no such window."""
    data, offsets = arrays.binary_values(passages["text"])
    group = np.cumsum(arrays.changes(passages["group"].to_numpy()))
    doc_indices = np.cumsum(arrays.changes(group, passages["doc_id"].to_numpy()))
    # Each column describes an excerpt: passage row index, byte offset within the passage, and length.
    full_spans = np.stack(
        [np.arange(len(group)), np.zeros_like(group), np.diff(offsets)]
    )
    row, relative_starts, lengths = _split_match_runs(
        full_spans,
        _find_candidate_windows(data, offsets, group, doc_indices, window),
        window,
    )[0]
    is_duplicate = _match_windows(
        data,
        offsets[row] + relative_starts,
        lengths,
        group[row],
        doc_indices[row],
        window,
    )
    duplicates, unmatched = _split_match_runs(full_spans, is_duplicate, window)
    return extract_excerpts(passages, *duplicates), extract_excerpts(
        passages, *unmatched
    )


def _find_candidate_windows(
    data, offsets, group, doc_indices, window: int
) -> np.ndarray:
    """Return a per-byte mask of the starts of windows whose hash also occurs in another document of the group."""
    is_candidate = np.zeros(len(data), bool)
    group_bounds = arrays.lengths_to_offsets(arrays.runs(group)[1])
    for start, stop in arrays.row_slices(
        offsets[group_bounds], _HASHED_AT_ONCE, len(group_bounds)
    ):
        start = group_bounds[start]
        stop = group_bounds[stop]
        row = arrays.parent_row_indices(np.diff(offsets[start : stop + 1]) - window + 1)
        window_starts = np.arange(len(row)) + row * (window - 1)
        hashes = window_hashes(data[offsets[start] : offsets[stop]], window)[
            window_starts
        ]
        # Leave enough spare bits to pack the window index into each key, which speeds up the sort.
        keys = (hashes >> len(row).bit_length() + 1).view(np.int64) ^ (
            group[start:stop] - group[start]
        )[row]
        keys, order = arrays.sort_with_indices(keys, np.arange(len(row)))
        key_ids = np.cumsum(arrays.changes(keys))
        doc_counts = np.bincount(
            key_ids[arrays.changes(key_ids, doc_indices[start:stop][row[order]])]
        )
        is_candidate[offsets[start] + window_starts[order]] = doc_counts[key_ids] > 1
    return is_candidate


def _match_windows(
    data, starts, lengths, group, doc_indices, window: int
) -> np.ndarray:
    """Compare spans of ``data`` in pairwise merge rounds and return a per-byte mask of duplicate window starts."""
    group_starts, group_sizes = arrays.runs(group)
    doc_ranks = np.cumsum(arrays.changes(doc_indices))
    block_ids = doc_ranks - np.repeat(doc_ranks[group_starts], group_sizes)
    last_block_ids = np.repeat(block_ids[group_starts + group_sizes - 1], group_sizes)
    # Each column describes a span that has not matched yet: input span index, start byte offset, and length.
    remaining = np.stack([np.arange(len(block_ids)), starts, lengths])
    is_duplicate = np.zeros(len(data), bool)

    def build_collections(spans: np.ndarray, pair_ids: np.ndarray) -> TextCollections:
        row, starts, lengths = spans
        return TextCollections(
            data[arrays.concat_ranges(starts, lengths)], lengths, pair_ids[row]
        )

    while last_block_ids.any():
        pair_ids = np.cumsum(arrays.changes(group, block_ids // 2))
        is_later = (block_ids % 2 == 1)[remaining[0]]
        earlier = remaining[:, ~is_later & (block_ids < last_block_ids)[remaining[0]]]
        later = remaining[:, is_later]
        match_lengths = RunIndex(
            build_collections(earlier, pair_ids), window
        ).matching_statistics(build_collections(later, pair_ids))
        matched, unmatched = _split_match_runs(later, match_lengths == window, window)
        is_duplicate[arrays.concat_ranges(matched[1], matched[2] - window + 1)] = True
        remaining = np.hstack([remaining[:, ~is_later], unmatched])
        remaining = remaining[:, np.argsort(remaining[0], kind="stable")]
        block_ids = block_ids // 2
        last_block_ids = last_block_ids // 2
    return is_duplicate


def _split_match_runs(
    spans: np.ndarray, is_match_start: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split spans into runs of matched windows and runs of unmatched windows."""
    row, starts, lengths = spans
    window_counts = lengths - window + 1
    span_indices = arrays.parent_row_indices(window_counts)
    is_match = is_match_start[
        np.arange(len(span_indices)) + span_indices * (window - 1)
    ]
    run_starts, run_lengths = arrays.runs(span_indices, is_match)
    span_indices = span_indices[run_starts]
    run_spans = np.stack(
        [
            row[span_indices],
            starts[span_indices]
            + run_starts
            - arrays.lengths_to_offsets(window_counts)[span_indices],
            run_lengths + window - 1,
        ]
    )
    return run_spans[:, is_match[run_starts]], run_spans[:, ~is_match[run_starts]]
