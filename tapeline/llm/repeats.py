"""Exact substring deduplication: remove long substrings seen in an earlier document, using run-length indexes.

The corpus is too large for one task to index, so it is first partitioned into groups that co-locate equal windows:

1. Each window gets an anchor, its minimum-hash substring (minimizer). Equal windows have equal anchors, so a window
   whose anchor occurs in no other document does not need to be indexed.
2. A shared anchor is labelled by the first corpus region that contains it. The anchors of a duplicated passage then
   share a label, so the passage is shuffled once, unsplit, to the group for that label.
3. Within each group, indexes of the earlier documents find the long matches in the later ones (``passages``).

A hot anchor, one shared by very many documents, is salted across several groups. Windows that these groups leave
unmatched go through another pass, with whole windows as anchors. Hashes only determine the partitioning; every match is
verified on the actual bytes.
"""

from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    zip_with,
)

from tapeline.llm import arrays, corpus
from tapeline.llm.blocks import BLOCK_BYTES, TextBlocks
from tapeline.llm.corpus import ROW_KEY
from tapeline.llm.passages import (
    OUTCOME_SCHEMA,
    compare_groups,
    extract_excerpts,
    window_hashes,
)

_PIECE_BYTES = 2**18
_OCCURRENCE_DTYPE = np.dtype([("region", "<u2"), ("documents", "<u2")])
# The low bits of an anchor's label store its number of salt bits: its documents are split into 2**salt_bits groups.
_HALVINGS = np.uint64(63)
_PASSAGE_SCHEMA = (
    "doc_id long, text_hash long, start long, text binary, group long, crowded boolean"
)


class _DedupPass(NamedTuple):
    anchor_length: int
    block_bytes: int
    region_bytes: int
    group_size: int


def remove_repeats(
    docs: DataFrame, min_length: int = 50, group_size: int = 256
) -> DataFrame:
    """Add ``removed``, the spans from ``find_repeated_spans``, and ``kept``, the remaining bytes concatenated.

    ``kept`` is binary because a span may end inside a multi-byte character. A null text is treated as empty.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        spans = coalesce(annotation["spans"], array())
        data = coalesce(col("text"), lit("")).cast("binary")
        return {
            "removed": spans,
            "kept": corpus.let(data, partial(_remove_spans, spans)),
        }

    return corpus.apply_annotations(
        docs, find_repeated_spans(docs, min_length, group_size), build_columns
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = 50, group_size: int = 256
) -> DataFrame:
    """Return the row key and maximal byte ``spans`` for each document that repeats text from an earlier one.

    A byte is in a span if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs in a document with a
    smaller ``doc_id``. Repeats within a document, or between rows with the same id, are ignored. Rows with a null id
    are skipped, as are null, empty and shorter texts. ``group_size`` is the approximate maximum number of documents
    that one task compares per anchor, and only affects performance.
    """
    if min_length < 1 or group_size < 2:
        raise ValueError("min_length must be at least 1 and group_size at least 2")
    pending = _split_texts(docs, min_length)
    span_dfs = []
    step = _DedupPass(max(1, 2 * min_length // 3 - 1), BLOCK_BYTES, 2**12, group_size)
    for pass_number in count(1):
        results = corpus.materialize_step(_compare, pending, min_length, step)
        span_dfs.append(results.filter(col("text").isNull()))
        pending = results.filter(col("text").isNotNull()).drop("end")
        if pending.isEmpty():
            return corpus.materialize_rows(
                corpus.merge_spans(reduce(DataFrame.union, span_dfs))
            )
        # Every byte now has an anchor, so use smaller blocks and regions. Growing the groups guarantees termination.
        step = _DedupPass(min_length, BLOCK_BYTES // 8, 2**6, pass_number * group_size)


def _split_texts(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping binary pieces so that each window falls in exactly one piece."""
    size = octet_length("text").cast("long")
    texts = corpus.select_keyed_texts(docs).filter(
        col("doc_id").isNotNull() & (size >= window)
    )
    starts = sequence(lit(0), size - window, lit(_PIECE_BYTES))

    def split_into_pieces(data: Column) -> Column:
        def build_piece(start: Column) -> Column:
            text = substring(data, (start + 1).cast("int"), _PIECE_BYTES + window - 1)
            return struct(start.alias("start"), text.alias("text"))

        return transform(starts, build_piece)

    return texts.select(
        *ROW_KEY, inline(corpus.let(col("text").cast("binary"), split_into_pieces))
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    starts = array_prepend(spans["end"].cast("array<int>"), 0)
    ends = array_append(spans["start"].cast("array<int>"), length(data))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", segments).cast("binary")


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with each run's row, byte offset in the block and window count."""

    row: np.ndarray
    place: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _find_anchor_runs(texts: pa.Array, window: int, anchor_length: int) -> _AnchorRuns:
    data, offsets = arrays.binary_values(texts)
    parts = []
    for first, stop in arrays.row_slices(offsets, _PIECE_BYTES // 4, len(offsets)):
        hashes = window_hashes(data[offsets[first] : offsets[stop]], anchor_length)
        min_hashes = arrays.sliding_reduce(
            hashes, window - anchor_length + 1, np.minimum
        )
        row_idx = arrays.parent_row_indices(
            np.diff(offsets[first : stop + 1]) - window + 1
        )
        positions = np.arange(len(row_idx)) + row_idx * (window - 1)
        starts, lengths = arrays.runs(min_hashes[positions], row_idx)
        positions = positions[starts]
        parts.append(
            (
                row_idx[starts] + first,
                positions + offsets[first],
                lengths,
                arrays.mix64(min_hashes[positions]),
            )
        )
    return _AnchorRuns(*map(np.concatenate, zip(*parts)))


def _compare(texts: DataFrame, window: int, step: _DedupPass) -> DataFrame:
    groups = (
        _find_shared_passages(texts, window, step)
        .repartition("group")
        .sortWithinPartitions("group", "doc_id")
    )
    return groups.mapInArrow(partial(compare_groups, window=window), OUTCOME_SCHEMA)


def _find_shared_passages(texts: DataFrame, window: int, step: _DedupPass) -> DataFrame:
    """Find the passages whose anchors occur in multiple documents, and assign each to a comparison group."""
    anchor_length, block_bytes, region_bytes, group_size = step
    blocks = TextBlocks(texts, block_bytes)

    def summarize_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs = _find_anchor_runs(batch["text"], window, anchor_length)
        anchors, anchor_idx = arrays.factorize_keys(runs.anchor)
        doc_idx = arrays.factorize_keys(batch["doc_id"].to_numpy())[1][runs.row]
        anchor_doc_keys = np.sort(anchor_idx.astype(np.int64) << 32 | doc_idx)
        doc_counts = np.bincount(anchor_doc_keys[arrays.changes(anchor_doc_keys)] >> 32)
        first_offsets = np.full(len(anchors), runs.place[-1])
        np.minimum.at(first_offsets, anchor_idx, runs.place)
        return anchors, np.rec.fromarrays(
            [first_offsets // region_bytes, np.minimum(doc_counts, 2**16 - 1)],
            _OCCURRENCE_DTYPE,
        )

    def label_anchors(
        occurrences: np.ndarray, block_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        doc_counts = np.add.reduceat(occurrences["documents"], starts, dtype=np.int64)
        first_region = np.minimum.reduceat(
            arrays.mix64(block_ids) << 16 | occurrences["region"], starts
        )
        salt_bits = np.ceil(np.log2(np.maximum(doc_counts / group_size, 1))).astype(
            np.uint64
        )
        return ((arrays.mix64(first_region) | 1) * (_HALVINGS + 1) | salt_bits) * (
            doc_counts > 1
        )

    def extract_passages(batch: pa.RecordBatch, labels: np.ndarray) -> pa.Table:
        runs = _find_anchor_runs(batch["text"], window, anchor_length)
        labels = labels[arrays.factorize_keys(runs.anchor)[1]]
        starts = arrays.runs(runs.row, labels)[0]
        is_shared = labels[starts] != 0
        lengths = np.add.reduceat(runs.windows, starts)[is_shared] + window - 1
        starts = starts[is_shared]
        row_idx, labels = runs.row[starts], labels[starts]
        text_offsets = (
            runs.place[starts] - arrays.binary_values(batch["text"])[1][row_idx]
        )
        salt = arrays.chain(labels, batch["doc_id"].to_numpy()[row_idx]) % (
            1 << (labels & _HALVINGS)
        )
        passages = extract_excerpts(pa.table(batch), row_idx, text_offsets, lengths)
        passages = passages.append_column(
            "group", pa.array(arrays.chain(labels, salt).view(np.int64))
        )
        return passages.append_column("crowded", pa.array(labels & _HALVINGS > 0))

    return blocks.visit(
        extract_passages,
        _PASSAGE_SCHEMA,
        blocks.tally(
            summarize_anchors, label_anchors, _OCCURRENCE_DTYPE, np.uint64, counts=False
        ),
    )
