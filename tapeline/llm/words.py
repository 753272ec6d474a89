"""Vectorized word splitting for Arrow text batches, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm import arrays

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_WORD = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())

# Small enough for each step's arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 1024


def chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size, so task memory grows at most with the longest text."""
    for batch in batches:
        offsets = arrays.lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        for start, stop in arrays.row_slices(offsets, max_bytes, max_rows):
            yield batch.slice(start, stop - start)


def group_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield groups of consecutive chunks totaling about ``target_bytes``, regardless of input batch size."""
    total_bytes = 0

    def assign_group_id(chunk: pa.RecordBatch) -> int:
        nonlocal total_bytes
        total_bytes += chunk.nbytes
        return total_bytes // target_bytes

    return (
        group
        for _, group in groupby(
            chunks(batches, min(4 * CHUNK_BYTES, target_bytes // 8)), assign_group_id
        )
    )


def normalize_bytes(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Lowercase ASCII letters and replace each separator with a space."""
    table = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Words(NamedTuple):
    """Word spans in a buffer of normalized text. ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        blocks = sliding_uint64(self.data)
        hashes = arrays.chain(_leading(blocks[self.starts], self.lengths), self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * arrays.concat_ranges(1, n_tail_blocks)
        tail_blocks = _leading(
            blocks[self.starts[word_indices] + byte_offsets],
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(hashes, word_indices, arrays.chain(tail_blocks, -byte_offsets))
        return hashes

    def lists(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the given word ranges as an Arrow array of binary lists."""
        word_indices = arrays.concat_ranges(start_indices, counts)
        lengths = self.lengths[word_indices]
        word_bytes = self.data[arrays.concat_ranges(self.starts[word_indices], lengths)]
        return arrays.to_list_array(
            arrays.binary_column(word_bytes, arrays.lengths_to_offsets(lengths)),
            arrays.lengths_to_offsets(counts),
        )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts on separator bytes and lowercase ASCII letters. Null texts produce no words."""
    data, text_offsets = arrays.binary_values(texts)
    data = normalize_bytes(data, separators)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(data, starts, ends - starts + 1, np.searchsorted(starts, text_offsets))


def _leading(blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    return blocks << unused_bits >> unused_bits
