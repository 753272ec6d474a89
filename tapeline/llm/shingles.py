"""Represent texts as weighted sets of word shingles (n-grams)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tapeline.llm import arrays
from tapeline.llm.words import split_words


class Shingles(NamedTuple):
    """The distinct shingle hashes of each text and their occurrence counts, as flat arrays with per-text offsets."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one hash per occurrence, with offsets. Plain Jaccard similarity on these equals weighted Jaccard."""
        hashes = arrays.chain(
            np.repeat(self.hashes, self.counts), arrays.concat_ranges(0, self.counts)
        )
        return hashes, arrays.lengths_to_offsets(self.counts)[self.offsets]


def shingle(texts: pa.Array, size: int) -> Shingles:
    """Compute the ``size``-word shingles of each text. A text with fewer words, or none, yields a single shingle."""
    words = split_words(texts)
    counts = np.maximum(words.counts - size + 1, 1)
    starts = arrays.lengths_to_offsets(counts + size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes()
    hashes = arrays.sliding_reduce(padded, size, arrays.chain)[
        arrays.concat_ranges(starts[:-1], counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    run_starts, run_lengths = arrays.runs(hashes, arrays.parent_row_indices(counts))
    return Shingles(
        hashes[run_starts], run_lengths, np.searchsorted(run_starts, offsets)
    )
