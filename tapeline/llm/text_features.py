"""Extract a small dense feature vector of character, word and repetition statistics from each text."""

import numpy as np
import pyarrow as pa

from tapeline.llm import arrays
from tapeline.llm.words import split_words

_WORD_HASH_BUCKETS = 128
_WORD_LENGTHS = 24
_REPEAT_LENGTHS = (1, 2, 3, 5)
# Digits, uppercase letters, lowercase letters, whitespace, other ASCII and non-ASCII bytes.
_BYTE_CLASSES = (
    bytes.isdigit,
    bytes.isupper,
    bytes.islower,
    bytes.isspace,
    bytes.isascii,
    bool,
)
NUM_FEATURES = (
    256
    + len(_BYTE_CLASSES)
    + _WORD_HASH_BUCKETS
    + _WORD_LENGTHS
    + len(_REPEAT_LENGTHS)
    + 3
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` values, roughly in [0, 1], for each full text. Null texts yield all zeros."""
    data, offsets = arrays.binary_values(texts)
    words = split_words(texts)
    hashes = words.hashes()
    text_idx = arrays.parent_row_indices(words.counts)

    def compute_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * num_bins + bin_idx, minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[: len(values)], values, len(texts)) / np.maximum(
            words.counts, 1
        )

    byte_freqs = compute_frequencies(
        arrays.parent_row_indices(np.diff(offsets)), data, 256
    )
    byte_class = [
        next(n for n, predicate in enumerate(_BYTE_CLASSES) if predicate(bytes([byte])))
        for byte in range(256)
    ]
    distributions = [
        byte_freqs,
        np.stack(
            [
                byte_freqs[:, np.equal(byte_class, n)].sum(axis=1)
                for n in range(len(_BYTE_CLASSES))
            ],
            axis=1,
        ),
        compute_frequencies(
            text_idx, (hashes % _WORD_HASH_BUCKETS).astype(np.int64), _WORD_HASH_BUCKETS
        ),
        compute_frequencies(
            text_idx, np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
    ]

    word_text_hashes = arrays.chain(hashes, text_idx)
    scalar_features = [
        np.log1p(words.counts) / 10,
        1 / np.sqrt(np.maximum(words.counts, 1)) * (words.counts > 0),
    ]
    scalar_features.append(
        average_over_words(word_text_hashes[:-1] == word_text_hashes[1:])
    )
    for length in _REPEAT_LENGTHS:
        ngrams = arrays.sliding_reduce(word_text_hashes, length, arrays.chain)
        scalar_features.append(average_over_words(1 - 1 / arrays.occurrences(ngrams)))
    return np.column_stack(
        [np.sqrt(np.hstack(distributions)), *scalar_features]
    ).astype(np.float32)
