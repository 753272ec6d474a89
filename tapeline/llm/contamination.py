"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-grams with the minimum hash are selected as fingerprints. Two texts that share a
window get the same fingerprint at the same offset within it, so there are no false negatives. The texts are joined on
fingerprint, and each match is then extended in both directions by comparing the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    reverse,
    sort_array,
    try_divide,
    zip_with,
)

from tapeline.llm import arrays, corpus
from tapeline.llm.corpus import ROW_KEY
from tapeline.llm.words import ASCII_NON_WORD, Words, chunks, split_words

# Each fingerprint carries the context its windows can cover: the preceding words and the words from its position on.
_FINGERPRINT_SCHEMA = (
    "fingerprint long, position long, before array<binary>, onward array<binary>"
)
# Bloom filter size in 64-bit words, independent of benchmark size. It prunes non-matching fingerprints before the join.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_SHIFTS = (32, 38, 44)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    min_share: float = 0.05,
) -> DataFrame:
    """Return each row's key, ``n_words``, matched word ``spans``, ``n_hit``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. A word matches if it is part
    of ``window`` consecutive words that also occur in a ``benchmark`` item, or of a complete shorter item. A document
    is contaminated if it has matched words and they make up at least ``min_share`` of its words. The fingerprint
    length, ``gram``, only affects performance.

    Null and empty texts have no words in either input. ``item_ids`` is deduplicated and sorted as strings; items with
    a null ID produce matches but are not listed. Duplicate documents are all returned.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    schema = f"item_id string, window long, {_FINGERPRINT_SCHEMA}"
    item_fingerprints = items.mapInArrow(
        partial(_fingerprint_benchmark_items, window=window, gram=gram), schema
    )
    item_fingerprints = corpus.materialize_rows(
        item_fingerprints.drop("position").distinct()
    )
    windows = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]

    fingerprint_docs = partial(
        _fingerprint_documents,
        windows=windows,
        gram=gram,
        bloom=_build_bloom_filter(item_fingerprints),
    )
    schema = f"doc_id long, text_hash long, n_words long, {_FINGERPRINT_SCHEMA}"
    scanned = corpus.materialize_rows(
        corpus.select_keyed_texts(docs).mapInArrow(fingerprint_docs, schema)
    )
    matches = corpus.materialize_rows(
        _extend_matches(scanned.filter(col("n_words").isNull()), item_fingerprints)
    )

    matched_items = matches.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = scanned.filter(col("n_words").isNotNull()).select(*ROW_KEY, "n_words")
    result = corpus.join_on_row_key(
        corpus.join_on_row_key(word_counts, corpus.merge_spans(matches)), matched_items
    )
    result = result.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    is_contaminated = (col("n_hit") > 0) & (try_divide("n_hit", "n_words") >= min_share)
    return result.withColumn(
        "n_hit", corpus.total_span_length(col("spans"))
    ).withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop contaminated documents. ``settings`` are forwarded to ``find_contamination``."""
    contaminated = find_contamination(docs, benchmark, **settings).filter(
        "contaminated"
    )
    return corpus.drop_rows(
        docs, corpus.materialize_rows(contaminated.select(*ROW_KEY))
    )


def winnow(
    gram_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of the minimum hashes, including ties, in the ``width``-long windows at ``window_starts``."""
    window_minima = np.zeros(len(gram_hashes) + width - 1, np.uint64)
    window_minima[window_starts + width - 1] = (
        arrays.sliding_reduce(gram_hashes, width, np.minimum)[window_starts] | 1
    )
    return np.flatnonzero(
        arrays.sliding_reduce(window_minima, width, np.maximum) == gram_hashes | 1
    )


def _compute_fingerprints(
    words: Words, hashes: np.ndarray, text_mask: np.ndarray, window: int, gram: int
):
    """Return fingerprints covering every ``window`` words of the selected texts, and their starting word indices."""
    gram = min(gram, window)
    starts = arrays.concat_ranges(
        words.offsets[:-1][text_mask], words.counts[text_mask] - window + 1
    )
    gram_hashes = arrays.sliding_reduce(hashes, gram, arrays.chain)
    word_idx = winnow(gram_hashes, starts, window - gram + 1)
    return arrays.chain(gram_hashes[word_idx], window), word_idx


def _build_fingerprint_columns(
    words: Words, fingerprints: np.ndarray, word_idx: np.ndarray, window: int, gram: int
):
    """Return the text index of each fingerprint and the ``_FINGERPRINT_SCHEMA`` columns."""
    text_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
    position = word_idx - words.offsets[text_idx]
    num_before = np.minimum(position, max(window - gram, 0))
    return text_idx, {
        "fingerprint": pa.array(fingerprints.view(np.int64)),
        "position": pa.array(position),
        "before": words.lists(word_idx - num_before, num_before),
        "onward": words.lists(
            word_idx, np.minimum(words.offsets[text_idx + 1] - word_idx, window)
        ),
    }


def _fingerprint_benchmark_items(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = split_words(chunk["text"], ASCII_NON_WORD)
        hashes = words.hashes()
        windows = np.minimum(words.counts, window)
        for length in np.unique(windows[windows > 0]).tolist():
            fingerprints, word_idx = _compute_fingerprints(
                words, hashes, windows == length, length, gram
            )
            text_idx, columns = _build_fingerprint_columns(
                words, fingerprints, word_idx, length, gram
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(text_idx),
                    "window": windows[text_idx],
                    **columns,
                }
            )


def _fingerprint_documents(
    batches: Iterable[pa.RecordBatch], windows: list[int], gram: int, bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one word-count row per document, plus one row per fingerprint that passes the Bloom filter."""
    for chunk in chunks(batches):
        words = split_words(chunk["text"], ASCII_NON_WORD)
        keys, hashes = {name: chunk[name] for name in ROW_KEY}, words.hashes()
        empty_columns = _build_fingerprint_columns(
            words, hashes[:0], words.starts[:0], gram, gram
        )[1]
        null_columns = {
            name: pa.nulls(chunk.num_rows, column.type)
            for name, column in empty_columns.items()
        }
        yield pa.record_batch({**keys, "n_words": words.counts, **null_columns})
        for window in windows:
            fingerprints, word_idx = _compute_fingerprints(
                words, hashes, words.counts >= window, window, gram
            )
            bits = bloom.value[fingerprints % _BLOOM_FILTER_WORDS]
            is_candidate = np.all(
                [
                    bits >> (fingerprints >> shift & 63) & 1
                    for shift in _BLOOM_FILTER_SHIFTS
                ],
                axis=0,
            )
            text_idx, columns = _build_fingerprint_columns(
                words, fingerprints[is_candidate], word_idx[is_candidate], window, gram
            )
            candidate_keys = {
                name: column.take(text_idx) for name, column in keys.items()
            }
            yield pa.record_batch(
                {
                    **candidate_keys,
                    "n_words": pa.nulls(len(text_idx), pa.int64()),
                    **columns,
                }
            )


def _build_bloom_filter(item_fingerprints: DataFrame) -> Broadcast:
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int((fingerprint >> {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    bitmasks = (
        item_fingerprints.groupBy(pmod("fingerprint", lit(_BLOOM_FILTER_WORDS)))
        .agg(bit_or(bits))
        .toArrow()
    )
    bloom = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return item_fingerprints.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprint, extend each match over equal words, and return the spans that cover a full window."""

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        is_equal = zip_with(
            doc_words,
            item_words,
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return array_position(array_append(is_equal, False), False) - 1

    items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    start = col("position") - common_prefix_length(
        reverse("before"), reverse("item_before")
    )
    end = col("position") + common_prefix_length(col("onward"), col("item_onward"))
    spans = doc_fingerprints.join(items, "fingerprint").withColumns(
        {"start": start, "end": end}
    )
    full_matches = spans.filter(col("end") - col("start") >= col("window"))
    return full_matches.select(*ROW_KEY, "item_id", "start", "end")
