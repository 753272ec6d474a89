"""Score documents by the cross-entropy difference between a target and a background language model.

Implements Moore and Lewis (2010). Both are word n-gram models with the same vocabulary and smoothing: each order is
smoothed towards the next lower order, and the lowest towards the uniform distribution:

    P(word | history) = (count(history word) + prior * P(word | shorter history)) / (count(history) + prior)

Counts cover every document and remain distributed across the cluster; neither model is collected to a single node.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tapeline.llm import arrays, corpus
from tapeline.llm.blocks import BLOCK_BYTES, TextBlocks
from tapeline.llm.words import CHUNK_ROWS, chunks, split_words

# Sentinel hashes for the start-of-text, end-of-text and out-of-vocabulary tokens.
_START, _END, _UNKNOWN = np.arange(1, 4, dtype=np.uint64)
_COUNTS = np.dtype([("target", "<i8"), ("background", "<i8")])
_TOKENS_AT_ONCE = 2**16
_SCHEMA = "doc_id long, in_target boolean, n_tokens long, n_unknown long, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior: float = 1000.0,
) -> DataFrame:
    """Return one row per document with its loss under both models, in bits per token, and the difference as ``score``.

    Lower scores mean greater similarity to the target. The target model is trained on rows where ``in_target`` is
    true. The background model is trained on all rows, with counts scaled to the target's size so that ``prior``
    smooths both equally. The vocabulary contains words that occur at least ``min_count`` times in the target; all
    others map to a single unknown token. Text is split on whitespace, and A to Z are lowercased.

    Scoring is leave-one-out: a document's own n-grams are subtracted from the counts, so being in the target gives no
    advantage. Its duplicates still count and bias any model trained on them, so remove near-duplicates first.

    The end of a text counts as a token, so null and empty texts have one token. Duplicate rows are each counted and
    scored, and IDs are only passed through. If the target is empty, both models are uniform and every score is 0.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError("order, min_count and prior must be positive")
    texts = corpus.select_keyed_texts(
        docs, coalesce(in_target, lit(False)).alias("in_target")
    ).drop("text_hash")
    blocks = TextBlocks(texts, BLOCK_BYTES // order)

    def is_frequent(counts: np.ndarray, _, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(counts, starts, dtype=np.int64) >= min_count

    vocabulary = blocks.tally(_count_target_words, is_frequent, np.uint32, bool)
    vocab_size = vocabulary.answered_keys() + len([_END, _UNKNOWN])

    def count_block_ngrams(
        rows: pa.RecordBatch, is_known: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _count_ngrams(_tokenize(rows, is_known), order)

    def score_block(
        rows: pa.RecordBatch, is_known: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        tokens = _tokenize(rows, is_known)
        target_loss, background_loss = _compute_losses(
            tokens, counts, order, prior, vocab_size
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "in_target": rows["in_target"],
                "n_tokens": np.diff(tokens.offsets) - 1,
                "n_unknown": arrays.row_sums(tokens.hashes == _UNKNOWN, tokens.offsets),
                "target_loss": target_loss,
                "background_loss": background_loss,
            }
        )

    ngram_counts = blocks.tally(
        count_block_ngrams, _merge_counts, np.uint64, _COUNTS, vocabulary
    )
    losses = blocks.visit(score_block, _SCHEMA, vocabulary, ngram_counts)
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


class _Tokens(NamedTuple):
    """Tokenized texts, each wrapped in start and end tokens. All tokens except the start token are predicted."""

    hashes: np.ndarray
    offsets: np.ndarray
    in_target: np.ndarray

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique n-grams and, for lengths 0 to ``order``, the index of the n-gram ending at each token."""
        ngrams = np.zeros((order + 1, len(self.hashes)), np.uint64)
        for length in range(1, order + 1):
            ngrams[length] = arrays.chain(np.roll(ngrams[length - 1], 1), self.hashes)
            ngrams[length, self.offsets[:-1]] = length
        # Start tokens are only context, so exclude them from the total token count (the count of the empty n-gram).
        ngrams[0, self.offsets[:-1]] = order + 1
        unique_ngrams, ngram_ids = arrays.factorize_keys(ngrams.ravel())
        return unique_ngrams, ngram_ids.reshape(ngrams.shape)


def _words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        (words.hashes(), words.counts)
        for words in (split_words(chunk["text"]) for chunk in chunks([rows]))
    ]
    return tuple(map(np.concatenate, zip(*parts)))


def _target_mask(rows: pa.RecordBatch) -> np.ndarray:
    return rows["in_target"].to_numpy(zero_copy_only=False)


def _count_target_words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = _words(rows)
    unique_words, word_ids = arrays.factorize_keys(hashes)
    return unique_words, np.bincount(
        word_ids[np.repeat(_target_mask(rows), counts)], minlength=len(unique_words)
    )


def _tokenize(rows: pa.RecordBatch, is_known: np.ndarray) -> _Tokens:
    words, counts = _words(rows)
    offsets = arrays.lengths_to_offsets(counts + 2)
    hashes = np.full(offsets[-1], _END)
    hashes[offsets[:-1]] = _START
    hashes[arrays.concat_ranges(offsets[:-1] + 1, counts)] = np.where(
        is_known[arrays.factorize_keys(words)[1]], words, _UNKNOWN
    )
    return _Tokens(hashes, offsets, _target_mask(rows))


def _count_ngrams(tokens: _Tokens, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-grams and their packed counts: target in the high 32 bits, background in the low 32 bits."""
    unique_ngrams, ngram_ids = tokens.grams(order)
    target_ids = ngram_ids[:, np.repeat(tokens.in_target, np.diff(tokens.offsets))]
    return unique_ngrams, np.bincount(
        target_ids.ravel(), minlength=len(unique_ngrams)
    ) << 32 | np.bincount(ngram_ids.ravel())


def _merge_counts(counts: np.ndarray, _, starts: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(
        [
            np.add.reduceat(model_counts, starts)
            for model_counts in np.divmod(counts, 2**32)
        ],
        _COUNTS,
    )


def _compute_losses(
    tokens: _Tokens, counts: np.ndarray, order: int, prior: float, vocab_size: int
) -> np.ndarray:
    """Compute each text's mean loss under the target and background models."""
    ngram_ids = tokens.grams(order)[1]
    losses = np.empty((2, len(tokens.in_target)))
    for start, stop in arrays.row_slices(tokens.offsets, _TOKENS_AT_ONCE, CHUNK_ROWS):
        chunk_ngram_ids = ngram_ids[:, tokens.offsets[start] : tokens.offsets[stop]]
        offsets = tokens.offsets[start : stop + 1] - tokens.offsets[start]
        text_idx = arrays.parent_row_indices(np.diff(offsets))
        in_doc_counts = np.stack(
            [arrays.occurrences(text_idx << 32 | ids) for ids in chunk_ngram_ids]
        )
        target_counts = (
            counts["target"][chunk_ngram_ids]
            - in_doc_counts * tokens.in_target[start:stop][text_idx]
        )
        background_counts = counts["background"][chunk_ngram_ids] - in_doc_counts
        background_scale = target_counts[0] / np.maximum(background_counts[0], 1)
        for model, (model_counts, scale) in enumerate(
            [(target_counts, 1), (background_counts, background_scale)]
        ):
            probability = 1 / vocab_size
            history_counts = model_counts[0]
            for ngram_counts in model_counts[1:]:
                probability = (scale * ngram_counts + prior * probability) / (
                    scale * history_counts + prior
                )
                history_counts = np.roll(ngram_counts, 1)
            probability[offsets[:-1]] = 1
            losses[model, start:stop] = arrays.row_sums(
                -np.log2(probability), offsets
            ) / (np.diff(offsets) - 1)
    return losses
