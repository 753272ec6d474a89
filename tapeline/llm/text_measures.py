"""Text quality metrics: word, symbol and repetition counts, plus statistics from public tokenizers."""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    size,
    split,
)

from tapeline.llm import arrays, corpus
from tapeline.llm.shingles import shingle
from tapeline.llm.vocabularies import (
    TokenizedRows,
    build_lexicons,
    broadcast_vocabulary,
    load_encoder_with_tokens,
)
from tapeline.llm.words import chunks

# Maps each output column name to the vocabulary file used to compute it.
VOCABULARIES = {
    "piece_bpe": "piece_bpe_32k.model",
    "byte_bpe": "byte_bpe_multi_50k.tiktoken",
}
# With multiple LSH bands, an edit rarely changes every key. With multiple hashes per band, a shared footer
# rarely determines a key on its own.
NUM_LSH_KEYS = 8
_HASHES_PER_KEY = 4
_SHINGLE_WORDS = 5

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NO_SCRIPT = "none"
_COUNTS_SCHEMA = """
    doc_id long, text_hash long, lang string, n_dup_lines long, copy_keys array<long>,
    n_words long, word_chars long, n_symbols long, n_repeat_words long, script string
"""
_FERTILITY_TYPE = "struct<n_tokens: long, chars_per_token: double, fallback_share: double, token_entropy: double>"


def compute_text_metrics(
    docs: DataFrame, vocabularies: Mapping[str, str] = VOCABULARIES
) -> DataFrame:
    """Compute text quality and tokenizer metrics for each document.

    Returns the row key, ``lang`` (null if the input has no such column), the dominant ``script`` and these counts:

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    - ``n_symbols``: occurrences of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur more than once in the text.

    Each vocabulary adds a struct of metrics for the tokenized words:

    - ``n_tokens`` and ``chars_per_token``.
    - ``fallback_share``: the fraction of tokens that are byte fallbacks for out-of-vocabulary characters.
    - ``token_entropy``: collision entropy (Renyi order 2) in bits, from the probability that two tokens are equal.
      Unlike the Shannon estimate, it does not grow with text length, so the same thresholds fit short and long texts.

    All metrics are 0 for a text with no words. Invalid UTF-8 bytes are read as replacement characters.

    ``copy_keys`` are MinHash bands of the text's shingles. Exact duplicates share all of them, and near duplicates
    usually share some.
    """
    if not vocabularies:
        raise ValueError("name at least one vocabulary")
    broadcasts = {
        name: broadcast_vocabulary(docs.sparkSession, path)
        for name, path in vocabularies.items()
    }

    def compute_partition_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        profilers = [
            _TokenizerProfiler(path, broadcasts[name].value)
            for name, path in vocabularies.items()
        ]
        for lexicon in build_lexicons(map(_with_lsh_keys, batches)):
            char_counts = pc.utf8_length(lexicon.entries).to_numpy()
            symbol_counts = pc.count_substring_regex(
                lexicon.entries, _SYMBOL_PATTERN
            ).to_numpy()
            for tokenized in zip(
                *[lexicon.tokenize(profiler.encode) for profiler in profilers]
            ):
                batch, word_ids, offsets, *_ = tokenized[0]
                word_chars = arrays.row_sums(char_counts[word_ids], offsets)
                token_metrics = [
                    profiler.fertility(rows, word_chars)
                    for profiler, rows in zip(profilers, tokenized)
                ]
                yield pa.record_batch(
                    {
                        **dict(zip(batch.column_names, batch.columns)),
                        "n_words": np.diff(offsets),
                        "word_chars": word_chars,
                        "n_symbols": arrays.row_sums(symbol_counts[word_ids], offsets),
                        "n_repeat_words": _count_repeated_words(word_ids, offsets),
                        "script": profilers[0].main_scripts(tokenized[0]),
                        **dict(zip(vocabularies, token_metrics)),
                    }
                )

    lines = F.filter(
        split(coalesce("text", lit("")), "\n"),
        lambda line: line.rlike(r"[^\x20\x09-\x0D]"),
    )
    dup_lines = corpus.let(
        lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")
    texts = corpus.select_keyed_texts(
        docs, get_language_column(docs).alias("lang"), dup_lines.alias("n_dup_lines")
    )
    texts = texts.withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        compute_partition_metrics,
        _COUNTS_SCHEMA
        + "".join(f", {name} {_FERTILITY_TYPE}" for name in vocabularies),
    )


def get_language_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _with_lsh_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = pa.chunked_array(
        [_compute_lsh_keys(chunk["text"]) for chunk in chunks([batch])],
        pa.list_(pa.int64()),
    )
    return batch.append_column("copy_keys", keys.combine_chunks())


def _compute_lsh_keys(texts: pa.Array) -> pa.Array:
    hashes, _, offsets = shingle(texts, _SHINGLE_WORDS)
    factors = arrays.mix64(np.arange(_HASHES_PER_KEY * NUM_LSH_KEYS)) | 1
    minhashes = np.stack(
        [np.minimum.reduceat(hashes * factor, offsets[:-1]) for factor in factors],
        axis=1,
    )
    keys = reduce(arrays.chain, np.hsplit(minhashes, _HASHES_PER_KEY))
    return arrays.to_list_array(
        keys.ravel().view(np.int64), NUM_LSH_KEYS * np.arange(len(texts) + 1)
    )


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    row_indices = arrays.parent_row_indices(np.diff(offsets))
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigram_hashes = arrays.sliding_reduce(
        arrays.mix64(row_indices << 32 | word_ids), 3, arrays.chain
    )[starts]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[arrays.occurrences(trigram_hashes) > 1, None] + np.arange(3)] = (
        True
    )
    return arrays.row_sums(is_repeated, offsets)


class _TokenizerProfiler:
    """Computes metrics for one vocabulary, using each token's fallback flag and the script of its first letter."""

    def __init__(self, path: str, vocab_bytes: bytes):
        self.encode, token_texts = load_encoder_with_tokens(path, vocab_bytes)
        self._is_fallback = np.array([text is None for text in token_texts])
        first_letters = [
            next(filter(str.isalpha, text or ""), "\0") for text in token_texts
        ]
        scripts = [
            unicodedata.name(letter, _NO_SCRIPT).split()[0].lower()
            for letter in first_letters
        ]
        encoded_scripts = pa.array([_NO_SCRIPT, *scripts]).dictionary_encode()
        self._script_names = encoded_scripts.dictionary
        self._script = encoded_scripts.indices.to_numpy()[1:]

    def fertility(self, rows: TokenizedRows, word_chars: np.ndarray) -> pa.StructArray:
        n_tokens = np.diff(rows.id_offsets)
        vocab_size = len(self._script)
        keys = np.sort(
            arrays.parent_row_indices(n_tokens).astype(np.uint32) * vocab_size
            + rows.ids
        )
        run_starts, counts = arrays.runs(keys)
        equal_pairs = np.bincount(
            keys[run_starts] // vocab_size, counts * (counts - 1), len(n_tokens)
        )
        return pa.record_batch(
            {
                "n_tokens": n_tokens,
                "chars_per_token": word_chars / np.maximum(n_tokens, 1),
                "fallback_share": arrays.row_sums(
                    self._is_fallback[rows.ids], rows.id_offsets
                )
                / np.maximum(n_tokens, 1),
                "token_entropy": np.log2(
                    np.maximum(n_tokens * (n_tokens - 1), 1)
                    / np.maximum(equal_pairs, 1)
                ),
            }
        ).to_struct_array()

    def main_scripts(self, rows: TokenizedRows) -> pa.Array:
        n_tokens = np.diff(rows.id_offsets)
        n_scripts = len(self._script_names)
        flat_indices = (
            arrays.parent_row_indices(n_tokens) * n_scripts + self._script[rows.ids]
        )
        counts = np.bincount(flat_indices, minlength=len(n_tokens) * n_scripts).reshape(
            -1, n_scripts
        )
        counts[:, 0] = 0
        return self._script_names.take(counts.argmax(axis=1))
