"""Batch tokenization with public tokenizers. Each distinct word in a batch is tokenized only once."""

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tapeline.llm import arrays
from tapeline.llm.words import CHUNK_ROWS, group_chunks
from tapeline.settings import SettingError

# Processing more text at once lowers the fraction of words that are distinct.
_LEXICON_BYTES = 40 * 2**20
_MAX_VOCABULARY_BYTES = 2**26
_WORD_BATCH_SIZE = 2**16
_WORDS_PER_CALL = 256
# Pre-tokenization regex for byte-level BPE. Rank files do not include it.
_BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps strings to their flattened token ids and the token count of each string.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Relative paths are resolved against ``TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if not file.is_file() or file.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise SettingError(
            f"{file} is not a tokenizer file; give its full path or set TOKENIZER_DIR"
        )
    return spark.sparkContext.broadcast(file.read_bytes())


def load_encoder_with_tokens(
    path: str, vocab_bytes: bytes
) -> tuple[Encoder, list[str | None]]:
    """Load a SentencePiece model or tiktoken rank file and return its encoder and the text of each token.

    The text is None for unknown and byte-fallback tokens, which do not represent complete characters.
    """
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, vocab_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = Encoding(
            path, pat_str=_BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        decoded = [
            token.decode(errors="replace") for token in sorted(ranks, key=ranks.get)
        ]
        token_texts = [
            None if "\N{REPLACEMENT CHARACTER}" in text else text for text in decoded
        ]
        return (
            lambda words: _flatten_token_ids(
                [encoding.encode_ordinary(f" {word}") for word in words]
            ),
            token_texts,
        )
    model = SentencePieceProcessor(model_proto=vocab_bytes)
    ids = list(range(model.vocab_size()))
    pieces = zip(model.id_to_piece(ids), model.is_byte(ids), model.is_unknown(ids))
    token_texts = [
        None if is_byte or is_unknown else piece
        for piece, is_byte, is_unknown in pieces
    ]
    return (
        lambda words: _flatten_token_ids(model.encode(words, num_threads=1)),
        token_texts,
    )


def load_bpe_encoder(vocab_bytes: bytes) -> tuple[Encoder, bool]:
    """Return the encoder for a ``tokenizers`` file, and whether it drops whitespace and so can encode word by word."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocab_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        )

    sep_ids = encode_each(["^"])[0]

    def encode_joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one delimited string, which is twice as fast.

        Falls back to encoding them separately if any word contains the separator token.
        """
        ids = encode_each([" ^ ".join([*words, ""])])[0]
        ends = np.flatnonzero(ids == sep_ids[0])
        return (
            (np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
            if len(ends) == len(words)
            else encode_each(words)
        )

    by_word = len(sep_ids) == 1 and np.array_equal(
        encode_each([" a b\n\t^  c\r"])[0], encode_each(["a", "b", "^", "c"])[0]
    )
    return (encode_joined if by_word else encode_each), by_word


def _flatten_token_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
        map(len, id_lists), np.int64
    )


class TokenizedRows(NamedTuple):
    """A batch of rows with the text replaced by lexicon word ids and token ids."""

    rows: pa.RecordBatch
    words: np.ndarray
    word_offsets: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray


class Lexicon(NamedTuple):
    """Dictionary-encoded texts: the distinct words, and each text as a sequence of word ids."""

    entries: pa.Array
    parts: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]

    def tokenize(self, encode: Encoder) -> Iterator[TokenizedRows]:
        """Yield tokenized rows in small batches, preserving input order."""
        batch_starts = range(0, max(len(self.entries), 1), _WORDS_PER_CALL)
        encoded = [
            encode(self.entries[start : start + _WORDS_PER_CALL].to_pylist())
            for start in batch_starts
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        token_starts = arrays.lengths_to_offsets(counts)
        for batch, chunk_word_ids, bounds in self.parts:
            for start, stop in arrays.row_slices(bounds, _WORD_BATCH_SIZE, CHUNK_ROWS):
                word_ids = chunk_word_ids[bounds[start] : bounds[stop]]
                offsets = bounds[start : stop + 1] - bounds[start]
                token_ids = ids[
                    arrays.concat_ranges(token_starts[word_ids], counts[word_ids])
                ]
                id_offsets = arrays.lengths_to_offsets(counts[word_ids])
                yield TokenizedRows(
                    batch[start:stop], word_ids, offsets, token_ids, id_offsets[offsets]
                )


def build_lexicons(
    batches: Iterable[pa.RecordBatch], by_word: bool = True
) -> Iterator[Lexicon]:
    """Dictionary-encode whitespace-delimited words, or entire texts if ``by_word`` is false."""
    return (
        _build_lexicon(group, by_word)
        for group in group_chunks(batches, _LEXICON_BYTES)
    )


def _build_lexicon(chunks: Iterable[pa.RecordBatch], by_word: bool) -> Lexicon:
    """Dictionary-encode each chunk as it is read, then remap its word ids in place to a merged dictionary."""
    parts, chunk_dictionaries = [], []
    for chunk in chunks:
        texts = chunk["text"].fill_null("")
        word_lists = (
            pc.ascii_split_whitespace(texts)
            if by_word
            else arrays.to_list_array(texts, np.arange(len(texts) + 1))
        )
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        encoded = word_lists.flatten().dictionary_encode()
        # Copy the other columns so the buffer they share with the text column can be freed.
        other_cols = chunk.drop_columns("text").take(np.arange(len(texts)))
        parts.append(
            (
                other_cols,
                encoded.indices.to_numpy()[is_word],
                arrays.lengths_to_offsets(is_word)[word_lists.offsets],
            )
        )
        chunk_dictionaries.append(encoded.dictionary)
    # Arrow's pool retains freed memory, which NumPy and the tokenizers cannot reuse.
    pa.default_memory_pool().release_unused()
    merged_chunks = pa.chunked_array(chunk_dictionaries).dictionary_encode().chunks
    pa.default_memory_pool().release_unused()
    for (_, word_ids, _), id_mapping in zip(parts, merged_chunks, strict=True):
        word_ids[:] = id_mapping.indices.to_numpy()[word_ids]
    return Lexicon(merged_chunks[-1].dictionary, parts)
