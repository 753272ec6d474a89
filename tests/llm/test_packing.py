import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tapeline.llm.packing_plan import best_fit_decreasing, plan_sequences
from tapeline.llm.queries import packed_pieces
from tapeline.settings import SettingError
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_clashing_columns,
)


def compute_expected_pieces(
    rows: list[tuple], capacity: int, file: str = "word_bpe_49k.json"
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def sequence_sizes(packed) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def expand_plan(plan) -> list[list[int]]:
    return sorted(
        sorted(pattern.pieces.elements())
        for pattern in plan
        for _ in range(pattern.sequences)
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    sequences = expand_plan(plan_sequences(counts, 30))
    assert Counter(sum(sequences, [])) == counts
    assert all(0 < sum(lengths) <= 30 for lengths in sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= 30), default=0
        )
        if best_fit_size:
            bin_sizes.remove(best_fit_size)
        bin_sizes.append(best_fit_size + length)
    assert sorted(
        map(sum, expand_plan(best_fit_decreasing(Counter(lengths), 30)))
    ) == sorted(bin_sizes)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        expand_plan(plan_sequences(counts, 100))
        == [[23, 23, 27, 27]] * 3 + [[23, 26, 51]] * 6
    )
    assert len(expand_plan(best_fit_decreasing(counts, 100))) == 11


def test_complement_does_not_reuse_pieces():
    assert expand_plan(plan_sequences({6: 1, 2: 1, 9: 1}, 10)) == [[2, 6], [9]]


def test_plan_stays_compact_for_trillions_of_pieces():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**11 // (length + 50)) for length in range(1, 513)
    }
    plan = plan_sequences(counts, 512)
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(plan) < 4 * 512
    assert sum(pattern.sequences for pattern in plan) < 1.001 * total_tokens / 512


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_pieces_match_full_text_tokenization(spark, file):
    pieces = split_into_pieces(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), file, capacity=501
    )
    assert_same_rows(
        collect_rows(pieces), compute_expected_pieces(EDGE_CASE_ROWS, 501, file)
    )


def test_sequences_unpack_to_original_pieces(spark):
    pieces = with_clashing_columns(
        split_into_pieces(documents(spark, EDGE_CASE_ROWS), capacity=300)
    )
    packed = pack_pieces(pieces, capacity=300)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert max(sequence_sizes(packed)) == 300
    unpacked = []
    for _, doc_ids, lengths, token_ids in collect_rows(assemble_sequences(packed)):
        parts = np.split(np.frombuffer(token_ids, "<u4"), np.cumsum(lengths)[:-1])
        unpacked += [(doc_id, part.tobytes()) for doc_id, part in zip(doc_ids, parts)]
    assert_same_rows(
        unpacked,
        [
            (piece[0], piece[-1])
            for piece in compute_expected_pieces(EDGE_CASE_ROWS, 300)
        ],
    )


def test_empty_input_returns_no_pieces(spark):
    assert collect_rows(pack_pieces(split_into_pieces(documents(spark, [])))) == []


def test_oversized_piece_and_missing_tokenizer_raise_errors(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )
    with pytest.raises(SettingError):
        split_into_pieces(documents(spark, []), "missing.json")


def test_query_sequence_count_is_near_optimal(spark, larger_dir):
    packed = packed_pieces(spark, larger_dir)
    expected_pieces = compute_expected_pieces(
        read_rows(larger_dir, "documents", "doc_id", "text"), 2048
    )
    actual = collect_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    assert_same_rows(
        actual, [(*piece[:-1], zlib.crc32(piece[-1])) for piece in expected_pieces]
    )
    sizes = sequence_sizes(packed)
    assert max(sizes) == 2048 and len(sizes) <= sum(sizes) / 2048 + 2
