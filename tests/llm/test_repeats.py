import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import arrays, passages
from tapeline.llm.queries import repeat_removal
from tapeline.llm.repeats import remove_repeats
from tapeline.llm.run_index import TextCollections, RunIndex, build_suffix_array
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_prose,
    read_rows,
    with_clashing_columns,
)


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, [{"start": start, "end": end} for start, end in spans], kept_bytes)
        )
    return results


def make_collections(groups: list[list[bytes]]) -> TextCollections:
    texts = [
        (group_id, text) for group_id, group in enumerate(groups) for text in group
    ]
    data = np.frombuffer(b"".join(text for _, text in texts), np.uint8)
    return TextCollections(
        data,
        np.array([len(text) for _, text in texts]),
        np.array([group_id for group_id, _ in texts]),
    )


def compare_group_texts(
    texts: list[bytes], window: int, crowded: bool = False
) -> list[tuple]:
    """Compare the texts as one group and return sorted (doc_id, start, end, text) rows. IDs start at 0."""
    common_fields = {"text_hash": 0, "start": 0, "group": 1, "crowded": crowded}
    rows = [
        {"doc_id": doc_id, "text": text, **common_fields}
        for doc_id, text in enumerate(texts)
    ]
    batches = passages.compare_groups([pa.RecordBatch.from_pylist(rows)], window)
    return sorted(
        tuple(row.values())
        for batch in batches
        for row in batch.drop_columns("text_hash").to_pylist()
    )


GROUP = st.lists(
    st.text("ab\x00", max_size=300).map(str.encode), min_size=1, max_size=3
)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.tuples(GROUP, GROUP), min_size=1, max_size=4), st.integers(1, 12))
def test_matching_statistics_match_brute_force(group_pairs, horizon):
    texts, patterns = zip(*group_pairs)
    expected = [
        max(
            n
            for n in range(min(horizon, len(pattern) - pos) + 1)
            if any(pattern[pos : pos + n] in text for text in text_group)
        )
        for text_group, pattern_group in group_pairs
        for pattern in pattern_group
        for pos in range(len(pattern))
    ]
    assert (
        RunIndex(make_collections(texts), horizon)
        .matching_statistics(make_collections(patterns))
        .tolist()
        == expected
    )


def test_duplicate_texts_add_few_runs_to_index():
    text = make_prose(1, 300).encode()
    assert (
        RunIndex(make_collections([[text] * 50]), 50).run_count
        <= RunIndex(make_collections([[text]]), 50).run_count + 2
    )


def test_group_exceeding_batch_byte_limit_is_compared_in_full(monkeypatch):
    monkeypatch.setattr(passages, "_BYTES_AT_ONCE", 1)
    texts = [b"0123456789", b"abcdefghij", b"..34567...", b"cdefg01234"]
    common_fields = {"text_hash": [0], "start": [0], "group": [1], "crowded": [False]}
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text], **common_fields})
        for doc_id, text in enumerate(texts)
    ]
    actual = pa.Table.from_batches(passages.compare_groups(batches, 5)).select(
        ["doc_id", "start", "end"]
    )
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == [
        (2, 2, 7),
        (3, 0, 5),
        (3, 5, 10),
    ]


def test_windows_unique_to_one_document_are_not_indexed(monkeypatch):
    indexed_sizes = []

    def run_index_spy(texts: TextCollections, horizon: int) -> RunIndex:
        indexed_sizes.append(len(texts.data))
        return RunIndex(texts, horizon)

    monkeypatch.setattr(passages, "RunIndex", run_index_spy)
    # Synthetic data: a shared phrase surrounded by random bytes, appearing twice in each document.
    rng = random.Random(1)
    phrase = make_prose(1, 20)[:32].encode()
    texts = [2 * (rng.randbytes(18) + phrase + rng.randbytes(18)) for _ in range(200)]
    assert compare_group_texts([*texts, texts[7]], 50) == [(200, 0, 136, None)]
    assert indexed_sizes == [136]


def test_window_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        passages, "window_hashes", lambda data, length: np.zeros(len(data), np.uint64)
    )
    texts = [b"0123456789", b"abcdefghij", b"..34567...", b"cdefg01234"]
    assert compare_group_texts(texts, 5) == [
        (2, 2, 7, None),
        (3, 0, 5, None),
        (3, 5, 10, None),
    ]


def test_unmatched_windows_in_split_oversized_group_remain_unresolved():
    assert compare_group_texts(
        [b"0123456789", b"abc3456789", b"klmnop"], 5, crowded=True
    ) == [
        (0, 0, 10, b"0123456789"),
        (1, 0, 7, b"abc3456"),
        (1, 3, 10, None),
        (2, 0, 6, b"klmnop"),
    ]
    assert compare_group_texts([b"klmnop"], 5, crowded=True) == [(0, 0, 6, b"klmnop")]


@pytest.mark.parametrize("key_bits", [63, 20])
def test_suffix_array_is_sorted_for_small_and_large_collections(monkeypatch, key_bits):
    monkeypatch.setattr(arrays, "KEY_BITS", key_bits)
    rng = random.Random(1)
    texts = [
        2 * bytes(rng.choices(b"ab", k=half_length)) + b"\0"
        for half_length in (0, 3, 900, 20_000, 1, 9_000, 9_000)
    ]
    symbols = b"".join(texts)
    collection_ids = arrays.parent_row_indices(np.array([len(text) for text in texts]))
    suffix_array = build_suffix_array(
        np.frombuffer(symbols, np.uint8).astype(np.uint16), collection_ids
    ).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    assert all(
        prev < curr
        for prev, curr in pairwise(
            (collection_ids[pos], symbols[pos:]) for pos in suffix_array
        )
    )


def test_removes_only_full_length_matches_from_earlier_documents(spark):
    passage = make_prose(1, 20)[:50]
    rows = [
        (3, f"<{passage}>"),
        (1, f"{passage} {passage}"),
        (2, f"[{passage[1:]}]"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    kept_by_id = dict(
        collect_rows(remove_repeats(documents(spark, rows)), "doc_id", "kept")
    )
    assert kept_by_id == {doc_id: text.encode() for doc_id, text in rows} | {3: b"<>"}


@pytest.mark.parametrize("length, group_size", [(1, 256), (9, 2), (14, 256)])
def test_two_letter_alphabet_matches_brute_force(spark, length, group_size):
    rng = random.Random(length)
    rows = [
        (rng.randrange(60), "".join(rng.choices("aé", k=rng.randrange(90))))
        for _ in range(80)
    ]
    result_df = remove_repeats(documents(spark, rows), length, group_size)
    assert_same_rows(
        collect_rows(result_df, "doc_id", "removed", "kept"),
        brute_force_remove_repeats(rows, length),
    )


def test_oversized_group_of_near_duplicates_matches_brute_force(spark):
    rows = [
        (doc_id, replace_random_words(make_prose(1, 150), doc_id % 70, 3))
        for doc_id in range(200, 0, -1)
    ]
    result_df = remove_repeats(documents(spark, rows), group_size=16)
    assert_same_rows(
        collect_rows(result_df, "doc_id", "removed", "kept"),
        brute_force_remove_repeats(rows, 50),
    )


def test_edge_case_rows_match_brute_force_and_preserve_columns(spark):
    long_text = max((row[1] or "" for row in EDGE_CASE_ROWS), key=len)
    rows = [*EDGE_CASE_ROWS, (20, long_text[7:]), (21, "a" * 70), (22, "again " * 9)]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = remove_repeats(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed", "kept"]
    assert_same_rows(
        collect_rows(result_df, "doc_id", "removed", "kept"),
        brute_force_remove_repeats(rows, 50),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []


def test_repeat_removal_digests_match_brute_force(spark, sample_dir):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_repeats(
        read_rows(sample_dir, "documents", "doc_id", "text"), 50
    ):
        num_removed = sum(span["end"] - span["start"] for span in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(collect_rows(repeat_removal(spark, sample_dir)), expected)
