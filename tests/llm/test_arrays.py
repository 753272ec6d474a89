import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import arrays
from tapeline.llm.words import chunks, split_words

TEXTS = st.lists(st.none() | st.text("aAbé \n\x00", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_split(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    assert words.lists(words.offsets[:-1], words.counts).to_pylist() == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_long_words_are_hashed_without_truncation():
    long_words = [
        "a" * 5000,
        "a" * 4999 + "b",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(split_words(pa.array(long_words)).hashes())) == 4


def test_chunks_respect_limits_except_for_single_oversized_row():
    batch = pa.record_batch({"text": ["ab", None, "cd", "e" * 9, "f", "", "", "g"]})
    actual = [
        chunk["text"].to_pylist() for chunk in chunks([batch], max_bytes=4, max_rows=3)
    ]
    assert actual == [["ab", None, "cd"], ["e" * 9], ["f", "", ""], ["g"]]


def test_binary_column_round_trip():
    values = np.arange(5, dtype=np.uint32)
    offsets = np.array([0, 2, 2, 5])
    decoded_values, decoded_offsets = arrays.binary_values(
        arrays.binary_column(values, offsets)[1:], np.uint32
    )
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
    assert arrays.row_sums(decoded_values, decoded_offsets).tolist() == [0, 9]
