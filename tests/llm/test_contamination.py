import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tapeline.llm import arrays
from tapeline.llm.contamination import drop_contaminated, find_contamination, winnow
from tapeline.llm.queries import benchmark_overlap
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    read_rows,
    with_clashing_columns,
)

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(len(words) - window + 1, 1)):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hits = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids.update(
                        str(item_id) for item_id in matched_ids if item_id is not None
                    )
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(item_ids),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def test_winnowing_covers_every_window_at_expected_density():
    positions = winnow(arrays.mix64(np.arange(20_000)), np.arange(20_000 - 6), 7)
    assert np.diff(positions, prepend=-1, append=20_000).max() <= 7
    assert len(positions) / 20_000 == pytest.approx(2 / 8, abs=0.01)


def test_contamination_requires_13_word_match_and_5_percent_overlap(spark):
    item_words = [f"w{n}" for n in range(30)]
    passage = ", ".join(item_words[5:18]).upper()
    rows = [
        (1, " ".join(item_words[5:17])),
        (2, passage + " pad" * 247),
        (3, passage + " pad" * 248),
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, " ".join(item_words))])
    )
    spans = [{"start": 0, "end": 13}]
    expected = [(1, [], False), (2, spans, True), (3, spans, False)]
    assert_same_rows(collect_rows(result, "doc_id", "spans", "contaminated"), expected)


@pytest.mark.parametrize("window, gram", [(13, 7), (8, 1), (9, 9)])
def test_two_word_vocabulary_matches_brute_force(spark, window, gram):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "É"], k=rng.randrange(70))))
        for doc_id in range(120)
    ]
    items = [
        (item_id, "-".join(rng.choices(["A", "É"], k=6 + item_id)))
        for item_id in range(25)
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, gram
    )
    assert_same_rows(
        collect_rows(result, *COLUMNS), brute_force_contamination(rows, items, window)
    )


def test_edge_case_rows_and_items_match_brute_force(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, make_prose(6, 60)),
        (10, "again " * 40),
        (9, "AGAIN"),
    ]
    items += [
        (3, make_prose(159, 2000)[-300:]),
        (4, "漢字 🙂"),
        (4, "漢字 🙂"),
        (4, "nul byte"),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    expected = brute_force_contamination(EDGE_CASE_ROWS, items)
    assert_same_rows(
        collect_rows(find_contamination(docs, benchmark(spark, items)), *COLUMNS),
        expected,
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        collect_rows(clean_docs, "doc_id"), [row[:1] for row in expected if not row[-1]]
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "word")]), ([(1, "word")], [])])
def test_handles_empty_documents_or_benchmark_table(spark, rows, items):
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_rows(result, *COLUMNS) == brute_force_contamination(rows, items)


def test_query_digests_match_brute_force(spark, larger_dir):
    rows = read_rows(larger_dir, "documents", "doc_id", "text")
    expected = [
        (
            *fields,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *fields, item_ids, contaminated in brute_force_contamination(
            rows, read_rows(larger_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(benchmark_overlap(spark, larger_dir)), expected)
