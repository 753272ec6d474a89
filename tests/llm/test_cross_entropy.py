import math
import random
from collections import Counter
from itertools import accumulate
from statistics import quantiles

import pytest
from pyspark.sql.functions import col, lit

from tapeline.llm import cross_entropy
from tapeline.llm.cross_entropy import cross_entropy_difference
from tapeline.llm.queries import target_likeness
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    read_rows,
    with_clashing_columns,
)

COLUMNS = ["doc_id", "n_tokens", "n_unknown", "target_loss", "background_loss"]


def brute_force_cross_entropy(
    rows: list[tuple], order: int, min_count: int = 2, prior: float = 1000.0
) -> list[tuple]:
    """Compute the expected token counts and losses, using the English rows as the target corpus."""
    doc_words = [(text or "").encode().lower().split() for _, text, *_ in rows]
    target_mask = [row[2] == "en" for row in rows]
    word_counts = Counter(
        word
        for words, is_target in zip(doc_words, target_mask)
        if is_target
        for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= min_count} | {
        "unknown",
        "end",
    }
    ngrams_by_doc, counts_by_doc = [], []
    for words in doc_words:
        tokens = (
            ["start"] * (order - 1)
            + [word if word in vocabulary else "unknown" for word in words]
            + ["end"]
        )
        ngrams_by_doc.append(
            [tuple(tokens[start : start + order]) for start in range(len(words) + 1)]
        )
        suffixes = [
            ngram[-length:]
            for ngram in ngrams_by_doc[-1]
            for length in range(1, order + 1)
        ]
        counts_by_doc.append(
            Counter(suffixes) + Counter((*ngram[:-1], "any") for ngram in suffixes)
        )
    target, background = Counter(), Counter()
    for doc_counts, is_target in zip(counts_by_doc, target_mask):
        background.update(doc_counts)
        target.update(doc_counts if is_target else {})

    def compute_loss(
        ngrams: list[tuple], model: Counter, held_out: Counter, scale: float
    ) -> float:
        bits = 0.0
        for ngram in ngrams:
            probability = 1 / len(vocabulary)
            for length in range(1, order + 1):
                key = ngram[-length:]
                history = (*ngram[-length:-1], "any")
                probability = scale * (model[key] - held_out[key]) + prior * probability
                probability /= scale * (model[history] - held_out[history]) + prior
            bits -= math.log2(probability)
        return bits / len(ngrams)

    results = []
    for row, ngrams, doc_counts, is_target in zip(
        rows, ngrams_by_doc, counts_by_doc, target_mask
    ):
        target_held_out = doc_counts if is_target else Counter()
        scale = (target["any",] - target_held_out["any",]) / max(
            background["any",] - doc_counts["any",], 1
        )
        losses = compute_loss(ngrams, target, target_held_out, 1), compute_loss(
            ngrams, background, doc_counts, scale
        )
        results.append(
            (
                row[0],
                len(ngrams),
                sum(ngram[-1] == "unknown" for ngram in ngrams),
                *losses,
            )
        )
    return results


@pytest.mark.parametrize("order", [1, 3])
def test_losses_over_many_blocks_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 1500)
    rng = random.Random(order)
    words = make_prose(0, 40).split()
    rows = [
        (n, " ".join(rng.choices(words[: 5 + n], k=n)), rng.choice(["en", "de"]))
        for n in range(60)
    ]
    scored = cross_entropy_difference(
        documents(spark, rows), col("lang") == "en", order, min_count=9, prior=3.0
    )
    assert_same_rows(
        collect_rows(scored, *COLUMNS),
        brute_force_cross_entropy(rows, order, min_count=9, prior=3.0),
    )


def test_edge_case_rows_match_brute_force(spark):
    scored = cross_entropy_difference(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), col("lang") == "en"
    )
    assert_same_rows(
        collect_rows(scored, *COLUMNS), brute_force_cross_entropy(EDGE_CASE_ROWS, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some words some words")]])
def test_scores_are_zero_when_target_is_empty(spark, rows):
    assert collect_rows(
        cross_entropy_difference(documents(spark, rows), lit(False)), "score"
    ) == [(0.0,)] * len(rows)


def test_unseen_texts_with_target_word_order_score_best(spark):
    def make_random_walk_text(seed: int, direction: int) -> str:
        steps = random.Random(seed).choices([direction, 2 * direction], k=100)
        return " ".join(f"w{position % 20}" for position in accumulate(steps))

    docs = documents(
        spark, [(n, make_random_walk_text(n, 1 if n < 60 else -1)) for n in range(120)]
    )
    scores = dict(
        collect_rows(
            cross_entropy_difference(docs, col("doc_id") < 30), "doc_id", "score"
        )
    )
    assert (
        max(scores[n] for n in range(30, 60))
        < 0
        < min(scores[n] for n in range(60, 120))
    )


def test_query_scores_separate_most_low_and_high_quality_documents(spark, larger_dir):
    scores = dict(collect_rows(target_likeness(spark, larger_dir), "doc_id", "score"))
    labels = read_rows(larger_dir, "labels", "doc_id", "quality")
    poor_quartiles, good_quartiles = (
        quantiles(scores[doc_id] for doc_id, quality in labels if quality == label)
        for label in (0, 1)
    )
    assert len(scores) == len(read_rows(larger_dir, "documents", "doc_id"))
    assert good_quartiles[-1] < poor_quartiles[0]
