import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tapeline.llm import arrays, class_links, near_copies
from tapeline.llm.darts import compute_dart_minhash
from tapeline.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from tapeline.llm.queries import near_copy_groups
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_prose,
    read_rows,
    with_clashing_columns,
)


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    """Map each document ID to the smallest ID in its near-duplicate cluster."""
    bags = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    clusters = {doc_id: doc_id for doc_id in bags}
    for left, right in combinations(bags, 2):
        overlap = sum(
            min(bags[left][shingle], bags[right][shingle])
            for shingle in bags[left].keys() & bags[right].keys()
        )
        if 5 * overlap >= 4 * (bags[left].total() + bags[right].total() - overlap):
            min_id, max_id = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    "size, scale", [(1, 1.0), (40, 1e-4), (40, 1.0), (40, 1e4), (20_000, 1.0)]
)
def test_minhash_match_rate_estimates_weighted_jaccard(size, scale):
    weights = scale * np.random.default_rng(size).exponential(size=(2, size))
    elements = np.tile(arrays.mix64(np.arange(size)), 2)
    sig_a, sig_b = compute_dart_minhash(
        elements, weights.ravel(), np.array([0, size, 2 * size]), 4096
    )
    assert np.mean(sig_a == sig_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert np.array_equal(
        compute_dart_minhash(elements[:size], weights[0], np.array([0, size]), 4096),
        [sig_a],
    )


def test_clusters_near_similarity_threshold_match_brute_force(spark):
    edit_chain = [make_prose(1, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    variants = [
        replace_random_words(make_prose(2, 200), seed, seed % 7) for seed in range(60)
    ]
    truncated = [
        " ".join(make_prose(2, 200).split()[:num_words])
        for num_words in (100, 110, 125, 158, 160, 161)
    ]
    templated = [
        f"{make_prose(3, 100)} {make_prose(1000 + seed // 2, 16 + seed % 2)}"
        for seed in range(50)
    ]
    repetitive = ["one two three four five " * repeats for repeats in (20, 24, 60)]
    texts = [
        *edit_chain,
        *variants,
        *truncated,
        *templated,
        *repetitive,
        "few words",
        "FEW\twords",
        "few words more",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual = collect_rows(
        cluster_near_duplicates(documents(spark, rows)),
        "doc_id",
        "class_id",
        "class_size",
        "kept",
    )
    clusters = brute_force_clusters(rows)
    sizes = Counter(clusters.values())
    assert sorted(actual) == [
        (doc_id, label, sizes[label], doc_id == label)
        for doc_id, label in clusters.items()
    ]


def test_large_group_near_threshold_matches_brute_force_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(class_links, "_TILE_SHINGLES", 3000)
    rows = [
        (seed, replace_random_words(make_prose(1, 250), seed, 2 + seed % 5))
        for seed in range(200)
    ]
    assert dict(
        collect_rows(
            cluster_near_duplicates(documents(spark, rows)), "doc_id", "class_id"
        )
    ) == brute_force_clusters(rows)


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_copies._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    def assert_no_tile_comparisons(pairs, *args, original_compare=class_links._compare):
        assert pairs.isEmpty()
        return original_compare(pairs, *args)

    monkeypatch.setattr(near_copies, "_confirm", confirm_spy)
    monkeypatch.setattr(class_links, "_compare", assert_no_tile_comparisons)
    full_text = make_prose(1, 300)
    prefix = " ".join(make_prose(1, 300).split()[:210])
    near_duplicates = [
        replace_random_words(full_text, seed, 1) for seed in range(600)
    ] + [replace_random_words(prefix, seed, 1) for seed in range(600, 900)]
    templated = [
        f"{make_prose(2, 60)} {make_prose(1000 + seed, 20)}" for seed in range(500)
    ]
    texts = [*near_duplicates, *[make_prose(3, 50)] * 500, *templated]
    sizes = collect_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts))).filter("kept"),
        "class_size",
    )
    assert Counter(sizes) == {(600,): 1, (300,): 1, (500,): 1, (1,): 500}
    assert sum(pair_counts) < 2 * len(texts)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted(collect_rows(result, "doc_id")) == [
        (doc_id,) for doc_id in (-10, 1, 4, 5, 5, 7, 8, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    actual = dict(
        collect_rows(near_copy_groups(spark, sample_dir), "doc_id", "class_id")
    )
    assert actual == brute_force_clusters(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
