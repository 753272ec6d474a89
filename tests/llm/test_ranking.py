import random
from statistics import correlation, mean

import numpy as np
import pytest

from tapeline.llm.queries import quality_scores
from tapeline.llm.ranking import (
    apply_quantile_cutoff,
    fit_to_labels,
    fit_to_preferences,
    score_documents,
)
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    read_rows,
    with_clashing_columns,
)


def make_noisy_prose(seed: int, noise_rate: float) -> str:
    """Generate prose in which each word is corrupted with probability `noise_rate`."""
    rng = random.Random(seed)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in make_prose(seed, 200).split()
    )


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_preference_model_ranks_unseen_documents(spark):
    rng = random.Random(0)
    noise_rates = [rng.random() for _ in range(200)]
    docs_df = documents(
        spark,
        [
            (doc_id, make_noisy_prose(doc_id, rate))
            for doc_id, rate in enumerate(noise_rates)
        ],
    )
    pairs = [
        tuple(sorted(rng.sample(range(100), 2), key=noise_rates.__getitem__))
        for _ in range(600)
    ]
    preferences_df = spark.createDataFrame(
        [*pairs, (1, None), (999, 2), (3, 3)], "winner long, loser long"
    )
    ranker = fit_to_preferences(docs_df, preferences_df, max_pairs=400)
    strengths = dict(
        collect_rows(score_documents(docs_df, ranker), "doc_id", "strength")
    )
    assert (
        correlation(
            [strengths[doc_id] for doc_id in range(100, 200)],
            noise_rates[100:],
            method="ranked",
        )
        < -0.97
    )


def test_end_of_long_text_affects_score(spark):
    docs_df = documents(
        spark,
        [(doc_id, make_noisy_prose(doc_id, doc_id % 2 / 2)) for doc_id in range(40)],
    )
    ranker = fit_to_labels(
        docs_df,
        labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(40)]),
        max_rows=30,
    )
    prefix = make_prose(1, 20_000)
    long_docs_df = documents(
        spark,
        [
            (0, prefix),
            (1, prefix + " ".join(make_noisy_prose(seed, 1) for seed in range(100))),
        ],
    )
    (_, clean_score), (_, noisy_score) = sorted(
        collect_rows(score_documents(long_docs_df, ranker), "doc_id", "score")
    )
    assert noisy_score < 0.3 < clean_score


@pytest.mark.parametrize(
    "share, kept", [(0, 10), (0.1, 9), (0.35, 9), (0.4, 6), (0.9, 1), (1, 0)]
)
def test_quantile_cutoff_does_not_split_ties(spark, share, kept):
    strengths = [-99.0, 1.0, 1.0, 1.0001, 2.0, 3.0, 4.0, 5.0, 6.0, 99.0]
    result_df = apply_quantile_cutoff(
        spark.createDataFrame(zip(strengths), "strength double"), share
    )
    assert sorted(collect_rows(result_df.filter("kept"), "strength")) == list(
        zip(strengths[10 - kept :])
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    labels_df = labels(
        spark,
        [
            (1, 0),
            (4, 1),
            (5, 1),
            (5, 1),
            (9, 0),
            (9, 1),
            (None, 1),
            (7, None),
            (8, 5),
            (99, 0),
        ],
    )
    actual = collect_rows(
        score_documents(docs_df, fit_to_labels(docs_df, labels_df)),
        "doc_id",
        "strength",
        "score",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, _, score in actual
    )
    assert [strength for doc_id, strength, _ in actual if doc_id in (1, 2)] == [0, 0]


def test_single_class_or_empty_training_set_gives_constant_scores(spark):
    docs_df = documents(spark, [(1, "some"), (2, "other words")])
    single_class_ranker = fit_to_labels(docs_df, labels(spark, [(1, 1), (2, 1)]))
    assert not np.any(single_class_ranker.weights) and single_class_ranker.intercept > 0
    unfitted_ranker = fit_to_labels(documents(spark, []), labels(spark, []))
    assert collect_rows(score_documents(docs_df, unfitted_ranker), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert (
        collect_rows(
            apply_quantile_cutoff(
                score_documents(documents(spark, []), unfitted_ranker), 0.5
            )
        )
        == []
    )


def test_quality_scores_accuracy_on_held_out_documents(spark, larger_dir):
    predictions = dict(
        collect_rows(
            quality_scores(spark, larger_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    ground_truth = [
        row
        for row in read_rows(larger_dir, "labels", "doc_id", "quality")
        if row[0] in predictions
    ]
    assert (
        mean(predictions[doc_id] == quality for doc_id, quality in ground_truth) > 0.93
    )
