"""Learn a document quality score from pairwise preferences with a Bradley-Terry model.

A document's strength is a linear function of its text features, and the probability that one document is preferred to
another is the logistic function of the difference between their strengths. Strengths only define a ranking, so a corpus
is filtered with a quantile cutoff.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, greatest, least, lit, xxhash64

from tapeline.llm import arrays, corpus
from tapeline.llm.corpus import ROW_KEY
from tapeline.llm.text_features import NUM_FEATURES, extract_text_features
from tapeline.llm.words import chunks

_NEWTON_STEPS = 30
_ROWS_AT_ONCE = 4096
# Quantiles are exact over strengths clipped to +/- this limit and rounded to 0.001 (100,001 possible values).
_STRENGTH_LIMIT, _STRENGTH_DIGITS = 50, 3


class Ranker(NamedTuple):
    """Feature weights for the strength, and a linear calibration from strength to the log odds of good quality."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def fit_to_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 8000, l2_reg: float = 0.1
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct ``(winner, loser)`` pairs of document ids.

    Pairs that reference a missing document are ignored. If no pairs remain, all strengths are 0.
    """
    pairs = _sample_examples(preferences.select("winner", "loser"), max_pairs)
    ids, features = _collect_features(docs, pairs.ravel())
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    return Ranker(_fit_bradley_terry(features, winners, losers, l2_reg))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    pairs_per_doc: int = 2,
    l2_reg: float = 0.1,
) -> Ranker:
    """Fit a ranker on at most ``max_rows`` ``(doc_id, quality)`` labels, preferring quality 1 to quality 0.

    Each majority-class document is paired with ``pairs_per_doc`` minority-class documents. The same labels then
    calibrate the score as the probability of a 1. Null and other labels are ignored. With fewer than two classes, all
    scores are equal.
    """
    label_ids, quality = _sample_examples(
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality"), max_rows
    ).T
    ids, features = _collect_features(docs, label_ids)
    rows = np.searchsorted(ids, label_ids)[np.isin(label_ids, ids)]
    is_good = quality[np.isin(label_ids, ids)] == 1

    rows_by_class = (rows[is_good], rows[~is_good])
    rng = np.random.default_rng(0)
    num_pairs = (
        pairs_per_doc * max(map(len, rows_by_class))
        if all(map(len, rows_by_class))
        else 0
    )
    winners, losers = (
        rng.permutation(np.resize(class_rows, num_pairs))
        for class_rows in rows_by_class
    )
    weights = _fit_bradley_terry(features, winners, losers, l2_reg)

    signed_inputs = (
        np.column_stack([features[rows] @ weights, np.ones(len(rows))])
        * np.where(is_good, 1, -1)[:, None]
    )
    return Ranker(weights, *map(float, _fit_logistic_regression(signed_inputs, l2_reg)))


def score_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return each row's key, the ``strength`` of its full text, and a ``score`` in [0, 1] that increases with strength.

    Scores depend only on the text, so duplicate rows get the same score. Null and empty texts have strength 0.
    """

    def compute_strengths(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            strength = (extract_text_features(chunk["text"]) * ranker.weights).sum(
                axis=1
            )
            yield chunk.select(ROW_KEY).append_column("strength", pa.array(strength))

    strengths = corpus.select_keyed_texts(docs).mapInArrow(
        compute_strengths, "doc_id long, text_hash long, strength double"
    )
    return strengths.withColumn(
        "score", 1 / (1 + exp(-ranker.slope * col("strength") - ranker.intercept))
    )


def apply_quantile_cutoff(scored_docs: DataFrame, drop_share: float) -> DataFrame:
    """Add a ``kept`` flag that is false for the lowest-strength rows, up to a fraction ``drop_share`` of all rows.

    Strengths that are equal to three decimals are ties, and all ties at the cutoff are kept.
    """
    if not 0 <= drop_share <= 1:
        raise ValueError("drop_share must be between 0 and 1")
    scored_docs = corpus.materialize_rows(scored_docs)
    bucket = F.round(
        greatest(least("strength", lit(_STRENGTH_LIMIT)), lit(-_STRENGTH_LIMIT)),
        _STRENGTH_DIGITS,
    )
    buckets, counts = (
        np.array(sorted(scored_docs.groupBy(bucket).count().collect())).reshape(-1, 2).T
    )
    dropped_buckets = buckets[np.cumsum(counts) <= drop_share * counts.sum()]
    return scored_docs.withColumn(
        "kept", bucket > float(dropped_buckets.max(initial=-np.inf))
    )


def _sample_examples(examples: DataFrame, max_rows: int) -> np.ndarray:
    """Collect a sorted sample of at most ``max_rows`` distinct rows of two integer columns, skipping rows with nulls."""
    examples = examples.dropna().distinct()
    sample = corpus.stratified_sample(
        examples, xxhash64(*examples.columns), examples.count(), max_rows
    )
    return np.array(sorted(sample.collect()), np.int64).reshape(-1, 2)


def _collect_features(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and features of a bounded set of documents. If an id has several texts, one is used."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            packed = arrays.binary_column(
                extract_text_features(chunk["text"]).ravel(),
                NUM_FEATURES * np.arange(chunk.num_rows + 1),
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "features": packed})

    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": np.unique(doc_ids)}))
    texts = corpus.select_keyed_texts(docs).join(
        broadcast(ids_df), "doc_id", "left_semi"
    )
    features_df = texts.drop("text_hash").mapInArrow(
        featurize, "doc_id long, features binary"
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return table["doc_id"].to_numpy(), arrays.binary_values(
        table["features"], np.float32
    )[0].reshape(-1, NUM_FEATURES)


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_reg: float
) -> np.ndarray:
    return _fit_logistic_regression(features[winners] - features[losers], l2_reg)


def _fit_logistic_regression(rows: np.ndarray, l2_reg: float) -> np.ndarray:
    """Find the weights minimizing ``sum(log(1 + exp(-row @ weights))) + l2_reg / 2 * |weights|^2`` by Newton's method."""

    def compute_loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -(rows @ weights)).sum() + l2_reg / 2 * weights @ weights

    weights = np.zeros(rows.shape[1])
    for _ in range(_NEWTON_STEPS):
        gradient = l2_reg * weights
        hessian = l2_reg * np.eye(len(weights))
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            batch = rows[start : start + _ROWS_AT_ONCE].astype(np.float64)
            error_prob = (1 - np.tanh(batch @ weights / 2)) / 2
            gradient -= error_prob @ batch
            batch *= np.sqrt(error_prob * (1 - error_prob))[:, None]
            hessian += batch.T @ batch
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
