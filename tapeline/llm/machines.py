"""One-vs-one linear support vector machines (SVMs) for sparse feature vectors."""

from itertools import combinations
from typing import NamedTuple, Self

import numpy as np

from tapeline.llm import arrays

_MAX_EPOCHS = 20
_TOLERANCE = 0.1
# Scale of the sigmoid that maps a margin to a confidence; a margin of 1 (the SVM's margin boundary) gives 0.98.
_STEEPNESS = 4.0


class SparseRows(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format: feature indices, non-zero values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        lengths = np.diff(self.offsets)[row_indices]
        value_indices = arrays.concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[value_indices],
            self.values[value_indices],
            arrays.lengths_to_offsets(lengths),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return arrays.row_sums(weights[self.features] * self.values, self.offsets)


class OneVsOneClassifier(NamedTuple):
    """One binary SVM per pair of classes, in ``combinations`` order. A positive margin votes for the first class."""

    classes: list[str]
    weights: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: SparseRows,
        row_indices: np.ndarray,
        labels: np.ndarray,
        width: int,
        cost: float,
    ) -> Self:
        """Train on the examples at ``row_indices``; ``labels`` holds the class of each selected row."""
        classes, weights = sorted(set(labels)), []
        for positive_class, negative_class in combinations(classes, 2):
            pair_mask = (labels == positive_class) | (labels == negative_class)
            targets = np.where(labels[pair_mask] == positive_class, 1.0, -1.0)
            weights.append(
                _fit_svm(examples, row_indices[pair_mask], targets, width, cost)
            )
        return cls(classes, weights)

    def predict(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return, per vector, the index of the class with the most votes and a confidence from its minimum margin."""
        votes = np.zeros((len(self.classes), len(vectors.offsets) - 1))
        min_margins = np.full_like(votes, np.inf)
        for (positive_idx, negative_idx), weights in zip(
            combinations(range(len(self.classes)), 2), self.weights
        ):
            margins = vectors.dot(weights)
            for class_idx, margin in (
                (positive_idx, margins),
                (negative_idx, -margins),
            ):
                votes[class_idx] += margin > 0
                min_margins[class_idx] = np.minimum(min_margins[class_idx], margin)
        confidence = (1 + np.tanh(_STEEPNESS * min_margins / 2)) / 2
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return predictions, confidence[predictions, np.arange(len(predictions))]


def _fit_svm(
    examples: SparseRows,
    row_indices: np.ndarray,
    targets: np.ndarray,
    width: int,
    cost: float,
) -> np.ndarray:
    """Minimize the squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(width, np.float32)
    duals = np.zeros(len(row_indices))
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(row_indices)):
            row_slice = slice(*examples.offsets[row_indices[i] : row_indices[i] + 2])
            features = examples.features[row_slice]
            values = examples.values[row_slice]
            gradient = (
                targets[i] * (weights.take(features) @ values) - 1 + ridge * duals[i]
            )
            if gradient < 0 or duals[i] > 0:
                step = max(-gradient / (values @ values + ridge), -duals[i])
                duals[i] += step
                weights[features] += float(step * targets[i]) * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
