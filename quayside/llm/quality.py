"""A quality classifier: logistic regression trained by FTRL-Proximal (McMahan et al., 2013)."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from quayside.llm.linear_text import (
    FeatureHasher,
    TextClassifier,
    collect_examples,
    sample_by_hash,
    get_binary_labels,
    sigmoid,
)
from quayside.llm.words import TermMatrix

FEATURES = FeatureHasher(order=2)

# The per-coordinate learning rate is ALPHA / (BETA + sqrt(sum of squared gradients)).
ALPHA, BETA = 4.0, 0.5
L1, L2 = 0.2, 0.01


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, most_rows: int = 6_000, epochs: int = 4
) -> TextClassifier:
    """Train a text classifier for ``labels.quality`` on at most ``most_rows`` labelled documents.

    Null labels and labels without a matching document are ignored. Conflicting labels resolve to 1.
    With no training examples, every score is 0.5.
    """
    sampled_labels = sample_by_hash(get_binary_labels(labels, "quality"), most_rows)
    examples, vectors = collect_examples(docs, sampled_labels, FEATURES)
    weights = fit_ftrl(vectors, examples["label"].to_numpy(), FEATURES.bits, epochs)
    return TextClassifier(FEATURES, weights[:-1].astype(np.float32), float(weights[-1]))


def fit_ftrl(
    vectors: TermMatrix, labels: np.ndarray, bits: int, epochs: int
) -> np.ndarray:
    """Run one FTRL update per example per epoch. Return the term weights followed by the bias."""
    bias_idx = 1 << bits
    linear_sums = np.zeros(bias_idx + 1)
    squared_grad_sums = np.zeros(bias_idx + 1)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -L1, L1) - z) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(epochs):
        for label, (start, end) in zip(labels, pairwise(vectors.bounds)):
            terms = np.append(vectors.terms[start:end], bias_idx)
            values = np.append(vectors.values[start:end], 1.0)
            z, n = linear_sums[terms], squared_grad_sums[terms]
            weights = compute_weights(z, n)
            gradient = (sigmoid(weights @ values) - label) * values
            updated_n = n + gradient**2
            linear_sums[terms] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / ALPHA * weights
            )
            squared_grad_sums[terms] = updated_n
    return compute_weights(linear_sums, squared_grad_sums)
