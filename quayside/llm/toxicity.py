"""Toxicity classification with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is a mixture with a known fraction of toxic documents, the class prior. The risk on
clean text is therefore the risk on unlabelled text minus the prior times the risk on toxic text.
A negative estimate indicates overfitting, in which case its gradient is reversed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from quayside.llm import arrays
from quayside.llm.corpus import sum_partition_matrices, select_texts
from quayside.llm.linear_text import (
    BLOCK_BYTES,
    FeatureHasher,
    TextClassifier,
    collect_examples,
    sample_by_hash,
    get_binary_labels,
    sigmoid,
)
from quayside.llm.words import TermMatrix

FEATURES = FeatureHasher(order=1, stems=(4, 6))

STEPS, RATE = 1000, 0.02

# A single word is a small component of a unit-norm vector, so weights are expected to be this large.
# With so many terms, G statistics below CERTAIN arise by chance, so those terms are regularized more.
WEIGHT_SCALE, CERTAIN = 100.0, 20.0

# A term gets a weight if it is significantly more frequent in toxic texts (G-test at the 5% level)
# and its estimated precision is high enough. Term weights are constrained to be non-negative.
CHI2_CRITICAL_VALUE = 3.841
MIN_PRECISION = 0.3

# Partial counts are summed as matrices of this width.
WIDTH = 32


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    most_toxic: int = 4_000,
    most_unlabelled: int = 12_000,
) -> TextClassifier:
    """Train on up to ``most_toxic`` documents marked positive in ``labels.toxic`` and up to
    ``most_unlabelled`` sampled from all ``docs`` regardless of label. The document frequencies
    used for feature selection are computed over all ``docs``.

    Labels of 0 are not used as examples. They only affect the default ``prior``, the fraction of
    labels that are toxic. Null labels are ignored, and conflicting labels resolve to 1. With no
    positive examples, the model classifies nothing as toxic.
    """
    binary_labels = get_binary_labels(labels, "toxic")
    prior = binary_labels.agg(avg("label")).first()[0] if prior is None else prior
    toxic_sample = sample_by_hash(binary_labels.filter("label = 1"), most_toxic)
    unlabelled_sample = sample_by_hash(
        docs.select("doc_id").dropna(), most_unlabelled
    ).withColumn("label", lit(0))
    sample_flags = (F.max("label") == 1).alias("toxic"), (F.min("label") == 0).alias(
        "unlabelled"
    )
    training_sample = (
        toxic_sample.union(unlabelled_sample).groupBy("doc_id").agg(*sample_flags)
    )
    examples, vectors = collect_examples(docs, training_sample, FEATURES)
    is_toxic, is_unlabelled = (
        examples[name].to_numpy() for name in ("toxic", "unlabelled")
    )

    weights = np.zeros(1 << FEATURES.bits, np.float32)
    if not (prior and is_toxic.any() and is_unlabelled.any()):
        return TextClassifier(FEATURES, weights, -np.inf)
    selected_terms, g_stats = _select_significant_terms(
        vectors, is_toxic, _compute_document_frequencies(docs), prior
    )
    projected = _project_vectors(vectors, selected_terms)
    scales = WEIGHT_SCALE * np.minimum(g_stats / CERTAIN, 1)
    coefficients = minimise_corrected_risk(
        projected, scales, is_toxic, is_unlabelled, prior
    )
    weights[selected_terms] = coefficients[:-1]
    return TextClassifier(FEATURES, weights, float(coefficients[-1]))


def minimise_corrected_risk(
    vectors: TermMatrix,
    scales: np.ndarray,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Minimise the corrected sigmoid loss with Adam; return the term weights followed by the bias.

    ``scales`` is the expected magnitude of each weight. A smaller scale means stronger weight decay.
    """
    n_rows, n_terms = len(is_toxic), len(scales)
    row_indices = arrays.offsets_to_segment_ids(vectors.bounds)
    toxic_loss_weights = prior * is_toxic / is_toxic.sum()
    clean_loss_weights = is_unlabelled / is_unlabelled.sum() - toxic_loss_weights
    weight_decay = prior / is_toxic.sum() / scales**2
    learning_rates = RATE * np.append(scales, 1)
    weights, first_moment, second_moment = np.zeros((3, n_terms + 1))
    for step in range(1, STEPS + 1):
        logits = (
            np.bincount(row_indices, weights[vectors.terms] * vectors.values, n_rows)
            + weights[-1]
        )
        probs = sigmoid(logits)
        clean_risk = clean_loss_weights @ probs
        logit_grads = (
            (np.sign(clean_risk) * clean_loss_weights - toxic_loss_weights)
            * probs
            * (1 - probs)
        )
        term_grads = np.bincount(
            vectors.terms, logit_grads[row_indices] * vectors.values, n_terms
        )
        gradient = np.append(
            term_grads + weight_decay * weights[:-1], logit_grads.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= learning_rates * (1 - step / STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _compute_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Return the smoothed fraction of documents that contain each term."""
    n_terms = 1 << FEATURES.bits

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_terms + WIDTH, np.int64)
        for batch in arrays.rebatch(batches, BLOCK_BYTES):
            np.add.at(counts, FEATURES.of(batch["text"]).terms, 1)
            counts[-1] += len(batch)
        return counts

    counts = sum_partition_matrices(
        select_texts(docs).select("text"), count_terms, (n_terms // WIDTH + 1, WIDTH)
    ).ravel()
    return (counts[:n_terms] + 1) / (counts[-1] + 2)


def _select_significant_terms(
    vectors: TermMatrix, is_toxic: np.ndarray, doc_freqs: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly overrepresented in toxic texts, and their G statistics."""
    toxic_counts = np.bincount(
        vectors.terms[np.repeat(is_toxic, np.diff(vectors.bounds))]
    )
    terms = np.flatnonzero(toxic_counts)
    observed = toxic_counts[terms] / (is_toxic.sum() + 1)
    expected = doc_freqs[terms]
    g_stats = observed * np.log(observed / expected) + (1 - observed) * np.log(
        (1 - observed) / (1 - expected)
    )
    g_stats *= (
        2 * is_toxic.sum() * (prior * observed / expected > max(prior, MIN_PRECISION))
    )
    is_significant = g_stats > CHI2_CRITICAL_VALUE
    return terms[is_significant], g_stats[is_significant]


def _project_vectors(vectors: TermMatrix, selected_terms: np.ndarray) -> TermMatrix:
    """Restrict the vectors to ``selected_terms``, reindexing the terms from 0."""
    indices = np.flatnonzero(np.isin(vectors.terms, selected_terms))
    terms = np.searchsorted(selected_terms, vectors.terms[indices])
    return TermMatrix(
        terms, vectors.values[indices], np.searchsorted(indices, vectors.bounds)
    )
