"""Cluster texts by their frequent terms into "dialects", which mostly reflect language and length.

Search scores the texts of a cluster together because they need the same few columns of a matrix
product. All pairs of clusters are still compared, so clustering affects cost but never scores.
"""

from typing import NamedTuple

import numpy as np

from quayside.llm import arrays
from quayside.llm.words import TermMatrix

# Number of most frequent terms used as features (markers), and maximum training sample size.
MARKERS, SAMPLE_DOCS = 1024, 2048
DIALECTS, PASSES = 6, 10


class Dialects(NamedTuple):
    """Clustering model: each term's marker column index and a unit-length centroid per cluster."""

    columns: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: TermMatrix, idf: np.ndarray) -> "Dialects":
        """Fit spherical k-means, greedily seeded with the texts that add the most new markers."""
        columns = np.full(len(idf), MARKERS, np.uint16)
        columns[idf.argsort(stable=True)[:MARKERS]] = np.arange(MARKERS)
        features = _build_marker_matrix(columns, sample.terms, sample.bounds)
        uncovered = np.ones(MARKERS, np.float32)
        centroids = np.zeros((DIALECTS, MARKERS), np.float32)
        for centroid in centroids:
            centroid += features[(features @ uncovered).argmax()]
            uncovered *= 1 - centroid
        for _ in range(PASSES):
            cluster_ids = (features @ _l2_normalize(centroids).T).argmax(axis=1)
            centroids = (cluster_ids == np.arange(DIALECTS)[:, None]) @ features
        return cls(columns, _l2_normalize(centroids))

    def of(self, term_matrix: TermMatrix) -> np.ndarray:
        """Return the cluster id of each text."""
        cluster_ids = np.zeros(len(term_matrix.bounds) - 1, np.int32)
        for start in range(0, len(cluster_ids), SAMPLE_DOCS):
            features = _build_marker_matrix(
                self.columns,
                term_matrix.terms,
                term_matrix.bounds[start : start + SAMPLE_DOCS + 1],
            )
            cluster_ids[start : start + SAMPLE_DOCS] = (
                features @ self.centres.T
            ).argmax(axis=1)
        return cluster_ids


def _build_marker_matrix(
    columns: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build a binary matrix with one row per text, indicating which markers it contains."""
    features = np.zeros((len(offsets) - 1, MARKERS + 1), np.float32)
    features[
        arrays.offsets_to_segment_ids(offsets),
        columns.take(terms[offsets[0] : offsets[-1]]),
    ] = 1
    return features[:, :MARKERS]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
