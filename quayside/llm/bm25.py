"""Per-shard BM25 inverted index (Robertson and Zaragoza, 2009) with full documents as queries."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm import arrays
from quayside.llm.words import TermMatrix, count_terms, hash_words

TERM_BITS = 20
K1, B = 1.2, 0.75

# Terms in more than this fraction of a shard's documents store their postings as a dense row.
DENSE_SHARE = 1 / 16

# Terms in more than this fraction of all queries may reach that density within a query group.
ROW_SHARE = 1 / 128

# Fetching a posting list costs about as much as accumulating this many postings.
LIST_ENTRIES = 10

# Number of sparse postings added to the scores per chunk.
STEP_ENTRIES = 1 << 15

# Number of documents scored per block, and number of terms per matrix multiplication.
BLOCK_DOCS, STEP_TERMS = 256, 1024


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics shared by all shards."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_docs: float, n_words: float
    ) -> "CorpusStatistics":
        """Compute the statistics from per-term document frequencies."""
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(n_words, 1) / max(n_docs, 1))


def compute_term_frequencies(
    texts: pa.Array, stats: CorpusStatistics
) -> tuple[TermMatrix, np.ndarray]:
    """Return each text's term frequencies and its length normalization factor (``damping``)."""
    hashes, word_offsets = hash_words(texts)
    damping = K1 * (1 - B + B * np.diff(word_offsets) / stats.mean_words)
    return (
        count_terms(
            hashes, arrays.offsets_to_segment_ids(word_offsets), len(texts), TERM_BITS
        ),
        damping,
    )


def term_weights(
    idf: np.ndarray, counts: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Compute BM25 weights element-wise."""
    counts = counts.astype(np.float64)
    return idf * (K1 + 1) * counts / (counts + damping)


def compute_bm25_weights(texts: pa.Array, stats: CorpusStatistics) -> TermMatrix:
    """Return each text's distinct terms with their BM25 weights."""
    (terms, counts, offsets), damping = compute_term_frequencies(texts, stats)
    weights = term_weights(
        stats.idf[terms], counts, damping[arrays.offsets_to_segment_ids(offsets)]
    )
    return TermMatrix(terms, weights, offsets)


class Postings(NamedTuple):
    """Posting lists for sorted ``terms``; ``bounds`` are offsets into ``docs`` and ``weights``."""

    terms: np.ndarray
    bounds: np.ndarray
    docs: np.ndarray
    weights: np.ndarray


def build_inverted_index(matrix: TermMatrix) -> Postings:
    """Transpose a document-term matrix into per-term posting lists."""
    order = (
        np.sort((matrix.terms.astype(np.int64) << 32) | np.arange(len(matrix.terms)))
        & 0xFFFFFFFF
    )
    terms = matrix.terms[order]
    offsets = arrays.find_run_offsets(terms)
    doc_ids = arrays.offsets_to_segment_ids(matrix.bounds)[order]
    return Postings(terms[offsets[:-1]], offsets, doc_ids, matrix.values[order])


class QueryIndex:
    """Inverted index of full-document queries, built once to score any number of documents.

    Terms frequent in both a document block and a query group are scored by matrix multiplication.
    The rest are accumulated from their query posting lists. ``group_bounds`` partitions the queries
    into groups. Grouping does not affect the scores, but grouping similar texts is faster.
    """

    def __init__(
        self,
        postings: Postings,
        n_queries: int,
        idf: np.ndarray,
        group_bounds: Sequence[int] = (),
    ):
        self.n_queries = n_queries
        self.idf = idf[postings.terms]
        self.group_bounds = np.unique([0, *group_bounds, n_queries])
        self.places = _build_index_map(postings.terms, 1 << TERM_BITS)
        self.kind = np.min_scalar_type(n_queries)
        itemsize = self.kind.itemsize
        query_freqs = np.diff(postings.bounds)
        self.lists = arrays.from_byte_buffer(
            postings.docs.astype(self.kind), itemsize * postings.bounds
        )

        # Frequent query terms also get a bitmap row and one posting list per group.
        frequent_terms = np.flatnonzero(query_freqs > ROW_SHARE * n_queries)
        self.rows = _build_index_map(frequent_terms, len(query_freqs))
        query_ids, offsets = self._asking(self.lists, frequent_terms)
        self.full_rows = np.empty((len(frequent_terms), (n_queries + 7) // 8), np.uint8)
        group_offsets = np.empty(
            (len(frequent_terms), len(self.group_bounds)), np.int64
        )
        for start in range(0, len(frequent_terms), STEP_TERMS):
            chunk = slice(start, start + STEP_TERMS)
            chunk_offsets = offsets[start : start + STEP_TERMS + 1]
            flat_idx = (
                arrays.offsets_to_segment_ids(chunk_offsets) * n_queries
                + query_ids[chunk_offsets[0] : chunk_offsets[-1]]
            )
            mask = np.zeros((len(chunk_offsets) - 1, n_queries), bool)
            mask.ravel()[flat_idx] = True
            self.full_rows[chunk] = np.packbits(mask, axis=1)
            boundaries = np.arange(len(mask))[:, None] * n_queries + self.group_bounds
            group_offsets[chunk] = chunk_offsets[0] + flat_idx.searchsorted(boundaries)
        self.group_lists = arrays.from_byte_buffer(
            query_ids, itemsize * np.append(0, group_offsets[:, 1:])
        )
        costs = np.diff(group_offsets) + LIST_ENTRIES * (np.diff(group_offsets) > 0)
        self.shares = np.ascontiguousarray(
            (costs / np.diff(self.group_bounds)).T, np.float32
        )

    def scores(
        self, term_freqs: TermMatrix, damping: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield document-by-query score matrices, up to ``BLOCK_DOCS`` documents at a time."""
        for start in range(0, len(damping), BLOCK_DOCS):
            offsets = term_freqs.bounds[start : start + BLOCK_DOCS + 1]
            term_idx = self.places.take(term_freqs.terms[offsets[0] : offsets[-1]])
            matched = np.flatnonzero(term_idx >= 0)
            term_idx = term_idx[matched].astype(np.intp)
            counts = term_freqs.values[offsets[0] :][matched]
            doc_ids = arrays.offsets_to_segment_ids(
                matched.searchsorted(offsets - offsets[0])
            )
            weights = term_weights(
                self.idf.take(term_idx), counts, damping[start:].take(doc_ids)
            )
            # Round to float32 and sum in float64 so identical texts score the same in any block.
            weights = weights.astype(np.float32).astype(np.float64)
            yield self._summed(len(offsets) - 1, doc_ids, term_idx, weights)

    def _summed(
        self,
        n_docs: int,
        doc_ids: np.ndarray,
        term_idx: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        rows = self.rows.take(term_idx).astype(np.intp)
        n_rows = len(self.full_rows)
        doc_freqs = np.bincount(rows + 1, minlength=n_rows + 1)[1:].astype(np.float32)
        is_dense = self.shares * doc_freqs > DENSE_SHARE**2 * n_docs
        dense_rows = np.flatnonzero(is_dense.any(axis=0))
        # Terms without a bitmap row (-1) index the trailing sentinel slot, which is never dense.
        matrix_rows = _build_index_map(dense_rows, n_rows + 1)[rows]
        is_dense = is_dense[:, dense_rows]
        dense_idx = np.flatnonzero(matrix_rows >= 0)
        sparse_idx = np.flatnonzero(matrix_rows < 0)
        weight_matrix = np.zeros((len(dense_rows), n_docs))
        weight_matrix.ravel()[matrix_rows[dense_idx] * n_docs + doc_ids[dense_idx]] = (
            weights[dense_idx]
        )
        scores = self._products(weight_matrix, dense_rows, is_dense)
        self._add_lists(
            scores,
            self.lists,
            doc_ids[sparse_idx],
            term_idx[sparse_idx],
            weights[sparse_idx],
        )

        # A term that is dense in only some groups falls back to posting lists in the others.
        is_sparse = np.ascontiguousarray(
            ((self.shares[:, dense_rows] > 0) & ~is_dense).T
        )
        entries, groups = np.divmod(
            np.flatnonzero(is_sparse.take(matrix_rows[dense_idx], axis=0)),
            len(is_dense),
        )
        entries = dense_idx[entries]
        list_ids = rows[entries] * len(is_dense) + groups
        self._add_lists(
            scores, self.group_lists, doc_ids[entries], list_ids, weights[entries]
        )
        return scores

    def _products(
        self, weights: np.ndarray, rows: np.ndarray, is_dense: np.ndarray
    ) -> np.ndarray:
        """Score each query group by matrix multiplication over its dense rows of ``weights``."""
        scores = np.empty((weights.shape[1], self.n_queries))
        for (start, end), dense_idx in zip(
            pairwise(self.group_bounds), map(np.flatnonzero, is_dense)
        ):
            group_scores = scores[:, start:end]
            first_chunk, *other_chunks = np.split(
                dense_idx, range(STEP_TERMS, len(dense_idx), STEP_TERMS)
            )
            np.matmul(
                weights[first_chunk].T,
                self._matrix(rows[first_chunk], start, end),
                out=group_scores,
            )
            for chunk in other_chunks:
                group_scores += weights[chunk].T @ self._matrix(rows[chunk], start, end)
        return scores

    def _matrix(self, rows: np.ndarray, start: int, end: int) -> np.ndarray:
        bits = np.unpackbits(self.full_rows[rows, start // 8 : (end + 7) // 8], axis=1)
        return bits[:, start % 8 : start % 8 + end - start].astype(np.float64)

    def _asking(
        self, posting_lists: pa.Array, numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_byte_buffer(posting_lists.take(numbers))
        return data.view(self.kind), offsets // self.kind.itemsize

    def _add_lists(
        self,
        scores: np.ndarray,
        posting_lists: pa.Array,
        doc_ids: np.ndarray,
        numbers: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        query_ids, offsets = self._asking(posting_lists, numbers)
        lengths = np.diff(offsets)
        row_starts = doc_ids * self.n_queries
        chunk_starts = offsets.searchsorted(
            np.arange(0, len(query_ids), STEP_ENTRIES)
        ).tolist()
        for start, end in pairwise([*chunk_starts, len(numbers)]):
            flat_idx = row_starts[start:end].repeat(lengths[start:end])
            flat_idx += query_ids[offsets[start] : offsets[end]]
            np.add.at(
                scores.ravel(), flat_idx, weights[start:end].repeat(lengths[start:end])
            )


def _build_index_map(keys: np.ndarray, size: int) -> np.ndarray:
    """Map each integer in ``range(size)`` to its index in ``keys``, or -1 if absent."""
    index_map = np.full(size, -1, np.int32)
    index_map[keys] = np.arange(len(keys))
    return index_map


class ShardIndex:
    """Inverted index storing the precomputed BM25 weight of each term in each document."""

    def __init__(self, texts: pa.Array, stats: CorpusStatistics):
        self.n_docs = len(texts)
        terms, weights, offsets = compute_bm25_weights(texts, stats)

        # Drop terms that occur in only one document, since they cannot affect another's score.
        doc_freqs = np.bincount(terms).astype(np.int32)
        shared = np.flatnonzero(doc_freqs[terms] > 1)
        terms = terms[shared]
        weights = weights[shared]
        doc_ids = arrays.offsets_to_segment_ids(offsets)[shared]

        is_frequent = doc_freqs > max(DENSE_SHARE * self.n_docs, 16)
        is_dense = is_frequent[terms]
        self.rows = np.flatnonzero(is_frequent).searchsorted(terms[is_dense])
        self.row_bounds = doc_ids[is_dense].searchsorted(np.arange(self.n_docs + 1))
        self.full_rows = np.zeros((is_frequent.sum(), self.n_docs), np.float32)
        self.full_rows[self.rows, doc_ids[is_dense]] = weights[is_dense]

        terms = terms[~is_dense]
        doc_ids = doc_ids[~is_dense]
        weights = weights[~is_dense]
        order = np.sort((terms << 32) | np.arange(len(terms))) & 0xFFFFFFFF
        self.posted_docs = doc_ids[order]
        self.posted_weights = weights[order]
        self.list_starts = arrays.lengths_to_offsets(np.bincount(terms))[terms]
        self.list_lengths = doc_freqs[terms].astype(np.int64)
        self.list_bounds = doc_ids.searchsorted(np.arange(self.n_docs + 1))

    def scores(self, seed: int) -> np.ndarray:
        """Score all other documents, using the distinct terms of document ``seed`` as the query."""
        rows = self.rows[self.row_bounds[seed] : self.row_bounds[seed + 1]]
        list_slice = slice(self.list_bounds[seed], self.list_bounds[seed + 1])
        postings = arrays.concat_ranges(
            self.list_starts[list_slice], self.list_lengths[list_slice]
        )
        sparse_scores = np.bincount(
            self.posted_docs[postings], self.posted_weights[postings], self.n_docs
        )
        return sparse_scores + self.full_rows.take(rows, axis=0).sum(axis=0)
