"""Feature extraction, sampling and scoring for linear classifiers over hashed word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from quayside.llm import arrays
from quayside.llm.corpus import select_texts, text_or_empty
from quayside.llm.words import TermMatrix, count_terms, hash_words
from quayside.operators.groups import first_row_per_group

BLOCK_BYTES = 1 << 20


class FeatureHasher(NamedTuple):
    """Hashes word n-grams of up to ``order`` words to ``bits`` bits.

    Each value in ``stems`` adds word prefixes of that byte length, so word forms share a feature.
    """

    order: int
    stems: tuple[int, ...] = ()
    bits: int = 20

    def of(self, texts: pa.Array) -> TermMatrix:
        """Vectorize texts as the square roots of relative term frequencies, giving unit L2 norm.

        All n-grams consisting of a single repeated word map to one term, regardless of the word.
        """
        words, offsets, *stems = hash_words(texts, self.stems)
        row_ids = arrays.offsets_to_segment_ids(offsets)
        ngrams = words
        is_repetition = np.ones(len(words), bool)
        hashes = [words, *stems]
        hash_row_ids = [row_ids] * (1 + len(stems))
        for n in range(1, self.order):
            ngrams = arrays.mix64(ngrams[:-1] * np.uint64(3) + words[n:])
            is_repetition = is_repetition[:-1] & (words[:-n] == words[n:])
            in_same_text = row_ids[:-n] == row_ids[n:]
            hashes.append(np.where(is_repetition, 0, ngrams)[in_same_text])
            hash_row_ids.append(row_ids[n:][in_same_text])
        counts = count_terms(
            np.concatenate(hashes), np.concatenate(hash_row_ids), len(texts), self.bits
        )
        totals = np.diff(arrays.lengths_to_offsets(counts.values)[counts.bounds])
        return counts._replace(
            values=np.sqrt(counts.values / np.repeat(totals, np.diff(counts.bounds)))
        )


class TextClassifier(NamedTuple):
    """A linear classifier with one weight per hashed term and a bias."""

    features: FeatureHasher
    weights: np.ndarray
    bias: float

    def probability(self) -> Column:
        """Return the probability of label 1 for each full ``text``, using a sparse dot product."""
        model_params = tuple(self)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            blocks = arrays.rebatch([pa.record_batch({"text": texts})], BLOCK_BYTES)
            return pa.array(
                np.concatenate(
                    [
                        _predict_probabilities(block["text"], *model_params)
                        for block in blocks
                    ]
                )
            )

        return score(text_or_empty())

    def of(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in an Arrow array."""
        return _predict_probabilities(texts, *self)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= 0.5``) for each row.

        Duplicate rows and null ids are scored like any other row. The score of a null or empty text
        depends only on the bias. Other columns are ignored.
        """
        scored = select_texts(docs).select("doc_id", self.probability().alias("score"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _predict_probabilities(
    texts: pa.Array, hasher: FeatureHasher, weights: np.ndarray, bias: float
) -> np.ndarray:
    terms, values, offsets = hasher.of(texts)
    return sigmoid(
        np.bincount(
            arrays.offsets_to_segment_ids(offsets), weights[terms] * values, len(texts)
        )
        + bias
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return a 0/1 ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    binary_labels = labels.select(
        "doc_id", (col(column) > 0).cast("int").alias("label")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_by_hash(ids: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by taking the lowest id hashes.

    Only about twice that many rows reach the final task, regardless of partition count.
    """
    id_hash = xxhash64("doc_id")
    fraction = 2 * (max_rows + 50) / max(ids.count(), 1)
    return (
        ids.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def collect_examples(
    docs: DataFrame, sample: DataFrame, hasher: FeatureHasher
) -> tuple[pa.Table, TermMatrix]:
    """Collect the rows from ``sample_by_hash`` and their feature vectors in pseudorandom order.

    Texts are deduplicated by id, so the sample's size limit also applies to the result.
    """

    @arrow_udf("terms array<int>, values array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        def vectorize_block(block: pa.RecordBatch) -> pa.Array:
            terms, values, offsets = hasher.of(block["text"])
            fields = terms.astype(np.int32), values.astype(np.float32)
            list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
            return pa.StructArray.from_arrays(list_arrays, ["terms", "values"])

        blocks = arrays.rebatch([pa.record_batch({"text": texts})], BLOCK_BYTES)
        return pa.concat_arrays(list(map(vectorize_block, blocks)))

    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = first_row_per_group(examples, ["doc_id"], ["text"]).withColumn(
        "vector", vectorize("text")
    )
    table = examples.select(
        *sample.columns, xxhash64("doc_id").alias("dice"), "vector.*"
    ).toArrow()
    table = table.sort_by("dice")
    terms, values = (table[name].combine_chunks() for name in ("terms", "values"))
    offsets = arrays.lengths_to_offsets(terms.value_lengths().to_numpy())
    vectors = TermMatrix(
        terms.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    return table.select(sample.columns), vectors
