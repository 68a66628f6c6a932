import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.corpus import read_corpus
from quayside.llm.linear_text import (
    FeatureHasher,
    collect_examples,
    sample_by_hash,
    get_binary_labels,
    sigmoid,
)
from quayside.llm.quality import fit_ftrl, train_quality_classifier
from quayside.llm.queries import quality_scores, toxicity_scores
from quayside.llm.toxicity import train_toxicity_classifier
from quayside.llm.words import TermMatrix
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows
from tests.conftest import sample_folder
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TRAINERS = [train_quality_classifier, train_toxicity_classifier]

# Insults made up for the test.
INSULTS = "grubnik snarf wozzle dratling".split()


def make_toxic_text(seed: int) -> str:
    return " ".join([make_text(seed, 80), *random.Random(seed).choices(INSULTS, k=4)])


def test_features_count_words_punctuation_and_bigrams_per_text():
    terms, values, offsets = FeatureHasher(order=2).of(
        pa.array(["Go go!!", "", "go", "no no"])
    )
    assert np.diff(offsets).tolist() == [4, 0, 1, 2]
    assert sorted(values[:4] ** 2) == pytest.approx([0.2, 0.2, 0.2, 0.4])
    assert terms[4] in terms[:4]
    assert len(set(terms[:4]) & set(terms[5:])) == 1


def test_ftrl_recovers_true_probabilities_and_zeroes_noise_weights():
    rng = np.random.default_rng(1)
    categories = rng.integers(2, size=4000)
    labels = rng.random(4000) < np.array([0.2, 0.9])[categories]
    terms = np.column_stack([categories, 2 + np.arange(4000)]).ravel()
    vectors = TermMatrix(terms, np.tile([1.0, 0.1], 4000), np.arange(4001) * 2)
    weights = fit_ftrl(vectors, labels, bits=12, epochs=1)
    assert sigmoid(weights[:2] + weights[-1]) == pytest.approx([0.2, 0.9], abs=0.15)
    assert not weights[2:-1].any()


@pytest.mark.parametrize(
    ("job", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_accuracy_and_per_class_recall(spark, job, label):
    # The smaller samples have only three or four toxic examples for most languages.
    large_dir = sample_folder("sf0.1")
    labels = read_corpus(spark, large_dir, "labels")
    rows = job(spark, large_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows[label]).mean() > 0.96
    assert (rows.predicted == rows[label]).groupby(rows[label]).mean().min() > 0.85


def test_toxicity_classifier_trains_without_negative_labels(spark):
    docs = documents(
        spark,
        [(n, make_text(n, 80) if n % 5 else make_toxic_text(n)) for n in range(1000)],
    )
    positive_labels = from_records(
        spark, [(n, None, 1) for n in range(0, 300, 5)], LABELS_SCHEMA
    )
    scores = train_toxicity_classifier(docs, positive_labels, prior=0.2).score(docs)
    assert_same_rows(scores.drop("score"), [(n, int(n % 5 == 0)) for n in range(1000)])


def test_toxic_term_missing_from_unlabelled_sample_has_nonzero_weight(spark):
    rows = [
        (n, "plain words" if n % 100 else f"plain {INSULTS[0]}") for n in range(2000)
    ]
    positive_labels = from_records(
        spark, [(n, None, 1) for n in range(0, 2000, 100)], LABELS_SCHEMA
    )
    model = train_toxicity_classifier(
        documents(spark, rows), positive_labels, 0.01, most_unlabelled=10
    )
    assert model.weights[model.features.of(pa.array(INSULTS[:1])).terms].all()


def test_all_predictive_terms_in_large_vocabulary_have_nonzero_weights(spark):
    # Synthetic numbered words simulate a large vocabulary of insults.
    toxic_text = " ".join(f"x{n}" for n in range(6000))
    docs = documents(
        spark, [(n, "plain words" if n % 10 else toxic_text) for n in range(50)]
    )
    positive_labels = from_records(
        spark, [(n, None, 1) for n in range(0, 50, 10)], LABELS_SCHEMA
    )
    model = train_toxicity_classifier(docs, positive_labels, prior=0.1)
    assert model.weights[model.features.of(pa.array([toxic_text])).terms].all()


@pytest.mark.parametrize("train", TRAINERS)
def test_batch_scores_match_single_text_scores_on_edge_cases(spark, train):
    rows = EDGE_CASE_ROWS + [
        (n, make_text(n, 80) if n % 5 else make_toxic_text(n)) for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0), int(n % 5 == 0)) for n in range(100)]
    labels += [(None, 1, 1), (1001, 1, 1), (1002, None, None)]
    labels += [(1005, 0, 0), (1005, 1, 1), (-5, 1, 1)]
    docs = documents(spark, rows)
    model = train(docs, from_records(spark, labels, LABELS_SCHEMA))
    expected_scores = [
        (doc_id, float(model.of(pa.array([text or ""]))[0])) for doc_id, text in rows
    ]
    assert all(0 <= score <= 1 for _, score in expected_scores)
    assert_same_rows(
        model.score(docs), [(*row, int(row[1] >= 0.5)) for row in expected_scores]
    )


@pytest.mark.parametrize(("train", "score"), list(zip(TRAINERS, [0.5, 0.0])))
def test_empty_training_set_gives_default_score(spark, train, score):
    model = train(documents(spark, []), from_records(spark, [], LABELS_SCHEMA))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "text")])).first().score == score


def test_sample_respects_size_limit_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 20, make_text(n, 5)) for n in range(400)])
    labels = from_records(
        spark, [(n % 20, n % 2, None) for n in range(60)], LABELS_SCHEMA
    )
    rows, vectors = collect_examples(
        docs, sample_by_hash(get_binary_labels(labels, "quality"), 7), FeatureHasher(1)
    )
    assert len(rows) == len(vectors.bounds) - 1 == 7
