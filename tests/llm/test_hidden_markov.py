import itertools
import math
from collections import Counter

import numpy as np
import pytest

from quayside.llm import hidden_markov
from quayside.llm.hidden_markov import HmmParameters, train_language_model
from quayside.llm.queries import language_model_scores
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text, tokenize_words

TRAINING_ROWS = [(n, make_text(n, 80)) for n in range(20, 60)] + EDGE_CASE_ROWS[:9]


@pytest.mark.parametrize("cached_tokens", [2, hidden_markov.CACHED_TOKENS])
def test_forward_backward_matches_sum_over_all_state_paths(monkeypatch, cached_tokens):
    monkeypatch.setattr(hidden_markov, "CACHED_TOKENS", cached_tokens)
    rng = np.random.default_rng(1)
    params = HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.gamma(1, size=(4, 3))
    )
    sequences = [[2], [0, 1, 1, 3, 2], [3, 0], [1, 2, 0, 0, 3]]
    counts = HmmParameters(*map(np.zeros_like, params))
    likelihoods = []
    for sequence in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(sequence))))
        weights = params.initial[paths[:, 0]] * params.lifts[sequence, paths].prod(
            axis=1
        )
        weights *= params.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(weights.sum())
        for path, posterior in zip(paths, weights / weights.sum()):
            counts.initial[path[0]] += posterior
            np.add.at(counts.transitions, (path[:-1], path[1:]), posterior)
            np.add.at(counts.lifts, (sequence, path), posterior)

    batch_args = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), params
    assert hidden_markov.compute_log_lifts(*batch_args) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual, expected in zip(
        hidden_markov.compute_expected_counts(*batch_args), counts
    ):
        assert actual == pytest.approx(expected)


def test_scores_match_token_by_token_reference(spark):
    model = train_language_model(
        documents(spark, TRAINING_ROWS), states=3, symbols=40, passes=2
    )
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*tokenize_words(text), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    symbols = {token: n for n, token in enumerate(model.common["token"].to_pylist())}

    def compute_expected(doc_id, text) -> tuple:
        tokens = [*tokenize_words(text), ""]
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        state_probs, log_lift = model.chain.initial, 0.0
        for token in tokens:
            state_probs = state_probs * model.chain.lifts[symbols.get(token, -1)]
            log_lift += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transitions
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            counts.total(),
            base_score,
            base_score + log_lift,
        )

    assert_same_rows(
        model.score(documents(spark, EDGE_CASE_ROWS)),
        itertools.starmap(compute_expected, EDGE_CASE_ROWS),
    )

    # Each state's emission probabilities sum to 1 over the vocabulary plus one unknown token.
    lifts = model.chain.lifts
    emission_totals = sum(
        (counts[t] + 0.5) / smoothed_total * lifts[symbols.get(t, -1)]
        for t in [*counts, None]
    )
    assert emission_totals == pytest.approx([1, 1, 1])


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(documents(spark, []), passes=1)
    assert model.score(documents(spark, [])).isEmpty()
    row = model.score(documents(spark, [(1, "a b")])).first()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 0))


def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark, small_dir):
    totals = language_model_scores(spark, small_dir).where("held_out").toPandas().sum()
    assert (totals.score - totals.base_score) / totals.n_tokens > 0.05
