"""A word-level hidden Markov language model, trained with Baum-Welch (Rabiner, 1989).

A text is tokenized into its words followed by an end token. The base unigram model gives a token
the probability ``(c + 0.5) / (N + 0.5 (V + 1))``, where ``c`` is its count among ``N`` training
tokens and ``V`` is the vocabulary size. Each hidden state emits a token with that probability times
a learned *lift*. The most frequent tokens have their own lifts and all others share one, so the
parameters have a fixed size, while the full vocabulary counts stay in a table and are joined in.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from quayside.llm import arrays
from quayside.llm.corpus import materialize_table, sum_partition_matrices, select_texts
from quayside.llm.words import tokenize_on_whitespace
from quayside.operators.joins import skew_safe_join

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
BLOCK_BYTES = 2 << 20
POOLED_BLOCKS = 6
BLOCK_TOKENS = 1 << 19
TASK_TOKENS = 1 << 23

# Number of tokens whose state probabilities fit in the CPU cache.
CACHED_TOKENS = 1 << 12

# Pseudocount added to each symbol when estimating lifts, spread by overall state frequency.
LIFT_SMOOTHING = 16.0


class HmmParameters(NamedTuple):
    """Initial state probabilities, transition probabilities and each symbol's lift per state."""

    initial: np.ndarray
    transitions: np.ndarray
    lifts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM. ``counts`` covers the vocabulary; ``common``, tokens with their own symbol."""

    counts: DataFrame
    common: pa.Table
    n_tokens: int
    n_distinct: int
    chain: HmmParameters

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including duplicate rows and null ids.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` and ``score``: the log10 probability of the whole text under the base model,
        and under the HMM summed exactly over all state paths. A null or empty text consists of
        just the end token. Other columns are ignored.
        """
        smoothed_total = _smoothed_total(self.n_tokens, self.n_distinct)
        top_tokens, chain = self.common, self.chain

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _batch_by_length(batches):
                yield _score_block(block, top_tokens, chain, smoothed_total)

        schema = "doc_id long, n_tokens long, common_score double, lift double, rare array<string>"
        partial_scores = select_texts(docs).mapInArrow(score_blocks, schema)
        partial_scores = materialize_table(
            partial_scores.withColumns(
                {"row": monotonically_increasing_id(), "n_rare": size("rare")}
            )
        )
        rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
        known_stats = skew_safe_join(
            rare_tokens, self.counts, ["token"], "inner", unique=True
        ).groupBy("row")
        known_stats = known_stats.agg(
            count("*").alias("n"), F.sum(log10(col("c") + 0.5)).alias("logs")
        )

        def coalesce_to_zero(name: str) -> Column:
            return coalesce(name, lit(0))

        n_unknown = col("n_rare") - coalesce_to_zero("n")
        rare_score = (
            coalesce_to_zero("logs")
            + n_unknown * np.log10(0.5)
            - col("n_rare") * np.log10(smoothed_total)
        )
        base_score = col("common_score") + rare_score
        return partial_scores.join(known_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - n_unknown).alias("n_known"),
            lit(self.n_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    states: int = 16,
    symbols: int = 1 << 15,
    passes: int = 5,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``docs``, then run ``passes`` Baum-Welch iterations over the full texts.

    Duplicate rows are counted each time. With no training rows, the vocabulary is empty and all
    scores are 0.
    """
    texts = select_texts(docs)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token string, c long"
    )
    counts = materialize_table(
        partial_counts.groupBy("token").agg(F.sum("c").alias("c"))
    )
    n_tokens, n_distinct = counts.agg(coalesce(F.sum("c"), lit(0)), count("*")).first()
    top_tokens = _get_top_tokens(counts, symbols - 1)
    unigram_probs = (top_tokens["c"].to_numpy() + 0.5) / _smoothed_total(
        n_tokens, n_distinct
    )
    unigram_probs = np.append(unigram_probs, 1 - unigram_probs.sum())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch(batches, BLOCK_BYTES):
            tokens, offsets = _tokenize(block["text"])
            symbol_ids = _tokens_to_symbols(tokens, top_tokens).astype(
                np.min_scalar_type(len(unigram_probs))
            )
            yield pa.record_batch(
                {
                    "text": arrays.from_byte_buffer(
                        symbol_ids, offsets * symbol_ids.itemsize
                    )
                }
            )

    # Sort by length because a block needs one time step per token of its longest text.
    encoded = texts.select("text").mapInArrow(encode, "text binary")
    encoded = materialize_table(encoded.sortWithinPartitions(length("text")))
    encoded = encoded.coalesce(n_cores * (n_tokens // (n_cores * TASK_TOKENS) + 1))
    chain = _init_random_parameters(unigram_probs, states, seed)
    for _ in range(passes):
        chain = _run_m_step(_run_e_step(encoded, chain), unigram_probs)
    return LanguageModel(counts, top_tokens, n_tokens, n_distinct, chain)


def _get_top_tokens(counts: DataFrame, n: int) -> pa.Table:
    """Return the ``n`` most frequent tokens, finding the cutoff count first to sort fewer rows.

    The histogram is safe to collect: ``N`` tokens have at most ``sqrt(2 N)`` distinct counts.
    """
    histogram = counts.groupBy("c").count().toPandas().sort_values("c", ascending=False)
    cutoffs = histogram["c"][histogram["count"].cumsum() >= n]
    candidates = counts.where(col("c") >= int(max(cutoffs, default=0)))
    return candidates.orderBy(desc("c"), "token").limit(n).toArrow().combine_chunks()


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + 0.5 * (n_distinct + 1)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = tokenize_on_whitespace(texts)
    indices = np.insert(np.arange(len(words)), offsets[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)]).take(indices)
    return tokens.cast(pa.string()), offsets + np.arange(len(offsets))


def _tokens_to_symbols(tokens: pa.Array, top_tokens: pa.Table) -> np.ndarray:
    """Map each token to its row index in ``top_tokens``, or to ``len(top_tokens)`` if absent."""
    return (
        pc.index_in(tokens, top_tokens["token"]).fill_null(len(top_tokens)).to_numpy()
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.rebatch(batches, 4 * BLOCK_BYTES):
        yield pa.record_batch(
            pc.value_counts(_tokenize(block["text"])[0]).flatten(), ["token", "c"]
        )


def _init_random_parameters(
    shares: np.ndarray, states: int, seed: int
) -> HmmParameters:
    """Initialize with random lifts and strong self-transitions so that topics emerge quickly."""
    lifts = np.random.default_rng(seed).gamma(1.0, size=(len(shares), states))
    lifts[-1] = 1
    transitions = 0.9 * np.eye(states) + 0.1 / states
    return HmmParameters(
        np.full(states, 1 / states), transitions, lifts / (shares @ lifts)
    )


def _run_e_step(encoded: DataFrame, chain: HmmParameters) -> HmmParameters:
    """Compute expected initial state, transition and emission counts across all partitions."""
    n_symbols, states = chain.lifts.shape
    shape = (1 + states + n_symbols, states)
    symbol_dtype = np.min_scalar_type(n_symbols)
    chain_float32 = HmmParameters(*(param.astype(np.float32) for param in chain))

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for block in arrays.rebatch(batches, BLOCK_TOKENS * symbol_dtype.itemsize):
            data, offsets = arrays.to_byte_buffer(block["text"])
            total += np.vstack(
                compute_expected_counts(
                    data.view(symbol_dtype),
                    offsets // symbol_dtype.itemsize,
                    chain_float32,
                )
            )
        return total

    total = sum_partition_matrices(encoded, aggregate_partition, shape)
    return HmmParameters(total[0], total[1 : 1 + states], total[1 + states :])


def _run_m_step(counts: HmmParameters, shares: np.ndarray) -> HmmParameters:
    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    state_prior = normalize(counts.lifts.sum(axis=0) + 1)
    lifts = normalize(counts.lifts + LIFT_SMOOTHING * state_prior)
    return HmmParameters(
        normalize(counts.initial + 0.5),
        normalize(counts.transitions + 0.5),
        lifts / (shares @ lifts),
    )


def _order_by_time_step(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Order token positions by time step, then by descending text length.

    The texts still active at each step are then a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.lengths_to_offsets(n_active)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    positions = starts[
        arrays.concat_ranges(np.zeros_like(n_active), n_active)
    ] + arrays.offsets_to_segment_ids(step_offsets)
    return positions, list(pairwise(step_offsets.tolist()))


def _forward_pass(
    symbols: np.ndarray, steps: list, chain: HmmParameters
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each time step's token slice, normalized forward probabilities and scaling factors.

    The factor is repeated for every state because NumPy divides same-shape arrays much faster.
    """
    ones = np.ones_like(chain.transitions)
    predicted_probs = chain.initial[None]
    for start, end in steps:
        state_probs = chain.lifts.take(symbols[start:end], axis=0)
        state_probs *= predicted_probs[: end - start]
        scales = state_probs.dot(ones)
        state_probs /= scales
        predicted_probs = state_probs.dot(chain.transitions)
        yield slice(start, end), state_probs, scales


def compute_log_lifts(
    symbols: np.ndarray, offsets: np.ndarray, chain: HmmParameters
) -> np.ndarray:
    """Return, per text, log10 of the sum over all state paths of path probability times lifts."""
    positions, steps = _order_by_time_step(offsets)
    factors, log_factors = np.empty((2, len(symbols)))
    for token_slice, _, scales in _forward_pass(
        symbols[positions].astype(np.intp), steps, chain
    ):
        factors[token_slice] = scales[:, 0]
    log_factors[positions] = np.log10(factors)
    return np.add.reduceat(log_factors, offsets[:-1])


def compute_expected_counts(
    symbols: np.ndarray, offsets: np.ndarray, chain: HmmParameters
) -> HmmParameters:
    """Compute forward-backward expected counts for a block, shaped like the HMM parameters.

    The backward pass needs only the forward probabilities. It weights each next state by the ratio
    of its posterior given the whole text to its probability given only the preceding tokens.
    """
    positions, steps = _order_by_time_step(offsets)
    symbols = symbols[positions]
    state_probs = np.empty((len(symbols), len(chain.initial)), chain.lifts.dtype)
    for token_slice, forward_probs, _ in _forward_pass(
        symbols.astype(np.intp), steps, chain
    ):
        state_probs[token_slice] = forward_probs
    transition_weights = np.zeros(chain.transitions.shape)
    transitions_t = chain.transitions.T.copy()
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        prev_probs = state_probs[prev_start : prev_start + end - start]
        posterior_ratios = state_probs[start:end] / prev_probs.dot(chain.transitions)
        transition_weights += prev_probs.T.dot(posterior_ratios)
        prev_probs *= posterior_ratios.dot(transitions_t)
    emission_counts = _sum_by_symbol(symbols, state_probs, len(chain.lifts))
    return HmmParameters(
        state_probs[: len(offsets) - 1].sum(axis=0),
        transition_weights * chain.transitions,
        emission_counts,
    )


def _sum_by_symbol(
    symbols: np.ndarray, state_probs: np.ndarray, n_symbols: int
) -> np.ndarray:
    sums = np.zeros((n_symbols, state_probs.shape[1]))
    order = np.argsort(symbols, kind="stable")
    for start in range(0, len(order), CACHED_TOKENS):
        indices = order[start : start + CACHED_TOKENS]
        run_starts = arrays.find_run_offsets(symbols[indices])[:-1]
        sums[symbols[indices[run_starts]]] += np.add.reduceat(
            state_probs.take(indices, axis=0), run_starts
        )
    return sums


def _batch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of similar-length texts so that long texts share their time steps."""
    for pool in arrays.rebatch(batches, POOLED_BLOCKS * BLOCK_BYTES):
        sorted_pool = pool.take(np.argsort(arrays.text_weights(pool), kind="stable"))
        yield from arrays.rebatch([sorted_pool], BLOCK_BYTES)


def _score_block(
    block: pa.RecordBatch,
    top_tokens: pa.Table,
    chain: HmmParameters,
    smoothed_total: float,
) -> pa.RecordBatch:
    tokens, offsets = _tokenize(block["text"])
    symbols = _tokens_to_symbols(tokens, top_tokens)
    log_probs = np.append(
        np.log10((top_tokens["c"].to_numpy() + 0.5) / smoothed_total), 0
    )
    rare_indices = np.flatnonzero(symbols == len(top_tokens))
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(offsets),
            "common_score": np.add.reduceat(log_probs[symbols], offsets[:-1]),
            "lift": compute_log_lifts(symbols, offsets, chain),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), tokens.take(rare_indices)
            ),
        }
    )
