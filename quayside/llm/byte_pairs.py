"""Vectorized byte-level BPE that applies merges across a corpus rather than word by word.

Each task concatenates the distinct words in its partition into a linked list of tokens. An inverted
index tracks the positions of each mergeable pair. Merges are applied in rank order, each at all of
its positions at once, and only the two pairs adjacent to a merge are looked up again. No text is
shuffled.
"""

import base64
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, from_json, lit, make_valid_utf8, transform

from quayside.llm import arrays
from quayside.llm.corpus import select_texts
from quayside.llm.vocabulary import PRETOKENIZE_PATTERN, encode_distinct

BLOCK_BYTES = 8 << 20


def encode_texts(docs_df: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates and null doc ids.

    ``vocab`` lists the tokens in rank order. There are no special tokens. Null or empty text yields
    no ids, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    merge_table = BpeMergeTable(vocab)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch(batches, BLOCK_BYTES):
            ids, offsets = encode_distinct(
                batch["text"], merge_table.encode, merge_table.widths
            )
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})

    texts_df = select_texts(docs_df).withColumn("text", make_valid_utf8("text"))
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode_ids(encoded_df: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    Null arrays and null ids produce no bytes. An out-of-vocabulary id raises an error.
    """
    # Use a single string literal, which Spark constant-folds into a lookup array for all rows.
    vocab_json = json.dumps([base64.b64encode(token).decode() for token in vocab])
    tokens_by_rank = from_json(lit(vocab_json), "array<binary>").cast("array<string>")
    tokens = transform("ids", lambda rank: tokens_by_rank[rank])
    return encoded_df.withColumn("decoded", concat_ws("", tokens).cast("binary"))


class BpeMergeTable:
    """Lookup table from token pairs to merged tokens. As in tiktoken, the pair whose joined bytes
    have the lowest rank merges first (leftmost on ties), and in-vocabulary words are not split.
    """

    def __init__(self, vocab: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(vocab)}
        merge_rules = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # The sentinel, one past the last rank, is both the word separator and the "no merge" rank.
        self.none = len(vocab)
        left, right, merged = np.array([*merge_rules, (self.none,) * 3]).T
        self.pairs = left * (self.none + 1) + right
        self.merged = merged.astype(np.int32)
        self.tokens = pa.array(vocab, pa.binary())
        self.widths = np.array([len(token) for token in vocab], np.int32)
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.enables_earlier = {
            *left[merged < left].tolist(),
            *right[merged < right].tolist(),
        }

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair's merged token, or ``none`` if the pair cannot merge."""
        pair_keys = left * np.int64(self.none + 1) + right
        idx = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[idx] == pair_keys, self.merged[idx], self.none)

    def encode(self, texts: list[str]) -> np.ndarray:
        """Encode the texts into one flat array of token ids."""
        matches = map(regex.compile(PRETOKENIZE_PATTERN).findall, texts)
        words = pa.array(chain.from_iterable(matches), pa.string())
        data, offsets = arrays.to_byte_buffer(words)
        word_ranks = (
            pc.index_in(words.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        lengths = np.where(word_ranks >= 0, 1, np.diff(offsets))
        token_ids = self.of_byte[data[arrays.concat_ranges(offsets[:-1], lengths)]]
        offsets = arrays.lengths_to_offsets(lengths)
        token_ids[offsets[:-1][word_ranks >= 0]] = word_ranks[word_ranks >= 0]
        return _MergeState(self, np.insert(token_ids, offsets, self.none)).run()


class _MergeState:
    """Doubly linked list of token ids (``cells``), with ``before`` and ``after`` pointers.
    ``pending`` holds the merge rank of the pair starting at each position, and ``index`` maps each
    rank to the positions queued for it, which may be stale."""

    def __init__(self, merge_table: BpeMergeTable, token_ids: np.ndarray):
        self.merges, self.cells = merge_table, token_ids
        self.word_ends = np.flatnonzero(token_ids == merge_table.none)
        positions = np.arange(len(token_ids), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pending = np.full(
            len(token_ids), merge_table.none, np.min_scalar_type(merge_table.none)
        )
        self.index, self.queue = defaultdict(list), []
        for chunk in np.array_split(positions[:-1], len(token_ids) // (1 << 18) + 1):
            self._post(chunk)

    def run(self) -> np.ndarray:
        while self.queue:
            rank = heapq.heappop(self.queue)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.pending[positions] == rank])
            if len(positions):
                self._merge(rank, self._due(rank, positions))
        return self.cells[self.cells != self.merges.none]

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions of this rank that sequential BPE would merge consecutively."""
        candidates = positions
        right_pos = self.after[positions]
        overlaps = right_pos[:-1] == positions[1:]
        if overlaps.any():
            run_offsets = arrays.find_run_offsets(arrays.lengths_to_offsets(~overlaps))
            positions = positions[
                (
                    np.arange(len(positions))
                    - np.repeat(run_offsets[:-1], np.diff(run_offsets))
                )
                % 2
                == 0
            ]
        if rank not in self.merges.enables_earlier:
            return positions

        # A merged token may form a lower-rank pair, which preempts the word's remaining merges.
        next_pos = self.after[self.after[positions]]
        left_ids = self.cells[self.before[positions]]
        left_ids[1:][next_pos[:-1] == positions[1:]] = rank
        new_ranks = self.merges.rank_of(left_ids, rank), self.merges.rank_of(
            rank, self.cells[next_pos]
        )
        preempts = np.minimum(*new_ranks) < rank
        if not preempts.any():
            return positions
        self._enter(rank, candidates)
        word_offsets = arrays.find_run_offsets(self.word_ends.searchsorted(positions))
        preempt_counts = arrays.lengths_to_offsets(preempts)
        return positions[
            preempt_counts[:-1]
            == np.repeat(preempt_counts[word_offsets[:-1]], np.diff(word_offsets))
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_pos = self.after[positions]
        next_pos = self.after[right_pos]
        self.cells[positions] = rank
        self.cells[right_pos] = self.pending[right_pos] = self.merges.none
        self.after[positions], self.before[next_pos] = next_pos, positions
        prev_pos = self.before[positions]
        self._post(
            np.concatenate(
                [prev_pos[:1], prev_pos[1:][prev_pos[1:] != positions[:-1]], positions]
            )
        )

    def _post(self, positions: np.ndarray) -> None:
        """Look up the pairs starting at ``positions`` and add the mergeable ones to the index."""
        ranks = self.merges.rank_of(
            self.cells[positions], self.cells[self.after[positions]]
        )
        self.pending[positions] = ranks = ranks.astype(self.pending.dtype)
        order = ranks.argsort(kind="stable")
        positions, ranks = positions[order], ranks[order]
        offsets = arrays.find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank != self.merges.none:
                self._enter(rank, positions[start:end])

    def _enter(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.index:
            heapq.heappush(self.queue, rank)
        self.index[rank].append(positions)
