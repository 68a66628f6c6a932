import math
import random
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import arrays, bm25, packing
from quayside.llm.corpus import read_corpus, get_tokenizer_path
from quayside.llm.packing import pack_documents
from quayside.llm.queries import packed_sequences
from quayside.llm.vocabulary import read_tokenizer_json
from quayside.llm.words import TermMatrix, hash_words
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text
from tests.usage import measured


@pytest.fixture(scope="module")
def tokens() -> list[bytes]:
    return read_tokenizer_json(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(segments: list) -> list[int]:
    """Return the length of each sequence, asserting that its segments are contiguous."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


def test_shard_index_returns_exact_bm25_scores():
    rng = random.Random(1)
    texts = [
        [f"w{int(rng.paretovariate(0.5))}" for _ in range(n % 50)] for n in range(80)
    ]
    doc_freqs = Counter(word for text in texts for word in set(text))
    frequencies = np.zeros(1 << bm25.TERM_BITS)
    terms = hash_words(pa.array(doc_freqs))[0] >> 64 - bm25.TERM_BITS
    frequencies[terms] = list(doc_freqs.values())
    corpus_stats = bm25.CorpusStatistics.of(
        frequencies, len(texts), sum(map(len, texts))
    )
    index = bm25.ShardIndex(pa.array(map(" ".join, texts)), corpus_stats)

    def bm25_weight(word: str, text: list[str]) -> float:
        idf = math.log(
            1 + (len(texts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * len(text) / corpus_stats.mean_words)
        return idf * 2.2 * text.count(word) / (text.count(word) + length_norm)

    for seed in (0, 7, 49):
        expected = [
            sum(bm25_weight(word, text) for word in set(texts[seed])) for text in texts
        ]
        assert np.delete(index.scores(seed), seed) == pytest.approx(
            np.delete(expected, seed), 1e-5
        )


def test_every_token_is_packed_exactly_once(spark, tokens, encode):
    rows = (
        EDGE_CASE_ROWS
        + [(n, make_text(n % 3 and n, 40)) for n in range(200)]
        + [(7, "again")] * 500
    )
    segments = pack_documents(
        documents(spark, rows), tokens, 64, shard_bytes=50_000
    ).collect()
    packed_tokens = Counter(
        (segment.doc_id, segment.doc_tokens, pos, token_id)
        for segment in segments
        for pos, token_id in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (n, len(ids), *pair) for n, ids in encoded for pair in enumerate(ids)
    )
    lengths = sequence_lengths(segments)
    assert max(lengths) == 64 and sum(lengths) > 0.99 * 64 * len(lengths)


def test_packing_groups_by_topic_regardless_of_input_order(spark, tokens):
    rng = random.Random(1)
    topics = [
        [f"{name}{n}" for n in range(60)] for name in ("ore", "sea", "law", "art")
    ]
    rows = [(n, " the ".join(rng.sample(topics[n % 4], 12))) for n in range(400)]
    packed_df = pack_documents(documents(spark, rows), tokens, 128, shard_bytes=100_000)
    topics_by_sequence = defaultdict(set)
    for segment in packed_df.collect():
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 4)
    assert (
        np.mean([len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()])
        > 0.9
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1]), tokens, 128, shard_bytes=100_000
    )
    assert_same_rows(repacked_df, packed_df)


@pytest.mark.parametrize("depth", [1, 256])
def test_packing_selects_top_unused_neighbours_across_shards(
    spark, tokens, monkeypatch, depth
):
    for name, value in {"FIRST_DEPTH": depth, "BLOCK_SEEDS": 5}.items():
        monkeypatch.setattr(packing, name, value, raising=False)
    rng = random.Random(2)
    texts = [
        [f"w{int(rng.paretovariate(0.3)) % 500}" for _ in range(n % 30)]
        for n in range(150)
    ]
    doc_freqs = Counter(word for text in texts for word in set(text))
    mean_words = np.mean(list(map(len, texts)))

    def bm25_weight(word: str, text: list[str]) -> float:
        idf = math.log(
            1 + (len(texts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * len(text) / mean_words)
        return idf * 2.2 * text.count(word) / (text.count(word) + length_norm)

    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    segments = pack_documents(docs, tokens, 64, shard_bytes=3_000).collect()
    chains = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.start == 0:
            chains[segment.sequence_id >> 32].append(segment)
    assert len(chains) > 10

    # Chains may advance in any order, but only to the top unused document by brute-force score.
    seeds = {chain_id: chain.pop(0).doc_id for chain_id, chain in chains.items()}
    scores = [
        [sum(bm25_weight(word, text) for word in set(seed)) for text in texts]
        for seed in texts
    ]
    unused = set(range(len(texts))) - set(seeds.values())
    for chain_id, chain in list(chains.items()) * len(texts):
        seed_scores = scores[seeds[chain_id]]
        if (
            chain
            and seed_scores[chain[0].doc_id]
            >= max(seed_scores[doc] for doc in unused) - 1e-4
        ):
            segment = chain.pop(0)
            unused.remove(segment.doc_id)
            if segment.offset + segment.length == 64:
                seeds[chain_id] = segment.doc_id
    assert not unused


def test_duplicate_texts_are_distributed_across_shards(spark, tokens):
    rows = [(n, make_text(1, 30)) for n in range(1000)]
    segments_df = pack_documents(
        documents(spark, rows), tokens, shard_bytes=100_000
    ).filter("start = 0")
    assert (
        max(Counter(row.sequence_id >> 32 for row in segments_df.collect()).values())
        < 300
    )


def test_packing_handles_long_whitespace_run(spark, tokens):
    segments_df = pack_documents(documents(spark, [(1, " " * 1_200_000 + "x")]), tokens)
    assert segments_df.groupBy().sum("length").first()[0] == 1_200_001


def test_empty_input_returns_no_rows(spark, tokens):
    assert pack_documents(documents(spark, []), tokens).isEmpty()


def test_sample_corpus_checksums_match_reference_tokenizer(spark, encode, small_dir):
    ids = {
        row.doc_id: encode(row.text) for row in read_corpus(spark, small_dir).collect()
    }
    segments = packed_sequences(spark, small_dir).collect()
    for segment in segments:
        expected_ids = ids[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    assert len(sequence_lengths(segments)) == math.ceil(
        sum(map(len, ids.values())) / 1024
    )


def test_seeds_are_searched_in_bounded_batches(spark, tokens, monkeypatch):
    docs = documents(spark, [(n, make_text(n, 20)) for n in range(60)])
    unbatched = pack_documents(docs, tokens, 256, shard_bytes=3_000).collect()
    batch_sizes = []
    query_blocks = packing._query_blocks

    def spy_query_blocks(df, idf, seeds):
        batch_sizes.append(len(seeds))
        return query_blocks(df, idf, seeds)

    monkeypatch.setattr(packing, "_query_blocks", spy_query_blocks)
    for name, value in {"SEARCH_SEEDS": 4, "BLOCK_BYTES": 1_000}.items():
        monkeypatch.setattr(packing, name, value, raising=False)
    batched = pack_documents(docs, tokens, 256, shard_bytes=3_000).collect()
    assert sorted(batched) == sorted(unbatched) and max(batch_sizes) <= 4


def test_stored_index_is_smaller_than_input_text(spark, tokens):
    rows = [(n, make_text(n, 5_000)) for n in range(8)]
    with measured(spark) as usage:
        pack_documents(documents(spark, rows), tokens, shard_bytes=100_000)
    assert 0 < usage.written < sum(len(text) for _, text in rows)


@pytest.mark.parametrize("dense_share", [0, 1 / 4, 2])
def test_only_query_terms_are_weighted_and_scores_stay_exact(monkeypatch, dense_share):
    overrides = {
        "DENSE_SHARE": dense_share,
        "BLOCK_DOCS": 7,
        "STEP_TERMS": 3,
        "STEP_ENTRIES": 16,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(bm25, name, value)
    rng = random.Random(3)
    words = [
        [f"w{int(rng.paretovariate(0.4))}" for _ in range(n % 40)] for n in range(60)
    ]
    texts = pa.array(map(" ".join, words))
    corpus_stats = bm25.CorpusStatistics.of(
        np.arange(1 << bm25.TERM_BITS) % 60, 60, 1000
    )
    query_matrix = bm25.compute_term_frequencies(texts[:12], corpus_stats)[0]

    def to_dicts(matrix: TermMatrix) -> list[dict]:
        terms, values = (np.split(array, matrix.bounds[1:-1]) for array in matrix[:2])
        return [dict(zip(*row)) for row in zip(terms, values)]

    docs = to_dicts(bm25.compute_bm25_weights(texts, corpus_stats))
    expected = [
        [sum(doc.get(term, 0) for term in seed) for seed in to_dicts(query_matrix)]
        for doc in docs
    ]
    query_index = bm25.QueryIndex(
        bm25.build_inverted_index(query_matrix), 12, corpus_stats.idf
    )
    with mock.patch.object(
        bm25, "term_weights", wraps=bm25.term_weights
    ) as term_weights_spy:
        blocks = list(
            query_index.scores(*bm25.compute_term_frequencies(texts, corpus_stats))
        )
    assert np.vstack(blocks) == pytest.approx(np.array(expected), 1e-6)
    assert max(map(len, blocks)) == 7
    n_weighted = sum(len(call.args[1]) for call in term_weights_spy.call_args_list)
    assert n_weighted == sum(len(doc.keys() & set(query_matrix.terms)) for doc in docs)


@pytest.mark.parametrize("depth", [1, 10, 500])
def test_early_pruning_preserves_top_hits_and_tie_breaking(monkeypatch, depth):
    monkeypatch.setattr(bm25, "BLOCK_DOCS", 8)
    rng = np.random.default_rng(4)
    scores = rng.integers(0, [1, 2, 5, 1000], (400, 4)) * (
        1 - 1e-12 * rng.random((400, 4))
    )
    scores = np.column_stack([scores, np.arange(400)])
    ranks = rng.permutation(400).astype(np.uint32)
    hits = packing._select_top_hits(
        zip(np.split(scores, 50), np.split(ranks, 50)), 5, depth
    )
    actual = packing.MAX_RANK - (hits[:, ::-1] & packing.MAX_RANK)
    expected = [
        ranks[np.lexsort((ranks, -column))][:depth]
        for column in scores.T.astype(np.float32)
    ]
    assert np.array_equal(actual, expected)


def test_packed_documents_are_pruned_and_caches_are_released(
    spark, tokens, monkeypatch
):
    docs = documents(spark, [(n, make_text(n, 20)) for n in range(60)])
    searches, query_blocks = [], packing._query_blocks

    def spy_query_blocks(df, idf, seeds):
        searches.append((df, df.count()))
        return query_blocks(df, idf, seeds)

    single_cache_result = pack_documents(docs, tokens, 64, shard_bytes=3_000).collect()
    monkeypatch.setattr(packing, "_query_blocks", spy_query_blocks)
    monkeypatch.setattr(packing, "SMALL_TOKENS", 0, raising=False)
    recached_result = pack_documents(docs, tokens, 64, shard_bytes=3_000).collect()
    assert sorted(recached_result) == sorted(single_cache_result)
    assert searches[-1][1] < searches[0][1] / 2
    assert not any(df.is_cached for df, _ in searches)


@pytest.mark.parametrize("depth", [6, 256])
def test_search_is_retried_when_a_partition_exceeds_its_hit_limit(
    spark, tokens, monkeypatch, depth
):
    docs = documents(spark, [(n, make_text(n, 20)) for n in range(40)])
    best_neighbours = packing._best_neighbours
    hit_limits = []

    def search_with_low_limit(df, idf, seeds, unused, depth, hit_limit):
        hit_limits.append(hit_limit if hit_limits and hit_limits[-1] == 1 else 1)
        return best_neighbours(df, idf, seeds, unused, depth, hit_limits[-1])

    monkeypatch.setattr(packing, "FIRST_DEPTH", depth)
    monkeypatch.setattr(packing, "SPARE_HITS", depth)
    expected = pack_documents(docs, tokens, 512, shard_bytes=6_000).collect()
    monkeypatch.setattr(packing, "_best_neighbours", search_with_low_limit)
    assert sorted(
        pack_documents(docs, tokens, 512, shard_bytes=6_000).collect()
    ) == sorted(expected)
    assert hit_limits[:2] == [1, depth]


def test_neighbour_ranking_handles_large_term_frequencies(spark, tokens):
    counts = {0: 1, 1: 4_094, 2: 4_095, 3: 1, 4: 70_000, 5: 5_000}
    rows = [
        (n, "ore " * count + f"w{n} " * (70_000 - count)) for n, count in counts.items()
    ]
    segments_df = pack_documents(
        documents(spark, rows), tokens, 1 << 20, shard_bytes=1 << 20
    )
    first_chain = (
        segments_df.filter("sequence_id = 0").sort("offset").select("doc_id").collect()
    )
    assert [segment.doc_id for segment in first_chain] == [0, 4, 5, 2, 1]


@pytest.mark.parametrize("group_bounds", [(), (20, 40), (1, 2, 33, 59)])
@pytest.mark.parametrize(
    "dense_share, row_share", [(0, 0), (1 / 2, 0), (1 / 2, 0.1), (1 / 2, 1)]
)
def test_scores_are_independent_of_query_grouping(
    monkeypatch, group_bounds, dense_share, row_share
):
    overrides = {
        "DENSE_SHARE": dense_share,
        "ROW_SHARE": row_share,
        "BLOCK_DOCS": 16,
        "STEP_TERMS": 3,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(bm25, name, value)
    rng = random.Random(5)
    words = [
        [f"w{int(rng.paretovariate(0.5)) + n // 20 * 3}" for _ in range(n % 20 * 2)]
        for n in range(60)
    ]
    texts = pa.array(map(" ".join, words))
    corpus_stats = bm25.CorpusStatistics.of(
        np.arange(1 << bm25.TERM_BITS) % 60, 60, 1000
    )
    terms, weights, offsets = bm25.compute_bm25_weights(texts, corpus_stats)
    matrix = np.zeros((60, len(terms)))
    matrix[arrays.offsets_to_segment_ids(offsets), np.unique_inverse(terms)[1]] = (
        weights.astype(np.float32)
    )
    term_freqs, length_norms = bm25.compute_term_frequencies(texts, corpus_stats)
    query_index = bm25.QueryIndex(
        bm25.build_inverted_index(term_freqs), 60, corpus_stats.idf, group_bounds
    )
    scores = np.vstack(list(query_index.scores(term_freqs, length_norms)))
    assert np.array_equal(scores, matrix @ (matrix > 0).T)
