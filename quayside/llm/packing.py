"""Pack related documents into the same training sequence (Staniszewski et al., 2023).

Each window starts with a seed document and is filled with the seed's top unused BM25 neighbours
from the whole corpus. The document that overflows continues in the next window and becomes its
seed, so the windows form a chain.

The index is stored in shards, and the terms of the documents still needed are cached on the
executors. Many chains are built concurrently. Each step broadcasts their seeds to every cache
partition, merges the results per seed, and fills one window per chain in round-robin order. The
search is exact, so its cost is quadratic in the corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, make_valid_utf8, pmod, xxhash64

from quayside.llm import arrays, bm25
from quayside.llm.bm25 import TERM_BITS, CorpusStatistics, ShardIndex
from quayside.llm.byte_pairs import BpeMergeTable
from quayside.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    materialize_table,
    sum_partition_matrices,
    select_texts,
)
from quayside.llm.dialects import SAMPLE_DOCS, Dialects
from quayside.llm.vocabulary import PRETOKENIZE_PATTERN, encode_distinct
from quayside.llm.words import TermMatrix, count_terms, hash_words
from quayside.session import overriding, get_shuffle_partitions
from quayside.sources.scratch import cached

PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""
BLOCK_BYTES = 1 << 20
SHARDS_PER_TASK = 6
BLOCK_SEEDS, SEARCH_SEEDS = 256, 4096

# Array columns of a stored shard. Terms are grouped by document so that a search only decodes those
# of unused documents. The low 16 bits are split from the high bits, which are sorted and compress well.
POSTING_COLUMNS = ("low_terms", "high_terms", "list_sizes", "counts")
SHARD_COLUMNS = ("doc_ids", "has_id", "ids", "id_bounds", "damping", *POSTING_COLUMNS)
TYPE_BYTES = 8

# Schema of a cached document. Each 32-bit entry packs a term followed by its count. Counts that
# saturate the count field are also stored in full in large_counts.
TERM_ROW_SCHEMA = (
    "rank long, dialect int, damping double, entries binary, large_counts binary"
)
COUNT_BITS = 32 - TERM_BITS
LARGE_COUNT = (1 << COUNT_BITS) - 1
LONG_ROW_BYTES = 8 << 10

# A cache partition holds the terms of at most roughly PART_TOKENS tokens. The cache is rebuilt
# whenever half of it has been used, unless it is too small (SMALL_TOKENS) to justify the cost.
PART_TOKENS, SMALL_TOKENS = 1 << 26, 1 << 25

# Shard rows are several megabytes each, so use strong compression and small batch sizes.
SHARD_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.inMemoryColumnarStorage.batchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
}

# Each chain ends in a partial window, so this mean chain length wastes under 1% of the capacity.
CHAIN_WINDOWS = 100

# Initial neighbours per seed, and the maximum across all seeds in one step. A seed that exhausts
# its candidates is queried again, so these bound memory per step without limiting the search.
FIRST_DEPTH, STEP_NEIGHBOURS = 256, 1 << 22
MAX_RANK = (1 << 32) - 1

# Each partition initially returns 1.5 times its even share of the neighbours, plus this margin.
SPARE_HITS = 20

# Partial statistics are summed as matrices of this width.
WIDTH = 32


def pack_documents(
    docs: DataFrame,
    tokens: Sequence[bytes],
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fill sequences.

    ``tokens`` is a byte-level vocabulary ordered by rank. Every sequence holds ``window`` token ids,
    except the last of each chain. Returns one row per piece: ``doc_id``, ``start`` and ``length``
    within the document's ``doc_tokens`` ids, ``sequence_id``, ``offset`` within that sequence, and
    ``ids`` as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and null ids. A null or empty text encodes to just
    ``end_id``. Ties between neighbours are broken by smallest id, so the result does not depend on
    how the input is partitioned. Other columns are ignored.
    """
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    statistics, n_bytes = _compute_corpus_statistics(texts)
    n_shards = n_bytes // shard_bytes + 1

    def pack_single_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch(batches, shard_bytes):
            ids, offsets = _encode(block["text"], tokens, end_id)
            lengths = np.diff(offsets)
            order = compute_retrieval_order(
                ShardIndex(block["text"], statistics), lengths.tolist(), window
            )
            chains, starts = np.zeros((2, len(order)), np.int64)
            starts[order] = arrays.lengths_to_offsets(lengths[order])[:-1]
            yield _split_at_window_boundaries(
                block["doc_id"], ids, offsets, chains, starts, window
            )

    def index_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Duplicate rows hash to the same shard and can skew it, so split oversized shards.
        blocks = arrays.rebatch(batches, 2 * shard_bytes)
        for shard_id, block in enumerate(blocks, key[0].as_py() << 32):
            yield _build_shard_row(
                shard_id, block, _encode(block["text"], tokens, end_id), statistics
            )

    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession), n_shards // SHARDS_PER_TASK
    )
    shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
    sharded = texts.withColumn("shard", shard).repartitionById(n_tasks, "shard")
    sorted_groups = sharded.sortWithinPartitions("shard", "doc_id", "text").groupBy(
        "shard"
    )
    if n_shards == 1:
        return sorted_groups.applyInArrow(pack_single_shard, PIECE_SCHEMA)
    schema = ", ".join(["shard long", *(f"{name} binary" for name in SHARD_COLUMNS)])
    with overriding(docs.sparkSession, SHARD_SPARK_CONF | SHUFFLE_CLEANUP_CONF):
        return _pack_shards(
            materialize_table(sorted_groups.applyInArrow(index_shard, schema)),
            statistics,
            window,
        )


def compute_retrieval_order(
    index: ShardIndex, lengths: list[int], window: int
) -> np.ndarray:
    """Return the packing order of a shard's documents, given their ``lengths`` in tokens."""
    order, filled = [0], lengths[0]
    used_penalty = np.zeros(len(lengths))
    used_penalty[0] = np.inf
    while len(order) < len(lengths):
        scores = index.scores(order[-1]) - used_penalty
        filled %= window
        while filled < window and len(order) < len(lengths):
            best = int(scores.argmax())
            scores[best], used_penalty[best] = -np.inf, np.inf
            order.append(best)
            filled += lengths[best]
    return np.array(order)


def grow_chains(
    search: Callable[[np.ndarray, np.ndarray, int], Iterable[np.ndarray]],
    lengths: np.ndarray,
    window: int,
    n_chains: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's chain id and its starting token offset within that chain.

    ``search(seeds, unused, depth)`` returns the top ``depth`` unused neighbours of each seed, best
    first. The first candidate that is still unused is therefore the best remaining in the corpus.
    """
    chains = np.full(len(lengths), -1, np.int32)
    starts = np.zeros(len(lengths), np.int64)
    seeds = np.arange(n_chains) * len(lengths) // n_chains
    chains[seeds] = np.arange(n_chains)
    ends, depth = lengths[seeds], FIRST_DEPTH
    while (unused := chains < 0).any():
        n_unfilled = 0
        for chain, neighbours in enumerate(search(seeds, unused, depth)):
            candidates = neighbours[chains[neighbours] < 0]
            offsets = ends[chain] + arrays.lengths_to_offsets(lengths[candidates])
            window_end = (ends[chain] // window + 1) * window
            selected = candidates[: offsets.searchsorted(window_end)]
            chains[selected], starts[selected] = chain, offsets[: len(selected)]
            ends[chain] = offsets[len(selected)]
            if ends[chain] >= window_end:
                seeds[chain] = selected[-1]
            else:
                n_unfilled += 1
        if 10 * n_unfilled > n_chains and 2 * depth * n_chains <= STEP_NEIGHBOURS:
            depth *= 2
    return chains, starts


def _pack_shards(
    shards: DataFrame, statistics: CorpusStatistics, window: int
) -> DataFrame:
    """Pack documents, keyed by the rank of their id. Texts, token ids and postings stay in the shards."""
    sc = shards.sparkSession.sparkContext
    ranks, lengths = _rank_documents(shards)
    n_chains = min(
        max(len(ranks), int(lengths.sum()) // (window * CHAIN_WINDOWS)), len(lengths)
    )
    ranks, dialects = sc.broadcast(ranks), _fit_dialects(shards, statistics)
    cache, rows, cached_tokens, n_partitions = ExitStack(), None, math.inf, 0
    cores = sc.defaultParallelism

    def search(
        seeds: np.ndarray, unused: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        nonlocal rows, cached_tokens, n_partitions
        needed = unused.copy()
        needed[seeds] = True
        n_tokens = int(lengths[needed].sum())
        if cached_tokens > max(2 * n_tokens, SMALL_TOKENS):
            cache.close()
            cached_tokens, n_partitions = n_tokens, cores * math.ceil(
                n_tokens / (cores * PART_TOKENS)
            )
            rows = cache.enter_context(
                cached(_build_term_rows(shards, ranks, dialects, needed, n_partitions))
            )
        share = min(3 * depth // (2 * n_partitions) + SPARE_HITS, depth)
        for seed_batch in np.array_split(seeds, math.ceil(len(seeds) / SEARCH_SEEDS)):
            yield from _best_neighbours(
                rows, statistics.idf, seed_batch, unused, depth, share
            )

    with cache:
        assignments = sc.broadcast(grow_chains(search, lengths, window, n_chains))

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in _read_shard_arrays(batches):
            doc_ids = pa.array(shard["doc_ids"], mask=~shard["has_id"])
            chains, starts = (
                values[ranks.value[shard_id]] for values in assignments.value
            )
            yield _split_at_window_boundaries(
                doc_ids, shard["ids"], shard["id_bounds"], chains, starts, window
            )

    return shards.select("shard", "doc_ids", "has_id", "ids", "id_bounds").mapInArrow(
        split_documents, PIECE_SCHEMA
    )


def _rank_documents(shards: DataFrame) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Rank documents by id. Return the ranks for each shard and the token counts in rank order."""
    table = shards.select("shard", "doc_ids", "id_bounds").toArrow().sort_by("shard")
    shards_by_id = dict(_read_shard_arrays(table.to_batches()))
    doc_ids = [shard["doc_ids"] for shard in shards_by_id.values()]
    lengths = np.concatenate(
        [np.diff(shard["id_bounds"]) for shard in shards_by_id.values()]
    )
    order = np.argsort(np.concatenate(doc_ids), kind="stable")
    ranks = np.split(
        np.argsort(order).astype(np.uint32), np.cumsum(list(map(len, doc_ids)))[:-1]
    )
    return dict(zip(shards_by_id, ranks)), lengths[order]


def _fit_dialects(shards: DataFrame, statistics: CorpusStatistics) -> Dialects:
    """Fit dialects on one shard, which is representative because documents are hash-partitioned."""
    row = shards.select("shard", *POSTING_COLUMNS).first()
    [(_, shard)] = _read_shard_arrays(pa.Table.from_pylist([row.asDict()]).to_batches())
    n_docs = len(shard["list_sizes"])
    sample = np.arange(0, n_docs, math.ceil(n_docs / SAMPLE_DOCS))
    return Dialects.fit(_get_shard_term_counts(shard, sample), statistics.idf)


def _build_term_rows(
    shards: DataFrame,
    ranks: Broadcast,
    dialects: Dialects,
    needed: np.ndarray,
    n_partitions: int,
) -> DataFrame:
    """Build cache rows for the needed documents, hash-partitioned and sorted by dialect and length."""
    needed_bits = np.packbits(needed)

    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_needed = np.unpackbits(needed_bits).view(bool)
        for shard_id, shard in _read_shard_arrays(batches):
            doc_mask = is_needed[ranks.value[shard_id]]
            term_matrix = _get_shard_term_counts(shard, doc_mask)
            counts = term_matrix.values.astype(np.uint32)
            entries = term_matrix.terms.astype(np.uint32) << COUNT_BITS | np.minimum(
                counts, LARGE_COUNT
            )
            large_idx = np.flatnonzero(counts >= LARGE_COUNT)
            columns = {
                "rank": ranks.value[shard_id][doc_mask].astype(np.int64),
                "dialect": dialects.of(term_matrix),
                "damping": shard["damping"][doc_mask],
                "entries": arrays.from_byte_buffer(entries, 4 * term_matrix.bounds),
                "large_counts": arrays.from_byte_buffer(
                    counts[large_idx], 4 * large_idx.searchsorted(term_matrix.bounds)
                ),
            }
            yield pa.record_batch(columns)

    rows = shards.select("shard", "damping", *POSTING_COLUMNS).mapInArrow(
        unpack_shards, TERM_ROW_SCHEMA
    )
    partitioned = rows.repartitionById(
        n_partitions, pmod(xxhash64("rank"), lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("dialect", length("entries").desc(), "rank")


def _decode_term_rows(rows: pa.RecordBatch) -> TermMatrix:
    """Decode the terms and counts of cached documents."""
    data, offsets = arrays.to_byte_buffer(rows["entries"])
    entries = data.view(np.uint32)
    counts = entries & LARGE_COUNT
    counts[counts == LARGE_COUNT] = arrays.to_byte_buffer(rows["large_counts"])[0].view(
        np.uint32
    )
    return TermMatrix(entries >> COUNT_BITS, counts, offsets // 4)


def _batch_by_dialect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-dialect batches of up to ``BLOCK_DOCS`` cached documents, fewer if they are long."""

    def get_row_weights(rows: pa.RecordBatch) -> np.ndarray:
        return np.maximum(
            np.diff(arrays.to_byte_buffer(rows["entries"])[1]), LONG_ROW_BYTES
        )

    for block in arrays.rebatch(
        batches, bm25.BLOCK_DOCS * LONG_ROW_BYTES, get_row_weights
    ):
        for start, end in pairwise(
            arrays.find_run_offsets(block["dialect"].to_numpy())
        ):
            yield block[start:end]


def _best_neighbours(
    rows: DataFrame,
    idf: np.ndarray,
    seeds: np.ndarray,
    unused: np.ndarray,
    depth: int,
    share: int,
) -> np.ndarray:
    """Return one row per seed with its top ``depth`` unused neighbours across partitions, best first.

    Each partition returns its top ``share`` hits. If all of them make a seed's merged result, the
    partition may hold more, so that seed is retried with the full depth from every partition.

    A hit is a single integer sort key, with the score in the high bits and the inverted rank below.
    """
    order, *query_data = _query_blocks(rows, idf, seeds)
    query_broadcast = rows.sparkSession.sparkContext.broadcast(query_data)
    unused_bits = np.packbits(unused)
    n_seeds = len(seeds)

    def serialize_hits(
        block: int, hits: np.ndarray, cutoffs: np.ndarray
    ) -> dict[str, Sequence]:
        """Serialize a block as one row. Any hit omitted for a seed is below that seed's cutoff."""
        block_id = np.array([block], np.int32)
        return {
            "block": block_id,
            "hits": [hits.tobytes()],
            "limits": [cutoffs.tobytes()],
        }

    def deserialize_hits(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in table.to_pylist():
            cutoffs = np.frombuffer(row["limits"], np.int64)
            yield np.frombuffer(row["hits"], np.int64).reshape(
                len(cutoffs), -1
            ), cutoffs

    def score_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        postings, weights, group_offsets = query_broadcast.value
        queries = bm25.QueryIndex(
            bm25.Postings(*postings), n_seeds, weights, group_offsets
        )
        is_unused = np.unpackbits(unused_bits).view(bool)
        unused_batches = (
            batch.filter(is_unused[batch["rank"].to_numpy()]) for batch in batches
        )
        for docs in _batch_by_dialect(unused_batches):
            [scores] = queries.scores(
                _decode_term_rows(docs), docs["damping"].to_numpy()
            )
            yield scores, docs["rank"].to_numpy()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = _select_top_hits(score_batches(batches), n_seeds, share)
        cutoffs = hits[:, 0] if hits.shape[1] == share else np.full(n_seeds, -1)
        for block, start in enumerate(
            range(0, n_seeds if hits.size else 0, BLOCK_SEEDS)
        ):
            seed_slice = slice(start, start + BLOCK_SEEDS)
            yield pa.record_batch(
                serialize_hits(block, hits[seed_slice], cutoffs[seed_slice])
            )

    def merge_hits(partial_hits: pa.Table) -> pa.Table:
        hits, cutoffs = zip(*deserialize_hits(partial_hits))
        top_hits = np.sort(np.hstack(hits))[:, -depth:]
        return pa.table(
            serialize_hits(
                partial_hits["block"][0].as_py(), top_hits, np.max(cutoffs, axis=0)
            )
        )

    schema = "block int, hits binary, limits binary"
    n_tasks = min(
        math.ceil(n_seeds / BLOCK_SEEDS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    partial_hits = rows.mapInArrow(search_partition, schema).repartitionById(
        n_tasks, "block"
    )
    merged = (
        partial_hits.groupBy("block")
        .applyInArrow(merge_hits, schema)
        .toArrow()
        .sort_by("block")
    )
    query_broadcast.destroy()
    hits, cutoffs = (
        np.concatenate(chunks)[order.argsort()]
        for chunks in zip(*deserialize_hits(merged))
    )
    neighbours = np.empty((n_seeds, min(depth, unused.sum())), np.int64)
    neighbours[:, : hits.shape[1]] = MAX_RANK - (hits[:, ::-1] & MAX_RANK)
    if share < depth and (needs_retry := cutoffs >= hits[:, 0]).any():
        neighbours[needs_retry] = _best_neighbours(
            rows, idf, seeds[needs_retry], unused, depth, depth
        )
    return neighbours


def _select_top_hits(
    scored_blocks: Iterable[tuple[np.ndarray, np.ndarray]], n_seeds: int, depth: int
) -> np.ndarray:
    """Return each seed's top ``depth`` hits, best last, from blocks of document scores and ranks.

    Scores below a seed's threshold, the lowest of ``depth`` hits it already has, are skipped.
    """
    width = depth + min(depth, bm25.BLOCK_DOCS) + bm25.BLOCK_DOCS
    n_docs = 0
    hits = np.full((n_seeds, width), -1)
    n_hits = np.zeros(n_seeds, np.int64)
    thresholds = np.zeros(n_seeds)
    for scores, ranks in scored_blocks:
        candidates = np.flatnonzero(scores >= thresholds)
        doc_idx = candidates // n_seeds
        seed_idx = candidates - doc_idx * n_seeds
        score_bits = (
            scores.take(candidates).astype(np.float32).view(np.int32).astype(np.int64)
        )
        n_new = np.bincount(seed_idx, minlength=n_seeds)
        by_seed = _downcast(seed_idx).argsort(stable=True)
        slots = arrays.concat_ranges(np.arange(n_seeds) * width + n_hits, n_new)
        hits.ravel()[slots] = (score_bits << 32 | MAX_RANK - ranks.take(doc_idx)).take(
            by_seed
        )
        n_hits = n_hits + n_new
        n_docs = n_docs + len(ranks)

        to_prune = np.flatnonzero(n_hits >= width - bm25.BLOCK_DOCS)
        top_hits = np.partition(hits[to_prune], width - depth)[:, -depth:]
        hits[to_prune, :depth], hits[to_prune, depth:], n_hits[to_prune] = (
            top_hits,
            -1,
            depth,
        )
        # Subtract one float32 ULP: a score just below the minimum may round up to it and win the tie.
        thresholds[to_prune] = np.nextafter(
            (top_hits[:, 0] >> 32).astype(np.int32).view(np.float32), 0
        )
    hits.sort()
    return hits[:, width - min(n_docs, depth) :]


def _query_blocks(rows: DataFrame, idf: np.ndarray, seeds: np.ndarray) -> tuple:
    """Return the seeds' sort order by dialect, and the ``bm25.QueryIndex`` inputs in that order."""
    seed_rows = rows.filter(
        f"rank IN ({', '.join(map(str, seeds.tolist()))})"
    ).toArrow()
    ranks = seed_rows["rank"].to_numpy()
    dialects = seed_rows["dialect"].to_numpy()
    by_rank = seeds.argsort()
    by_dialect = dialects.argsort()
    order = by_rank[seeds.searchsorted(ranks[by_dialect], sorter=by_rank)]

    # Pack each (term, seed) pair into one compact integer key and sort the keys in place.
    seed_positions = by_dialect.argsort().astype(
        np.min_scalar_type((len(seeds) << TERM_BITS) - 1)
    )
    data, offsets = arrays.to_byte_buffer(seed_rows["entries"].combine_chunks())
    keys = (data.view(np.uint32) >> COUNT_BITS).astype(seed_positions.dtype, copy=False)
    keys *= len(seeds)
    keys += seed_positions.repeat(np.diff(offsets) // 4)
    keys.sort()
    query_ids = _downcast(keys % len(seeds))
    keys //= len(seeds)
    posting_offsets = arrays.find_run_offsets(keys)
    postings = (
        keys[posting_offsets[:-1]],
        posting_offsets,
        query_ids,
        np.ones(len(query_ids), bool),
    )
    return order, postings, idf, arrays.find_run_offsets(dialects[by_dialect])


def _build_shard_row(
    number: int,
    block: pa.RecordBatch,
    encoded: tuple[np.ndarray, np.ndarray],
    statistics: CorpusStatistics,
) -> pa.RecordBatch:
    """Serialize a shard as one row of arrays in ``SHARD_COLUMNS`` order. Null ids rank first."""

    def compute_term_arrays(texts: pa.Array) -> tuple[np.ndarray, ...]:
        term_matrix, damping = bm25.compute_term_frequencies(texts, statistics)
        return (
            term_matrix.terms.astype(np.int32),
            _downcast(term_matrix.values),
            np.diff(term_matrix.bounds),
            damping,
        )

    terms, counts, sizes, damping = _map_blocks(compute_term_arrays, block["text"])
    doc_ids = block["doc_id"]
    id_columns = doc_ids.fill_null(np.iinfo(np.int64).min), doc_ids.is_valid()
    posting_columns = terms & 0xFFFF, terms >> 16, sizes, counts
    columns = map(
        np.asarray, (*id_columns, *encoded, damping, *map(_downcast, posting_columns))
    )
    serialized = [
        [column.dtype.str.encode().ljust(TYPE_BYTES) + column.tobytes()]
        for column in columns
    ]
    return pa.record_batch([[number], *serialized], ["shard", *SHARD_COLUMNS])


def _map_blocks(func: Callable[[pa.Array], tuple], texts: pa.Array) -> list[np.ndarray]:
    """Apply ``func`` to the texts in blocks of ``BLOCK_BYTES`` and concatenate each output array."""
    blocks = arrays.rebatch([pa.record_batch({"text": texts})], BLOCK_BYTES)
    return [
        np.concatenate(chunks)
        for chunks in zip(*(func(block["text"]) for block in blocks))
    ]


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative numbers to the smallest dtype that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _read_shard_arrays(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    def deserialize_array(data: bytes) -> np.ndarray:
        return np.frombuffer(
            data, data[:TYPE_BYTES].decode().strip(), offset=TYPE_BYTES
        )

    for batch in batches:
        for row, shard_id in enumerate(batch["shard"].to_pylist()):
            yield shard_id, {
                name: deserialize_array(batch[name][row].as_py())
                for name in batch.schema.names[1:]
            }


def _get_shard_term_counts(
    shard: dict[str, np.ndarray], selection: np.ndarray
) -> TermMatrix:
    """Return the terms and counts of the shard's documents selected by index or boolean mask."""
    low, high, sizes, counts = (shard[name] for name in POSTING_COLUMNS)
    starts = arrays.lengths_to_offsets(sizes)[:-1][selection]
    sizes = sizes[selection].astype(np.int64)
    entry_idx = arrays.concat_ranges(starts, sizes)
    terms = high.take(entry_idx).astype(np.int32) << 16 | low.take(entry_idx)
    return TermMatrix(terms, counts.take(entry_idx), arrays.lengths_to_offsets(sizes))


def _compute_corpus_statistics(texts: DataFrame) -> tuple[CorpusStatistics, int]:
    """Compute the BM25 statistics and the corpus size in bytes in a single pass."""
    section_ends = np.cumsum([1 << TERM_BITS, WIDTH])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(section_ends[-1], np.int64)
        doc_frequencies, totals = np.split(sums, section_ends[:-1])
        for block in arrays.rebatch(batches, BLOCK_BYTES):
            hashes, offsets = hash_words(block["text"])
            term_matrix = count_terms(
                hashes, arrays.offsets_to_segment_ids(offsets), len(block), TERM_BITS
            )
            np.add.at(doc_frequencies, term_matrix.terms, 1)
            totals[:3] += len(block), len(hashes), arrays.text_weights(block).sum()
        return sums

    sums = sum_partition_matrices(
        texts.select("text"), aggregate_partition, (section_ends[-1] // WIDTH, WIDTH)
    )
    doc_frequencies, totals = np.split(sums.ravel(), section_ends[:-1])
    return CorpusStatistics.of(doc_frequencies, *totals[:2]), int(totals[2])


def _encode(
    texts: pa.Array, tokens: Sequence[bytes], end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ranks = dict(zip(tokens, range(len(tokens))))
    token_lengths = np.fromiter(map(len, tokens), np.int32)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(strings: list[str]) -> np.ndarray:
        try:
            return np.concatenate([encoding.encode_to_numpy(text) for text in strings])
        except ValueError:
            # tiktoken fails on a million consecutive spaces. The slower fallback has no such limit.
            return BpeMergeTable(tokens).encode(strings)

    def encode_with_end_id(text_block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encode_distinct(text_block, encode, token_lengths)
        return _downcast(np.insert(ids, offsets[1:], end_id)), np.diff(offsets) + 1

    ids, lengths = _map_blocks(encode_with_end_id, texts)
    return ids, arrays.lengths_to_offsets(lengths)


def _split_at_window_boundaries(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    chains: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Split documents at window boundaries, given each one's chain and starting token offset."""
    lengths = np.diff(doc_offsets)
    first_windows = starts // window
    n_pieces = (starts + lengths - 1) // window - first_windows + 1
    doc_idx = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(n_pieces))
    windows = arrays.concat_ranges(first_windows, n_pieces)
    start_in_doc = np.maximum(windows * window - starts[doc_idx], 0)
    piece_offsets = np.append(doc_offsets[doc_idx] + start_in_doc, doc_offsets[-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start_in_doc,
            "length": np.diff(piece_offsets),
            "doc_tokens": lengths[doc_idx],
            "sequence_id": (chains[doc_idx].astype(np.int64) << 32) + windows,
            "offset": (starts[doc_idx] + start_in_doc) % window,
            "ids": arrays.from_byte_buffer(ids.astype("<u4"), 4 * piece_offsets),
        }
    )
