"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stopwords are frequent in prose and rare in menus and banners. Each one anchors a signature, which
consists of the stopword and the chain of content words that follows it. A text's fingerprint is
its set of signatures, and the similarity of two texts is the Jaccard index of those sets.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.llm.corpus import row_key, materialize_table, select_texts, text_or_empty
from quayside.operators.components import connected_components
from quayside.operators.joins import skew_safe_join, materialize_and_join
from quayside.session import get_largest_input_bytes, get_shuffle_partitions

# Articles, prepositions, conjunctions and forms of "to be": English, French, German and Spanish.
COMMON_WORDS = """
    the a an of to in on at by for from with as and or that this it is are was were be
    le la les un une des du de au aux en dans par pour sur avec et que qui est sont
    der die das den dem ein eine von zu mit auf für im als und sich nicht ist sind
    el los las una del al por para con y se su no lo es son
""".split()

TASK_BYTES = 8 << 20
SLICES_PER_TASK = 16
MAX_SLICES = 1 << 18

# Prevents rounding errors from pruning a pair that lies exactly on the threshold.
EPSILON = 1e-9


def spot_signatures(
    text: Column,
    stopwords: Sequence[str] = COMMON_WORDS,
    distance: int = 1,
    chain: int = 2,
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation.

    A chain takes every ``distance``-th content word after a stopword, ``chain`` times or until the
    text ends. The result is never empty: if there are no such chains, every word anchors one, and
    a text without words is hashed as a whole. Null text is treated as empty.
    """
    text = coalesce(text, lit(""))
    offsets = range(distance, distance * chain + 1, distance)

    def build_stopword_signatures(words: Column, content_words: Column) -> Column:
        def hash_chain(pos: Column, stopwords_before: Column) -> Column:
            chain_words = [
                get(content_words, pos - stopwords_before + offset - 1)
                for offset in offsets
            ]
            return when(chain_words[0].isNotNull(), xxhash64(words[pos], *chain_words))

        stopword_positions = transform(
            words, lambda word, pos: when(word.isin(*stopwords), pos)
        )
        return array_compact(transform(array_compact(stopword_positions), hash_chain))

    def build_signatures(words: Column) -> Column:
        def hash_fallback_chain(word: Column, pos: Column) -> Column:
            return xxhash64(word, *(get(words, pos + offset) for offset in offsets))

        content_words = F.filter(words, lambda word: ~word.isin(*stopwords))
        word_signatures = transform(words, hash_fallback_chain)
        fallback = when(F.size(words) > 0, word_signatures).otherwise(
            array(xxhash64(text))
        )
        signatures = _evaluate_once(
            content_words, lambda col: build_stopword_signatures(words, col)
        )
        return _evaluate_once(
            signatures, lambda col: when(F.size(col) > 0, col).otherwise(fallback)
        )

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(_evaluate_once(words, build_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Serialize a signature set as a space-separated hex string."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_partition(size: Column, threshold: float) -> Column:
    """Partition by set size, so that sets matching at ``threshold`` are at most one partition apart."""
    return floor(log(size) / (EPSILON - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard index of two sets, or 0 if their sizes rule out reaching ``threshold``."""
    sizes = F.size(left), F.size(right)
    intersection_size = F.size(array_intersect(left, right))
    jaccard = _evaluate_once(intersection_size, lambda n: n / (sizes[0] + sizes[1] - n))
    return when(
        least(*sizes) >= (threshold - EPSILON) * greatest(*sizes), jaccard
    ).otherwise(0.0)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compute each document's signatures and its similarity to the next document.

    Documents are ordered by ``doc_id`` with nulls last, and the last wraps around to the first.
    Ties are broken by a hash of the text. Null text is treated as empty, and other columns are
    ignored. Returns one row per input row: ``doc_id``, ``text``, ``signatures``, ``next_text``
    and the Jaccard similarity ``near_next``.
    """
    signatures_df = _partition_by_key_range(docs).withColumn(
        "signatures", spot_signatures(F.col("text"))
    )
    slice_window = Window.partitionBy("slice").orderBy("is_guest", "row_key")
    next_cols = {
        f"next_{name}": lead(name).over(slice_window) for name in ("text", "signatures")
    }
    pairs = signatures_df.withColumns(next_cols).filter(~F.col("is_guest"))
    similarity = pruned_jaccard(F.col("signatures"), F.col("next_signatures")).alias(
        "near_next"
    )
    return pairs.select("doc_id", "text", "signatures", "next_text", similarity)


def compare_versions(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Compare each row's ``signatures`` with those of its ``edited_text``, treating null as empty.

    Adds or overwrites ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (their Jaccard
    similarity), ``length_partition`` (of the original) and ``still_matches`` (whether a similarity
    search at ``threshold`` would match the two).
    """
    old = F.col("signatures")
    new = F.col("edited_signatures")
    old_partition, new_partition = (
        length_partition(F.size(col), threshold) for col in (old, new)
    )
    compared = df.withColumn("edited_signatures", spot_signatures(F.col("edited_text")))
    compared = compared.withColumns(
        {
            "fingerprint": fingerprint(old),
            "edited_fingerprint": fingerprint(new),
            "near_edited": pruned_jaccard(old, new),
            "length_partition": old_partition,
        }
    )
    is_match = (F.abs(old_partition - new_partition) <= 1) & (
        F.col("near_edited") >= threshold
    )
    return compared.withColumn("still_matches", is_match).drop("edited_signatures")


def cluster_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster documents transitively linked by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id`` and ``class_id`` (the smallest id in the cluster) for each input row. Null
    and empty texts form one cluster. Other columns are ignored.

    Signature sets are deduplicated, then indexed by their rarest signatures and length partition.
    Each set is first compared with its posting list's pivot, which resolves large groups of near
    duplicates without an all-pairs comparison. Only sets outside a list's largest cluster are then
    compared with the rest of the list.
    """
    signatures_df = select_texts(docs).select(
        "doc_id", spot_signatures(F.col("text")).alias("signatures")
    )
    signatures_df = materialize_table(
        signatures_df.withColumn("digest", md5(fingerprint(F.col("signatures"))))
    )
    # The set id is shuffled with every signature, so use a compact integer instead of the digest.
    unique_sets = signatures_df.drop("doc_id").dropDuplicates(["digest"])
    unique_sets = materialize_table(
        unique_sets.withColumn("set_id", monotonically_increasing_id())
    )
    postings = materialize_table(_build_prefix_index(unique_sets, threshold))
    index_keys = ["signature", "partition"]
    indexed_sets = materialize_and_join(
        unique_sets, postings.select("set_id").distinct(), ["set_id"], "left_semi"
    )
    indexed_sets = materialize_table(indexed_sets.select("set_id", "signatures"))
    other_sets = indexed_sets.toDF("other", "others")

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        pairs = materialize_table(
            pairs.select("set_id", "other").filter("set_id <> other").distinct()
        )
        pairs = skew_safe_join(pairs, indexed_sets, ["set_id"], "inner")
        pairs = skew_safe_join(pairs, other_sets, ["other"], "inner")
        similarity = pruned_jaccard(F.col("signatures"), F.col("others"), threshold)
        return materialize_table(
            pairs.filter(similarity >= threshold).select("set_id", "other")
        )

    def with_component_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
        roots = connected_components(edges, jvm_only=True).withColumnRenamed(
            "node", "set_id"
        )
        joined = skew_safe_join(df, roots, ["set_id"], "left")
        return materialize_table(joined.withColumn("root", coalesce("root", "set_id")))

    pivots = postings.groupBy(*index_keys).agg(F.min("set_id").alias("other"))
    edges = filter_similar_pairs(materialize_and_join(postings, pivots, index_keys))
    postings = with_component_roots(postings, edges)
    cluster_sizes = postings.groupBy(*index_keys, "root").count().groupBy(*index_keys)
    largest_clusters = cluster_sizes.agg(
        max_by("root", struct("count", "root")).alias("main")
    )
    unresolved = materialize_and_join(postings, largest_clusters, index_keys).filter(
        "root <> main"
    )
    unresolved = unresolved.select(
        *index_keys, struct("set_id", "root", "size", "rest").alias("o")
    )
    max_overlap = least("rest", "o.rest")
    can_match = (
        max_overlap / (F.col("size") + F.col("o.size") - max_overlap) >= threshold
    )
    pairs = (
        materialize_and_join(postings, unresolved, index_keys, "inner")
        .filter("root <> o.root")
        .filter(can_match)
    )
    edges = edges.union(
        filter_similar_pairs(pairs.withColumn("other", F.col("o.set_id")))
    )

    members = skew_safe_join(
        signatures_df.drop("signatures"),
        unique_sets.drop("signatures"),
        ["digest"],
        "inner",
    )
    members = with_component_roots(members.drop("digest"), edges)
    clusters = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return materialize_and_join(members, clusters, ["root"]).select(
        "doc_id", "class_id"
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; inside a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by enough of its rarest signatures that any match must share one of them.

    ``rest`` counts the current signature and all later ones in rarest-first order, an upper bound
    on any overlap that starts there. It is ranked from the most frequent signature down, so
    signatures unique to one set can be dropped up front.
    """
    size = F.size("signatures").alias("size")
    exploded = signature_sets.select(
        "set_id", size, explode("signatures").alias("signature")
    )
    shared_counts = exploded.groupBy("signature").count().filter("count > 1")
    postings = skew_safe_join(
        exploded, materialize_table(shared_counts), ["signature"], "inner"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("count"), desc("signature")
    )
    postings = postings.withColumn("rest", row_number().over(frequency_window))
    prefix_postings = postings.filter(
        F.col("rest") >= ceil(F.col("size") * (threshold - EPSILON))
    )
    base_partition = length_partition(F.col("size"), threshold)
    partitions = explode(array(base_partition, base_partition + 1)).alias("partition")
    return prefix_postings.select("set_id", "size", "rest", "signature", partitions)


def _partition_by_key_range(docs: DataFrame) -> DataFrame:
    """Range-partition the texts into slices of consecutive keys with a single shuffle.

    Each slice starts at a sampled row, so none is empty. That row is also copied to the end of the
    previous slice and flagged ``is_guest``, so every row's successor is in the same slice.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    df = docs.select(doc_id, text_or_empty().alias("text"), row_key().alias("row_key"))
    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        get_largest_input_bytes(docs) // TASK_BYTES,
    )
    n_rows, min_key = df.agg(count("*"), F.min("row_key")).first()
    n_slices = min(n_tasks * SLICES_PER_TASK, MAX_SLICES, n_rows // 16)
    sampled_keys = (
        df.select("row_key.*").sample(n_slices / max(n_rows, 1), seed=0).collect()
    )
    start_keys = [key.asDict() for key in sorted({min_key, *sampled_keys} - {None})]
    start_keys_col = from_json(
        lit(json.dumps(start_keys)), "array<struct<id: long, tie: long>>"
    )

    def binary_search_step(pos: Column, step: Column) -> Column:
        return when(
            get(start_keys_col, pos + step) <= F.col("row_key"), pos + step
        ).otherwise(pos)

    step_sizes = [1 << power for power in range(len(start_keys).bit_length(), -1, -1)]
    df = df.withColumn("slice", aggregate(lit(step_sizes), lit(0), binary_search_step))
    is_slice_start = get(start_keys_col, "slice") == F.col("row_key")
    copy_flags = when(is_slice_start, lit([False, True])).otherwise(lit([False]))
    df = df.withColumn("is_guest", explode(copy_flags))
    target_slice = pmod(
        F.col("slice") - F.col("is_guest").cast("int"), lit(max(len(start_keys), 1))
    )
    return df.withColumn("slice", target_slice).repartitionById(
        min(n_tasks, n_slices + 1), "slice"
    )
