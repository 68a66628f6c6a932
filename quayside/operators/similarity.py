"""Exact Jaccard similarity search over token sets, without an all-pairs comparison.

A set is encoded as its sorted, space-separated tokens (see ``functions.text.token_set``). Its
*core* lists the tokens that a candidate match could share, by ascending frequency. Sets with the
same size and core, such as titles that differ only in serial numbers, score identically against
other sets and are searched once as a *family*.

* Two short sets are joined on subsets large enough for a match, so there are no false positives.
* A long set has too many subsets to enumerate. Candidates are joined on their first few shared
  tokens, which lie in the prefix of both cores: a prefix filter, extended to several tokens as in
  Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    rank,
    sequence,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quayside.operators.groups import spread
from quayside.operators.joins import skew_safe_join, materialize_and_join, salted_join
from quayside.sources.scratch import materialize

MAX_SHORT_SET_SIZE = 10

# Long-set signatures use as many tokens as possible, up to DEEPEST, within SIGNATURES rows per set.
DEEPEST, SIGNATURES = 6, 500

# A token that occurs in at most this many sets is selective enough to be a signature by itself.
RARE_TOKEN_THRESHOLD = 16

_EPSILON = 1e-9
_FAMILY_KEYS = ["size", "core"]


def find_best_matches(
    queries: DataFrame, catalogue: DataFrame, threshold: float
) -> DataFrame:
    """Return each query set's most similar catalogue set, if it scores at least ``threshold``.

    Both inputs must have distinct ``tokens``. Among catalogue entries tied for the best ``score``,
    the smallest ``choice`` is returned, and ``n_best`` counts them. The catalogue is aggregated
    before each join, so a broad query that ties with a million entries produces only a few rows.
    """
    _validate_threshold(threshold)
    query_sets = queries.select("tokens", lit(True).alias("is_query"))
    catalogue_sets = catalogue.select("tokens", "choice", lit(False).alias("is_query"))
    sets = query_sets.unionByName(catalogue_sets, allowMissingColumns=True)
    cores, has_long_sets = _with_cores(
        sets, threshold, bool_or("is_query") & ~bool_and("is_query")
    )

    query_cores = cores.filter("is_query")
    query_sets = query_cores.groupBy(*_FAMILY_KEYS, "n_rare").agg(_family_id())
    catalogue_sets = cores.filter("NOT is_query").withColumn("n", lit(1))
    matches = _match_short_sets(query_sets, catalogue_sets, threshold)
    if has_long_sets:
        families = catalogue_sets.groupBy(*_FAMILY_KEYS, "n_rare").agg(
            _family_id(), *_catalogue_aggregates()
        )
        pairs = _find_long_pairs(
            materialize(query_sets), materialize(families), threshold
        )
        matches = matches.union(
            pairs.select("a.size", "a.core", "score", "b.choice", "b.n")
        )
    score_window = Window.partitionBy(*_FAMILY_KEYS).orderBy(desc("score"))
    top_ranked = matches.withColumn("place", rank().over(score_window)).filter(
        "place = 1"
    )
    best_matches = top_ranked.groupBy(*_FAMILY_KEYS, "score").agg(
        *_catalogue_aggregates()
    )
    matched_queries = salted_join(
        query_cores.select("tokens", *_FAMILY_KEYS), best_matches, _FAMILY_KEYS, "inner"
    )
    return matched_queries.select("tokens", "score", "choice", col("n").alias("n_best"))


def find_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of distinct ``tokens`` scoring at least ``threshold``, as first < second."""
    _validate_threshold(threshold)
    cores, has_long_sets = _with_cores(sets.select("tokens"), threshold, count("*") > 1)
    families = materialize(cores.groupBy(*_FAMILY_KEYS, "n_rare").agg(_family_id()))
    pairs = _find_short_pairs(families, threshold)
    if has_long_sets:
        pairs = pairs.unionByName(_find_long_pairs(families, families, threshold))
    for side, name in (("a", "first"), ("b", "second")):
        pairs = materialize(pairs).withColumns(
            {key: col(side)[key] for key in _FAMILY_KEYS}
        )
        members = cores.select(*_FAMILY_KEYS, col("tokens").alias(name))
        pairs = skew_safe_join(pairs, members, _FAMILY_KEYS, "inner").drop(
            side, *_FAMILY_KEYS
        )
    return pairs.filter(col("first") < col("second")).select("first", "second", "score")


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return _jaccard_from_counts(
        F.size(array_intersect(left, right)), F.size(left), F.size(right)
    )


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )


def _jaccard_from_counts(overlap: Column, size_a: Column, size_b: Column) -> Column:
    return try_divide(overlap, size_a + size_b - overlap)


def _ceil_token_count(n_tokens: Column) -> Column:
    return greatest(ceil(n_tokens - _EPSILON), lit(1)).cast("int")


def _family_id() -> Column:
    return F.min("set_id").alias("set_id")


def _catalogue_aggregates() -> list[Column]:
    """Return aggregates for the smallest ``choice`` and the number of catalogue entries."""
    return [F.min("choice").alias("choice"), F.sum("n").alias("n")]


def _with_cores(
    sets: DataFrame, threshold: float, is_shareable: Column
) -> tuple[DataFrame, bool]:
    """Return the materialized sets with a ``core`` large enough to match, and whether any is long.

    ``is_shareable`` is an aggregate over the sets containing a token. A core is space-separated,
    and its first ``n_rare`` tokens are rare. Most long texts are pruned here for too small a core.
    """
    new_columns = {
        "set_id": monotonically_increasing_id(),
        "size": F.size(split("tokens", " ")),
    }
    sets = materialize(sets.withColumns(new_columns)).filter(col("tokens") != "")
    set_tokens = sets.withColumn("token", explode(split("tokens", " ")))
    vocabulary = set_tokens.groupBy("token").agg(
        when(is_shareable, count("*")).alias("holders")
    )
    tokens_by_frequency = sort_array(collect_list(struct("holders", "token")))["token"]
    cores = (
        materialize_and_join(set_tokens, vocabulary.dropna(), ["token"], "inner")
        .groupBy("set_id")
        .agg(
            array_join(tokens_by_frequency, " ").alias("core"),
            count_if(col("holders") <= RARE_TOKEN_THRESHOLD).alias("n_rare"),
        )
    )
    can_match = F.size(split("core", " ")) >= _ceil_token_count(col("size") * threshold)
    observation = Observation()
    n_long = count_if(col("size") > MAX_SHORT_SET_SIZE).alias("n_long")
    materialized = materialize(
        sets.join(cores, "set_id").filter(can_match).observe(observation, n_long)
    )
    return materialized, observation.get["n_long"] > 0


def _explode_subsets(sets: DataFrame, threshold: float) -> DataFrame:
    """Explode each short set into one row per ``subset`` of its core large enough for a match."""
    token_exprs = (
        f"if(getbit(mask, {i}) = 1, get(members, {i}), NULL)"
        for i in range(MAX_SHORT_SET_SIZE)
    )
    return (
        spread(sets.filter(col("size") <= MAX_SHORT_SET_SIZE))
        .withColumn("members", split("core", " "))
        .withColumn(
            "mask", explode(expr("sequence(1, shiftleft(1, size(members)) - 1)"))
        )
        .withColumn("shared", bit_count("mask"))
        .filter(col("shared") >= _ceil_token_count(col("size") * threshold))
        .withColumn("subset", expr(f"concat_ws(' ', {', '.join(token_exprs)})"))
    )


def _match_short_sets(
    queries: DataFrame, catalogue: DataFrame, threshold: float
) -> DataFrame:
    """Match short query sets against short catalogue sets.

    A pair also joins on proper subsets of its overlap, but those score lower than the full overlap.
    At a query's best score, every catalogue entry is therefore counted exactly once.
    """
    subset_groups = _explode_subsets(catalogue, threshold).groupBy(
        "subset", col("size").alias("offered_size")
    )
    candidates = salted_join(
        _explode_subsets(queries, threshold),
        subset_groups.agg(*_catalogue_aggregates()),
        ["subset"],
        "inner",
    )
    score = _jaccard_from_counts(col("shared"), col("size"), col("offered_size"))
    return candidates.filter(score >= threshold).select(
        *_FAMILY_KEYS, score.alias("score"), "choice", "n"
    )


def _find_short_pairs(families: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs of short sets by joining on the minimum overlap their sizes require."""
    overlap = col("shared")
    sizes = (col("size"), col("partner_size"))
    is_min_overlap = (_jaccard_from_counts(overlap, *sizes) >= threshold) & (
        _jaccard_from_counts(overlap - 1, *sizes) < threshold
    )
    subsets = (
        _explode_subsets(families, threshold)
        .withColumn("partner_size", explode(sequence(overlap, lit(MAX_SHORT_SET_SIZE))))
        .filter(is_min_overlap)
        .select(struct(*families.columns), "subset", *sizes)
    )
    join_keys = ["subset", "size_a", "size_b"]
    sides = subsets.toDF("a", *join_keys), subsets.toDF(
        "b", "subset", "size_b", "size_a"
    )
    return _score_and_filter_pairs(
        salted_join(*sides, join_keys, "inner").select("a", "b").distinct(), threshold
    )


def _score_and_filter_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    overlap = F.size(array_intersect(split("a.core", " "), split("b.core", " ")))
    score = _jaccard_from_counts(overlap, col("a.size"), col("b.size"))
    return pairs.select("a", "b", score.alias("score")).filter(
        col("score") >= threshold
    )


def _find_long_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs (``a``, ``b``, ``score``) of materialized families, at least one long."""
    pairs = _meetings(left, right, threshold).select("id_a", "id_b").distinct()
    for side, families in (("a", left), ("b", right)):
        family_lookup = families.select(
            col("set_id").alias(f"id_{side}"), struct("*").alias(side)
        )
        pairs = skew_safe_join(
            materialize(pairs), family_lookup, [f"id_{side}"], "inner"
        )
    return _score_and_filter_pairs(pairs, threshold)


def _meetings(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs, with one row per signature that two sets share."""
    sides = _generate_signatures(left, threshold, "a"), _generate_signatures(
        right, threshold, "b"
    )
    return salted_join(*sides, ["signature"], "inner")


def _compute_size_bands(threshold: float) -> list[tuple[int, int, int]]:
    """Return the size bands for long sets as (min size, max size, tokens per signature)."""

    def get_signature_depth(size: int) -> int:
        min_overlap = max(math.ceil(size * threshold - _EPSILON), 1)
        depths = range(2, min(DEEPEST, min_overlap) + 1)
        return max(
            (k for k in depths if math.comb(size - min_overlap + k, k) <= SIGNATURES),
            default=1,
        )

    depth_groups = itertools.groupby(
        range(MAX_SHORT_SET_SIZE + 1, 1000), get_signature_depth
    )
    band_starts = [(next(sizes), k) for k, sizes in depth_groups] + [(2**31, 1)]
    return [
        (start, next_start - 1, k)
        for (start, k), (next_start, _) in itertools.pairwise(band_starts)
    ]


def _generate_signatures(families: DataFrame, threshold: float, side: str) -> DataFrame:
    """Hash each combination of prefix tokens that could be the first ones shared with a match.

    A pair is joined in the size band of its larger set, so the smaller set may be below that band.
    A signature skips at most ``spare`` tokens: the core size minus the minimum required overlap.
    """
    size = col("size")
    bands = _compute_size_bands(threshold)
    bands_sql = ", ".join(
        "struct({} AS low, {} AS high, {} AS depth)".format(*band) for band in bands
    )
    is_below_band = size < col("low")
    min_overlap = (
        when(is_below_band, (size + col("low")) / (1 + threshold)).otherwise(size)
        * threshold
    )
    signatures = (
        spread(families)
        .select(
            "*",
            split("core", " ").alias("members"),
            inline(expr(f"array({bands_sql})")),
        )
        .withColumns(
            {"spare": F.size("members") - _ceil_token_count(min_overlap), "at": lit(-1)}
        )
        .filter((size <= col("high")) & (col("spare") >= 0))
        .withColumn("signature", xxhash64("low"))
    )

    def extend_signatures(df: DataFrame, n_selected: int) -> DataFrame:
        position = col("at")
        needs_token = col("depth") > n_selected
        next_positions = when(
            needs_token, sequence(position + 1, col("spare") + n_selected)
        )
        updated_columns = {
            "signature": xxhash64("signature", get("members", position)),
            "depth": when(position < col("n_rare"), 1).otherwise(col("depth")),
        }
        return df.withColumn("at", explode_outer(next_positions)).withColumns(
            updated_columns
        )

    # Exclude pairs with both sets below the band: a below-band left set joins only in-band sets.
    signatures = reduce(
        extend_signatures, range(max(depth for *_, depth in bands)), signatures
    )
    in_band_only_flags = (
        array(is_below_band)
        if side == "a"
        else array_distinct(array(lit(False), ~is_below_band))
    )
    return signatures.withColumn("hosts_only", explode(in_band_only_flags)).select(
        xxhash64("signature", "hosts_only").alias("signature"),
        col("set_id").alias(f"id_{side}"),
    )
