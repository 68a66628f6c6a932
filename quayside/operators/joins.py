"""Joins between a large, possibly skewed table and a lookup table with few rows per key.

Broadcast hints are only applied to tables whose size is checked or bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from quayside.session import (
    get_broadcast_threshold,
    estimate_plan_bytes,
    get_largest_input_bytes,
    get_shuffle_partitions,
    get_max_task_rows,
)
from quayside.sources.scratch import materialize

DIMENSION_BYTES = 16 << 20
HASHED_BYTES = 4 << 20
BROADCAST_ROWS = 2_000_000
SKIP_COUNT_MAX_BYTES = 256 << 10
MAX_HOT_KEYS = 2_000
SKEW_SAMPLE_FRACTION = 0.01

# Keys sampled this rarely are not worth salting, regardless of their share of the sample.
MIN_SAMPLE_HITS = 4

# Maximum number of rows in a broadcast hash bitmap; each row holds 64 bits.
BITMAP_ROWS = 1 << 20


def broadcast_if_small(
    dimension_df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a dimension table unless it exceeds the size limit.

    Spark cannot reliably estimate the size of a derived table. Pass a stored table that bounds its
    row count as ``sized_like`` to measure that instead.
    """
    size_reference_df = dimension_df if sized_like is None else sized_like
    return (
        broadcast(dimension_df)
        if _fits_size_limit(size_reference_df, DIMENSION_BYTES)
        else dimension_df
    )


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the source tables are tiny, so grouping needs no shuffle."""
    max_bytes = min(SKIP_COUNT_MAX_BYTES, get_broadcast_threshold(rows.sparkSession))
    return rows.coalesce(1) if get_largest_input_bytes(rows) <= max_bytes else rows


def materialize_and_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a derived lookup table of unknown size with few rows per key.

    The lookup table is materialized first, so its actual size is known before ``rows`` is shuffled.
    """
    return skew_safe_join(rows, materialize(lookup_df), join_keys, how)


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    unique: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join without overloading a task with a hot key.

    The lookup table is broadcast if it is within Spark's broadcast threshold; otherwise
    ``salted_join`` is used. The join is null-safe: null keys match, as they do in ``groupBy``.

    A lookup table with ``unique`` keys partitions evenly. If its partitions are small, a shuffle
    hash join is used to avoid sorting ``rows``.
    """
    spark = rows.sparkSession
    if _fits_size_limit(lookup_df, get_broadcast_threshold(spark)):
        return _join_on_keys(rows, broadcast(lookup_df), join_keys, how)
    if unique and _fits_size_limit(
        lookup_df, HASHED_BYTES, shares=get_shuffle_partitions(spark)
    ):
        return salted_join(rows, lookup_df, join_keys, how, "shuffle_hash")
    return salted_join(rows, lookup_df, join_keys, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    Hot keys are detected by sampling the join keys. The sample affects only partitioning, never
    the result.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    num_salts = _estimate_salts_per_key(rows, key_hash)
    if num_salts is None:
        return _join_on_keys(rows, lookup_df.hint(strategy), join_keys, how)
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _join_on_keys(
        salted_df, replicated_df.hint(strategy), [*join_keys, "_salt"], how
    ).drop("_salt")


def split_by_hash_bitmap(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key_hash`` may be in single-column ``hashes_df`` and the rest.

    The hashes are broadcast as a bounded-size bitmap, so ``rows`` is not shuffled. As in a Bloom
    filter, false positives increase with the number of hashes, so the candidates need an exact
    check afterwards.
    """

    def get_bit_position(hash_col: Column) -> tuple[Column, Column]:
        return pmod(shiftright(hash_col, 6), lit(BITMAP_ROWS)), hash_col.bitwiseAND(
            63
        ).cast("int")

    word_index, bit_index = get_bit_position(col(hashes_df.columns[0]))
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    bitmap_df = materialize(
        hashes_df.groupBy(word_index.alias("_line")).agg(bitmask.alias("_bits"))
    )
    word_index, bit_index = get_bit_position(key_hash)
    joined_df = rows.join(broadcast(bitmap_df), word_index == col("_line"), "left")
    is_set = bit_get("_bits", bit_index).eqNullSafe(1)
    return joined_df.filter(is_set).select(rows.columns), joined_df.filter(
        ~is_set
    ).select(rows.columns)


def _fits_size_limit(df: DataFrame, limit: int, shares: int = 1) -> bool:
    """Return whether ``df`` fits in ``shares`` partitions of at most ``limit`` bytes each.

    Data can be far smaller on disk than in memory, so all but tiny tables also have their row
    count checked.
    """
    partition_bytes = estimate_plan_bytes(df) // shares
    return partition_bytes <= limit and (
        partition_bytes <= SKIP_COUNT_MAX_BYTES or df.count() <= shares * BROADCAST_ROWS
    )


def _estimate_salts_per_key(rows: DataFrame, key_hash: Column) -> Column | None:
    """Estimate each key's salt count as a power of four; return None if no key needs salting."""
    spark = rows.sparkSession
    if get_largest_input_bytes(rows) <= get_broadcast_threshold(spark):
        return None
    sample_df = rows.select(key_hash.alias("key")).sample(SKEW_SAMPLE_FRACTION, seed=0)
    sample_counts_df = (
        sample_df.rollup("key").count().filter(col("count") >= MIN_SAMPLE_HITS)
    )
    key_counts = dict(
        sample_counts_df.orderBy(desc("count"), "key").limit(1 + MAX_HOT_KEYS).collect()
    )
    samples_per_partition = key_counts.pop(None, 0) / get_shuffle_partitions(spark)
    skew_threshold = max(
        min(samples_per_partition, get_max_task_rows(spark) * SKEW_SAMPLE_FRACTION),
        MIN_SAMPLE_HITS,
    )
    salts_per_key, num_salts = lit(1), 1
    while hot_keys := [
        key for key, count in key_counts.items() if count > skew_threshold * num_salts
    ]:
        num_salts *= 4
        salts_per_key = when(key_hash.isin(hot_keys), num_salts).otherwise(
            salts_per_key
        )
        if num_salts >= get_shuffle_partitions(spark):
            break
    return salts_per_key if num_salts > 1 else None


def _join_on_keys(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_joined_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
