"""Skew-safe group operations for data where one group may hold a large share of the rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from quayside.operators.joins import (
    skew_safe_join,
    materialize_and_join,
    split_by_hash_bitmap,
)
from quayside.session import get_largest_input_bytes, get_max_task_rows
from quayside.sources.scratch import materialize

SPLIT_BYTES = 64 << 20

# Expected number of sampled rows for a group at the size limit when detecting large groups.
TARGET_SAMPLE_HITS = 1000

# How to merge two partial results of each running aggregate; either may be null.
_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value with the highest count. Ties go to the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if get_largest_input_bytes(rows) < parallelism * SPLIT_BYTES
        else rows
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of up to about ``limit`` rows and larger groups (None if absent).

    The limit defaults to the maximum rows per task. Sizes are estimated from a sample, so a group
    within 10% of the limit may end up in either output, but no group is split between the two.
    """
    limit = limit or get_max_task_rows(rows.sparkSession)
    sample_threshold = min(limit, TARGET_SAMPLE_HITS)
    sample_counts_df = (
        rows.select(*keys)
        .sample(sample_threshold / limit, seed=0)
        .groupBy(*keys)
        .count()
    )
    hot_keys_df = sample_counts_df.filter(col("count") > sample_threshold).select(*keys)
    if hot_keys_df.isEmpty():
        return rows, None
    hot_keys_df = materialize(hot_keys_df)
    return (
        skew_safe_join(rows, hot_keys_df, keys, "left_anti"),
        skew_safe_join(rows, hot_keys_df, keys, "left_semi"),
    )


def drop_singleton_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop single-row groups as a pre-filter for an expensive step.

    Only key hashes are counted, so a hash collision may occasionally retain a singleton.
    """
    hashed_df = rows.withColumn("_group", xxhash64(*keys))
    duplicate_hashes_df = (
        hashed_df.groupBy("_group").count().filter(col("count") > 1).drop("count")
    )
    return materialize_and_join(
        hashed_df, duplicate_hashes_df, ["_group"], "left_semi"
    ).drop("_group")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates by key and unique rows. Only hashes are shuffled."""
    key_hash = xxhash64(*keys)
    duplicate_hashes_df = (
        rows.groupBy(key_hash.alias("hash")).count().filter(col("count") > 1)
    )
    return split_by_hash_bitmap(rows, key_hash, duplicate_hashes_df.select("hash"))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based rank in ``place``.

    Below the window group limit threshold, Spark applies the limit before the shuffle, so a hot
    key shuffles only ``n`` rows per task. Otherwise, a salted first pass has the same effect.
    """
    spark = rows.sparkSession

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("place", rank).filter(col("place") <= n)

    if n >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = spark.sparkContext.defaultParallelism
        rows = take_top_n(rows, *keys, pmod(xxhash64(*rows.columns), lit(num_salts)))
    return take_top_n(rows, *keys)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by ``order``; ``dropDuplicates`` keeps an arbitrary one."""
    return top_n_per_group(rows, keys, order, 1).drop("place")


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group; null for the first row.

    ``aggregates`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its argument.
    Small groups use a single window. Large groups are range-partitioned, and each partition's
    window result is combined with the aggregate of the preceding partitions.
    """

    def add_running_aggregates(
        df: DataFrame,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        agg_specs: Mapping,
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: agg_fn(arg).over(window)
                for name, (agg_fn, arg) in agg_specs.items()
            }
        )

    small_groups_df, large_groups_df = split_by_group_size(rows, keys)
    small_result_df = add_running_aggregates(small_groups_df, keys, order, aggregates)
    if large_groups_df is None:
        return small_result_df

    # Range bounds are resampled on every evaluation, so the partition IDs must be materialized.
    num_partitions = large_groups_df.count() // get_max_task_rows(rows.sparkSession) + 1
    range_partitioned_df = large_groups_df.repartitionByRange(
        num_partitions, *keys, *order
    )
    partitioned_df = materialize(
        range_partitioned_df.withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]
    offset_specs = {
        f"_start_{name}": (agg_fn, arg) for name, (agg_fn, arg) in aggregates.items()
    }
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(
            agg_fn(arg).alias(offset_col)
            for offset_col, (agg_fn, arg) in offset_specs.items()
        )
    )
    offsets_df = add_running_aggregates(
        totals_df,
        keys,
        ["_slice"],
        {
            offset_col: (agg_fn, col(offset_col))
            for offset_col, (agg_fn, _) in offset_specs.items()
        },
    )
    combined_cols = {
        name: _COMBINERS[agg_fn](col(name), col(f"_start_{name}"))
        for name, (agg_fn, _) in aggregates.items()
    }
    # Repartition explicitly, or Spark would coalesce highly compressible partitions into one task.
    repartitioned_df = materialize_and_join(
        partitioned_df, offsets_df, partition_keys
    ).repartitionById(num_partitions, "_slice")
    large_result_df = add_running_aggregates(
        repartitioned_df, partition_keys, order, aggregates
    )
    return small_result_df.unionByName(
        large_result_df.withColumns(combined_cols).select(small_result_df.columns)
    )
