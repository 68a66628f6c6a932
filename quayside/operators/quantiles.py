"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so large groups
are compacted first. Values are counted in narrow bins, and each bin that contains no target rank
is collapsed to a single weighted point. This preserves the values at the target ranks, and is
repeated with narrower bins until the group fits in a task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, log2, percentile

from quayside.functions.casts import positive
from quayside.operators.groups import split_by_group_size, union_all
from quayside.operators.joins import skew_safe_join
from quayside.sources.scratch import materialize

# Bins per power of two for each pass. The narrowest bins span only a few thousand distinct doubles.
RESOLUTIONS = (2.0**7, 2.0**17, 2.0**27, 2.0**37, 2.0**47)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column,
    probabilities: Mapping[str, float],
    weight_col: Column | None = None,
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles of each group's positive values.

    Quantiles use linear interpolation, so the median of an even count is the midpoint.
    ``weight_col`` gives the frequency of each row's value.
    """
    frequency = (lit(1) if weight_col is None else weight_col).cast("bigint")
    points_df = df.select(
        *keys, positive(value_col).alias("_value"), frequency.alias("_n")
    )
    points_df = points_df.filter(col("_value").isNotNull())
    target_probabilities = list(probabilities.values())

    small_group_dfs = []
    for resolution in RESOLUTIONS:
        small_groups_df, large_groups_df = split_by_group_size(points_df, keys)
        if large_groups_df is None:
            break
        small_group_dfs.append(small_groups_df)
        points_df = materialize(
            _compact_points(large_groups_df, keys, target_probabilities, resolution)
        )

    quantiles = percentile("_value", target_probabilities, col("_n"))
    return (
        union_all([*small_group_dfs, points_df])
        .groupBy(*keys)
        .agg(
            F.sum("_n").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def _compact_points(
    points_df: DataFrame,
    keys: Sequence[str],
    probabilities: list[float],
    resolution: float,
) -> DataFrame:
    """Reduce the number of weighted points, preserving the total count and target quantiles."""
    binned_df = points_df.withColumn("_bin", floor(log2("_value") * resolution))
    total_weight = F.sum("_n").alias("_n")
    bins_df = binned_df.groupBy(*keys, "_bin").agg(
        F.min("_value").alias("_value"), total_weight
    )

    group_window = Window.partitionBy(*keys)
    last_rank = F.sum("_n").over(group_window) - 1
    cumulative_count = F.sum("_n").over(group_window.orderBy("_bin"))
    contains_target_rank = [
        (floor(last_rank * q) < cumulative_count)
        & (ceil(last_rank * q) >= cumulative_count - col("_n"))
        for q in probabilities
    ]
    bins_df = materialize(
        bins_df.withColumn("_wanted", reduce(or_, contains_target_rank))
    )

    target_points_df = skew_safe_join(
        binned_df, bins_df.filter("_wanted"), [*keys, "_bin"], "left_semi"
    )
    value_counts_df = target_points_df.groupBy(*keys, "_value").agg(total_weight)
    return value_counts_df.unionByName(
        bins_df.filter(~col("_wanted")).select(value_counts_df.columns)
    )
