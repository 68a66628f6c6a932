"""Sigma clipping: iteratively remove outliers from each group until convergence.

Values are integers and all arithmetic is exact, so a value exactly on a bound is always retained.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    udf,
)

from quayside.operators.groups import split_by_group_size, union_all
from quayside.operators.joins import skew_safe_join
from quayside.sources.scratch import materialize

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = (
    "n_values long, n_kept long, n_passes int, mean double, low long, high long"
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int
) -> DataFrame:
    """Sigma-clip each group to within ``sigmas`` population standard deviations of its mean.

    Returns ``n_values``, ``n_kept``, ``n_passes`` (iterations that removed values), and the
    ``mean``, ``low`` and ``high`` of the retained values. Operates on counts per distinct value:
    in one step if a group's counts fit in a task, otherwise with one aggregation per iteration.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping within less than one standard deviation can empty a group"
        )
    counts_df = materialize(df.groupBy(*keys, col(value_col).alias("value")).count())
    small_groups_df, large_groups_df = split_by_group_size(counts_df, keys)

    clip_udf = udf(
        lambda values, counts: _clip_group(values, counts, sigmas),
        _RESULT_SCHEMA,
        useArrow=True,
    )
    clipped_df = (
        small_groups_df.groupBy(*keys)
        .agg(sort_array(collect_list(struct("value", "count"))).alias("counts"))
        .select(*keys, clip_udf("counts.value", "counts.count").alias("outcome"))
        .select(*keys, "outcome.*")
    )
    if large_groups_df is None:
        return clipped_df
    return clipped_df.unionByName(
        _clip_large_groups(large_groups_df, keys, sigmas).select(clipped_df.columns)
    )


def _compute_clip_bounds(
    n: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the smallest and largest integer within ``sigmas`` standard deviations of the mean."""
    scaled_margin = math.isqrt(sigmas**2 * (n * sum_squares - total**2))
    return -((scaled_margin - total) // n), (total + scaled_margin) // n


def _clip_group(values: Sequence[int], counts: Sequence[int], sigmas: int) -> tuple:
    """Clip one group of sorted distinct values; the retained values are always contiguous."""
    values, counts = list(map(int, values)), list(map(int, counts))
    cumulative_moments = [
        [0, *accumulate(count * value**power for value, count in zip(values, counts))]
        for power in range(3)
    ]
    start, end, num_passes = 0, len(values), 0
    while True:
        n, total, sum_squares = (
            prefix_sums[end] - prefix_sums[start] for prefix_sums in cumulative_moments
        )
        low, high = _compute_clip_bounds(n, total, sum_squares, sigmas)
        retained_range = bisect_left(values, low, start, end), bisect_right(
            values, high, start, end
        )
        if retained_range == (start, end):
            return (
                cumulative_moments[0][-1],
                n,
                num_passes,
                total / n,
                values[start],
                values[end - 1],
            )
        (start, end), num_passes = retained_range, num_passes + 1


def _clip_large_groups(
    counts_df: DataFrame, keys: Sequence[str], sigmas: int
) -> DataFrame:
    """Clip groups too large for one task. Only per-group state is materialized each iteration."""
    bounds_udf = udf(
        lambda n, total, sum_squares: _compute_clip_bounds(
            int(n), int(total), int(sum_squares), sigmas
        ),
        "low long, high long",
        useArrow=True,
    )
    decimal_value = col("value").cast("decimal(38,0)")
    remaining_df = counts_df.withColumn("n_values", lit(None).cast("bigint"))
    converged_dfs = []
    while True:
        stats_df = remaining_df.groupBy(*keys).agg(
            coalesce(F.max("n_values"), F.sum("count")).alias("n_values"),
            F.sum("count").alias("n_kept"),
            F.sum(decimal_value * col("count")).alias("total"),
            F.sum(decimal_value * decimal_value * col("count")).alias("squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        stats_df = materialize(
            stats_df.withColumn("limit", bounds_udf("n_kept", "total", "squares"))
        )
        has_converged = (col("low") >= col("limit.low")) & (
            col("high") <= col("limit.high")
        )
        mean = col("total").cast("double") / col("n_kept")
        converged_dfs.append(
            stats_df.filter(has_converged).withColumns(
                {"n_passes": lit(len(converged_dfs)), "mean": mean}
            )
        )
        unconverged_df = stats_df.filter(~has_converged).select(
            *keys,
            "n_values",
            greatest("low", "limit.low").alias("floor"),
            least("high", "limit.high").alias("ceiling"),
        )
        if unconverged_df.isEmpty():
            return union_all(converged_dfs)
        is_within_bounds = col("value").between(col("floor"), col("ceiling"))
        remaining_df = skew_safe_join(counts_df, unconverged_df, keys, "inner").filter(
            is_within_bounds
        )
