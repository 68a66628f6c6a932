"""Exact one-dimensional nearest-neighbour search over earlier days, without a pairwise join.

Rows are range-partitioned evenly by group and position, so a large group spans many partitions.
From outside its boundaries, a partition needs only the few nearest rows of each day. Those rows
are replicated into it, and each partition is then searched independently.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from quayside.operators.groups import top_n_per_group, union_all
from quayside.operators.joins import materialize_and_join
from quayside.session import get_max_task_rows
from quayside.sources.scratch import materialize

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UP, _DOWN = 1, -1
_MAX_INT64 = np.iinfo(np.int64).max


def find_nearest_earlier(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Find each row's ``n`` nearest neighbours from earlier days in the same group.

    Input rows have a unique ``id`` and integer ``day`` and ``position``, all non-null, plus an
    ``offer`` payload of any type. Rows with a null ``offer`` are not candidates. Returns ``id``,
    the one-based rank ``place``, the distance ``gap``, and the neighbour's ``offer``. Ties go to
    the latest day, then to the lowest id. Rows with no neighbours are omitted.
    """
    spark = df.sparkSession
    df = df.select(*keys, "id", "day", "position", "offer")
    num_partitions = max(
        df.count() // get_max_task_rows(spark) + 1,
        spark.sparkContext.defaultParallelism,
    )
    # Range bounds are resampled on every evaluation, so the partition IDs must be materialized.
    range_partitioned_df = df.repartitionByRange(
        num_partitions, *keys, "position", "id"
    )
    partitioned_df = materialize(
        range_partitioned_df.withColumn("_slice", spark_partition_id())
    )

    partition_ranges_df = partitioned_df.groupBy(*keys).agg(
        F.min("_slice").alias("_low"), F.max("_slice").alias("_high")
    )
    cross_partition_df = materialize_and_join(
        partitioned_df.where(isnotnull("offer")),
        partition_ranges_df.where("_low < _high"),
        keys,
        "inner",
    )
    replica_dfs = (
        _replicate_across_slices(cross_partition_df, keys, n, direction).withColumn(
            "_asks", lit(False)
        )
        for direction in (_UP, _DOWN)
    )
    result_schema = StructType.fromDDL("id bigint, place int, gap bigint").add(
        partitioned_df.schema["offer"]
    )
    return (
        union_all([partitioned_df.withColumn("_asks", lit(True)), *replica_dfs])
        .repartitionById(num_partitions, "_slice")
        .groupBy("_slice")
        .applyInArrow(
            lambda table: _search_slice(table, list(keys), n),
            result_schema.toNullable(),
        )
    )


def _replicate_across_slices(
    candidates_df: DataFrame, keys: Sequence[str], n: int, direction: int
) -> DataFrame:
    """Replicate boundary candidates to successive partitions in ``direction``.

    A candidate is replicated until ``n`` others from the same group and day are nearer.
    """
    nearest_first = [col("position") * -direction, col("id")]
    boundary_df = top_n_per_group(
        candidates_df, [*keys, "_slice", "day"], nearest_first, n
    )
    nearer_window = (
        Window.partitionBy(*keys, "day").orderBy(*nearest_first).rowsBetween(-n, -1)
    )
    source_partition = col("_slice") * direction
    end_partition = col("_high" if direction == _UP else "_low") * direction
    replication_bound = when(
        count("id").over(nearer_window) == n,
        F.max(source_partition).over(nearer_window),
    ).otherwise(end_partition)
    return (
        boundary_df.withColumn("_reach", replication_bound)
        .where(col("_reach") > source_partition)
        .withColumn(
            "_slice",
            explode(sequence(col("_slice") + direction, col("_reach") * direction)),
        )
        .drop("place", "_reach", "_low", "_high")
    )


def _search_slice(table: pa.Table, keys: list[str], n: int) -> pa.Table:
    """Search one partition for ``n`` candidates on each side of each row and keep the top ``n``."""
    group_ids = (
        table.select(keys).to_pandas().groupby(keys, dropna=False).ngroup().to_numpy()
    )
    ids, day, position = (
        table[name].to_numpy().astype(np.int64) for name in ("id", "day", "position")
    )
    candidate_day = np.where(table["offer"].is_valid().to_numpy(), day, _MAX_INT64)

    candidates_by_side = []
    for direction in (_UP, _DOWN):
        order = np.lexsort((~ids, day, position * direction, group_ids))
        previous_indices = _find_previous_smaller(candidate_day[order], day[order], n)
        side_indices = np.empty_like(previous_indices)
        side_indices[order] = np.where(
            previous_indices < 0, -1, order[previous_indices]
        )
        candidates_by_side.append(side_indices)
    candidates = np.hstack(candidates_by_side)
    distance = np.abs(position[candidates] - position[:, None])
    valid_mask = (
        (candidates >= 0)
        & (group_ids[candidates] == group_ids[:, None])
        & table["_asks"].to_numpy()[:, None]
    )
    # Deduplicate candidates at the row's own position, which are found from both sides.
    valid_mask[:, n:] &= distance[:, n:] > 0

    top_indices = np.lexsort(
        (ids[candidates], -day[candidates], distance, ~valid_mask)
    )[:, :n]
    row_indices, ranks = np.nonzero(np.take_along_axis(valid_mask, top_indices, axis=1))
    selected_indices = row_indices, top_indices[row_indices, ranks]
    return pa.table(
        {
            "id": ids[row_indices],
            "place": (ranks + 1).astype(np.int32),
            "gap": distance[selected_indices],
            "offer": table["offer"].take(candidates[selected_indices]),
        }
    )


def _find_previous_smaller(
    values: np.ndarray, thresholds: np.ndarray, n: int
) -> np.ndarray:
    """For each index, return the last ``n`` preceding indices with a value below its threshold.

    Results are padded with -1. The search is vectorized over a sparse table of range minima,
    skipping blocks of halving size whose minimum is not below the threshold.
    """
    sparse_table = [np.concatenate([[-_MAX_INT64], values])]
    for level in range(len(values).bit_length()):
        prev_minima, width = sparse_table[-1], 1 << level
        sparse_table.append(
            np.concatenate(
                [
                    prev_minima[:width],
                    np.minimum(prev_minima[width:], prev_minima[:-width]),
                ]
            )
        )
    matches, cursor = [], np.arange(len(values))
    for _ in range(n):
        for level in reversed(range(len(sparse_table))):
            cursor = np.where(
                sparse_table[level][cursor] >= thresholds, cursor - (1 << level), cursor
            )
        matches.append(cursor - 1)
        cursor = np.maximum(cursor - 1, 0)
    return np.column_stack(matches)
