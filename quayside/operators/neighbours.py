"""Count each row's earlier neighbours within a date and amount tolerance.

Rows are indexed in a grid of date and amount cells, and each row probes the one to four cells that
overlap its search range. Sparse cells use pairwise comparison. Dense cells avoid the pairwise join
by using running totals over a segment tree of amounts, which takes a logarithmic number of steps
per row regardless of how many neighbours it has.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    log,
    sequence,
    when,
)

from quayside.operators.groups import with_preceding_aggregates, split_by_group_size
from quayside.operators.joins import skew_safe_join, materialize_and_join
from quayside.session import get_max_task_rows
from quayside.sources.scratch import materialize

# Up to about this many rows per cell, pairwise comparison is faster than a segment tree.
SPARSE_CELL_ROWS = 2048


def find_earlier_neighbours(
    df: DataFrame, keys: Sequence[str], max_days: int, max_percent: int
) -> DataFrame:
    """Return ``id``, ``first_id`` and ``n_earlier`` for each row with lower-id neighbours.

    Input rows have a unique ``id``, a ``day`` number and a positive integer ``amount``. Neighbours
    match on ``keys``, are at most ``max_days`` apart, and differ in amount by at most
    ``max_percent`` of the larger amount.
    """
    if max_days < 0 or not 0 <= max_percent < 100:
        raise ValueError(
            "the distance in days must not be negative, and the percentage below 100"
        )

    # A cell is twice as wide as the search range in both dimensions.
    def get_day_cell(day: Column) -> Column:
        return floor(day / (4 * max_days + 2))

    def get_amount_cell(amount: Column) -> Column:
        return floor(log(amount) / (-4 * math.log1p(-max(max_percent, 1) / 100)))

    cell_keys = [*keys, "day_cell", "amount_cell"]
    day = col("day")
    indexed_df = df.select(
        *keys,
        get_day_cell(day).alias("day_cell"),
        get_amount_cell(col("amount")).alias("amount_cell"),
        *(col(name).alias(f"other_{name}") for name in ("id", "day", "amount")),
    )
    probes_df = df.select(
        *keys,
        "id",
        (day - max_days).alias("from_day"),
        (day + max_days).alias("to_day"),
        expr(f"(amount * {100 - max_percent} + 99) div 100").alias("low"),
        expr(f"amount * 100 div {100 - max_percent}").alias("high"),
    )
    day_cells = sequence(get_day_cell(col("from_day")), get_day_cell(col("to_day")))
    amount_cells = sequence(get_amount_cell(col("low")), get_amount_cell(col("high")))
    probes_df = probes_df.withColumn("day_cell", explode(day_cells))
    probes_df = probes_df.withColumn("amount_cell", explode(amount_cells))

    max_sparse_rows = min(SPARSE_CELL_ROWS, get_max_task_rows(df.sparkSession))
    sparse_df, dense_df = split_by_group_size(indexed_df, cell_keys, max_sparse_rows)
    matches_df = (
        materialize_and_join(probes_df, sparse_df, cell_keys, "inner")
        .filter(
            _is_in_day_range() & col("other_amount").between(col("low"), col("high"))
        )
        .filter(col("other_id") < col("id"))
        .select("id", col("other_id").alias("first_id"), lit(1).alias("n_earlier"))
    )
    if dense_df is not None:
        matches_df = matches_df.unionByName(
            _count_with_segment_trees(probes_df, materialize(dense_df), cell_keys)
        )
    return matches_df.groupBy("id").agg(
        F.min("first_id").alias("first_id"), F.sum("n_earlier").alias("n_earlier")
    )


def _is_in_day_range() -> Column:
    return col("other_day").between(col("from_day"), col("to_day"))


def _count_with_segment_trees(
    probes_df: DataFrame, dense_df: DataFrame, cell_keys: list[str]
) -> DataFrame:
    """Compute partial neighbour counts for dense cells, using one segment tree per cell and day.

    Node ``n`` on ``level`` k covers the amounts whose offset from the tree's ``base``, shifted
    right by k bits, is n. Each indexed row is inserted into one node per level. Each probe queries
    the few nodes that exactly cover its range and counts the lower ids inserted into each.
    """
    tree_keys = [*cell_keys, "other_day"]
    amount = col("other_amount")
    amount_range = F.max(amount) - F.min(amount)
    height = when(amount_range > 0, length(F.bin(amount_range))).otherwise(0)
    trees_df = materialize(
        dense_df.groupBy(*tree_keys).agg(
            F.min(amount).alias("base"),
            F.max(amount).alias("top"),
            height.alias("height"),
        )
    )
    levels = explode(sequence(lit(0), "height"))

    inserts_df = (
        skew_safe_join(dense_df, trees_df, tree_keys, "inner")
        .withColumn("level", levels)
        .withColumn("node", expr("shiftright(other_amount - base, level)"))
        .select(
            *tree_keys,
            "level",
            "node",
            col("other_id").alias("id"),
            lit(1).alias("enters"),
        )
    )

    # On each level, nodes first to last are fully inside the range. A boundary node is queried
    # here if its sibling is not inside; the remaining nodes are covered by the level above.
    first_node = col("first")
    last_node = col("last")
    boundary_nodes = array(
        when(first_node % 2 == 1, first_node), when(last_node % 2 == 0, last_node)
    )
    queries_df = (
        skew_safe_join(probes_df, trees_df, cell_keys, "inner")
        .filter(
            _is_in_day_range()
            & (col("low") <= col("top"))
            & (col("high") >= col("base"))
        )
        .withColumn("start", expr("greatest(low - base, 0)"))
        .withColumn(
            "end", expr("if(high >= top, shiftleft(1L, height), high - base + 1)")
        )
        .withColumn("level", levels)
        .withColumn("first", expr("-shiftright(-start, level)"))
        .withColumn("last", expr("shiftright(`end`, level) - 1"))
        .filter(first_node <= last_node)
        .withColumn("node", explode(boundary_nodes))
        .filter(col("node").isNotNull())
        .select(*tree_keys, "level", "node", "id", lit(0).alias("enters"))
    )

    aggregates = {
        "n_earlier": (F.sum, col("enters")),
        "first_id": (F.min, when(col("enters") == 1, col("id"))),
    }
    events_df = materialize(inserts_df.unionByName(queries_df))
    running_totals_df = with_preceding_aggregates(
        events_df, [*tree_keys, "level", "node"], ["id", "enters"], aggregates
    )
    matches_df = running_totals_df.filter((col("enters") == 0) & (col("n_earlier") > 0))
    return matches_df.select("id", "first_id", "n_earlier")
