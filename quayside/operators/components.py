"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014, which never increase the edge count and in practice converge in a logarithmic number
of iterations. Each step is a per-node minimum and a join, so adjacency lists are never collected.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from quayside.operators.joins import materialize_and_join
from quayside.sources.scratch import materialize

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edge_list_df: DataFrame, jvm_only: bool = False) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node of its component.

    Root nodes have no output row. ``jvm_only`` skips an initial union-find pass in Python that
    reduces the number of iterations.
    """
    endpoint_cols = edge_list_df.columns
    edges_df = edge_list_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = edges_df.filter(col("node") != col("root")).distinct()
    edges_df = materialize(
        edges_df if jvm_only else edges_df.mapInArrow(_compress_paths, edges_df.schema)
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress paths within each batch using union-find, like a map-side combiner."""
    for batch in batches:
        parent = {}
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            smaller_root, larger_root = sorted(
                _find_root(parent, endpoint) for endpoint in edge
            )
            if smaller_root != larger_root:
                parent[larger_root] = smaller_root
        nodes = list(parent)
        roots = [_find_root(parent, node) for node in nodes]
        yield pa.RecordBatch.from_arrays([nodes, roots], schema=batch.schema)


def _find_root(parent: dict, node):
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether each node points to exactly one root and no root has an outgoing edge."""
    endpoints_df = edges_df.select("node", lit(1).alias("onward")).union(
        edges_df.select("root", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("onward").alias("onward"), count("*").alias("n")
    )
    return degrees_df.filter((col("onward") == 1) & (col("n") > 1)).isEmpty()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = materialize_and_join(edges_df, min_neighbours_df, ["root"])
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = materialize_and_join(
        edges_df, _get_min_neighbours(edges_df), ["node"], "inner"
    )
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
