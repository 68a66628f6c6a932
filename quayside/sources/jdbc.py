"""Read a database table in parallel over JDBC."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

from quayside.sources.tables import TableScan

ROWS_PER_QUERY = 1_000_000


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: Mapping[str, str] | None = None,
    rows_per_query: int = ROWS_PER_QUERY,
) -> TableScan:
    """Read ``table`` range-partitioned by its integer primary ``key``, one query per task.

    Equal-width ranges are skewed when the keys have gaps, so they are used only to scan the key
    column. Its approximate quantiles then become the partition boundaries for the full read.
    """
    jdbc_properties = {"fetchsize": "10000", **(properties or {})}
    agg_exprs = f"min({key}) AS lowest, max({key}) AS highest, count(*) AS n_rows"
    stats_df = spark.read.jdbc(
        url, f"(SELECT {agg_exprs} FROM {table}) extent", properties=jdbc_properties
    )
    min_key, max_key, n_rows = (int(value or 0) for value in stats_df.first())
    n_queries = math.ceil(n_rows / rows_per_query)
    if n_queries <= 1:
        return TableScan(
            spark.read.jdbc(url, table, properties=jdbc_properties), n_rows
        )

    keys_df = spark.read.jdbc(
        url, table, key, min_key, max_key, n_queries, properties=jdbc_properties
    )
    probabilities = [i / n_queries for i in range(1, n_queries)]
    bounds = sorted(
        {
            int(quantile)
            for quantile in keys_df.approxQuantile(key, probabilities, 0.1 / n_queries)
        }
    )
    predicates = [
        f"{key} <= {bounds[0]}",
        *(
            f"{key} > {low} AND {key} <= {high}"
            for low, high in zip(bounds, bounds[1:])
        ),
        f"{key} > {bounds[-1]}",
    ]
    return TableScan(
        spark.read.jdbc(url, table, predicates=predicates, properties=jdbc_properties),
        n_rows,
    )
