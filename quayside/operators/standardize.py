"""Type casting and data quality profiling driven by a dataset specification."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    substring_index,
    try_divide,
    when,
)

from quayside.operators.checks import Check
from quayside.operators.groups import split_duplicate_candidates
from quayside.session import get_broadcast_threshold, get_largest_input_bytes

ALL_ROWS = "rows:*"


@dataclass(frozen=True)
class DuplicateKey:
    """The key columns used to detect duplicates, and the name of the resulting metric."""

    name: str
    columns: tuple[str, ...]

    @property
    def label(self) -> str:
        """The metric label: ``name:column``, or ``name:*`` for a composite key."""
        return f"{self.name}:{self.columns[0] if len(self.columns) == 1 else '*'}"


@dataclass(frozen=True)
class Dataset:
    """A dataset's per-column casting rules and the quality checks reported after casting."""

    name: str
    rules: Mapping[str, Callable[[Column], Column]]
    duplicate_key: DuplicateKey
    expected_rows: int
    checks: tuple[Check, ...] = ()


def standardize(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply the casting rules, preserving rows, column order and columns without a rule."""
    return df.withColumns(
        {name: rule(col(name)) for name, rule in dataset.rules.items()}
    )


def build_quality_aggregates(dataset: Dataset) -> dict[str, Column]:
    """Build aggregates, keyed by label, that count rows, nulls and failed checks in one scan."""
    checks = [
        *(Check("nulls", name, isnull) for name in dataset.rules),
        *dataset.checks,
    ]
    return {ALL_ROWS: count("*")} | {c.label: count_if(c.violated()) for c in checks}


def count_duplicate_rows(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return one row counting all rows (``n_total``) and duplicates on ``columns`` (``n_rows``).

    First occurrences are included, and nulls compare as equal. For a large table with a composite
    key, only duplicate candidates are shuffled and compared.
    """
    group_size = col("count")
    n_total = coalesce(F.sum(group_size), lit(0))
    if len(columns) > 1 and get_largest_input_bytes(df) > get_broadcast_threshold(
        df.sparkSession
    ):
        n_total = lit(df.count()).cast("long")
        df, _ = split_duplicate_candidates(df, columns)
    return (
        df.groupBy(*columns)
        .count()
        .agg(
            coalesce(F.sum(when(group_size > 1, group_size)), lit(0)).alias("n_rows"),
            n_total.alias("n_total"),
        )
    )


def profile(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute quality counts and percentages for standardized rows; all zero for an empty table."""
    aggregates = build_quality_aggregates(dataset)
    quality_counts = (
        df.agg(*(expr.alias(label) for label, expr in aggregates.items()))
        .withColumn("n_total", col(ALL_ROWS))
        .unpivot("n_total", list(aggregates), "label", "n_rows")
    )
    key = dataset.duplicate_key
    duplicate_counts = count_duplicate_rows(df, key.columns).withColumn(
        "label", lit(key.label)
    )
    return quality_counts.unionByName(duplicate_counts).select(
        substring_index("label", ":", 1).alias("check_name"),
        substring_index("label", ":", -1).alias("column_name"),
        "n_rows",
        coalesce(try_divide(100.0 * col("n_rows"), "n_total"), lit(0.0)).alias("pct"),
    )
