"""Row-level data quality checks for counting and quarantining invalid rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, count, lit, when

from quayside.errors import DataCheckError


@dataclass(frozen=True)
class Check:
    """A named data quality check on one column. ``fails`` evaluates to true for invalid values."""

    name: str
    column: str
    fails: Callable[[Column], Column]

    @property
    def label(self) -> str:
        """The rule and its column, such as ``not_null:pays``."""
        return f"{self.name}:{self.column}"

    def violated(self) -> Column:
        """Return a non-null boolean column that is true for rows that fail this check."""
        return self.fails(col(self.column)).eqNullSafe(True)


def passes_all_checks(checks: Sequence[Check]) -> Column:
    """Return a boolean column that is true for rows that pass every check."""
    return ~reduce(or_, (check.violated() for check in checks))


def broken_rules(checks: Sequence[Check]) -> Column:
    """Return an array column with the labels of the checks each row fails."""
    return array_compact(
        array(*(when(check.violated(), check.label) for check in checks))
    )


def get_rejected_rows(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that fail any check, with the failed check labels in ``broken_rules``."""
    return rows.filter(~passes_all_checks(checks)).withColumn(
        "broken_rules", broken_rules(checks)
    )


def require_unique(
    rows: DataFrame, key: str, what: str, expected_rows: int | None = None
) -> None:
    """Raise ``DataCheckError`` if ``key`` has duplicate values, including duplicate nulls.

    Also raises if ``expected_rows`` is given and differs from the row count.
    """
    key_counts_df = rows.groupBy(key).count()
    num_keys, num_rows = key_counts_df.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    if num_keys != num_rows:
        raise DataCheckError(
            f"{what}: {num_rows} rows share {num_keys} values of {key}"
        )
    if expected_rows not in (None, num_rows):
        raise DataCheckError(f"{what}: {num_rows} rows instead of {expected_rows}")
