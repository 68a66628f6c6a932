"""Idempotent Parquet writes and post-write completeness checks."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.errors import DataCheckError
from quayside.sources import files

log = logging.getLogger(__name__)


class CopyReport(NamedTuple):
    """Result of reconciling a written dataset with its source."""

    dataset: str
    source_rows: int
    copy_rows: int
    n_columns: int
    columns_match: bool
    verdict: str
    stored_bytes: int


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def verify_copy(
    dataset: str,
    copy_df: DataFrame,
    path: str,
    source_rows: int,
    source_columns: list[str],
) -> CopyReport:
    """Raise ``DataCheckError`` unless the copy matches the source's row count and column order."""
    copy_rows = copy_df.count()
    columns_match = copy_df.columns == source_columns
    if copy_rows != source_rows or not columns_match:
        raise DataCheckError(
            f"{dataset}: MISMATCH at {path}: wrote {source_rows} rows of {source_columns}, "
            f"read back {copy_rows} rows of {copy_df.columns}"
        )
    n_columns = len(copy_df.columns)
    size_bytes = files.get_size_bytes(copy_df.sparkSession, path)
    log.info(
        "%s: %d rows, %d columns, %d bytes at %s",
        dataset,
        copy_rows,
        n_columns,
        size_bytes,
        path,
    )
    return CopyReport(
        dataset, source_rows, copy_rows, n_columns, columns_match, "OK", size_bytes
    )
