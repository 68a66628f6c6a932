"""Corpus table schemas and Spark transformations shared by several operators."""

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    struct,
    xxhash64,
)

from quayside.errors import SourceError
from quayside.operators.groups import first_row_per_group
from quayside.session import get_largest_input_bytes, overriding
from quayside.sources import files
from quayside.sources.scratch import materialize
from quayside.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MAX_DOC_ID = (1 << 63) - 1
MAX_BROADCAST_KEYS = 250_000
REPARTITION_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named corpus table from a data directory."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SourceError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a deterministic key that distinguishes rows even when ids are duplicated or null.

    Keys sort by ``doc_id`` with nulls last, then by a hash of the text. Rows with the same id and
    text share a key.
    """
    doc_id = col("doc_id").cast("bigint")
    tiebreaker = xxhash64(doc_id, text_or_empty())
    return struct(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id"), tiebreaker.alias("tie")
    )


def select_texts(docs: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns``.

    Inputs too small to give every core a file split are repartitioned across the cores.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    texts = docs.select(doc_id, text_or_empty().alias("text"), *extra_columns)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    if get_largest_input_bytes(docs) < n_cores * REPARTITION_BYTES:
        return texts.repartition(n_cores, "doc_id")
    return texts


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder and clean up its shuffle files."""
    with overriding(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def filter_by_row_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join text rows against a materialized table of ``row_key`` values.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast, which avoids shuffling the texts.
    """
    keys = keys.select("row_key")
    return df.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys, "row_key", how
    )


def sum_partition_matrices(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-size matrices that ``aggregate_partition`` computes for each partition.

    Spark sums them row by row, so the driver collects one matrix regardless of partition count.
    """
    value_columns = [f"cell_{i}" for i in range(shape[1])]

    def emit_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = aggregate_partition(batches).reshape(shape)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T.astype(np.float64)],
            ["line", *value_columns],
        )

    schema = ", ".join(["line bigint", *(f"{name} double" for name in value_columns)])
    with overriding(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        sums = (
            df.mapInArrow(emit_matrix_rows, schema)
            .groupBy("line")
            .sum(*value_columns)
            .toArrow()
        )
    row_indices, *columns = (column.to_numpy() for column in sums.columns)
    total = np.zeros(shape)
    total[row_indices] = np.column_stack(columns)
    return total


def filter_retained_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the retained documents, given ``row_key`` and a ``kept`` flag for each row.

    Rows with the same id and text are deduplicated to the one whose other columns sort first.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys = materialize_table(key_stats.filter("NOT kept OR n > 1"))
    keyed_docs = docs.select(*DOCUMENT_COLUMNS, row_key().alias("row_key"))
    retained = filter_by_row_keys(keyed_docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicates = filter_by_row_keys(keyed_docs, duplicate_keys, "left_semi")
        retained = retained.unionByName(
            first_row_per_group(duplicates, ["row_key"], DOCUMENT_COLUMNS)
        )
    return retained.select(*DOCUMENT_COLUMNS)
