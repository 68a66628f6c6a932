"""Read a SQLite table in parallel from one or more database files."""

import heapq
import os
import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.errors import SourceError
from quayside.sources import files
from quayside.sources.scratch import materialize
from quayside.sources.tables import TableScan, from_records

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUFFIXES = (".db", ".sqlite", ".sqlite3")
ROWS_PER_RANGE = 25_000
BYTES_PER_STRETCH = 256 << 20

_FULL_KEY_RANGE = (-(2**63), 2**63 - 1)
_BOUNDS_SCHEMA = "path string, low long, high long"

# SQLite type affinity rules: the first key that is a substring of the declared type applies.
_AFFINITIES = {
    "INT": pa.int64(),
    "CHAR": pa.string(),
    "CLOB": pa.string(),
    "TEXT": pa.string(),
    "BLOB": pa.binary(),
}


def read_sqlite(
    spark: SparkSession, source: str, table: str, rows_per_range: int = ROWS_PER_RANGE
) -> TableScan:
    """Read ``table`` from a database file, or from every database file in a directory.

    Executors first split the key space into ranges with equal row counts, so key gaps cause no
    skew, and then read the ranges independently. This requires a mount shared by all executors.
    Files on any other storage are loaded whole, each by a single task.
    """
    files.require_path(spark, source, "SQLite source")
    name = '"' + table.replace('"', '""') + '"'
    if not files.is_mounted(spark, source):
        return _read_from_bytes(spark, source, name)
    paths = _list_database_files(spark, source)
    schema = _read_arrow_schema(paths[0], name)
    if not schema.names:
        raise SourceError(f"table {table} not found in {paths[0]}")

    def compute_key_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            if _read_arrow_schema(split["path"], name) != schema:
                raise ValueError(
                    f"table {table} is missing or has other columns in {split['path']}"
                )
            if key_ranges := list(_iter_key_ranges(name, rows_per_range, **split)):
                yield pa.RecordBatch.from_pylist(key_ranges)

    def read_key_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = f"SELECT * FROM {name} WHERE rowid BETWEEN :low AND :high"
        for key_range in (row for batch in batches for row in batch.to_pylist()):
            with closing(_connect(key_range["path"])) as conn:
                columns = list(zip(*conn.execute(query, key_range)))
            if columns:
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    splits = [
        (path, *bounds) for path in paths for bounds in _split_key_space(path, name)
    ]
    splits_df = from_records(spark, splits, _BOUNDS_SCHEMA)
    ranges_df = materialize(
        splits_df.mapInArrow(compute_key_ranges, f"{_BOUNDS_SCHEMA}, n long")
    )
    n_ranges, n_rows = ranges_df.agg(count("*"), F.sum("n")).first()
    n_partitions = max(
        min(n_ranges, spark.sparkContext.defaultParallelism), n_ranges // 100, 1
    )
    df = ranges_df.repartition(n_partitions).mapInArrow(
        read_key_ranges, from_arrow_schema(schema)
    )
    return TableScan(df, n_rows or 0)


def _read_from_bytes(spark: SparkSession, source: str, name: str) -> TableScan:
    """Load each file as an in-memory database. Spark limits binary files to 2 GB."""
    reader = spark.read.format("binaryFile")
    if files.is_folder(spark, source):
        reader = reader.option("pathGlobFilter", "*{" + ",".join(SUFFIXES) + "}")
    files_df = reader.load(source).select("content")

    def read_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for db_bytes in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            file_schema = _read_arrow_schema(db_bytes, name)
            with closing(_connect(db_bytes)) as conn:
                row_count = (
                    conn.execute(f"SELECT count(*) FROM {name}").fetchone()
                    if file_schema
                    else [0]
                )
            yield pa.record_batch(
                {"columns": [file_schema.serialize().to_pybytes()], "n": row_count}
            )

    schema_stats = (
        files_df.mapInArrow(read_metadata, "columns binary, n long")
        .groupBy("columns")
        .sum()
        .take(2)
    )
    if len(schema_stats) != 1 or not (
        schema := pa.ipc.read_schema(pa.py_buffer(schema_stats[0][0]))
    ):
        raise SourceError(
            f"table {name} is not found with the same columns throughout {source}"
        )

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for db_bytes in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            with closing(_connect(db_bytes)) as conn:
                cursor = conn.execute(f"SELECT * FROM {name}")
                while rows := cursor.fetchmany(ROWS_PER_RANGE):
                    yield pa.RecordBatch.from_arrays(list(zip(*rows)), schema=schema)

    return TableScan(
        files_df.mapInArrow(read_rows, from_arrow_schema(schema)), schema_stats[0][1]
    )


def _list_database_files(spark: SparkSession, source: str) -> list[str]:
    path = files.to_local_path(spark, source)
    if os.path.isfile(path):
        return [path]
    db_paths = sorted(
        entry.path for entry in os.scandir(path) if entry.name.endswith(SUFFIXES)
    )
    if not db_paths:
        raise SourceError(f"SQLite source has no database file at {source}")
    return db_paths


def _connect(path_or_bytes: str | bytes) -> sqlite3.Connection:
    """Open a database read-only from a path, or in memory from its bytes."""
    if isinstance(path_or_bytes, str):
        return sqlite3.connect(f"{Path(path_or_bytes).as_uri()}?mode=ro", uri=True)
    # In-memory databases do not support WAL, so set header bytes 18 and 19 to rollback journal mode.
    conn = sqlite3.connect(":memory:")
    conn.deserialize(path_or_bytes[:18] + b"\1\1" + path_or_bytes[20:])
    return conn


def _read_arrow_schema(path_or_bytes: str | bytes, name: str) -> pa.Schema:
    with closing(_connect(path_or_bytes)) as conn:
        table_info = conn.execute(f"PRAGMA table_info({name})").fetchall()
    fields = []
    for _, column, declared_type, *_ in table_info:
        arrow_types = [
            dtype
            for keyword, dtype in _AFFINITIES.items()
            if keyword in declared_type.upper()
        ]
        fields.append((column, arrow_types[0] if arrow_types else pa.float64()))
    return pa.schema(fields)


def _split_key_space(path: str, name: str) -> list[tuple[int, int]]:
    """Return rowid bounds that cover the table, one split per ``BYTES_PER_STRETCH`` of file size.

    The widest split is bisected until there are enough, which requires only index lookups.
    """
    target_splits = os.path.getsize(path) // BYTES_PER_STRETCH + 1
    if target_splits == 1:
        return [_FULL_KEY_RANGE]
    range_clause = f"FROM {name} WHERE rowid BETWEEN :low AND :high"
    query = (
        f"SELECT (SELECT min(rowid) {range_clause}), (SELECT max(rowid) {range_clause})"
    )
    heap, pending_splits = [], [_FULL_KEY_RANGE]
    with closing(_connect(path)) as conn:
        while True:
            for low, high in pending_splits:
                low, high = conn.execute(query, {"low": low, "high": high}).fetchone()
                if low is not None:
                    heapq.heappush(heap, (low - high, low, high))
            if not heap or len(heap) >= target_splits or heap[0][0] == 0:
                return [(low, high) for _, low, high in heap]
            _, low, high = heapq.heappop(heap)
            pending_splits = [(low, (low + high) // 2), ((low + high) // 2 + 1, high)]


def _iter_key_ranges(
    name: str, size: int, path: str, low: int, high: int
) -> Iterator[dict]:
    """Yield rowid ranges of up to ``size`` rows within a split, without decoding any rows."""
    query = f"""SELECT min(k), max(k), count(*)
        FROM (SELECT rowid AS k FROM {name} WHERE rowid BETWEEN ? AND ? ORDER BY rowid LIMIT ?)"""
    with closing(_connect(path)) as conn:
        while low <= high:
            min_key, max_key, n_rows = conn.execute(query, (low, high, size)).fetchone()
            if n_rows == 0:
                return
            yield {"path": path, "low": min_key, "high": max_key, "n": n_rows}
            low = max_key + 1
