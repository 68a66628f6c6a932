import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quayside.errors import SourceError
from quayside.plans.bronze.ingest import load_declarations
from quayside.sources import sqlite
from quayside.sources.jdbc import read_jdbc
from quayside.sources.sqlite import read_sqlite
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows

KEYS = [-(2**62), *range(298), 2**62 + 1]
ROWS = [(key, f" 0{index} é\t", index / 7) for index, key in enumerate(KEYS)]


def make_database(path, rows) -> str:
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute(
            "CREATE TABLE filings (id INTEGER PRIMARY KEY, code TEXT, amount REAL)"
        )
        conn.executemany("INSERT INTO filings VALUES (?, ?, ?)", rows)
    return str(path)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sqlite_partitions_are_balanced_with_sparse_keys(spark, tmp_path):
    scan = read_sqlite(
        spark, make_database(tmp_path / "a.db", ROWS), "filings", rows_per_range=10
    )
    assert scan.source_rows == len(ROWS)
    assert_same_rows(scan.rows, ROWS, tolerance=0)
    assert max_partition_rows(scan.rows) <= len(ROWS) / 2


@pytest.mark.parametrize("rows", [ROWS, ROWS[:3], []], ids=["many", "few", "none"])
def test_large_sqlite_file_is_split_across_tasks(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(sqlite, "BYTES_PER_STRETCH", 1000)
    scan = read_sqlite(spark, make_database(tmp_path / "a.db", rows), "filings")
    assert_same_rows(scan.rows, rows)
    assert not rows or max_partition_rows(scan.rows) < len(rows)


def test_reads_sqlite_files_from_unmounted_remote_storage(spark, tmp_path, remote_path):
    make_database(tmp_path / "a.db", ROWS[:100])
    make_database(tmp_path / "b.sqlite", ROWS[100:])
    (tmp_path / "notes.txt").write_text("no database")
    scan = read_sqlite(spark, remote_path, "filings")
    assert scan.source_rows == len(ROWS)
    assert_same_rows(scan.rows, ROWS, tolerance=0)
    with pytest.raises(SourceError, match="not found"):
        read_sqlite(spark, f"{remote_path}/a.db", "absent")


def test_reads_sqlite_directory_as_single_table(spark, tmp_path):
    for index, rows in enumerate((ROWS[:5], [], ROWS[5:])):
        make_database(tmp_path / f"part {index}.db", rows)
    assert_same_rows(read_sqlite(spark, str(tmp_path), "filings").rows, ROWS)


def test_missing_database_or_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(SourceError, match="not found at .*absent.db"):
        read_sqlite(spark, str(tmp_path / "absent.db"), "filings")
    with pytest.raises(SourceError, match="no database file"):
        read_sqlite(spark, str(tmp_path), "filings")
    with pytest.raises(SourceError, match="table other not found"):
        read_sqlite(spark, make_database(tmp_path / "a.db", []), "other")


def test_jdbc_partitions_are_balanced_with_sparse_keys(spark, lake):
    # Derby ships with Spark and runs embedded, so no database server is needed.
    url = "jdbc:derby:memory:filings"
    df = from_records(spark, ROWS, "ID long, CODE string, AMOUNT double")
    df.coalesce(1).write.jdbc(url, "filings", properties={"create": "true"})

    scan = read_jdbc(spark, url, "filings", "id", rows_per_query=50)
    assert scan.source_rows == len(ROWS)
    assert_same_rows(scan.rows, ROWS, tolerance=0)
    assert max_partition_rows(scan.rows) <= 60
    assert_same_rows(read_jdbc(spark, url, "filings", "id").rows, ROWS)
    assert load_declarations(spark, url, lake, "filings").copy_rows == len(ROWS)
