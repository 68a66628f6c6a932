import os
import re
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from quayside.errors import DataCheckError, SourceError
from quayside.lake import Lake
from quayside.operators.checks import require_unique
from quayside.sources import buckets, files
from quayside.sources.batches import AppendTable, KeyedTable, RevisableTable
from quayside.sources.catalog import open_table, replace_table
from quayside.sources.parquet import verify_copy
from quayside.sources.scratch import materialize, get_checkpoint_dir
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows, get_physical_plan
from tests.faults import InjectedFailure

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: from_records(spark, rows, KEY_VALUE_SCHEMA)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_verify_copy_detects_row_count_or_column_mismatch(pairs, tmp_path):
    copy_df, path = pairs((1, "a")), str(tmp_path)
    assert verify_copy("pairs", copy_df, path, 1, ["key", "value"]).verdict == "OK"
    for n_rows, columns in ((2, ["key", "value"]), (1, ["value", "key"])):
        with pytest.raises(DataCheckError, match="MISMATCH"):
            verify_copy("pairs", copy_df, path, n_rows, columns)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_table_overwrites_schema(spark, pairs, tmp_path, table_format):
    lake = Lake(str(tmp_path / "it's a lake"), table_format=table_format)
    for df in (pairs((1, "a")), spark.range(2), pairs((2, "b"))):
        assert_same_rows(replace_table(df, lake, "gold", "things"), df)


def test_replace_table_supports_relative_lake_root(spark, pairs, tmp_path):
    result_df = replace_table(
        pairs((1, "a")), Lake(os.path.relpath(tmp_path)), "gold", "things"
    )
    assert_same_rows(result_df, [(1, "a")])


def test_rejects_lake_root_with_glob_characters():
    with pytest.raises(SourceError, match="glob pattern"):
        Lake("/data/[lake]")


def test_failed_write_or_audit_preserves_existing_table(spark, pairs, lake):
    replace_table(pairs((1, "kept")), lake, "gold", "things")
    with pytest.raises(PySparkException):
        replace_table(spark.range(9).select(lit(1) / col("id")), lake, "gold", "things")
    with pytest.raises(DataCheckError, match="2 rows share 1 values of key"):
        duplicates_df = pairs((None, "a"), (None, "b"))
        replace_table(
            duplicates_df,
            lake,
            "gold",
            "things",
            audit=lambda df: require_unique(df, "key", "t"),
        )
    assert_same_rows(spark.table(lake.table("things")), [(1, "kept")])


@pytest.mark.parametrize(
    ("partition_by", "stop_at"),
    [(None, "SET LOCATION"), ("value", "CREATE TABLE"), ("value", "RENAME")],
)
def test_load_failing_audit_after_crash_is_not_published(
    spark, pairs, lake, partition_by, stop_at
):
    def load(*rows):
        audit = partial(require_unique, key="key", what="things")
        replace_table(
            pairs(*rows), lake, "gold", "things", partition_by=partition_by, audit=audit
        )

    def failing_sql(statement: str, original_sql=spark.sql):
        if stop_at in statement:
            raise InjectedFailure(statement)
        return original_sql(statement)

    load((1, "first"))
    with mock.patch.object(
        SparkSession, "sql", staticmethod(failing_sql)
    ), pytest.raises(InjectedFailure):
        load((2, "audited"))
    with pytest.raises(DataCheckError):
        load((3, "refused"), (3, "refused"))
    assert_same_rows(spark.table(lake.table("things")), [(2, "audited")])


def test_open_table_recovers_from_missing_catalog_entry(spark, pairs, lake):
    with pytest.raises(SourceError, match="not been published"):
        open_table(spark, lake, "gold", "things")
    for version in range(3):
        replace_table(pairs((version, "a")), lake, "gold", "things")
        spark.sql(f"DROP TABLE {lake.table('things')}")
        assert_same_rows(open_table(spark, lake, "gold", "things"), [(version, "a")])


def test_retry_overwrites_batch_and_uncommitted_batch_is_ignored(
    spark, pairs, tmp_path
):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in ((0, "first try"), (0, "retry"), (1, "cut short")):
        table.write(batch_id, pairs((batch_id, value)))
    Path(tmp_path, "batch=1", "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0, "retry")])
    assert table.next_batch() == 1


def test_rejects_out_of_order_batch(spark, pairs, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (0, 1):
        table.write(batch_id, pairs((batch_id, "history")))
    for batch_id in (0, 3):
        with pytest.raises(DataCheckError, match="out of turn"):
            table.write(batch_id, pairs())


def test_keyed_table_keeps_latest_row_across_compactions(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    state = {0: "seeded", 99: "untouched"}
    table.seed(pairs(*state.items()))
    for batch_id in range(7):
        previous_state = dict(state)
        upserts = {batch_id: "inserted", batch_id // 2: f"updated by {batch_id}"}
        table.write(batch_id, pairs(*upserts.items()))
        state |= upserts
    table.seed(pairs((0, "too late")))

    assert_same_rows(table.read(), state.items())
    assert_same_rows(table.read(before=6), previous_state.items())
    assert_same_rows(
        table.read(among=pairs((3, None)).select("key")), [(3, "updated by 6")]
    )
    assert not any("batch=5" in path for path in table.read().inputFiles())


def test_batch_touches_only_affected_buckets_without_shuffling_snapshot(
    spark, pairs, tmp_path, as_if_huge
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=1)
    table.seed(pairs(*((key, "seeded") for key in range(100))))
    update_df = pairs((7, "changed"))
    matched_df = table.read(among=update_df.select("key"))
    assert_same_rows(matched_df, [(7, "seeded")])
    assert (
        "Exchange" not in get_physical_plan(matched_df).partition("Bucketed: true")[0]
    )
    assert re.search(
        r"PartitionFilters: [^\]]*slot#\d+ = ", get_physical_plan(matched_df)
    )

    files_before = set(tmp_path.glob("snapshot/*/*/*.parquet"))
    table.write(0, update_df)
    table.write(1, pairs())
    files_after = set(tmp_path.glob("snapshot/*/*/*.parquet"))
    assert (
        len(files_before) == 4
        and files_before < files_after
        and len(files_after - files_before) == 1
    )
    assert_same_rows(
        table.read().groupBy("value").count(), [("seeded", 99), ("changed", 1)]
    )


def test_snapshot_recovers_from_crash_and_increases_bucket_count(
    spark, pairs, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=1)
    table.seed(pairs((1, "a"), (2, "a")))
    table.write(0, pairs((2, "b")))
    with mock.patch.object(
        files, "write_text", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        table.write(1, pairs((3, "lost")))
    (tmp_path / "snapshot" / "_LAYOUT_0").write_text("[2, 1")
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100)
    table.write(1, pairs((3, "c")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert len(list(tmp_path.glob("snapshot/in_*"))) == 2


def test_revise_inserts_updates_and_deletes_rows_within_group(spark, tmp_path):
    schema = "owner string, key int, value int"
    table = RevisableTable(spark, str(tmp_path), schema, ["owner", "key"])
    batches = [("a", 1, 1), ("a", 2, 2), ("b", 1, 1)], [("a", 2, None), ("a", 3, 3)]
    for batch_id, df in enumerate(
        from_records(spark, rows, schema) for rows in batches
    ):
        table.revise(batch_id, df.select("owner"), df)
    assert_same_rows(table.read(), [("a", 2, None), ("a", 3, 3), ("b", 1, 1)])


def test_bucket_count_scales_with_row_count_for_compressible_data(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 20, raising=False)
    rows = [(key, "same") for key in range(400)]
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=1)
    table.seed(pairs(*rows[:100]))
    for batch_id, new_rows in enumerate((rows[100:], [], [])):
        table.write(batch_id, pairs(*new_rows))
    assert {path.name for path in tmp_path.glob("snapshot/in_*")} == {"in_8", "in_32"}
    assert_same_rows(table.read(), rows)
