"""Publish tables and views to the Spark catalog."""

import datetime
import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quayside.errors import SourceError
from quayside.lake import Lake
from quayside.session import column_to_sql
from quayside.sources import files
from quayside.sources.scratch import materialize
from quayside.sources.twins import BlueGreenFolders

log = logging.getLogger(__name__)

# Plain file formats that have no transaction log.
FILE_FORMATS = ("parquet", "orc", "avro")

# Sidecar file with a table's schema, format and partitioning, used to re-register the table.
DEFINITION_FILE = "_DEFINITION"

# The lake directory for view definitions, and the file in it that records their catalog schema.
VIEWS, NAMESPACE = "views", "_NAMESPACE"


def publish_view(spark: SparkSession, query: str, lake: Lake, name: str) -> DataFrame:
    """Create or replace a view and save its SQL for ``attach_lake``. No data is materialized."""
    _create_schema(spark, lake)
    spark.sql(f"CREATE OR REPLACE VIEW {lake.table(name)} AS {query}")
    files.write_text(spark, lake.path(VIEWS, NAMESPACE), lake.schema)
    files.write_text(spark, lake.path(VIEWS, f"{name}.sql"), query)
    return spark.table(lake.table(name))


def attach_lake(spark: SparkSession, root: str) -> Lake:
    """Register a lake's published tables and views in the session catalog without copying data.

    This lets an application query the lake by table name without a shared metastore.
    """
    files.require_path(spark, root, "lake root")
    namespace_path = Lake(root).path(VIEWS, NAMESPACE)
    lake = Lake(
        root,
        (
            files.read_text(spark, namespace_path)
            if files.exists(spark, namespace_path)
            else None
        ),
    )
    _create_schema(spark, lake)
    definition_paths = files.matching(
        spark, lake.path("*", "*", "{blue,green}", DEFINITION_FILE)
    )
    for layer, name in {tuple(path.split("/")[-4:-2]) for path in definition_paths}:
        _register_active_version(
            spark, lake.table(name), BlueGreenFolders(spark, lake.path(layer, name))
        )
    for path in files.matching(spark, lake.path(VIEWS, "*.sql")):
        view = lake.table(path.rpartition("/")[2].removesuffix(".sql"))
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {files.read_text(spark, path)}")
    return lake


def build_scan_query(spark: SparkSession, path: str) -> str:
    """Build a query that scans a Parquet file or directory, for use in a view."""
    files.require_path(spark, path, "table")
    return (
        f"SELECT * FROM parquet.`{files.qualify_path(spark, path).replace('`', '``')}`"
    )


def build_select_query(
    spark: SparkSession, columns: Mapping[str, Column], query: str
) -> str:
    """Build a SELECT of named expressions over a subquery, so views reuse the jobs' logic."""
    select_exprs = (
        f"{column_to_sql(spark, column)} AS `{name}`"
        for name, column in columns.items()
    )
    return f"SELECT {', '.join(select_exprs)} FROM ({query})"


def replace_table(
    df: DataFrame,
    lake: Lake,
    layer: str,
    name: str,
    *,
    partition_by: str | None = None,
    audit: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace a catalog table's definition and data, and return the published table.

    Uses write-audit-publish: the data is staged and passed to ``audit`` before the catalog is
    updated. If the write or the audit fails, readers still see the previous version.
    """
    spark = df.sparkSession
    table = lake.table(name)
    table_format = lake.table_format
    _create_schema(spark, lake)
    if table_format in FILE_FORMATS:
        blue_green = BlueGreenFolders(spark, lake.path(layer, name))
        # An interrupted publish may have left the table pointing at the inactive directory.
        _register_active_version(spark, table, blue_green)
        staging_dir = blue_green.idle()
        df.write.save(
            staging_dir,
            table_format,
            "overwrite",
            partition_by,
            partitionOverwriteMode="static",
        )
        if audit:
            audit(spark.read.load(staging_dir, table_format, df.schema))
        files.write_text(
            spark,
            f"{staging_dir}/{DEFINITION_FILE}",
            _build_table_definition(df, table_format, partition_by),
        )
        blue_green.promote(staging_dir)
        _register_active_version(spark, table, blue_green)
    else:
        if audit:
            df = materialize(df)
            audit(df)
        writer = df.writeTo(table).using(table_format)
        (
            writer.partitionedBy(col(partition_by)) if partition_by else writer
        ).createOrReplace()
    log.info("published table %s", table)
    return spark.table(table)


def open_table(spark: SparkSession, lake: Lake, layer: str, name: str) -> DataFrame:
    """Read a published table, falling back to its files if it is not in the session catalog."""
    if spark.catalog.tableExists(lake.table(name)):
        return spark.table(lake.table(name))
    if active_version := BlueGreenFolders(spark, lake.path(layer, name)).live():
        return spark.read.load(active_version.folder, lake.table_format)
    raise SourceError(f"table {name} has not been published in {lake.path(layer)}")


def replace_partition(
    df: DataFrame, table: str, partition_col: str, day: datetime.date | None
) -> None:
    """Overwrite one date partition with the matching rows, leaving other partitions unchanged."""
    date_literal = f"DATE '{day.isoformat()}'" if day else "NULL"
    df.sparkSession.sql(
        f"INSERT OVERWRITE {table} PARTITION ({partition_col} = {date_literal}) SELECT * FROM {{rows}}",
        rows=df.filter(col(partition_col).eqNullSafe(expr(date_literal))).drop(
            partition_col
        ),
    )


def build_location_clause(spark: SparkSession, path: str) -> str:
    """Build a fully qualified LOCATION clause, as relative paths resolve under the warehouse."""
    escaped_path = files.qualify_path(spark, path).replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"


def _create_schema(spark: SparkSession, lake: Lake) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {lake.schema} {build_location_clause(spark, lake.path('catalog'))}"
    )


def _build_table_definition(
    df: DataFrame, table_format: str, partition_by: str | None
) -> str:
    columns_ddl = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
    partition_clause = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    return f"({columns_ddl}) USING {table_format}{partition_clause}"


def _get_table_location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0]
    )
    return files.qualify_path(spark, metadata["location"])


def _register_active_version(
    spark: SparkSession, table: str, blue_green: BlueGreenFolders
) -> None:
    """Point a table at the active directory. It is external, so dropping it deletes no files.

    The switch is atomic if the table is unpartitioned and its definition is unchanged. Otherwise a
    staging table is built first, so the table is unavailable only between the DROP and the RENAME.
    """

    def read_definition(directory: str | None) -> str | None:
        path = f"{directory}/{DEFINITION_FILE}"
        return (
            files.read_text(spark, path)
            if directory and files.exists(spark, path)
            else None
        )

    if not (active_version := blue_green.live()):
        return
    current_location = _get_table_location(spark, table)
    target_ddl = read_definition(active_version.folder)
    if not target_ddl or current_location == active_version.folder:
        return
    is_partitioned = target_ddl.endswith(")")
    location_clause = build_location_clause(spark, active_version.folder)
    if target_ddl == read_definition(current_location) and not is_partitioned:
        spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}_next")
    spark.sql(f"CREATE TABLE {table}_next {target_ddl} {location_clause}")
    if is_partitioned:
        spark.catalog.recoverPartitions(f"{table}_next")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {table}_next RENAME TO {table}")
