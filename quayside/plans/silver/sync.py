"""Snapshot-based change data capture for a relational source without change tracking.

Every run takes a full snapshot of the source and compares it with the baseline from the last
successful run. The new baseline is promoted atomically as the final step, so a run interrupted
before then is retried with the same run number, against the same baseline.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, when

from quayside.datasets import BUSINESS_COLUMNS, DECLARATIONS
from quayside.lake import Lake
from quayside.operators.checks import require_unique
from quayside.operators.standardize import standardize
from quayside.plans.bronze.ingest import load_declarations
from quayside.plans.silver.merge import rebase_corrections
from quayside.plans.silver.rebuild import build_silver, has_silver, read_silver
from quayside.session import run_concurrently
from quayside.sources.parquet import overwrite_parquet
from quayside.sources.tables import read_table
from quayside.sources.twins import BlueGreenFolders

log = logging.getLogger(__name__)

CHANGES_TABLE = "declaration_changes"
CHANGE_TYPES = ("INSERTED", "UPDATED", "DELETED")


def diff_declarations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per declaration that differs between two typed snapshots (null-safe)."""
    old, new = col("old"), col("new")
    old_rows = before.select("id", struct(*BUSINESS_COLUMNS).alias("old"))
    new_rows = after.select("id", struct(*BUSINESS_COLUMNS).alias("new"))
    change_type = (
        when(old.isNull(), "INSERTED")
        .when(new.isNull(), "DELETED")
        .otherwise("UPDATED")
    )
    if before.isEmpty():
        joined = new_rows.withColumn(
            "old", lit(None).cast(old_rows.schema["old"].dataType)
        )
    else:
        joined = old_rows.join(new_rows, "id", "full")
    return (
        joined.filter(~old.eqNullSafe(new))
        .select("id", change_type, old["valeur"], new["valeur"])
        .toDF("id", "change_kind", "old_valeur", "new_valeur")
    )


def sync_declarations(
    spark: SparkSession,
    *,
    declarations_source: str,
    lake: Lake,
    declarations_table: str = DECLARATIONS.name,
) -> DataFrame:
    """Rebuild Silver from the source, and return the changes since the last run.

    ``declarations_source`` is a SQLite file, a directory of them, or a JDBC URL. If it is missing
    or has duplicate ids, Silver is left unchanged. Each run's change log is saved under
    ``silver/declaration_changes``; the first run uses any existing Silver data as its baseline.
    Gold retains merged feed corrections and reflects the source for all other rows.
    """
    load_declarations(spark, declarations_source, lake, declarations_table)
    bronze = read_table(spark, lake.bronze, DECLARATIONS.name)
    require_unique(bronze, "id", "the declarations source")

    baselines = BlueGreenFolders(spark, lake.path("state", "source_sync"))
    if not baselines.live():
        initial_baseline = standardize(bronze, DECLARATIONS).limit(0)
        if has_silver(spark, lake, DECLARATIONS):
            initial_baseline = read_silver(spark, lake, DECLARATIONS)
        overwrite_parquet(initial_baseline, baselines.idle())
        baselines.promote(baselines.idle(), number=0)

    baseline = baselines.live()
    observation = Observation()
    run_number = baseline.number + 1
    silver, _ = build_silver(bronze, DECLARATIONS, lake)
    metrics = (
        count_if(col("change_kind") == change_type).alias(change_type)
        for change_type in CHANGE_TYPES
    )
    changes = diff_declarations(spark.read.parquet(baseline.folder), silver).observe(
        observation, *metrics
    )
    change_log, *_ = run_concurrently(
        spark,
        lambda: overwrite_parquet(
            changes, lake.path("silver", CHANGES_TABLE, f"run={run_number}")
        ),
        lambda: overwrite_parquet(silver, baselines.idle()),
        lambda: rebase_corrections(spark, lake),
    )
    baselines.promote(baselines.idle(), run_number)
    log.info(
        "run %d: %d inserted, %d updated, %d deleted",
        run_number,
        *map(observation.get.get, CHANGE_TYPES),
    )
    return change_log
