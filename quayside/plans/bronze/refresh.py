"""Fully refresh the declarations table from submitted messages, enforcing its constraints."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from quayside.datasets import BUSINESS_COLUMNS, DECLARATION_CONSTRAINTS
from quayside.errors import DataCheckError
from quayside.lake import Lake
from quayside.operators.checks import passes_all_checks
from quayside.plans.staging import get_latest_valid_messages, get_rejected_messages
from quayside.sources.catalog import replace_table
from quayside.sources.parquet import overwrite_parquet
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)


def declarations_full_refresh(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Replace the declarations table with each declaration's latest valid message, unchanged.

    Messages that violate a constraint are written to ``quarantine/full_refresh``. If the load
    fails, the existing table is preserved.
    """
    lake = lake or Lake.scratch(spark)
    messages = read_table(spark, data_dir, "declaration_feed")
    quarantine_path = lake.path("quarantine", "full_refresh")
    if n_rejected := overwrite_parquet(
        get_rejected_messages(messages), quarantine_path
    ).count():
        log.warning("refused %d messages; see %s", n_rejected, quarantine_path)
    latest_messages = get_latest_valid_messages(messages).select(
        "id", *BUSINESS_COLUMNS
    )
    return replace_table(
        latest_messages, lake, "source", "declarations", audit=_enforce_constraints
    )


def _enforce_constraints(loaded: DataFrame) -> None:
    is_invalid = ~passes_all_checks(DECLARATION_CONSTRAINTS)
    n_rows, n_invalid = loaded.agg(count("*"), count_if(is_invalid)).first()
    if n_invalid:
        raise DataCheckError(f"{n_invalid} loaded declarations break a constraint")
    log.info("loaded %d declarations", n_rows)
