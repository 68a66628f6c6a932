"""Audit trail for the declaration feed: version history and change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, struct, unix_micros, when

from quayside.datasets import BUSINESS_COLUMNS, DECLARATION_CONSTRAINTS, DECLARATIONS
from quayside.operators.checks import passes_all_checks
from quayside.operators.groups import first_row_per_group, with_preceding_aggregates
from quayside.operators.standardize import standardize
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize the deduplicated valid messages and the declarations they amend.

    Each stored declaration is included as a version with a null ``sent_at``, which sorts first.
    """
    messages = read_table(spark, data_dir, "declaration_feed").drop("received_at")
    valid_messages = messages.filter(passes_all_checks(DECLARATION_CONSTRAINTS))
    declarations = read_table(spark, data_dir, DECLARATIONS.name)
    originals = declarations.join(
        valid_messages.select("id").distinct(), "id", "left_semi"
    )
    amendments = first_row_per_group(valid_messages, ["message_id"], ["id"])
    versions = amendments.unionByName(originals, allowMissingColumns=True)
    return materialize(standardize(versions, DECLARATIONS))


def declaration_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changed columns and the change in value for every correction in the feed."""
    order_by = ["sent_at", "message_id"]
    aggregates = {"previous": (F.max, struct(*order_by, *BUSINESS_COLUMNS))}
    previous = col("previous")
    changed_columns = [
        when(~col(name).eqNullSafe(previous[name]), name) for name in BUSINESS_COLUMNS
    ]
    return (
        with_preceding_aggregates(
            read_versions(spark, data_dir), ["id"], order_by, aggregates
        )
        .filter(previous.isNotNull())
        .select(
            "message_id",
            "id",
            concat_ws(",", *changed_columns).alias("changed_columns"),
            (col("valeur") - previous["valeur"]).alias("valeur_change"),
        )
    )


def declaration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of the declarations in the feed.

    ``valid_from`` is null for the stored original, and ``valid_to`` (exclusive) is null for the
    current version. Filter on both for a point-in-time view of a declaration.
    """
    newest_first = struct(
        isnull("sent_at"), -unix_micros("sent_at"), -col("message_id")
    )
    versions = read_versions(spark, data_dir).withColumn("recency", newest_first)
    history = with_preceding_aggregates(
        versions, ["id"], ["recency"], {"valid_to": (F.min, col("sent_at"))}
    )
    valid_from = col("sent_at").alias("valid_from")
    return history.select("id", "message_id", valid_from, "valid_to", *BUSINESS_COLUMNS)
