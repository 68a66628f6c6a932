"""Reconcile each declaration's invoice line total with its declared value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from quayside.functions.casts import to_value
from quayside.functions.text import digest
from quayside.plans.staging import read_declarations
from quayside.sources.tables import read_table


def reconcile_invoices(
    goods: DataFrame, declarations: DataFrame, tolerance_pct: int
) -> DataFrame:
    """Reconcile each declaration that has invoice lines, pre-aggregated for a one-to-one join."""
    amount = col("amount")
    line_count = col("count")
    declared_value = col("valeur_initiale")
    invoices = (
        goods.withColumn("amount", to_value(col("montant")))
        .groupBy("id", digest("designation"), "quantite", "amount")
        .count()
        .groupBy("id")
        .agg(
            F.sum(line_count).alias("n_lines"),
            F.sum(line_count - 1).alias("n_repeated"),
            F.sum(amount * line_count).cast("decimal(22,2)").alias("lines_total"),
            F.sum(amount).alias("distinct_total"),
            bool_and((amount > 0).eqNullSafe(True)).alias("readable"),
        )
    )

    def is_within_tolerance(total_column: str) -> Column:
        return (
            F.abs(col(total_column) - declared_value) * 100
            <= declared_value * tolerance_pct
        )

    verdict = (
        when(~col("readable") | declared_value.isNull(), "UNREADABLE")
        .when(is_within_tolerance("lines_total"), "AGREES")
        .when(is_within_tolerance("distinct_total"), "KEYED_TWICE")
        .when(col("lines_total") > declared_value, "LINES_ABOVE")
        .otherwise("LINES_BELOW")
    )
    return invoices.join(declarations, "id").select(
        "id",
        "n_lines",
        "n_repeated",
        "lines_total",
        declared_value,
        verdict.alias("verdict"),
    )


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance_pct: int = 1
) -> DataFrame:
    """Compare each declared value with the total of its invoice lines.

    KEYED_TWICE means that they match after deduplicating the lines. LINES_ABOVE is the finding
    to follow up: the invoice total exceeds the declared value.
    """
    goods = read_table(spark, data_dir, "declared_goods")
    return reconcile_invoices(goods, read_declarations(spark, data_dir), tolerance_pct)
