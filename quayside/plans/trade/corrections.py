"""Reports on customs corrections to declared values, tariff codes and weights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    row_number,
    trunc,
    year,
)

from quayside.operators.groups import top_n_per_group
from quayside.operators.joins import broadcast_if_small
from quayside.plans.staging import (
    correction_conditions,
    is_value_raised,
    read_declarations,
)
from quayside.sources.tables import read_table


def assessment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections by year, product family and origin, with all subtotals.

    ``level_id`` is a bitmask of the rolled-up dimensions (year = 4, family = 2, origin = 1). Counts
    are pre-aggregated at the finest grain so that the cube expands groups instead of raw rows.
    """
    families = read_table(spark, data_dir, "tariff_codes").select("code_ngp", "famille")
    dimensions = ["filing_year", "famille", "pays"]
    measures = {"n_declarations": count("*")}
    measures |= {
        f"n_{name}": count_if(condition)
        for name, condition in correction_conditions().items()
    }
    return (
        read_declarations(spark, data_dir)
        .join(broadcast_if_small(families), "code_ngp", "left")
        .withColumn("filing_year", year("date_depot"))
        .groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level_id"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("level_id", *dimensions, *measures)
    )


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each declared code's reclassification targets and count their upward revaluations."""
    families = read_table(spark, data_dir, "tariff_codes").select("code_ngp", "famille")
    declared_code_window = Window.partitionBy("code_ngp_initial")
    n = col("n_declarations")
    return (
        read_declarations(spark, data_dir)
        .groupBy("code_ngp_initial", "code_ngp")
        .agg(
            count("*").alias("n_declarations"),
            count_if(is_value_raised()).alias("n_raised"),
        )
        .withColumn("share_of_declared", n / F.sum(n).over(declared_code_window))
        .filter(correction_conditions()["reclassified"])
        .withColumn(
            "flow_no",
            row_number().over(declared_code_window.orderBy(n.desc(), "code_ngp")),
        )
        .join(broadcast_if_small(families), "code_ngp", "left")
        .join(
            broadcast_if_small(families.toDF("code_ngp_initial", "declared")),
            "code_ngp_initial",
            "left",
        )
        .select(
            "code_ngp_initial",
            "code_ngp",
            "n_declarations",
            "share_of_declared",
            "n_raised",
            (col("famille") == col("declared")).alias("same_famille"),
            "flow_no",
        )
    )


def top_revaluations(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """List the largest upward revaluations for each month and currency."""
    revalued = (
        read_declarations(spark, data_dir)
        .withColumn("filing_month", trunc("date_depot", "month"))
        .withColumn("uplift", col("valeur") - col("valeur_initiale"))
        .filter(is_value_raised() & isnotnull("date_depot"))
    )
    ranked = top_n_per_group(
        revalued, ["filing_month", "devise"], [desc("uplift"), "id"], places
    )
    return ranked.select(
        "filing_month", "devise", "place", "id", "code_ngp", "pays", "uplift"
    )
