"""Data quality profiles for declarations and prices, with row-level detail reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from quayside.datasets import (
    AMOUNT_COLUMNS,
    BUSINESS_COLUMNS,
    DECLARATIONS,
    SHOP_URL,
    WEB_PRICES,
    build_price_dataset,
)
from quayside.operators.groups import with_preceding_aggregates
from quayside.operators.joins import materialize_and_join
from quayside.operators.standardize import profile
from quayside.plans.staging import read_typed
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def declarations_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typed declarations: row count, nulls per column, and duplicates ignoring id."""
    return profile(read_typed(spark, data_dir, DECLARATIONS), DECLARATIONS)


def prices_quality_report(
    spark: SparkSession, data_dir: str, *, shop_url: str = SHOP_URL
) -> DataFrame:
    """Profile the typed prices: row count, nulls, invalid prices, external and duplicate URLs."""
    return profile(
        read_typed(spark, data_dir, WEB_PRICES), build_price_dataset(shop_url)
    )


def find_duplicate_groups(silver: DataFrame) -> DataFrame:
    """Return declarations duplicated on all business columns, numbered within each group."""
    groups = silver.groupBy(*BUSINESS_COLUMNS).agg(
        F.min("id").alias("first_id"), count("*").alias("group_size")
    )
    duplicates = materialize_and_join(
        silver, groups.filter(col("group_size") > 1), BUSINESS_COLUMNS, "inner"
    )
    duplicates = materialize(duplicates.select("id", "first_id", "group_size"))
    numbered = with_preceding_aggregates(
        duplicates, ["first_id"], ["id"], {"before": (F.sum, lit(1))}
    )
    return numbered.select(
        *duplicates.columns, (zeroifnull("before") + 1).alias("copy_no")
    )


def duplicate_declaration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate declarations, each with its group's first id and size."""
    return find_duplicate_groups(read_typed(spark, data_dir, DECLARATIONS))


def find_cast_losses(bronze: DataFrame) -> DataFrame:
    """Return one row per raw declaration date or amount that becomes null or zero when cast."""

    def check_cast(name: str):
        raw = col(name)
        typed = DECLARATIONS.rules[name](raw)
        if name in AMOUNT_COLUMNS:
            raw_text = lit(None).cast("string")
            raw_number = raw
            reason = when(typed.isNull(), "overflow")
            reason = reason.when((typed == 0) & (raw != 0), "rounded_to_zero")
        else:
            raw_text = raw
            raw_number = lit(None).cast("double")
            reason = when(typed.isNull(), "malformed_date")
        return struct(
            lit(name).alias("column_name"),
            reason.alias("reason"),
            raw_text.alias("raw_text"),
            raw_number.alias("raw_number"),
        )

    cast_checks = array(*(check_cast(name) for name in ("date_depot", *AMOUNT_COLUMNS)))
    return bronze.select("id", inline(cast_checks)).filter(col("reason").isNotNull())


def silver_typing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates and amounts silently lost in casting, with the raw value and the reason."""
    return find_cast_losses(read_table(spark, data_dir, DECLARATIONS.name))
