"""Reports on trade volumes, their distribution across lanes and trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from quayside.operators.calendars import fill_calendar
from quayside.operators.joins import broadcast_if_small
from quayside.plans.staging import read_declarations, with_exchange_rate
from quayside.sources.tables import read_table

MIN_BASELINE = 2


def monthly_trade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum assessed imports in dirhams by family and month, with YTD totals and YoY ratios."""
    families = read_table(spark, data_dir, "tariff_codes").select("code_ngp", "famille")
    assessed_mad = col("valeur") * col("mad_rate")
    totals = (
        with_exchange_rate(
            read_declarations(spark, data_dir), read_table(spark, data_dir, "fx_rates")
        )
        .join(broadcast_if_small(families), "code_ngp")
        .groupBy("famille", trunc("date_depot", "month").alias("filing_month"))
        .agg(
            count(assessed_mad).alias("n_declarations"),
            F.sum(assessed_mad).alias("assessed_mad"),
        )
        .filter(col("n_declarations") > 0)
    )
    filled_totals = fill_calendar(
        totals, families.select("famille").distinct(), "filing_month", "MONTH"
    )

    family_window = Window.partitionBy("famille").orderBy("filing_month")
    ytd_window = Window.partitionBy("famille", year("filing_month")).orderBy(
        "filing_month"
    )
    prior_year_mad = lag("assessed_mad", 12).over(family_window)
    return (
        filled_totals.withColumn(
            "yoy_ratio", try_divide("assessed_mad", prior_year_mad)
        )
        .withColumn("ytd_mad", F.sum("assessed_mad").over(ytd_window))
        .select(*totals.columns, "ytd_mad", "yoy_ratio")
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, *, weeks: int = 8
) -> DataFrame:
    """Flag days when an origin's declaration count is over twice or under half its baseline.

    The baseline is the mean for the same weekday over the preceding ``weeks``, including days with
    no declarations. ``alert`` is null when the baseline is too low for a meaningful ratio.
    """
    origins = read_table(spark, data_dir, "country_currencies").select("pays")
    counts = (
        read_declarations(spark, data_dir)
        .groupBy("pays", col("date_depot").alias("filing_day"))
        .agg(count("*").alias("n_declarations"))
        .join(broadcast_if_small(origins), "pays", "left_semi")
    )
    weekday_window = Window.partitionBy("pays", dayofweek("filing_day")).orderBy(
        "filing_day"
    )
    trailing_window = weekday_window.rowsBetween(-weeks, -1)
    n = col("n_declarations")
    baseline = col("baseline")
    alert = (
        when(n > 2 * baseline, "SPIKE").when(n < baseline / 2, "DROP").otherwise("NONE")
    )
    return (
        fill_calendar(counts, origins, "filing_day", "DAY")
        .withColumn(
            "baseline",
            when(count(n).over(trailing_window) == weeks, avg(n).over(trailing_window)),
        )
        .withColumn("alert", when(baseline >= MIN_BASELINE, alert))
    )


def origin_mix_shift(
    spark: SparkSession, data_dir: str, *, min_rows: int = 30
) -> DataFrame:
    """Measure the year-over-year change in each tariff code's distribution of origins.

    ``mix_shift`` ranges from 0 (identical) to 1 (no common origin); high values suggest rerouting.
    """
    counts = (
        read_declarations(spark, data_dir)
        .groupBy("code_ngp", "pays", year("date_depot").alias("year"))
        .count()
    )
    # Emit each count twice: as "current" for its own year and as "previous" for the next year.
    year_offset, n = col("age"), col("count")
    origin_counts = (
        counts.withColumn("age", explode(when(isnotnull("year"), lit([0, 1]))))
        .groupBy("code_ngp", (col("year") + year_offset).alias("filing_year"), "pays")
        .agg(
            F.sum(n * (1 - year_offset)).alias("current"),
            F.sum(n * year_offset).alias("previous"),
        )
    )
    code_year_window = Window.partitionBy("code_ngp", "filing_year")
    totals = {
        f"n_{name}": F.sum(name).over(code_year_window)
        for name in ("current", "previous")
    }
    n_current, n_previous = (col(name).cast("decimal(18,0)") for name in totals)

    # Cross-multiply to express the change in share as an integer, so that ties compare exactly.
    gain = col("current") * n_previous - col("previous") * n_current
    return (
        origin_counts.withColumns(totals)
        .filter(least(*totals) >= min_rows)
        .withColumn("gain", gain)
        .groupBy("code_ngp", "filing_year", *totals)
        .agg(
            (F.sum(F.abs("gain")).cast("double") / n_current / n_previous / 2).alias(
                "mix_shift"
            ),
            min_by("pays", struct(-col("gain"), "pays")).alias("top_gainer"),
        )
    )


def approx_heavy_lanes(
    spark: SparkSession, data_dir: str, *, one_in: int = 500
) -> DataFrame:
    """List the lanes (code, origin, currency) with at least ``1 / one_in`` of all declarations.

    Only approximate counts are guaranteed, although this implementation is exact. It uses partial
    aggregation before the shuffle, whereas frequent-item sketches would be merged in a single task.
    """
    declarations = read_declarations(spark, data_dir)
    return (
        declarations.groupBy("code_ngp", "pays", "devise")
        .agg(count("*").alias("approx_count"))
        .withColumn("n_total", declarations.agg(count("*")).scalar())
        .filter(col("approx_count") * one_in >= col("n_total"))
    )
