"""Forecast daily declaration counts for inspection staff planning."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from quayside.operators.calendars import fill_missing_counts
from quayside.operators.joins import broadcast_if_small
from quayside.plans.staging import read_declarations
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

FIRST_DAY = datetime.date(2026, 12, 4)
HISTORY_WEEKS = 8


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: datetime.date = FIRST_DAY,
    days: int = 28
) -> DataFrame:
    """Return forecast and actual daily filings per product family, starting at ``first_day``.

    Each weekday's baseline is a trimmed mean over recent weeks, dropping the highest and lowest
    day to exclude one-off closures and spikes. Small families have too few filings for that, so
    each family's weekly seasonality is shrunk toward the pooled seasonality. The more its
    deviations resemble noise, the stronger the shrinkage (a James-Stein estimate).
    """
    start = first_day - datetime.timedelta(weeks=HISTORY_WEEKS)
    end = first_day + datetime.timedelta(days=days - 1)
    families = read_table(spark, data_dir, "tariff_codes").select("code_ngp", "famille")
    counts = (
        read_declarations(spark, data_dir)
        .filter(col("date_depot").between(start, end))
        .join(broadcast_if_small(families), "code_ngp")
        .groupBy("famille", col("date_depot").alias("filing_day"))
        .agg(count("*").alias("n_actual"))
    )
    calendar = explode(sequence(lit(start), lit(end)))
    date_spine = (
        families.select("famille").distinct().withColumn("filing_day", calendar)
    )
    series = materialize(
        fill_missing_counts(counts, date_spine).withColumn(
            "weekday", weekday("filing_day")
        )
    )
    history = series.filter(col("filing_day") < first_day).withColumnRenamed(
        "n_actual", "n"
    )

    trimmed_mean = (F.sum("n") - F.max("n") - F.min("n")) / (HISTORY_WEEKS - 2)
    daily_totals = history.groupBy("weekday", "filing_day").agg(F.sum("n").alias("n"))
    seasonality = daily_totals.groupBy("weekday").agg(trimmed_mean.alias("usual_total"))
    weekday_stats = history.groupBy("famille", "weekday").agg(
        trimmed_mean.alias("own"), F.sum("n").alias("volume"), avg("n").alias("mean")
    )

    family_window = Window.partitionBy("famille")
    family_mean = col("own")
    pooled_mean = col("common")
    share = try_divide(
        F.sum("volume").over(family_window), history.agg(F.sum("n")).scalar()
    )
    # Use the Poisson variance, which equals the mean, as a lower bound on the count variance.
    noise_var = F.sum("mean").over(family_window) / (HISTORY_WEEKS - 2)
    family_weight = greatest(
        1
        - try_divide(
            noise_var, F.sum((family_mean - pooled_mean) ** 2).over(family_window)
        ),
        lit(0),
    )
    forecasts = (
        weekday_stats.join(seasonality, "weekday")
        .withColumn("common", zeroifnull(share) * col("usual_total"))
        .withColumn(
            "forecast", pooled_mean + family_weight * (family_mean - pooled_mean)
        )
    )
    future = series.filter(col("filing_day") >= first_day).join(
        forecasts, ["famille", "weekday"]
    )
    return future.select("famille", "filing_day", "n_actual", "forecast")
