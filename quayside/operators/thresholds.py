"""Backtest a binary rule at multiple thresholds against known outcomes, in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct, try_divide


def backtest_thresholds(
    df: DataFrame, predicates: Mapping[int, Column], outcome: Column
) -> DataFrame:
    """Return one row of metrics per ``threshold_pct``, flagging rows with its predicate.

    ``n_hits`` counts true positives: flagged rows whose ``outcome`` is true. ``hit_rate`` is the
    precision and ``recall_rate`` is the recall.
    """
    threshold_metrics = [
        struct(
            lit(threshold).alias("threshold_pct"),
            count_if(is_flagged).alias("n_flagged"),
            count_if(is_flagged & outcome).alias("n_hits"),
        )
        for threshold, is_flagged in predicates.items()
    ]
    return (
        df.agg(
            array(*threshold_metrics).alias("trials"), count_if(outcome).alias("n_true")
        )
        .select(inline("trials"), "n_true")
        .withColumn("hit_rate", try_divide("n_hits", "n_flagged"))
        .withColumn("recall_rate", try_divide("n_hits", "n_true"))
        .drop("n_true")
    )
