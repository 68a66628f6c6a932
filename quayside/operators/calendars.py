"""Operators built on calendar tables, which scale with the date range, not the fact row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    zeroifnull,
)

from quayside.operators.joins import BROADCAST_ROWS, coalesce_if_small
from quayside.sources.scratch import materialize


def as_of_join(
    df: DataFrame, quotes_df: DataFrame, key: str, date_col: str, quote_date_col: str
) -> DataFrame:
    """Join each row to the latest quote for its key on or before its date, or nulls if none exists.

    Each quote is exploded to one row per week in which it is valid. That turns the range lookup
    into an equi-join on key and week, so ``df`` is neither sorted nor shuffled when the quotes can
    be broadcast. Dates after the last quoted week are looked up in that week. ``df`` may be a
    streaming DataFrame.
    """
    quotes_df = coalesce_if_small(quotes_df)
    next_quote_date = lead(quote_date_col).over(
        Window.partitionBy(key).orderBy(quote_date_col)
    )
    week_ranges_df = quotes_df.groupBy(key).agg(
        count("*"),
        _week_index(F.min(quote_date_col)),
        _week_index(F.max(quote_date_col)),
    )
    num_exploded_rows, last_week = _count_exploded_rows(
        week_ranges_df.toDF(key, "n", "first", "last")
    )
    weekly_quotes_df = (
        quotes_df.withColumn("_until", next_quote_date)
        .withColumn("_until_week", coalesce(_week_index("_until"), last_week))
        .withColumn(
            "_listed_week",
            explode(sequence(_week_index(quote_date_col), "_until_week")),
        )
        .withColumnRenamed(key, "_quoted_key")
    )
    weekly_quotes_df = (
        broadcast(weekly_quotes_df)
        if num_exploded_rows <= BROADCAST_ROWS
        else weekly_quotes_df.hint("merge")
    )
    join_conditions = [
        col(key) == col("_quoted_key"),
        col("_week") == col("_listed_week"),
        col(quote_date_col) <= col(date_col),
        col("_until").isNull() | (col(date_col) < col("_until")),
    ]
    return (
        df.withColumn("_week", least(_week_index(date_col), last_week))
        .join(weekly_quotes_df, join_conditions, "left")
        .drop("_week", "_until", "_until_week", "_listed_week", "_quoted_key")
    )


def _count_exploded_rows(week_ranges_df: DataFrame) -> tuple[int, Column]:
    """Return the row count of the quotes after exploding by week, and the last week index."""
    row_count_expr = F.sum(col("n") - col("first")) + count("*") * F.max("last")
    num_exploded_rows, last_week = week_ranges_df.agg(
        zeroifnull(row_count_expr), F.max("last")
    ).first()
    return num_exploded_rows, lit(last_week).cast("bigint")


def _week_index(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / 7)


def fill_calendar(
    counts_df: DataFrame, dimension_df: DataFrame, date_col: str, interval_unit: str
) -> DataFrame:
    """Fill date gaps so every dimension member has a row per period in the range of ``counts_df``.

    ``interval_unit`` is 'DAY' or 'MONTH'. Added rows are zero-filled.
    """
    counts_df = materialize(counts_df)
    date_spine = counts_df.agg(
        sequence(F.min(date_col), F.max(date_col), expr(f"INTERVAL 1 {interval_unit}"))
    ).scalar()
    return fill_missing_counts(
        counts_df,
        dimension_df.withColumn(date_col, date_spine).withColumn(
            date_col, explode(date_col)
        ),
    )


def fill_missing_counts(counts_df: DataFrame, spine_df: DataFrame) -> DataFrame:
    """Left join ``spine_df`` to ``counts_df`` on their common columns; zero-fill missing counts."""
    join_keys = [name for name in spine_df.columns if name in counts_df.columns]
    measure_cols = [name for name in counts_df.columns if name not in join_keys]
    return spine_df.join(counts_df, join_keys, "left").fillna(0, measure_cols)


def time_slice(df: DataFrame, timestamp_col: Column, num_buckets: int) -> Column:
    """Return the zero-based index of each row's equal-width time bucket; nulls map to 0."""
    if num_buckets < 1:
        raise ValueError(f"rows cannot be divided into {num_buckets} periods")
    epoch_seconds = timestamp_col.cast("timestamp").cast("bigint")
    min_seconds, max_seconds = df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return lit(0)
    bucket = floor(
        (epoch_seconds - min_seconds) * num_buckets / (max_seconds - min_seconds + 1)
    )
    return coalesce(bucket, lit(0)).cast("int")
