"""Track changes to listings and their prices over time.

Every window here runs over one row per listing (or category) and day, so partition size is bounded
by the number of days, regardless of how often a listing was scraped.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from quayside.operators.joins import materialize_and_join
from quayside.plans.staging import get_daily_min_prices, read_prices
from quayside.sources.scratch import materialize

# 2**14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def listing_history_window() -> WindowSpec:
    """Return a window partitioned by listing URL and ordered by ascending scrape date."""
    return Window.partitionBy("url").orderBy("date_scraping")


def build_validity_intervals(daily_prices: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices into intervals. All windows share one shuffle and sort."""
    window = listing_history_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = daily_prices.withColumns(
        {
            "position": row_number().over(window),
            "end": count("*").over(unbounded_window) + 1,
            "unchanged": lag("prix").over(window).eqNullSafe(col("prix")),
        }
    ).filter(~col("unchanged"))
    return interval_starts.select(
        "url",
        col("date_scraping").alias("valid_from"),
        lead("date_scraping").over(window).alias("valid_to"),
        "prix",
        (coalesce(lead("position").over(window), "end") - col("position")).alias(
            "n_days"
        ),
    )


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's SCD Type 2 price history; the latest interval is open-ended."""
    return build_validity_intervals(get_daily_min_prices(read_prices(spark, data_dir)))


def diff_snapshots(daily_prices: DataFrame) -> DataFrame:
    """Return the changes between each scrape date's snapshot and the previous one."""
    daily_prices = materialize(daily_prices)
    adjacent_days = (
        daily_prices.agg(sort_array(collect_set("date_scraping")).alias("days"))
        .select("days", posexplode("days").alias("at", "date_scraping"))
        .selectExpr(
            "date_scraping", "get(days, at - 1) AS before", "get(days, at + 1) AS after"
        )
    )
    window = listing_history_window()
    day, price, prev_day, next_day = map(
        col, ("date_scraping", "prix", "before", "after")
    )
    prev_price = when(lag(day).over(window) == prev_day, lag(price).over(window))
    is_removed = ~lead(day).over(window).eqNullSafe(next_day)
    compared_df = materialize_and_join(
        daily_prices, adjacent_days, ["date_scraping"]
    ).withColumns({"old": prev_price, "gone": is_removed})

    def build_event(*values):
        field_names = (
            "date_scraping",
            "previous_day",
            "change_kind",
            "old_prix",
            "new_prix",
        )
        return struct(*(value.alias(name) for name, value in zip(field_names, values)))

    # A row can emit two events: ADDED or REPRICED in its own snapshot, and REMOVED in the next.
    change_kind = when(col("old") != price, "REPRICED")
    change_kind = change_kind.when(isnull("old") & prev_day.isNotNull(), "ADDED")
    upsert_event = build_event(day, prev_day, change_kind, col("old"), price)
    removal_event = build_event(
        next_day, day, when(col("gone"), "REMOVED"), price, lit(None)
    )
    return (
        compared_df.select("url", inline(array(upsert_event, removal_event)))
        .filter(col("change_kind").isNotNull())
        .select(
            "date_scraping",
            "url",
            "previous_day",
            "change_kind",
            "old_prix",
            "new_prix",
        )
    )


def price_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or repriced between consecutive scrape dates."""
    return diff_snapshots(get_daily_min_prices(read_prices(spark, data_dir)))


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, *, window_days: int = 28
) -> DataFrame:
    """Estimate the number of distinct listings per category over a rolling window.

    Each day is reduced to one HyperLogLog sketch before the shuffle, and windows merge sketches.
    URLs are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("url"), SKETCH_BITS)
    daily_sketches = (
        read_prices(spark, data_dir)
        .dropna(subset=["url", "categorie", "date_scraping"])
        .groupBy("categorie", "date_scraping")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
    )
    window = Window.partitionBy("categorie").orderBy(unix_date("date_scraping"))
    window = window.rangeBetween(1 - window_days, 0)
    return daily_sketches.select(
        "categorie",
        "date_scraping",
        F.sum("n").over(window).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("approx_urls"),
    )
