"""Update stored tables incrementally by merging batches.

Both merges are idempotent and produce the same table regardless of batch order and boundaries,
so an interrupted job can safely be rerun.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
)

from quayside.datasets import DECLARATIONS
from quayside.lake import Lake
from quayside.operators.calendars import time_slice
from quayside.operators.standardize import standardize
from quayside.plans.silver.rebuild import read_silver
from quayside.plans.staging import (
    get_latest_valid_messages,
    filter_market_prices,
    read_prices,
    read_typed,
    get_rejected_messages,
)
from quayside.session import run_concurrently
from quayside.sources import files
from quayside.sources.batches import KeyedTable
from quayside.sources.scratch import cached
from quayside.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

BATCHES = 3
CURRENT_DECLARATIONS_SCHEMA = """id bigint, date_depot date, valeur_initiale decimal(12,2),
    valeur decimal(12,2), poids decimal(12,3), poids_initial decimal(12,3), code_ngp string,
    code_ngp_initial string, pays string, devise string, message_id bigint, sent_at timestamp"""
CURRENT_PRICES_SCHEMA = """url string, first_seen date, last_seen date, prix decimal(10,2), modele string,
    prix_min decimal(10,2)"""


class MergeCounts(NamedTuple):
    """Row counts from merging one batch of messages."""

    inserted: int
    updated: int
    refused: int


def get_newer_versions(
    table: KeyedTable, batch_id: int, incoming: DataFrame
) -> DataFrame:
    """Return the rows of ``incoming`` (unique by ``id``) that are newer than the stored version.

    ``previous`` holds the stored version, and is null for a new declaration. The batch's ids are
    looked up in the table's buckets, so ``incoming`` is read several times and should be cached.
    """
    existing = table.read(before=batch_id, among=incoming.select("id"))
    previous = existing.select("id", struct(*incoming.columns).alias("previous"))
    is_newer = expr("(sent_at, message_id) > (previous.sent_at, previous.message_id)")
    return incoming.join(previous, "id", "left").filter(
        isnull("previous.sent_at") | is_newer
    )


def merge_messages(
    table: KeyedTable, quarantine_dir: str, messages: DataFrame
) -> MergeCounts:
    """Apply one batch of raw feed messages to the Silver table, and quarantine the invalid ones."""
    spark = messages.sparkSession
    batch_id = table.next_batch()
    observation = Observation()
    rejected = get_rejected_messages(messages)
    quarantine = KeyedTable(spark, quarantine_dir, rejected.schema, ["message_id"])

    def upsert() -> None:
        latest = standardize(get_latest_valid_messages(messages), DECLARATIONS)
        metrics = count("*").alias("changed"), count("previous").alias("updated")
        with cached(latest.select(table.schema.names)) as incoming:
            table.write(
                batch_id,
                get_newer_versions(table, batch_id, incoming).observe(
                    observation, *metrics
                ),
            )

    _, n_rejected = run_concurrently(
        spark,
        upsert,
        lambda: quarantine.write(quarantine.next_batch(), rejected).count(),
    )
    counts = MergeCounts(
        observation.get["changed"] - observation.get["updated"],
        observation.get["updated"],
        n_rejected,
    )
    log.info("batch %d: %d inserted, %d updated, %d refused", batch_id, *counts)
    return counts


def current_declarations(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the lake's declarations table with all corrections merged in."""
    path = lake.path("silver", "current_declarations")
    return KeyedTable(spark, path, CURRENT_DECLARATIONS_SCHEMA, ["id"])


def upsert_declarations(table: KeyedTable, declarations: DataFrame, path: str) -> None:
    """Seed the table with typed declarations, or upsert them if the files at ``path`` changed.

    Rows amended by a feed message are left unchanged, and no row is ever deleted.
    """
    spark = table.spark
    null_metadata = {
        "message_id": lit(None).cast("bigint"),
        "sent_at": lit(None).cast("timestamp"),
    }
    incoming = declarations.withColumns(null_metadata)
    marker_path = f"{table.path}/_SOURCE_{files.fingerprint_path(spark, path)}"
    if not (table.seed(incoming) or files.exists(spark, marker_path)):
        row = struct(*incoming.columns)
        joined = incoming.join(
            table.read().select("id", row.alias("stored")), "id", "left"
        )
        needs_upsert = isnull("stored.message_id") & ~row.eqNullSafe(col("stored"))
        table.write(table.next_batch(), joined.filter(needs_upsert))
    files.write_text(spark, marker_path)


def silver_declarations_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge the feed into the stored Silver declarations, in batches by arrival time.

    The message with the latest ``sent_at`` is kept, regardless of arrival order. ``message_id``
    identifies that message, and is null for a declaration with no valid feed message.
    """
    lake = lake or Lake.scratch(spark)
    feed = read_table(spark, data_dir, "declaration_feed")
    table = current_declarations(spark, lake)
    declarations = read_typed(spark, data_dir, DECLARATIONS)
    upsert_declarations(table, declarations, table_path(data_dir, DECLARATIONS.name))
    arrival_period = time_slice(feed, col("received_at"), batches)
    for period in range(batches):
        merge_messages(
            table,
            lake.path("quarantine", "upsert"),
            feed.filter(arrival_period == period),
        )
    return table.read().drop("sent_at")


def apply_silver_corrections(feed: DataFrame, lake: Lake) -> DataFrame:
    """Merge feed messages into the lake's Silver declarations as a single batch."""
    spark = feed.sparkSession
    table = current_declarations(spark, lake)
    declarations = read_silver(spark, lake, DECLARATIONS)
    upsert_declarations(table, declarations, lake.path("silver", DECLARATIONS.name))
    merge_messages(table, lake.path("quarantine", "upsert"), feed)
    return table.read().drop("sent_at")


def rebase_corrections(spark: SparkSession, lake: Lake) -> None:
    """Reapply any previously merged corrections on top of the lake's current Silver data.

    Unlike ``upsert_declarations``, this drops unamended rows that are no longer in Silver.
    """
    table = current_declarations(spark, lake)
    if table.next_batch():
        amended = table.read().filter(isnotnull("message_id"))
        unamended = read_silver(spark, lake, DECLARATIONS).join(
            amended, "id", "left_anti"
        )
        table.replace(amended.unionByName(unamended, allowMissingColumns=True))


def merge_prices(table: KeyedTable, prices: DataFrame) -> None:
    """Merge one batch of typed prices into the table of current prices per listing."""
    scrape_date = col("date_scraping")
    listings = filter_market_prices(prices, "url", "date_scraping").withColumns(
        {"first_seen": scrape_date, "last_seen": scrape_date, "prix_min": col("prix")}
    )
    batch_id = table.next_batch()
    with cached(_aggregate_listings(listings)) as incoming:
        existing = table.read(before=batch_id, among=incoming.select("url"))
        table.write(batch_id, _aggregate_listings(incoming.unionByName(existing)))


def current_prices_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge scrape batches into one row per listing: latest price, minimum price and date range."""
    lake = lake or Lake.scratch(spark)
    table = KeyedTable(
        spark, lake.path("silver", "current_prices"), CURRENT_PRICES_SCHEMA, ["url"]
    )
    prices = read_prices(spark, data_dir)
    scrape_period = time_slice(prices, col("date_scraping"), batches)
    for period in range(batches):
        merge_prices(table, prices.filter(scrape_period == period))
    return table.read()


def _aggregate_listings(listings: DataFrame) -> DataFrame:
    """Aggregate to one row per listing, preferring the latest date, then lowest price and title."""
    age = (-unix_date("last_seen")).alias("age")
    sort_key = struct(age, "prix", isnull("modele").alias("untitled"), "modele")
    return listings.groupBy("url").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min(sort_key)["prix"].alias("prix"),
        F.min(sort_key)["modele"].alias("modele"),
        F.min("prix_min").alias("prix_min"),
    )
