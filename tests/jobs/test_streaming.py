"""Tests for streaming jobs with late data, duplicate delivery and restarts."""

import datetime
import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from quayside.errors import SourceError
from quayside.plans.gold.valuation import Market
from quayside.sources import scratch
from quayside.streaming import declarations, monitoring, prices
from quayside.streaming.runner import watch_folder
from tests.compare import assert_same_rows
from tests.faults import inject_failure
from tests.samples import (
    CSV_HEADER,
    at,
    make_csv_record,
    make_message,
    make_price,
    make_price_file,
    make_rate,
    make_tariff,
    write_rows,
)

# Number of batch writes after which each job is partway through its second micro-batch.
WRITES_BEFORE_CRASH = {
    "stream_silver_declarations": 3,
    "stream_daily_totals": 4,
    "stream_feed_health": 2,
    "stream_amendment_sessions": 2,
    "stream_price_files": 3,
    "stream_price_alerts": 3,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new file and returns a stream over its directory."""
    file_counter = itertools.count()

    def append_to_stream(*rows: dict):
        table = "declaration_feed" if "message_id" in rows[0] else "web_prices"
        write_rows(tmp_path / ".landing", table, list(rows))
        (tmp_path / ".landing").rename(tmp_path / f"{next(file_counter)}.parquet")
        return watch_folder(spark, str(tmp_path), table)

    return append_to_stream


def test_rerun_ingests_new_files_regardless_of_modification_time(spark, tmp_path, lake):
    landing_dir = tmp_path / "price_files.parquet"
    landing_dir.mkdir()
    for run, titles in enumerate((["first"], ["first", "second"])):
        path = landing_dir / f"{run}.parquet"
        price_files = [
            make_price_file(run + n, CSV_HEADER, make_csv_record(title))
            for n, title in enumerate(titles)
        ]
        write_rows(path, "price_files", price_files)
        os.utime(path, (0, time.time() - run * 365 * 86_400))
        silver_df = prices.stream_price_files(spark, str(tmp_path), lake=lake)
    assert_same_rows(silver_df.select("modele"), [("first",), ("second",)])


def test_single_file_source_must_be_append_only(spark, tmp_path, lake):
    amounts = [
        "1.00499999999999999999",
        " +1005e-3",
        "1e-999999999",
        "1e999999999",
        "5D",
    ]
    price_files = [
        make_price_file(n, CSV_HEADER, make_csv_record("X", amount))
        for n, amount in enumerate(amounts)
    ]
    for rows in (price_files[:1], price_files):
        write_rows(tmp_path / "price_files.parquet", "price_files", rows)
        silver_df = prices.stream_price_files(
            spark, str(tmp_path), lake=lake, batches=1
        )
    expected = [Decimal("1.00"), Decimal("1.01"), Decimal("0.00"), None, None]
    assert_same_rows(silver_df.select("prix"), zip(expected))

    write_rows(tmp_path / "price_files.parquet", "price_files", price_files[1:])
    with pytest.raises(SourceError, match="lost rows"):
        prices.stream_price_files(spark, str(tmp_path), lake=lake)


def test_micro_batches_do_not_create_scratch_directories(deliver, lake):
    with inject_failure(scratch, "scratch_folder", after_calls=1):
        declarations.run_daily_totals_stream(deliver(make_message(1, 1, 0)), lake)
        monitoring.run_amendment_sessions_stream(deliver(make_message(2, 1, 0)), lake)


def test_running_stream_updates_table_until_stopped(spark, deliver, lake):
    stream_df = deliver(make_message(1, 1, 0))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            declarations.follow_silver, stream_df, lake, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(make_message(2, 1, 1))
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result().select("message_id"), [(1,), (2,)])


def test_messages_are_written_exactly_once_to_silver_or_quarantine(
    spark, deliver, lake
):
    valid_message = make_message(1, 1, 0)
    invalid_message = make_message(2, 1, 0, devise=None)
    declarations.follow_silver(
        deliver(valid_message, invalid_message, invalid_message), lake
    )
    silver_df = declarations.follow_silver(
        deliver(valid_message, invalid_message, make_message(3, 1, -999_999)), lake
    )
    quarantine_df = spark.read.parquet(lake.path("quarantine", "declaration_messages"))
    assert_same_rows(silver_df.select("message_id"), [(1,), (3,)])
    assert_same_rows(
        quarantine_df.select("message_id", "broken_rules"), [(2, ["not_null:devise"])]
    )


def test_daily_totals_apply_corrections_and_ignore_stale_updates(deliver, lake):
    initial_df = deliver(make_message(1, 1, 5), make_message(2, 2, 5, devise="usd"))
    declarations.run_daily_totals_stream(initial_df, lake)
    correction = make_message(3, 1, 6, date_depot="soon", valeur=150.0)
    stale_update = make_message(4, 2, 4, valeur=1.0)
    assert_same_rows(
        declarations.run_daily_totals_stream(deliver(correction, stale_update), lake),
        [
            (None, "EUR", 1, Decimal("100.00"), Decimal("150.00"), 1),
            (
                datetime.date(2026, 3, 2),
                "USD",
                1,
                Decimal("100.00"),
                Decimal("100.00"),
                0,
            ),
        ],
    )


def test_redelivered_message_does_not_duplicate_alert(spark, tables, deliver, lake):
    data_dir = tables(
        web_prices=[make_price()], tariff_codes=[make_tariff()], fx_rates=[make_rate()]
    )
    market = Market.read(spark, data_dir)
    undervalued_message = make_message(1, 1, 0, valeur_initiale=50.0, pays=None)
    declarations.run_valuation_alerts_stream(deliver(undervalued_message), market, lake)
    stream_df = deliver(
        undervalued_message,
        make_message(2, 1, 1),
        make_message(3, 2, 1, valeur_initiale=200.0),
    )
    assert_same_rows(
        declarations.run_valuation_alerts_stream(stream_df, market, lake),
        [(1, 1, 100.0, 0.5, "MINORE"), (3, 2, 100.0, 2.0, "MAJORE")],
    )


def test_feed_health_deduplicates_messages_and_keeps_late_data(spark, deliver, lake):
    recent_message = make_message(1, 1, 0)
    late_message = make_message(2, 1, -525_600, received=1)
    monitoring.run_feed_health_stream(deliver(recent_message), lake)
    health_df = monitoring.run_feed_health_stream(
        deliver(recent_message, late_message), lake
    )
    assert_same_rows(health_df.drop("window_start"), [(2, 1, 0, 0), (1, 1, 0, 1)] * 4)


def test_late_message_merges_adjacent_sessions(deliver, lake):
    initial_df = deliver(
        make_message(1, 1, 0),
        make_message(2, 1, 60),
        make_message(3, 1, 90.001),
        make_message(4, 2, 30),
    )
    assert monitoring.run_amendment_sessions_stream(initial_df, lake).count() == 4
    assert_same_rows(
        monitoring.run_amendment_sessions_stream(
            deliver(make_message(5, 1, 30, received=9999)), lake
        ),
        [(1, at(0), at(60), 3), (1, at(90.001), at(90.001), 1), (2, at(30), at(30), 1)],
    )


def test_late_price_retracts_alert(deliver, lake):
    price_jump_df = deliver(
        make_price(prix=100.0), make_price(prix=120.0, date_scraping="2026-03-16")
    )
    assert prices.run_price_alerts_stream(price_jump_df, lake).count() == 1
    late_price_df = deliver(make_price(prix=110.0, date_scraping="2026-03-09"))
    assert prices.run_price_alerts_stream(late_price_df, lake).isEmpty()
