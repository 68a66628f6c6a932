"""End-to-end pipeline from crawled pages and raw declarations to Gold, for scheduled runs.

Each stage depends on earlier stages only through their persisted output, and writes a summary as a
checkpoint on completion. Rerunning with the same ``run_id`` resumes at the first stage without one.
"""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quayside.datasets import (
    DECLARATIONS,
    PRICE_TYPE,
    SHOP_NAME,
    SHOP_URL,
    WEB_PRICES,
    Shop,
)
from quayside.lake import Lake
from quayside.operators.groups import union_all
from quayside.plans.bronze.ingest import load_declarations, load_prices, load_to_bronze
from quayside.plans.collection.export import export_path
from quayside.plans.collection.scrape import collect_prices, read_offers, summarize_runs
from quayside.plans.gold.lines import price_by_best_match, value_lines
from quayside.plans.gold.marts import build_gold, prepare_silver_queries
from quayside.plans.market.matching import MATCHES_TABLE, MIN_SCORE, publish_matches
from quayside.plans.silver.merge import apply_silver_corrections
from quayside.plans.silver.rebuild import bronze_to_silver_run, read_silver
from quayside.plans.staging import stage_declarations
from quayside.session import run_concurrently
from quayside.sources import files
from quayside.sources.catalog import replace_table
from quayside.sources.csv_files import read_csv_texts
from quayside.sources.parquet import CopyReport, overwrite_parquet
from quayside.sources.scratch import materialize
from quayside.sources.tables import from_records, read_table

log = logging.getLogger(__name__)

STAGES = ("collect", "bronze", "silver", "corrections", "matching", "gold")
MATCHED_LINES_TABLE = "fct_matched_lines"
RUN_SUMMARY_SCHEMA = "dataset string, n_rows bigint"


@dataclass(frozen=True)
class _PipelineStages:
    """The stages of a pipeline run. Each returns its output dataset names and row counts."""

    spark: SparkSession
    data_dir: str
    lake: Lake
    shop: Shop
    declarations_source: str | None

    def collect(self) -> DataFrame:
        pages = self._input("listing_pages")
        lake = self.lake
        offers = materialize(read_offers(pages, self.shop.url))
        report = summarize_runs(pages, offers, self._input("price_categories"))
        counts = run_concurrently(
            self.spark,
            lambda: collect_prices(offers, lake, shop=self.shop).count(),
            lambda: overwrite_parquet(
                report, lake.path("reports", "crawl_runs")
            ).count(),
        )
        summary_rows = zip((WEB_PRICES.name, "crawl_runs"), counts)
        return from_records(self.spark, summary_rows, RUN_SUMMARY_SCHEMA)

    def bronze(self) -> DataFrame:
        def ingest_declarations() -> CopyReport:
            if self.declarations_source:
                return load_declarations(
                    self.spark, self.declarations_source, self.lake
                )
            declarations = self._input(DECLARATIONS.name)
            return load_to_bronze(
                declarations, declarations.count(), self.lake, DECLARATIONS.name
            )

        landing_files = read_csv_texts(
            self.spark, export_path(self.lake.path("landing"))
        )
        copy_reports = run_concurrently(
            self.spark,
            ingest_declarations,
            lambda: load_prices(landing_files, self.lake),
        )
        summary_rows = [(report.dataset, report.copy_rows) for report in copy_reports]
        return from_records(self.spark, summary_rows, RUN_SUMMARY_SCHEMA)

    def silver(self) -> DataFrame:
        summary = bronze_to_silver_run(
            self.spark, lake=self.lake, shop_url=self.shop.url
        )
        return summary.select("dataset", "silver_rows")

    def corrections(self) -> DataFrame:
        merged_df = apply_silver_corrections(self._input("declaration_feed"), self.lake)
        return merged_df.agg(lit(DECLARATIONS.name), count("*"))

    def matching(self) -> DataFrame:
        prices = read_silver(self.spark, self.lake, WEB_PRICES)
        matches = publish_matches(self._input("declared_goods"), prices, self.lake)
        return matches.agg(lit(MATCHES_TABLE), count("*"))

    def gold(self) -> DataFrame:
        spark, lake = self.spark, self.lake
        goods, tariffs, rates = map(
            self._input, ("declared_goods", "tariff_codes", "fx_rates")
        )
        declarations_query, prices_query = prepare_silver_queries(spark, lake)
        gold_summary = build_gold(
            declarations_query, prices_query, tariffs, rates, lake
        )
        priced_lines = price_by_best_match(goods, spark.sql(prices_query), MIN_SCORE)
        lines = value_lines(
            priced_lines, stage_declarations(spark.sql(declarations_query)), rates
        )
        lines = replace_table(lines, lake, "gold", MATCHED_LINES_TABLE)
        lines_summary = lines.agg(lit(MATCHED_LINES_TABLE), count("*"))
        return gold_summary.select("model_name", "n_rows").union(lines_summary)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def scheduled_platform_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_id: str | None = None,
    declarations_source: str | None = None,
    with_corrections: bool = False,
    shop_url: str = SHOP_URL,
    shop_name: str = SHOP_NAME,
    price_type: str = PRICE_TYPE,
) -> DataFrame:
    """Run all stages not yet completed for this run and return a summary of each stage's outputs.

    ``run_id`` defaults to today's UTC date, so a same-day retry resumes and the next day starts a
    new run. ``status`` is BUILT, or KEPT for a stage completed by a previous attempt.

    ``declarations_source`` (a SQLite file, a directory of them or a JDBC URL) overrides the
    declarations in ``data_dir``. ``with_corrections`` merges that directory's corrections feed
    before Gold is built.
    """
    lake = lake or Lake.scratch(spark)
    run_id = run_id or datetime.datetime.now(datetime.UTC).date().isoformat()
    shop = Shop(shop_url, shop_name, price_type)
    stages = _PipelineStages(spark, data_dir, lake, shop, declarations_source)
    summaries = []
    enabled_stages = [
        stage for stage in STAGES if with_corrections or stage != "corrections"
    ]
    for step, stage in enumerate(enabled_stages, start=1):
        path = lake.path("runs", run_id, stage)
        status = "KEPT" if files.exists(spark, f"{path}/_SUCCESS") else "BUILT"
        if status == "BUILT":
            overwrite_parquet(getattr(stages, stage)().toDF("dataset", "n_rows"), path)
        log.info("run %s, stage %s: %s", run_id, stage, status)
        metadata_cols = {"step": lit(step), "stage": lit(stage), "status": lit(status)}
        summaries.append(
            spark.read.schema(RUN_SUMMARY_SCHEMA)
            .parquet(path)
            .withColumns(metadata_cols)
        )
    return union_all(summaries).select("step", "stage", "dataset", "n_rows", "status")
