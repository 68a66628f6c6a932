"""Registry of jobs that can be run by name, grouped as in the README and the CLI help."""

from quayside.models import (
    anomalies,
    classification,
    effects,
    forecast,
    pairs,
    revaluation,
    segments,
    unlisted,
)
from quayside.plans import platform, publishing, staging
from quayside.plans.bronze import ingest, refresh
from quayside.plans.collection import export, onboarding, pages, scrape
from quayside.plans.gold import (
    backtests,
    exposure,
    lines,
    marts,
    restatement,
    tariffs,
    valuation,
)
from quayside.plans.market import levels, matching, movements, products
from quayside.plans.quality import assertions, invoices, price_files, profiles
from quayside.plans.silver import amendments, merge, monthly, rebuild, sync
from quayside.plans.trade import audits, corrections, peers, precedents, volumes
from quayside.streaming import declarations, monitoring, prices

GROUPS = {
    "Platform": (platform.scheduled_platform_run, publishing.lake_catalog_publish),
    "Collection": (
        scrape.scrape_price_rows,
        scrape.scrape_run_report,
        pages.crawl_page_outcomes,
        pages.product_card_extract,
        pages.price_text_parse,
        scrape.crawl_markup_health,
        export.price_csv_export,
        onboarding.shop_onboarding_run,
    ),
    "Bronze": (
        ingest.ingest_sources,
        ingest.bronze_prices,
        refresh.declarations_full_refresh,
    ),
    "Silver": (
        rebuild.bronze_to_silver_run,
        rebuild.silver_declarations,
        rebuild.silver_prices,
        merge.silver_declarations_upsert,
        merge.current_prices_merge,
        sync.sync_declarations,
        monthly.silver_monthly_table,
        amendments.declaration_correction_log,
        amendments.declaration_history,
    ),
    "Quality": (
        profiles.declarations_quality_report,
        profiles.prices_quality_report,
        profiles.duplicate_declaration_groups,
        profiles.silver_typing_losses,
        assertions.assert_positive_declared_value,
        assertions.source_schema_tests,
        assertions.feed_constraint_violations,
        assertions.currency_coherence,
        price_files.price_file_audit,
        invoices.invoice_reconciliation,
    ),
    "Market": (
        staging.stg_market_prices,
        matching.product_matching,
        matching.match_threshold_backtest,
        levels.reference_prices,
        levels.listing_price_outliers,
        levels.clipped_reference_prices,
        levels.category_price_index,
        movements.price_history_intervals,
        movements.price_snapshot_changes,
        movements.approx_distinct_listings,
        products.brand_spellings,
        products.similar_products,
        products.product_clusters,
    ),
    "Gold": (
        marts.silver_to_gold_run,
        restatement.gold_restatement_run,
        marts.fct_declarations_valuation,
        marts.mart_risk_by_hs_code,
        marts.mart_daily_kpis,
        lines.goods_line_valuation,
        tariffs.misclassified_goods,
        tariffs.tariff_category_evidence,
        tariffs.unit_weight_evidence,
        valuation.declarations_in_mad,
        backtests.point_in_time_valuation,
        backtests.valuation_threshold_backtest,
        backtests.market_reference_coverage,
        exposure.undervaluation_gap,
        exposure.stale_rate_exposure,
    ),
    "Trade": (
        corrections.assessment_cube,
        corrections.reclassification_flows,
        corrections.top_revaluations,
        volumes.monthly_trade_growth,
        volumes.daily_volume_anomalies,
        volumes.origin_mix_shift,
        volumes.approx_heavy_lanes,
        peers.unit_value_outliers,
        peers.approx_unit_value_quantiles,
        peers.trailing_unit_value_benchmark,
        precedents.valuation_precedents,
        audits.near_duplicate_declarations,
        audits.audit_sample,
        audits.first_digit_screening,
    ),
    "Streaming": (
        declarations.stream_silver_declarations,
        declarations.stream_daily_totals,
        declarations.stream_valuation_alerts,
        monitoring.stream_feed_health,
        monitoring.stream_amendment_sessions,
        prices.stream_price_files,
        prices.stream_price_alerts,
    ),
    "Models": (
        revaluation.revaluation_risk_model,
        revaluation.revaluation_risk_scores,
        revaluation.assessed_value_model,
        revaluation.inspection_queue,
        revaluation.risk_model_calibration,
        classification.tariff_code_suggestions,
        classification.listing_category_model,
        pairs.match_score_model,
        unlisted.unlisted_price_model,
        effects.origin_price_effects,
        segments.lane_risk_segments,
        forecast.daily_volume_forecast,
        anomalies.declaration_anomaly_scores,
    ),
}

JOBS = {job.__name__: job for group in GROUPS.values() for job in group}
