"""Tests for model accuracy on holdout data and for the absence of target leakage."""

import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest

from quayside.jobs import JOBS
from quayside.models import effects, revaluation
from quayside.models.anomalies import declaration_anomaly_scores
from quayside.models.effects import origin_price_effects
from quayside.models.forecast import FIRST_DAY, daily_volume_forecast
from quayside.models.linear import CUTOFF
from quayside.models.segments import lane_risk_segments
from quayside.models.words import rank_labels
from quayside.plans.gold.valuation import declarations_in_mad
from quayside.session import run_concurrently
from quayside.sources.tables import SCHEMAS, from_records
from tests.compare import assert_same_rows
from tests.samples import make_declaration, make_rate, read_rows, make_tariff


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture
def altered(tables, medium_dir):
    """Return a function that copies the medium dataset, updating matching rows in one table."""

    def copy_with_overrides(table: str, predicate, **overrides) -> str:
        rows_by_table = {name: read_rows(medium_dir, name) for name in SCHEMAS}
        rows_by_table[table] = [
            row | overrides if predicate(row) else row for row in rows_by_table[table]
        ]
        return tables(**rows_by_table)

    return copy_with_overrides


def run_job_on_dirs(spark, job_name: str, *data_dirs: str) -> list:
    return run_concurrently(
        spark, *(partial(JOBS[job_name], spark, data_dir) for data_dir in data_dirs)
    )


def is_recent(row: dict) -> bool:
    return row["date_depot"].strip() >= CUTOFF.isoformat()


def test_revaluation_risk_model_ranks_well_and_reproduces_scores_after_reload(
    spark, medium_dir, altered, lake
):
    reassessed_dir = altered(
        "declarations", is_recent, valeur=1.0, poids=1.0, code_ngp="0"
    )
    scored_df, _ = run_concurrently(
        spark,
        lambda: revaluation.revaluation_risk_model(spark, medium_dir),
        lambda: revaluation.revaluation_risk_model(spark, reassessed_dir, lake=lake),
    )
    holdout_pdf = scored_df.toPandas()
    assert holdout_pdf["risk"].between(0, 1).all()
    assert roc_auc(holdout_pdf["raised"], holdout_pdf["risk"]) >= 0.72
    assert holdout_pdf["risk"].mean() == pytest.approx(
        holdout_pdf["raised"].mean(), abs=0.04
    )

    rescored_df = revaluation.revaluation_risk_scores(spark, reassessed_dir, lake=lake)
    assert_same_rows(
        rescored_df.join(scored_df, "id", "left_semi"),
        scored_df.drop("raised"),
        tolerance=1e-7,
    )


def test_calibration_detects_concept_drift(spark, altered):
    drifted_dir = altered(
        "declarations", lambda row: "2026-12" in row["date_depot"], valeur=0.01
    )
    bands_pdf = revaluation.risk_model_calibration(spark, drifted_dir).toPandas()
    outliers_pdf = bands_pdf[bands_pdf["z_score"].abs() > 5]
    assert set(outliers_pdf["filing_month"]) == {datetime.date(2026, 12, 1)}


def test_assessed_value_model_beats_declared_value_baseline(spark, medium_dir, altered):
    reassessed_dir = altered(
        "declarations", is_recent, valeur=1.0, poids=1.0, code_ngp="0"
    )
    scored_df, rescored_df = run_job_on_dirs(
        spark, "assessed_value_model", medium_dir, reassessed_dir
    )
    declarations_pdf = pd.DataFrame(read_rows(medium_dir, "declarations"))
    holdout_pdf = scored_df.drop("valeur").toPandas().merge(declarations_pdf)

    def compute_loss(column: str) -> float:
        return (
            (np.log(holdout_pdf[column] / holdout_pdf["valeur"]) ** 2)
            .clip(upper=1)
            .mean()
        )

    assert compute_loss("predicted_valeur") <= 0.8 * compute_loss("valeur_initiale")
    rescored_df = rescored_df.join(scored_df, "id", "left_semi")
    assert_same_rows(
        rescored_df.drop("valeur"), scored_df.drop("valeur"), tolerance=1e-7
    )


def test_inspection_queue_captures_more_uplift_than_ranking_by_value(spark, medium_dir):
    queue_pdf = revaluation.inspection_queue(spark, medium_dir, per_day=3).toPandas()
    dates_pdf = pd.DataFrame(read_rows(medium_dir, "declarations"))[
        ["id", "date_depot"]
    ]
    declarations_pdf = (
        declarations_in_mad(spark, medium_dir).dropna().toPandas().merge(dates_pdf)
    )
    holdout_pdf = declarations_pdf[
        declarations_pdf["date_depot"].str.strip() >= CUTOFF.isoformat()
    ]
    uplift = (holdout_pdf["assessed_mad"] - holdout_pdf["declared_mad"]).clip(
        0, 2 * holdout_pdf["declared_mad"]
    )
    value_rank = holdout_pdf.groupby(holdout_pdf["date_depot"].str.strip())[
        "declared_mad"
    ].rank(method="first", ascending=False)
    assert queue_pdf.groupby("date_depot").size().max() == 3
    assert (
        uplift[holdout_pdf["id"].isin(queue_pdf["id"])].sum()
        > 1.2 * uplift[value_rank <= 3].sum()
    )


def test_tariff_code_suggestions_meet_top_3_accuracy_threshold(
    spark, medium_dir, altered
):
    scored_df = JOBS["tariff_code_suggestions"](spark, medium_dir)
    lines_pdf = scored_df.toPandas()
    suggestions_pdf = lines_pdf[["code_1", "code_2", "code_3"]]
    assert (suggestions_pdf.nunique(axis=1) == 3).all()
    assert suggestions_pdf.eq(lines_pdf["code_ngp"], axis=0).any(axis=1).mean() >= 0.7

    relabelled_dir = altered(
        "declarations", is_recent, code_ngp=lines_pdf["code_ngp"][0]
    )
    rescored_df = JOBS["tariff_code_suggestions"](spark, relabelled_dir).join(
        scored_df, "line_id", "left_semi"
    )
    assert_same_rows(rescored_df.drop("code_ngp"), scored_df.drop("code_ngp"))


def test_category_model_classifies_new_listings(spark, medium_dir, altered):
    scored_df = JOBS["listing_category_model"](spark, medium_dir)
    listings_pdf = scored_df.toPandas()
    assert (
        listings_pdf["categorie"] == listings_pdf["predicted_categorie"]
    ).mean() >= 0.85

    new_urls = set(listings_pdf["url"])
    known_categories = set(listings_pdf["categorie"])
    relabelled_dir = altered(
        "web_prices",
        lambda row: row["url"] in new_urls and row["categorie"] in known_categories,
        categorie=min(known_categories),
    )
    rescored_df = JOBS["listing_category_model"](spark, relabelled_dir)
    assert_same_rows(rescored_df.drop("categorie"), scored_df.drop("categorie"))


def test_match_scores_rank_well_and_are_calibrated(spark, medium_dir, altered):
    relabelled_dir = altered(
        "match_reviews", lambda row: row["reviewed_on"] >= CUTOFF, same_product=True
    )
    scored_df, rescored_df = run_job_on_dirs(
        spark, "match_score_model", medium_dir, relabelled_dir
    )
    labelled_pdf = scored_df.dropna().toPandas()
    assert roc_auc(labelled_pdf["same_product"], labelled_pdf["match_score"]) >= 0.88
    assert (
        (labelled_pdf["match_score"] - labelled_pdf["same_product"]) ** 2
    ).mean() <= 0.12
    assert_same_rows(
        rescored_df.drop("same_product"), scored_df.drop("same_product"), tolerance=1e-7
    )


def test_lanes_are_assigned_to_nearest_centroid(spark, medium_dir):
    lanes_pdf = lane_risk_segments(spark, medium_dir).toPandas()
    shares_pdf = lanes_pdf.filter(like="share_")
    centroids_pdf = shares_pdf.groupby(lanes_pdf["segment"]).mean()
    squared_distances = (
        (shares_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids_pdf.index.tolist() == [1, 2, 3, 4, 5]
    assert centroids_pdf["share_raised"].is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == lanes_pdf["segment"]).mean() >= 0.98
    assert squared_distances.min(axis=1).mean() <= 0.55 * shares_pdf.var(ddof=0).sum()


def test_forecast_is_comparable_to_family_weekday_mean_baseline(
    spark, medium_dir, altered
):
    scored_df = daily_volume_forecast(spark, medium_dir)
    history_start = FIRST_DAY - datetime.timedelta(days=56)
    history_pdf = daily_volume_forecast(
        spark, medium_dir, first_day=history_start, days=56
    ).toPandas()
    holdout_pdf = scored_df.toPandas()
    for period_pdf in (history_pdf, holdout_pdf):
        period_pdf["weekday"] = period_pdf["filing_day"].map(datetime.date.weekday)
    keys = ["famille", "weekday"]
    holdout_pdf = holdout_pdf.join(
        history_pdf.groupby(keys)["n_actual"].mean().rename("usual"), on=keys
    )
    errors = (
        holdout_pdf[["forecast", "usual"]]
        .sub(holdout_pdf["n_actual"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast"] <= 1.05 * errors["usual"]

    masked_dir = altered(
        "declarations", lambda row: row["date_depot"] >= str(FIRST_DAY), code_ngp=""
    )
    rescored_df = daily_volume_forecast(spark, masked_dir)
    assert_same_rows(rescored_df.drop("n_actual"), scored_df.drop("n_actual"))


def test_forecast_captures_weekly_seasonality_per_family(spark, tables):
    rng = np.random.default_rng(1)
    days = [FIRST_DAY + datetime.timedelta(days=n) for n in range(-56, 28)]
    means = {
        "office": [60 if day.weekday() < 5 else 3 for day in days],
        "flat": [40] * len(days),
    }
    counts = {family: rng.poisson(mean) for family, mean in means.items()}
    declarations = [
        make_declaration(0, code_ngp=family, date_depot=str(day))
        for family in counts
        for day in np.repeat(days, counts[family])
    ]
    data_dir = tables(
        declarations=declarations,
        tariff_codes=[make_tariff(name, famille=name) for name in means],
    )
    scored_pdf = daily_volume_forecast(spark, data_dir).toPandas()
    counts_by_week = np.array(list(counts.values())).reshape(2, 12, 7)
    baseline_error = np.abs(
        counts_by_week[:, 8:] - counts_by_week[:, :8].mean(axis=1, keepdims=True)
    ).sum()
    assert (
        scored_pdf["forecast"] - scored_pdf["n_actual"]
    ).abs().sum() <= 1.15 * baseline_error


def test_inspection_queue_includes_unassessed_declarations(spark, tables):
    history = [
        make_declaration(n, date_depot="2025-06-02", valeur=100.0 + n % 2)
        for n in range(20)
    ]
    unassessed = make_declaration(99, date_depot=str(CUTOFF), valeur=None)
    data_dir = tables(declarations=[*history, unassessed], fx_rates=[make_rate()])
    assert_same_rows(
        revaluation.inspection_queue(spark, data_dir).select("id"), [(99,)]
    )


def test_word_shared_by_many_labels_contributes_to_ranking(spark):
    examples = [(f"m{n}", ["spread"]) for n in range(60)] + [("popular", ["other"])] * 9
    examples = from_records(spark, examples, "label string, words array<string>")
    texts_df = from_records(spark, [(1, ["spread"])], "key int, words array<string>")
    ranked_df = rank_labels(
        examples, texts_df, examples.select("label").distinct(), "key", 1
    )
    assert_same_rows(ranked_df, [(1, ["m0"])])


@pytest.mark.parametrize("dense_origins", [2000, 0], ids=["few", "as_if_many"])
def test_origin_effects_are_recovered_regardless_of_product_mix(
    spark, tables, monkeypatch, dense_origins
):
    monkeypatch.setattr(effects, "DENSE_ORIGINS", dense_origins)
    true_effects = {"A": 2.0, "B": 0.5, "C": 1.0, "D": 3.0, "E": 1 / 3, "Alone": 1.0}
    origins_by_code = {"1": "AAB", "20": "BC", "300": "CAB", "4": "DE", "50": ["Alone"]}
    shipments = [
        (code, origin)
        for code, origins in origins_by_code.items()
        for origin in origins
    ]
    declarations = [
        make_declaration(
            n,
            code_ngp=code,
            pays=origin,
            valeur_initiale=60 * int(code) * true_effects[origin],
        )
        for n, (code, origin) in enumerate(shipments)
    ]
    data_dir = tables(
        declarations=[
            *declarations,
            make_declaration(-1, code_ngp="1", pays="Unlisted"),
        ],
        tariff_codes=[make_tariff(code) for code in origins_by_code],
        country_currencies=[
            {"pays": origin, "devise": "EUR"} for origin in [*true_effects, "Silent"]
        ],
        fx_rates=[make_rate()],
    )
    assert_same_rows(
        origin_price_effects(spark, data_dir).drop("n_declarations"),
        true_effects.items(),
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tables):
    inliers = [
        make_declaration(n, valeur_initiale=90.0 + n % 20, poids=9.0 + n % 3)
        for n in range(999)
    ]
    anomalies = {
        "unit_value": make_declaration(-1, valeur_initiale=100_000.0),
        "weight": make_declaration(-2, valeur_initiale=100_000.0, poids=10_000.0),
        "code": make_declaration(-3, code_ngp="99999999"),
        "origin": make_declaration(-4, pays="Elsewhere"),
        "currency": make_declaration(-5, devise="XXX"),
    }
    data_dir = tables(
        declarations=[*inliers, *anomalies.values()], fx_rates=[make_rate()]
    )
    scores_pdf = declaration_anomaly_scores(spark, data_dir).toPandas()
    assert len(scores_pdf) == 1004 and np.isfinite(scores_pdf["anomaly_score"]).all()
    top_pdf = scores_pdf.nlargest(5, "anomaly_score")
    assert dict(zip(top_pdf["main_reason"], top_pdf["id"])) == {
        reason: row["id"] for reason, row in anomalies.items()
    }
