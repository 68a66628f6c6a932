"""Tests for sampling, sketch-based and iterative jobs against exact results from pandas."""

import datetime
import math
import random

import numpy as np
import pytest

from quayside.plans.market.levels import clipped_reference_prices
from quayside.plans.market.movements import approx_distinct_listings
from quayside.plans.staging import filter_market_prices, read_declarations, read_prices
from quayside.plans.trade import audits
from quayside.plans.trade.peers import BAND_QUANTILES, approx_unit_value_quantiles
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.samples import make_declaration


@pytest.fixture(scope="module")
def filed(spark, medium_dir):
    return read_declarations(spark, medium_dir)


def test_approx_quantile_rank_error_is_within_half_percent(spark, awkward_dir):
    valid = (
        read_declarations(spark, awkward_dir)
        .where("valeur > 0 AND poids > 0")
        .toPandas()
    )
    value_per_kg = valid["valeur"].astype(float) / valid["poids"].astype(float)
    groups = {
        key: sorted(group)
        for key, group in value_per_kg.groupby([valid.code_ngp, valid.devise])
    }
    bands = approx_unit_value_quantiles(spark, awkward_dir).collect()
    assert len(bands) == len(groups)
    for row in bands:
        values = groups[row.code_ngp, row.devise]
        n = row.n_declarations
        assert n == len(values)
        for name, q in BAND_QUANTILES.items():
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approx_distinct_listings_are_within_two_percent(spark, awkward_dir):
    listings = (
        read_prices(spark, awkward_dir)
        .select("categorie", "date_scraping", "url")
        .dropna()
    )
    by_category = dict(iter(listings.toPandas().groupby("categorie")))
    estimates = approx_distinct_listings(spark, awkward_dir).collect()
    assert len(estimates) == listings.drop("url").distinct().count()
    for category, day, n_rows, estimate in estimates:
        group = by_category[category]
        urls = group["url"][
            group["date_scraping"].between(day - datetime.timedelta(days=27), day)
        ]
        assert n_rows == len(urls)
        assert estimate == pytest.approx(urls.nunique(), rel=0.02)


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, medium_dir, filed):
    sample = audits.audit_sample(spark, medium_dir, size=30, seed=1)
    sample_pdf = sample.toPandas()
    population_pdf = filed.select("id", "pays").toPandas()
    strata = population_pdf.groupby("pays")["id"]
    assert (
        sample_pdf.groupby("pays")["id"].nunique().equals(strata.size().clip(upper=30))
    )
    assert sample_pdf["weight"].sum() == pytest.approx(len(population_pdf))

    pct_rank = (strata.rank() - 0.5) / strata.transform("size")
    assert pct_rank[
        population_pdf["id"].isin(sample_pdf["id"])
    ].mean() == pytest.approx(0.5, abs=0.03)
    assert to_sorted_tuples(
        audits.stratified_sample(filed.repartition(7), 30, seed=1)
    ) == to_sorted_tuples(sample)
    assert to_sorted_tuples(
        audits.stratified_sample(filed, 30, seed=2)
    ) != to_sorted_tuples(sample)


def test_near_duplicates_match_brute_force_comparison(spark, medium_dir, filed):
    valid = filed.where(
        "date_depot IS NOT NULL AND valeur_initiale > 0 AND poids_initial > 0"
    )
    pdf = valid.selectExpr(
        "id",
        *audits.SHIPMENT_KEYS,
        "unix_date(date_depot) day",
        "bigint(valeur_initiale * 100) cents",
    ).toPandas()
    pairs = pdf.merge(pdf, on=audits.SHIPMENT_KEYS).query(
        "id_y < id_x and abs(day_x - day_y) <= 3"
    )
    cents = pairs[["cents_x", "cents_y"]]
    near_duplicates = pairs[100 * cents.min(axis=1) >= 99 * cents.max(axis=1)]
    expected = near_duplicates.groupby("id_x")["id_y"].agg(["min", "count"])
    assert len(expected) > 50
    assert_same_rows(
        audits.near_duplicate_declarations(spark, medium_dir), expected.itertuples()
    )


def test_clipped_prices_match_numpy_sigma_clipping(spark, medium_dir):
    prices = filter_market_prices(
        read_prices(spark, medium_dir), "categorie", "date_scraping"
    )
    prices = prices.selectExpr(
        "categorie", "trunc(date_scraping, 'MM') month", "double(prix)"
    )
    expected = []
    for key, group in prices.toPandas().groupby(["categorie", "month"])["prix"]:
        inliers, n_passes = group.to_numpy(), 0
        while not (
            in_bounds := np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-7
        ).all():
            inliers = inliers[in_bounds]
            n_passes = n_passes + 1
        expected.append(
            (*key, len(group), len(inliers), n_passes, float(inliers.mean()))
        )
    actual = clipped_reference_prices(spark, medium_dir)
    assert_same_rows(actual.drop("prix_min", "prix_max"), expected)


def test_values_understated_below_threshold_violate_benfords_law(spark, tables):
    rng = random.Random(8)
    true_values = [10 ** rng.uniform(2, 5) for _ in range(2000)]
    understated = [
        9900.0 if 10_000 < value < 20_000 else value for value in true_values
    ]
    declarations = [
        make_declaration(n, pays="Honest", valeur_initiale=v)
        for n, v in enumerate(true_values)
    ]
    declarations += [
        make_declaration(-n, pays="Held", valeur_initiale=v)
        for n, v in enumerate(understated, 1)
    ]
    screened = audits.first_digit_screening(spark, tables(declarations=declarations))
    assert_same_rows(
        screened.where("suspect").select("pays", "excess_digit"), [("Held", 9)]
    )
