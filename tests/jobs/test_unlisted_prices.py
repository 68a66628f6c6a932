import numpy as np
import pytest

from quayside.functions.text import product_key
from quayside.models.linear import CUTOFF
from quayside.models.unlisted import unlisted_price_model
from quayside.plans.staging import filter_market_prices, read_prices
from quayside.session import run_concurrently
from tests.compare import assert_same_rows
from tests.samples import make_price, read_rows


def relative_loss(spark, data_dir: str, predictions_df) -> float:
    """Return the model's clipped log error relative to a historical category median baseline."""
    prices_df = filter_market_prices(
        read_prices(spark, data_dir), "categorie", "date_scraping"
    )
    keyed_df = prices_df.withColumn(
        "product_key", product_key(prices_df.marque, prices_df.modele)
    )
    prices_pdf = (
        keyed_df.dropna(subset="product_key").toPandas().astype({"prix": float})
    )
    history_pdf = prices_pdf[prices_pdf["date_scraping"] < CUTOFF]
    category_by_product = prices_pdf.groupby("product_key")["categorie"].agg(
        lambda categories: categories.mode().min()
    )
    baseline = category_by_product.map(
        history_pdf.groupby("categorie")["prix"].median()
    )
    predictions_pdf = predictions_df.toPandas().set_index("product_key")
    assert set(predictions_pdf.index) == set(prices_pdf["product_key"]) - set(
        history_pdf["product_key"]
    )

    def compute_loss(y_pred) -> float:
        return (
            np.log(y_pred[predictions_pdf.index] / predictions_pdf["prix_reference"])
            .abs()
            .clip(upper=1)
            .mean()
        )

    return compute_loss(predictions_pdf["predicted_prix"]) / compute_loss(
        baseline.fillna(history_pdf["prix"].median())
    )


def test_model_beats_category_median_without_target_leakage(spark, tables, medium_dir):
    def double_holdout_price(row: dict) -> dict:
        is_holdout = (row["date_scraping"] or "").strip() >= CUTOFF.isoformat()
        return (
            row | {"prix": 2 * row["prix"]}
            if is_holdout and 1 < (row["prix"] or 0) < 1e6
            else row
        )

    perturbed_dir = tables(
        web_prices=[
            double_holdout_price(row) for row in read_rows(medium_dir, "web_prices")
        ]
    )
    predictions_df, perturbed_predictions_df = run_concurrently(
        spark,
        lambda: unlisted_price_model(spark, medium_dir),
        lambda: unlisted_price_model(spark, perturbed_dir),
    )
    assert relative_loss(spark, medium_dir, predictions_df) <= 0.85
    assert_same_rows(
        predictions_df.drop("prix_reference"),
        perturbed_predictions_df.drop("prix_reference"),
    )


@pytest.mark.parametrize(
    ("history", "expected"), [([], 1.0), ([make_price(prix=80.0)], 80.0)]
)
def test_predicts_fallback_price_for_unseen_words_and_category(
    spark, tables, history, expected
):
    new_product = {
        "marque": None,
        "modele": "Kite 9",
        "categorie": "Toys",
        "date_scraping": "2026-07-01",
    }
    prices = [
        *history,
        make_price(**new_product, prix=10.0),
        make_price(**new_product, prix=15.0),
        make_price(modele="?"),
    ]
    predictions_df = unlisted_price_model(spark, tables(web_prices=prices))
    assert_same_rows(predictions_df, [("kite9", 12.5, expected)])
