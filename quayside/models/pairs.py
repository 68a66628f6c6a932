"""Product matching between goods descriptions and shop titles, trained on reviewed pairs."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    col,
    least,
    lit,
    regexp_extract_all,
    size,
    try_divide,
)

from quayside.functions.text import tokens
from quayside.models.linear import (
    CUTOFF,
    LinearScore,
    build_logistic_regression,
    probability,
)
from quayside.operators.groups import spread
from quayside.sources.tables import read_table

# Token types compared in addition to whole words. Character trigrams tolerate misspellings, and
# digit sequences match 'AB-1234' to 'AB1234'. Long digit sequences are treated as model numbers.
TOKEN_PATTERNS = {
    "triples": r"(?=(\S{3}))",
    "numbers": r"(\p{N}+)",
    "model_numbers": r"(\p{N}{4,}+)(?!\p{L})",
}


def with_overlap_features(pairs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the pairs with both texts tokenized, and the token overlap feature expressions."""
    sides = {"goods": tokens("designation"), "shop": tokens("marque", "modele")}
    pairs = pairs.withColumns({f"{side}_words": words for side, words in sides.items()})
    pairs = pairs.withColumns(
        {
            f"{side}_{token_type}": array_distinct(
                regexp_extract_all(array_join(f"{side}_words", " "), lit(pattern), 1)
            )
            for side in sides
            for token_type, pattern in TOKEN_PATTERNS.items()
        }
    )
    features = {}
    for token_type in ("words", *TOKEN_PATTERNS):
        n_goods = size(f"goods_{token_type}")
        n_shop = size(f"shop_{token_type}")
        n_shared = size(array_intersect(f"goods_{token_type}", f"shop_{token_type}"))
        features[f"{token_type}_of_goods"] = try_divide(n_shared, n_goods)
        features[f"{token_type}_of_shop"] = try_divide(n_shared, n_shop)
        features[f"{token_type}_conflict"] = (n_goods > n_shared) & (n_shop > n_shared)
        features[f"{token_type}_missing"] = least(n_goods, n_shop) == 0
    return pairs, features


def match_score_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict the product match probability for each pair reviewed on or after ``cutoff``."""
    reviews, features = with_overlap_features(
        spread(read_table(spark, data_dir, "match_reviews"))
    )
    label = col("same_product")
    labelled = reviews.filter((col("reviewed_on") < cutoff) & label.isNotNull())
    train_df = labelled.withColumns({"label": label, "n": lit(1)})
    score = probability(
        LinearScore.fit(build_logistic_regression(), train_df, features).of(features)
    )
    scoring_df = reviews.filter(col("reviewed_on") >= cutoff)
    return scoring_df.select("review_id", label, score.alias("match_score"))
