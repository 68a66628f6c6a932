"""Select declarations and origin countries for audit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    substring,
    unix_date,
    when,
    xxhash64,
)

from quayside.functions.casts import to_cents
from quayside.operators.groups import top_n_per_group, drop_singleton_groups
from quayside.operators.neighbours import find_earlier_neighbours
from quayside.plans.staging import read_declarations
from quayside.sources.scratch import materialize

SHIPMENT_KEYS = ("code_ngp_initial", "pays", "devise", "poids_initial")

# Benford's law: the expected frequency of each leading digit in unmanipulated amounts.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Chi-square critical value at p = 0.001. Any sufficiently large group exceeds it, so the mean
# absolute deviation must also exceed the threshold commonly used in audits.
CHI_SQUARE_LIMIT = 26.12
DEVIATION_LIMIT = 0.015


def near_duplicate_declarations(
    spark: SparkSession, data_dir: str, *, max_days: int = 3, max_percent: int = 1
) -> DataFrame:
    """Find likely duplicate declarations with a slightly different filing date or value.

    Each row includes the number of earlier near-duplicates and the first of those matches.
    """
    day = unix_date("date_depot").alias("day")
    amount = to_cents(col("valeur_initiale")).alias("amount")
    candidates = drop_singleton_groups(
        read_declarations(spark, data_dir), SHIPMENT_KEYS
    )
    filings = materialize(candidates.select("id", *SHIPMENT_KEYS, day, amount))
    is_valid = isnotnull("day") & (col("amount") > 0) & (col("poids_initial") > 0)
    return find_earlier_neighbours(
        filings.filter(is_valid), SHIPMENT_KEYS, max_days, max_percent
    )


def stratified_sample(declarations: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` declarations with the lowest seeded id hash from each origin.

    Hashing keeps the sample deterministic regardless of row order, file layout or retries.
    """
    origins = declarations.select("id", "pays")
    sampled = top_n_per_group(
        origins, ["pays"], [xxhash64(lit(seed), "id"), "id"], size
    )
    stratum_sizes = origins.groupBy(col("pays").alias("stratum")).agg(
        count("*").alias("stratum_size")
    )
    weight = (col("stratum_size") / least("stratum_size", lit(size))).alias("weight")
    sampled_with_sizes = sampled.join(
        stratum_sizes, col("pays").eqNullSafe(col("stratum"))
    )
    return sampled_with_sizes.select("id", "pays", "stratum_size", weight)


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 50, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of declarations, stratified by origin, with sampling weights."""
    return stratified_sample(read_declarations(spark, data_dir), size, seed)


def first_digit_screening(
    spark: SparkSession, data_dir: str, *, min_rows: int = 110
) -> DataFrame:
    """Test each origin's declared values against Benford's law to detect fabricated amounts.

    ``excess_digit`` is the most over-represented first digit, which can reveal values kept just
    under a control threshold. Below ``min_rows``, the expected count of leading nines is too low
    for a valid test, so only the origin's declaration count is reported.
    """
    n = col("n_declarations")
    declared_value = col("valeur_initiale")
    digit_counts = [
        count_if(col("digit") == str(digit)).alias(f"n_{digit}")
        for digit in BENFORD_PROBABILITIES
    ]
    counts = (
        read_declarations(spark, data_dir)
        .withColumn("digit", substring(to_cents(declared_value).cast("string"), 1, 1))
        .groupBy("pays")
        .agg(count_if(declared_value > 0).alias("n_declarations"), *digit_counts)
    )
    valid_sample_size = when(n >= max(min_rows, 1), n)
    deviations = {
        digit: col(f"n_{digit}") / valid_sample_size - expected
        for digit, expected in BENFORD_PROBABILITIES.items()
    }
    deviation_array = array(*deviations.values())
    test_stats = counts.select(
        "pays",
        n,
        (
            n
            * sum(
                deviations[digit] ** 2 / BENFORD_PROBABILITIES[digit]
                for digit in BENFORD_PROBABILITIES
            )
        ).alias("chi_square"),
        (sum(map(F.abs, deviations.values())) / len(BENFORD_PROBABILITIES)).alias(
            "mean_deviation"
        ),
        array_position(deviation_array, array_max(deviation_array))
        .cast("int")
        .alias("excess_digit"),
    )
    is_suspect = (col("chi_square") > CHI_SQUARE_LIMIT) & (
        col("mean_deviation") > DEVIATION_LIMIT
    )
    return test_stats.withColumn("suspect", is_suspect)
