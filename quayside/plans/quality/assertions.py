"""Data tests on the sources of the Gold models and on the declaration feed."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    trim,
    when,
    zeroifnull,
)

from quayside.datasets import DECLARATION_CONSTRAINTS, DECLARATIONS, PRICE_TYPE
from quayside.errors import DataCheckError
from quayside.functions.casts import to_value
from quayside.operators.checks import get_rejected_rows
from quayside.operators.groups import union_all
from quayside.operators.joins import broadcast_if_small
from quayside.plans.staging import read_prices, read_typed
from quayside.sources.scratch import materialize
from quayside.sources.tables import from_records, read_table

log = logging.getLogger(__name__)

# Invoice currencies that are plausible for any country of origin.
TRADE_CURRENCIES = ("USD", "EUR")


def find_invalid_declared_values(silver: DataFrame) -> DataFrame:
    """Return declarations whose typed declared value is ``missing`` or ``not_positive``."""
    declared_value = col("valeur_initiale")
    reason = when(declared_value.isNull(), "missing").otherwise("not_positive")
    return silver.filter(coalesce(declared_value <= 0, lit(True))).withColumn(
        "reason", reason
    )


def report_test(name: str, failing_rows: DataFrame) -> int:
    """Log whether a data test passes, and return its number of failing rows."""
    n_failing = failing_rows.count()
    level, status = (logging.WARNING, "FAIL") if n_failing else (logging.INFO, "PASS")
    log.log(level, "%s: %s, %d failing rows", name, status, n_failing)
    return n_failing


def assert_positive_declared_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declarations with no positive declared value after casting; passes if empty."""
    raw_value = col("valeur_initiale")
    declared_values = read_table(spark, data_dir, DECLARATIONS.name).select(
        "id",
        raw_value.alias("bronze_value"),
        to_value(raw_value).alias("valeur_initiale"),
    )
    failing_rows = materialize(find_invalid_declared_values(declared_values))
    report_test("positive declared value", failing_rows)
    return failing_rows


def source_schema_tests(
    spark: SparkSession, data_dir: str, *, price_type: str = PRICE_TYPE
) -> DataFrame:
    """Run the format, relationship, accepted-value and uniqueness tests; return a row per test."""

    def read_source(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    declarations = read_typed(spark, data_dir, DECLARATIONS)
    declaration_refs = {
        "code_known": ("code_ngp", read_source("tariff_codes").select("code_ngp")),
        "initial_code_known": (
            "code_ngp_initial",
            read_source("tariff_codes").select("code_ngp"),
        ),
        "pays_known": ("pays", read_source("country_currencies").select("pays")),
        "devise_quoted": ("devise", read_source("fx_rates").select("devise")),
    }
    declaration_checks = {"code_format": col("code_ngp").rlike(r"\A[0-9]{8}\z")}

    prices = read_prices(spark, data_dir)
    price_refs = {
        "categorie_known": (
            "categorie",
            read_source("price_categories").select("categorie"),
        )
    }
    price_checks = {"type_prix_accepted": col("type_prix") == price_type}

    # Pre-aggregate invoice lines and scraped prices so a hot key is joined or tested only once.
    line_counts = read_source("declared_goods").groupBy("id").count()
    line_counts = line_counts.join(
        declarations.select("id", lit(True).alias("known")), "id", "left"
    )
    url = trim("url").alias("url")
    day = trim("date_scraping").alias("day")
    url_day_counts = read_source("web_prices").groupBy(url, day).count()
    is_unique = (col("count") == 1) | isnull("url") | isnull("day")

    results = [
        _run_tests(declarations, declaration_checks, declaration_refs),
        _run_tests(prices, price_checks, price_refs),
        _run_tests(
            line_counts, {"goods_declaration_known": col("known")}, weight="count"
        ),
        _run_tests(url_day_counts, {"url_day_unique": is_unique}, weight="count"),
    ]
    passed = (col("n_failing") == 0).alias("passed")
    return union_all(results).select("test_name", "n_tested", "n_failing", passed)


def _run_tests(
    df: DataFrame,
    conditions: dict[str, Column],
    references: dict[str, tuple[str, DataFrame]] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Evaluate row conditions and referential integrity checks in a single scan."""
    for name, (column, allowed_values) in (references or {}).items():
        lookup = allowed_values.toDF(column).distinct().withColumn(name, lit(True))
        df = df.join(
            broadcast_if_small(lookup, sized_like=allowed_values), column, "left"
        )
        conditions = conditions | {name: col(name)}
    row_weight = col(weight) if weight else lit(1)
    failure_counts = [
        zeroifnull(F.sum(when(condition, 0).otherwise(row_weight))).alias(name)
        for name, condition in conditions.items()
    ]
    totals = df.agg(zeroifnull(F.sum(row_weight)).alias("n_tested"), *failure_counts)
    return totals.unpivot("n_tested", list(conditions), "test_name", "n_failing")


def feed_constraint_violations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the distinct messages and declarations that violate each row constraint.

    With ``strict``, any violation raises a ``DataCheckError`` listing the violated constraints.
    """
    rejected = get_rejected_rows(
        read_table(spark, data_dir, "declaration_feed"), DECLARATION_CONSTRAINTS
    )
    counts = (
        rejected.select("message_id", "id", explode("broken_rules").alias("label"))
        .groupBy("label")
        .agg(
            count_distinct("message_id").alias("n_messages"),
            count_distinct("id").alias("n_declarations"),
            F.min("message_id").alias("first_message_id"),
        )
    )
    if strict and (violations := counts.take(len(DECLARATION_CONSTRAINTS))):
        details = sorted(
            f"{row.label} ({row.n_messages} messages)" for row in violations
        )
        raise DataCheckError(f"the feed breaks {', '.join(details)}")
    rules = from_records(
        spark,
        [(rule.label, rule.name, rule.column) for rule in DECLARATION_CONSTRAINTS],
        "label string, rule_name string, column_name string",
    )
    report = rules.join(counts, "label", "left").drop("label")
    return report.fillna(0, ["n_messages", "n_declarations"])


def currency_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify invoice currencies, as entered, against each origin country's usual currency."""
    country_currencies = read_table(spark, data_dir, "country_currencies").toDF(
        "pays", "usual_devise"
    )
    verdict = (
        when(isnull("usual_devise"), "UNKNOWN_COUNTRY")
        .when(col("devise") == col("usual_devise"), "USUAL")
        .when(col("devise").isin(*TRADE_CURRENCIES), "ALTERNATE")
        .otherwise("INCOHERENT")
    )
    n = col("n_declarations")
    return (
        read_typed(spark, data_dir, DECLARATIONS)
        .groupBy("pays", "devise")
        .agg(count("*").alias("n_declarations"))
        .join(broadcast_if_small(country_currencies), "pays", "left")
        .select("pays", "devise", "usual_devise", verdict.alias("verdict"), n)
        .withColumn("share_of_pays", n / F.sum(n).over(Window.partitionBy("pays")))
    )
