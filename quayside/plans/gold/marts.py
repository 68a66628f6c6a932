"""Gold tables: the valuation fact table and the two marts aggregated from it.

Each table is audited before it is published, so a failed check leaves the previous table in place.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    zeroifnull,
)

from quayside.datasets import DECLARATIONS, WEB_PRICES
from quayside.errors import DataCheckError
from quayside.lake import Lake
from quayside.operators.checks import require_unique
from quayside.operators.groups import union_all
from quayside.operators.joins import coalesce_if_small
from quayside.operators.quantiles import exact_quantiles
from quayside.plans.gold.valuation import (
    LOWER_BOUND,
    UPPER_BOUND,
    RatioBounds,
    Market,
    dirham_value_exprs,
    read_valued_declarations,
)
from quayside.plans.quality.assertions import report_test, find_invalid_declared_values
from quayside.plans.silver.merge import current_declarations
from quayside.plans.staging import (
    correction_conditions,
    publish_declarations_view,
    publish_prices_view,
    read_declarations,
    build_typed_query,
)
from quayside.session import run_concurrently
from quayside.sources.catalog import replace_table, build_scan_query
from quayside.sources.scratch import materialize
from quayside.sources.tables import from_records, read_table

CORRECTED_TABLE = "corrected_declarations"
FACT_TABLE = "fct_declarations_valuation"
RISK_MART = "mart_risk_by_hs_code"
DAILY_MART = "mart_daily_kpis"
TABLE_KEYS = {FACT_TABLE: "id", RISK_MART: "code_ngp", DAILY_MART: "date_depot"}

SUMMARY_SCHEMA = """model_name string, model_kind string, n_rows bigint, n_minore bigint,
    n_majore bigint"""

# Stored in the fact table so that the marts can be built from it alone.
_MART_INPUT_COLUMNS = ("famille", "assessed_mad", "raised", "reclassified")


def build_valuation_facts(valued_df: DataFrame) -> DataFrame:
    """Build the fact table, with one row per valued declaration."""
    return valued_df.withColumns(dirham_value_exprs() | correction_conditions()).select(
        "id",
        "date_depot",
        "code_ngp",
        "categorie",
        col("declared_mad").alias("valeur_mad"),
        "prix_reference",
        "ratio",
        "classe",
        *_MART_INPUT_COLUMNS,
    )


def build_risk_mart(facts: DataFrame) -> DataFrame:
    """Aggregate valuation classes, median ratio and upward adjustments by tariff code."""
    counts = facts.groupBy("code_ngp", "famille").agg(
        *_class_count_exprs(),
        try_divide(_count_class("MINORE"), count("classe")).alias("share_minore"),
        count_if("raised").alias("n_raised"),
    )
    ratios = materialize(facts.select("code_ngp", "ratio").dropna(subset="ratio"))
    medians = exact_quantiles(
        coalesce_if_small(ratios), ["code_ngp"], col("ratio"), {"median_ratio": 0.5}
    )
    *leading_cols, last_col = counts.columns
    return counts.join(medians, "code_ngp", "left").select(
        *leading_cols, "median_ratio", last_col
    )


def build_daily_kpis(facts: DataFrame) -> DataFrame:
    """Aggregate volumes, valuation classes and dirham values by filing date, keeping null dates."""
    return facts.groupBy("date_depot").agg(
        *_class_count_exprs(),
        count_if(isnull("classe")).alias("n_unvalued"),
        zeroifnull(F.sum("valeur_mad")).alias("declared_mad"),
        zeroifnull(F.sum("assessed_mad")).alias("assessed_mad"),
        count_if("reclassified").alias("n_reclassified"),
    )


def publish_gold(
    rows: DataFrame, lake: Lake, name: str, n_declarations: int | None = None
) -> DataFrame:
    """Replace a Gold table if its key is unique and it covers ``n_declarations`` (when given)."""

    def audit(written_df: DataFrame) -> None:
        require_unique(
            written_df,
            TABLE_KEYS[name],
            name,
            n_declarations if name == FACT_TABLE else None,
        )
        if name != FACT_TABLE and n_declarations is not None:
            actual_count = written_df.agg(zeroifnull(F.sum("n_declarations"))).first()[
                0
            ]
            if actual_count != n_declarations:
                raise DataCheckError(
                    f"{name} covers {actual_count} of {n_declarations} declarations"
                )

    return replace_table(rows, lake, "gold", name, audit=audit)


def prepare_silver_queries(spark: SparkSession, lake: Lake) -> tuple[str, str]:
    """Return SQL queries for the lake's Silver declarations and prices.

    If corrections have been merged, the corrected declarations are published and queried instead.
    """
    declarations_path, prices_path = (
        lake.path("silver", dataset.name) for dataset in (DECLARATIONS, WEB_PRICES)
    )
    merged_table = current_declarations(spark, lake)
    if not merged_table.next_batch():
        return build_scan_query(spark, declarations_path), build_scan_query(
            spark, prices_path
        )
    replace_table(merged_table.read(), lake, "silver", CORRECTED_TABLE)
    return f"SELECT * FROM {lake.table(CORRECTED_TABLE)}", build_scan_query(
        spark, prices_path
    )


def build_gold(
    declarations_query: str,
    prices_query: str,
    tariffs: DataFrame,
    rates: DataFrame,
    lake: Lake,
    bounds: RatioBounds = RatioBounds(),
) -> DataFrame:
    """Build the staging views, fact table and marts from Silver, then reconcile the tables."""
    spark = tariffs.sparkSession
    staged_declarations = publish_declarations_view(spark, declarations_query, lake)
    staged_prices = publish_prices_view(spark, prices_query, lake)
    market, n_declarations, n_prices, _ = run_concurrently(
        spark,
        lambda: Market.build(staged_prices, tariffs, rates),
        staged_declarations.count,
        staged_prices.count,
        lambda: report_test(
            "positive declared value", find_invalid_declared_values(staged_declarations)
        ),
    )
    facts = publish_gold(
        build_valuation_facts(market.value(staged_declarations, bounds)),
        lake,
        FACT_TABLE,
        n_declarations,
    )
    risk_mart, daily_mart = run_concurrently(
        spark,
        lambda: publish_gold(build_risk_mart(facts), lake, RISK_MART, n_declarations),
        lambda: publish_gold(build_daily_kpis(facts), lake, DAILY_MART, n_declarations),
    )
    view_summaries = [
        ("stg_declarations", "view", n_declarations, None, None),
        ("stg_market_prices", "view", n_prices, None, None),
    ]
    table_summaries = reconcile(facts, {RISK_MART: risk_mart, DAILY_MART: daily_mart})
    return from_records(spark, [*view_summaries, *table_summaries], SUMMARY_SCHEMA)


def reconcile(facts: DataFrame, marts: dict[str, DataFrame]) -> list[Row]:
    """Return one summary row per table, raising if their under- or over-valuation counts differ."""
    class_by_metric = {"n_minore": "MINORE", "n_majore": "MAJORE"}
    flags = {
        name: (col("classe") == label).cast("int")
        for name, label in class_by_metric.items()
    }
    tables = {FACT_TABLE: facts.withColumns(flags), **marts}
    summaries = union_all(
        table.agg(
            lit(name).alias("model_name"),
            lit("table").alias("model_kind"),
            count("*").alias("n_rows"),
            *(zeroifnull(F.sum(metric)).alias(metric) for metric in class_by_metric),
        )
        for name, table in tables.items()
    ).take(len(tables))
    if len({(row.n_minore, row.n_majore) for row in summaries}) != 1:
        raise DataCheckError(
            f"the Gold tables disagree on the valuation classes: {summaries}"
        )
    return summaries


def fct_declarations_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    lower_bound: float = LOWER_BOUND,
    upper_bound: float = UPPER_BOUND,
) -> DataFrame:
    """Publish the fact table classifying each declaration against its market reference price."""
    declarations = read_declarations(spark, data_dir)
    valued_df = Market.read(spark, data_dir).value(
        declarations, RatioBounds(lower_bound, upper_bound)
    )
    lake = lake or Lake.scratch(spark)
    facts = publish_gold(
        build_valuation_facts(valued_df), lake, FACT_TABLE, declarations.count()
    )
    return facts.drop(*_MART_INPUT_COLUMNS)


def mart_risk_by_hs_code(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Publish the mart of valuation risk per tariff code."""
    facts = build_valuation_facts(read_valued_declarations(spark, data_dir))
    return publish_gold(build_risk_mart(facts), lake or Lake.scratch(spark), RISK_MART)


def mart_daily_kpis(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Publish the dashboard mart of daily volumes, values and valuation classes."""
    facts = build_valuation_facts(read_valued_declarations(spark, data_dir))
    return publish_gold(
        build_daily_kpis(facts), lake or Lake.scratch(spark), DAILY_MART
    )


def silver_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    lower_bound: float = LOWER_BOUND,
    upper_bound: float = UPPER_BOUND,
    from_silver: bool = False,
) -> DataFrame:
    """Build, test and reconcile the staging views and Gold tables; return a summary row for each.

    With ``from_silver``, declarations and prices are read from the Silver layer, including any
    merged corrections, and ``data_dir`` supplies only the lookup tables.
    """
    lake = lake or Lake.scratch(spark)
    typed_queries = (
        build_typed_query(spark, data_dir, dataset)
        for dataset in (DECLARATIONS, WEB_PRICES)
    )
    source_queries = (
        prepare_silver_queries(spark, lake) if from_silver else typed_queries
    )
    lookups = (
        read_table(spark, data_dir, name) for name in ("tariff_codes", "fx_rates")
    )
    return build_gold(
        *source_queries, *lookups, lake, RatioBounds(lower_bound, upper_bound)
    )


def _count_class(label: str) -> Column:
    return count_if(col("classe") == label)


def _class_count_exprs() -> list[Column]:
    class_counts = [
        _count_class(c).alias(f"n_{c.lower()}") for c in ("MINORE", "NORMAL", "MAJORE")
    ]
    return [count("*").alias("n_declarations"), *class_counts]
